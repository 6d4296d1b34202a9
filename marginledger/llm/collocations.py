"""Phrases whose words stand together far more often than apart, per language.

Every word starts one window: itself and the words after it in its piece of text, padded where the piece ends. Only these
longest windows are counted; a rollup adds them up to shorter and shorter beginnings, which gives the number of occurrences
of every phrase at once. No list of phrases of each length is ever made.

Most windows are unique, so nearly all of what they would send is of no use. A first pass counts the beginnings of windows in
2^`BUCKET_BITS` buckets, and a map of fixed size marks the buckets that reach the least frequency. Windows are then padded
from the first word on that can't end a frequent phrase. A map that marks too much, as when phrases share a bucket, only
makes windows longer; all counts are exact.

A phrase's score at a cut is the square of its own frequency over the product of its parts' frequencies, in millionths; the
lowest-scoring cut counts. Null texts are empty, a null language is `und`, repeated rows count each time, and an empty
table gives no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginledger.llm.set_sketch import ODD, mixed
from marginledger.llm.storage import stored

#: Counted buckets, the marks in the map (the leading bits of a bucket), and the parts of the map that tasks make.
BUCKET_BITS, MAP_BITS, PART_BITS = 32, 27, 10
#: Characters of text that are counted at once, to bound memory.
CHUNK = 8_000_000
BREAK = b"\xff"  # occurs in no UTF-8 text
LOWER = bytes(b + 32 if 65 <= b <= 90 else 255 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
UNKNOWN = "und"


def numbered_words(texts: pd.Series) -> tuple[np.ndarray, list[bytes]]:
    """All words of the texts as numbers, 0 at the end of a piece, and the word behind each number."""
    numbers = defaultdict(count().__next__)
    end, parts = numbers[BREAK], []
    for text in texts:
        words = text.encode("utf-8", "replace").translate(LOWER).replace(BREAK, b" \xff ").split()
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        parts.append(np.array([end]))
    return np.concatenate(parts), list(numbers)


def buckets(language: str, words: list[bytes]) -> np.ndarray:
    """A digest of each word that differs between languages."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words)) ^ np.uint64(xxhash.xxh3_64_intdigest(language))


def beginnings(numbers: np.ndarray, digests: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each place in the windows that start at every word: the words there, whether the pieces reach so far, and a digest
    of the window up to there."""
    padded, start = np.concatenate([numbers, np.zeros(length, np.int64)]), np.flatnonzero(numbers)
    inside, digest = np.ones(len(start), bool), np.zeros(len(start), np.uint64)
    for i in range(length):
        word = padded[start + i]
        inside, digest = inside & (word > 0), mixed(digest * ODD + digests[word])
        yield word, inside, digest


def by_language(batch: pd.DataFrame) -> Iterator[Iterator[tuple[str, np.ndarray, list[bytes], np.ndarray]]]:
    """For each chunk of the batch: the numbered words of its texts and their digests, for one language after the other."""
    for _, chunk in batch.groupby(batch["text"].str.len().cumsum() // CHUNK):
        numbered = ((language, *numbered_words(texts)) for language, texts in chunk.groupby("lang")["text"])
        yield ((language, numbers, words, buckets(language, words)) for language, numbers, words in numbered)


def frequent_buckets(documents: DataFrame, length: int, least: int) -> np.ndarray:
    """The map of buckets with at least `least` beginnings of windows, as bits."""
    drop = np.uint64(64 - BUCKET_BITS)
    inside = np.uint64(BUCKET_BITS - PART_BITS)

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in by_language(batch):
                found = [digest[inside] >> drop for _, numbers, _, digests in chunk for _, inside, digest in beginnings(numbers, digests, length)]
                bucket, times = np.unique(np.concatenate(found), return_counts=True)
                if not len(bucket):
                    continue
                starts = np.flatnonzero(np.diff(bucket >> inside, prepend=np.uint64(2**PART_BITS)))
                # Steps between sorted buckets are small numbers, and byte planes of small numbers are compressed well.
                pack = zstandard.ZstdCompressor(1).compress
                planes = [pack(np.diff(b, prepend=b[:1] >> inside << inside).view(np.uint8).reshape(-1, 8).T.tobytes()) for b in np.split(bucket, starts[1:])]
                times = [pack(t.astype(np.uint8).tobytes()) for t in np.split(np.minimum(times, least), starts[1:])]
                yield pd.DataFrame({"part": (bucket[starts] >> inside).astype(np.int64), "steps": planes, "times": times})

    def mark(group: pd.DataFrame) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress
        steps = [np.frombuffer(unpack(s), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for s in group["steps"]]
        bucket = np.concatenate([np.cumsum(s) for s in steps])
        times = np.concatenate([np.frombuffer(unpack(t), np.uint8) for t in group["times"]])
        order = np.argsort(bucket)
        bucket, times = bucket[order], times[order].astype(np.int64)
        starts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(2**BUCKET_BITS)))
        marks = np.zeros(2 ** (MAP_BITS - PART_BITS), bool)
        marks[bucket[starts][np.add.reduceat(times, starts) >= least] >> np.uint64(BUCKET_BITS - MAP_BITS)] = True
        return pd.DataFrame({"part": group["part"].iloc[:1], "marks": [np.packbits(marks).tobytes()]})

    tallied = documents.mapInPandas(tally, "part long, steps binary, times binary")
    size = 2 ** (MAP_BITS - PART_BITS - 3)
    marked = np.zeros(2 ** (MAP_BITS - 3), np.uint8)
    for part, marks in tallied.groupBy("part").applyInPandas(mark, "part long, marks binary").collect():
        marked[part * size : part * size + size] = np.frombuffer(marks, np.uint8)
    return marked


def windows(documents: DataFrame, marked: np.ndarray, length: int) -> DataFrame:
    """lang, the words of a window (w1, w2, ...; empty where padded) and how often it occurs."""
    columns = [f"w{i + 1}" for i in range(length)]
    shared = documents.sparkSession.sparkContext.broadcast(marked)

    def frequent(digests: np.ndarray) -> np.ndarray:
        mark = (digests >> np.uint64(64 - MAP_BITS)).astype(np.int64)
        return shared.value[mark >> 3] >> (7 - (mark & 7)).astype(np.uint8) & 1 > 0

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, numbers, words, digests in chain.from_iterable(by_language(batch)):
                window, going, code = [], True, 0
                for word, inside, digest in beginnings(numbers, digests, length):
                    going = going & inside & frequent(digest)
                    window.append(np.where(going, word, 0))
                    code = np.unique(code, return_inverse=True)[1] * len(words) + window[-1]
                _, first, times = np.unique(code, return_index=True, return_counts=True)
                texts = np.array(["", *(w.decode("utf-8", "replace") for w in words[1:])], object)
                yield pd.DataFrame({"lang": language, **{c: texts[w[first]] for c, w in zip(columns, window, strict=True)}, "n": times})

    tallied = documents.mapInPandas(tally, f"lang string, {', '.join(f'{c} string' for c in columns)}, n long")
    # Equal windows meet as one short text, which takes less room in the shuffle than a column for each word.
    text = F.concat("lang", F.lit("\n"), F.rtrim(F.concat_ws(" ", *columns)))
    counted = tallied.groupBy(text.alias("window")).agg(F.sum("n").alias("n"))
    own = F.substring_index("window", "\n", -1)
    language = F.left("window", F.length("window") - F.length(own) - 1)
    return counted.select(language.alias("lang"), *[F.coalesce(F.get(F.split(own, " "), F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(columns)], "n")


def phrase_counts(documents: DataFrame, length: int, least: int) -> DataFrame:
    """lang, phrase, its number of words and its occurrences f, for each phrase of up to `length` words that occurs at least
    `least` times; and all words of a language as the occurrences of an empty phrase."""
    columns = [f"w{i + 1}" for i in range(length)]
    counted = windows(documents, frequent_buckets(documents, length, least), length)
    summed = counted.rollup("lang", *columns).agg(F.sum("n").alias("f"), F.grouping_id().alias("open"))
    words = F.array_compact(F.array(*columns))
    # A row whose last word is padding repeats the count of a shorter phrase or stands for infrequent words.
    whole = (F.col("open") == 2**length - 1) | ((F.col("f") >= least) & (F.get(words, F.size(words) - 1) != ""))
    return summed.where(F.col("open") < 2 ** (length + 1) - 1).where(whole).select("lang", F.array_join(words, " ").alias("phrase"), F.size(words).alias("size"), "f")


def collocations(documents: DataFrame, length: int = 3, least: int = 10, top: int = 2000, absorbed_percent: int = 50) -> DataFrame:
    """The `top` phrases of 2 to `length` words for each language of `documents` (lang, text), best first.

    Columns: lang, rank (from 1), phrase, its frequency a, those of the parts l and r, all words n, and score. Phrases are
    left out if a longer one that holds them is at least `absorbed_percent` / 100 as frequent.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    phrases = stored(phrase_counts(texts, length, least))
    part = lambda side: phrases.select("lang", F.col("phrase").alias(f"{side}_part"), F.col("f").alias(side))
    long = phrases.where("size > 1").select("lang", F.split("phrase", " ").alias("words"), "size", F.col("f").alias("a"))
    between = lambda start, size: F.array_join(F.slice("words", start, size), " ")

    cuts = long.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "a", "k", between(F.lit(1), F.col("k")).alias("l_part"), between(F.col("k") + 1, F.col("size") - F.col("k")).alias("r_part"))
    halves = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
    exact = lambda c: F.col(c).cast("decimal(14,0)")
    scored = halves.withColumn("above", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("below", exact("l") * exact("r"))
    lowest = scored.select("lang", F.concat_ws(" ", "l_part", "r_part").alias("phrase"), F.struct(F.expr("above div below").alias("score"), "k", "a", "l", "r").alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda at: between(at, n))))
    absorbing = long.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    judged = lowest.unionByName(absorbing, allowMissingColumns=True).groupBy("lang", "phrase").agg(F.min("cut").alias("cut"), F.max("longer").alias("longer"))
    kept = judged.where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("cut.a"))).select("lang", "phrase", "cut.*")

    totals = phrases.where("size = 0").select("lang", F.col("f").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
