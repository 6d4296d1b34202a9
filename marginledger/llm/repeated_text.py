"""Removing long strings that a corpus holds more than once, by merging sorted runs of suffixes.

A byte is removed if a string of `LENGTH` bytes that covers it also starts anywhere else, in the same or another document.
Sorting all suffixes would send `LENGTH` bytes for each byte of text. So only some suffixes are sorted: in every string of
LENGTH bytes the place with the least hash of the next `PREFIX` bytes is its anchor. Equal strings have their anchor at the
same offset, and suffixes at anchors whose first PREFIX bytes are unique are dropped at once.

Each batch of documents sorts its remaining suffixes into runs that store, for each suffix, the length of the prefix it
shares with the one before and only the bytes after that. Runs are dealt by the digest of the first PREFIX bytes, so equal
beginnings meet. A loser tree merges them; it knows how much two suffixes share and compares from there on. Suffixes that
share enough bytes stand together afterwards. Of these, strings are equal whose bytes before the anchor are equal too.

Texts are taken as UTF-8; null counts as empty. Rows are told apart by doc_id and text; where both are equal, each row
counts as another document. doc_id may be null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginledger.llm.set_sketch import mixed
from marginledger.llm.storage import likely_among, release_memory, row_key, stored

LENGTH, PREFIX = 200, 100
SPAN = LENGTH - PREFIX + 1
BYTE_HASH = mixed(np.arange(1, 257, dtype=np.uint64))
FACTOR = np.uint64(0xD6E8FEB86659FD93)
LOW = np.uint64(2**32 - 1)


def joined(values: np.ndarray, width: int, target: int) -> np.ndarray:
    """Digests of `target` neighbours from digests of `width`, by doubling; the last two halves may overlap."""
    while width < target:
        step = min(width, target - width)
        values = mixed(values[:-step] * FACTOR + values[step:])
        width += step
    return values


def anchors(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Digest of the first PREFIX bytes, place, and least and greatest offset of each anchor in the strings that it serves."""
    if len(raw) < LENGTH:
        return (np.empty(0, np.int64),) * 4
    digests = joined(BYTE_HASH[raw], 1, PREFIX)
    least, width = (digests & ~LOW) | np.arange(len(digests), dtype=np.uint64), 1
    while width < SPAN:
        step = min(width, SPAN - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    owner = (least & LOW).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    last = np.append(first[1:], len(owner)) - 1
    place = owner[first]
    return digests[place].view(np.int64), place, place - last, place - first


def shared(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which `known` bytes need no comparison."""
    n = min(len(a), len(b))
    difference = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (difference.bit_length() + 7) // 8


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int]]:
    """The run that each suffix of the merged order comes from, and what it shares with the one before.

    `runs` give pairs of the length shared with the run's last suffix and the suffix. Each inner node of the tree holds the
    loser of its match; `known` is what a run's next suffix shares with the last winner it met. More shared bytes win;
    only a tie is settled by comparing the bytes that follow.
    """
    n = len(runs)
    suffix, known, losers = [b""] * n, [-1] * n, [0] * n

    def advance(run: int) -> None:
        known[run], suffix[run] = next(runs[run], (-1, b""))

    def match(a: int, b: int) -> tuple[int, int]:
        if known[a] != known[b] or known[a] < 0:
            return (a, b) if known[a] >= known[b] else (b, a)
        common = shared(suffix[a], suffix[b], known[a])
        winner, loser = (a, b) if suffix[a][common : common + 1] <= suffix[b][common : common + 1] else (b, a)
        known[loser] = common
        return winner, loser

    def build(node: int) -> int:
        if node >= n:
            advance(node - n)
            return node - n
        winner, losers[node] = match(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1) if n else -1
    while n and known[winner] >= 0:
        yield winner, known[winner]
        advance(winner)
        node = (winner + n) // 2
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2


def front_coded(suffixes: list[bytes]) -> tuple[list[int], bytes]:
    """For sorted suffixes, the lengths shared with the one before, and the other bytes of all."""
    lengths = [shared(a, b, 0) for a, b in zip([b"", *suffixes], suffixes, strict=False)]
    return lengths, b"".join(s[n:] for s, n in zip(suffixes, lengths, strict=True))


def decoded(lengths: np.ndarray, sizes: np.ndarray, rest: bytes) -> Iterator[tuple[int, bytes]]:
    last, at = b"", 0
    for length, size in zip(lengths.tolist(), sizes.tolist(), strict=True):
        end = at + size - length
        last, at = last[:length] + rest[at:end], end
        yield length, last


def sorted_runs(texts: list[bytes], keys: list, places: list[np.ndarray], parts: int) -> Iterator[tuple]:
    """One front-coded run per part from the anchors of a batch of texts; `places` holds place, least and greatest offset
    in one number. Anchors with equal surroundings share one suffix that lists all of them."""
    found: dict[tuple[bytes, bytes, int], list[tuple]] = {}
    for text, key, packed in zip(texts, keys, places, strict=True):
        for place, low, high in zip((packed >> 16).tolist(), (packed >> 8 & 255).tolist(), (packed & 255).tolist(), strict=True):
            found.setdefault((text[place : place + LENGTH - low], text[place - high : place], low), []).append((key, place))
    by_part: dict[int, list] = {}
    for surroundings, owners in found.items():
        by_part.setdefault(int.from_bytes(hashlib.blake2b(surroundings[0][:PREFIX], digest_size=8).digest()) % parts, []).append((*surroundings, owners))
    for part, rows in by_part.items():
        rows.sort(key=lambda r: r[0])
        lengths, rest = front_coded([r[0] for r in rows])
        small = [np.array(x, np.uint8).tobytes() for x in (lengths, [len(r[0]) for r in rows], [len(r[1]) for r in rows], [r[2] for r in rows])]
        owners = [o for r in rows for o in r[3]]
        yield part, *small, rest, b"".join(r[1] for r in rows), [len(r[3]) for r in rows], [o[0] for o in owners], [o[1] for o in owners]


def repeated_offsets(shares: np.ndarray, before: np.ndarray, low: np.ndarray, high: np.ndarray, several: np.ndarray) -> np.ndarray:
    """Which strings occur twice: a row per suffix in merged order, a column per offset of the anchor in the string.

    `shares` is what a suffix shares with the one before, `before` its SPAN - 1 preceding bytes, nearest first.
    """
    repeated = np.zeros((len(shares), SPAN), bool)
    back = np.zeros(len(shares), np.uint64)
    for offset in range(SPAN):
        if offset:
            back = mixed(back * FACTOR + BYTE_HASH[before[:, offset - 1]])
        rows = np.flatnonzero((low <= offset) & (offset <= high))
        together = np.cumsum(shares < LENGTH - offset)[rows].astype(np.uint64)
        _, group, count = np.unique(mixed(back[rows] + together * FACTOR), return_inverse=True, return_counts=True)
        repeated[rows, offset] = (count[group] > 1) | several[rows]
    return repeated


def spans_of_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """row_key, first and last start of repeated strings, from all runs of a part."""
    number = lambda column: [np.frombuffer(x, np.uint8) for x in runs[column]]
    lengths, sizes, highs, lows = (number(c) for c in ("shared", "sizes", "highs", "lows"))
    order = np.array([*merged([decoded(*x) for x in zip(lengths, sizes, runs["rest"], strict=True)])], np.int64).reshape(-1, 2)
    starts = np.cumsum([0, *map(len, sizes)])
    # The runs' suffixes come out in order, so the k-th winner of a run is its k-th suffix.
    index = np.empty(len(order), np.int64)
    index[np.argsort(order[:, 0], kind="stable")] = np.arange(starts[-1])
    high, low = np.concatenate(highs)[index], np.concatenate(lows)[index]
    before = np.zeros((starts[-1], SPAN - 1), np.uint8)
    column = np.arange(SPAN - 1)
    before[:, ::-1][column >= SPAN - 1 - np.concatenate(highs)[:, None]] = np.frombuffer(b"".join(runs["before"]), np.uint8)
    counts = np.concatenate([np.asarray(c, np.int64) for c in runs["counts"]])
    repeated = repeated_offsets(order[:, 1], before[index], low, high, counts[index] > 1)
    # Neighbouring offsets form one stretch; offsets fall as starts rise.
    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, least = np.nonzero(edges == 1)
    most = np.nonzero(edges == -1)[1] - 1
    first_owner = np.cumsum(counts) - counts
    copies = counts[index[row]]
    owner = np.repeat(first_owner[index[row]] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
    ids, places = (np.concatenate([np.asarray(x) for x in runs[c]]) for c in ("ids", "places"))
    return pd.DataFrame({"row_key": ids[owner], "first": places[owner] - np.repeat(most, copies), "last": places[owner] - np.repeat(least, copies)})


def cut(text: bytes, firsts: np.ndarray, lasts: np.ndarray) -> tuple[bytes, int]:
    """The text without the strings that start from `firsts` to `lasts`, and the number of stretches removed."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, firsts, 1)
    np.add.at(change, lasts + LENGTH, -1)
    gone = np.cumsum(change)[:-1] > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])


def deduplicated(documents: DataFrame) -> DataFrame:
    """`documents` (doc_id, text) without repeated strings; rows that lose nothing stay as they are.

    Where a cut runs through a character, the rest of that character goes too. Texts may end up empty.
    """
    changed = texts_without_repeats(documents, as_text=True).select(F.col("row_key").alias("_row_key"), F.col("kept").alias("_text"))
    return documents.join(changed, row_key() == F.col("_row_key"), "left").withColumn("text", F.coalesce("_text", "text")).drop("_row_key", "_text")


def texts_without_repeats(documents: DataFrame, as_text: bool = False) -> DataFrame:
    """row_key, doc_id, `kept` (the remaining bytes), n_removed and n_spans of those `documents` (doc_id, text) that lose
    bytes; once for rows that are equal.

    With `as_text`, `kept` is a string of the whole characters among these bytes. It is decoded where the cuts are made: a second
    Python function on top would need a second Python worker per task, and Spark keeps all workers, with what they hold.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encoded = lambda text: (text or "").encode("utf-8", "replace")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors(np.frombuffer(encoded(text), np.uint8)) for text in batch["text"]]
            digest, place, low, high = map(np.concatenate, zip(*found, strict=True)) if found else [np.empty(0, np.int64)] * 4
            yield pd.DataFrame({"row_key": batch["row_key"].repeat([len(f[0]) for f in found]).to_numpy(), "digest": digest, "place": place << 16 | low << 8 | high})
            del found, digest, place, low, high
            release_memory()

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(sorted_runs([*map(encoded, batch["text"])], batch["row_key"].tolist(), batch["places"].tolist(), parts), columns=columns)
            release_memory()

    def remove(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(map(encoded, texts), firsts, lasts, strict=True):
            kept, spans = cut(text, first, last)
            rows.append((kept.decode("utf-8", "ignore") if as_text else kept, len(text) - len(kept), spans))
        release_memory()
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    texts = documents.select(row_key().alias("row_key"), "doc_id", "text")
    all_anchors = stored(texts.select("row_key", "text").mapInPandas(find, "row_key long, digest long, place long"))
    repeated = stored(all_anchors.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest"))
    likely = likely_among(all_anchors, "digest", repeated)
    places = stored(likely.join(repeated, "digest").groupBy("row_key").agg(F.collect_set("place").alias("places")))
    suspects = stored(likely_among(texts, "row_key", places.select("row_key")).join(places, "row_key"))
    columns = ["part", "shared", "sizes", "highs", "lows", "rest", "before", "counts", "ids", "places"]
    runs = suspects.select("row_key", "text", "places").mapInPandas(sort, "part int, shared binary, sizes binary, highs binary, lows binary, rest binary, before binary, counts array<int>, ids array<long>, places array<long>")

    def compare(runs: pd.DataFrame) -> pd.DataFrame:
        spans = spans_of_runs(runs)
        release_memory()
        return spans

    spans = runs.groupBy("part").applyInPandas(compare, "row_key long, first long, last long")
    by_document = spans.groupBy("row_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    losing = suspects.select("row_key", "doc_id", "text").join(by_document, "row_key").dropDuplicates(["row_key"])
    changed = F.pandas_udf(remove, f"kept {'string' if as_text else 'binary'}, n_removed long, n_spans long")("text", "spans.first", "spans.last")
    return losing.select("row_key", "doc_id", changed.alias("changed")).select("row_key", "doc_id", "changed.*")
