"""Language of a text by cross-parsing.

A suffix automaton per language accepts every substring of a sample of that language. A text is cut greedily into the
longest phrases that the automaton accepts; a text in the same language needs fewer and longer phrases. The number of
phrases per byte is the cross-parsing estimate of cross-entropy; the language with the least wins, ties going to the
first in alphabetical order.

Texts that are null or have no letter get `und` with score 0. Case does not matter. Without any labelled example every
text is `und`.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
#: Bytes that are parsed side by side; a phrase ends with its lane, in every language alike.
LANE = 256


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions by byte of each state; state 0 is the start, and every path from there spells a substring."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in sample:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and byte not in step[at]:
            step[at][byte] = new
            at = link[at]
        if at < 0:
            continue
        target = step[at][byte]
        if length[target] == length[at] + 1:
            link[new] = target
            continue
        copy = len(step)
        step.append(dict(step[target]))
        length.append(length[at] + 1)
        link.append(link[target])
        link[target] = link[new] = copy
        while at >= 0 and step[at].get(byte) == target:
            step[at][byte] = copy
            at = link[at]
    return step


@dataclass(frozen=True)
class LanguageModel:
    """`follow[l][state * width + symbol]` is the next state in language l, 0 where the phrase ends; symbol 0 is any
    byte that no sample has, and `symbols` maps bytes to symbols."""

    languages: list[str]
    symbols: np.ndarray
    follow: list[np.ndarray]
    sample_bytes: int

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Phrases that each text needs in each language, one row per text."""
        sizes = np.array([len(t) for t in texts], np.int64)
        lanes = -(-sizes // LANE)
        owner = np.repeat(np.arange(len(texts)), lanes)
        end = np.cumsum(lanes)
        padded = np.zeros((int(end[-1]) if len(texts) else 0, LANE), np.uint8)
        used = np.full(len(padded), LANE)
        used[end[lanes > 0] - 1] = (sizes - (lanes - 1) * LANE)[lanes > 0]
        keep = np.arange(LANE) < used[:, None]
        padded[keep] = self.symbols[np.frombuffer(b"".join(texts), np.uint8)]
        order = np.argsort(-used, kind="stable")
        columns = np.ascontiguousarray(padded[order].T)
        active = np.count_nonzero(keep, axis=0)
        width = int(self.symbols.max()) + 1
        found = np.zeros((len(texts), len(self.languages)))
        for i, follow in enumerate(self.follow):
            state, count = np.zeros(len(padded), np.int64), np.zeros(len(padded), np.int64)
            for column, n in zip(columns, active, strict=True):
                symbol = column[:n]
                after = follow[state[:n] * width + symbol]
                ended = after == 0
                count[:n] += ended
                state[:n] = np.where(ended, follow[symbol], after)
            found[:, i] = np.bincount(owner[order], count, minlength=len(texts))
        return found

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language and a score of each text: the languages' shares of probability if a phrase costs as many bits
        as a position in the sample takes."""
        named, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        spoken = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if self.languages else []
        if spoken:
            phrases = self.phrases([texts[i].lower().encode("utf-8", "replace") for i in spoken])
            best = phrases.argmin(1)
            excess = phrases - phrases.min(1, keepdims=True)
            score[spoken] = 1 / np.exp2(-np.log2(self.sample_bytes) * np.minimum(excess, 60)).sum(1)
            for i, b in zip(spoken, best, strict=True):
                named[i] = self.languages[b]
        return named, score


def model_from_samples(samples: dict[str, bytes]) -> LanguageModel:
    """One automaton per language over its lower-cased UTF-8 sample."""
    languages = sorted(k for k, v in samples.items() if v)
    known = sorted(set(b"".join(samples.values())))
    symbols = np.zeros(256, np.uint8)
    symbols[known] = np.arange(1, len(known) + 1)
    follow = []
    for language in languages:
        automaton = suffix_automaton(samples[language])
        table = np.zeros((len(automaton), len(known) + 1), np.int32)
        for state, steps in enumerate(automaton):
            table[state, symbols[list(steps)]] = list(steps.values())
        follow.append(table.ravel())
    return LanguageModel(languages, symbols, follow, max([2, *map(len, samples.values())]))


def fit_languages(examples: DataFrame, passages: int = 96, passage_chars: int = 320) -> LanguageModel:
    """Learn from `examples` (text, lang); rows with a null in either do not count.

    Per language, `passages` different texts chosen by a hash give a passage of `passage_chars` characters each, from a place that
    the hash chooses. This bounds the model; prediction reads whole texts.
    """
    known = examples.where("lang IS NOT NULL AND trim(text) <> ''").withColumn("draw", F.xxhash64("text"))
    start = F.pmod("draw", F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1) + 1
    drawn = known.select("lang", "draw", F.substring("text", start.cast("int"), F.lit(passage_chars)).alias("passage")).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "passage"))
    rows = drawn.withColumn("rank", rank).where(F.col("rank") <= passages).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["rank"])):
        samples.setdefault(row["lang"], []).append(row["passage"].lower())
    return model_from_samples({k: "\n".join(v).encode("utf-8", "replace") for k, v in samples.items()})


def detected_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """`documents` with `detected_language` and `language_score` (0 to 1); columns of those names are replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        named, score = shared.value.predict(texts.tolist())
        return pd.DataFrame({"language": named, "score": score})

    found = F.pandas_udf(predict, "language string, score double")("text")
    return documents.withColumn("_found", found).withColumns({"detected_language": F.col("_found.language"), "language_score": F.col("_found.score")}).drop("_found")
