"""Quality scores learned from preference pairs.

Labels give pairs of a better and a worse text. A linear score is fitted to them by the Bradley-Terry model: the
logistic loss on the difference of both texts' features, over all pairs of a text labelled good and one labelled bad. As
the loss of a pair depends on both strengths only, texts are gathered by strength and Spark adds up each group's features.
The threshold is the quantile of the labelled texts' strengths below which, going by the labels, the rejected share lies; it
is placed at `ACCEPT` on the scale from 0 to 1.

A null text counts as empty. Empty texts and texts without a word get a score too: that of a text whose shares are all
zero. Equal texts have equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginledger.llm.storage import stored

#: Score from which a text is accepted.
ACCEPT = 0.3
#: Texts whose strengths differ by less than the width are weighed alike; strengths beyond the farthest share a group.
GROUP_WIDTH, FARTHEST = 0.1, 40.0
#: Newton's steps are cut to this length, as the first ones may lead too far.
LONGEST_STEP = 4.0
#: The threshold's rank among the labelled texts is off by at most one part in this many.
RANKS = 100000
LETTERS_UPPER, LETTERS_LOWER, DIGITS, SYMBOLS, MARKS, SPACES, HIGH = range(7)
#: Class of each byte of a UTF-8 text.
BYTE_CLASS = np.full(256, SYMBOLS, np.uint8)
for _bytes, _class in ((range(65, 91), LETTERS_UPPER), (range(97, 123), LETTERS_LOWER), (range(48, 58), DIGITS), (b".,;:'\"()-", MARKS), (b"\t\n\v\f\r ", SPACES), (range(128, 256), HIGH)):
    BYTE_CLASS[list(_bytes)] = _class
FEATURES = ("upper", "digits", "symbols", "marks", "repeats", "variety", "length of words", "short lines", "repeated lines", "size")


def text_features(text: str | None) -> np.ndarray:
    """Shares of character kinds, of repeated words and of short and repeated lines, and sizes, in the order of FEATURES."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(BYTE_CLASS[raw], minlength=7)
    words = text.split()
    lines = [x for x in text.split("\n") if x.strip()]
    visible, n_words, n_lines = max(1, len(raw) - kinds[SPACES]), max(1, len(words)), max(1, len(lines))
    return np.sqrt([
        kinds[LETTERS_UPPER] / visible,
        kinds[DIGITS] / visible,
        kinds[SYMBOLS] / visible,
        kinds[MARKS] / visible,
        sum(map(str.__eq__, words, words[1:])) / n_words,
        len(set(words)) / n_words,
        min(1.0, visible / n_words / 20),
        sum(len(x) < 40 for x in lines) / n_lines,
        1 - len(set(lines)) / n_lines if lines else 0,
        np.log1p(len(words)) / 20,
    ])


@dataclass(frozen=True)
class Strengths:
    """Texts with one label, gathered by strength: per group their number, mean strength, and sums of features and of products of two."""

    count: np.ndarray
    mean: np.ndarray
    sums: np.ndarray
    products: np.ndarray


def bradley_terry_step(good: Strengths, bad: Strengths, weights: np.ndarray, decay: float = 1e-4) -> np.ndarray:
    """Newton's step towards the weights with the least logistic loss over all pairs of a good and a bad text."""
    wrong = 1 / (1 + np.exp(np.clip(good.mean[:, None] - bad.mean, -30, 30)))
    slope = wrong * (1 - wrong)
    pairs = good.count.sum() * bad.count.sum()
    gradient = (wrong @ bad.count @ good.sums - good.count @ wrong @ bad.sums) / pairs - decay * weights
    mixed = good.sums.T @ slope @ bad.sums
    both = np.tensordot(slope @ bad.count, good.products, 1) + np.tensordot(good.count @ slope, bad.products, 1)
    step = np.linalg.solve((both - mixed - mixed.T) / pairs + decay * np.eye(len(weights)), gradient)
    return step * min(1.0, LONGEST_STEP / max(np.linalg.norm(step), 1e-12))


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.scale @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores in 0 to 1 of rows of features; texts at the threshold get ACCEPT."""
        return 1 / (1 + np.exp(-np.clip(self.strength(features) - self.threshold + np.log(ACCEPT / (1 - ACCEPT)), -30, 30)))


def _by_strength(examples: DataFrame, weights: np.ndarray) -> tuple[Strengths, Strengths]:
    """Good and bad examples gathered by strength; the number of groups is bounded, however many examples there are."""
    size = len(weights)
    left, right = np.triu_indices(size)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array(batch["x"].tolist()).reshape(-1, size)
            group = np.round(np.clip(x @ weights, -FARTHEST, FARTHEST) / GROUP_WIDTH).astype(int)
            keys, place = np.unique(group * 2 + batch["good"].to_numpy(int), return_inverse=True)
            values = np.hstack([np.ones((len(x), 1)), x, x[:, left] * x[:, right]])
            totals = np.column_stack([np.bincount(place, v, len(keys)) for v in values.T])
            yield pd.DataFrame({"key": np.repeat(keys, totals.shape[1]), "item": np.tile(np.arange(totals.shape[1]), len(keys)), "total": totals.ravel()})

    sums = examples.mapInPandas(add_up, "key long, item int, total double").groupBy("key", "item").agg(F.sum("total").alias("total")).toPandas()
    table = sums.pivot(index="key", columns="item", values="total")

    def gathered(good: int) -> Strengths:
        rows = table[table.index % 2 == good].to_numpy()
        count, totals = rows[:, 0], rows[:, 1 : size + 1]
        products = np.zeros((len(rows), size, size))
        products[:, left, right] = products[:, right, left] = rows[:, size + 1 :]
        return Strengths(count, totals @ weights / count, totals, products)

    return gathered(1), gathered(0)


def fit_quality(documents: DataFrame, labels: DataFrame, steps: int = 20) -> QualityModel:
    """Learn from every document of `documents` (doc_id, text) that has a label in `labels` (doc_id, quality).

    Unless both labels occur, every text is accepted alike.
    """
    size = len(FEATURES)
    labelled = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", (F.col("quality") > 0).alias("good"))
    # Features are taken before the join, so that it moves ten numbers per document and no texts.
    rows = stored(documents.select("doc_id", _features("text").alias("x")).join(labelled, "doc_id").select("good", "x"))
    columns = [F.col("x")[i] for i in range(size)]
    n, rejected, *moments = rows.agg(F.count("*"), F.count_if(~F.col("good")), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if rejected in (0, n):
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), -5.0)
    centre, scale = np.array(moments[:size]), np.array(moments[size:]) + 1e-6
    examples = rows.select("good", F.transform("x", lambda x, i: (x - _numbers(centre)[i]) / _numbers(scale)[i]).alias("x"))
    weights = np.zeros(size)
    for _ in range(steps):
        step = bradley_terry_step(*_by_strength(examples, weights), weights)
        weights = weights + step
        if np.linalg.norm(step) < 0.02 * np.linalg.norm(weights):
            break
    strength = F.aggregate(F.zip_with("x", _numbers(weights), lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    around = examples.agg(F.percentile_approx(strength, [(rejected - 0.5) / n, (rejected + 0.5) / n], RANKS)).first()[0]
    return QualityModel(centre, scale, weights, float(np.mean(around)))


def _numbers(values: np.ndarray) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _features(text: str):
    return F.pandas_udf(lambda texts: texts.map(text_features), "array<double>")(text)


def quality_scores(documents: DataFrame, model: QualityModel) -> DataFrame:
    """`documents` with `quality_score`, 0 to 1; a column of that name is replaced."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(t) for t in texts]).reshape(-1, len(FEATURES))))

    return documents.withColumn("quality_score", F.pandas_udf(score, "double")("text"))
