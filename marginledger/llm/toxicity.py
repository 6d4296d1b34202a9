"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only positive labels are trusted: a missing or zero label may just mean that nobody looked. The classifier minimises
the non-negative positive-unlabelled risk

    prior * E_toxic[loss(+)] + max(0, E_all[loss(-)] - prior * E_toxic[loss(-)])

where `prior` is the share of toxic documents in the corpus. Features are words and word beginnings, so that inflected
and compounded insults count as well.

Texts that are null or empty, or hold no known feature, get the score of a text without evidence, which is low. The
order and the number of equal rows do not change a row's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginledger.llm.storage import stored

WORDS = re.compile(r"[^\W\d_]+")
STEM = 4
#: Standard errors by which a feature must be more frequent in toxic texts than in all texts.
MIN_SURPLUS = 3.0


def text_features(text: str | None) -> set[str]:
    """Distinct lower-cased words, and the first letters of longer ones marked with `*`."""
    words = set(WORDS.findall(" ".join(set((text or "").lower().split()))))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def surplus(toxic, everywhere, n_toxic: int, n_all: int):
    """Standard errors by which a feature's share of toxic texts exceeds its share of all texts, from the counts of both."""
    return (toxic / n_toxic - everywhere / n_all) / ((everywhere / n_all + 1 / n_toxic) / n_toxic) ** 0.5


def fit_nnpu(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights, bias last, of the linear score with the least non-negative positive-unlabelled risk.

    Both matrices hold one row per text and one 0/1 column per feature. Adam on the whole sample; where the estimated
    risk of the clean class falls below zero, the step undoes that overfit instead.
    """
    toxic, unlabelled = (np.hstack([x, np.ones((len(x), 1))]).astype(np.float32) for x in (toxic, unlabelled))
    weights = np.zeros(toxic.shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        at_toxic, at_all = toxic @ weights, unlabelled @ weights
        clean_risk = np.logaddexp(0, at_all).mean() - prior * np.logaddexp(0, at_toxic).mean()
        as_clean = unlabelled.T @ _sigmoid(at_all) / len(unlabelled) - prior * (toxic.T @ _sigmoid(at_toxic)) / len(toxic)
        as_toxic = -prior * (toxic.T @ _sigmoid(-at_toxic)) / len(toxic)
        slope = -as_clean if clean_risk < 0 else as_toxic + as_clean
        slope[:-1] += decay * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        return float(_sigmoid(self.bias + sum(self.weights[f] for f in text_features(text) & self.weights.keys())))


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_toxic: int = 4000, max_unlabelled: int = 12000, max_features: int = 1024, prior: float | None = None) -> ToxicityModel:
    """Learn from `documents` (doc_id, text) and `labels` (doc_id, toxic).

    The sample holds at most `max_toxic` confirmed toxic documents and `max_unlabelled` documents of any kind, both
    chosen by a hash of doc_id, with their whole texts. `prior` defaults to the share of toxic rows among the labelled.
    Without a single toxic example every text scores 0.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
    if prior is None:
        prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    picked = [_by_hash(ids, limit).withColumn("confirmed", F.lit(flag)) for ids, limit, flag in ((known.where("toxic = 1"), max_toxic, True), (documents.where("doc_id IS NOT NULL"), max_unlabelled, False))]
    sample = stored(documents.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("confirmed", _features("text").alias("features")))
    sizes = {r["confirmed"]: r["n"] for r in sample.groupBy("confirmed").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(True) or not sizes.get(False) or not prior:
        return ToxicityModel({}, -30.0)

    count = {flag: F.count(F.when(F.col("confirmed") == flag, 1)) for flag in sizes}
    counts = sample.select("confirmed", F.explode("features").alias("feature")).groupBy("feature").agg(count[True].alias("toxic"), count[False].alias("all"))
    telling = counts.withColumn("surplus", surplus(F.col("toxic"), F.col("all"), sizes[True], sizes[False])).where(F.col("surplus") > MIN_SURPLUS)
    vocabulary = [r["feature"] for r in telling.orderBy(F.desc("surplus"), "feature").limit(max_features).collect()]
    index = {f: i for i, f in enumerate(vocabulary)}
    held = F.array_intersect("features", F.array(*map(F.lit, vocabulary))) if vocabulary else F.array().cast("array<string>")
    matrices = {flag: np.zeros((n, len(vocabulary)), np.float32) for flag, n in sizes.items()}
    seen = {True: 0, False: 0}
    for row in sample.select("confirmed", held.alias("held")).collect():
        matrices[row["confirmed"]][seen[row["confirmed"]], [index[f] for f in row["held"]]] = 1
        seen[row["confirmed"]] += 1
    *weights, bias = fit_nnpu(matrices[True], matrices[False], min(prior, 0.99)).tolist()
    return ToxicityModel(dict(zip(vocabulary, weights, strict=True)), bias)


def _by_hash(ids: DataFrame, limit: int) -> DataFrame:
    return ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def _features(text: str) -> Column:
    return F.pandas_udf(lambda texts: texts.map(lambda t: sorted(text_features(t))), "array<string>")(text)


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """`documents` with `toxicity`, the probability in 0 to 1 that the text is toxic; a column of that name is replaced."""
    score = F.pandas_udf(lambda texts: pd.Series([model.score(t) for t in texts], dtype="float64"), "double")
    return documents.withColumn("toxicity", score("text"))
