"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with equal sets of shingles form a class, which its least doc_id represents. Representatives whose SetSketch
registers agree in a band meet in a bucket. There the likely similarity of each pair is estimated from the registers, and
pairs that may be similar enough are confirmed on their full sets. Confirmed links are reduced to a spanning forest per
bucket, and these join up to components over the whole corpus.

Buckets of any size are compared whole: a large one is dealt into blocks, and each pair of blocks meets in one task.
Buckets with the same members count once.

Null and empty texts, and texts without a word, have an empty set and are linked with nothing. Texts with fewer words than
a shingle have their whole sequence as one. Rows with an equal doc_id are taken for the same document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginledger.llm.components import components
from marginledger.llm.set_sketch import BANDS, REGISTERS, ROWS, registers, shingles, similarity_estimates
from marginledger.llm.storage import release_memory, stored

#: Shingles and documents that a block of a bucket holds about.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 500_000, 500
#: How far an estimate may fall below the threshold before a pair is given up: five standard errors.
SLACK = 5 * (0.25 / REGISTERS) ** 0.5
#: Columns of the incidence matrix at a time.
COLUMNS = 4096


def sketches(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set, and its registers."""

    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), registers(s).tobytes()) for s in (shingles(t, size) for t in texts)]
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "registers"])
            release_memory()

    found = F.pandas_udf(sketch, "n_shingles long, digest binary, registers binary")("text")
    return documents.select("doc_id", found.alias("s")).select("doc_id", "s.*")


def linked(sets: list[np.ndarray], sketch: np.ndarray, percent: int) -> np.ndarray:
    """The least index that each set is connected with, by links of at least `percent` similarity."""
    sizes = np.array([len(s) for s in sets])
    label = np.arange(len(sets))
    _, column, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(label, sizes)
    common = shared[column] > 1
    # What a set shares with any other in the block bounds its similarity to each of them.
    able = np.flatnonzero(100 * np.bincount(row[common], minlength=len(sets)) >= percent * sizes)
    if len(able) < 2:
        return label
    near = np.zeros((len(able), len(able)), bool)
    for i, one in enumerate(able[:-1]):
        others = able[i + 1 :]
        others_fit = 100 * np.minimum(sizes[others], sizes[one]) >= percent * np.maximum(sizes[others], sizes[one])
        if others_fit.any():
            others_fit[others_fit] = similarity_estimates(sketch[[one]], sketch[others[others_fit]], sizes[[one]], sizes[others[others_fit]]) >= percent / 100 - SLACK
        near[i, i + 1 :] = others_fit
    place = np.full(len(sets), -1)
    place[able] = np.arange(len(able))
    keep = common & (place[row] >= 0)
    row, column = place[row[keep]], np.unique(column[keep], return_inverse=True)[1]
    both = np.zeros((len(able), len(able)), np.float32)
    for at in range(0, int(column.max()) + 1, COLUMNS):
        part = (column >= at) & (column < at + COLUMNS)
        incidence = np.zeros((len(able), COLUMNS), np.float32)
        incidence[row[part], column[part] - at] = 1
        both += incidence @ incidence.T
    union = sizes[able][:, None] + sizes[able] - both
    near &= 100 * both >= percent * union
    a, b = np.nonzero(near)
    while len(a) and (label[able[a]] != label[able[b]]).any():
        least = np.minimum(label[able[a]], label[able[b]])
        np.minimum.at(label, able[a], least)
        np.minimum.at(label, able[b], least)
    return label


def near_duplicate_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the least doc_id of its group, of each row of `documents` (doc_id, text).

    Two documents are linked if their sets of `size`-word shingles have a Jaccard similarity of at least `percent` / 100;
    a group is whatever links connect.
    """
    sketched = stored(sketches(documents, size))
    filled = sketched.where("n_shingles > 0")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("representative"))
    keys = [F.struct(F.xxhash64(F.lit(b), F.substring("registers", 2 * ROWS * b + 1, 2 * ROWS)).alias("bucket")) for b in range(BANDS)]
    banded = filled.join(classes.select(F.col("representative").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "n_shingles", F.inline(F.array(*keys)))
    banded = stored(banded)
    members = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.min("doc_id").alias("least"), F.sum("n_shingles").alias("total")]
    buckets = banded.groupBy("bucket").agg(*members).where("n > 1").groupBy("n", "x", "least", "total").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_DOCUMENTS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    placed = banded.join(buckets.select("bucket", blocks.alias("blocks")), "bucket").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: (o != F.col("block")) | (F.col("blocks") == 1))
    met = placed.select("doc_id", "bucket", "block", F.explode(others).alias("other")).select("doc_id", "bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def links(group: pd.DataFrame) -> pd.DataFrame:
        ids = np.sort(group["doc_id"].unique())
        texts = group.drop_duplicates("doc_id").sort_values("doc_id")["text"]
        sets = [shingles(t, size) for t in texts]
        label = linked(sets, np.array([registers(s) for s in sets]), percent)
        found = np.flatnonzero(label != np.arange(len(label)))
        return pd.DataFrame({"a": ids[found], "b": ids[label[found]]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    grouped = documents.select("doc_id", "text").join(met, "doc_id").groupBy("bucket", "i", "j")
    groups = components(stored(grouped.applyInPandas(links, f"a {kind}, b {kind}")))
    named = classes.join(groups, F.col("representative") == F.col("node"), "left").select(F.col("digest").alias("_digest"), F.coalesce("component", "representative").alias("_component"))
    joined = sketched.join(named, (F.col("digest") == F.col("_digest")) & (F.col("n_shingles") > 0), "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("_component", "doc_id").alias("component_id"))
