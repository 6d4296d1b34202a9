"""Packing documents into training sequences of a fixed number of tokens.

A document's tokens, closed by an end token, form one piece; only a longer one is cut, into full pieces and a rest.
Pieces are placed by the sum-of-squares rule: where the squared counts of open sequences per remaining gap become
smallest. This avoids many sequences with the same gap, which later pieces could hardly fill. A new sequence is opened
only for a piece that fits nowhere. Pieces come in order of falling length.

Pieces are dealt by a hash into groups that fill about `GROUP_SEQUENCES` sequences; each group is packed on its own, so
memory is bounded and at most a few sequences per group are left partly filled. Null and empty texts give one piece that
holds the end token only. Rows with an equal doc_id are documents of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginledger.llm.bpe import lower_case_vocabulary
from marginledger.llm.storage import release_memory, stored

GROUP_SEQUENCES = 4096
NEVER = np.iinfo(np.int64).max


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each length (1 to capacity), placed in the given order."""
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, np.int64)
    sequence, offset, n_sequences = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        # A sequence more with a gap adds twice its count plus one to the sum of squares, one less takes off twice its count
        # less one. Full sequences do not count. The last entry stands for a new sequence, which is the last resort.
        change = 2 * (counts[: capacity - length + 1] - counts[length:]) + 2
        change[0] = 1 - 2 * counts[length]
        change[counts[length:] == 0] = NEVER
        change[-1] = NEVER - 1
        left = int(change.argmin())
        gap = left + length
        if open_by_gap[gap]:
            place = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            place, n_sequences = n_sequences, n_sequences + 1
        sequence[i], offset[i] = place, capacity - gap
        if left:
            open_by_gap[left].append(place)
            counts[left] += 1
    return sequence, offset


def token_pieces(documents: DataFrame, path: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of `documents` (doc_id, text): doc_id, piece, start, length and the CRC-32 of its ids.

    `path` is a vocabulary file for lower-cased words that every executor can open.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = lower_case_vocabulary(path).encode_all, end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"]), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            del batch, rows
            release_memory()

    # As text, since pandas would turn whole numbers beside a null into floats.
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, "doc_id string, piece int, start long, length long, ids_crc32 long").withColumn("doc_id", F.col("doc_id").cast(kind))


def packed_pieces(documents: DataFrame, path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """`token_pieces` with the sequence that each piece is in and its offset there; sequences have no holes."""
    pieces = stored(token_pieces(documents, path, capacity, end_id))
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = -(-total // (capacity * GROUP_SEQUENCES))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequence, offset = sum_of_squares(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=sequence * groups + group["group"].iloc[0], offset=offset).drop(columns="group")

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(max(groups, 1)))).withColumn("doc_id", F.col("doc_id").cast("string"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in dealt.drop("group").schema)
    placed = dealt.groupBy("group").applyInPandas(place, f"{kinds}, sequence_id long, offset long")
    return placed.withColumn("doc_id", F.col("doc_id").cast(pieces.schema["doc_id"].dataType))
