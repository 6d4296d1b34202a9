"""Groups of vectors with a high cosine similarity, found by counting collisions of one-dimensional projections.

Similar vectors lie close together on every line that they are projected on; others do so on some lines only. Each vector
gets `LINES` projections. Vectors are compared within cells: those on the same sides of a few planes, for several sets of
planes, so that hardly any similar pair shares no cell. In a cell the vectors are sorted by one projection. Those in a
window around each vector are its candidates, and the other projections that also fall into such a window are counted. Pairs
with fewer collisions than all but one in a million similar pairs have are given up.

What the remaining pairs connect is compared whole: every pair of a group by its cosine, in double precision. This gives each
vector's number of links, and the links give the final groups. Equal vectors are compared once.

Large cells and groups are dealt into blocks, and each pair of blocks meets in one task, so no task grows with a group. The
number of comparisons in a group of similar but different vectors still is its size squared, as each link must be counted.

Vectors that are null, empty, zero or hold null or non-finite entries are linked with nothing, and so are vectors of different
widths. Repeated rows are vectors of their own. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginledger.llm.components import components
from marginledger.llm.storage import stored
from marginledger.llm.vectors import matrix, usable

LINES = 32
#: Vectors that a cell holds about; rows of a block and of a task.
CELL, BLOCK, TASK = 64, 1024, 20_000
#: Similar pairs that share no cell, and similar pairs with fewer collisions than asked for.
NO_CELL, TOO_FEW = 1e-3, 1e-6
#: Half a window, in standard deviations of the distance between projections of just similar vectors, and projections' steps
#: in that half. The line that a cell is sorted by has a wider window.
WINDOW, STEPS, SORTED_WINDOW = 2.5, 16, 4.0
#: Pairs that are compared at once.
PAIRS = 1_000_000


def fewest_collisions() -> int:
    """The number of lines, of those not sorted by, on which all but TOO_FEW of the similar pairs collide at least."""
    inside, lines = math.erf(WINDOW / 2**0.5), LINES - 1
    below, hits = 0.0, 0
    while True:
        below += math.comb(lines, hits) * inside**hits * (1 - inside) ** (lines - hits)
        if below > TOO_FEW:
            return hits
        hits += 1


def planes(vectors: int, cosine: float) -> tuple[int, int]:
    """The number of planes of a cell, and how many sets of planes are needed."""
    sides = min(max(round(math.log2(max(vectors, 1) / CELL)), 1), 30)
    together = (1 - math.acos(cosine) / math.pi) ** sides
    return sides, math.ceil(math.log(NO_CELL) / math.log(1 - together))


def located(vectors: DataFrame, sides: int, sets: int, cosine: float) -> DataFrame:
    """id, v, digest (null for a vector that is linked with nothing), lines (projections in steps) and cells."""
    kind = vectors.schema["id"].dataType.simpleString()
    step = WINDOW / STEPS * (2 - 2 * cosine) ** 0.5

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, lines, cells = ([None] * len(batch) for _ in range(3))
            for width in set(usable(batch["v"])[0].tolist()) - {0}:
                rows, entries = matrix(batch["v"], width)
                filled = entries.any(1)
                rows, entries = rows[filled], entries[filled]
                unit = units(entries)
                draw = np.random.default_rng(width)
                on_lines = np.clip(np.rint(unit @ draw.normal(size=(width, LINES)) / step), -(2**15), 2**15 - 1).astype(np.int16)
                side = (unit @ draw.normal(size=(width, sets * sides)) > 0).reshape(-1, sets, sides) @ (1 << np.arange(sides))
                for row, vector, line, cell in zip(rows.tolist(), entries, on_lines, side, strict=True):
                    digests[row], lines[row], cells[row] = xxhash.xxh3_128_digest((vector + 0.0).tobytes()), line.tobytes(), cell
            yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], pa.array(digests, pa.binary()), pa.array(lines, pa.binary()), pa.array(cells, pa.list_(pa.int32()))], ["id", "v", "digest", "lines", "cells"])

    return vectors.mapInArrow(locate, f"id {kind}, v {vectors.schema['v'].dataType.simpleString()}, digest binary, lines binary, cells array<int>")


def units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in the same directions."""
    scaled = vectors / np.abs(vectors).max(1)[:, None]
    return scaled / np.linalg.norm(scaled, axis=1)[:, None]


def dealt(rows: DataFrame, group: Column, expected: int) -> DataFrame:
    """`rows`, about `expected` ones, with the task that compares them: `task`, `group`, and `block`, `i` and `j`.

    A group of at most BLOCK rows is compared in one task, with others. A larger one is dealt into blocks, and a row is
    repeated for each block that its own meets.
    """
    grouped = rows.withColumn("group", group)
    large = grouped.groupBy("group").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("size") / BLOCK), F.lit(1)).cast("int")
    placed = grouped.join(large, "group", "left").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("digest"), "blocks").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
    tasks = F.lit(max(-(-expected // TASK), 1))
    task = F.when(F.col("blocks") == 1, F.pmod("group", tasks)).otherwise(F.xxhash64("group", "i", "j"))
    return met.withColumn("task", task).drop("size", "blocks", "other")


def least_connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least index that each of n rows is connected with through the pairs (a, b)."""
    label = np.arange(n)
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        label = label[label]
    return label


def colliding_pairs(group: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of a group that lie in each other's windows on enough lines."""
    reach, fewest = int(STEPS * SORTED_WINDOW / WINDOW) + 1, fewest_collisions()
    order = np.lexsort((lines[:, 0], group))
    place = np.unique(group[order], return_inverse=True)[1] * 2**18 + lines[order, 0]
    after = np.searchsorted(place, place + reach, "right") - np.arange(len(place)) - 1
    ends, found = np.cumsum(after), []
    for chunk in np.split(np.arange(len(place)), np.flatnonzero(np.diff(ends // PAIRS)) + 1):
        many = after[chunk]
        first = np.repeat(chunk, many)
        second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(many) - many, many)
        first, second = order[first], order[second]
        for at in range(1, LINES, 8):
            hits = (np.abs(lines[first, at : at + 8] - lines[second, at : at + 8]) <= STEPS + 1).sum(1, dtype=np.int16)
            total = hits if at == 1 else total + hits
            # The lines that are left can't make up for more misses.
            able = total + max(LINES - at - 8, 0) >= fewest
            first, second, total = first[able], second[able], total[able]
        found.append((first, second))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def candidates(task: pd.DataFrame) -> pd.DataFrame:
    """What colliding pairs of a task's cells connect, as stars."""
    digests, row = np.unique(task["digest"].to_numpy(), return_inverse=True)
    a, b = colliding_pairs(task["group"].to_numpy(), np.frombuffer(b"".join(task["lines"]), np.int16).reshape(-1, LINES).astype(np.int32))
    label = least_connected(len(digests), row[a], row[b])
    tied = np.flatnonzero(label != np.arange(len(label)))
    return pd.DataFrame({"a": digests[tied], "b": digests[label[tied]]})


def confirmed(task: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Per row, the vectors that it is linked with in this task, and the least digest that they connect it with."""
    task = task.sort_values(["group", "digest"], ignore_index=True)
    links, least = np.zeros(len(task), np.int64), np.arange(len(task))
    copies, block = task["copies"].to_numpy(), task["block"].to_numpy()
    starts = np.flatnonzero(task["group"].diff().to_numpy() != 0)
    for start, end in zip(starts, [*starts[1:], len(task)], strict=True):
        vectors, own = units(np.stack(task["v"].iloc[start:end].to_numpy()).astype(float)), block[start:end]
        near = vectors @ vectors.T >= cosine
        np.fill_diagonal(near, False)
        if task["i"].iloc[start] != task["j"].iloc[start]:
            near &= own[:, None] != own
        links[start:end] = near @ copies[start:end]
        least[start:end] = start + least_connected(end - start, *np.nonzero(np.triu(near)))
    return pd.DataFrame({"a": task["digest"], "b": task["digest"].to_numpy()[least], "links": links})


def similar_vectors(vectors: DataFrame, id_column: str, vector_column: str, cosine: float = 0.95) -> DataFrame:
    """id, n_links (other rows whose vectors have a cosine of at least `cosine`) and component_id (the least id that links
    connect it with, itself included) for each row of `vectors`."""
    given = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("v"))
    n = given.count()
    sides, sets = planes(n, cosine)
    all_rows = stored(located(given, sides, sets, cosine))
    linkable = all_rows.where("digest IS NOT NULL")
    classes = stored(linkable.groupBy("digest").agg(F.count("*").alias("copies"), *[F.any_value(c).alias(c) for c in ("v", "lines", "cells")]).withColumn("width", F.size("v")))

    placed = classes.select("digest", "lines", "width", F.posexplode("cells").alias("set", "cell"))
    in_cells = dealt(placed, F.xxhash64("set", "cell", "width"), n * sets).select("task", "group", "digest", "lines")
    likely = components(stored(in_cells.groupBy("task").applyInPandas(candidates, "a binary, b binary")))

    # A component's least member has no row of its own there.
    likely = likely.unionByName(likely.select(F.col("component").alias("node"), "component").distinct())
    members = classes.select("digest", "copies", "v").join(likely, F.col("digest") == F.col("node"))
    compared = dealt(members, F.xxhash64("component"), n).select("task", "group", "digest", "copies", "v", "block", "i", "j")
    links = stored(compared.groupBy("task").applyInPandas(lambda task: confirmed(task, cosine), "a binary, b binary, links long"))
    counted = links.groupBy(F.col("a").alias("digest")).agg(F.sum("links").alias("links"))
    groups = components(links.where("a <> b").select("a", "b")).select(F.col("node").alias("digest"), "component")

    known = classes.select("digest", "copies").join(counted, "digest", "left").join(groups, "digest", "left")
    named = all_rows.select("id", "digest").join(known, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    first = named.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("first"))
    result = named.join(first, "component", "left")
    others = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    return result.select(F.col("id").alias(id_column), others.cast("long").alias("n_links"), F.coalesce("first", "id").alias("component_id"))
