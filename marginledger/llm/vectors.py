"""Rows of a vector column as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def usable(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The length of each vector, 0 for one that is null, empty or holds a null or non-finite entry; and the entries of
    all vectors of a length above 0, one after the other, in double precision."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    lengths[row[~np.isfinite(entries)]] = 0
    return lengths, entries[lengths[row] > 0]


def matrix(column: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose vectors are usable and `width` long, and these vectors."""
    lengths, entries = usable(column)
    fit = lengths == width
    return np.flatnonzero(fit), entries[np.repeat(fit, lengths)].reshape(-1, width)
