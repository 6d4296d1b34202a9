"""Join keys that keep NULL keys from piling up in one partition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of the stand-in values for NULL keys; ids never start with this control character.
_NULL_PREFIX = "\u0000"


def spread_null_key(key: Column, *spread_by: Column, buckets: int = 1024) -> Column:
    """``key``, or for a NULL key a stand-in that matches nothing and is spread over ``buckets`` values by a
    hash of ``spread_by``, so rows without a key neither join nor form one hot partition in a shuffle join."""
    bucket = F.pmod(F.xxhash64(*spread_by), F.lit(buckets)).cast("string")
    return F.coalesce(key, F.concat(F.lit(_NULL_PREFIX), bucket))


def rows_digest(*columns: str | Column) -> Column:
    """An aggregate that tells groups of rows apart: the sum of the rows' hashes, so order doesn't matter but repeats count.

    A hash passes over NULLs; the flags beside the values keep ('a', NULL) and (NULL, 'a') apart.
    """
    values = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.sum(F.xxhash64(*values, *[v.isNull() for v in values]).cast("decimal(20,0)")).cast("decimal(38,0)")
