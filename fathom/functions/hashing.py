"""Portable seeded hashing.

Reproducible shuffles, splits and draws must not depend on how rows are
partitioned, so they never use ``rand()`` or ``monotonically_increasing_id()``.
Instead a row's place in a shuffle is ``md5(seed ':' key ...)`` as a hex
string, which any SQL engine with ``md5`` and ``concat_ws`` reproduces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def portable_hash(seed, *keys) -> Column:
    """Hex md5 of ``seed:key1:key2...``; equal in Spark and DuckDB."""
    parts = [F.lit(str(seed))] + [_as_col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))


def hash_unit(seed, *keys) -> Column:
    """A uniform draw in [0, 1) from the first 52 bits of the portable hash."""
    h = portable_hash(seed, *keys)
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / float(16**13)


def hash_bucket(hex_hash: Column, n_buckets: int) -> Column:
    """Bucket 0..n_buckets-1 that is monotone in the hex hash's sort order."""
    top = F.conv(F.substring(hex_hash, 1, 8), 16, 10).cast("long")
    return F.floor(top * F.lit(n_buckets) / F.lit(float(1 << 32))).cast("int")
