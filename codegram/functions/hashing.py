"""Deterministic hashing: seeded shuffle keys, uniform draws and wide keys.

Random choices are replaced by hashes of stable row keys, so results do not
depend on partitioning, retries or the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shuffle_key(seed: int, id_col: Column) -> Column:
    """Lowercase hex MD5 of '<seed>:<id>'; ordering by it (ties by id) is the shuffle."""
    return F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))


def hex_prefix_bucket(hex_col: Column, digits: int) -> Column:
    """The first ``digits`` hex digits of a digest as an integer bucket."""
    return F.conv(F.substring(hex_col, 1, digits), 16, 10).cast("long")


def uniform(seed: int, *parts: Column) -> Column:
    """A value in [0, 1): the first 13 hex digits of md5('seed:p1:p2...') over 2^52."""
    text = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double") / F.lit(2.0**52)


def wide_key(col: Column) -> Column:
    """A 128-bit key of any value as a struct of two independent 64-bit hashes.

    Used to group by long arrays cheaply; a collision needs both halves to
    collide, which is negligible even at trillions of distinct values.
    """
    return F.struct(F.xxhash64(col).alias("h1"), F.xxhash64(F.lit(0x5BD1E995), col).alias("h2"))
