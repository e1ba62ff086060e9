"""Repeatable per-row randomness.

``rand(seed)`` depends on partitioning, so a rerun on another cluster size
would change the numbers. Here a row's uniform draw is the first 8 hex digits
of an MD5 over the seed, a purpose tag and the row's key columns, divided by
2^32: the same inputs give the same draw under any partitioning or engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.numeric import col_of

_SCALE = float(2 ** 32)


def uniform_hash(seed: int, tag: str, *keys) -> Column:
    """A draw in ``[0, 1)`` determined by ``seed``, ``tag`` and the key values."""
    parts = [F.lit(str(seed)), F.lit(tag), *[F.coalesce(col_of(k).cast("string"), F.lit("")) for k in keys]]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_SCALE)


def factor(seed: int, tag: str, low: float, high: float, *keys) -> Column:
    """A multiplier in ``[low, high)`` determined by the seed, tag and keys."""
    return F.lit(low) + F.lit(high - low) * uniform_hash(seed, tag, *keys)
