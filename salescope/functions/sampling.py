"""Repeatable keyed sampling.

``DataFrame.sample`` depends on how rows fall into partitions, so the same seed
picks different rows on a different layout. A keyed sample instead keeps a row
when a hash of (seed, key) falls below ``fraction * 2**32``: every copy of a key
is kept or dropped together and the result is the same on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_keep(key: str | Column, fraction: float, seed: int = 42) -> Column:
    """True when the first 8 hex digits of md5(str(seed) || key) are below fraction * 2^32."""
    col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(str(seed)), col))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return bucket < F.lit(float(fraction) * 2**32)
