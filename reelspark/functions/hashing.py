"""Deterministic hash buckets for splits and samples.

``randomSplit`` and ``sample`` depend on partitioning, so the same seed can
select different rows on another cluster.  A bucket computed from the row's
key does not: it is a pure function of the key and a salt.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(salt: str | int, *keys: str | Column, buckets: int = 1000) -> Column:
    """``int(md5(salt:key1:key2...)[:8], 16) % buckets`` as an int column."""
    parts = [F.lit(str(salt))] + [F.col(k) if isinstance(k, str) else k for k in keys]
    text = F.concat_ws(":", *[p.cast("string") for p in parts])
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
