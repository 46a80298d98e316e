"""Seeded uniform draws that depend only on (seed, key), never on partitioning.

u(seed, key) = first 8 hex digits of md5(seed + ':' + key) as an unsigned
integer, divided by 2^32.  Equal keys get equal draws, so repeated documents are
kept or dropped together, and any engine with md5 can reproduce a sample.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_draw(seed, key: Column) -> Column:
    """Draw in [0, 1) for ``key`` under ``seed``; null key -> null draw."""
    digest = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
