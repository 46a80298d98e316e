"""Positions in a sorted order without funnelling a group through one task.

A window ``row_number()`` over a whole table, or over one hot group, sorts
that group in a single task.  ``ordered_positions`` instead range-partitions
and sorts the rows across all tasks, numbers rows inside each sorted
partition, and adds per-(partition, group) offsets computed from a small
count table, so a group of any size is numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoaffinity.session import cut_lineage


def ordered_positions(df: DataFrame, order: list[Column], groups: list[str] | None = None,
                      name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column: the row's rank within ``groups`` by ``order`` (a total order)."""
    groups = list(groups or [])
    keys = [F.col(g).asc() for g in groups] + order
    sorted_df = df.orderBy(*keys)
    # written once: counting and numbering must see the same partitions
    numbered = cut_lineage(sorted_df.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ))
    spans = numbered.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) if groups \
        else Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(
        "_pid", *groups, "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    o = offsets.select(F.col("_pid").alias("_opid"), *[F.col(g).alias("_o_" + g) for g in groups],
                       "_first", "_offset")
    cond = numbered["_pid"] == o["_opid"]
    for g in groups:
        cond = cond & numbered[g].eqNullSafe(o["_o_" + g])
    joined = numbered.join(o, cond, "inner").drop("_opid", *["_o_" + g for g in groups])
    return joined.withColumn(
        name, (F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("long")
    ).drop("_pid", "_mid", "_first", "_offset")


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    salt: Column | None = None, buckets: int = 64, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), ranked 1..k.

    Two stages so a large group is never sorted by one task: the top k of each
    (group, salt bucket) first, then the top k of those few candidates.
    """
    salt = salt if salt is not None else F.xxhash64(*df.columns)
    staged = df.withColumn("_salt", F.pmod(salt, F.lit(buckets)))
    first = staged.withColumn("_r", F.row_number().over(Window.partitionBy(*groups, "_salt").orderBy(*order))) \
        .where(F.col("_r") <= k).drop("_r", "_salt")
    return first.withColumn(name, F.row_number().over(Window.partitionBy(*groups).orderBy(*order))) \
        .where(F.col(name) <= k)
