"""Areas followed from one month to the next by the surface that they share.

Only areas around the same spot are compared: each lies in a few square cells
of about its own size, and meets larger areas in cells of theirs.  Whether two
areas share a surface is decided on whole micro-degrees, so touching edges
never count.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from geoaffinity.session import cut_lineage

# Executors get these functions by value, so they need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def edges(polygon: list[tuple]) -> list[tuple]:
    return list(zip(polygon, polygon[1:] + polygon[:1]))


def left_of(a: tuple, b: tuple, p: tuple):
    """Positive if ``p`` lies left of the line from ``a`` to ``b``, 0 on it."""
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def surface(polygon: list[tuple]) -> float:
    return sum(a[0] * b[1] - a[1] * b[0] for a, b in edges(polygon)) / 2


def overlap(one: list[tuple], other: list[tuple]) -> float:
    """Shared surface by that of the union, for convex polygons with whole-number corners, counter-clockwise."""
    for p, q in ((one, other), (other, one)):
        if any(all(left_of(a, b, c) <= 0 for c in q) for a, b in edges(p)):
            return 0.0  # an edge has the whole other polygon on its outer side
    x, y = one[0]
    one, other = ([(p[0] - x, p[1] - y) for p in polygon] for polygon in (one, other))
    shared = one
    for a, b in edges(other):
        cut = []
        for p, q in edges(shared):
            at_p, at_q = left_of(a, b, p), left_of(a, b, q)
            if at_p >= 0:
                cut.append(p)
            if at_p * at_q < 0:
                t = at_p / (at_p - at_q)
                cut.append((p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])))
        shared = cut
    common = max(surface(shared), sys.float_info.min)
    return common / (surface(one) + surface(other) - common)


@F.pandas_udf(DoubleType())
def overlaps(xs: pd.Series, ys: pd.Series, next_xs: pd.Series, next_ys: pd.Series) -> pd.Series:
    return pd.Series([overlap(list(zip(a.tolist(), b.tolist())), list(zip(c.tolist(), d.tolist())))
                      for a, b, c, d in zip(xs, ys, next_xs, next_ys)], dtype="float64")


def meeting_cells(areas: DataFrame) -> DataFrame:
    """``cluster`` with the cells that its bounding box touches, in its own size (``own``) and in all larger ones in use."""
    longest = F.greatest(F.array_max("xs") - F.array_min("xs"), F.array_max("ys") - F.array_min("ys")) + 1
    sized = areas.withColumn("size_level", F.ceil(F.log2(longest)).cast("int"))
    levels = sorted(r.size_level for r in sized.select("size_level").distinct().collect())  # powers of two, so about thirty
    spread = sized.withColumn("level", F.explode(F.array(*[F.lit(v) for v in levels]).cast("array<int>"))).where("level >= size_level")

    def cells(corner: str) -> Column:
        low, high = (F.call_function("shiftright", f(corner), F.col("level")) for f in (F.array_min, F.array_max))
        return F.explode(F.sequence(low, high))

    return spread.withColumn("cx", cells("xs")).withColumn("cy", cells("ys")).select(
        "place_id", "at", "cluster", "level", "cx", "cy", (F.col("level") == F.col("size_level")).alias("own"))


def area_shifts(scored: DataFrame, hulls: DataFrame) -> DataFrame:
    """Areas of consecutive months that share a surface, and those without a successor or a predecessor.

    ``scored`` has ``place_id, year, month, cluster, categories`` (ranked, the
    same ones for every area), ``hulls`` the corners ``xs``, ``ys`` of each
    ``cluster``.  An area that splits or merges has a row for each match.
    """
    areas = cut_lineage(scored.join(hulls.select("cluster", "xs", "ys"), "cluster").select(
        "place_id", (F.col("year") * 12 + F.col("month") - 1).alias("at"), "cluster", "categories", "xs", "ys"))
    cells = meeting_cells(areas)
    later = cells.select("place_id", (F.col("at") - 1).alias("at"), "level", "cx", "cy", F.col("cluster").alias("next_cluster"),
                         F.col("own").alias("next_own"))
    near = cells.join(later, ["place_id", "at", "level", "cx", "cy"]).where("own or next_own").select("cluster", "next_cluster").distinct()
    following = areas.select(*[F.col(c).alias("next_" + c) for c in ("cluster", "categories", "xs", "ys")])
    met = near.join(areas, "cluster").join(following, "next_cluster").withColumn("overlap", overlaps("xs", "ys", "next_xs", "next_ys"))
    by_name = F.zip_with(F.array_sort("categories"), F.array_sort("next_categories"), lambda old, new: F.struct(
        old["category"].alias("category"), (new["score"] - old["score"]).alias("change")))
    lasting = cut_lineage(met.where("overlap > 0").select(
        "place_id", "at", "cluster", "next_cluster", "overlap", F.col("categories")[0]["category"].alias("category"),
        F.col("next_categories")[0]["category"].alias("next_category"), by_name.alias("changes")))
    leading = F.col("categories")[0]["category"]
    ended = areas.join(lasting, "cluster", "left_anti").select("place_id", "at", "cluster", leading.alias("category"))
    new = areas.withColumnRenamed("cluster", "next_cluster").join(lasting, "next_cluster", "left_anti").select(
        "place_id", (F.col("at") - 1).alias("at"), "next_cluster", leading.alias("next_category"))
    rows = lasting.unionByName(ended, allowMissingColumns=True).unionByName(new, allowMissingColumns=True)
    return rows.select("place_id", F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"),
                       "cluster", "next_cluster", "overlap", "category", "next_category", "changes")
