"""Posts and users inside known areas, day by day, while the feed arrives.

The areas' polygons are covered by square cells, at most about a hundred for
each, so a post meets only areas around its own cell.  A cell that lies wholly
inside a polygon needs no further test; in the others the point is tested
against the polygon's edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoaffinity.functions.geometry import wkt_point_micro
from geoaffinity.session import cut_lineage
from geoaffinity.sources.feed import normalize_posts
from geoaffinity.streaming.batches import BatchTable
from geoaffinity.streaming.feed import read_feed_stream

VISITS = "place_id string, cluster bigint, day date, id bigint, user_id bigint"
# About how many cells a polygon's longer side is cut into, as a power of two.
SIDE_BITS = 3


def sides(x: Column, y: Column) -> Column:
    """For each edge of the polygon ``xs``, ``ys``: positive if the point lies left of it, 0 on its line."""
    n = F.size("xs")
    return F.transform(F.sequence(F.lit(1), n), lambda i: (
        (F.element_at("xs", i % n + 1) - F.element_at("xs", i)) * (y - F.element_at("ys", i))
        - (F.element_at("ys", i % n + 1) - F.element_at("ys", i)) * (x - F.element_at("xs", i))))


def cover_areas(areas: DataFrame) -> DataFrame:
    """The cells that touch each area, as ``level``, ``cx`` and ``cy``; ``inside`` marks those wholly within it.

    ``areas`` has ``place_id``, ``cluster`` and a convex polygon's corners in
    micro-degrees, counter-clockwise.  A cell's side is 2 ** ``level``.
    """
    low_x, low_y, high_x, high_y = F.array_min("xs"), F.array_min("ys"), F.array_max("xs"), F.array_max("ys")
    longest = F.greatest(high_x - low_x, high_y - low_y) + 1
    level = F.greatest(F.ceil(F.log2(longest)).cast("int") - SIDE_BITS, F.lit(0))
    boxes = areas.select("place_id", "cluster", "xs", "ys", level.alias("level"))

    def shift(value: Column) -> Column:
        return F.call_function("shiftright", value, F.col("level"))

    cells = boxes.withColumn("cx", F.explode(F.sequence(shift(low_x), shift(high_x)))).withColumn(
        "cy", F.explode(F.sequence(shift(low_y), shift(high_y))))
    left, below = (F.call_function("shiftleft", F.col(c), F.col("level")) for c in ("cx", "cy"))
    last = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("level")) - 1
    corners = F.array(*[sides(x, y) for x in (left, left + last) for y in (below, below + last)])
    cells = cells.withColumn("corners", corners)
    edges = F.sequence(F.lit(1), F.size("xs"))
    # a convex polygon and a cell are apart only if all corners lie beyond one edge
    apart = F.exists(edges, lambda i: F.forall("corners", lambda c: F.element_at(c, i) < 0))
    inside = F.forall("corners", lambda c: F.forall(c, lambda side: side >= 0))
    return cells.where(~apart).select("place_id", "cluster", "level", "cx", "cy", inside.alias("inside"),
                                      F.when(~inside, F.col("xs")).alias("xs"), F.when(~inside, F.col("ys")).alias("ys"))


def visits_of(posts: DataFrame, cells: DataFrame, levels: list[int]) -> DataFrame:
    """Distinct (area, UTC day, post, user) of post rows whose point lies in an area of their place or on its edge."""
    x, y = wkt_point_micro(F.col("location_geometry"), 1), wkt_point_micro(F.col("location_geometry"), 2)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_timestamp") / 86400).cast("int"))
    points = posts.select("place_id", "id", "user_id", day.alias("day"), x.alias("x"), y.alias("y")).dropna(
        subset=["place_id", "id", "day", "x", "y"]).withColumn("level", F.explode(F.array(*[F.lit(v) for v in levels]).cast("array<int>")))
    cell = [F.call_function("shiftright", F.col(c), F.col("level")).alias("c" + c) for c in ("x", "y")]
    met = points.select("*", *cell).join(cells, ["place_id", "level", "cx", "cy"])
    within = F.col("inside") | F.forall(sides(F.col("x"), F.col("y")), lambda side: side >= 0)
    return met.where(within).select("place_id", "cluster", "day", "id", "user_id").distinct()


def start_area_activity(spark: SparkSession, feed_dir: str, areas_path: str, root: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None,
                        file_glob: str | None = None) -> StreamingQuery:
    """Record visits to the areas stored at ``areas_path`` (``place_id``, ``cluster``, ``xs``, ``ys``) as the feed arrives.

    A restart neither loses nor repeats a batch; ``area_activity`` reads the result at any time.
    """
    cells = cut_lineage(cover_areas(spark.read.parquet(areas_path)))
    levels = [r.level for r in cells.select("level").distinct().collect()]  # a power of two each, so about thirty at most

    def record(lines: DataFrame, batch: int) -> None:
        table = BatchTable(lines.sparkSession, root, VISITS)
        table.add(visits_of(normalize_posts(lines), cells, levels), batch)

    writer = read_feed_stream(spark, feed_dir, files_per_batch, file_glob).writeStream.option(
        "checkpointLocation", checkpoint).foreachBatch(record)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def area_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``posts`` and ``users`` of each area and UTC day so far."""
    return BatchTable(spark, root, VISITS).read().groupBy("place_id", "cluster", "day").agg(
        F.count_distinct("id").alias("posts"), F.count_distinct("user_id").alias("users"))


def compact_activity(spark: SparkSession, root: str) -> None:
    """Write the visits of all batches as one, repeated ones once."""
    table = BatchTable(spark, root, VISITS)
    table.replace(table.read().distinct())
