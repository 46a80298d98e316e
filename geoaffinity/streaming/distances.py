"""How far posts are from their nearest neighbour, kept true while the feed arrives.

A new post gets its distance by a search from its own cell, and it shortens the
distance of each stored post that it lies nearer to than any before.  Distances
only ever shrink, so both are rows added to one table, and the smallest one of
a post holds.  The order of arrival changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoaffinity.operators.quadtree import degrees, nearest_squares
from geoaffinity.operators.spatial import distance_quantiles, post_points
from geoaffinity.session import cut_lineage
from geoaffinity.sources.feed import normalize_posts
from geoaffinity.streaming.batches import BatchTable
from geoaffinity.streaming.feed import read_feed_stream

DISTANCES = "place_id string, id bigint, xm bigint, ym bigint, d2 bigint"
COLUMNS = ["place_id", "id", "xm", "ym", "d2"]


def _latest(rows: DataFrame) -> DataFrame:
    """One row for each post; ``d2`` is null for a post that is alone in its place."""
    return rows.groupBy("place_id", "id", "xm", "ym").agg(F.min("d2").alias("d2"))


def shortened(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Rows of ``stored`` to which a ``fresh`` point is nearer than ``d2`` says, with the new ``d2``.

    A stored point is listed under the two to four cells that its distance
    touches, of a side that fits that distance.  Points with long distances lie
    far apart, so a cell lists few of them, however many new points it gets.
    """
    reach = F.ceil(F.sqrt(F.col("d2").cast("double"))).cast("long")
    # a post that was alone in its place is met by every new one there
    sized = stored.where("d2 is null or d2 > 0").withColumn("reach", reach).withColumn(
        "level", F.when(F.col("d2").isNotNull(), F.ceil(F.log2(2 * F.col("reach") + 1)).cast("int")).otherwise(-1))
    sized = cut_lineage(sized)
    levels = [r.level for r in sized.select("level").distinct().collect()]  # a power of two each, so about thirty at most

    def cell(value: Column) -> Column:
        return F.when(F.col("level") < 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftright", value, F.col("level")))

    def touched(name: str) -> Column:
        reach = F.coalesce("reach", F.lit(0))
        return F.explode(F.sequence(cell(F.col(name) - reach), cell(F.col(name) + reach)))

    listed = sized.withColumn("cx", touched("xm")).withColumn("cy", touched("ym"))
    new = fresh.select("place_id", F.col("xm").alias("x"), F.col("ym").alias("y")).distinct().withColumn(
        "level", F.explode(F.array(*[F.lit(v) for v in levels]).cast("array<int>")))
    new = new.withColumn("cx", cell(F.col("x"))).withColumn("cy", cell(F.col("y")))
    dx, dy = F.col("x") - F.col("xm"), F.col("y") - F.col("ym")
    met = listed.join(new, ["place_id", "level", "cx", "cy"]).withColumn("now", dx * dx + dy * dy)
    return met.where("d2 is null or now < d2").groupBy("place_id", "id", "xm", "ym").agg(F.min("now").alias("d2"))


def update_distances(spark: SparkSession, root: str, lines: DataFrame, batch: int) -> None:
    """Take one batch of feed ``lines`` into the table at ``root``; a batch that is tried again changes nothing.

    Posts that the table has already are skipped, and only places with new posts are read further.
    """
    table = BatchTable(spark, root, DISTANCES)
    if table.done(batch) is not None:
        return
    known = table.read()
    fresh = cut_lineage(post_points(normalize_posts(lines)).select("place_id", "id", "xm", "ym").join(
        known.select("id"), "id", "left_anti").select("place_id", "id", "xm", "ym"))
    stored = cut_lineage(_latest(known.join(fresh.select("place_id").distinct(), "place_id", "left_semi")))
    found = nearest_squares(stored.drop("d2").unionByName(fresh), 1, fresh).select("place_id", "id", "d2")
    table.add(fresh.join(found, ["place_id", "id"], "left").select(*COLUMNS).unionByName(shortened(stored, fresh)), batch)


def start_distances(spark: SparkSession, feed_dir: str, root: str, checkpoint: str, available_now: bool = True,
                    files_per_batch: int | None = None, file_glob: str | None = None) -> StreamingQuery:
    """Keep the table at ``root`` up to date with the feed; a restart neither loses nor repeats a post."""
    writer = read_feed_stream(spark, feed_dir, files_per_batch, file_glob).writeStream.option(
        "checkpointLocation", checkpoint).foreachBatch(lambda lines, batch: update_distances(lines.sparkSession, root, lines, batch))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_distances(spark: SparkSession, root: str) -> DataFrame:
    """Each post's ``distance`` in degrees to the nearest other one of its place so far."""
    rows = _latest(BatchTable(spark, root, DISTANCES).read()).where("d2 is not null")
    return rows.select("place_id", "id", degrees(F.col("d2")).alias("distance"))


def current_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Number and approximate quantiles of the distances of each place so far."""
    return distance_quantiles(current_distances(spark, root))


def compact_distances(spark: SparkSession, root: str) -> None:
    """Write the rows of all batches as one, a single row for each post."""
    table = BatchTable(spark, root, DISTANCES)
    table.replace(_latest(table.read()))
