"""A table of live posts, kept true to the feed: newest capture of each post, none that was deleted.

The feed repeats posts with newer counts and names deleted ones, in any order.
What is known of a post id is its newest capture and whether a notice named it.
Both can be merged in any order, so every batch adds one row for each id it
mentions and reading merges them; a deletion is remembered before its post arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoaffinity.session import cut_lineage
from geoaffinity.sources.feed import flat_post_columns, parse_lines
from geoaffinity.streaming.batches import BatchTable
from geoaffinity.streaming.feed import read_feed_stream

KNOWN = """id bigint, deleted boolean, newest struct<
    captured_at: timestamp, line: string, tweet: string, lang: string, user_id: bigint, favorite_count: double,
    retweet_count: double, created_timestamp: timestamp, place_id: string, location_geometry: string>"""
COLUMNS = ["captured_at", "tweet", "lang", "user_id", "favorite_count", "retweet_count", "created_timestamp", "place_id",
           "location_geometry"]


def merge_known(known: DataFrame) -> DataFrame:
    """One row per id: the newest capture, equal times by the line's bytes, and whether any notice named it."""
    return known.groupBy("id").agg(F.max("newest").alias("newest"), F.max("deleted").alias("deleted"))


def read_changes(feed: DataFrame) -> DataFrame:
    """What feed lines say about each post id.

    A deletion notice is a JSON object without an integer id of its own and with
    one at ``delete.status.id``.
    """
    raw, line = F.col("raw"), F.col("line")
    notice = F.from_json(line, "delete struct<status: struct<id: bigint>>")["delete"]["status"]["id"]
    lines = parse_lines(feed).withColumn("named", F.when(raw.isNull() & F.json_object_keys(line).isNotNull(), notice))
    flat = lines.select("captured_at", "line", "named", *flat_post_columns(raw))
    post = F.when(F.col("id").isNotNull(), F.struct("captured_at", "line", *COLUMNS[1:]))
    return merge_known(flat.select(F.coalesce("id", "named").alias("id"), post.alias("newest"), F.col("named").isNotNull().alias(
        "deleted")).where("id is not null"))


def live_posts(known: DataFrame) -> DataFrame:
    """The posts of merged rows that no notice names."""
    return known.where("newest is not null and not deleted").select("id", *[F.col(f"newest.{c}") for c in COLUMNS])


def posts_table(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, root, KNOWN)


def current_posts(spark: SparkSession, root: str) -> DataFrame:
    """The live posts of the stored table."""
    return live_posts(merge_known(posts_table(spark, root).read()))


def update_posts(spark: SparkSession, root: str, feed: DataFrame, batch: int) -> dict[str, int]:
    """Bring the stored table up to date with newly arrived lines; returns posts ``added``, ``replaced`` and ``removed``.

    ``batch`` numbers the arrivals upwards.  A finished batch that comes again
    changes nothing and gives its first report.
    """
    table = posts_table(spark, root)
    finished = table.done(batch)
    if finished:
        return finished.report
    changes = cut_lineage(read_changes(feed))
    stamp = F.struct("newest.captured_at", "newest.line")
    old = table.read().join(changes.select("id"), "id", "left_semi").groupBy("id").agg(
        F.max(stamp).alias("before"), F.max("deleted").alias("was_deleted"))
    both = changes.select("id", stamp.alias("now"), "deleted", "newest").join(old, "id", "left")
    gone = F.coalesce("was_deleted", F.lit(False))
    was_live = F.coalesce(F.col("before.line").isNotNull() & ~gone, F.lit(False))
    is_live = (F.col("newest").isNotNull() | F.coalesce(F.col("before.line").isNotNull(), F.lit(False))) & ~gone & ~F.col("deleted")
    newer = F.col("newest").isNotNull() & (F.col("now") > F.col("before"))
    report = both.agg(F.count_if(is_live & ~was_live).alias("added"), F.count_if(is_live & was_live & newer).alias("replaced"),
                      F.count_if(was_live & ~is_live).alias("removed")).first().asDict()
    table.add(changes, batch, report)
    return report


def compact_posts(spark: SparkSession, root: str) -> None:
    """Merge what all batches wrote into one row per id, deletions included."""
    table = posts_table(spark, root)
    table.replace(merge_known(table.read()))


def start_current_posts(spark: SparkSession, feed_dir: str, root: str, checkpoint: str, available_now: bool = True,
                        files_per_batch: int | None = None, file_glob: str | None = None) -> StreamingQuery:
    """Keep the stored table true to the feed files as they arrive; a restart goes on where it stopped."""
    feed = read_feed_stream(spark, feed_dir, files_per_batch, file_glob)
    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda lines, batch: update_posts(lines.sparkSession, root, lines, batch))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
