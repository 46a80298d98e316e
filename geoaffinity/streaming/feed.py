"""Streaming post ingestion and monthly place activity over the captured feed.

Both queries read feed files (``captured_at``, ``line``) with a fixed schema as
a stream; the checkpoint folder records which files each micro-batch took, so
a restart neither loses nor repeats a line.

* ``start_ingest`` appends flat posts to a Parquet table partitioned by
  year/month/day/hour through the file sink, whose commit log makes each
  micro-batch land exactly once.  Late lines land in the partition of their
  creation hour; posts without a time land in the null partition.
* ``start_monthly`` keeps per (place, year, month, user) counts in the state
  store (no watermark: however late a line arrives it is counted in its
  creation month) and writes each micro-batch's updated keys to a folder named
  by batch id, so a replayed batch overwrites its own output.  ``monthly_result``
  reads the latest value of every key and aggregates posts and distinct users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geoaffinity.sources.feed import POST_COLUMNS, normalize_posts, quarantine

FEED_SCHEMA = T.StructType([
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])
PARTITIONS = ["year", "month", "day", "hour"]


def read_feed_stream(spark: SparkSession, feed_dir: str, files_per_batch: int | None = None,
                     file_glob: str | None = None) -> DataFrame:
    """Feed files under ``feed_dir`` (optionally only names matching ``file_glob``), oldest first."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(feed_dir)


def by_hour(posts: DataFrame) -> DataFrame:
    """Posts of an hour meet in one writer task, unless their size asks for several (a busy hour, lines without a time)."""
    return posts.hint("rebalance", *PARTITIONS)


def start_ingest(spark: SparkSession, feed_dir: str, output: str, checkpoint: str,
                 available_now: bool = True, files_per_batch: int | None = None,
                 file_glob: str | None = None) -> StreamingQuery:
    posts = normalize_posts(read_feed_stream(spark, feed_dir, files_per_batch, file_glob))
    posts = by_hour(posts)
    writer = (posts.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
              .partitionBy(*PARTITIONS).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_quarantine(spark: SparkSession, feed_dir: str, output: str, checkpoint: str,
                     available_now: bool = True, files_per_batch: int | None = None,
                     file_glob: str | None = None) -> StreamingQuery:
    """Keep the feed lines that are not posts, with their reason, in a Parquet table (exactly once)."""
    rows = quarantine(read_feed_stream(spark, feed_dir, files_per_batch, file_glob))
    writer = (rows.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def quarantine_counts(spark: SparkSession, output: str) -> DataFrame:
    """Lines that are not posts, counted by reason."""
    return spark.read.parquet(output).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def read_posts_table(spark: SparkSession, output: str) -> DataFrame:
    """The ingested post table in post-column order (the file sink's log lists committed files)."""
    return spark.read.parquet(output).select(*POST_COLUMNS)


def _monthly_updates(feed: DataFrame) -> DataFrame:
    posts = normalize_posts(feed)
    dated = posts.where(F.col("place_id").isNotNull() & F.col("created_timestamp").isNotNull())
    return dated.groupBy("place_id", "year", "month", "user_id").agg(F.count(F.lit(1)).alias("posts"))


def start_monthly(spark: SparkSession, feed_dir: str, output: str, checkpoint: str,
                  available_now: bool = True, files_per_batch: int | None = None,
                  file_glob: str | None = None) -> StreamingQuery:
    counts = _monthly_updates(read_feed_stream(spark, feed_dir, files_per_batch, file_glob))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{output}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_result(spark: SparkSession, output: str) -> DataFrame:
    """posts and distinct non-null users per (place_id, year, month), from the latest key values."""
    updates = spark.read.parquet(output)
    latest = updates.groupBy("place_id", "year", "month", "user_id").agg(
        F.max_by("posts", "batch_id").alias("posts"))
    return latest.groupBy("place_id", "year", "month").agg(
        F.sum("posts").cast("long").alias("posts"), F.count("user_id").alias("users"))
