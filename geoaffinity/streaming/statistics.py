"""Statistics of ingested posts, kept current by counting only the lines that are new.

Each batch of feed lines is parsed once and leaves its counts of every value
behind.  The statistics of all lines, of those that meet a condition and of
those that are kept in the end add up from these counts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoaffinity.operators.profile import merged_statistics, statistics_parts
from geoaffinity.plans.models import mark_spam
from geoaffinity.sources.feed import POST_COLUMNS, normalize_posts
from geoaffinity.streaming.batches import BatchTable
from geoaffinity.streaming.feed import read_feed_stream

PARTS = "figure string, value string, everything bigint, condition bigint, final bigint"


def parts_of(lines: DataFrame, predicate: str | None = None, spam_model: PipelineModel | None = None) -> DataFrame:
    """Counts of all lines, of those that meet ``predicate``, and of these without spam."""
    met = F.coalesce(F.expr(predicate), F.lit(False)) if predicate else F.lit(True)
    posts = normalize_posts(lines, keep_raw=True).select(*POST_COLUMNS, met.alias("met"))
    final = F.col("met")
    if spam_model:
        posts = mark_spam(posts, spam_model)
        final = final & F.col("id").isNotNull() & (F.col("is_spam") == 0)
    return statistics_parts(posts, {"everything": F.lit(True), "condition": F.col("met"), "final": final})


def start_statistics(spark: SparkSession, feed_dir: str, root: str, checkpoint: str, predicate: str | None = None,
                     spam_model: PipelineModel | None = None, available_now: bool = True, files_per_batch: int | None = None,
                     file_glob: str | None = None) -> StreamingQuery:
    """Count the feed's new lines into the table at ``root``; a restart neither loses nor repeats a batch."""
    def record(lines: DataFrame, batch: int) -> None:
        BatchTable(lines.sparkSession, root, PARTS).add(parts_of(lines, predicate, spam_model), batch)

    writer = read_feed_stream(spark, feed_dir, files_per_batch, file_glob).writeStream.option(
        "checkpointLocation", checkpoint).foreachBatch(record)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def feed_statistics(spark: SparkSession, root: str, rows: str = "final") -> DataFrame:
    """The statistics record so far of ``everything``, of the rows that met the ``condition`` or of the ``final`` ones."""
    return merged_statistics(BatchTable(spark, root, PARTS).read(), rows)


def compact_statistics(spark: SparkSession, root: str) -> None:
    """Write the counts of all batches as one."""
    table = BatchTable(spark, root, PARTS)
    table.replace(table.read().groupBy("figure", "value").agg(*[F.sum(c).alias(c) for c in ("everything", "condition", "final")]))
