"""Streaming queries run to completion over the feed table, with outputs in a fresh shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoaffinity.operators.hulls import cluster_hulls
from geoaffinity.plans.areas import clusters
from geoaffinity.plans.posts import POSTS_SQL
from geoaffinity.session import scratch_path
from geoaffinity.sources.tables import stream_path
from geoaffinity.streaming import activity, current, distances
from geoaffinity.streaming import feed as S


def ingest_posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "post-stream")
    feed = stream_path(data_dir, "post_feed")
    q = S.start_ingest(spark, feed, root + "/posts", root + "/checkpoint")
    bad = S.start_quarantine(spark, feed, root + "/quarantine", root + "/checkpoint-quarantine")
    q.awaitTermination()
    bad.awaitTermination()
    return S.read_posts_table(spark, root + "/posts")


def monthly_place_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "monthly-stream")
    q = S.start_monthly(spark, stream_path(data_dir, "post_feed"), root + "/updates", root + "/checkpoint")
    q.awaitTermination()
    return S.monthly_result(spark, root + "/updates")


def current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live posts of the feed: the newest capture of each, without those that were deleted."""
    root = scratch_path(spark, "current-posts")
    current.start_current_posts(spark, stream_path(data_dir, "post_feed"), root + "/table", root + "/checkpoint").awaitTermination()
    return current.current_posts(spark, root + "/table")


def live_area_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and users per day inside the polygon of each dense area, counted from the feed as a stream."""
    root = scratch_path(spark, "area-activity")
    cluster_hulls(clusters(spark, data_dir)).select("place_id", "cluster", "xs", "ys").write.parquet(root + "/areas")
    activity.start_area_activity(spark, stream_path(data_dir, "post_feed"), root + "/areas", root + "/visits",
                                 root + "/checkpoint").awaitTermination()
    return activity.area_activity(spark, root + "/visits")


def approx_distance_quantiles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of the distance to the nearest other post per place, from the feed as a stream: a guide for the clustering radius."""
    root = scratch_path(spark, "distances")
    distances.start_distances(spark, stream_path(data_dir, "post_feed"), root + "/table", root + "/checkpoint").awaitTermination()
    return distances.current_quantiles(spark, root + "/table")


# ---- expected-result SQL (DuckDB, session time zone UTC) ---------------------------------

MONTHLY_PLACE_STREAM_SQL = f"""
SELECT place_id, CAST(year(created) AS INTEGER) AS year, CAST(month(created) AS INTEGER) AS month,
       count(*) AS posts, count(DISTINCT user_id) AS users
FROM ({POSTS_SQL}) WHERE place_id IS NOT NULL AND created IS NOT NULL
GROUP BY ALL
"""
