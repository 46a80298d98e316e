"""Stored tables that follow the feed: any order of arrival, stops, reruns and late deletions give the same result."""

from __future__ import annotations

import collections
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from geoaffinity.operators.spatial import nearest_distance_profile
from geoaffinity.plans import areas as area_plans
from geoaffinity.plans import posts, streams
from geoaffinity.sources.feed import normalize_posts
from geoaffinity.sources.tables import read_table
from geoaffinity.streaming import activity, current, distances
from geoaffinity.streaming.batches import BatchTable
from geoaffinity.streaming.feed import FEED_SCHEMA
from tests.compare import assert_same, duck, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_posts_match_expected_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(streams.current_posts(spark, data_dir), duck(data_dir), posts.CURRENT_POSTS_SQL)


def line(post: int, text: str) -> str:
    return json.dumps({"id": post, "text": text})


def feed_of(spark, *rows):
    """Made-up feed lines, captured in the given minute."""
    return spark.createDataFrame(list(rows), "minute int, line string").select(
        F.timestamp_seconds(F.col("minute") * 60).alias("captured_at"), "line")


def test_updates_report_what_changed_and_remember_deletions(spark, scratch):
    gone = json.dumps({"delete": {"status": {"id": 3}}})
    first = feed_of(spark, (1, line(1, "one")), (1, line(2, "two")), (9, gone), (1, "{broken"))
    assert current.update_posts(spark, scratch, first, 0) == {"added": 2, "replaced": 0, "removed": 0}
    second = feed_of(spark, (2, line(1, "newer")), (0, line(2, "older")), (5, line(3, "deleted before it came")), (5, line(4, "b")), (5, line(4, "a")))
    want = {"added": 1, "replaced": 1, "removed": 0}
    assert current.update_posts(spark, scratch, second, 1) == want
    assert current.update_posts(spark, scratch, second, 1) == want  # tried again after a stop
    third = feed_of(spark, (6, json.dumps({"delete": {"status": {"id": 1}}})), (6, json.dumps({"delete": {"status": {"id": 77}}})))
    assert current.update_posts(spark, scratch, third, 2) == {"added": 0, "replaced": 0, "removed": 1}
    rows = {r.id: r.tweet for r in current.current_posts(spark, scratch).collect()}
    assert rows == {2: "two", 4: "b"}
    current.compact_posts(spark, scratch)
    assert current.update_posts(spark, scratch, second, 1) == want
    assert current.update_posts(spark, scratch, feed_of(spark, (9, line(1, "never again"))), 3)["added"] == 0
    assert {r.id: r.tweet for r in current.current_posts(spark, scratch).collect()} == rows


def test_a_batch_without_its_log_line_does_not_count(spark, scratch):
    table = BatchTable(spark, scratch, "x int")
    assert table.read().count() == 0
    spark.range(5).selectExpr("int(id) x").write.parquet(scratch + "/rows-0-stopped")
    table.add(spark.createDataFrame([(7,)], "x int"), 0)
    table.add(spark.createDataFrame([(8,)], "x int"), 0)
    assert [r.x for r in table.read().collect()] == [7]


def write_in_parts(spark, data_dir: str, folder: str, parts: list[int]) -> None:
    """The feed's lines dealt at random over files, some of which are written later than others."""
    rows = read_table(spark, data_dir, "post_feed").withColumn("part", F.pmod(F.xxhash64("line", "captured_at"), F.lit(4)))
    for part in parts:
        rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(folder)


def test_arrival_in_parts_with_restarts_changes_nothing(spark, small_dir, scratch):
    feed, root = scratch + "/feed", scratch + "/state"
    areas = spark.createDataFrame([(p, i, [-180_000_000, 180_000_000, 180_000_000, -180_000_000], [-90_000_000, -90_000_000, 90_000_000, 90_000_000])
                                   for i, p in enumerate(r[0] for r in streams.clusters(spark, small_dir).select("place_id").distinct().collect())],
                                  "place_id string, cluster bigint, xs array<bigint>, ys array<bigint>")
    areas.write.parquet(scratch + "/areas")
    for parts in ([2, 0], [3], [1]):
        write_in_parts(spark, small_dir, feed, parts)
        current.start_current_posts(spark, feed, root + "/posts", root + "/c1", files_per_batch=1).awaitTermination()
        activity.start_area_activity(spark, feed, scratch + "/areas", root + "/areas", root + "/c2", files_per_batch=1).awaitTermination()
    assert spark_rows(current.current_posts(spark, root + "/posts")) == spark_rows(streams.current_posts(spark, small_dir))
    every = normalize_posts(read_table(spark, small_dir, "post_feed")).where(
        "place_id is not null and location_geometry like 'POINT%' and created_timestamp is not null")
    want = every.join(areas, "place_id").groupBy("place_id", "cluster", F.to_date("created_timestamp").alias("day")).agg(
        F.count_distinct("id").alias("posts"), F.count_distinct("user_id").alias("users"))
    assert spark_rows(activity.area_activity(spark, root + "/areas")) == spark_rows(want)
    activity.compact_activity(spark, root + "/areas")
    assert spark_rows(activity.area_activity(spark, root + "/areas")) == spark_rows(want)
    assert spark.read.schema(FEED_SCHEMA).parquet(feed).count() == read_table(spark, small_dir, "post_feed").count()


def test_visits_equal_brute_force(spark):
    """Made-up overlapping polygons, one of them tiny, and points in, out, on edges and on corners."""
    rng = random.Random(6)
    areas = {1: [(-40, -30), (60, -10), (30, 70)], 2: [(0, 0), (50, 0), (50, 50), (0, 50)], 3: [(5, 5), (6, 5), (6, 6)],
             4: [(-900, -900), (900, -900), (900, 900), (-900, 900)]}
    df = spark.createDataFrame([("p", c, [x for x, _ in ring], [y for _, y in ring]) for c, ring in areas.items()],
                               "place_id string, cluster bigint, xs array<bigint>, ys array<bigint>")
    points = [(rng.randint(-70, 70), rng.randint(-70, 80)) for _ in range(1500)] + [p for ring in areas.values() for p in ring] + [(25, 0), (901, 0)]
    rows = [(i, i % 9 or None, "p", f"POINT ({x / 1e6:.6f} {y / 1e6:.6f})") for i, (x, y) in enumerate(points)]
    rows += [(9001, 1, "q", rows[0][3]), (9002, 1, None, rows[0][3]), (9003, 1, "p", None), rows[0]]
    posts_df = spark.createDataFrame(rows, "id bigint, user_id bigint, place_id string, location_geometry string").withColumn(
        "created_timestamp", F.timestamp_seconds(F.lit(86_399)))
    cells = activity.cover_areas(df)
    assert cells.groupBy("cluster").count().agg(F.max("count")).first()[0] <= 17 ** 2
    found = activity.visits_of(posts_df, cells, [r.level for r in cells.select("level").distinct().collect()])
    want = collections.Counter((c, i) for i, (x, y) in enumerate(points) for c, ring in areas.items() if all(
        (bx - ax) * (y - ay) - (by - ay) * (x - ax) >= 0 for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1])))
    assert collections.Counter((r.cluster, r.id) for r in found.collect()) == want


def test_every_area_is_at_least_as_busy_as_its_size(spark, data_root):
    small_dir = os.path.join(data_root, "sf0.01")  # the smallest with dense areas
    busy = {r.cluster: r.posts for r in streams.live_area_activity(spark, small_dir).groupBy("cluster").agg(F.sum("posts").alias("posts")).collect()}
    undated = {r.id for r in posts.posts(spark, small_dir).where("created_timestamp is null").select("id").collect()}
    labelled = streams.clusters(spark, small_dir)
    hulls = streams.cluster_hulls(labelled)
    members = collections.defaultdict(set)
    for r in labelled.join(hulls.select("cluster"), "cluster", "left_semi").collect():
        members[r.cluster].add(r.id)
    assert members and all(busy.get(c, 0) >= len(ids - undated) for c, ids in members.items())


def test_distances_follow_the_feed_in_any_order(spark, small_dir, scratch):
    feed, root = scratch + "/feed", scratch + "/table"
    for parts in ([3], [1, 0], [2]):
        write_in_parts(spark, small_dir, feed, parts)
        distances.start_distances(spark, feed, root, scratch + "/c", files_per_batch=1).awaitTermination()
    want = {r.id: r.distance for r in nearest_distance_profile(area_plans.points(spark, small_dir)).collect()}
    assert want and {r.id: r.distance for r in distances.current_distances(spark, root).collect()} == want
    distances.compact_distances(spark, root)
    assert {r.id: r.distance for r in distances.current_distances(spark, root).collect()} == want


def test_new_posts_shorten_stored_distances(spark, scratch):
    """Made-up posts: the first alone in its place, then a crowd on one spot, one far away and a repeated line."""
    def batch(number, *posts_at):
        lines = [json.dumps({"id": i, "place": {"id": "p"}, "coordinates": {"type": "Point", "coordinates": [x / 1e6, y / 1e6]}})
                 for i, x, y in posts_at]
        distances.update_distances(spark, scratch, feed_of(spark, *[(number, text) for text in lines]), number)

    seen = {}
    for number, rows in enumerate([[(1, 0, 0)], [(2, 900, -1200), (3, 9_000_000, 5)], [(1, 0, 0)],
                                   [(i, -30, 40) for i in range(4, 9)], [(9, 8_999_999, 5), (10, 899, -1200)]]):
        batch(number, *rows)
        batch(number, *rows)  # tried again after a stop
        seen.update({i: (x, y) for i, x, y in rows})
        want = {i: min((x - a) ** 2 + (y - b) ** 2 for j, (a, b) in seen.items() if j != i) for i, (x, y) in seen.items()} if len(seen) > 1 else {}
        got = {r.id: round((r.distance * 1e6) ** 2) for r in distances.current_distances(spark, scratch).collect()}
        assert got == want
