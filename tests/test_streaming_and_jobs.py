"""Streaming ingestion survives restarts; the batch jobs write what they promise."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from geoaffinity.operators import catalog as C
from geoaffinity.plans import documents as DP
from geoaffinity.plans import posts as PP
from geoaffinity.plans import streams as SP
from geoaffinity.sources import feed as FD
from geoaffinity.streaming import feed as S
from geoaffinity.streaming import statistics as ST
from tests.compare import spark_rows


def split_feed(spark, small_dir, folder, parts=3):
    """Write the feed as ``parts`` files in capture order; returns their paths."""
    feed = spark.read.parquet(os.path.join(small_dir, "post_feed.parquet"))
    bounds = feed.selectExpr(f"percentile_approx(captured_at, array({', '.join(str((i + 1) / parts) for i in range(parts - 1))}))").first()[0]
    paths = []
    lo = None
    for i in range(parts):
        hi = bounds[i] if i < parts - 1 else None
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("captured_at") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("captured_at") <= F.lit(hi))
        path = os.path.join(folder, f"part{i}")
        feed.where(cond).coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
        lo = hi
    return paths


def move_in(src, dst_dir):
    """Publish one batch file into the watched folder (copy, as a producer would)."""
    import shutil

    for name in sorted(os.listdir(src)):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src, name), os.path.join(dst_dir, os.path.basename(src) + "-" + name))


def test_stream_ingest_restarts_without_loss_or_repeats(spark, small_dir, scratch):
    parts = split_feed(spark, small_dir, os.path.join(scratch, "parts"))
    watched = os.path.join(scratch, "feed")
    os.makedirs(watched)
    out, ckpt = os.path.join(scratch, "posts"), os.path.join(scratch, "ckpt")
    move_in(parts[0], watched)
    S.start_ingest(spark, watched, out, ckpt).awaitTermination()
    for p in parts[1:]:
        move_in(p, watched)
    S.start_ingest(spark, watched, out, ckpt, files_per_batch=1).awaitTermination()
    S.start_ingest(spark, watched, out, ckpt).awaitTermination()  # nothing new: nothing added
    got = spark_rows(S.read_posts_table(spark, out))
    want = spark_rows(PP.posts(spark, small_dir))
    assert got == want


def test_monthly_stream_restarts_and_counts_late_lines(spark, small_dir, scratch):
    parts = split_feed(spark, small_dir, os.path.join(scratch, "parts"))
    watched = os.path.join(scratch, "feed")
    os.makedirs(watched)
    out, ckpt = os.path.join(scratch, "monthly"), os.path.join(scratch, "ckpt")
    move_in(parts[0], watched)
    S.start_monthly(spark, watched, out, ckpt).awaitTermination()
    for p in parts[1:]:
        move_in(p, watched)
    S.start_monthly(spark, watched, out, ckpt, files_per_batch=1).awaitTermination()
    got = spark_rows(S.monthly_result(spark, out))
    posts = PP.posts(spark, small_dir).where("place_id is not null and created_timestamp is not null")
    want = spark_rows(posts.groupBy("place_id", "year", "month").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("users")))
    assert got == want


def test_ingest_job_writes_partitions_and_statistics(spark, small_dir, scratch):
    out, stats = os.path.join(scratch, "posts"), os.path.join(scratch, "stats")
    PP.ingest_posts_job(spark, small_dir, out, stats, os.path.join(scratch, "ckpt"),
                        predicate=PP.DEFAULT_PREDICATE, file_glob="post_feed.parquet")
    written = spark.read.parquet(out)
    wide = FD.normalize_posts(spark.read.parquet(os.path.join(small_dir, "post_feed.parquet")), keep_raw=True)
    want = FD.select_where(wide, PP.DEFAULT_PREDICATE)
    assert spark_rows(written.select(*FD.POST_COLUMNS)) == spark_rows(want)
    assert any(d.startswith("year=") for d in os.listdir(out))
    final = spark.read.json(os.path.join(stats, "final_stats")).first()
    assert final.tweetCount == want.count()
    assert os.path.isdir(os.path.join(stats, "full_stats"))
    assert not os.path.exists(os.path.join(stats, "condition_stats"))
    counts = {r.reason: r.lines for r in spark.read.json(os.path.join(stats, "quarantine_counts")).collect()}
    want_bad = FD.quarantine(spark.read.parquet(os.path.join(small_dir, "post_feed.parquet")))
    assert sum(counts.values()) == want_bad.count()
    # a rerun over the same feed adds nothing
    PP.ingest_posts_job(spark, small_dir, out, stats, os.path.join(scratch, "ckpt"),
                        predicate=PP.DEFAULT_PREDICATE, file_glob="post_feed.parquet")
    assert spark.read.parquet(out).count() == want.count()


def test_statistics_of_parts_equal_those_of_all_posts(spark, small_dir, scratch):
    parts = split_feed(spark, small_dir, os.path.join(scratch, "parts"))
    watched, root, ckpt = (os.path.join(scratch, n) for n in ("feed", "counts", "ckpt"))
    os.makedirs(watched)
    for i, p in enumerate(parts):
        move_in(p, watched)
        ST.start_statistics(spark, watched, root, ckpt, PP.DEFAULT_PREDICATE).awaitTermination()
        if i == 1:
            ST.compact_statistics(spark, root)
    ST.start_statistics(spark, watched, root, ckpt, PP.DEFAULT_PREDICATE).awaitTermination()  # nothing new
    assert spark_rows(ST.feed_statistics(spark, root, "everything")) == spark_rows(PP.post_statistics(spark, small_dir))
    assert spark_rows(ST.feed_statistics(spark, root)) == spark_rows(PP.filtered_post_statistics(spark, small_dir))
    assert ST.feed_statistics(spark, os.path.join(scratch, "none")).first().tweetCount == 0


def test_build_documents_job_checks_steps_and_writes(spark, small_dir, scratch):
    catalog = DP.catalog_table(spark, small_dir)
    reviews = DP.reviews_table(spark, small_dir)
    cmap = spark.read.parquet(os.path.join(small_dir, "category_map.parquet"))
    with pytest.raises(ValueError):
        DP.build_documents_job(catalog, reviews, cmap, ["transform-reviews", "transform-metadata"], {}, "x")
    with pytest.raises(ValueError):
        DP.build_documents_job(catalog, reviews, cmap, ["transform-reviews"], {}, "x")
    with pytest.raises(ValueError):
        DP.build_documents_job(catalog, reviews, cmap, DP.STEPS, {}, None)
    with pytest.raises(ValueError):
        DP.build_documents_job(catalog, reviews, cmap, DP.STEPS, {}, "x", taxonomy="alt")
    docs_path = os.path.join(scratch, "docs")
    outputs = {"filter": os.path.join(scratch, "filtered"), "transform-metadata": os.path.join(scratch, "meta")}
    DP.build_documents_job(catalog, reviews, cmap, DP.STEPS, outputs, docs_path)
    written = spark.read.parquet(docs_path)
    files = [f for f in os.listdir(docs_path) if f.endswith(".parquet")]
    assert len(files) <= 10
    assert spark_rows(written) == spark_rows(DP.documents(spark, small_dir))
    assert spark.read.parquet(outputs["filter"] + "/reviews").count() == DP.filtered_reviews(spark, small_dir).count()
    bad = written.where(~F.col("document").contains("\n") | (F.col("categories") == "")).count()
    assert bad == 0


def test_sample_about_is_reproducible_and_near_n(spark, data_root):
    reviews = DP.reviews_table(spark, os.path.join(data_root, "sf0.01"))
    a = C.sample_about(reviews, 1000, 7)
    b = C.sample_about(reviews, 1000, 7)
    n = a.count()
    assert spark_rows(a) == spark_rows(b)
    assert abs(n - 1000) <= max(100, 3 * (1000 * (1 - 1000 / reviews.count())) ** 0.5)
    assert C.sample_about(reviews, 0, 7).count() == reviews.count()


def test_ingest_job_with_saved_spam_model(spark, data_root, scratch):
    from pyspark.ml import PipelineModel

    from geoaffinity.plans import models as PM

    data = os.path.join(data_root, "sf0.01")
    model_path = os.path.join(scratch, "spam-model")
    PM.train_spam_filter_model(PM.spam_examples(spark, data), model_path)
    out, stats = os.path.join(scratch, "posts"), os.path.join(scratch, "stats")
    PP.ingest_posts_job(spark, data, out, stats, os.path.join(scratch, "ckpt"), predicate="lang is not null",
                        spam_model_path=model_path, file_glob="post_feed.parquet")
    kept = PM.filter_spam_posts(PP.posts(spark, data).where("lang is not null"), PipelineModel.load(model_path))
    written = spark.read.parquet(out)
    assert written.count() == kept.count()
    assert written.where("is_spam <> 0.0").count() == 0
    for name in ("final_stats", "full_stats", "condition_stats"):
        assert os.path.isdir(os.path.join(stats, name))
    assert spark.read.json(os.path.join(stats, "final_stats")).first().tweetCount == kept.count()


def test_many_lines_without_a_time_are_written_by_several_tasks(spark, scratch):
    """Made-up lines: most are no posts, so they share one partition of the table."""
    lines = spark.range(0, 60_000, 1, 4).select(
        F.timestamp_seconds(F.lit(0)).alias("captured_at"),
        F.when(F.col("id") % 10 > 0, F.format_string('{"id": %d, "text": "%s"}', "id", F.sha2(F.col("id").cast("string"), 512))).otherwise(
            F.format_string('{"id": %d, "created_at": "Mon Mar 04 10:00:00 +0000 2019"}', "id")).alias("line"))
    lines.write.parquet(scratch + "/feed")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        S.start_ingest(spark, scratch + "/feed", scratch + "/posts", scratch + "/c").awaitTermination()
    finally:
        spark.conf.set(size, before)
    files = spark.read.parquet(scratch + "/posts").select("year", "id", F.input_file_name().alias("file")).groupBy("year").agg(
        F.count_distinct("file").alias("files"), F.count("id").alias("posts")).collect()
    assert {r.year is None: r.posts for r in files} == {True: 54_000, False: 6_000}
    assert max(r.files for r in files if r.year is None) > 1


def feed_in_files(spark, folder):
    """A feed table that is a folder of three files; its posts are made up for the test."""
    lines = [json.dumps({"id": i, "text": f"post {i}", "created_at": "Sun Sep 01 23:30:00 +0000 2019", "user": {"id": i % 4},
                         "place": {"id": f"p{i % 2}"}}) for i in range(12)]
    rows = spark.createDataFrame([(line,) for line in lines], "line string").selectExpr("timestamp'2019-09-02' AS captured_at", "line")
    rows.repartition(3).write.parquet(folder + "/post_feed.parquet")


def test_stream_ingest_reads_a_table_of_several_files(spark, scratch):
    feed_in_files(spark, scratch)
    got = spark_rows(SP.ingest_posts_stream(spark, scratch))
    assert len(got) == 12 and got == spark_rows(PP.posts(spark, scratch))


def test_live_queries_read_a_table_of_several_files(spark, scratch):
    feed_in_files(spark, scratch)
    months = SP.monthly_place_stream(spark, scratch).collect()
    assert {(r.place_id, r.year, r.month, r.posts, r.users) for r in months} == {("p0", 2019, 9, 6, 2), ("p1", 2019, 9, 6, 2)}
    assert SP.current_posts(spark, scratch).count() == 12
