"""Areas with other settings, filters and months, and raw lines as input."""

from __future__ import annotations

import gzip
import json
import os
import threading

import pytest
from pyspark.sql import functions as F
from geoaffinity.operators import spatial
from geoaffinity.plans import areas, jobs, posts
from tests.compare import assert_same, duck, spark_rows


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")  # the smallest with dense areas


def test_word_evidence_matches_expected_sql(spark, mid_dir):
    assert_same(areas.area_evidence(spark, mid_dir), duck(mid_dir), areas.AREA_EVIDENCE_SQL)


def test_a_month_is_clustered_as_if_it_were_all_there_is(spark, mid_dir):
    every, model = posts.posts(spark, mid_dir), areas.stored_model(spark, mid_dir)
    scored, _ = areas.monthly_areas(every, *model, eps=60_000, min_points=4)
    rows = scored.where("month = 5")
    alone = areas.placed_posts(every, {"year": 2019, "month": 5})
    want = areas.score_areas(areas.find_areas(alone, spatial.post_points(alone), 60_000, 4), *model)
    assert rows.count() > 0 and spark_rows(rows.drop("year", "month")) == spark_rows(want)


def test_filters_name_post_columns(spark, mid_dir, scratch):
    every = posts.posts(spark, mid_dir)
    assert areas.filter_posts(every, {"lang": None, "is_retweet": 1.0}).where("lang is not null or is_retweet != 1").isEmpty()
    with pytest.raises(ValueError, match="colour"):
        areas.filter_posts(every, {"colour": "red"})
    scored = jobs.monthly_areas_job(spark, mid_dir, scratch, {"is_retweet": 0.0}, eps=60_000, min_points=4)
    assert spark.read.text(scratch + "/map").count() == scored.count() > 0
    assert spark.read.csv(scratch + "/report", header=True).select("place_id", "year", "month").distinct().count() == scored.select(
        "place_id", "year", "month").distinct().count()
