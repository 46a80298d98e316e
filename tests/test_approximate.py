"""Approximate queries hold their error bounds against exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from geoaffinity.operators import spatial
from geoaffinity.plans import areas, posts


def test_approx_statistics_within_bounds(spark, data_root):
    for folder in ("sf0.001", "sf0.01", "odd"):
        data = os.path.join(data_root, folder)
        est = posts.approx_post_statistics(spark, data).first()
        p = posts.posts(spark, data)
        exact = p.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u"),
                      F.count_distinct("place_name").alias("l")).first()
        assert est.tweetCount == exact.n
        for got, want in ((est.userCount, exact.u), (est.locationCount, exact.l)):
            assert got == want if want < 100 else abs(got - want) <= 0.05 * want


def test_distance_quantiles_within_rank_error(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    profile = spatial.nearest_distance_profile(areas.points(spark, data))
    got = {r.place_id: r for r in spatial.distance_quantiles(profile).collect()}
    dists = {}
    for r in profile.collect():
        dists.setdefault(r.place_id, []).append(r.distance)
    assert set(got) == set(dists)
    for place, ds in dists.items():
        ds.sort()
        n = len(ds)
        assert got[place].n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, got[place].p50), (0.9, got[place].p90), (0.99, got[place].p99)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, d in enumerate(ds) if d == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
