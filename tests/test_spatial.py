"""Spatial operators against brute force on small made-up point sets, including odd cases:
coincident points, collinear clusters, negative coordinates, lone points and a hot cell."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from geoaffinity.operators import quadtree, spatial
from geoaffinity.operators.ranking import ordered_positions, top_k_per_group
from pyspark.sql import functions as F

SCHEMA = "place_id string, id long, xm long, ym long"


def made_up_points(seed: int = 7) -> list[tuple]:
    rng = random.Random(seed)
    rows, i = [], 1
    for place, (cx, cy) in {"p1": (1_000_000, 2_000_000), "p2": (-5_000_000, -3_000_000)}.items():
        for hot in range(3):
            hx, hy = cx + hot * 9_000, cy - hot * 7_000
            for _ in range(25):
                rows.append((place, i, hx + rng.randint(-3000, 3000), hy + rng.randint(-3000, 3000)))
                i += 1
        for _ in range(15):
            rows.append((place, i, cx + rng.randint(-60_000, 60_000), cy + rng.randint(-60_000, 60_000)))
            i += 1
    # coincident points, a collinear dense line, a lone point in its own place
    rows += [("p1", i, 1_000_000, 2_000_000), ("p1", i + 1, 1_000_000, 2_000_000)]
    rows += [("p3", i + 2 + k, 7_000_000 + 300 * k, 0) for k in range(12)]
    rows += [("p4", i + 20, 0, 0)]
    return rows


def brute_dbscan(rows, eps, min_points):
    by_id = {r[1]: r for r in rows}
    nbrs = {a[1]: [b[1] for b in rows if a[0] == b[0] and (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2 <= eps * eps]
            for a in rows}
    core = {k for k, v in nbrs.items() if len(v) >= min_points}
    label = {}
    for c in sorted(core):
        if c in label:
            continue
        stack, comp = [c], set()
        while stack:
            u = stack.pop()
            if u in comp:
                continue
            comp.add(u)
            stack += [v for v in nbrs[u] if v in core and v not in comp]
        m = min(comp)
        for u in comp:
            label[u] = m
    out = {}
    for k in by_id:
        if k in core:
            out[k] = (True, label[k])
        else:
            cs = [label[v] for v in nbrs[k] if v in core]
            out[k] = (False, min(cs) if cs else -1)
    return out


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(made_up_points(), SCHEMA)


def test_radius_pairs_equal_brute_force(points):
    rows = made_up_points()
    want = {(a[1], b[1]) for a in rows for b in rows
            if a[0] == b[0] and (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2 <= 4000 ** 2}
    got = {(r.id_a, r.id_b) for r in spatial.radius_pairs(points, 4000).collect()}
    assert got == want


def test_radius_pairs_do_not_depend_on_partitioning(points):
    a = {tuple(r) for r in spatial.radius_pairs(points.repartition(7), 4000).collect()}
    b = {tuple(r) for r in spatial.radius_pairs(points.coalesce(1), 4000).collect()}
    assert a == b


def test_crowded_cells_are_shared_out_among_tasks(spark, points):
    crowd = spark.createDataFrame([("p1", i, i % 40, i // 40) for i in range(1200)], SCHEMA)
    found = spatial.radius_pairs(crowd, 4000, group=100)
    tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 1200 ** 2 and len(tasks) > 1 and max(tasks) < 0.9 * 1200 ** 2
    assert found.select("id_a", "id_b").distinct().count() == 1200 ** 2
    want = sorted(map(tuple, spatial.radius_pairs(points, 4000).collect()))
    assert sorted(map(tuple, spatial.radius_pairs(points, 4000, group=3).collect())) == want


def test_density_clusters_equal_brute_force(points):
    want = brute_dbscan(made_up_points(), 4000, 10)
    got = {r.id: (r.is_core, r.cluster) for r in spatial.density_clusters(points, 4000, 10).collect()}
    assert got == want


@pytest.mark.parametrize("k, leaf_spots", [(5, 16), (1, 2)])
def test_nearest_neighbors_equal_brute_force(spark, k, leaf_spots):
    rng = random.Random(3)
    rows = made_up_points()
    # a place with one crowded spot, a crowd around it and posts far away
    rows += [("p5", 1000 + i, 5_000, -7_000) for i in range(60)]
    rows += [("p5", 1100 + i, 5_000 + rng.randint(0, 3), -7_000 + rng.randint(0, 3)) for i in range(60)]
    rows += [("p5", 1200 + i, rng.randint(-9_000_000, 9_000_000), rng.randint(-9_000, 9_000_000)) for i in range(40)]
    want = {}
    for a in rows:
        others = sorted(((a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2, b[1]) for b in rows if b[0] == a[0] and b[1] != a[1])
        for rank, (d2, b) in enumerate(others[:k], 1):
            want[(a[1], rank)] = (b, round(math.sqrt(d2) / 1e6, 12))
    found = quadtree.nearest_neighbors(spark.createDataFrame(rows, SCHEMA), k, leaf_spots).collect()
    assert len(found) == len(want)
    assert {(r.id, r.rank): (r.neighbor_id, round(r.distance, 12)) for r in found} == want


def test_leaves_hold_few_spots_and_every_post_is_in_one(points):
    spots = quadtree.spots_of(points, 6)
    leaves = quadtree.split_cells(spots, 8).where("leaf")
    assert leaves.agg(F.max("spots")).first()[0] <= 8
    assert leaves.agg(F.sum("spots")).first()[0] == spots.count()


def test_no_points_have_no_neighbours(spark):
    assert quadtree.nearest_neighbors(spark.createDataFrame([], SCHEMA)).count() == 0


def brute_hull(pts):
    pts = sorted(set(pts))

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lo, up = [], []
    for p in pts:
        while len(lo) >= 2 and cross(lo[-2], lo[-1], p) <= 0:
            lo.pop()
        lo.append(p)
    for p in reversed(pts):
        while len(up) >= 2 and cross(up[-2], up[-1], p) <= 0:
            up.pop()
        up.append(p)
    return lo[:-1] + up[:-1]


def test_ordered_positions_match_a_sort(spark):
    rng = random.Random(3)
    rows = [("g%d" % rng.randint(0, 3) if i % 13 else None, rng.randint(0, 50), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, v int, i int").repartition(5)
    got = {(r.g, r.position): (r.v, r.i) for r in
           ordered_positions(df, [F.col("v").asc(), F.col("i").asc()], ["g"]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for pos, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])), 1):
            want[(g, pos)] = (r[1], r[2])
    assert got == want


def test_top_k_per_group(spark):
    rows = [("a", i % 17, i) for i in range(300)] + [("b", 5, 1)]
    df = spark.createDataFrame(rows, "g string, v int, i int")
    got = {(r.g, r.rank): (r.v, r.i) for r in
           top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("i").asc()], 3, buckets=8).collect()}
    assert got == {("a", 1): (16, 16), ("a", 2): (16, 33), ("a", 3): (16, 50), ("b", 1): (5, 1)}


def dense_made_up_points(seed: int = 11) -> list[tuple]:
    """Made-up dense blobs (whole sub-cells at min_points), blobs about eps apart, fringe and lone points."""
    rng = random.Random(seed)
    rows, i = [], 1
    centres = [(0, 0), (4_300, 0), (9_000, 1_500), (9_000, 5_600), (30_000, 30_000)]
    for cx, cy in centres:
        for _ in range(120):
            rows.append(("d1", i, cx + rng.randint(-1500, 1500), cy + rng.randint(-1500, 1500)))
            i += 1
    for _ in range(80):
        rows.append(("d1", i, rng.randint(-6000, 40_000), rng.randint(-6000, 40_000)))
        i += 1
    for k in range(30):  # many posts on one spot
        rows.append(("d1", i, 30_000, 30_000))
        i += 1
    return rows


@pytest.mark.parametrize("min_points", [3, 10, 40])
def test_density_clusters_dense_areas_equal_brute_force(spark, min_points):
    rows = dense_made_up_points()
    df = spark.createDataFrame(rows, SCHEMA)
    want = brute_dbscan(rows, 4000, min_points)
    got = {r.id: (r.is_core, r.cluster) for r in spatial.density_clusters(df, 4000, min_points).collect()}
    assert got == want


@pytest.mark.parametrize("gap, linked", [(4000, True), (4001, False)])
def test_two_crowds_link_only_if_their_closest_posts_do(spark, gap, linked):
    """Made-up crowds on either side of a gap; one pair of posts decides."""
    rng = random.Random(gap)
    left = {(0, 500)} | {(-rng.randint(1, 900), rng.randint(0, 900)) for _ in range(400)}
    right = {(gap, 500)} | {(gap + rng.randint(1, 900), rng.randint(0, 900)) for _ in range(400)}
    rows = [("p", i, x, y) for i, (x, y) in enumerate(sorted(left) + sorted(right), 1)]
    close = any((a - c) ** 2 + (b - d) ** 2 <= 4000 ** 2 for a, b in left for c, d in right)
    assert close == linked
    got = {r.id: (r.is_core, r.cluster) for r in spatial.density_clusters(spark.createDataFrame(rows, SCHEMA), 4000, 10).collect()}
    assert got == brute_dbscan(rows, 4000, 10)
    assert len({cluster for _, cluster in got.values()}) == (1 if linked else 2)
    # the same from one box around each crowd, which has to be split down to single posts
    spots = spark.createDataFrame([(1 if x <= 0 else len(left) + 1, i, x, y) for _, i, x, y in rows], "box long, id long, xm long, ym long")
    box = spots.groupBy("box").agg(F.count("id").alias("spots"), F.min("xm").alias("x0"), F.max("xm").alias("x1"),
                                   F.min("ym").alias("y0"), F.max("ym").alias("y1"))
    sides = [box.where(F.col("box") == b).select(F.lit(1).alias("one"), F.lit(n).alias("n" + s), *[F.col(c).alias(f"{s}_{c}") for c in box.columns])
             for s, n, b in (("a", 7, 1), ("b", 8, len(left) + 1))]
    decided = spatial.linked_nodes(sides[0].join(sides[1], "one").drop("one"), spots, 4000, 1024, listed=1).collect()
    assert [tuple(r) for r in decided] == ([(7, 8)] if linked else [])
