"""Areas followed from month to month, against rectangles whose overlap is known."""

from __future__ import annotations

import os
import random
from math import isclose

from geoaffinity.operators.shifts import area_shifts, overlap
from geoaffinity.plans import areas

SCORED = "place_id string, year int, month int, cluster long, categories array<struct<category: string, score: double>>"
HULLS = "cluster long, xs array<long>, ys array<long>"


def box(x, y, width, height):
    return [x, x + width, x + width, x], [y, y, y + height, y + height]


def frames(spark, boxes):
    """Invented areas: (place, year, month, cluster, box), each with two categories."""
    scored = [(p, y, m, c, [("b", 0.5 + c / 1000), ("a", 0.5 - c / 1000)]) for p, y, m, c, _ in boxes]
    return spark.createDataFrame(scored, SCORED), spark.createDataFrame([(c, *box(*b)) for *_, c, b in boxes], HULLS)


def test_overlap_of_slanted_and_touching_shapes():
    diamond = [(0, -2), (2, 0), (0, 2), (-2, 0)]
    square = [(0, 0), (2, 0), (2, 2), (0, 2)]
    assert isclose(overlap(diamond, square), 2 / (8 + 4 - 2))
    assert overlap(square, [(2, 0), (4, 0), (4, 2), (2, 2)]) == 0.0
    assert overlap(diamond, [(2, 0), (4, 2), (2, 4)]) == 0.0
    assert overlap(square, square) == 1.0


def test_rows_equal_comparing_all_areas(spark):
    rng = random.Random(5)
    boxes = []
    for cluster in range(1, 121):
        side = rng.choice([3, 40, 900])
        spot = (rng.randint(-1000, 1000), rng.randint(-1000, 1000), rng.randint(1, side), rng.randint(1, side))
        boxes.append((rng.choice("pq"), *rng.choice([(2019, 11), (2019, 12), (2020, 1)]), cluster, spot))
    want, before, after = {}, set(), set()
    for p, y, m, c, (x, v, w, h) in boxes:
        for p2, y2, m2, c2, (x2, v2, w2, h2) in boxes:
            wide, high = min(x + w, x2 + w2) - max(x, x2), min(v + h, v2 + h2) - max(v, v2)
            if p == p2 and y * 12 + m + 1 == y2 * 12 + m2 and wide > 0 and high > 0:
                want[(c, c2)] = wide * high / (w * h + w2 * h2 - wide * high)
                before.add(c)
                after.add(c2)
    rows = area_shifts(*frames(spark, boxes)).collect()
    got = {(r.cluster, r.next_cluster): r.overlap for r in rows if r.overlap is not None}
    assert len(want) > 20 and got.keys() == want.keys() and all(isclose(got[k], want[k]) for k in want)
    every = {b[3] for b in boxes}
    assert sorted(r.cluster for r in rows if r.next_cluster is None) == sorted(every - before)
    assert sorted(r.next_cluster for r in rows if r.cluster is None) == sorted(every - after)


def test_months_and_changes(spark):
    rows = area_shifts(*frames(spark, [("p", 2019, 12, 1, (0, 0, 4, 4)), ("p", 2020, 1, 2, (2, 0, 4, 4))])).collect()
    found = {(r.cluster, r.next_cluster): r for r in rows}
    assert set(found) == {(None, 1), (1, 2), (2, None)}
    assert [(found[k].year, found[k].month) for k in ((None, 1), (1, 2), (2, None))] == [(2019, 11), (2019, 12), (2020, 1)]
    lasting = found[(1, 2)]
    assert (lasting.category, lasting.next_category) == ("b", "b") and isclose(lasting.overlap, 8 / 24)
    assert [c.category for c in lasting.changes] == ["a", "b"] and isclose(lasting.changes[1].change, 0.001)
    assert found[(None, 1)].category is None and found[(2, None)].changes is None


def test_every_area_of_posts_occurs_before_and_after(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = areas.area_shifts(spark, data_dir, eps=60_000, min_points=4).collect()
    assert rows and {r.cluster for r in rows} - {None} == {r.next_cluster for r in rows} - {None}
    assert len({(r.cluster, r.next_cluster) for r in rows}) == len(rows)
