"""Neighbour search and density clustering of post points as Spark joins.

Coordinates are integer micro-degrees (``xm``, ``ym``) so every distance test
is exact integer arithmetic on squared distances.  Points only pair within
their ``place_id``.

* ``radius_pairs`` is a grid equi-join: each point's cell of side ``eps`` is
  joined with the 3x3 block of cells around the other side's point, so the
  search never forms a Cartesian product; crowded cells are shared out.
* ``density_clusters`` is DBSCAN: coincident points collapse into weighted
  locations, cores are found from the radius join, cores sharing a sub-cell of
  side eps/sqrt(2) are contracted into one graph node, components are found by
  iterated min-label propagation with pointer jumping (checkpointed each
  round), and border points join their smallest adjacent cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoaffinity.functions.geometry import wkt_point_micro
from geoaffinity.operators.quadtree import MICRO, degrees, nearest_neighbors
from geoaffinity.operators.ranking import ordered_positions
from geoaffinity.session import cut_lineage

NEIGHBOUR_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
# Points of a crowded cell that stay together, and comparisons that a task makes (about).
GROUP, TASK_PAIRS = 1024, 1 << 26


def post_points(posts: DataFrame) -> DataFrame:
    """One planar point per geotagged post id with a place: micro-degree integers and degrees."""
    geo = F.col("location_geometry")
    pts = posts.where(F.col("place_id").isNotNull() & F.col("id").isNotNull()).select(
        "id", "place_id", wkt_point_micro(geo, 1).alias("xm"), wkt_point_micro(geo, 2).alias("ym"),
    ).where(F.col("xm").isNotNull() & F.col("ym").isNotNull())
    one = pts.groupBy("id").agg(F.min(F.struct("place_id", "xm", "ym")).alias("p"))
    return one.select(
        F.col("p.place_id").alias("place_id"), "id",
        F.col("p.xm").alias("xm"), F.col("p.ym").alias("ym"),
        (F.col("p.xm") / F.lit(float(MICRO))).alias("x"),
        (F.col("p.ym") / F.lit(float(MICRO))).alias("y"),
    )


def _cell(c: Column, side: int) -> Column:
    return F.floor(c / F.lit(side)).cast("long")


def _sq(a: Column, b: Column) -> Column:
    return a * a + b * b


def _grid_join(left: DataFrame, right: DataFrame, radius: int, how_suffix=("_a", "_b")) -> DataFrame:
    """Pairs (left row, right row) of the same place with squared distance <= radius^2.

    ``left`` and ``right`` carry ``place_id, id, xm, ym`` (plus any extra
    columns); output columns get the suffixes.  The right side is replicated
    into the 3x3 cells around it; the left side is not replicated.
    """
    a, b = how_suffix
    lcols = [F.col(c).alias(c + a) for c in left.columns if c != "place_id"]
    rcols = [F.col(c).alias(c + b) for c in right.columns if c != "place_id"]
    l = left.select("place_id", *lcols,
                    _cell(F.col("xm"), radius).alias("cx"), _cell(F.col("ym"), radius).alias("cy"))
    offsets = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEIGHBOUR_OFFSETS]))
    r = right.select("place_id", *rcols,
                     _cell(F.col("xm"), radius).alias("_cx"), _cell(F.col("ym"), radius).alias("_cy"),
                     offsets.alias("o"))
    r = r.select("*", (F.col("_cx") + F.col("o.dx")).alias("cx"), (F.col("_cy") + F.col("o.dy")).alias("cy")) \
        .drop("_cx", "_cy", "o")
    joined = l.join(r, on=["place_id", "cx", "cy"], how="inner")
    d2 = _sq(F.col("xm" + a) - F.col("xm" + b), F.col("ym" + a) - F.col("ym" + b))
    return joined.where(d2 <= F.lit(int(radius) * int(radius)).cast("long")).withColumn("d2", d2).drop("cx", "cy")


def radius_pairs(points: DataFrame, eps: int = 4000, group: int = GROUP) -> DataFrame:
    """Ordered pairs of points of one place within ``eps`` micro-degrees, self pairs included.

    The pairs of a crowded cell grow with the square of its points, so these are
    dealt into groups of about ``group``, each of which meets the points around
    it in a task of its own choice.  There are as many tasks as the comparisons need.
    Pairs come in the order of their coordinates, so files hold them in little space.
    """
    cell = ["place_id", "cx", "cy"]
    p = cut_lineage(points.select("place_id", "id", "xm", "ym", _cell(F.col("xm"), eps).alias("cx"), _cell(F.col("ym"), eps).alias("cy")))
    sizes = p.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"))
    most = len(NEIGHBOUR_OFFSETS) * (sizes.agg(F.sum(F.col("n").cast("double") * F.col("n"))).first()[0] or 0)
    tasks = max(p.sparkSession.sparkContext.defaultParallelism, int(most / TASK_PAIRS))
    # at most one row for every `group` points
    crowded = F.broadcast(sizes.where(F.col("n") > group).select(*cell, F.ceil(F.col("n") / group).alias("groups")))

    def spread(side: str, rows: DataFrame, part: Column) -> DataFrame:
        named = rows.join(crowded, cell, "left").select(
            *cell, part.alias("part"), F.col("xm").alias("xm" + side), F.col("ym").alias("ym" + side), F.col("id").alias("id" + side))
        return named.repartition(tasks, *cell, "part").sortWithinPartitions(*cell, "part", "xm" + side, "ym" + side)

    groups = F.coalesce("groups", F.lit(1))
    offsets = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEIGHBOUR_OFFSETS]))
    around = p.withColumn("o", offsets).withColumn("cx", F.col("cx") + F.col("o.dx")).withColumn("cy", F.col("cy") + F.col("o.dy"))
    own = spread("_a", p, F.pmod(F.xxhash64("id", "xm", "ym"), groups))
    met = own.join(spread("_b", around, F.explode(F.sequence(F.lit(0).cast("long"), groups - 1))).hint("merge"), [*cell, "part"])
    d2 = _sq(F.col("xm_a") - F.col("xm_b"), F.col("ym_a") - F.col("ym_b"))
    return met.where(d2 <= F.lit(int(eps) * int(eps)).cast("long")).select("place_id", "id_a", "id_b", degrees(d2).alias("distance"))


def nearest_distance_profile(points: DataFrame, rank: int = 1) -> DataFrame:
    """Each point's distance to its ``rank``-th nearest other point, positioned ascending per place."""
    nn = nearest_neighbors(points, k=rank).where(F.col("rank") == rank)
    ranked = ordered_positions(nn.select("place_id", "id", "distance"),
                               [F.col("distance").asc(), F.col("id").asc()], ["place_id"])
    return ranked.select("place_id", "position", "id", "distance")


def point_density(points: DataFrame, cell: int = 10_000) -> DataFrame:
    """Points per grid cell of side ``cell`` micro-degrees (floor toward minus infinity)."""
    return points.groupBy(
        "place_id", _cell(F.col("xm"), cell).alias("cell_x"), _cell(F.col("ym"), cell).alias("cell_y")
    ).agg(F.count(F.lit(1)).alias("points"))


def distance_quantiles(profile: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 0.5/0.9/0.99 quantiles of distance per place (mergeable sketches)."""
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], accuracy)
    return profile.groupBy("place_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "place_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


# ---- DBSCAN ------------------------------------------------------------------------------

def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Smallest node id of each node's component.

    ``edges`` has long columns ``src, dst``; ``nodes`` has a long column ``node``.
    Each round takes the smallest label among a node's neighbours, moves all
    nodes sharing a label to the smallest label any of them reached (hooking),
    then jumps to the label's own label (pointer jumping); the round's labels are
    checkpointed together with a changed flag, so the convergence test is a
    scan of that small table.  Labels only ever fall, so they settle.
    """
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    e = cut_lineage(e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = cut_lineage(nodes.select(F.col("node"), F.col("node").alias("label")).distinct())
    while True:
        via = e.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy("src").agg(
            F.min("label").alias("nl"))
        step = labels.join(via.withColumnRenamed("src", "node"), "node", "left").select(
            "node", F.col("label").alias("old"),
            F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("m"))
        # hooking: every node sharing a label moves to the smallest label any of them reached
        hooked = step.groupBy(F.col("old").alias("root")).agg(F.min("m").alias("r"))
        step = step.join(hooked, step["old"] == hooked["root"], "left").select(
            "node", "old", F.least(F.col("m"), F.coalesce(F.col("r"), F.col("m"))).alias("label"))
        jump = step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.node"), "left").select(
            F.col("s.node").alias("node"), F.col("s.old").alias("old"),
            F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label"),
        )
        jump = cut_lineage(jump)
        labels = jump.select("node", "label")
        if jump.where(F.col("label") != F.col("old")).isEmpty():
            return labels


def _box_distances(px_lo, px_hi, py_lo, py_hi, qx_lo, qx_hi, qy_lo, qy_hi):
    """Squared minimum and maximum distance between two axis-aligned boxes (integers)."""
    z = F.lit(0)
    dx_min = F.greatest(z, qx_lo - px_hi, px_lo - qx_hi)
    dy_min = F.greatest(z, qy_lo - py_hi, py_lo - qy_hi)
    dx_max = F.greatest(px_hi - qx_lo, qx_hi - px_lo)
    dy_max = F.greatest(py_hi - qy_lo, qy_hi - py_lo)
    return _sq(dx_min, dy_min), _sq(dx_max, dy_max)


def _sub_cell_side(eps: int) -> int:
    """Largest integer side whose cells hold only points within ``eps`` of each other."""
    side = max(1, int(math.floor(eps / math.sqrt(2.0))) + 1)
    while side > 1 and 2 * (side - 1) ** 2 > eps * eps:
        side -= 1
    return side


def linked_nodes(pairs: DataFrame, spots: DataFrame, eps: int, side: int, listed: int = 1024) -> DataFrame:
    """The node pairs ``na, nb`` that have two spots within ``eps`` of each other, one in a box of each.

    ``pairs`` holds both boxes as ``a_`` and ``b_`` columns: ``box`` (its smallest
    spot id), ``spots`` and the bounding box; ``spots`` holds ``box, id, xm, ym``.
    Boxes wholly within or out of ``eps`` decide a pair at once.  Of the others,
    those with at most ``listed`` pairs of spots are compared; larger ones are
    split to half their ``side``, until the closest parts decide.
    """
    eps2 = F.lit(int(eps) * int(eps)).cast("long")
    nodes, linked = ["na", "nb"], None
    while True:
        lo, hi = _box_distances(*[F.col("a_" + c) for c in ("x0", "x1", "y0", "y1")],
                                *[F.col("b_" + c) for c in ("x0", "x1", "y0", "y1")])
        near = cut_lineage(pairs.where(lo <= eps2).select(
            *nodes, "a_box", "b_box", (F.col("a_spots") * F.col("b_spots")).alias("work"), (hi <= eps2).alias("certain")))
        certain = near.where("certain").select(*nodes).distinct()
        unsure = near.where("not certain").join(certain, nodes, "left_anti")
        a, b = (spots.select(F.col("box").alias(s + "_box"), F.col("xm").alias(s + "_x"), F.col("ym").alias(s + "_y")) for s in "ab")
        compared = unsure.where(F.col("work") <= listed).join(a, "a_box").join(b, "b_box").where(
            _sq(F.col("a_x") - F.col("b_x"), F.col("a_y") - F.col("b_y")) <= eps2).select(*nodes)
        found = cut_lineage(certain.unionByName(compared).distinct())
        linked = found if linked is None else linked.unionByName(found)
        large = cut_lineage(unsure.where(F.col("work") > listed).join(found, nodes, "left_anti").select(*nodes, "a_box", "b_box"))
        if large.isEmpty():
            return linked.distinct()
        side = max(1, side // 2)
        waiting = large.select(F.col("a_box").alias("box")).unionByName(large.select(F.col("b_box").alias("box"))).distinct()
        cut = ["whole", "cx", "cy"]
        spots = spots.join(waiting, "box", "left_semi").withColumnRenamed("box", "whole").withColumn(
            "cx", _cell(F.col("xm"), side)).withColumn("cy", _cell(F.col("ym"), side))
        parts = cut_lineage(spots.groupBy(*cut).agg(
            F.min("id").alias("box"), F.count(F.lit(1)).alias("spots"), F.min("xm").alias("x0"), F.max("xm").alias("x1"),
            F.min("ym").alias("y0"), F.max("ym").alias("y1")))
        spots = cut_lineage(spots.join(parts.select(*cut, "box"), cut).select("box", "id", "xm", "ym"))
        boxes = parts.drop("cx", "cy")
        a, b = (boxes.select(F.col("whole").alias(s + "_box"), *[F.col(c).alias(f"{s}_part_{c}" if c == "box" else f"{s}_{c}")
                                                                for c in boxes.columns if c != "whole"]) for s in "ab")
        pairs = large.join(a, "a_box").join(b, "b_box").drop("a_box", "b_box").withColumnsRenamed(
            {"a_part_box": "a_box", "b_part_box": "b_box"})


def density_clusters(points: DataFrame, eps: int = 4000, min_points: int = 10, group_split: int = 4) -> DataFrame:
    """DBSCAN per place: ``is_core`` and ``cluster`` (smallest core id; -1 for noise) per point.

    Work stays linear in dense areas.  Coincident posts collapse into weighted
    locations.  A sub-cell (side eps/sqrt(2)) holding ``min_points`` posts is
    dense: all its points are core and one graph node, without counting.
    Dense sub-cells are summarised by micro-groups (a ``group_split`` x
    ``group_split`` split of the cell) with exact bounding boxes; a box wholly
    within eps of a point or of another box counts or links wholesale, a box
    wholly out of range is skipped, and boxes straddling eps are split until
    their closest parts decide (``linked_nodes``).  Points of sparse sub-cells (fewer than ``min_points`` posts)
    are compared point by point.
    """
    pts = cut_lineage(points.select("place_id", "id", "xm", "ym"))
    eps2 = F.lit(int(eps) * int(eps)).cast("long")
    side = _sub_cell_side(eps)
    micro = max(1, side // group_split)
    reach = (eps - 1) // side + 1
    offsets = [(dx, dy) for dx in range(-reach, reach + 1) for dy in range(-reach, reach + 1)]
    locs = pts.groupBy("place_id", "xm", "ym").agg(F.count(F.lit(1)).alias("w"), F.min("id").alias("id")) \
        .withColumn("sx", _cell(F.col("xm"), side)).withColumn("sy", _cell(F.col("ym"), side))
    cells = locs.groupBy("place_id", "sx", "sy").agg(F.sum("w").alias("cw"), F.min("id").alias("cell_node"))
    locs = cut_lineage(locs.join(cells, ["place_id", "sx", "sy"]).withColumn(
        "dense", F.col("cw") >= min_points))
    sparse = locs.where(~F.col("dense")).select("place_id", "id", "xm", "ym", "w", "sx", "sy")
    dense = locs.where(F.col("dense")).select(
        "place_id", "id", "xm", "ym", "w", "sx", "sy", "cell_node",
        _cell(F.col("xm"), micro).alias("gx"), _cell(F.col("ym"), micro).alias("gy"))
    groups = cut_lineage(dense.groupBy("place_id", "sx", "sy", "cell_node", "gx", "gy").agg(
        F.min("xm").alias("x0"), F.max("xm").alias("x1"), F.min("ym").alias("y0"), F.max("ym").alias("y1"),
        F.sum("w").alias("gw"), F.min("id").alias("box"), F.count(F.lit(1)).alias("spots")))

    def around(df: DataFrame) -> DataFrame:
        """Replicate rows to the sub-cells within reach, keyed as ``sx``, ``sy``."""
        o = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in offsets]))
        return df.withColumn("_o", o).withColumn("sx", F.col("sx") + F.col("_o.a")) \
            .withColumn("sy", F.col("sy") + F.col("_o.b")).drop("_o")

    # Sparse points against sparse points, exactly.
    ss = _grid_join(sparse.select("place_id", "id", "xm", "ym", "w"),
                    sparse.select("place_id", "id", "xm", "ym", "w"), eps)
    ss = cut_lineage(ss.select("place_id", "id_a", "id_b", "w_b"))
    # Sparse points against dense micro-groups: wholesale, or point pairs when the box straddles eps.
    g_around = around(groups)
    sg = sparse.select("place_id", "sx", "sy", F.col("id").alias("pid"), F.col("xm").alias("px"),
                       F.col("ym").alias("py")).join(g_around, ["place_id", "sx", "sy"])
    lo, hi = _box_distances(F.col("px"), F.col("px"), F.col("py"), F.col("py"),
                            F.col("x0"), F.col("x1"), F.col("y0"), F.col("y1"))
    sg = sg.where(lo <= eps2).withColumn("certain", hi <= eps2)
    sg = sg.select("place_id", "pid", "px", "py", "cell_node", "gx", "gy", "gw", "certain")
    unsure = sg.where(~F.col("certain")).join(
        dense.select("place_id", "cell_node", "gx", "gy", F.col("xm").alias("qx"), F.col("ym").alias("qy"),
                     F.col("w").alias("qw")), ["place_id", "cell_node", "gx", "gy"])
    unsure = unsure.where(_sq(F.col("px") - F.col("qx"), F.col("py") - F.col("qy")) <= eps2)
    near_dense = sg.where("certain").select("pid", "cell_node", F.col("gw").alias("nw")).unionByName(
        unsure.groupBy("pid", "cell_node", "gx", "gy").agg(F.sum("qw").alias("nw")).drop("gx", "gy"))
    near_dense = cut_lineage(near_dense)
    # Core status of sparse points: neighbour weight from both kinds of neighbour.
    weight = ss.groupBy(F.col("id_a").alias("pid")).agg(F.sum("w_b").alias("n")).unionByName(
        near_dense.groupBy("pid").agg(F.sum("nw").alias("n"))).groupBy("pid").agg(F.sum("n").alias("n"))
    sparse_core = sparse.join(weight.withColumnRenamed("pid", "id"), "id").where(F.col("n") >= min_points) \
        .select("place_id", "id", "sx", "sy")
    sparse_node = sparse_core.groupBy("place_id", "sx", "sy").agg(F.min("id").alias("node"))
    core_node = cut_lineage(
        sparse_core.join(sparse_node, ["place_id", "sx", "sy"]).select("id", "node").unionByName(
            locs.where("dense").select("id", F.col("cell_node").alias("node"))))
    # Graph edges between nodes.
    e_ss = ss.join(core_node.withColumnRenamed("id", "id_a"), "id_a").join(
        core_node.select(F.col("id").alias("id_b"), F.col("node").alias("node_b")), "id_b").select(
        F.col("node").alias("src"), F.col("node_b").alias("dst"))
    e_sd = near_dense.join(core_node.withColumnRenamed("id", "pid"), "pid").select(
        F.col("node").alias("src"), F.col("cell_node").alias("dst"))
    box = ["box", "spots", "x0", "x1", "y0", "y1"]
    gg = groups.select("place_id", "sx", "sy", F.col("cell_node").alias("na"), *[F.col(c).alias("a_" + c) for c in box]).join(
        around(groups).select("place_id", "sx", "sy", F.col("cell_node").alias("nb"), *[F.col(c).alias("b_" + c) for c in box]),
        ["place_id", "sx", "sy"]).where(F.col("na") < F.col("nb"))
    held = dense.join(groups.select("place_id", "cell_node", "gx", "gy", "box"), ["place_id", "cell_node", "gx", "gy"])
    e_dd = linked_nodes(gg, held.select("box", "id", "xm", "ym"), eps, micro).select(F.col("na").alias("src"), F.col("nb").alias("dst"))
    edges = e_ss.unionByName(e_sd).unionByName(e_dd).where(F.col("src") != F.col("dst")).distinct()
    comp = connected_components(edges, core_node.select("node").distinct())
    core_cluster = core_node.join(comp, "node").select("id", F.col("label").alias("cluster"))
    cell_cluster = core_cluster.join(locs.where("dense").select("id", "cell_node"), "id") \
        .select("cell_node", "cluster").distinct()
    # Border points: smallest cluster among core neighbours, sparse or dense.
    border = ss.join(core_cluster.withColumnRenamed("id", "id_b"), "id_b").select(
        F.col("id_a").alias("pid"), "cluster").unionByName(
        near_dense.join(cell_cluster, "cell_node").select("pid", "cluster")).groupBy("pid").agg(
        F.min("cluster").alias("border_cluster"))
    loc_result = locs.join(core_cluster, "id", "left").join(border.withColumnRenamed("pid", "id"), "id", "left") \
        .select("place_id", "xm", "ym", F.col("cluster").isNotNull().alias("is_core"),
                F.coalesce(F.col("cluster"), F.col("border_cluster"), F.lit(-1)).cast("long").alias("cluster"))
    return pts.join(loc_result, ["place_id", "xm", "ym"]).select(
        "place_id", "id", "xm", "ym", "is_core", "cluster")
