"""Exact nearest neighbours from a quadtree whose leaves hold a bounded number of places to stand.

Posts at one spot collapse into it, and a spot offers only its first few ids,
so a spot with millions of posts costs no more than any other.  A cell with too
many spots is split into sixteen.  What a leaf and its siblings hold bounds how
far its neighbours can be; leaves within that bound are compared spot by spot.
The number of jobs is fixed, whatever the distances in the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoaffinity.operators.ranking import top_k_per_group
from geoaffinity.session import cut_lineage

MICRO = 1_000_000
LEAF_SPOTS = 16
# A cell's side is 2 ** level; each split halves it twice.
STEP = 2


def _shift(value: Column, level: Column) -> Column:
    return F.call_function("shiftright", value, level)


def degrees(d2: Column) -> Column:
    """Distance in degrees from a squared one in micro-degrees."""
    return F.sqrt(d2.cast("double")) / F.lit(float(MICRO))


def _square_gap(a0: Column, a1: Column, b0: Column, b1: Column) -> Column:
    gap = F.greatest(F.lit(0).cast("long"), b0 - a1, a0 - b1)
    return gap * gap


def _square_span(a0: Column, a1: Column, b0: Column, b1: Column) -> Column:
    span = F.greatest(a1 - b0, b1 - a0)
    return span * span


def spots_of(points: DataFrame, ids: int) -> DataFrame:
    """Distinct locations with their ``ids`` smallest post ids, and the level of the cell that holds their whole place.

    ``u`` and ``v`` are ``xm`` and ``ym`` counted from the place's lower left corner.
    """
    corner = points.groupBy("place_id").agg(
        F.min("xm").alias("left"), F.min("ym").alias("below"),
        F.greatest(F.max("xm") - F.min("xm"), F.max("ym") - F.min("ym")).alias("extent"))
    top = (F.ceil(F.log2(F.col("extent") + 1) / STEP) * STEP).cast("int")
    first = top_k_per_group(points, ["place_id", "xm", "ym"], [F.col("id").asc()], ids, salt=F.xxhash64("id"))
    spots = first.groupBy("place_id", "xm", "ym").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return spots.join(corner, "place_id").select(
        "place_id", "ids", (F.col("xm") - F.col("left")).alias("u"), (F.col("ym") - F.col("below")).alias("v"),
        "left", "below", top.alias("top"))


def _cells_of(spots: DataFrame) -> DataFrame:
    """Each spot once for every level from the finest to its place's whole cell."""
    levels = spots.withColumn("level", F.explode(F.sequence(F.lit(0), F.col("top"), F.lit(STEP))))
    return levels.withColumn("cx", _shift(F.col("u"), F.col("level"))).withColumn("cy", _shift(F.col("v"), F.col("level")))


def split_cells(spots: DataFrame, leaf_spots: int) -> DataFrame:
    """The cells of the tree with bounding box and number of offered ids; ``leaf`` marks those with at most ``leaf_spots`` spots."""
    cells = _cells_of(spots).groupBy("place_id", "top", "level", "cx", "cy").agg(
        F.count(F.lit(1)).alias("spots"), F.sum(F.size("ids")).alias("offers"),
        F.min("u").alias("u0"), F.max("u").alias("u1"), F.min("v").alias("v0"), F.max("v").alias("v1"))
    cells = cells.withColumn("px", _shift(F.col("cx"), F.lit(STEP))).withColumn("py", _shift(F.col("cy"), F.lit(STEP)))
    split = cells.where(F.col("spots") > leaf_spots).select(
        "place_id", (F.col("level") - STEP).alias("level"), F.col("cx").alias("px"), F.col("cy").alias("py"))
    kept = cells.join(split, ["place_id", "level", "px", "py"], "left_semi").unionByName(
        cells.where(F.col("level") == F.col("top")))
    return kept.withColumn("leaf", F.col("spots") <= leaf_spots)


def _reach(tree: DataFrame, wanted: int) -> DataFrame:
    """Leaves with ``reach2``, a squared distance within which each of their spots has ``wanted`` offered ids.

    A leaf's parent holds more than enough, so the leaf's siblings settle it; a place of one leaf needs no reach.
    """
    other = tree.select("place_id", "level", "px", "py", "offers", *[F.col(c).alias("n" + c) for c in ("u0", "u1", "v0", "v1")])
    span = _square_span(F.col("u0"), F.col("u1"), F.col("nu0"), F.col("nu1")) + \
        _square_span(F.col("v0"), F.col("v1"), F.col("nv0"), F.col("nv1"))
    key = ["place_id", "top", "level", "cx", "cy", "u0", "u1", "v0", "v1"]
    near = tree.where("leaf").select(*key, "px", "py").join(other, ["place_id", "level", "px", "py"]).withColumn("span", span)
    so_far = F.sum("offers").over(Window.partitionBy("place_id", "level", "cx", "cy").orderBy("span"))
    enough = F.when(F.col("so_far") >= wanted, F.col("span"))
    return near.withColumn("so_far", so_far).groupBy(*key).agg(F.coalesce(F.min(enough), F.lit(0)).alias("reach2"))


def _leaf_pairs(leaves: DataFrame, seeking: DataFrame) -> DataFrame:
    """Each leaf of ``seeking`` with every one of ``leaves`` that its reach touches, itself included."""
    cell = F.struct("place_id", "level", "cx", "cy")
    box = ["u0", "u1", "v0", "v1"]
    # every leaf is listed under its own cell and, apart from that, under each larger one around it
    up = F.explode(F.sequence(F.col("level"), F.col("top")))
    listed = leaves.select("place_id", "level", "cx", "cy", cell.alias("found"), *[F.col(c).alias("n" + c) for c in box], up.alias("at"))
    listed = listed.select("place_id", "at", _shift(F.col("cx"), F.col("at") - F.col("level")).alias("sx"),
                           _shift(F.col("cy"), F.col("at") - F.col("level")).alias("sy"),
                           (F.col("at") == F.col("level")).alias("own"), "found", *["n" + c for c in box])
    reach = F.ceil(F.sqrt(F.col("reach2").cast("double"))).cast("long") + 1
    width = F.greatest(F.col("u1") - F.col("u0"), F.col("v1") - F.col("v0")) + 2 * reach
    asking = seeking.select("place_id", "top", "reach2", *box, cell.alias("asking"), reach.alias("reach"),
                           F.least(F.greatest(F.ceil(F.log2(width)).cast("int") - 2, F.lit(0)), F.col("top")).alias("fine"))
    # smaller leaves are found under cells of about a quarter of the searched width, larger ones under their own cell
    asking = asking.withColumn("at", F.explode(F.sequence(F.col("fine"), F.col("top"))))
    edge = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("top")) - 1

    def span(low: str, high: str) -> Column:
        return F.sequence(_shift(F.greatest(F.col(low) - F.col("reach"), F.lit(0)), F.col("at")),
                          _shift(F.least(F.col(high) + F.col("reach"), edge), F.col("at")))

    asking = asking.withColumn("sx", F.explode(span("u0", "u1"))).withColumn("sy", F.explode(span("v0", "v1"))).withColumn(
        "own", F.explode(F.when(F.col("at") == F.col("fine"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
    gap = _square_gap(F.col("u0"), F.col("u1"), F.col("nu0"), F.col("nu1")) + \
        _square_gap(F.col("v0"), F.col("v1"), F.col("nv0"), F.col("nv1"))
    met = asking.join(listed, ["place_id", "at", "sx", "sy", "own"])
    return met.where(gap <= F.col("reach2")).select("asking", "found", "reach2").unionByName(
        seeking.where("reach2 = 0").select(cell.alias("asking"), cell.alias("found"), "reach2")).distinct()


def nearest_squares(points: DataFrame, k: int, asking: DataFrame | None = None, leaf_spots: int = LEAF_SPOTS) -> DataFrame:
    """``nearest_neighbors`` with the squared distance ``d2`` in micro-degrees, for the points of ``asking`` alone if given.

    ``asking`` holds some of the rows of ``points``; only leaves with one of them search.
    """
    columns = ["place_id", "id", "xm", "ym"]
    p = cut_lineage(points.select(*columns))
    asking = p if asking is None else asking.select(*columns)
    spots = cut_lineage(spots_of(p, k + 1))
    tree = cut_lineage(split_cells(spots, max(leaf_spots, k + 1)))
    leaves = cut_lineage(_reach(tree, k + 1))
    key = ["place_id", "level", "cx", "cy"]
    held = cut_lineage(_cells_of(spots).join(tree.where("leaf").select(*key), key).select(
        *key, (F.col("u") + F.col("left")).alias("xm"), (F.col("v") + F.col("below")).alias("ym"), "ids"))
    offered = held.groupBy(F.struct(*key).alias("found")).agg(F.collect_list(F.struct("xm", "ym", "ids")).alias("offered"))
    seekers = held.drop("ids").join(asking.select("place_id", "xm", "ym"), ["place_id", "xm", "ym"], "left_semi")
    pairs = _leaf_pairs(leaves, leaves.join(seekers, key, "left_semi"))
    met = pairs.join(offered, "found").drop("found").join(
        seekers.select(F.struct(*key).alias("asking"), "place_id", "xm", "ym"), "asking")
    x, y = F.col("xm"), F.col("ym")
    squares = F.transform("offered", lambda o: F.struct(
        ((o["xm"] - x) * (o["xm"] - x) + (o["ym"] - y) * (o["ym"] - y)).alias("d2"), o["ids"].alias("ids")))
    # without a reach, a leaf's own spots are enough
    near = F.filter(squares, lambda o: (F.col("reach2") == 0) | (o["d2"] <= F.col("reach2")))
    each = met.select("place_id", "xm", "ym", F.explode(near).alias("o")).select(
        "place_id", "xm", "ym", "o.d2", F.explode("o.ids").alias("neighbor_id"))
    best = top_k_per_group(each, ["place_id", "xm", "ym"], [F.col("d2").asc(), F.col("neighbor_id").asc()], k + 1,
                           salt=F.xxhash64("neighbor_id"))
    lists = best.groupBy("place_id", "xm", "ym").agg(F.sort_array(F.collect_list(F.struct("d2", "neighbor_id"))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["neighbor_id"] != F.col("id")), 1, k)
    return asking.join(lists, ["place_id", "xm", "ym"]).select("place_id", "id", F.posexplode(others).alias("rank", "n")).select(
        "place_id", "id", (F.col("rank") + 1).alias("rank"), "n.neighbor_id", "n.d2")


def nearest_neighbors(points: DataFrame, k: int = 5, leaf_spots: int = LEAF_SPOTS) -> DataFrame:
    """The ``k`` nearest other points of each point in its place, ties by neighbour id, fewer if the place has fewer.

    ``points`` has ``place_id``, a unique ``id`` and integer micro-degrees ``xm``
    and ``ym``; ``distance`` is in degrees.  ``leaf_spots`` changes the work, not the result.
    """
    return nearest_squares(points, k, leaf_spots=leaf_spots).withColumn("distance", degrees(F.col("d2"))).drop("d2")
