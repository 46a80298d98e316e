"""Geometry as text: GeoJSON to WKT, WKT points to coordinates, exact number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_GEOJSON_HEAD = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.StringType()),
])
_POINT = T.ArrayType(T.DoubleType())
_POLYGON = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))


def plain_number(c: Column) -> Column:
    """A double as a plain decimal: no exponent, no trailing zeros (``2.0`` -> ``2``, ``1e-4`` -> ``0.0001``)."""
    text = c.try_cast(T.DecimalType(38, 18)).cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")


def micro_number(c: Column) -> Column:
    """An integer count of micro-degrees written as plain decimal degrees (``12500000`` -> ``12.5``)."""
    a = F.abs(c)
    whole = (a / F.lit(1_000_000)).cast("long").cast("string")
    frac = F.regexp_replace(F.lpad((a % F.lit(1_000_000)).cast("string"), 6, "0"), r"0+$", "")
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, whole, F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)))


def _coordinate_pair(p: Column) -> Column:
    return F.concat(plain_number(p[0]), F.lit(" "), plain_number(p[1]))


def _valid_position(p: Column) -> Column:
    return (F.size(p) >= 2) & p[0].isNotNull() & p[1].isNotNull()


GEOJSON_STRUCT = _GEOJSON_HEAD


def geojson_to_wkt(c: Column) -> Column:
    """GeoJSON text of a Point or Polygon -> WKT; open rings are closed; anything else -> null."""
    return geometry_to_wkt(F.from_json(c, _GEOJSON_HEAD))


def geometry_to_wkt(head: Column) -> Column:
    """A parsed GeoJSON head (``type``, ``coordinates`` as JSON text) -> WKT, as ``geojson_to_wkt``."""
    point = F.from_json(head["coordinates"], _POINT)
    rings = F.from_json(head["coordinates"], _POLYGON)
    closed = F.transform(
        rings,
        lambda r: F.when(
            (F.size(r) > 0) & ~((r[0][0] == F.element_at(r, -1)[0]) & (r[0][1] == F.element_at(r, -1)[1])),
            F.concat(r, F.array(r[0])),
        ).otherwise(r),
    )
    ring_text = F.transform(
        closed, lambda r: F.concat(F.lit("("), F.array_join(F.transform(r, _coordinate_pair), ", "), F.lit(")"))
    )
    rings_ok = (
        (F.size(rings) > 0)
        & F.forall(rings, lambda r: (F.size(r) > 0) & F.forall(r, _valid_position))
    )
    point_wkt = F.when(_valid_position(point), F.concat(F.lit("POINT ("), _coordinate_pair(point), F.lit(")")))
    polygon_wkt = F.when(rings_ok, F.concat(F.lit("POLYGON ("), F.array_join(ring_text, ", "), F.lit(")")))
    return (
        F.when(head["type"] == "Point", point_wkt)
        .when(head["type"] == "Polygon", polygon_wkt)
    )


_POINT_PATTERN = r"^\s*POINT\s*\(\s*(-?[0-9]+(?:\.[0-9]+)?)\s+(-?[0-9]+(?:\.[0-9]+)?)\s*\)\s*$"


def wkt_point_x(c: Column) -> Column:
    """Longitude of a ``POINT (x y)`` text; null for other geometry or bad text."""
    return F.when(c.rlike(_POINT_PATTERN), F.regexp_extract(c, _POINT_PATTERN, 1).try_cast("double"))


def wkt_point_y(c: Column) -> Column:
    """Latitude of a ``POINT (x y)`` text; null for other geometry or bad text."""
    return F.when(c.rlike(_POINT_PATTERN), F.regexp_extract(c, _POINT_PATTERN, 2).try_cast("double"))


def wkt_point_micro(c: Column, axis: int) -> Column:
    """Coordinate of a ``POINT`` text in integer micro-degrees, rounded half away from zero."""
    text = F.regexp_extract(c, _POINT_PATTERN, axis)
    exact = text.try_cast(T.DecimalType(38, 12))
    return F.when(c.rlike(_POINT_PATTERN), F.round(exact * F.lit(1_000_000), 0).cast("long"))


_RING = r"\(([^()]*)\)"


def wkt_rings(c: Column) -> Column:
    """Rings of a ``POLYGON ((x y, ...), ...)`` text as ``array<array<struct<x,y>>>``; other text -> null."""
    body = F.regexp_extract(c, r"^\s*POLYGON\s*\((.*)\)\s*$", 1)
    rings = F.regexp_extract_all(body, F.lit(_RING), 1)
    parsed = F.transform(rings, lambda r: F.transform(
        F.split(F.trim(r), r"\s*,\s*"),
        lambda p: F.struct(
            F.split(F.trim(p), r"\s+")[0].try_cast("double").alias("x"),
            F.split(F.trim(p), r"\s+")[1].try_cast("double").alias("y"))))
    return F.when(c.rlike(r"^\s*POLYGON\s*\(\s*\("), parsed)
