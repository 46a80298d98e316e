"""The raw post feed: JSON lines parsed against a fixed nested schema, flattened to typed posts.

A feed row is ``(captured_at, line)``.  A line is a post when it is one JSON
object with an integer top-level ``id``; deletion and rate-limit notices,
truncated JSON and other records are not posts.  Non-post lines still give a
row (all columns null, ``is_retweet`` 0.0, entity columns '') so run
statistics count them, exactly as a permissive JSON reader would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoaffinity.functions.geometry import GEOJSON_STRUCT, geometry_to_wkt

S = T.StringType()
L = T.LongType()
D = T.DoubleType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


PLACE_SCHEMA = _struct(
    ("id", S), ("url", S), ("place_type", S), ("name", S), ("full_name", S),
    ("country_code", S), ("country", S), ("bounding_box", GEOJSON_STRUCT),
)
USER_SCHEMA = _struct(
    ("id", L), ("id_str", S), ("screen_name", S), ("followers_count", D), ("friends_count", D), ("location", S),
)
ENTITIES_SCHEMA = _struct(
    ("hashtags", T.ArrayType(_struct(("text", S)))),
    ("user_mentions", T.ArrayType(_struct(("screen_name", S), ("id", L)))),
    ("urls", T.ArrayType(_struct(("expanded_url", S)))),
)

# Fixed schema of one raw post.  GeoJSON objects are read as (type, coordinates as JSON
# text), parsed further by type; the retweeted post is kept as JSON text; counts are read
# as doubles, the type they have in the post table.
RAW_POST_SCHEMA = _struct(
    ("created_at", S), ("id", L), ("id_str", S), ("text", S), ("lang", S),
    ("favorite_count", D), ("retweet_count", D), ("retweeted_status", S),
    ("coordinates", GEOJSON_STRUCT), ("place", PLACE_SCHEMA), ("user", USER_SCHEMA), ("entities", ENTITIES_SCHEMA),
    ("_malformed", S),
)

POST_COLUMNS = [
    "id", "tweet", "lang", "favorite_count", "retweet_count", "is_retweet",
    "user_id", "user_name", "user_followers_count", "user_following_count", "user_location",
    "created_timestamp", "year", "month", "day", "hour",
    "hashtags", "user_mentions", "user_id_mentions", "expanded_urls",
    "location_geometry", "place_geometry", "place_id", "place_name", "place_full_name",
    "country", "country_code", "place_type", "place_url",
]

RAW_COLUMNS = ["created_at", "text", "retweeted_status", "coordinates", "place", "user", "entities"]

# Post times look like 'Sun Sep 01 23:30:00 -0700 2019'.  The day name is checked and
# cut, then the rest parsed; any other text (ISO times included) gives null.
_DAY_PREFIX = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def parse_post_time(c: Column) -> Column:
    """Post creation text -> timestamp (an instant), null when it does not parse."""
    return F.when(c.rlike(_DAY_PREFIX), F.try_to_timestamp(F.substring(c, 5, 1 << 20), F.lit(_TIME_FORMAT)))


def utc_parts(ts: Column) -> dict[str, Column]:
    """UTC year, month, day and hour of an instant, independent of the session time zone."""
    secs = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "hour": F.pmod(secs, F.lit(86400)).cast("int") / F.lit(3600),
    }


def parse_lines(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse each non-empty feed line; adds ``raw`` (null for lines that are not posts)."""
    parsed = F.from_json(F.col(line_col), RAW_POST_SCHEMA, {"columnNameOfCorruptRecord": "_malformed"})
    lines = feed.where(~F.col(line_col).rlike(r"^\s*$"))
    with_raw = lines.withColumn("_p", parsed)
    # A field of the wrong type also sets the malformed column, but the line is
    # still a JSON object; only lines that are not JSON objects at all lose the post.
    is_post = F.col("_p.id").isNotNull() & (
        F.col("_p._malformed").isNull() | F.json_object_keys(F.col(line_col)).isNotNull()
    )
    return with_raw.withColumn("raw", F.when(is_post, F.col("_p"))).drop("_p")


def read_post_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw post lines (``line``) of all text files under ``path``, in whatever folders, compressed or not."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    return lines.withColumnRenamed("value", "line")


def _joined(arr: Column, field: str, cast: str | None = None) -> Column:
    values = F.transform(arr, lambda e: e[field].cast(cast) if cast else e[field])
    return F.coalesce(F.concat_ws(";", values), F.lit(""))


def flat_post_columns(raw: Column) -> list[Column]:
    """The 29 post columns computed from the parsed raw struct."""
    ts = parse_post_time(raw["created_at"])
    parts = utc_parts(ts)
    place = raw["place"]
    user = raw["user"]
    ent = raw["entities"]
    return [
        raw["id"].alias("id"),
        raw["text"].alias("tweet"),
        raw["lang"].alias("lang"),
        raw["favorite_count"].alias("favorite_count"),
        raw["retweet_count"].alias("retweet_count"),
        F.when(raw["retweeted_status"].isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)).alias("is_retweet"),
        user["id"].alias("user_id"),
        user["screen_name"].alias("user_name"),
        user["followers_count"].alias("user_followers_count"),
        user["friends_count"].alias("user_following_count"),
        user["location"].alias("user_location"),
        ts.alias("created_timestamp"),
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        parts["hour"].cast("int").alias("hour"),
        _joined(ent["hashtags"], "text").alias("hashtags"),
        _joined(ent["user_mentions"], "screen_name").alias("user_mentions"),
        _joined(ent["user_mentions"], "id", "string").alias("user_id_mentions"),
        _joined(ent["urls"], "expanded_url").alias("expanded_urls"),
        geometry_to_wkt(raw["coordinates"]).alias("location_geometry"),
        geometry_to_wkt(place["bounding_box"]).alias("place_geometry"),
        place["id"].alias("place_id"),
        place["name"].alias("place_name"),
        place["full_name"].alias("place_full_name"),
        place["country"].alias("country"),
        place["country_code"].alias("country_code"),
        place["place_type"].alias("place_type"),
        place["url"].alias("place_url"),
    ]


def normalize_posts(feed: DataFrame, keep_raw: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Feed rows -> one flat post row per non-empty line (row count unchanged).

    ``keep_raw`` also keeps the raw nested columns (``place``, ``user``, ``text`` ...)
    so a caller predicate may name raw and flat columns alike.  ``keep`` carries
    feed columns through (for example ``captured_at``).
    """
    parsed = parse_lines(feed)
    raw = F.col("raw")
    cols = [F.col(k) for k in (keep or [])] + flat_post_columns(raw)
    if keep_raw:
        cols += [raw[c].alias(c) for c in RAW_COLUMNS]
    return parsed.select(*cols)


def posts_table(feed: DataFrame) -> DataFrame:
    """The flat post table of a feed: the 29 post columns only."""
    return normalize_posts(feed)


def select_where(posts_with_raw: DataFrame, predicate: str | None, columns: list[str] = POST_COLUMNS) -> DataFrame:
    """Apply a caller's SQL predicate (raw or flat columns) and project to ``columns``."""
    df = posts_with_raw.where(F.expr(predicate)) if predicate else posts_with_raw
    return df.select(*columns)


def quarantine(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Feed rows that are not posts, with the reason: empty, malformed, delete, limit or other."""
    line = F.col(line_col)
    keys = F.json_object_keys(line)
    parsed_id = F.from_json(line, _struct(("id", L)))["id"]
    reason = (
        F.when(line.rlike(r"^\s*$"), F.lit("empty"))
        .when(keys.isNull(), F.lit("malformed"))
        .when(parsed_id.isNotNull(), F.lit(None).cast("string"))
        .when(F.array_contains(keys, "delete"), F.lit("delete"))
        .when(F.array_contains(keys, "limit"), F.lit("limit"))
        .otherwise(F.lit("other"))
    )
    return (
        feed.select("captured_at", line.alias("line"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
