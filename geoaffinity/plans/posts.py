"""Post ingestion and post-table profiles.

``ingest_posts_job`` is the batch job: it reads the feed, flattens posts,
applies an optional caller predicate and spam model, appends the posts as
Parquet partitioned by year/month/day/hour and writes run statistics.  It runs
as an available-now Structured Streaming query, so the file sink's commit log
makes a rerun after a stop add no line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaffinity.operators import profile
from geoaffinity.sources import feed as feedsrc
from geoaffinity.sources.tables import read_table

DEFAULT_PREDICATE = "place is not null and lang = 'en'"


def feed_table(spark: SparkSession, data_dir: str, table: str = "post_feed") -> DataFrame:
    return read_table(spark, data_dir, table, ["captured_at", "line"])


def posts(spark: SparkSession, data_dir: str, table: str = "post_feed") -> DataFrame:
    """All lines of a feed table as flat post rows (non-post lines as all-null rows)."""
    return feedsrc.normalize_posts(feed_table(spark, data_dir, table))


def ingest_posts_job(spark: SparkSession, feed_dir: str, posts_out: str, stats_out: str, checkpoint: str,
                     predicate: str | None = None, spam_model_path: str | None = None,
                     file_glob: str | None = None) -> dict[str, DataFrame]:
    """Feed files -> partitioned posts (appended exactly once) and run statistics.

    Posts pass the caller's SQL ``predicate`` (raw or flat columns) and, with a
    saved spam pipeline, the spam filter.  Statistics are written as one JSON
    record each under ``stats_out``: ``final_stats`` always, ``full_stats``
    (all lines) when a filter is set, ``condition_stats`` (after the predicate,
    before the spam filter) when both are.  Lines that are not posts are kept
    with their reason under ``quarantine`` and counted in ``quarantine_counts``.
    A later run reads the new files only; its statistics add up from counts that
    each run leaves under ``parts``.
    """
    from pyspark.ml import PipelineModel

    from geoaffinity.plans.models import filter_spam_posts
    from geoaffinity.sources.sinks import write_statistics
    from geoaffinity.streaming import feed as S
    from geoaffinity.streaming import statistics as ST
    from geoaffinity.streaming.feed import PARTITIONS, read_feed_stream

    model = PipelineModel.load(spam_model_path) if spam_model_path else None

    def without_spam(kept: DataFrame) -> DataFrame:
        return filter_spam_posts(kept, model).select(*feedsrc.POST_COLUMNS, "is_spam") if model else kept

    stream_feed = read_feed_stream(spark, feed_dir, file_glob=file_glob)
    stream_final = without_spam(feedsrc.select_where(feedsrc.normalize_posts(stream_feed, keep_raw=True), predicate))
    query = (S.by_hour(stream_final).writeStream.format("parquet").option("path", posts_out)
             .option("checkpointLocation", checkpoint).partitionBy(*PARTITIONS).outputMode("append")
             .trigger(availableNow=True).start())
    bad = S.start_quarantine(spark, feed_dir, stats_out.rstrip("/") + "/quarantine", checkpoint + "-quarantine",
                             file_glob=file_glob)
    parts = stats_out.rstrip("/") + "/parts"
    counted = ST.start_statistics(spark, feed_dir, parts, checkpoint + "-statistics", predicate, model, file_glob=file_glob)
    for stream in (query, bad, counted):
        stream.awaitTermination()
    S.quarantine_counts(spark, stats_out.rstrip("/") + "/quarantine").coalesce(1).write.mode("overwrite").json(
        stats_out.rstrip("/") + "/quarantine_counts")

    stats = {"final_stats": ST.feed_statistics(spark, parts)}
    if predicate or model:
        stats["full_stats"] = ST.feed_statistics(spark, parts, "everything")
    if predicate and model:
        stats["condition_stats"] = ST.feed_statistics(spark, parts, "condition")
    for name, df in stats.items():
        write_statistics(df, f"{stats_out.rstrip('/')}/{name}")
    return stats


# ---- named queries -------------------------------------------------------------

def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts(spark, data_dir)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedsrc.quarantine(feed_table(spark, data_dir))


def post_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.post_statistics(posts(spark, data_dir))


def filtered_post_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = feedsrc.normalize_posts(feed_table(spark, data_dir), keep_raw=True)
    return profile.post_statistics(feedsrc.select_where(wide, DEFAULT_PREDICATE))


def approx_post_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_post_statistics(posts(spark, data_dir))


def place_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.place_breakdown(posts(spark, data_dir), ["lang", "country"])


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.geo_coverage(posts(spark, data_dir))


def capture_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hours after creation posts are captured (the lag-hour buckets are few)."""
    return profile.capture_lag_profile(feedsrc.normalize_posts(feed_table(spark, data_dir), keep=["captured_at"]))


def place_month_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of posts and users per place, for picking areas worth analysing."""
    return profile.place_month_trends(posts(spark, data_dir))


def describe_places(spark: SparkSession, data_dir: str, country_code: str | None = None,
                    min_count: int = 1000) -> DataFrame:
    df = posts(spark, data_dir)
    filters = {"country_code": country_code} if country_code else {}
    return profile.count_by(profile.filter_equals(df, filters), "place_name", "tweet", min_count)


# ---- expected-result SQL (DuckDB, tables as views under their names) ------------------------
# Posts as the feed parser defines them, for the columns the profile queries use.
POSTS_SQL = r"""
SELECT
  CAST(json_extract(j, '$.id') AS BIGINT) AS id,
  json_extract_string(j, '$.text') AS tweet,
  json_extract_string(j, '$.lang') AS lang,
  TRY_CAST(json_extract(j, '$.user.id') AS BIGINT) AS user_id,
  json_extract_string(j, '$.place.id') AS place_id,
  json_extract_string(j, '$.place.name') AS place_name,
  json_extract_string(j, '$.place.country') AS country,
  json_extract_string(j, '$.place.country_code') AS country_code,
  json_extract_string(j, '$.place.place_type') AS place_type,
  json_extract_string(j, '$.user.location') AS user_location,
  CASE WHEN json_type(j, '$.favorite_count') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(j, '$.favorite_count') AS DOUBLE) END AS favorite_count,
  CASE WHEN json_type(j, '$.retweet_count') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(j, '$.retweet_count') AS DOUBLE) END AS retweet_count,
  CASE WHEN json_type(j, '$.user.followers_count') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(j, '$.user.followers_count') AS DOUBLE) END AS user_followers_count,
  CASE WHEN json_type(j, '$.user.friends_count') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(j, '$.user.friends_count') AS DOUBLE) END AS user_following_count,
  CASE WHEN coalesce(json_type(j, '$.retweeted_status') <> 'NULL', false) THEN 1.0 ELSE 0.0 END AS is_retweet,
  coalesce(json_type(j, '$.place') = 'OBJECT', false) AS has_place,
  CASE WHEN regexp_matches(json_extract_string(j, '$.created_at'), '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
       THEN try_strptime(json_extract_string(j, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') END AS created,
  CASE WHEN pt THEN json_extract_string(j, '$.coordinates.coordinates[0]') END AS x_text,
  CASE WHEN pt THEN json_extract_string(j, '$.coordinates.coordinates[1]') END AS y_text
FROM (
  SELECT j,
         coalesce(json_extract_string(j, '$.coordinates.type') = 'Point'
                  AND json_type(j, '$.coordinates.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  AND json_type(j, '$.coordinates.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false) AS pt
  FROM (
    SELECT CASE WHEN coalesce(json_type(v) = 'OBJECT' AND json_type(v, '$.id') IN ('BIGINT', 'UBIGINT')
                              AND TRY_CAST(json_extract(v, '$.id') AS BIGINT) IS NOT NULL, false)
                THEN v END AS j
    FROM (SELECT CASE WHEN json_valid(line) THEN line END AS v
          FROM post_feed WHERE NOT regexp_matches(line, '^\s*$'))
  )
)
"""

_STATISTICS = """
SELECT
  (SELECT count(*) FROM s) AS tweetCount,
  (SELECT count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) FROM s) AS userCount,
  coalesce((SELECT avg(n) FROM (SELECT strftime(created, '%Y-%m') AS m, count(*) AS n FROM s GROUP BY m)), 0.0)
    AS avgTweetsPerMonth,
  (SELECT count(DISTINCT place_name) + max(CASE WHEN place_name IS NULL THEN 1 ELSE 0 END) FROM s) AS locationCount,
  (SELECT map_from_entries(list({'k': k, 'v': n})) FROM
     (SELECT coalesce(place_type, 'undefined') AS k, count(*) AS n FROM s GROUP BY k)) AS tweetCountByLocationType,
  (SELECT map_from_entries(list({'k': k, 'v': n})) FROM
     (SELECT coalesce(lang, 'undefined') AS k, count(*) AS n FROM s GROUP BY k)) AS tweetCountByLanguage,
  (SELECT map_from_entries(list({'k': k, 'v': n})) FROM
     (SELECT coalesce(country, 'undefined') AS k, count(*) AS n FROM s GROUP BY k)) AS tweetCountByCountry
"""

POST_STATISTICS_SQL = f"""
WITH s AS ({POSTS_SQL})
{_STATISTICS}
"""

FILTERED_POST_STATISTICS_SQL = f"""
WITH s AS (SELECT * FROM ({POSTS_SQL}) WHERE has_place AND lang = 'en')
{_STATISTICS}
"""

PLACE_BREAKDOWN_SQL = f"""
WITH posts AS ({POSTS_SQL})
SELECT lang, country, count(*) AS posts FROM posts GROUP BY lang, country
"""

GEO_COVERAGE_SQL = f"""
WITH posts AS ({POSTS_SQL})
SELECT count(*) AS posts,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE place_id IS NOT NULL) AS place_posts,
       count(DISTINCT user_id) FILTER (WHERE place_id IS NOT NULL) AS place_users,
       count(*) FILTER (WHERE x_text IS NOT NULL) AS point_posts,
       count(*) FILTER (WHERE place_id IS NOT NULL AND x_text IS NULL) AS place_no_point_posts
FROM posts
"""

DESCRIBE_PLACES_SQL = f"""
WITH posts AS ({POSTS_SQL})
SELECT place_name, count(tweet) AS place_namecount
FROM posts WHERE place_name IS NOT NULL
GROUP BY place_name HAVING count(tweet) >= 1000
ORDER BY place_namecount DESC, place_name
"""

CAPTURE_LAG_PROFILE_SQL = r"""
WITH p AS (
  SELECT captured_at,
         CASE WHEN regexp_matches(json_extract_string(j, '$.created_at'), '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
              THEN try_strptime(json_extract_string(j, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') END AS created
  FROM (
    SELECT captured_at,
           CASE WHEN coalesce(json_type(v) = 'OBJECT' AND json_type(v, '$.id') IN ('BIGINT', 'UBIGINT')
                              AND TRY_CAST(json_extract(v, '$.id') AS BIGINT) IS NOT NULL, false)
                THEN v END AS j
    FROM (SELECT captured_at, CASE WHEN json_valid(line) THEN line END AS v
          FROM post_feed WHERE NOT regexp_matches(line, '^\s*$'))
  )
),
b AS (
  SELECT CAST(floor((epoch_us(captured_at) - epoch_us(created)) / 3600000000.0) AS BIGINT) AS lag_hours,
         count(*) AS posts
  FROM p WHERE created IS NOT NULL GROUP BY 1
)
SELECT lag_hours, posts, sum(posts) OVER (ORDER BY lag_hours) / sum(posts) OVER () AS share_at_most FROM b
"""

PLACE_MONTH_TRENDS_SQL = f"""
WITH m AS (
  SELECT place_id, CAST(year(created) AS INTEGER) * 12 + CAST(month(created) AS INTEGER) - 1 AS mi,
         count(*) AS posts, count(DISTINCT user_id) AS users
  FROM ({POSTS_SQL}) WHERE place_id IS NOT NULL AND created IS NOT NULL
  GROUP BY ALL
), k AS (SELECT place_id, mi FROM m UNION SELECT place_id, mi + 1 FROM m)
SELECT k.place_id, CAST(k.mi // 12 AS INTEGER) AS year, CAST(k.mi % 12 + 1 AS INTEGER) AS month,
       coalesce(c.posts, 0) AS posts, coalesce(c.users, 0) AS users,
       coalesce(p.posts, 0) AS prev_posts, coalesce(p.users, 0) AS prev_users,
       coalesce(c.posts, 0) - coalesce(p.posts, 0) AS posts_change,
       coalesce(c.users, 0) - coalesce(p.users, 0) AS users_change,
       CASE WHEN p.posts > 0 THEN coalesce(c.posts, 0) / p.posts - 1 END AS posts_growth
FROM k
LEFT JOIN m c ON c.place_id = k.place_id AND c.mi = k.mi
LEFT JOIN m p ON p.place_id = k.place_id AND p.mi = k.mi - 1
"""

FEED_QUARANTINE_SQL = r"""
SELECT captured_at, line, reason FROM (
  SELECT captured_at, line,
    CASE
      WHEN regexp_matches(line, '^\s*$') THEN 'empty'
      WHEN NOT coalesce(json_type(v) = 'OBJECT', false) THEN 'malformed'
      WHEN json_type(v, '$.id') IN ('BIGINT', 'UBIGINT')
           AND TRY_CAST(json_extract(v, '$.id') AS BIGINT) IS NOT NULL THEN NULL
      WHEN list_contains(json_keys(v), 'delete') THEN 'delete'
      WHEN list_contains(json_keys(v), 'limit') THEN 'limit'
      ELSE 'other'
    END AS reason
  FROM (SELECT captured_at, line, CASE WHEN json_valid(line) THEN line END AS v FROM post_feed)
) WHERE reason IS NOT NULL
"""

# A JSON number's text as a plain decimal without exponent or trailing zeros.
_NUM = ("regexp_replace(regexp_replace(CAST(CAST({t} AS DECIMAL(38, 18)) AS VARCHAR), '0+$', ''), '\\.$', '')")
_IS_NUM = "coalesce(json_type({j}) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false)"


def _count(path: str) -> str:
    return (f"CASE WHEN {_IS_NUM.format(j=f'j, {path!r}')} THEN CAST(json_extract(j, {path!r}) AS DOUBLE) END")


def _joined(path: str) -> str:
    return f"coalesce(array_to_string(json_extract_string(j, {path!r}), ';'), '')"


def _point(base: str) -> str:
    x, y = f"{base}.coordinates[0]", f"{base}.coordinates[1]"
    return (f"CASE WHEN json_extract_string(j, '{base}.type') = 'Point' AND {_IS_NUM.format(j=f'j, {x!r}')}"
            f" AND {_IS_NUM.format(j=f'j, {y!r}')} THEN 'POINT (' || {_NUM.format(t=f'json_extract_string(j, {x!r})')}"
            f" || ' ' || {_NUM.format(t=f'json_extract_string(j, {y!r})')} || ')' END")


# Every non-empty feed line as one flat post row (lines that are not posts give null columns).
INGEST_POSTS_SQL = f"""
WITH b AS (
  SELECT CASE WHEN coalesce(json_type(v) = 'OBJECT' AND json_type(v, '$.id') IN ('BIGINT', 'UBIGINT')
                            AND TRY_CAST(json_extract(v, '$.id') AS BIGINT) IS NOT NULL, false) THEN v END AS j
  FROM (SELECT CASE WHEN json_valid(line) THEN line END AS v FROM post_feed WHERE NOT regexp_matches(line, '^\\s*$'))
),
f AS (
  SELECT j,
    CASE WHEN regexp_matches(json_extract_string(j, '$.created_at'), '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
         THEN try_strptime(json_extract_string(j, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') END AS ts,
    CASE WHEN json_extract_string(j, '$.place.bounding_box.type') = 'Polygon'
         THEN TRY_CAST(json_extract(j, '$.place.bounding_box.coordinates') AS VARCHAR[][][]) END AS rings_text
  FROM b
),
g AS (
  SELECT *,
    CASE WHEN len(rings_text) > 0 AND list_bool_and(list_transform(rings_text, lambda r: len(r) > 0
              AND list_bool_and(list_transform(r, lambda p: len(p) >= 2 AND TRY_CAST(p[1] AS DOUBLE) IS NOT NULL
                                                  AND TRY_CAST(p[2] AS DOUBLE) IS NOT NULL))))
         THEN 'POLYGON (' || array_to_string(list_transform(rings_text, lambda r:
                '(' || array_to_string(list_transform(
                   CASE WHEN CAST(r[1][1] AS DOUBLE) = CAST(r[-1][1] AS DOUBLE)
                         AND CAST(r[1][2] AS DOUBLE) = CAST(r[-1][2] AS DOUBLE) THEN r ELSE list_append(r, r[1]) END,
                   lambda p: {_NUM.format(t="p[1]")} || ' ' || {_NUM.format(t="p[2]")}), ', ') || ')'), ', ') || ')'
    END AS place_geometry
  FROM f
)
SELECT
  CAST(json_extract(j, '$.id') AS BIGINT) AS id,
  json_extract_string(j, '$.text') AS tweet,
  json_extract_string(j, '$.lang') AS lang,
  {_count('$.favorite_count')} AS favorite_count,
  {_count('$.retweet_count')} AS retweet_count,
  CASE WHEN coalesce(json_type(j, '$.retweeted_status') <> 'NULL', false) THEN 1.0 ELSE 0.0 END AS is_retweet,
  TRY_CAST(json_extract(j, '$.user.id') AS BIGINT) AS user_id,
  json_extract_string(j, '$.user.screen_name') AS user_name,
  {_count('$.user.followers_count')} AS user_followers_count,
  {_count('$.user.friends_count')} AS user_following_count,
  json_extract_string(j, '$.user.location') AS user_location,
  ts AS created_timestamp,
  CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
  CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
  {_joined('$.entities.hashtags[*].text')} AS hashtags,
  {_joined('$.entities.user_mentions[*].screen_name')} AS user_mentions,
  {_joined('$.entities.user_mentions[*].id')} AS user_id_mentions,
  {_joined('$.entities.urls[*].expanded_url')} AS expanded_urls,
  {_point('$.coordinates')} AS location_geometry,
  place_geometry,
  json_extract_string(j, '$.place.id') AS place_id,
  json_extract_string(j, '$.place.name') AS place_name,
  json_extract_string(j, '$.place.full_name') AS place_full_name,
  json_extract_string(j, '$.place.country') AS country,
  json_extract_string(j, '$.place.country_code') AS country_code,
  json_extract_string(j, '$.place.place_type') AS place_type,
  json_extract_string(j, '$.place.url') AS place_url
FROM g
"""

# The newest line of each post id, equal times by the line's bytes, unless a deletion notice names the id.
CURRENT_POSTS_SQL = f"""
WITH o AS (
  SELECT *, coalesce(json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.id') AS BIGINT) IS NOT NULL,
                     false) AS is_post
  FROM (SELECT captured_at, line, CASE WHEN json_valid(line) THEN line END AS j FROM post_feed) WHERE json_type(j) = 'OBJECT'
),
gone AS (SELECT TRY_CAST(json_extract(j, '$.delete.status.id') AS BIGINT) AS id FROM o
         WHERE NOT is_post AND json_type(j, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')),
p AS (SELECT CAST(json_extract(j, '$.id') AS BIGINT) AS id, captured_at, line, j FROM o WHERE is_post),
newest AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY captured_at DESC, encode(line) DESC) AS r FROM p)
SELECT id, captured_at, json_extract_string(j, '$.text') AS tweet, json_extract_string(j, '$.lang') AS lang,
       TRY_CAST(json_extract(j, '$.user.id') AS BIGINT) AS user_id,
       {_count('$.favorite_count')} AS favorite_count, {_count('$.retweet_count')} AS retweet_count,
       CASE WHEN regexp_matches(json_extract_string(j, '$.created_at'), '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
            THEN try_strptime(json_extract_string(j, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') END AS created_timestamp,
       json_extract_string(j, '$.place.id') AS place_id, {_point('$.coordinates')} AS location_geometry
FROM newest WHERE r = 1 AND id NOT IN (SELECT id FROM gone WHERE id IS NOT NULL)
"""
