"""Feed parsing, geometry text, time parsing, tokenizers and cleaners on made-up rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from geoaffinity.functions import geometry as G
from geoaffinity.functions import text as T
from geoaffinity.functions.draws import uniform_draw
from geoaffinity.sources import feed as FD

# Made-up feed lines for the test: a post, a retweet without counts, a deletion notice,
# a rate-limit notice, truncated JSON, an object without id, a string id, blank lines.
LINES = [
    '{"created_at": "Sun Sep 01 23:30:00 -0700 2019", "id": 11, "text": "hi @bob see https://x.example/a",'
    ' "lang": "en", "favorite_count": 2, "retweet_count": 3, "user": {"id": 5, "screen_name": "al",'
    ' "followers_count": 10, "friends_count": 20, "location": ""},'
    ' "entities": {"hashtags": [{"text": "a"}, {"text": "b"}], "user_mentions": [{"screen_name": "bob", "id": 6}],'
    ' "urls": []}, "coordinates": {"type": "Point", "coordinates": [2.0, -0.0001]},'
    ' "place": {"id": "P", "name": "Town", "place_type": "city", "country": "C", "country_code": "CC",'
    ' "bounding_box": {"type": "Polygon", "coordinates": [[[0, 0], [0, 1], [1, 1], [1, 0]]]}}}',
    '{"created_at": "2019-09-01T10:00:00Z", "id": 12, "text": "RT x", "retweeted_status": {"id": 1},'
    ' "place": {"id": "P", "bounding_box": {"kind": "unknown"}}, "coordinates": null}',
    '{"delete": {"status": {"id": 11}}}',
    '{"limit": {"track": 5}}',
    '{"created_at": "Sun Sep 01 23:30:00 -0700 2019", "id": 13, "text": "cut',
    '{"foo": 1}',
    '{"id": "14"}',
    "",
    "   ",
]


def feed(spark):
    ts = datetime.datetime(2019, 9, 2, 7, 0)
    return spark.createDataFrame([(ts, line) for line in LINES], "captured_at timestamp, line string")


def test_normalize_posts_shapes_every_non_empty_line(spark):
    rows = FD.normalize_posts(feed(spark)).collect()
    assert len(rows) == 7
    post = [r for r in rows if r.id == 11][0]
    assert post.created_timestamp == datetime.datetime(2019, 9, 2, 6, 30)
    assert (post.year, post.month, post.day, post.hour) == (2019, 9, 2, 6)
    assert post.location_geometry == "POINT (2 -0.0001)"
    assert post.place_geometry == "POLYGON ((0 0, 0 1, 1 1, 1 0, 0 0))"
    assert (post.hashtags, post.user_mentions, post.user_id_mentions, post.expanded_urls) == ("a;b", "bob", "6", "")
    assert post.favorite_count == 2.0 and post.user_following_count == 20.0 and post.is_retweet == 0.0
    rt = [r for r in rows if r.id == 12][0]
    assert rt.is_retweet == 1.0 and rt.created_timestamp is None and rt.year is None
    assert rt.place_geometry is None and rt.location_geometry is None and rt.favorite_count is None
    others = [r for r in rows if r.id is None]
    assert len(others) == 5
    assert all(r.is_retweet == 0.0 and r.hashtags == "" and r.tweet is None for r in others)


def test_quarantine_reasons(spark):
    got = sorted(r.reason for r in FD.quarantine(feed(spark)).collect())
    assert got == ["delete", "empty", "empty", "limit", "malformed", "other", "other"]


def test_number_formats(spark):
    df = spark.createDataFrame([(2.0, 12_500_000), (1e-4, -3), (-81.5413380, 0)], "d double, m long")
    got = [(r.a, r.b) for r in df.select(G.plain_number(F.col("d")).alias("a"),
                                          G.micro_number(F.col("m")).alias("b")).collect()]
    assert got == [("2", "12.5"), ("0.0001", "-0.000003"), ("-81.541338", "0")]


def test_tokenizers(spark):
    df = spark.createDataFrame([("Héllo, WORLD_1! it's 3.5 ¿ok? -- a",)], "t string")
    r = df.select(T.word_tokens(F.col("t")).alias("w"), T.split_tokens(F.col("t")).alias("s"),
                  T.punct_tokens(F.col("t")).alias("p")).first()
    assert r.w == ["héllo", "world_1", "it", "s", "3", "5", "ok", "a"]
    assert r.s == ["héllo", "world1", "its", "35", "ok", "a"]
    assert r.p == ["héllo", "world_1", "it", "ok", "--"]


def test_cleaners(spark):
    df = spark.createDataFrame([('  "Great" &amp; fun &lt;b&gt;; @home #1 *_- ',)], "t string")
    r = df.select(T.clean_review(F.col("t")).alias("c"), T.clean_markup(F.col("t")).alias("m")).first()
    assert r.c == "Great  home 1"
    assert r.m == '  "great" & fun ; @home #1 *_- '
    masked = spark.createDataFrame([("@a_1 see www.x.org/p and HTTPS://y now",)], "t string").select(
        T.mask_urls(T.mask_mentions(F.col("t"))).alias("m")).first().m
    assert masked == "@usermention see sharedurl and sharedurl now"


def test_normalize_answer(spark):
    df = spark.createDataFrame([("The  Big, apple!",)], "t string")
    assert df.select(T.normalize_answer(F.col("t")).alias("n")).first().n == "big apple"


def test_uniform_draw_matches_md5(spark):
    import hashlib

    want = int(hashlib.md5(b"42:abc").hexdigest()[:8], 16) / 2 ** 32
    got = spark.range(1).select(uniform_draw(42, F.lit("abc")).alias("u")).first().u
    assert abs(got - want) < 1e-15
