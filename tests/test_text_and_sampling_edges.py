"""Rows at the edge of a rule: unusual characters, empty values, repeated rows and other partitionings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geoaffinity.functions.text import punct_tokens, word_tokens
from geoaffinity.operators.catalog import sample_about
from geoaffinity.operators.qa import answer_token_spans
from geoaffinity.operators.ranking import ordered_positions


def test_tokens_map_each_character_and_take_digits_only(spark):
    row = spark.createDataFrame([("İx ΟΔΟΣ ½ ٣a",)], "t string").select(word_tokens(F.col("t")), punct_tokens(F.col("t"), 1)).first()
    assert row[0] == ["ix", "οδοσ", "٣a"]
    assert row[1] == ["ix", "οδοσ", "½", "٣a"]


def test_one_seed_gives_one_sample_under_any_partitioning(spark):
    rows = spark.range(3000).selectExpr("id % 700 as a", "concat('r', id % 700) as b")
    first, second = (sample_about(rows.repartition(n), 500, 7).collect() for n in (2, 9))
    assert sorted(first) == sorted(second)
    assert 380 < len(first) < 620


def test_positions_are_complete_with_columns_outside_the_order(spark):
    rows = spark.range(0, 1_000_000, 1, 16).selectExpr("xxhash64(id) as k", "uuid() as extra")
    found = ordered_positions(rows, [F.col("k").asc()]).agg(F.countDistinct("position"), F.max("position")).first()
    assert tuple(found) == (1_000_000, 1_000_000)


def test_empty_answers_have_no_tokens(spark):
    flat = spark.createDataFrame([("q", "one word", "", 1, [""])],
                                 "question_id string, context string, answer_text string, answer_start int, all_answers array<string>")
    assert answer_token_spans(flat).first().start_token is None


def test_taxonomies_must_be_clear_and_filled(spark):
    from geoaffinity.operators import catalog

    names = spark.createDataFrame([("main", "TVs", "Video"), ("main", "TVs", "Video"), ("main", "Mugs", "Home"), ("other", "TVs", "Home"),
                                   ("torn", "TVs", "Home"), ("torn", "TVs", "Video")], "taxonomy string, raw_name string, category string")
    assert sorted(tuple(r) for r in catalog.load_taxonomy(names).collect()) == [("Mugs", "Home"), ("TVs", "Video")]
    for name in ("torn", "missing"):
        with pytest.raises(ValueError):
            catalog.load_taxonomy(names, name)
    items = spark.createDataFrame([("a", [["x", "TVs"], None, ["Mugs", None]]), ("a", [["x", "TVs"], None, ["Mugs", None]]), ("b", [["tvs"]]),
                                   ("c", None), ("d", [])], "asin string, categories array<array<string>>")
    kept = catalog.filter_catalog(items, catalog.load_taxonomy(names))
    assert kept.columns == items.columns and [r.asin for r in kept.collect()] == ["a", "a"]
    assert [r.canonical for r in catalog.map_categories(items, catalog.load_taxonomy(names)).collect()] == ["Home;Video"]
