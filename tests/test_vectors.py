"""Nearest words by cosine against comparing every pair, with vectors that have no direction."""

from __future__ import annotations

import numpy as np
import pytest

from geoaffinity.operators import features, vectors
from geoaffinity.operators.augment import vector_neighbours
from geoaffinity.operators.vectors import most_similar
from geoaffinity.plans import extras
from geoaffinity.sources.tables import read_table

WORDS = "word string, vector array<double>"


def clustered(n: int, seed: int) -> dict[str, list[float]]:
    """Made-up vectors around a few directions, some of them twice."""
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(8, 12))
    rows = {f"w{i}": (middles[i % 8] + 0.2 * rng.normal(size=12)).tolist() for i in range(n)}
    return rows | {"twin": rows["w3"], "longer": [2 * x for x in rows["w4"]]}


def nearest(vector, words, k, without=None):
    v = np.array(vector)
    scores = {w: float(v @ np.array(u) / np.linalg.norm(v) / np.linalg.norm(u)) for w, u in words.items() if w != without}
    return sorted(scores.items(), key=lambda s: (-round(s[1], 12), s[0]))[:k]


@pytest.mark.parametrize("k, centres", [(4, 16), (60, 32)])
def test_nearest_words_equal_comparing_all(spark, k, centres):
    words, asked = clustered(400, 1), clustered(20, 2)
    odd = [("zero", [0.0] * 12), ("none", None), ("gap", [None] + [1.0] * 11), ("nan", [float("nan")] * 12), ("inf", [float("inf")] * 12)]
    got = most_similar(spark.createDataFrame(list(asked.items()) + odd, "label string, vector array<double>"),
                       spark.createDataFrame(list(words.items()) + odd, WORDS), k, centres=centres).collect()
    assert len(got) == k * len(asked)
    for label, vector in asked.items():
        mine = sorted((r for r in got if r.label == label), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, k + 1))
        assert [r.similarity for r in mine] == pytest.approx([s for _, s in nearest(vector, words, k)])


def test_questions_stay_where_they_are_if_stored_words_fit_in_memory(spark, monkeypatch):
    """Searching in memory and in cells gives the same answers, ties by word among them."""
    asked = spark.createDataFrame(list(clustered(20, 2).items()), "label string, vector array<double>")
    words = spark.createDataFrame(list(clustered(400, 1).items()), WORDS)
    for k in (5, 500):
        held = most_similar(asked, words, k)
        assert "Exchange" not in held._jdf.queryExecution().toString()
        rows = sorted(map(tuple, held.collect()))
        with monkeypatch.context() as m:
            m.setattr(vectors, "SENT_NUMBERS", 2)
            assert sorted(map(tuple, most_similar(asked, words, k).collect())) == rows


def test_no_stored_words_give_no_answers(spark):
    empty = spark.createDataFrame([], WORDS)
    assert most_similar(spark.createDataFrame([("a", [1.0])], "label string, vector array<double>"), empty).count() == 0


def test_every_used_word_with_a_vector_gets_its_nearest_others(spark, small_dir):
    posts = read_table(spark, small_dir, "labelled_posts")
    vectors = read_table(spark, small_dir, "word_vectors", ["word", "vector"])
    stored = {r.word: r.vector for r in vectors.collect()}
    used = {w for r in posts.collect() for w in r.tweet.split(" ")} & {w for w, v in stored.items() if any(v)}
    found = {}
    for r in vector_neighbours(posts, vectors, 3).collect():
        found.setdefault(r.word, set()).add(r.synonym)
    assert used and set(found) == used
    for word in sorted(used)[:40]:
        assert found[word] == {w for w, _ in nearest(stored[word], {w: v for w, v in stored.items() if any(v)}, 3, word)}


def test_neighbour_copies_change_single_words_only(spark, small_dir):
    before = {r.id: r.tweet.split(" ") for r in read_table(spark, small_dir, "labelled_posts").collect()}
    copies = extras.augment_neighbors(spark, small_dir).collect()
    assert len(copies) == 3 * len(before)
    assert all(len(r.tweet.split(" ")) == len(before[r.id]) for r in copies)
    assert any(r.tweet.split(" ") != before[r.id] for r in copies)


def test_documents_are_embedded_where_they_are(spark, monkeypatch):
    """Both ways to embed give the same means; with a small word table no row is shuffled."""
    docs = spark.createDataFrame([(1, ["a", "b", "a", "x"]), (2, []), (3, None), (4, ["x"]), (5, ["b"] * 3)], "n int, tokens array<string>")
    words = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [4.0, -1.0]), ("b", [2.0, 1.0])], "word string, vector array<double>")
    got = features.mean_vectors(docs, None, "tokens", words, 2)
    assert "Exchange" not in got._jdf.queryExecution().toString()
    rows = sorted(map(tuple, got.drop("tokens").collect()))
    assert rows == [(1, 4, [2.0, 1.0]), (2, 0, [0.0, 0.0]), (3, 0, [0.0, 0.0]), (4, 0, [0.0, 0.0]), (5, 6, [3.0, 0.0])]
    monkeypatch.setattr(features, "SENT_NUMBERS", 2)
    assert sorted(map(tuple, features.mean_vectors(docs, None, "tokens", words, 2).drop("tokens").collect())) == rows


def test_word_sums_do_not_depend_on_the_order_of_rows(spark, monkeypatch):
    rng = np.random.default_rng(5)
    words = spark.createDataFrame([(f"w{i}", rng.normal(size=3).tolist()) for i in range(50)] + [("w1", [1.0, 2.0, 3.0])], WORDS)
    docs = spark.createDataFrame([(i % 3, [f"w{j}" for j in rng.integers(0, 60, 30)]) for i in range(200)], "n int, tokens array<string>")
    sums = lambda df: {r.n: (r.known, r.vsum.toArray().tolist()) for r in features.token_vector_sums(df, "n", "tokens", words).collect()}
    once = sums(docs)
    assert len(once) == 3 and all(sums(docs.orderBy(order).repartition(parts)) == once for order, parts in (("n", 7), ("tokens", 3)))
    monkeypatch.setattr(features, "SENT_NUMBERS", 2)
    joined = sums(docs)
    assert all(joined[n][0] == known and np.allclose(joined[n][1], total) for n, (known, total) in once.items())
