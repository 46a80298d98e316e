"""Products matched with areas, names that the taxonomy lacks, and document vectors."""

from __future__ import annotations

import os

import numpy as np
import pytest

from geoaffinity.operators import docvectors
from geoaffinity.plans import offers, text
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_products_and_gaps_match_expected_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(offers.taxonomy_gaps(spark, data_dir), duck(data_dir), offers.TAXONOMY_GAPS_SQL)
    assert_same(offers.product_areas(spark, data_dir), duck(data_dir), offers.PRODUCT_AREAS_SQL)


def test_names_without_a_readable_product_have_no_category(spark):
    """Invented products: one has no known word, one is placed by another name, one has odd paths."""
    catalog = spark.createDataFrame([("1", [["New"], None]), ("1", [["New", ""]]), ("2", [["New", "Known"]]), ("3", [["Odd", None]])],
                                    "asin string, categories array<array<string>>")
    known = spark.createDataFrame([("Known",), (None,)], "raw_name string")
    scored = spark.createDataFrame([("1", [0.2, 0.8]), ("2", [0.9, 0.1])], "asin string, probabilities array<double>")
    rows = {r.raw_name: r[1:] for r in offers.missing_names(catalog, known, scored, ["a", "b"]).collect()}
    assert rows == {"New": (2, 1, "a", pytest.approx(0.55)), "Odd": (1, 1, None, None)}


def test_products_of_one_matrix_equal_plain_algebra():
    rng = np.random.default_rng(3)
    rows = [np.sort(rng.choice(docvectors.BUCKETS, n, replace=False)) for n in (1, 5, 40)]
    rarity, basis = rng.random(docvectors.BUCKETS) + 0.1, rng.random((docvectors.BUCKETS, 4))
    total = np.zeros_like(basis)
    docvectors.add_products(total, np.concatenate(rows), np.array([len(r) for r in rows]), rarity, basis)
    want = np.zeros_like(basis)
    for r in rows:
        weight = rarity[r] / np.linalg.norm(rarity[r])
        want[r] += np.outer(weight, weight @ basis[r])
    assert np.allclose(total, want)
    assert docvectors.slices(np.array([docvectors.SLICE * 2, 1, 1])) == [(0, 1), (1, 3)]


def test_texts_get_the_same_vector_whatever_is_beside_them(spark, small_dir, scratch):
    docs = text.split_documents(spark, small_dir)
    docvectors.train_document_vectors(docs.where("split = 'train'"), scratch + "/model")
    odd = spark.createDataFrame([(None,), ("",), ("qqqqq zzzzz",)], "document string")
    known = docs.select("document").limit(5)
    every = docvectors.document_vectors(docs.select("document").union(odd), scratch + "/model")
    vectors = {}
    for r in every.collect():
        assert len(r.vector) == docvectors.DIMS and np.isfinite(r.vector).all()
        assert vectors.setdefault(r.document, r.vector) == r.vector
    assert not any(any(vectors[d]) for d in (None, "", "qqqqq zzzzz"))
    for r in docvectors.document_vectors(known.repartition(3), scratch + "/model").collect():
        assert any(r.vector) and vectors[r.document] == r.vector


def test_vectors_are_added_up_where_the_texts_are(spark, small_dir, scratch):
    """No text's words or factors are shuffled, and a vocabulary too large to be sent gives the same vectors."""
    docs = text.split_documents(spark, small_dir).select("document").distinct().limit(40).localCheckpoint()
    docvectors.train_document_vectors(docs, scratch + "/model")
    found = docvectors.document_vectors(docs, scratch + "/model")
    assert not any(step in found._jdf.queryExecution().toString() for step in ("Join", "Exchange", "Aggregate"))
    joined = docvectors.document_vectors(docs, scratch + "/model", sent_words=10)
    assert {r.document: r.vector for r in joined.collect()} == {r.document: r.vector for r in found.collect()}


def test_a_model_of_nothing_gives_zeros(spark, scratch):
    empty = spark.createDataFrame([], "document string")
    docvectors.train_document_vectors(empty, scratch + "/model")
    assert docvectors.document_vectors(empty, scratch + "/model").isEmpty()
    row = docvectors.document_vectors(spark.createDataFrame([("word",)], "document string"), scratch + "/model").first()
    assert row.vector == [0.0] * docvectors.DIMS
