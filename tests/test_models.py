"""Learned outputs checked by their laws: held-out quality above baselines, probabilities summing to 1."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from geoaffinity.plans import areas, documents, models, text
from geoaffinity.plans.posts import posts


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_spam_models_rank_well(spark, mid_dir, tmp_path):
    examples = models.spam_examples(spark, mid_dir)
    scored, auc = models.train_spam_tf_job(examples, str(tmp_path / "tf"))
    assert auc >= 0.85
    per_id = scored.groupBy("id").agg(F.countDistinct("spam_probability").alias("n"))
    assert per_id.where("n > 1").count() == 0
    _, auc_w2v = models.train_spam_w2v_job(examples, str(tmp_path / "w2v"))
    assert auc_w2v >= 0.8


def test_spam_filter_drops_automated_accounts(spark, mid_dir, tmp_path):
    from pyspark.ml import PipelineModel

    path = str(tmp_path / "m")
    models.train_spam_filter_model(models.spam_examples(spark, mid_dir), path)
    posts = models.posts(spark, mid_dir)
    kept = models.filter_spam_posts(posts, PipelineModel.load(path))
    bots = posts.where("user_followers_count < 50 and user_following_count > 2000 and id is not null")
    kept_bots = kept.where("user_followers_count < 50 and user_following_count > 2000")
    assert kept_bots.count() <= 0.5 * bots.count()
    assert kept.where("is_spam <> 0.0").count() == 0


def test_linear_model_beats_majority(spark, mid_dir):
    out = models.train_linear_model(spark, mid_dir)
    n = out.count()
    acc = out.where("true_label = predicted_label").count() / n
    top = out.groupBy("true_label").count().agg(F.max("count")).first()[0] / n
    assert acc > top


def test_area_scores_sum_to_one(spark, data_root):
    scored = areas.area_affinity(spark, os.path.join(data_root, "sf0.01"))
    rows = scored.collect()
    assert rows
    for r in rows:
        assert abs(sum(p.score for p in r.categories) - 1.0) < 1e-9
        scores = [p.score for p in r.categories]
        assert scores == sorted(scores, reverse=True)


def test_language_model_learns_and_scores_both_feeds(spark, mid_dir, tmp_path):
    feeds = [posts(spark, mid_dir, name) for name in ("language_feed", "post_feed")]
    _, accuracy, majority = models.train_language_job(feeds[0], str(tmp_path / "language"))
    assert accuracy >= majority + 0.1
    unknown = "id is not null and coalesce(lang, 'und') = 'und'"
    open_ids = sorted(r.id for feed in feeds for r in feed.where(unknown).select("id").collect())
    scored = models.train_language_model(spark, mid_dir).collect()
    assert sorted(r.id for r in scored) == open_ids
    assert len({(r.id, r.probability) for r in scored}) == len(set(open_ids))
    assert all(0 <= r.probability <= 1 and r.is_english == (r.probability >= 0.5) for r in scored)


def test_spam_word_vectors_train_on_all_partitions(spark, mid_dir, tmp_path):
    from pyspark.ml import PipelineModel

    _, auc = models.train_spam_w2v_job(models.spam_examples(spark, mid_dir).repartition(3), str(tmp_path / "w2v"))
    assert auc >= 0.8
    assert PipelineModel.load(str(tmp_path / "w2v")).stages[1].getNumPartitions() == 3


def test_grid_search_tries_all_settings_and_marks_one(spark, mid_dir):
    rows = models.spam_grid_search(spark, mid_dir).collect()
    assert len({(r.num_features, r.reg_param, r.max_iter) for r in rows}) == len(rows) == 27
    assert all(0.5 < r.mean_auc <= 1 for r in rows)
    first = min(rows, key=lambda r: (-r.mean_auc, r.num_features, -r.reg_param, r.max_iter))
    assert [r for r in rows if r.best] == [first]


def test_training_reads_rows_that_are_written_once(spark, small_dir):
    """No pass of a training run joins or embeds the documents again."""
    plan = text.export_rows(spark, small_dir)[0]._jdf.queryExecution().toString()
    assert not any(step in plan for step in ("Join", "Exchange", "MapInArrow"))
