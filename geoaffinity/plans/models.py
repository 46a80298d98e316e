"""Model jobs: spam and language models over posts, category models over document features.

Each job fits MLlib pipelines, saves them (and reports) under a folder given
by the caller; the named queries use a fresh folder under the shared
checkpoint location and return the held-out or scored rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaffinity.functions.text import word_tokens
from geoaffinity.operators import metrics, models as M, networks, wordvectors
from geoaffinity.operators import textprep as TP
from geoaffinity.operators.ranking import ordered_positions
from geoaffinity.plans import text as TX
from geoaffinity.plans.posts import POSTS_SQL, posts
from geoaffinity.session import scratch_path
from geoaffinity.sources.tables import read_table

SEED = 42


def spam_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.spam_training_set(read_table(spark, data_dir, "spam_labels"))


# ---- spam ----------------------------------------------------------------------------------

def _write_report(spark: SparkSession, path: str | None, **values) -> None:
    if path:
        spark.createDataFrame([tuple(values.values())], list(values)).coalesce(1).write.mode("overwrite").json(path)


def train_spam_tf_job(examples: DataFrame, model_path: str, num_features: int = 1000,
                      report_path: str | None = None):
    """Fit on rows with u(42, id) < 0.7, save the pipeline, score the hold-out; returns (rows, auc).

    With ``report_path`` the hold-out area under the ROC curve is written there as JSON.
    """
    train, test = M.holdout(examples, 0.7, SEED)
    model = M.spam_tf_pipeline(num_features).fit(train)
    model.write().overwrite().save(model_path)
    scored = M.score_spam(model, test)
    auc = M.roc_auc(scored)
    _write_report(examples.sparkSession, report_path, area_under_roc=float(auc))
    return scored, auc


def train_spam_w2v_job(examples: DataFrame, model_path: str):
    train, test = M.holdout(examples, 0.7, SEED)
    model = M.spam_w2v_pipeline(20, SEED, train.rdd.getNumPartitions()).fit(train)
    model.write().overwrite().save(model_path)
    scored = M.score_spam(model, test)
    return scored, M.roc_auc(scored)


def _spam_rows(scored: DataFrame) -> DataFrame:
    return scored.select("id", "label", F.col("spam_probability").alias("probability"),
                         F.col("spam_prediction").alias("prediction"))


# ---- named queries ---------------------------------------------------------------------------

def spam_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return spam_examples(spark, data_dir)


def spam_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.spam_features(posts(spark, data_dir))


def train_spam_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "spam-tf")
    scored, _ = train_spam_tf_job(spam_examples(spark, data_dir), root + "/model", report_path=root + "/report")
    return _spam_rows(scored)


def train_spam_w2v(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = train_spam_w2v_job(spam_examples(spark, data_dir), scratch_path(spark, "spam-w2v-model"))
    return _spam_rows(scored)


def spam_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, best, refit = M.spam_grid_search(spam_examples(spark, data_dir))
    refit.write().overwrite().save(scratch_path(spark, "spam-best-model"))
    out = [(nf, rp, mi, auc, (nf, rp, mi) == best[:3]) for nf, rp, mi, auc in rows]
    return spark.createDataFrame(
        out, "num_features int, reg_param double, max_iter int, mean_auc double, best boolean")


def mark_spam(posts_df: DataFrame, model: PipelineModel) -> DataFrame:
    """All posts with ``is_spam``: 1.0 if their spam probability is above 0.5, else 0.0."""
    z = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    with_inputs = posts_df.withColumns({
        "_tweet_in": F.coalesce(F.col("tweet"), F.lit("")),
        "following": z("user_following_count"), "followers": z("user_followers_count"),
        "actions": z("retweet_count") + z("favorite_count"), "_is_rt": z("is_retweet"),
        "has_location": F.when(F.col("user_location").isNotNull(), 1.0).otherwise(0.0),
    })
    # The pipeline reads 'tweet' and 'is_retweet'; give it the filled values, keep the originals.
    renamed = with_inputs.withColumnRenamed("tweet", "_tweet_orig").withColumnRenamed("is_retweet", "_is_rt_orig") \
        .withColumnRenamed("_tweet_in", "tweet").withColumnRenamed("_is_rt", "is_retweet")
    scored = M.score_spam(model, renamed)
    return scored.drop("tweet", "is_retweet").withColumnRenamed("_tweet_orig", "tweet").withColumnRenamed(
        "_is_rt_orig", "is_retweet").withColumn("is_spam", F.when(F.col("spam_probability") <= 0.5, 0.0).otherwise(1.0))


def filter_spam_posts(posts_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Posts (non-null id) whose spam probability is at most 0.5, with ``is_spam`` 0.0."""
    return mark_spam(posts_df.where(F.col("id").isNotNull()), model).where("is_spam = 0")


def train_spam_filter_model(examples: DataFrame, model_path: str, num_features: int = 1000) -> PipelineModel:
    """The production spam model: the hashed-term pipeline as ``train_spam_tf_job`` evaluates it, saved.

    It learns from the same 70% of the labelled rows, so its measured quality holds for the filter.
    """
    train, _ = M.holdout(examples, 0.7, SEED)
    model = M.spam_tf_pipeline(num_features).fit(train)
    model.write().overwrite().save(model_path)
    return model


def spam_filter_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "spam-filter-model")
    train_spam_filter_model(spam_examples(spark, data_dir), path)
    kept = filter_spam_posts(posts(spark, data_dir), PipelineModel.load(path))
    return kept.select("id", "tweet", "lang", "user_id", "place_id", "place_name", "created_timestamp",
                       "location_geometry", "is_spam")


def masked_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts(spark, data_dir).select("id", M.masked_text(F.col("tweet")).alias("masked"))


def language_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.language_examples(posts(spark, data_dir))


def train_language_job(posts_df: DataFrame, model_path: str, report_path: str | None = None,
                       more_posts: DataFrame | None = None):
    """Fit on examples with u(42, id) < 0.8; returns (scored undetermined posts, accuracy, baseline).

    Undetermined posts of ``more_posts`` are scored too; nothing is learned from that table.
    With ``report_path`` the hold-out accuracy and majority baseline are written there as JSON.
    """
    examples = M.language_inputs(M.language_examples(posts_df))
    train, test = M.holdout(examples, 0.8, SEED)
    model = M.language_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    p = vector_to_array(F.col("probability"))[1]
    held = model.transform(test).select("label", p.alias("p"))
    stats = held.agg(F.avg(((F.col("p") >= 0.5).cast("double") == F.col("label")).cast("double")).alias("acc"),
                     F.avg("label").alias("en")).first()
    baseline = max(stats["en"] or 0.0, 1.0 - (stats["en"] or 0.0))
    _write_report(posts_df.sparkSession, report_path, accuracy=float(stats["acc"] or 0.0), baseline=float(baseline))
    every = posts_df if more_posts is None else posts_df.unionByName(more_posts)
    undetermined = every.where(F.col("id").isNotNull() & (F.col("lang").isNull() | (F.col("lang") == "und"))).select(
        "id", M.masked_text(F.col("tweet")).alias("text"), "country_code")
    scored = model.transform(M.language_inputs(undetermined)).select(
        "id", p.alias("probability"), (p >= 0.5).alias("is_english"))
    return scored, stats["acc"], baseline


def train_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "language")
    scored, _, _ = train_language_job(posts(spark, data_dir, "language_feed"), root + "/model", root + "/report",
                                      more_posts=posts(spark, data_dir))
    return scored


def country_code_index(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = posts(spark, data_dir).where(F.col("country_code").isNotNull()).select("country_code").distinct()
    ranked = ordered_positions(codes, [F.col("country_code").asc()])
    return ranked.select("country_code", (F.col("position") - 1).cast("int").alias("idx"))


# ---- category models -------------------------------------------------------------------------

def train_embeddings_job(words: DataFrame, model_path: str, vector_size: int = 100, epochs: int = 10,
                         alpha: float = 0.1, min_count: int = 1, partitions: int = 8):
    """Fit word vectors on tokenized documents and save the model; returns the word table."""
    return wordvectors.train_word_vectors(words, model_path, vector_size, epochs, alpha, min_count, partitions, SEED)


def train_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    words = TX.tokenized(spark, data_dir).select(F.col("tokens").alias("words"))
    return train_embeddings_job(words, scratch_path(spark, "word-vectors"))


def train_category_job(features: DataFrame, classes: list[str], out_dir: str, max_iter: int = 100):
    """Softmax regression on degree-2 expanded embeddings, one row per true label.

    20% of the train split (its own seeded draw) is held out to report the
    validation loss; the test split is scored.  Writes the pipeline model, the
    loss per iteration and the classification report of the test split under
    ``out_dir``.  Returns the scored test rows.
    """
    from pyspark.ml.functions import array_to_vector

    n = len(classes)
    spark = features.sparkSession
    train = features.where(F.col("split") == "train")
    fit_rows, val_rows = M.holdout(train, 0.8, SEED + 1, key="document")
    model, losses = networks.product_classifier(fit_rows, TX.vector_dims(features), n, max_iter)
    model.write().overwrite().save(out_dir + "/model")
    history = list(enumerate(losses))
    history.append((-1, M.cross_entropy(model, M.label_rows(val_rows, n))))
    spark.createDataFrame(history, "iteration int, loss double").coalesce(1).write.mode("overwrite").parquet(
        out_dir + "/loss")
    test = features.where(F.col("split") == "test").withColumn("features", array_to_vector(F.col("vector")))
    probs = vector_to_array(F.col("probability"))
    out = model.transform(test).select("document", "categories", probs.alias("probabilities")).withColumn(
        "predicted", metrics.predicted_labels(F.col("probabilities"), classes)).withColumn(
        "truth", metrics.true_labels(F.col("categories")))
    metrics.classification_report(out, classes).coalesce(1).write.mode("overwrite").csv(
        out_dir + "/report", header=True)
    return out


def train_and_report(spark: SparkSession, out_dir: str, features_path: str | None = None,
                     documents_df: DataFrame | None = None, vectors: DataFrame | None = None,
                     test_size: float = 0.3) -> DataFrame:
    """Train the category model from stored features (``features_path`` written by the feature
    export) or from documents (embedded with ``vectors`` and split here), score and report."""
    from geoaffinity.operators import features as FE

    if features_path:
        feats = spark.read.parquet(features_path + "/features")
        classes = [r["label"] for r in spark.read.parquet(features_path + "/classes").orderBy("idx").collect()]
    elif documents_df is not None and vectors is not None:
        docs = TP.with_row_key(documents_df.select(
            "categories", "document", word_tokens(F.col("document")).alias("tokens")))
        emb = FE.mean_vectors(docs, "_rk", "tokens", vectors, TX.vector_dims(vectors))
        classes = TP.class_list(emb)
        feats = TP.split_dataset(emb.select("document", "vector", "categories",
                                            TP.multi_hot(F.col("categories"), classes).alias("labels")),
                                 [1.0 - test_size, test_size], ["train", "test"], SEED)
    else:
        raise ValueError("give stored features or documents with word vectors")
    return train_category_job(feats, classes, out_dir)


def train_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, classes = TX.export_rows(spark, data_dir)
    out = train_category_job(rows, classes, scratch_path(spark, "category-model"))
    return out.select("document", "probabilities", "predicted")


def train_linear_model(spark: SparkSession, data_dir: str, c: float = 0.1, l1_ratio: float = 0.3) -> DataFrame:
    rows, classes = TX.export_rows(spark, data_dir)
    single = rows.where(F.aggregate("labels", F.lit(0), lambda a, b: a + b) == 1)
    train = single.where(F.col("split") == "train")
    n = train.count()
    lr = M.softmax_classifier(100, reg_param=1.0 / (c * max(n, 1)), elastic_net=l1_ratio)
    model = lr.fit(M.label_rows(train, len(classes)))
    from pyspark.ml.functions import array_to_vector

    test = single.where(F.col("split") == "test").withColumn("features", array_to_vector(F.col("vector")))
    names = F.array(*[F.lit(x) for x in classes])
    scored = model.transform(test)
    return scored.select(
        "document",
        F.element_at(names, F.array_position(F.col("labels"), 1).cast("int")).alias("true_label"),
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_label"))


def category_search_job(features: DataFrame, classes: list[str], model_path: str, trials: int = 4, starts: int = 3,
                        passes: int = 20, seed: int = SEED) -> list[tuple]:
    """Try random network settings on 80% of the train split and save the best network.

    A trial's loss is the mean validation cross-entropy of ``starts`` networks
    from different random weights; of the best trial the best one is saved.
    Returns (trial, layers, width, learning rate, loss, best) rows.
    """
    fit_part, val_part = M.holdout(features.where(F.col("split") == "train"), 0.8, seed + 1, key="document")
    settings = M.random_settings(trials, seed)
    shapes = [([TX.vector_dims(features), *M.layer_sizes(layers, width), len(classes)], rate)
              for _, layers, width, rate in settings for _ in range(starts)]
    trained = networks.train_networks(fit_part, shapes, passes, [seed])
    losses = [float(loss[0]) for loss in networks.losses_of(networks.packed(val_part), trained)]
    means = [sum(losses[i:i + starts]) / starts for i in range(0, len(losses), starts)]
    best = means.index(min(means))
    first = best * starts
    layers, weights = trained[losses.index(min(losses[first:first + starts]), first)]
    networks.mllib_model(layers, weights, features.sparkSession).write().overwrite().save(model_path)
    return [(*setting, mean, i == best) for i, (setting, mean) in enumerate(zip(settings, means))]


def category_random_search(spark: SparkSession, data_dir: str, trials: int = 4) -> DataFrame:
    rows, classes = TX.export_rows(spark, data_dir)
    found = category_search_job(rows, classes, scratch_path(spark, "category-search-best"), trials)
    return spark.createDataFrame(
        found, "trial int, layers int, width int, learning_rate double, val_loss double, best boolean")


# ---- expected-result SQL (DuckDB) --------------------------------------------------------------

SPAM_TRAINING_SET_SQL = """
SELECT id, coalesce(tweet, '') AS tweet, coalesce(following, 0.0) AS following,
       coalesce(followers, 0.0) AS followers, coalesce(actions, 0.0) AS actions,
       coalesce(is_retweet, 0.0) AS is_retweet,
       CASE WHEN location IS NOT NULL THEN 1.0 ELSE 0.0 END AS has_location,
       CASE WHEN type = 'Spam' THEN 1.0 ELSE 0.0 END AS label
FROM spam_labels WHERE type IN ('Spam', 'Quality')
"""

COUNTRY_CODE_INDEX_SQL = f"""
WITH c AS (SELECT DISTINCT country_code FROM ({POSTS_SQL}) WHERE country_code IS NOT NULL)
SELECT country_code, CAST(row_number() OVER (ORDER BY country_code) - 1 AS INTEGER) AS idx FROM c
"""

# Mentions, then white-space runs starting with a link prefix (any case), masked.
_MASKED = ("regexp_replace(regexp_replace(tweet, '@[A-Za-z0-9_]+', '@usermention', 'g'), "
           "'(^|\\s)((?i)https?://|(?i)www\\.)\\S*', '\\1sharedurl', 'g')")

MASKED_POST_TEXT_SQL = f"""
SELECT id, {_MASKED} AS masked FROM ({POSTS_SQL})
"""

LANGUAGE_EXAMPLES_SQL = f"""
SELECT id, {_MASKED} AS text, country_code, CASE WHEN lang = 'en' THEN 1.0 ELSE 0.0 END AS label
FROM ({POSTS_SQL}) WHERE lang IS NOT NULL AND lang <> 'und'
"""

SPAM_FEATURES_SQL = f"""
SELECT id, coalesce(tweet, '') AS tweet, coalesce(user_following_count, 0.0) AS following,
       coalesce(user_followers_count, 0.0) AS followers,
       coalesce(retweet_count, 0.0) + coalesce(favorite_count, 0.0) AS actions, is_retweet,
       coalesce(user_location, '') AS location,
       CASE WHEN user_location IS NOT NULL THEN 1.0 ELSE 0.0 END AS has_location
FROM ({POSTS_SQL})
"""
