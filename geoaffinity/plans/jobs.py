"""Batch jobs that write their results: reports, map layers, training shards and feature tables.

Each job reads the named tables of ``data_dir`` through the query functions,
writes under ``out`` and returns what it wrote as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaffinity.operators import areas as A
from geoaffinity.operators import profile, spatial
from geoaffinity.operators import textprep as TP
from geoaffinity.plans import areas as PA
from geoaffinity.plans import documents as PD
from geoaffinity.plans import posts as PP
from geoaffinity.plans import text as PT
from geoaffinity.session import cut_lineage
from geoaffinity.sources import sinks


def describe_places_job(spark: SparkSession, data_dir: str, out: str, country_code: str | None = None,
                        min_count: int = 1000) -> DataFrame:
    """Posts per place name, written as CSV in a folder named after the filter."""
    counts = PP.describe_places(spark, data_dir, country_code, min_count)
    sinks.write_report(counts, out, {"country_code": country_code} if country_code else None)
    return counts


def describe_categories_job(spark: SparkSession, data_dir: str, out: str, min_count: int = 5000) -> DataFrame:
    """Documents per category, written as CSV with a header."""
    counts = PD.describe_categories(spark, data_dir, min_count)
    sinks.write_report(counts, out)
    return counts


def profile_points_job(spark: SparkSession, data_dir: str, out: str, place_name: str | None = None):
    """Nearest-neighbour distance profile of an area, with its point density grid alongside."""
    pts = PA.points(spark, data_dir, place_name)
    curve = spatial.nearest_distance_profile(pts)
    density = spatial.point_density(pts, PA.DENSITY_CELL)
    filters = {"place_name": place_name} if place_name else None
    sinks.write_report(curve, out + "/distances", filters)
    sinks.write_report(density, out + "/density", filters)
    return curve, density


def area_affinity_job(spark: SparkSession, data_dir: str, out: str, filters: dict | None = None,
                      min_score: float = 0.1, with_corpus: bool = False, eps: int = PA.EPS, min_points: int = PA.MIN_POINTS,
                      vectors: DataFrame | None = None, weights: DataFrame | None = None):
    """Scored areas as a CSV report (nested scores as JSON text) and one GeoJSON feature per line.

    ``vectors`` and ``weights`` replace the stored word vectors and category weights.
    """
    geo = PA.placed_posts(PP.posts(spark, data_dir), filters)
    found = PA.find_areas(geo, spatial.post_points(geo), eps, min_points)
    stored = PA.stored_model(spark, data_dir) if vectors is None or weights is None else (None, None)
    scored = report = PA.score_areas(found, vectors if vectors is not None else stored[0], weights if weights is not None else stored[1])
    if with_corpus:
        corpus = A.summarize_clusters(found.labelled, found.texts, found.hulls).select("cluster", "corpus")
        report = scored.join(corpus, "cluster", "left")
    sinks.write_report(report, out + "/report", filters)
    layer = A.area_features(scored, found.hulls, min_score)
    sinks.write_lines(layer, "feature", sinks.report_folder(out + "/map", filters))
    return scored, layer


def monthly_areas_job(spark: SparkSession, data_dir: str, out: str, filters: dict | None = None, min_score: float = 0.1,
                      eps: int = PA.EPS, min_points: int = PA.MIN_POINTS) -> DataFrame:
    """Areas of each month as CSV reports and map features, in one folder for each place and month."""
    scored, hull = PA.monthly_areas(PP.posts(spark, data_dir), *PA.stored_model(spark, data_dir), filters, eps, min_points)
    scored = cut_lineage(scored)
    folders = ["place_id", "year", "month"]
    scored.withColumn("categories", F.to_json("categories")).repartition(*folders).write.partitionBy(*folders).mode(
        "overwrite").csv(out + "/report", header=True)
    layer = A.area_features(scored, hull, min_score).select("cluster", "feature").join(scored.select("cluster", *folders), "cluster")
    layer.select("feature", *folders).repartition(*folders).write.partitionBy(*folders).mode("overwrite").text(out + "/map")
    return scored


def vocabulary_job(spark: SparkSession, data_dir: str, out: str, vocab_size: int = PT.VOCAB_SIZE) -> DataFrame:
    vocab = PT.vocabulary(spark, data_dir, vocab_size)
    vocab.write.mode("overwrite").parquet(out)
    return vocab


def prepare_sequences_job(spark: SparkSession, data_dir: str, out: str, vocab_size: int = PT.VOCAB_SIZE,
                          maxlen: int = PT.MAXLEN, batches: int | None = None,
                          batch_size: int | None = None) -> DataFrame:
    """Vocabulary table plus padded id sequences written as training shards."""
    if (batches is None) == (batch_size is None):
        raise ValueError("give exactly one of batches or batch_size")
    toks = TP.with_row_key(PT.split_tokenized(spark, data_dir), "_doc")
    vocab = TP.vocabulary(toks, vocab_size)
    vocab.write.mode("overwrite").parquet(out + "/vocabulary")
    saved = spark.read.parquet(out + "/vocabulary")
    seqs = TP.encode_sequences(toks, saved, maxlen).select("categories", "document", "tokenized_document")
    sinks.write_batches(seqs, out + "/sequences", batches, batch_size)
    return seqs


def encode_labels_job(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Multi-hot labels with the class list saved in order."""
    docs = PD.documents(spark, data_dir)
    classes = TP.class_list(docs)
    encoded = docs.select("categories", "document", TP.multi_hot(F.col("categories"), classes).alias("labels"))
    encoded.write.mode("overwrite").parquet(out + "/labels")
    spark.createDataFrame(list(enumerate(classes)), "idx int, label string").coalesce(1) \
        .write.mode("overwrite").parquet(out + "/classes")
    return encoded


def export_features_job(spark: SparkSession, data_dir: str, out: str, test_size: float = 0.3) -> DataFrame:
    """Embeddings, multi-hot labels and split, partitioned by split, with the class list beside them."""
    rows, classes = PT.export_rows(spark, data_dir, test_size)
    features = rows.select("document", "vector", "labels", "split", "categories")
    sinks.write_features(features, classes, out)
    return features


def post_statistics_job(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The profile record of the post table written as one JSON file, replacing any earlier one."""
    stats = profile.post_statistics(PP.posts(spark, data_dir))
    sinks.write_statistics(stats, out)
    return stats
