"""Operators for training text applied to the whole tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import read_table
from . import (contamination, jaccard_join, language, neighbours, repeats, resample, segmentation, token_files, url_filter)


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    training = language.in_training_part(F.col("doc_id"))
    dictionaries = language.sample_dictionaries(docs.where(training))
    found = language.identify_language(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", (~training).alias("held_out"), "lang_pred", "score", "margin", "rejected")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids as Parquet and report place, length and checksum of each from the files."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"))
    sums = token_files.token_checksums(token_files.read_token_files(spark, path))
    return token_files.token_positions(spark, path).join(sums, "doc_id").select(
        "doc_id", "start", "n_tokens", "ids_crc32")


# The target model learns from at most so many documents labelled good, so their keys always fit a broadcast.
TARGET_DOCUMENTS = 20_000


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three quarters of all documents, sampled by likeness to those labelled good and not toxic."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"])
    good = labels.where("quality = 1 and toxic = 0").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        TARGET_DOCUMENTS).withColumn("good", F.lit(True))
    ratios = resample.log_ratios(docs.join(F.broadcast(good), "doc_id", "left"), "good")
    return resample.sample_by_ratios(docs, ratios, fraction=0.75)


# Host, path prefix and verdict of the crawl's URL rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.sql("VALUES " + ", ".join(map(str, URL_RULES))).toDF("host", "path", "verdict")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages", ["page_id", "url"]), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat 20-word runs of earlier text, and a digest of the words that stay."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return repeats.remove_repeats(docs, size=20).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 percent shared four-word n-grams."""
    return jaccard_join.link_similar(read_table(spark, data_dir, "documents", ["doc_id", "text"]), size=4, percent=85)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in 13-word windows of benchmark items, and the items they come from."""
    judged = contamination.judge_contamination(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                                               read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    return judged.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two different sampled piece segmentations of every document, with scores and whether the first restores the text."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return segmentation.sample_segmentations(docs, tokenizer_file("piece_bpe_32k.model"), verify=True).select(
        "doc_id", "segmentations", "log_probs", "log_inclusions", "restored")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one, by inner product."""
    rows = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return neighbours.nearest_vectors(rows, F.col("vec_id") % 20 == 0)
