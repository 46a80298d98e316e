"""Turns a table of documents into token ids for training, stage by stage.

``STAGES`` names the stages in order.  Each takes (spark, docs, sf_dir) and
returns the documents it keeps with the columns of ``docs``; the last appends
token ids.  Every stage is written and read again before the next, so a failed
run can go on from the last written one.

``doc_id`` is unique and not null.  Null and blank texts go in the first stage;
an empty table stays empty.  Further columns pass through, except those that
the last stage appends itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaffinity.llm import contamination, jaccard_join, language, repeats, segmentation
from geoaffinity.llm.queries import tokenizer_file
from geoaffinity.session import scratch_path
from geoaffinity.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; those without letters or with a narrow margin go."""
    judged = language.identify_language(docs, language.sample_dictionaries(docs))
    return judged.where("not rejected").select(*docs.columns)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group linked by 80 percent shared five-word n-grams."""
    groups = jaccard_join.link_similar(docs, size=5, percent=80).where("doc_id = component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_semi")


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 50 or more words that an earlier document has; texts with nothing left go."""
    cut = repeats.remove_repeats(docs, size=50).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    judged = contamination.judge_contamination(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))
    return docs.join(judged.where("contaminated").select("doc_id"), "doc_id", "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of each text as token ids."""
    return segmentation.sample_segmentations(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("similar documents", one_of_similar),
    ("repeated passages", new_passages),
    ("benchmark passages", uncontaminated),
    ("token ids", token_ids),
]


def written(spark: SparkSession, folder: str, name: str) -> str | None:
    """The complete output of an earlier run's stage under ``folder``, if there is one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}-*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return found[0].getPath().getParent().toString() if found else None


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``.

    The stages' outputs stay in ``folder``, by default a new one in the shared
    scratch folder.  Given the folder of a run that failed, the complete stages
    are read and the others run.
    """
    folder = folder or scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        name = name.replace(" ", "-")
        path = written(spark, folder, name)
        if path is None:
            path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
