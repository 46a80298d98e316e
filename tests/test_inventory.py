"""Readers, value filters, stored predictions, polygon text and the two ways into category training."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from geoaffinity.functions.geometry import wkt_rings
from geoaffinity.plans import jobs, models, text


def test_wkt_rings(spark):
    df = spark.createDataFrame([("POLYGON ((0 0, 1 0, 1 1, 0 0))",), ("POINT (1 2)",)], "g string")
    rows = df.select(wkt_rings(F.col("g")).alias("r")).collect()
    assert [(p.x, p.y) for p in rows[0].r[0]] == [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]
    assert rows[1].r is None


def test_training_from_stored_features_or_documents(spark, small_dir, scratch):
    jobs.export_features_job(spark, small_dir, scratch + "/feat")
    a = models.train_and_report(spark, scratch + "/m1", features_path=scratch + "/feat")
    assert a.count() > 0
    docs = models.TX.documents(spark, small_dir)
    b = models.train_and_report(spark, scratch + "/m2", documents_df=docs, vectors=text.word_vectors(spark, small_dir))
    assert b.count() == a.count()
    assert os.path.isdir(scratch + "/m2/report") and os.path.isdir(scratch + "/m2/loss")
