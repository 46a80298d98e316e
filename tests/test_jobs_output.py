"""Jobs write reports, map layers, shards and feature tables where they say."""

from __future__ import annotations

import json
import os

from geoaffinity.plans import jobs


def _files(path, suffix):
    return [f for f in os.listdir(path) if f.endswith(suffix)]


def test_area_job_writes_report_and_layer(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.01")
    scored, layer = jobs.area_affinity_job(spark, data, scratch, with_corpus=True)
    report = spark.read.csv(os.path.join(scratch, "report", "all"), header=True, multiLine=True)
    assert report.count() == scored.count()
    assert {"categories", "corpus", "polygon"} <= set(report.columns)
    lines = []
    folder = os.path.join(scratch, "map", "all")
    for f in _files(folder, ".txt"):
        with open(os.path.join(folder, f)) as fh:
            lines += [json.loads(x) for x in fh if x.strip()]
    assert len(lines) == scored.count()
    assert all(x["geometry"]["type"] == "Polygon" for x in lines)


def test_sequences_and_features(spark, small_dir, scratch):
    seqs = jobs.prepare_sequences_job(spark, small_dir, scratch + "/seq", maxlen=20, batch_size=10 ** 9)
    shards = _files(scratch + "/seq/sequences", ".parquet")
    assert len(shards) == 1
    assert spark.read.parquet(scratch + "/seq/vocabulary").count() > 0
    assert all(len(r.tokenized_document) == 20 for r in seqs.collect())
    feats = jobs.export_features_job(spark, small_dir, scratch + "/feat")
    assert sorted(os.listdir(scratch + "/feat/features"))[0].startswith("split=") or \
        any(d.startswith("split=") for d in os.listdir(scratch + "/feat/features"))
    assert spark.read.parquet(scratch + "/feat/classes").count() == len(feats.first().labels)


def test_describe_reports_named_after_filter(spark, small_dir, scratch):
    jobs.describe_places_job(spark, small_dir, scratch, country_code="NE", min_count=1)
    assert os.path.isdir(os.path.join(scratch, "country_code=NE"))
