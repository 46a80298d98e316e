"""The queries over whole tables and the corpus pipeline against plain Python on the smallest data set."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from geoaffinity.llm import queries
from geoaffinity.sources.tables import read_table

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark, small_dir) -> dict:
    return {r.doc_id: r.text or "" for r in read_table(spark, small_dir, "documents").orderBy("doc_id").collect()}


def by_id(df) -> dict:
    rows = {r[0]: tuple(r[1:]) for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_repeats_and_their_digests(spark, small_dir, documents):
    seen, want = set(), {}
    for key, text in documents.items():
        words, gone = WORD.findall(text.encode()), set()
        for at in range(len(words) - 19):
            run = tuple(words[at: at + 20])
            gone |= set(range(at, at + 20)) if run in seen else set()
            seen.add(run)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        want[key] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    assert by_id(queries.documents_without_repeats(spark, small_dir)) == want


def test_contaminated_words_and_items(spark, small_dir, documents):
    word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words_of(text: str) -> tuple:
        return tuple(word.findall(text.encode().lower()))

    windows: dict = {}
    for r in read_table(spark, small_dir, "benchmark").collect():
        words = words_of(r.text or "")
        for at in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(words[at: at + 13], set()).add(str(r.item_id))
    sizes, want = {len(w) for w in windows}, {}
    for key, text in documents.items():
        words, hit, items = words_of(text), set(), set()
        for n in sizes:
            for at in range(len(words) - n + 1):
                if words[at: at + n] in windows:
                    hit |= set(range(at, at + n))
                    items |= windows[words[at: at + n]]
        want[key] = (len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(),
                     bool(hit) and 20 * len(hit) >= len(words))
    assert by_id(queries.contaminated_documents(spark, small_dir)) == want


def test_token_files_hold_every_id_in_order(spark, small_dir, documents):
    model, want, at = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json")), {}, 0
    for key, text in documents.items():
        ids = [*model.encode(text, add_special_tokens=False).ids, 0]
        want[key] = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert by_id(queries.document_token_files(spark, small_dir)) == want


def test_languages_are_found_in_documents_held_out(spark, small_dir):
    found = queries.document_languages(spark, small_dir).join(read_table(spark, small_dir, "documents", ["doc_id", "lang"]), "doc_id")
    rows = found.where("held_out and lang is not null and lang_pred != 'und'").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert rows.first()[0] > 0.9
    assert found.where(F.col("held_out") != (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)).isEmpty()


def test_pipeline_stages_keep_their_promises_and_resume(spark, small_dir, scratch, documents, monkeypatch):
    docs = read_table(spark, small_dir, "documents").withColumn("own", F.lit("kept"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns, name
        assert kept.count() == kept.select("doc_id").distinct().count() > 0.5 * len(documents)
        assert stage(spark, docs.limit(0), small_dir).count() == 0
    whole = {r.doc_id: r.segmentations for r in corpus_pipeline.run(spark, small_dir, scratch).collect()}
    assert len(os.listdir(scratch)) == len(corpus_pipeline.STAGES)
    assert set(whole) < set(documents) and all(whole.values())

    def failed(*_):
        raise AssertionError("a finished stage ran again")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, failed) for name, _ in corpus_pipeline.STAGES])
    assert {r.doc_id: r.segmentations for r in corpus_pipeline.run(spark, small_dir, scratch).collect()} == whole


def test_url_verdicts_follow_the_longest_rule(spark, small_dir):
    want = {}
    for r in read_table(spark, small_dir, "pages", ["page_id", "url"]).collect():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (parts[1].translate({c: c + 32 for c in range(65, 91)}), parts[2]) if parts else ("", "")
        fits = [rule for rule in queries.URL_RULES if ("." + host).endswith("." + rule[0]) and path.startswith(rule[1])]
        best = max(fits, key=lambda rule: len(rule[0] + rule[1]), default=None)
        want[r.page_id] = (host, path, best and best[0] + best[1], best[2] if best else "allow")
    assert by_id(queries.page_url_verdicts(spark, small_dir)) == want
