"""Augmentation laws and reading-comprehension spans against brute force."""

from __future__ import annotations

import os
import re
import string

from pyspark.sql import functions as F

from geoaffinity.operators import augment as AU
from geoaffinity.operators import qa as QA
from geoaffinity.plans import extras


def test_synonym_copies_keep_words_or_swap_for_synonyms(spark, small_dir):
    posts = {r.id: r for r in extras.labelled_posts(spark, small_dir).collect()}
    lex = {}
    for r in spark.read.parquet(os.path.join(small_dir, "synonyms.parquet")).collect():
        lex.setdefault(r.word, set()).add(r.synonym)
    a = extras.augment_synonyms(spark, small_dir)
    rows = a.collect()
    assert len(rows) == 3 * len(posts)
    changed = 0
    for r in rows:
        src = posts[r.id]
        before, after = src.tweet.split(" "), r.tweet.split(" ")
        assert len(before) == len(after)
        for w0, w1 in zip(before, after):
            assert w0 == w1 or w1 in lex.get(w0, set())
            changed += w0 != w1
        assert (r.category, r.other) == (src.category, src.other)
    assert changed > 0
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, rows))
    total = extras.augmented_training_set(spark, small_dir)
    assert total.count() == 4 * len(posts)
    assert total.where("copy = 0").count() == len(posts)


def test_typo_copies_change_letters_to_neighbouring_keys(spark, small_dir):
    near = AU.keyboard_neighbours()
    assert near["a"] == "sqwz" or set(near["a"]) == set("sqwz")
    posts = {r.id: r.tweet for r in extras.labelled_posts(spark, small_dir).collect()}
    for r in extras.augment_typos(spark, small_dir).collect():
        for w0, w1 in zip(posts[r.id].split(" "), r.tweet.split(" ")):
            diff = [(a, b) for a, b in zip(w0, w1) if a != b]
            assert len(w0) == len(w1) and len(diff) <= 1
            for a, b in diff:
                assert b in near[a.lower()]


# Made-up article for the test: accents, an answer at the very end, a misaligned offset,
# a question without answers.
ARTICLE = [(1, "T", [(
    "Café au lait, s'il vous plaît. The end",
    [("q1", "What?", [("au lait", 5)]),
     ("q2", "End?", [("end", 35)]),
     ("q3", "Bad?", [("lait", 0)]),
     ("q4", "None?", [])],
)])]
SCHEMA = ("article_id long, title string, paragraphs array<struct<context:string, qas:array<struct<id:string,"
          " question:string, answers:array<struct<text:string, answer_start:int>>>>>>")


def brute_spans(context, start, text):
    aligned = 0 <= start and context[start:start + len(text)] == text
    toks = [(m.start(), m.end()) for m in re.finditer(r"[^\W]+", context)]
    hit = [i for i, (s, e) in enumerate(toks) if e > start and s < start + len(text)]
    return aligned, (hit[0] if aligned and hit else None), (hit[-1] if aligned and hit else None)


def test_flatten_and_answer_spans(spark):
    df = spark.createDataFrame(ARTICLE, SCHEMA)
    flat = QA.flatten_qa(df)
    rows = {r.question_id: r for r in flat.collect()}
    assert rows["q4"].answer_text is None and rows["q4"].all_answers == []
    spans = {r.question_id: (r.aligned, r.start_token, r.end_token) for r in QA.answer_token_spans(flat).collect()}
    assert set(spans) == {"q1", "q2", "q3"}
    for q, r in rows.items():
        if q in spans:
            assert spans[q] == brute_spans(r.context, r.answer_start, r.answer_text)
    assert spans["q2"][0] is True and spans["q3"][0] is False


def test_exact_match_normalizes(spark):
    df = spark.createDataFrame(ARTICLE, SCHEMA)
    # Made-up guesses for the test: one matching after normalization, one wrong, one for an unknown id.
    guesses = spark.createDataFrame([("q1", "Au  Lait!"), ("q2", "the start"), ("zz", "x"), ("q3", None)],
                                    "question_id string, guess string")
    r = QA.exact_match(QA.flatten_qa(df), guesses).first()
    assert (r.questions, r.matched) == (3, 1)


def test_span_features_are_fixed_length(spark):
    df = spark.createDataFrame(ARTICLE, SCHEMA)
    flat = QA.flatten_qa(df)
    feats = QA.qa_span_features(flat, QA.answer_token_spans(flat), max_len=16).collect()
    assert {r.question_id for r in feats} == {"q1", "q2"}
    for r in feats:
        assert len(r.input_ids) == len(r.segment_ids) == len(r.input_mask) == 16
        assert r.input_ids[r.start_position] > 1


def test_answers_in_long_contexts_stand_whole_in_a_window(spark):
    # An invented context of numbered words; answers of one to eleven words at every place, each beside a question of four.
    words = [f"w{i}" for i in range(60)]
    context = " ".join(words)
    rows = [(f"{a}-{n}", context, "which ones are they", " ".join(words[a: a + n]), len(" ".join(words[:a] + [""])), ["x"])
            for a in range(60) for n in (1, 5, 11) if a + n <= 60]
    flat = spark.createDataFrame(rows, "question_id string, context string, question string, answer_text string, "
                                       "answer_start int, all_answers array<string>")
    feats = QA.qa_span_features(flat, QA.answer_token_spans(flat), max_len=16).collect()
    assert {r.question_id for r in feats} == {r[0] for r in rows}
    ids = {}
    for r in feats:
        first, n = map(int, r.question_id.split("-"))
        assert len(r.input_ids) == len(r.segment_ids) == len(r.input_mask) == 16
        assert (r.window_start + r.start_position, r.end_position - r.start_position + 1) == (first, n)
        assert r.input_ids[r.end_position + 1:].count(1) == 1
        for i in range(r.start_position, r.end_position + 1):
            assert ids.setdefault(r.window_start + i, r.input_ids[i]) == r.input_ids[i]
