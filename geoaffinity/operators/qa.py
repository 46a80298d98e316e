"""Reading-comprehension data: flattening, answer token spans, model inputs and exact match.

Everything is a per-row column expression over nested arrays (no Python):
token character offsets come from one ``aggregate`` pass over the context's
alternating word / non-word runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoaffinity.functions.text import normalize_answer, word_tokens

_WORD = r"[\p{L}\p{Nd}_]"
_RUN_BOUNDARY = rf"(?<={_WORD})(?=[^\p{{L}}\p{{Nd}}_])|(?<=[^\p{{L}}\p{{Nd}}_])(?={_WORD})"
_SPAN = "struct<i:int,s:int,e:int>"


def flatten_qa(articles: DataFrame) -> DataFrame:
    """One row per question with its paragraph, first answer (or nulls) and all answer texts."""
    paras = articles.select("article_id", "title", F.posexplode("paragraphs").alias("paragraph", "p"))
    qs = paras.select("article_id", "title", F.col("paragraph").cast("int").alias("paragraph"),
                      F.col("p.context").alias("context"), F.explode("p.qas").alias("q"))
    answers = F.coalesce(F.col("q.answers"), F.array())
    first = F.get(answers, 0)
    return qs.select(
        "article_id", "title", "paragraph", "context",
        F.col("q.id").alias("question_id"), F.col("q.question").alias("question"),
        first["text"].alias("answer_text"), first["answer_start"].cast("int").alias("answer_start"),
        F.transform(answers, lambda a: a["text"]).alias("all_answers"),
    )


def token_spans(text: Column) -> Column:
    """Character spans (index, start, end-exclusive) of the word tokens of ``text``, in code points."""
    runs = F.split(F.coalesce(text, F.lit("")), _RUN_BOUNDARY)
    init = F.struct(F.lit(0).alias("pos"), F.lit(0).alias("k"), F.array().cast(f"array<{_SPAN}>").alias("toks"))

    def step(acc, piece):
        n = F.length(piece)
        is_word = piece.rlike("^" + _WORD)
        tok = F.struct(acc["k"].alias("i"), acc["pos"].alias("s"), (acc["pos"] + n).alias("e"))
        return F.struct(
            (acc["pos"] + n).alias("pos"),
            F.when(is_word, acc["k"] + 1).otherwise(acc["k"]).alias("k"),
            F.when(is_word, F.concat(acc["toks"], F.array(tok))).otherwise(acc["toks"]).alias("toks"),
        )

    return F.aggregate(runs, init, step)["toks"]


def answer_token_spans(flat: DataFrame) -> DataFrame:
    """For questions with an answer: whether its offset matches the text, and its first/last token."""
    rows = flat.where(F.size("all_answers") > 0)
    start = F.col("answer_start")
    n = F.length("answer_text")
    inside = (start >= 0) & (start + n <= F.length("context"))
    aligned = F.coalesce(inside & (F.substring(F.col("context"), start + 1, n) == F.col("answer_text")), F.lit(False))
    spans = token_spans(F.col("context"))
    hit = F.filter(spans, lambda t: (n > 0) & (t["e"] > start) & (t["s"] < start + n))
    return rows.select(
        "question_id", aligned.alias("aligned"),
        F.when(aligned & (F.size(hit) > 0), F.get(hit, 0)["i"]).alias("start_token"),
        F.when(aligned & (F.size(hit) > 0), F.element_at(hit, -1)["i"]).alias("end_token"),
    )


def qa_span_features(flat: DataFrame, spans: DataFrame, max_len: int = 254, buckets: int = 30_000) -> DataFrame:
    """Fixed-length inputs for span answering; unaligned rows are skipped.

    A context too long to stand beside its question is cut into overlapping
    windows, close enough that one holds the whole answer; each window that does
    gives a row, and ``window_start`` is its first token's index in the context.
    Only a question and answer that exceed ``max_len`` by themselves give none.

    input_ids = context tokens, separator (1), question tokens, right-padded
    with 0 to ``max_len``; token ids use feature hashing into ``buckets`` ids
    (from 2), so no vocabulary has to be shipped; segment_ids are 0 for the
    context and separator, 1 for the question; mask is 1 on real tokens;
    start/end positions index the answer tokens inside input_ids.
    """
    def ids(tokens: Column) -> Column:
        return F.transform(tokens, lambda t: (F.pmod(F.xxhash64(t), F.lit(buckets - 2)) + 2).cast("int"))

    joined = flat.join(spans.where(F.col("aligned") & F.col("start_token").isNotNull()), "question_id").select(
        "question_id", "start_token", "end_token", ids(word_tokens(F.col("context"))).alias("context"),
        ids(word_tokens(F.col("question"))).alias("question"))
    room = F.lit(max_len - 1) - F.size("question")
    answer = F.col("end_token") - F.col("start_token") + 1
    # windows start at most half their length apart, and less for an answer that would not fit the overlap
    step = F.greatest(F.lit(1), F.least(F.floor(room / 2).cast("int"), room - answer + 1))
    past = F.greatest(F.size("context") - room, F.lit(0))
    starts = F.sequence(F.lit(0), F.ceil(past / step).cast("int") * step, step)
    windows = joined.where(answer <= room).withColumn("window_start", F.explode(F.filter(
        starts, lambda w: (w <= F.col("start_token")) & (F.col("end_token") < w + room))))
    ctx = F.slice("context", F.col("window_start") + 1, room)
    body = F.concat(ctx, F.array(F.lit(1)), F.col("question"))
    n = F.size(body)
    pad = lambda v: F.array_repeat(F.lit(v), F.lit(max_len) - n)
    seg = F.concat(F.array_repeat(F.lit(0), F.size(ctx) + 1), F.array_repeat(F.lit(1), F.size("question")))
    return windows.select(
        "question_id",
        F.concat(body, pad(0)).alias("input_ids"),
        F.concat(seg, pad(0)).alias("segment_ids"),
        F.concat(F.array_repeat(F.lit(1), n), pad(0)).alias("input_mask"),
        (F.col("start_token") - F.col("window_start")).alias("start_position"),
        (F.col("end_token") - F.col("window_start")).alias("end_position"),
        "window_start",
    )


def exact_match(flat: DataFrame, guesses: DataFrame) -> DataFrame:
    """Share of answerable questions with a guess equal to some answer after normalization."""
    questions = flat.where(F.size("all_answers") > 0).select(
        "question_id", F.transform("all_answers", normalize_answer).alias("truth"))
    norm = guesses.where(F.col("guess").isNotNull()).groupBy("question_id").agg(
        F.collect_set(normalize_answer(F.col("guess"))).alias("g"))
    judged = questions.join(norm, "question_id", "left").select(
        F.coalesce(F.arrays_overlap("truth", "g"), F.lit(False)).alias("hit"))
    agg = judged.agg(F.count(F.lit(1)).alias("questions"), F.count_if("hit").alias("matched"))
    return agg.select("questions", "matched",
                      F.coalesce(F.try_divide(F.col("matched"), F.col("questions")), F.lit(0.0)).cast("double")
                      .alias("exact_match"))
