"""Text features: mean word vectors from a stored table, linear category scores, rankings.

A vector table that fits in memory is sent to all tasks, and documents are
embedded where they are.  A larger one is joined with the exploded tokens, whose
vectors are then summed for each document; adaptive execution splits hot words
such as stop words.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer

from geoaffinity.operators.docvectors import slices
from geoaffinity.operators.textprep import with_row_key
from geoaffinity.session import small_table_rows

# Executors get these functions by value, so they need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CATEGORIES = 10_000
# Numbers in a vector table that every task can hold: 128 MB.
SENT_NUMBERS = 1 << 24


def token_vector_sums(tokens: DataFrame, key: str, token_col: str, vectors: DataFrame) -> DataFrame:
    """Per ``key``: ``known`` (token occurrences found in ``vectors``) and ``vsum`` (their vector sum).

    ``vectors`` has ``word`` and ``vector``.  Tokens are counted per (key, word)
    before the join, so each distinct word of a document meets the table once.
    A table that fits in memory adds up each key's words in alphabetical order,
    so a second run gives the same sums to the last digit.
    """
    counts = tokens.select(key, F.explode(token_col).alias("word")).groupBy(key, "word").agg(
        F.count(F.lit(1)).alias("c"))
    size = vectors.where("vector is not null").select(F.size("vector")).first()
    table = held_table(vectors, size[0]) if size else None
    if table is not None:
        return add_counted_vectors(counts, key, table, size[0])
    vec = vectors.select("word", array_to_vector(F.col("vector").cast("array<double>")).alias("v"))
    joined = counts.join(vec, "word")
    return joined.groupBy(key).agg(
        F.sum("c").cast("int").alias("known"),
        Summarizer.sum(F.col("v"), F.col("c").cast("double")).alias("vsum"),
    )


def held_table(vectors: DataFrame, dims: int) -> pa.Table | None:
    """The words and vectors, if every task can hold them."""
    most = SENT_NUMBERS // max(dims, 1)
    table = vectors.where("word is not null").select("word", F.col("vector").cast("array<double>").alias("vector")).limit(most + 1).toArrow()
    return table if table.num_rows <= most else None


def sums_by_word(table: pa.Table, dims: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, how many rows each has, and the sum of their vectors."""
    codes = table["word"].combine_chunks().dictionary_encode()
    copies, sums = np.zeros(len(codes.dictionary)), np.zeros((len(codes.dictionary), dims))
    index = codes.indices.to_numpy()
    np.add.at(copies, index, 1)
    np.add.at(sums, index, table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dims))
    return codes.dictionary.to_pylist(), copies, sums


def add_counted_vectors(counts: DataFrame, key: str, table: pa.Table, dims: int) -> DataFrame:
    """``token_vector_sums`` of (key, word, ``c``) rows for a ``table`` of words and vectors in memory."""
    spark = counts.sparkSession
    shared = spark.sparkContext.broadcast(sums_by_word(table, dims))
    known = F.broadcast(spark.createDataFrame(table.select(["word"]), "word string").distinct())
    # a key has at most as many rows as the table has words
    listed = counts.join(known, "word", "left_semi").groupBy(key).agg(F.sort_array(F.collect_list(F.struct("word", "c"))).alias("words"))

    def work(batches):
        words, copies, sums = shared.value
        names = pa.array(words, pa.string())
        for batch in batches:
            lists = batch.column("words")
            lengths, pairs = lists.value_lengths().to_numpy(), lists.flatten()
            ends, row = np.cumsum(lengths), pc.index_in(pairs.field("word"), names).to_numpy()
            often = pairs.field("c").to_numpy()
            met, total = np.zeros(len(lists)), np.zeros((len(lists), dims))
            for start, stop in slices(lengths):
                first = int(ends[start] - lengths[start])
                part, times = row[first:ends[stop - 1]], often[first:ends[stop - 1]]
                starts = ends[start:stop] - lengths[start:stop] - first
                met[start:stop] = np.add.reduceat(copies[part] * times, starts)
                total[start:stop] = np.add.reduceat(sums[part] * times[:, None], starts, axis=0)
            vector = pa.ListArray.from_arrays(np.arange(len(lists) + 1, dtype=np.int32) * dims, pa.array(total.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(met.astype(np.int32)), vector], names=[key, "known", "vsum"])

    schema = counts.select(key, F.lit(0).alias("known"), F.array(F.lit(0.0)).alias("vsum")).schema
    return listed.mapInArrow(work, schema).withColumn("vsum", array_to_vector("vsum"))


def add_mean_vectors(docs: DataFrame, token_col: str, table: pa.Table, dims: int) -> DataFrame:
    """``mean_vectors`` for a ``table`` of words and vectors in memory; a word's repeated rows count each."""
    shared = docs.sparkSession.sparkContext.broadcast(sums_by_word(table, dims))

    def work(batches):
        words, copies, sums = shared.value
        names = pa.array(words, pa.string())
        for batch in batches:
            lists = batch.column(token_col)
            lengths = pc.fill_null(lists.value_lengths(), 0).to_numpy()
            tokens, ends = pc.index_in(lists.flatten(), names), np.cumsum(lengths)
            met, total = np.zeros(len(lists)), np.zeros((len(lists), dims))
            for start, stop in slices(lengths):
                first = int(ends[start] - lengths[start])
                part = tokens.slice(first, int(ends[stop - 1]) - first)
                row = np.repeat(np.arange(start, stop), lengths[start:stop])[part.is_valid().to_numpy(zero_copy_only=False)]
                if len(row):
                    part, starts = part.drop_null().to_numpy(), np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
                    met[row[starts]] = np.add.reduceat(copies[part], starts)
                    total[row[starts]] = np.add.reduceat(sums[part], starts, axis=0)
            total /= np.maximum(met, 1)[:, None]
            vector = pa.ListArray.from_arrays(np.arange(len(lists) + 1, dtype=np.int32) * dims, pa.array(total.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(met.astype(np.int32)), vector],
                                             names=[*batch.schema.names, "known", "vector"])

    schema = docs.select("*", F.lit(0).alias("known"), F.array(F.lit(0.0)).alias("vector")).schema
    return docs.mapInArrow(work, schema)


def mean_vectors(docs: DataFrame, key: str | None, token_col: str, vectors: DataFrame, dims: int) -> DataFrame:
    """``docs`` plus ``known`` and ``vector`` (mean of known word vectors; zeros when none).

    ``key`` must identify rows of ``docs`` stably (see ``textprep.with_row_key``);
    without one, rows get a key if the vector table is too large to be sent to the tasks.
    """
    table = held_table(vectors, dims)
    if table is not None:
        return add_mean_vectors(docs, token_col, table, dims)
    if key is None:
        return mean_vectors(with_row_key(docs), "_rk", token_col, vectors, dims).drop("_rk")
    sums = token_vector_sums(docs.select(key, token_col), key, token_col, vectors)
    zeros = F.array_repeat(F.lit(0.0), dims)
    out = docs.join(sums.withColumnRenamed("known", "_known"), key, "left")
    known = F.coalesce(F.col("_known"), F.lit(0))
    mean = F.when(known > 0, F.transform(vector_to_array(F.col("vsum")), lambda v: v / known)).otherwise(zeros)
    return out.select(*docs.columns, known.alias("known"), mean.alias("vector"))


def linear_model(weights: DataFrame) -> list[tuple[str, float, list[float]]]:
    """A size-checked category scorer: (category, bias, weights), sorted by category name."""
    rows = small_table_rows(weights.select("category", "bias", "weights"), MAX_CATEGORIES, "category weights")
    return sorted((r["category"], float(r["bias"]), [float(w) for w in r["weights"]]) for r in rows)


def add_scores(df: DataFrame, vector: str, model: list[tuple[str, float, list[float]]],
               out: str = "probabilities") -> DataFrame:
    """Adds ``out``: softmax(bias + weights . vector) per category, in model (category-name) order.

    The weight matrix is one nested literal applied with ``transform``, so the
    vector is read once; the scores, their maximum and the exponent sum are
    staged columns, which keeps the generated code small.
    """
    weights = F.array(*[F.array(*[F.lit(float(w)) for w in ws]) for _, _, ws in model])
    biases = F.array(*[F.lit(float(b)) for _, b, _ in model])
    dots = F.transform(weights, lambda w: F.aggregate(
        F.zip_with(w, F.col(vector), lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x))
    staged = df.withColumn("_z", F.zip_with(biases, dots, lambda b, d: b + d))
    staged = staged.withColumn("_e", F.transform("_z", lambda z: F.exp(z - F.array_max("_z"))))
    staged = staged.withColumn("_t", F.aggregate("_e", F.lit(0.0), lambda acc, x: acc + x))
    return staged.withColumn(out, F.transform("_e", lambda e: e / F.col("_t"))).drop("_z", "_e", "_t")


def ranked_pairs(probabilities: Column, categories: list[str]) -> Column:
    """(category, score) pairs sorted by score descending, ties by category ascending."""
    pairs = F.arrays_zip(F.array(*[F.lit(c) for c in categories]).alias("category"), probabilities.alias("score"))
    pairs = F.transform(pairs, lambda p: F.struct(p["category"].alias("category"), p["score"].alias("score")))
    return F.array_sort(
        pairs,
        lambda a, b: F.when(a["score"] > b["score"], -1).when(a["score"] < b["score"], 1)
        .when(a["category"] < b["category"], -1).when(a["category"] > b["category"], 1).otherwise(0),
    )
