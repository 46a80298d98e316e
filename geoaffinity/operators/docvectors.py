"""Vectors for whole documents, learned by factorising the document-word matrix.

The matrix has a row for each document and a column for each of a fixed number
of word buckets; rare words weigh more, and every row has length one.  Its
leading right factors are found by subspace iteration: each pass reads the
documents where they are and brings one small sum per bucket together, so a
pass moves the same amount of data however many documents there are.

A document's vector is the sum of its words' factors, scaled to length one.
New documents are folded in the same way, and the model stays as it is.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoaffinity.functions.text import word_tokens
from geoaffinity.session import cut_lineage

# Executors get these functions by value, so they need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 15
DIMS = 100
# Directions followed besides those kept, which makes the kept ones settle in few passes.
SPARE = 20
PASSES = 3
# Matrix entries that a task works on at a time.
SLICE = 1 << 16
# Factors are multiples of 2 ** -30: their sums are exact, so the order of summing can't change a vector.
STEP = 2.0 ** -30
# Matrix entries that a task reads in one pass, about, and known words that every task can hold.
TASK_ENTRIES, SENT_WORDS = 1 << 24, 1 << 20


def bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def slices(lengths: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of rows that hold about ``SLICE`` entries each, and one row at least."""
    ends, start, out = np.cumsum(lengths), 0, []
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE, "right")))
        out.append((start, stop))
        start = stop
    return out


def add_products(total: np.ndarray, words: np.ndarray, lengths: np.ndarray, rarity: np.ndarray, basis: np.ndarray) -> None:
    """Add X'X ``basis`` to ``total`` for the matrix rows X whose buckets are ``words``, ``lengths`` of them in each row."""
    starts = np.cumsum(lengths) - lengths
    weight = rarity[words]
    image = np.add.reduceat(basis[words] * weight[:, None], starts, axis=0)
    image /= np.add.reduceat(weight ** 2, starts)[:, None]
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    row = np.repeat(np.arange(len(lengths)), lengths)
    total[ordered[first]] += np.add.reduceat((image[row] * weight[:, None])[order], first, axis=0)


def gram_times(terms: DataFrame, rarity: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """X'X ``basis`` over all documents; ``terms`` has each one's distinct buckets, one at least."""
    shared = terms.sparkSession.sparkContext.broadcast((rarity, basis))

    def work(batches):
        weights, directions = shared.value
        total = np.zeros(directions.shape)
        for batch in batches:
            lists = batch.column(0)
            lengths, words = lists.value_lengths().to_numpy(zero_copy_only=False), lists.flatten().to_numpy()
            ends = np.cumsum(lengths)
            for start, stop in slices(lengths):
                part = words[ends[start] - lengths[start]:ends[stop - 1]]
                add_products(total, part, lengths[start:stop], weights, directions)
        met = np.flatnonzero(total.any(axis=1)).astype(np.int32)
        for some in np.array_split(met, len(met) // 4096 + 1):
            offsets = np.arange(len(some) + 1, dtype=np.int32) * directions.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some), pa.ListArray.from_arrays(offsets, total[some].ravel())], names=["bucket", "part"])

    sums = terms.mapInArrow(work, "bucket int, part array<double>").groupBy("bucket").agg(
        Summarizer.sum(array_to_vector("part")).alias("s")).select("bucket", vector_to_array("s").alias("s"))
    rows = sums.toArrow()  # one row for each bucket at most
    shared.unpersist()
    out = np.zeros(basis.shape)
    if rows.num_rows:
        out[rows["bucket"].to_numpy()] = rows["s"].combine_chunks().flatten().to_numpy().reshape(-1, basis.shape[1])
    return out


def train_document_vectors(docs: DataFrame, path: str, dims: int = DIMS, seed: int = 42, text: str = "document") -> None:
    """Learn from the column ``text`` and save the model in the new folder ``path``: known words and a factor per bucket.

    Documents without a word teach nothing.  Without any document, the model
    knows no word and every vector is zero.
    """
    spark = docs.sparkSession
    tokens = docs.select(word_tokens(F.col(text)).alias("tokens"))
    tokens.select(F.explode("tokens").alias("word")).distinct().write.parquet(path + "/words")
    terms = cut_lineage(tokens.where(F.size("tokens") > 0).select(F.array_distinct(F.transform("tokens", bucket)).alias("terms")))
    documents, entries = terms.agg(F.count(F.lit(1)), F.sum(F.size("terms"))).first()
    # every task brings a sum for each bucket, so there are no more tasks than the documents need
    terms = terms.coalesce(max(spark.sparkContext.defaultParallelism, (entries or 0) // TASK_ENTRIES))
    counts = terms.select(F.explode("terms").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).toArrow()
    rarity = np.zeros(BUCKETS)
    rarity[counts["bucket"].to_numpy()] = np.log1p(documents / counts["n"].to_numpy())

    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((BUCKETS, dims + SPARE)))[0]
    for _ in range(PASSES):
        basis = np.linalg.qr(gram_times(terms, rarity, basis))[0]
    strength, turn = np.linalg.eigh(basis.T @ gram_times(terms, rarity, basis))
    kept = np.argsort(-strength)[:dims]
    factors = np.round(rarity[:, None] * (basis @ turn[:, kept]) / STEP) * STEP
    met = np.flatnonzero(rarity)
    table = pa.table({"bucket": pa.array(met.astype(np.int32)), "factor": pa.array(list(factors[met]), pa.list_(pa.float64()))})
    spark.createDataFrame(table).coalesce(1).write.parquet(path + "/factors")


def add_vectors(docs: DataFrame, lists: str, factors: pa.Table, dims: int, words: pa.Table | None = None) -> DataFrame:
    """``docs`` with the ``vector`` of the column ``lists``: buckets, or words of which those in ``words`` are known."""
    rows = np.zeros((BUCKETS, dims))
    if factors.num_rows:
        rows[factors["bucket"].to_numpy()] = factors["factor"].combine_chunks().flatten().to_numpy().reshape(-1, dims)
    known = None if words is None else (words["word"].to_pylist(), words["bucket"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast((rows, known))

    def work(batches):
        rows, known = shared.value
        names = None if known is None else pa.array(known[0], pa.string())
        for batch in batches:
            column = batch.column(lists)
            lengths, entries = pc.fill_null(column.value_lengths(), 0).to_numpy(), column.flatten()
            ends, total = np.cumsum(lengths), np.zeros((len(column), dims))
            for start, stop in slices(lengths):
                first = int(ends[start] - lengths[start])
                part, row = entries.slice(first, int(ends[stop - 1]) - first), np.repeat(np.arange(start, stop), lengths[start:stop])
                if known is not None:
                    part = pc.index_in(part, names)
                    row, part = row[part.is_valid().to_numpy(zero_copy_only=False)], known[1][part.drop_null().to_numpy()]
                # a bucket counts once in a text
                row, part = np.divmod(np.unique(row * BUCKETS + np.asarray(part)), BUCKETS)
                if len(row):
                    starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
                    total[row[starts]] = np.add.reduceat(rows[part], starts, axis=0)
            # added up in order, so equal texts have equal lengths
            length = np.sqrt(np.add.accumulate(total ** 2, axis=1)[:, -1:])
            total = np.divide(total, length, out=np.zeros_like(total), where=length > 0)
            vector = pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * dims, pa.array(total.ravel()))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], vector], names=[*kept, "vector"])

    kept = [c for c in docs.columns if c != lists]
    return docs.mapInArrow(work, docs.select(*kept, F.array(F.lit(0.0)).alias("vector")).schema)


def document_vectors(docs: DataFrame, path: str, dims: int = DIMS, text: str = "document", sent_words: int = SENT_WORDS) -> DataFrame:
    """``docs`` with the ``vector`` that the model saved at ``path`` gives each ``text``; zeros without a known word.

    Equal texts have equal vectors, whatever else is in ``docs``.  Up to
    ``sent_words`` known words are sent to all tasks, and documents stay where
    they are; more are joined with the words of each distinct text.
    """
    spark = docs.sparkSession
    known, factors = spark.read.parquet(path + "/words"), spark.read.parquet(path + "/factors").toArrow()
    words = known.select("word", bucket(F.col("word")).alias("bucket")).limit(sent_words + 1).toArrow()
    if words.num_rows <= sent_words:
        return add_vectors(docs.withColumn("_words", word_tokens(F.col(text))), "_words", factors, dims, words)
    key = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    met = docs.select(key.alias("_text"), F.explode(F.array_distinct(word_tokens(F.col(text)))).alias("word")).distinct()
    terms = met.join(known, "word").groupBy("_text").agg(F.collect_set(bucket(F.col("word"))).alias("terms"))
    return docs.withColumn("_text", key).join(add_vectors(terms, "terms", factors, dims), "_text", "left").select(
        *docs.columns, F.coalesce("vector", F.array_repeat(F.lit(0.0), dims)).alias("vector"))
