"""Importance resampling: choose the documents that look most like a target set.

Two generative models of hashed n-grams, one of the target text and one of all
text, give each document a log importance weight.  Adding a Gumbel draw to it
and keeping the largest sums samples without replacement in proportion to the
weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ..session import cut_lineage
from .frames import with_columns_by_batch
from .words import bounded_slices, find_words, windows


def _buckets(texts: pa.Array, sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash bucket of each n-gram; A-Z count as a-z."""
    words = find_words(texts, fold=True)
    rows, codes = [], []
    for size in sizes:
        at, code = windows(words, size)
        rows.append(words.row[at])
        codes.append(code)
    return np.concatenate(rows), (np.concatenate(codes) % np.uint64(buckets)).astype(np.int64)


def log_ratios(docs: DataFrame, target: str, text: str = "text", sizes: tuple[int, ...] = (1, 2),
               buckets: int = 1 << 18, prior: float = 3.0) -> np.ndarray:
    """Log ratio of the target's to the whole text's n-gram model for each hash bucket.

    ``target`` names a boolean column; null counts as false.  Every document
    counts.  Tasks add up their own n-grams, so the result and what reaches the
    driver have ``buckets`` entries at any input size.  ``prior`` n-grams are
    added to both sides, which keeps rare n-grams near a ratio of one.
    """
    schema = StructType([StructField(c, LongType()) for c in ("bucket", "target", "every")])

    def count(batches):
        sums = np.zeros((2, buckets), np.int64)
        for part in bounded_slices(batches, "text"):
            row, bucket = _buckets(part.column("text"), sizes, buckets)
            wanted = part.column("target").fill_null(False).to_numpy(zero_copy_only=False)
            sums[0] += np.bincount(bucket[wanted[row]], minlength=buckets)
            sums[1] += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(sums[1])
        for i in range(0, len(seen), 50_000):
            at = seen[i: i + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[0, at]), pa.array(sums[1, at])], names=schema.names)

    rows = docs.select(F.col(text).alias("text"), F.col(target).alias("target")).mapInArrow(count, schema)
    table = rows.groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("every").alias("every")).toArrow()
    counts = np.zeros((2, buckets))
    counts[:, table["bucket"].to_numpy()] = table["target"].to_numpy(), table["every"].to_numpy()
    expected = counts[1] * (counts[0].sum() / max(counts[1].sum(), 1.0))
    return np.log((counts[0] + prior) / (expected + prior))


def importance_weights(docs: DataFrame, ratios: np.ndarray, text: str = "text", sizes: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Append ``log_weight``: the summed log ratio of a document's n-grams, 0 without any."""
    def start():
        def columns(texts: pa.Array) -> list[pa.Array]:
            row, bucket = _buckets(texts, sizes, len(ratios))
            return [pa.array(np.bincount(row, ratios[bucket], minlength=len(texts)))]

        return columns

    return with_columns_by_batch(docs, text, StructType([StructField("log_weight", DoubleType())]), start)


def gumbel(seed: int, *keys: Column) -> Column:
    """A standard Gumbel draw that depends only on ``seed`` and the row's key."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(-F.log(u))


def top_rows(df: DataFrame, value: str, ties: str, k: int, at_once: int = 10_000) -> DataFrame:
    """Exactly the ``k`` rows with the largest ``value``, equal values by ascending unique ``ties``.

    The border is found by counting rows in ever narrower ranges, so no task
    sorts or holds more than ``at_once`` rows unless that many values are equal;
    such a run is cut by the same search over ``ties``.  Null values never count.
    """
    def border(rows: DataFrame, key: str, wanted: int) -> tuple[float, int]:
        """The largest key such that at least ``wanted`` rows are at or above it, and rows strictly above."""
        low, high = rows.agg(F.min(key), F.max(key)).first()
        above = 0
        while low < high:
            step = (high - low) / 1024
            place = F.least(F.floor((F.col(key) - F.lit(low)) / F.lit(step)), F.lit(1023)) if step > 0 else F.lit(0)
            inside = rows.where(F.col(key).between(low, high))
            cells = sorted(inside.groupBy(place.alias("cell")).agg(
                F.count(F.lit(1)).alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).collect(),
                key=lambda r: -r["cell"])
            for cell in cells:
                if above + cell["n"] >= wanted:
                    break
                above += cell["n"]
            if cell["n"] <= at_once:
                values = sorted((r[0] for r in inside.where(F.col(key).between(cell["low"], cell["high"]))
                                 .select(key).collect()), reverse=True)
                edge = values[wanted - above - 1]
                return edge, above + sum(v > edge for v in values)
            low, high = cell["low"], cell["high"]
        return low, above

    rows = df.where(F.col(value).isNotNull())
    if k <= 0:
        return rows.limit(0)
    if rows.count() <= k:
        return rows
    edge, above = border(rows, value, k)
    equal = rows.where(F.col(value) == edge).select((-F.col(ties)).alias("tie"))
    tie, _ = border(equal, "tie", k - above)
    return rows.where((F.col(value) > edge) | ((F.col(value) == edge) & (-F.col(ties) >= tie)))


def resample(docs: DataFrame, target: str, fraction: float, key: str = "doc_id", text: str = "text",
             seed: int = 17, sizes: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Sample ``fraction`` of the documents by importance; returns ``key``, ``log_weight`` and ``sample_key``.

    ``key`` is a unique integer.  Null and empty texts have weight 0.  The same
    seed and rows give the same sample however the data is partitioned.
    """
    return sample_by_ratios(docs, log_ratios(docs, target, text, sizes), fraction, key, text, seed, sizes)


def sample_by_ratios(docs: DataFrame, ratios: np.ndarray, fraction: float, key: str = "doc_id", text: str = "text",
                     seed: int = 17, sizes: tuple[int, ...] = (1, 2)) -> DataFrame:
    """``resample`` with ratios already learned, so the scored documents need no target column."""
    scored = importance_weights(docs.select(key, text), ratios, text, sizes).select(
        key, "log_weight", (F.col("log_weight") + gumbel(seed, F.col(key))).alias("sample_key"))
    scored = cut_lineage(scored)
    return top_rows(scored, "sample_key", key, round(fraction * scored.count()))
