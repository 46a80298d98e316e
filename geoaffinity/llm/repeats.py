"""Removal of passages that already stood in an earlier document.

Winnowed word grams are the seeds: any two equal runs of ``size`` words share
one at the same place.  Only around seeds that occur more than once are runs
compared, each extended to its full ``size`` words; the first occurrence of a
run stays and every later one goes.  Overlapping runs add up to the whole
repeated passage, however long it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ..session import cut_lineage
from .frames import free_name
from .words import Words, bounded_slices, find_words, windows

_GRAM = 5


def sliding_argmin(values: np.ndarray, span: int) -> np.ndarray:
    """Index of the smallest of each ``span`` neighbours, the rightmost of equals."""
    def closer(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(values[right] <= values[left], right, left)

    best, covered = np.arange(len(values)), 1
    while covered < span and len(best):
        shift = min(covered, span - covered)
        best, covered = closer(best[:-shift], best[shift:]), covered + shift
    return best


def seeded_runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word and hash of each run of ``size`` words, and first word and hash of its seed gram."""
    start, run = windows(words, size)
    at, gram = windows(words, min(_GRAM, size))
    if not len(start):
        return start, run, start, run
    best = sliding_argmin(gram, size - min(_GRAM, size) + 1)[np.searchsorted(at, start)]
    return start, run, at[best], gram[best]


def _flags(lists: pa.Array, words: Words) -> np.ndarray:
    """Marks the words whose places in their row are listed."""
    marks = np.zeros(len(words.code) + 1, bool)
    lists = lists.fill_null([]) if lists.null_count else lists
    counts = np.diff(lists.offsets.to_numpy())
    places = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    marks[np.repeat(words.first[:-1], counts) + places] = True
    return marks


def cut_words(words: Words, gone: np.ndarray) -> list[str]:
    """The row texts without the marked words and the white space after them."""
    texts = []
    data = words.data.tobytes()
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        kept = np.flatnonzero(~gone[a:b]) + a
        if not len(kept):
            texts.append("")
            continue
        breaks = np.flatnonzero(np.diff(kept) > 1)
        opens = words.start[kept[np.concatenate([[0], breaks + 1])]]
        closes = np.concatenate([words.start[np.minimum(kept[breaks] + 1, b - 1)], [words.end[kept[-1]]]])
        texts.append(b"".join(data[x:y] for x, y in zip(opens.tolist(), closes.tolist())).decode("utf-8", "replace"))
    return texts


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 20) -> DataFrame:
    """Replace ``text`` by what is new in it and append ``n_words`` and ``n_removed``.

    A word goes if it lies in a run of ``size`` words that also starts earlier,
    in a row with a smaller ``key`` or before it in the same row.  Runs are
    judged on the input.  Words are runs of anything but ASCII white space and
    compared as they are; white space between kept words stays.  Null text has
    no words and stays null.  ``key`` is unique and not null.  Other columns
    pass through.
    """
    own, seeded, copied, first, facts = (free_name(docs, c) for c in ("own", "seeded", "copied", "first", "facts"))
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def find_seeds(batches):
        for part in bounded_slices(batches, "text"):
            words = find_words(part.column("text"))
            _, _, at, gram = seeded_runs(words, size)
            at, first = np.unique(at, return_index=True)
            row = words.row[at]
            yield pa.RecordBatch.from_arrays([
                pa.array(gram[first].view(np.int64)), part.column("key").take(pa.array(row)),
                pa.array((at - words.first[row]).astype(np.int32))], names=["seed", "key", "at"])

    key_field = StructField("key", source.schema["key"].dataType)
    seeds = source.mapInArrow(find_seeds, StructType([
        StructField("seed", LongType()), key_field, StructField("at", IntegerType())]))
    # written first, so that Spark can split a seed with very many places when they are joined
    repeated = cut_lineage(seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed"))
    places = seeds.join(repeated, "seed").groupBy("key").agg(F.collect_list("at").alias("seeds"))

    # of equal texts all but the first go whole
    digest = [F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"), F.length("text").alias("c")]
    texts = source.select("key", *digest).dropna()
    copies = (texts.join(texts.groupBy("a", "b", "c").agg(F.min("key").alias("first")), ["a", "b", "c"])
              .where("key > first").select("key", F.lit(True).alias("copy")))
    known = places.join(copies, "key", "full").select(
        F.col("key").alias(own), F.col("seeds").alias(seeded), F.coalesce("copy", F.lit(False)).alias(copied))
    whole = docs.join(known, F.col(key) == F.col(own), "left").drop(own).withColumn(
        copied, F.coalesce(copied, F.lit(False)))

    def find_runs(batches):
        for part in bounded_slices(batches, text):
            part = part.filter(pc.and_(part.column(seeded).is_valid(), pc.invert(part.column(copied))))
            words = find_words(part.column(text))
            start, run, at, _ = seeded_runs(words, size)
            some = _flags(part.column(seeded), words)[at]
            row = words.row[start[some]]
            yield pa.RecordBatch.from_arrays([
                pa.array(run[some].view(np.int64)), part.column(key).take(pa.array(row)),
                pa.array((start[some] - words.first[row]).astype(np.int32))], names=["run", "key", "at"])

    # all columns and rows go in, so that this pass and the last one share one shuffle of the texts
    runs = whole.mapInArrow(find_runs, StructType([
        StructField("run", LongType()), key_field, StructField("at", IntegerType())]))
    firsts = (runs.groupBy("run").agg(F.min(F.struct("key", "at")).alias("f"))
              .groupBy(F.col("f.key").alias(own)).agg(F.collect_list("f.at").alias(first)))
    judged = whole.join(firsts, F.col(key) == F.col(own), "left").drop(own)
    packed = judged.withColumn(facts, F.struct(seeded, first, copied)).drop(seeded, first, copied)

    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    schema = StructType([docs.schema[c] if c != text else StructField(text, StringType()) for c in kept] + [
        StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def cut(batches):
        for part in bounded_slices(batches, text):
            words = find_words(part.column(text))
            seeds_, firsts_, copy = part.column(facts).flatten()
            start, _, at, _ = seeded_runs(words, size)
            later = start[(_flags(seeds_, words)[at] & ~_flags(firsts_, words)[start])
                          | copy.to_numpy(zero_copy_only=False)[words.row[start]]]
            edges = np.zeros(len(words.code) + 1, np.int64)
            np.add.at(edges, later, 1)
            np.add.at(edges, later + size, -1)
            gone = np.cumsum(edges)[:-1] > 0
            removed = np.bincount(words.row[gone], minlength=part.num_rows)
            texts = pa.array(cut_words(words, gone), pa.string())
            new = pc.if_else(part.column(text).is_null(), pa.scalar(None, pa.string()), texts)
            yield pa.RecordBatch.from_arrays(
                [new if c == text else part.column(c) for c in kept]
                + [pa.array(words.count.astype(np.int64)), pa.array(removed.astype(np.int64))], names=schema.names)

    return packed.select(*[f"`{c}`" for c in kept], facts).mapInArrow(cut, schema)
