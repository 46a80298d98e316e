"""Similarity join of documents on their word n-gram sets, exact at any threshold.

N-grams have one global order, rare before common.  Two sets as similar as the
threshold must share an n-gram among the first few of each, so only documents
that meet there are compared.  Comparing keeps one side's sets in a prefix
tree: sets that begin alike share the count of common n-grams so far, and a
branch is left as soon as its remaining length cannot reach the overlap needed.

Equal sets are one from the start.  Links then join groups in two steps: every
document is first compared with the first member of its groups, which settles
families of copies without listing their pairs; afterwards only members of
groups that are still apart are compared pair by pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ..operators.spatial import connected_components
from ..session import cut_lineage
from .words import SpanHasher, bounded_slices, find_words, mix, windows


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct n-gram, by row; fewer words than ``size`` are one n-gram.  A-Z count as a-z."""
    words = find_words(texts, fold=True)
    at, code = windows(words, size)
    short = np.flatnonzero((words.count > 0) & (words.count < size))
    whole = SpanHasher(words.code)(words.first[short], words.first[short + 1])
    row, code = np.concatenate([words.row[at], short]), np.concatenate([code, whole])
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    return row[new], code[new]


def ngram_counts(docs: DataFrame, text: str, size: int, buckets: int = 1 << 18) -> np.ndarray:
    """How many n-grams of all documents fall into each hash bucket: an estimate of how common each is."""
    schema = StructType([StructField("bucket", LongType()), StructField("n", LongType())])

    def count(batches):
        sums = np.zeros(buckets, np.int64)
        for part in bounded_slices(batches, "text"):
            _, code = ngram_sets(part.column("text"), size)
            sums += np.bincount((code % np.uint64(buckets)).astype(np.int64), minlength=buckets)
        seen = np.flatnonzero(sums)
        for i in range(0, len(seen), 50_000):
            at = seen[i: i + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at])], names=schema.names)

    table = docs.select(F.col(text).alias("text")).mapInArrow(count, schema).groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def in_order(row: np.ndarray, code: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes that put each row's n-grams into the global order."""
    return np.lexsort((code, counts[(code % np.uint64(len(counts))).astype(np.int64)], row))


def overlaps_from_tree(probe: np.ndarray, sets: list[np.ndarray], percent: int) -> list[bool]:
    """Whether each of ``sets`` is similar enough to ``probe``; all are in the global order.

    The tree is the sets in lexical order with the length of the beginning each
    shares with the one before: counts up to there are kept, not counted again.
    """
    keys = [s.astype(">u8").tobytes() for s in sets]
    similar = [False] * len(sets)
    wanted = np.sort(probe)
    before, common = np.zeros(0, np.uint64), np.zeros(1, np.int64)
    for i in sorted(range(len(sets)), key=keys.__getitem__):
        now, short = sets[i], min(len(before), len(sets[i]))
        apart = np.flatnonzero(before[:short] != now[:short])
        shared = min(int(apart[0]) if len(apart) else short, len(common) - 1)
        need = -(-percent * (len(probe) + len(now)) // (100 + percent))
        before, common = now, common[: shared + 1]
        if common[shared] + min(len(now) - shared, len(probe) - common[shared]) < need:
            continue
        rest = now[shared:]
        found = wanted[np.minimum(np.searchsorted(wanted, rest), len(wanted) - 1)] == rest
        common = np.concatenate([common, common[shared] + np.cumsum(found)])
        similar[i] = bool(common[-1] >= need)
    return similar


def listed_only(docs: DataFrame, keys: DataFrame, bits: int = 1 << 24) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in ``keys``, and a few others.

    It takes no shuffle of the texts: a bit table of fixed size, whatever the
    number of keys, goes to every task.  Joins afterwards decide exactly.
    """
    bit = F.pmod(F.xxhash64("key"), F.lit(bits))
    table = keys.groupBy(F.floor(bit / 64).cast("int").alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits")).toArrow()
    marks = np.zeros(bits // 64, np.uint64)
    marks[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)

    def run(batches):
        for batch in batches:
            at = batch.column("bit").to_numpy()
            known = (marks[at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1)
            yield batch.select(["key", "text"]).filter(pa.array(known.astype(bool)))

    return docs.select("key", "text", bit.alias("bit")).mapInArrow(run, docs.select("key", "text").schema)


def similar_pairs(pairs: DataFrame, docs: DataFrame, counts: np.ndarray, size: int, percent: int, together: int = 256) -> DataFrame:
    """The rows of ``pairs`` (``a``, ``b``) whose documents' sets reach the threshold.

    Texts go where their ``b`` is.  A ``b`` with many partners is sent once for
    every ``together`` of them, so no task gets all partners of one document.
    """
    slots = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / together).cast("int").alias("slots"))
    guests = pairs.join(slots, "b").select(F.col("a").alias("key"), "b", F.pmod(F.xxhash64("a"), F.col("slots")).cast("int").alias("slot"))
    hosts = slots.select(F.col("b").alias("key"), "b", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("slot"))
    visits = cut_lineage(guests.union(hosts))
    sides = listed_only(docs, visits.select("key")).join(visits, "key").repartition("b", "slot").sortWithinPartitions(
        "b", "slot", F.col("key") != F.col("b"))

    def sets_of(column: pa.Array) -> list[np.ndarray]:
        row, code = ngram_sets(column, size)
        code = code[in_order(row, code, counts)]
        return np.split(code, np.searchsorted(row, np.arange(1, len(column))))

    def compare(batches):
        host, probe = None, None
        for part in bounded_slices(batches, "text"):
            a, b, slot = (part.column(c).to_numpy() for c in ("key", "b", "slot"))
            opens = np.flatnonzero(np.concatenate([[True], (b[1:] != b[:-1]) | (slot[1:] != slot[:-1])]))
            sets, keep = sets_of(part.column("text")), np.zeros(len(a), bool)
            for x, y in zip(opens.tolist(), [*opens[1:].tolist(), len(b)]):
                if host != (b[x], slot[x]):  # the first row of a run is the host itself
                    host, probe, x = (b[x], slot[x]), sets[x], x + 1
                keep[x:y] = overlaps_from_tree(probe, sets[x:y], percent)
            yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], names=["a", "b"])

    return sides.select("key", "b", "slot", "text").mapInArrow(compare, StructType([
        StructField("a", LongType()), StructField("b", LongType())]))


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85) -> DataFrame:
    """``n_shingles`` and ``component_id`` of each row by ``key`` (a unique integer, not null).

    Two documents link when their sets of ``size``-word n-grams share at least
    ``percent`` of their union.  ``component_id`` is the smallest key reachable
    over links.  Fewer words than ``size`` are one n-gram.  Null, empty and blank
    texts have no n-gram and link with nothing.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    counts = ngram_counts(docs, text="text", size=size)
    schema = StructType([StructField(c, LongType()) for c in ("key", "n", "a", "b")] + [
        StructField("first", ArrayType(LongType(), False))])

    def beginnings(batches):
        for part in bounded_slices(batches, "text"):
            row, code = ngram_sets(part.column("text"), size)
            n = np.bincount(row, minlength=part.num_rows)
            start = np.concatenate([[0], np.cumsum(n)])
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(code ^ np.uint64(salt)))]) for salt in (3, 5)]
            code = code[in_order(row, code, counts)]
            # at least percent of a set lies in any similar set, so the rest and one more must meet it
            take = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
            head = np.arange(len(code)) - start[row] < take[row]
            offsets = np.concatenate([[0], np.cumsum(take)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(n.astype(np.int64))]
                + [pa.array((s[start[1:]] - s[start[:-1]]).view(np.int64)) for s in sums]
                + [pa.ListArray.from_arrays(pa.array(offsets), pa.array(code[head].view(np.int64)))], names=schema.names)

    every = cut_lineage(docs.mapInArrow(beginnings, schema))
    # groups are written before they are joined with their members, so that Spark can split the hot ones
    sets = cut_lineage(every.where("n > 0").groupBy("n", "a", "b").agg(F.min("key").alias("one")))
    grams = every.join(sets.select(F.col("one").alias("key")), "key", "left_semi").select(
        F.col("key").alias("one"), "n", F.posexplode("first").alias("at", "gram"))
    met = cut_lineage(grams.groupBy("gram").agg(
        F.count(F.lit(1)).alias("members"), F.min("one").alias("head")).where("members > 1").drop("members"))
    groups = cut_lineage(grams.join(met, "gram").select("gram", "one", "n", "at", "head"))

    # each document with the head it shares most n-grams with
    heads = (groups.where("one > head").groupBy("one", "head").agg(F.count(F.lit(1)).alias("shared"))
             .groupBy("one").agg(F.max(F.struct("shared", (-F.col("head")).alias("h"))).alias("m"))
             .select(F.col("one").alias("a"), (-F.col("m.h")).alias("b")))
    links = cut_lineage(similar_pairs(heads, docs, counts, size, percent))
    nodes = groups.select(F.col("one").alias("node")).distinct()
    labels = connected_components(links.toDF("src", "dst"), nodes)

    # what is still apart but meets in a group
    marked = groups.join(labels.withColumnRenamed("node", "one"), "one").select("gram", "one", "n", "at", "label")
    split = marked.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    open_groups = cut_lineage(marked.join(cut_lineage(split.select("gram")), "gram"))
    # of two similar sets the smaller one has the shared n-gram earlier still
    early = open_groups.where(f"at <= n - ceil({2 * percent} * n / {100 + percent})")
    x, y = early.alias("x"), open_groups.alias("y")
    overlap = f"ceil({percent} * (x.n + y.n) / {100 + percent})"
    apart = (x.join(y, F.col("x.gram") == F.col("y.gram"))
             .where("x.label != y.label and (x.n < y.n or x.n = y.n and x.one < y.one)")
             .where(f"x.at <= x.n - {overlap} and y.at <= y.n - {overlap}")
             .select(F.col("x.one").alias("a"), F.col("y.one").alias("b")).distinct())
    more = cut_lineage(similar_pairs(apart, docs, counts, size, percent))
    if not more.isEmpty():
        labels = connected_components(links.union(more).toDF("src", "dst"), nodes)

    members = every.drop("first").join(sets, ["n", "a", "b"], "left")
    return members.join(labels.withColumnRenamed("node", "one"), "one", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("label", "one", "key").alias("component_id"))
