"""Exact nearest vectors by cosine.

Stored vectors that fit in memory are sent to all tasks, and questions are
answered where they are.  More of them are searched in cells whose bounds rule
out most comparisons: each vector belongs to the cell of its closest centre; a few stored vectors
serve as centres.  A question first searches one cell near it, which tells how
good its best answers are at least.  Angles obey the triangle inequality, so a
cell whose widest member can't come that close is left out, and the answers
are those of comparing everything.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoaffinity.operators.ranking import top_k_per_group
from geoaffinity.session import cut_lineage

# Executors get these functions by value, so they need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CENTRES = 32
# Each cell is spread over this many join keys, so a large one is searched by several tasks.
PARTS = 16
# Covers the rounding of angles between nearly parallel vectors.
SLACK = 1e-6
# Numbers in stored vectors that every task can hold (128 MB), and cosines that a task holds at once.
SENT_NUMBERS, SLICE = 1 << 24, 1 << 21


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _angle(cosine: Column) -> Column:
    return F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))


def _usable(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows whose vector has a direction: not null or zero, and without null or non-finite parts."""
    v = F.col("vector").cast("array<double>")
    rows = df.select(F.col(key).alias(name), v.alias("v"), F.sqrt(_dot(v, v)).alias("length"))
    return rows.where((F.col("length") > 0) & (F.col("length") < float("inf")))


def _best_held(v: np.ndarray, length: np.ndarray, own: np.ndarray, w: np.ndarray, word_length: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """For each row of ``v`` its ``k`` best rows of ``w`` but ``own``: question, rank, row and cosine."""
    near = (v / length[:, None]) @ (w / word_length[:, None]).T
    near[own >= 0, own[own >= 0]] = -np.inf
    least = np.partition(near, -k, axis=1)[:, -k] if k < near.shape[1] else np.full(len(near), -2.0)
    row, word = np.nonzero(near >= np.maximum(least - SLACK, -2)[:, None])
    # the product rounds equal vectors differently; added up in order, ties are ties
    dot = np.zeros(len(row))
    for i in range(v.shape[1]):
        dot += v[row, i] * w[word, i]
    cosine = dot / (word_length[word] * length[row])
    order = np.lexsort((word, -cosine, row))
    row, word, cosine = row[order], word[order], cosine[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
    return tuple(x[rank <= k] for x in (row, rank, word, cosine))


def _search_held(ask: DataFrame, table: pa.Table, k: int, but_itself: bool) -> DataFrame:
    """``most_similar`` for a ``table`` of words in ascending order: ``asked, rank, word, similarity``."""
    names = table["word"].combine_chunks()
    matrix = table["v"].combine_chunks().flatten().to_numpy().reshape(len(names), -1)
    shared = ask.sparkSession.sparkContext.broadcast((names, matrix, table["length"].to_numpy()))

    def work(batches):
        names, matrix, lengths = shared.value
        step = max(1, SLICE // len(names))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                asked = part.column("asked")
                own = pc.fill_null(pc.index_in(asked, names), -1).to_numpy() if but_itself else np.full(len(asked), -1)
                row, rank, word, cosine = _best_held(part.column("v").flatten().to_numpy().reshape(len(asked), -1),
                                                     part.column("length").to_numpy(), own, matrix, lengths, k)
                yield pa.RecordBatch.from_arrays([asked.take(pa.array(row)), pa.array(rank.astype(np.int32)), names.take(pa.array(word)), pa.array(cosine)],
                                                 names=["asked", "rank", "word", "similarity"])

    types = dict(ask.dtypes)
    kind = {pa.int64(): "bigint", pa.int32(): "int"}.get(names.type, "string")
    return ask.mapInArrow(work, f"asked {types['asked']}, rank int, word {kind}, similarity double")


def most_similar(questions: DataFrame, stored: DataFrame, k: int = 10, key: str = "label", but_itself: bool = False,
                 centres: int = CENTRES) -> DataFrame:
    """For each row of ``questions`` the ``k`` stored words of highest cosine, ties by word: ``key, rank, word, similarity``.

    ``questions`` has a unique ``key`` and ``stored`` a unique ``word``, both a
    ``vector`` of one length.  With ``but_itself``, keys are words too and none is its own answer.  Rows without a direction take no part.  ``centres`` changes
    the work, not the result.
    """
    words = _usable(stored, "word", "word")
    first = words.select(F.size("v")).first()
    most = SENT_NUMBERS // max(first[0], 1) if first else 0
    table = words.orderBy("word").limit(most + 1).toArrow()
    if 0 < table.num_rows <= most:
        return _search_held(_usable(questions, key, "asked"), table, k, but_itself).select(F.col("asked").alias(key), "rank", "word", "similarity")
    # at most `centres` rows
    chosen = [np.array(r.v) / r.length for r in words.orderBy(F.xxhash64("word"), "word").limit(centres).collect()]
    ask = _usable(questions, key, "asked")
    if not chosen:
        return ask.where("false").select(F.col("asked").alias(key), F.lit(1).alias("rank"), F.lit("").alias("word"),
                                         F.col("length").alias("similarity"))
    middle = F.array(*[F.lit(c) for c in chosen])
    angles = F.transform(middle, lambda c: _angle(_dot(c, F.col("v")) / F.col("length")))
    homes = words.withColumn("angles", angles).withColumn("angle", F.array_min("angles")).withColumn(
        "cell", F.array_position("angles", F.col("angle")).cast("int") - 1)
    homes = cut_lineage(homes.drop("angles").withColumn("part", F.pmod(F.xxhash64("word"), F.lit(PARTS)).cast("int")))
    # one row for each centre
    cells = homes.groupBy("cell").agg(F.count(F.lit(1)).alias("size"), F.max("angle").alias("width")).collect()

    def answers(visits: DataFrame) -> DataFrame:
        """The best ``k`` words for each question among the cells that it visits."""
        met = visits.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).join(
            homes.select("cell", "part", "word", F.col("v").alias("w"), F.col("length").alias("word_length")), ["cell", "part"])
        if but_itself:
            met = met.where(F.col("asked") != F.col("word"))
        scored = met.select("asked", "word", (_dot(F.col("v"), F.col("w")) / (F.col("word_length") * F.col("length"))).alias("similarity"))
        return best(scored)

    def best(scored: DataFrame) -> DataFrame:
        return top_k_per_group(scored, ["asked"], [F.col("similarity").desc(), F.col("word").asc()], k, salt=F.xxhash64("word"))

    ask = cut_lineage(ask.withColumn("angles", angles))
    first = [F.struct(F.col("angles")[c.cell].alias("angle"), F.lit(c.cell).alias("cell")) for c in cells if c.size > k]
    ask = ask.withColumn("first", F.array_min(F.array(*first))["cell"] if first else F.lit(-1))
    found = cut_lineage(answers(ask.withColumn("cell", F.col("first"))))
    limit = found.where(F.col("rank") == k).select("asked", (_angle(F.col("similarity")) + SLACK).alias("limit"))
    others = F.array(*[F.struct(F.lit(c.cell).alias("cell"), (F.col("angles")[c.cell] - c.width).alias("least")) for c in cells])
    open_cells = F.filter(others, lambda o: (o["cell"] != F.col("first")) & (o["least"] <= F.coalesce(F.col("limit"), F.lit(4.0))))
    more = answers(ask.join(limit, "asked", "left").withColumn("cell", F.explode(F.transform(open_cells, lambda o: o["cell"]))))
    return best(found.drop("rank").unionByName(more.drop("rank"))).select(
        F.col("asked").alias(key), F.col("rank").cast("int").alias("rank"), "word", "similarity")
