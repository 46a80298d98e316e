"""Nearest vectors through binary codes.

A learned rotation turns each vector into a long binary code; near vectors have
codes that differ in few bits.  Codes are indexed by each of their 16-bit
pieces.  If two codes differ in at most r of their bits, some piece differs in
at most r / pieces bits, so looking up the near values of every piece finds all
codes within r.  What is found is ranked by the vectors themselves.

Questions are dealt into parts of bounded size and the index into blocks; every
part meets every block.  The radius is learned from exact neighbours of
a few vectors among all rows, so it fits the data at any size.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from ..operators.ranking import top_k_per_group
from ..session import cut_lineage

# executors need not have this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BITS = 16
_FOUND = StructType([StructField("query_id", LongType()), StructField("vec_id", LongType()), StructField("score", DoubleType())])


def learn_rotation(sample: np.ndarray, bits: int = 256, rounds: int = 20, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Mean and rotation whose signs are codes of ``bits`` bits.

    Vectors are turned so that their coordinates lie near the corners of a
    cube; as many such rotations as needed stand side by side, each from
    another start.
    """
    draw = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :bits]
    projected, parts = centred @ axes, []
    while sum(p.shape[1] for p in parts) < bits:
        turned = np.linalg.qr(draw.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(projected.T @ np.sign(projected @ turned))
            turned = left @ right
        parts.append(axes @ turned)
    return mean, np.concatenate(parts, axis=1)[:, :bits]


def encode_vectors(vectors: np.ndarray, mean: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Codes as rows of bytes."""
    return np.packbits((vectors - mean) @ rotation > 0, axis=1)


@lru_cache(maxsize=None)
def _flips(bits: int) -> np.ndarray:
    """All ways to change at most ``bits`` bits of a piece."""
    every = np.arange(1 << PIECE_BITS, dtype=np.uint32).astype(np.uint16)
    return every[np.bitwise_count(every) <= bits]


class PieceIndex:
    """The codes of one block, looked up by each piece."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.ascontiguousarray(codes)
        self.pieces = self.codes.view(np.uint16)
        self.rows = np.argsort(self.pieces, axis=0, kind="stable")
        self.values = np.take_along_axis(self.pieces, self.rows, axis=0).T.copy()

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits."""
        pieces = code.view(np.uint16)
        flips = _flips(min(radius // len(pieces), PIECE_BITS))
        if len(flips) < len(self.codes):
            near = np.zeros(len(self.codes), bool)
            for i, piece in enumerate(pieces):
                wanted = flips ^ piece
                first = np.searchsorted(self.values[i], wanted)
                last = np.searchsorted(self.values[i], wanted, side="right")
                for a, b in zip(first[first < last], last[first < last]):
                    near[self.rows[a:b, i]] = True
            rows = np.flatnonzero(near)
        else:
            # fewer codes than values to look up: compare the pieces themselves
            rows = np.flatnonzero((np.bitwise_count(self.pieces ^ pieces) <= radius // len(pieces)).any(axis=1))
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int64) <= radius]


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Products summed in one fixed order, so equal vectors have equal scores."""
    return (vectors * query).sum(axis=1)


def best_rows(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    places = np.arange(len(score))
    if len(score) > k:
        places = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
    return places[np.lexsort((ids[places], -score[places]))][:k]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared.

    Vectors that are null, all zero or hold a null, NaN or infinite value are
    left out, and so are those of another length than most.
    """
    values = F.col("vector")
    fine = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0))
    sizes = fine.where("id is not null").groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    size = sizes.orderBy(F.desc("n"), "size").first()
    return fine.where(F.col("id").isNotNull() & (F.size("vector") == (size["size"] if size else 0)))


@dataclass
class Coder:
    """A learned code and the radius that holds the wanted share of true neighbours."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]


def learn_coder(vectors: DataFrame, k: int = 20, sample: int = 4096, trials: int = 256, share: float = 0.98,
                bits: int = 256) -> Coder:
    """Learn the rotation from ``sample`` vectors, chosen by hash, and the radius from ``trials`` of them.

    The trial vectors' exact neighbours are searched among all rows.
    """
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()
    matrix = _matrix(rows["vector"])
    mean, rotation = learn_rotation(matrix, bits)
    asked, asked_ids = matrix[:trials], rows["id"].to_numpy()[:trials]
    asked_codes = encode_vectors(asked, mean, rotation)
    schema = StructType([StructField("query_id", LongType()), StructField("vec_id", LongType()),
                         StructField("score", DoubleType()), StructField("apart", LongType())])

    def exact(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 8192):
                part = batch.slice(at, 8192)
                found, ids = _matrix(part["vector"]), part["id"].to_numpy()
                codes, score = encode_vectors(found, mean, rotation), found @ asked.T
                for i, own in enumerate(asked_ids):
                    other = np.flatnonzero(ids != own)
                    top = other[best_rows(score[other, i], ids[other], k)]
                    apart = np.bitwise_count(codes[top] ^ asked_codes[i]).sum(axis=1, dtype=np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(top), own)), pa.array(ids[top]),
                                                      pa.array(score[top, i]), pa.array(apart)], names=schema.names)

    near = top_k_per_group(vectors.mapInArrow(exact, schema), ["query_id"], [F.desc("score"), F.col("vec_id")], k)
    apart = np.sort(near.select("apart").toArrow()["apart"].to_numpy())
    return Coder(mean, rotation, int(apart[int(np.ceil(share * len(apart))) - 1]) if len(apart) else bits)


def search(questions: DataFrame, index: DataFrame, coder: Coder, radius: int, k: int, asked: int,
           blocks: int = 64, together: int = 65_536) -> DataFrame:
    """The ``k`` best of all codes within ``radius`` of each question's (``query_id``, ``vec_id``, ``score``).

    Both sides have ``id``, ``vector`` and ``code``.  The index is dealt into
    ``blocks``, the questions into parts of about ``together``.  A task keeps
    the questions of a part and their best rows while a block streams by, so
    neither its memory nor what it returns grows with the index.
    """
    parts = max(1, -(-asked // together))
    hashed = F.xxhash64("id")
    columns = ["id", "vector", "code"]
    wanted = questions.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(hashed, F.lit(parts)).cast(
        "int").alias("part"), F.lit(False).alias("indexed"), *columns)
    rows = index.select(F.pmod(hashed, F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(
        parts - 1))).alias("part"), F.lit(True).alias("indexed"), *columns)

    def unpack(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(part.num_rows, -1)
        return part.column("id").to_numpy(), _matrix(part.column("vector")), codes

    def meet(batches):
        here, open_questions = None, {}

        def result() -> pa.RecordBatch:
            best = [(np.full(len(ids), own), ids, score) for own, (_, _, ids, score) in open_questions.items()]
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*best)], names=_FOUND.names)

        for batch in batches:
            key = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("block", "part", "indexed")])
            opens = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0)]))
            for at, to in zip(opens.tolist(), [*opens[1:].tolist(), batch.num_rows]):
                if here != tuple(key[:2, at]):
                    if open_questions:
                        yield result()
                    here, open_questions = tuple(key[:2, at]), {}
                ids, vectors, codes = unpack(batch.slice(at, to - at))
                if not key[2, at]:
                    nothing = np.zeros(0, np.int64), np.zeros(0)
                    open_questions.update((own, (query, code, *nothing)) for own, query, code in zip(ids.tolist(), vectors, codes))
                    continue
                pieces = PieceIndex(codes)
                for own, (query, code, found, score) in open_questions.items():
                    near = pieces.within(code, radius)
                    near = near[ids[near] != own]
                    if len(near):
                        found, score = np.append(found, ids[near]), np.append(score, inner_products(vectors[near], query))
                        top = best_rows(score, found, k)
                        open_questions[own] = query, code, found[top], score[top]
        if open_questions:
            yield result()

    found = wanted.union(rows).repartition("block", "part").sortWithinPartitions("block", "part", "indexed").mapInArrow(meet, _FOUND)
    return top_k_per_group(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k)


def nearest_vectors(rows: DataFrame, asked: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20,
                    coder: Coder | None = None) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` rows nearest to each row for which ``asked`` holds.

    Nearness is the inner product of the vectors, ties go to the smaller id.
    A row is not its own neighbour.  All rows are indexed; a question that finds
    fewer than ``k`` within the learned radius looks further, until it has them
    or all there are.  ``key`` is a unique integer; rows without it or without a
    usable vector take no part.  No usable rows give no neighbours.
    """
    questions = rows.where(asked).select(F.col(key).cast("long").alias("id"))
    vectors = cut_lineage(usable_vectors(rows, key, vector))
    n = vectors.count()
    if n < 2:
        return _ranked(vectors.sparkSession.createDataFrame([], StructType([*_FOUND.fields, StructField("rank", LongType())])))
    coder = coder or learn_coder(vectors, k)

    def encode(batches):
        for batch in batches:
            codes = encode_vectors(_matrix(batch["vector"]), coder.mean, coder.rotation)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array([c.tobytes() for c in codes], pa.binary())],
                                             names=["id", "vector", "code"])

    index = cut_lineage(vectors.mapInArrow(encode, StructType([
        StructField("id", LongType()), StructField("vector", ArrayType(DoubleType())), StructField("code", BinaryType())])))
    open_ = cut_lineage(index.join(questions, "id", "left_semi"))
    radius, done = coder.radius, None
    while True:
        found = cut_lineage(search(open_, index, coder, radius, k, open_.count()))
        settled = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).where(
            F.lit(radius >= coder.bits) | (F.col("n") >= min(k, n - 1))).select("query_id")
        now = found.join(settled, "query_id", "left_semi")
        done = now if done is None else done.unionByName(now)
        open_ = cut_lineage(open_.join(settled.withColumnRenamed("query_id", "id"), "id", "left_anti"))
        if radius >= coder.bits or open_.isEmpty():
            return _ranked(done)
        radius = min(coder.bits, radius + coder.bits // 8)


def _ranked(found: DataFrame) -> DataFrame:
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
