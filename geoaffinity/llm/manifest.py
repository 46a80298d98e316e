"""A Merkle manifest of a data set, with a proof for every row.

Each group's leaf digests, in order, and then the groups' own roots form a tree
in which runs of ``width`` neighbours become one node.  Digests are appended
one after another.  A leaf's proof starts in the subtree that is still open
around it and grows by one step whenever its siblings are complete, so nothing
is computed twice and an append never looks back.

Aligned blocks of leaves are appended by separate tasks.  The block roots are
then appended to a further tree in the same way, which extends the proofs of
all leaves below them.
"""

from __future__ import annotations

import hashlib
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ..operators.ranking import ordered_positions
from ..session import cut_lineage

# executors need not have this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WIDTH = 16
# Levels that one task completes; a block has WIDTH ** LEVELS leaves.
LEVELS = 2

PROOF = ArrayType(StructType([StructField("left", StringType()), StructField("right", StringType())]))


def join_digests(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


class OpenTree:
    """Appended digests, the nodes that still wait for siblings, and every leaf's proof so far.

    ``proofs`` has, for each leaf, the (left, right) digests of its siblings' runs from the leaf upwards.
    """

    def __init__(self, width: int = WIDTH):
        self.width = width
        self.proofs: list[list[tuple[str, str]]] = []
        self._open: list[list[tuple[str, range]]] = []

    def append(self, digest: str) -> None:
        self.proofs.append([])
        self._add(0, digest, range(len(self.proofs) - 1, len(self.proofs)))

    def _add(self, level: int, digest: str, leaves: range) -> None:
        if level == len(self._open):
            self._open.append([])
        self._open[level].append((digest, leaves))
        if len(self._open[level]) == self.width:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        digests = [digest for digest, _ in run]
        for i, (_, leaves) in enumerate(run):
            step = ("".join(digests[:i]), "".join(digests[i + 1:]))
            for leaf in leaves:
                self.proofs[leaf].append(step)
        self._add(level + 1, join_digests(digests), range(run[0][1].start, run[-1][1].stop))

    def close(self, height: int | None = None) -> str:
        """Complete what is open until one node remains, at ``height`` if given, and return its digest."""
        level = 0
        while level < len(self._open):
            alone = sum(map(len, self._open)) == 1
            if self._open[level] and (level == height if height is not None else alone):
                return self._open[level][0][0]
            if self._open[level]:
                self._complete(level)
            level += 1
        raise ValueError("nothing was appended")


def encode_fields(*columns: Column) -> Column:
    """The fields' text joined without ambiguity: ``-`` for null, else byte count, colon and value."""
    texts = [c.cast("string") for c in columns]
    return F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                      for t in texts])


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def sibling_digests(proof: Column) -> Column:
    """All sibling digests of a proof as one text, from the leaf upwards and left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _grow(nodes: DataFrame, finish) -> DataFrame:
    """Append ``nodes`` (``family``, ``place`` from 0, ``digest``, more) by blocks, then the block roots.

    ``finish`` gets one root per family and returns it with ``proof``, ``subroot`` and ``root``.
    Returns the nodes with these columns.
    """
    size = WIDTH ** LEVELS
    nodes = nodes.withColumn("block", F.floor(F.col("place") / size))
    family = nodes.schema["family"].dataType

    def tree_of(table: pa.Table) -> tuple[OpenTree, str, pa.Table]:
        table = table.sort_by("place")
        tree = OpenTree()
        for digest in table["digest"].to_pylist():
            tree.append(digest)
        # the only block of a family ends at its root; others end at the height that all blocks share
        return tree, tree.close(LEVELS if table["block"][0].as_py() else None), table

    def close_block(table: pa.Table) -> pa.Table:
        _, root, table = tree_of(table)
        return pa.table([table["family"][:1], table["block"][:1], [root]], names=["family", "place", "digest"])

    roots = cut_lineage(nodes.select("family", "block", "place", "digest").groupBy("family", "block").applyInArrow(
        close_block, StructType([StructField("family", family), StructField("place", LongType()),
                                 StructField("digest", StringType())])))
    higher = finish(roots) if roots.where("place > 0").isEmpty() else _grow(roots, finish)
    added = StructType([StructField("proof", PROOF), StructField("subroot", StringType()), StructField("root", StringType())])
    kept = [c for c in nodes.columns if c != "block"]

    def extend(table: pa.Table, above: pa.Table) -> pa.Table:
        tree, _, table = tree_of(table)
        rest = [(s["left"], s["right"]) for s in above["proof"][0].as_py()]
        steps = [proof + rest for proof in tree.proofs]
        ends = [0]
        for s in steps:
            ends.append(ends[-1] + len(s))
        flat = pa.StructArray.from_arrays(
            [pa.array([step[i] for s in steps for step in s], pa.string()) for i in (0, 1)], ["left", "right"])
        same = [pa.array([above[c][0].as_py()] * len(steps), pa.string()) for c in ("subroot", "root")]
        return pa.table([table[c] for c in kept] + [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), *same],
                        names=kept + added.names)

    schema = StructType([nodes.schema[c] for c in kept] + list(added.fields))
    above = higher.select("family", F.col("place").alias("block"), *added.names)
    return nodes.groupBy("family", "block").cogroup(above.groupBy("family", "block")).applyInArrow(extend, schema)


def _under_one_root(subroots: DataFrame) -> DataFrame:
    """The top tree over the groups' roots, ordered by group."""
    def crown(roots: DataFrame) -> DataFrame:
        return roots.withColumns({"proof": F.array().cast(PROOF), "subroot": F.lit(None).cast("string"), "root": F.col("digest")})

    placed = ordered_positions(subroots.select(F.col("family").alias("group"), "digest"), [F.col("group").asc()])
    top = _grow(placed.select(F.lit(0).alias("family"), (F.col("position") - 1).alias("place"), "digest", "group"), crown)
    return top.select(F.col("group").alias("family"), F.lit(0).cast("long").alias("place"), "proof",
                      F.col("digest").alias("subroot"), "root")


def prove_rows(leaves: DataFrame, group: str = "source", key: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Append ``proof``, ``subroot`` (of the row's group) and ``root`` (of all rows) to each row.

    ``leaf`` holds the rows' digests as lowercase hex, not null.  Leaves of a
    group are ordered by ``key`` and then by digest, groups by value, null
    first.  Repeated rows are leaves of their own.  A proof lists the left and
    right siblings' digests of each level.  Same-named input columns are
    replaced; an empty table stays empty.
    """
    kept = [c for c in leaves.columns if c not in ("proof", "subroot", "root")]
    # written once, so that sorting does not read and hash the rows again
    packed = cut_lineage(leaves.select(F.col(group).alias("family"), F.col(key).alias("key"), F.col(leaf).alias("digest"),
                                       F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")))
    placed = ordered_positions(packed, [F.col("key").asc(), F.col("digest").asc()], ["family"])
    nodes = placed.select("family", (F.col("position") - 1).alias("place"), "digest", "row")
    return _grow(nodes, _under_one_root).select("row.*", "proof", "subroot", "root")
