"""Conversations that begin alike, as a tree of shared openings.

Every turn has a fixed-width big-endian id, so a conversation is a byte key and
all keys form an adaptive radix tree: nodes change their layout as they gain
children, chains without a branch are stored as one edge, and only the depths
where a whole turn ends count as nodes of the result.

Each task builds the trees of its own conversations, whichever they are, and
reports sums for each node.  Sums of the same node from different tasks add up,
so an opening that very many conversations share costs one row for each task.
"""

from __future__ import annotations

import hashlib
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from ..session import cut_lineage

# executors need not have this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TURN_BYTES = 16
ROOT = bytes(TURN_BYTES)


class Node:
    """A branch after ``edge``: up to 4 or 16 children in key order, up to 48 behind a byte index, or one slot for each byte."""

    __slots__ = ("edge", "keys", "children", "size", "ends")

    def __init__(self, edge: bytes):
        self.edge, self.size, self.ends = edge, 0, []
        self.keys: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def find(self, byte: int) -> Node | None:
        if self.keys is None:
            return self.children[byte]
        at = self.keys.find(byte) if self.size <= 16 else self.keys[byte] - 1
        return self.children[at] if at >= 0 else None

    def put(self, byte: int, child: Node) -> None:
        """Set a child; a full layout grows into the next one."""
        if self.keys is None:
            self.size += self.children[byte] is None
            self.children[byte] = child
            return
        at = self.keys.find(byte) if self.size <= 16 else self.keys[byte] - 1
        if at >= 0:
            self.children[at] = child
            return
        if self.size == 16:
            index = bytearray(256)
            for i, key in enumerate(self.keys):
                index[key] = i + 1
            self.keys = index
        elif self.size == 48:
            slots: list[Node | None] = [None] * 256
            for key, i in enumerate(self.keys):
                if i:
                    slots[key] = self.children[i - 1]
            slots[byte] = child
            self.keys, self.children, self.size = None, slots, 49
            return
        self.size += 1
        if self.size <= 16:
            at = sum(key < byte for key in self.keys)
            self.keys.insert(at, byte)
            self.children.insert(at, child)
        else:
            self.children.append(child)
            self.keys[byte] = self.size

    def below(self) -> list[Node]:
        return [c for c in self.children if c is not None]


def insert(root: Node, key: bytes, value: tuple) -> None:
    """Put ``value`` where ``key`` ends, splitting the edge on which it leaves the tree."""
    node, at = root, 0
    while at < len(key):
        child = node.find(key[at])
        if child is None:
            child = Node(key[at:])
            node.put(key[at], child)
            node, at = child, len(key)
            continue
        edge = child.edge
        if key.startswith(edge, at):
            node, at = child, at + len(edge)
            continue
        same = 0
        while at + same < len(key) and edge[same] == key[at + same]:
            same += 1
        middle = Node(edge[:same])
        node.put(key[at], middle)
        child.edge = edge[same:]
        middle.put(child.edge[0], child)
        node, at = middle, at + same
    node.ends.append(value)


def path_id(parent: bytes, turn: bytes) -> bytes:
    """The id of the node that ``turn`` leads to from ``parent``."""
    return hashlib.md5(parent + turn).digest()


def path_column(turns: Column) -> Column:
    """``path_id`` from the root along an array of turn ids."""
    return F.aggregate(turns, F.lit(ROOT), lambda path, turn: F.unhex(F.md5(F.concat(path, turn))))


def node_sums(root: Node, words: dict[bytes, int]) -> list[tuple]:
    """(path, parent path, depth, smallest member, members, children, leaves, saved words) of each turn-aligned node.

    The values in the tree are (conversation, depth from which on it owns its
    nodes, whether it ends in a leaf).  Only a node's owner counts it as a
    child or leaf; every other member saves the words of its last turn.
    """
    rows: list[tuple] = []
    # what each branch passes up: (smallest member, members, leaves, saved words, least owned depth) of the nodes below
    passed: dict[int, list[tuple]] = {}
    stack: list[tuple] = [(root, [(ROOT, None, 0, b"")], b"", False)]
    while stack:
        node, turns, rest, ready = stack.pop()
        if not ready:
            # the turns that end on this edge, from the parent's last one on
            key = rest + node.edge
            for at in range(0, len(key) - TURN_BYTES + 1, TURN_BYTES):
                turn = key[at: at + TURN_BYTES]
                turns.append((path_id(turns[-1][0], turn), turns[-1][0], turns[-1][2] + 1, turn))
            rest = key[len(key) // TURN_BYTES * TURN_BYTES:]
            stack.append((node, turns, rest, True))
            stack += [(child, [turns[-1]], rest, False) for child in node.below()]
            continue
        members = [(low, 1, leaf, 0, own) for low, own, leaf in node.ends]
        below = [s for child in node.below() for s in passed.pop(id(child))]
        for path, parent, depth, turn in reversed(turns if node is root else turns[1:]):
            parts = members + below
            low, own = min(p[0] for p in parts), min(p[4] for p in parts)
            n, leaves = sum(p[1] for p in parts), sum(p[2] for p in parts)
            saved = sum(p[3] for p in parts) + (n - (own <= depth)) * words.get(turn, 0)
            rows.append((path, parent, depth, low, n, sum(p[4] <= depth + 1 for p in below), leaves, saved))
            members, below = [], [(low, n, leaves, saved, own)]
        passed[id(node)] = below
    return rows


_SUMS = StructType([StructField("path", BinaryType()), StructField("parent", BinaryType())] + [
    StructField(c, LongType()) for c in ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")])


def _count_nodes(keys: DataFrame, at_once: int = 20_000) -> DataFrame:
    """Sums of each node over ``keys`` (``conv_id``, ``turns``, ``own``, ``leaf``); a tree holds ``at_once`` conversations."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                root, words = Node(b""), {}
                for row in batch.slice(at, at_once).to_pylist():
                    words.update((t["id"], t["words"]) for t in row["turns"])
                    insert(root, b"".join(t["id"] for t in row["turns"]), (row["conv_id"], row["own"], row["leaf"]))
                columns = zip(*node_sums(root, words))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i < 2 else pa.int64())
                                                  for i, c in enumerate(columns)], names=_SUMS.names)

    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    return keys.mapInArrow(run, _SUMS).groupBy("path").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *total)


def _digests_of_ends(keys: DataFrame, bits: int = 16) -> DataFrame:
    """``ends_sha256`` of each path: the SHA-256 of its conversations' ids in ascending order, joined by commas.

    Ids are packed by ranges of 2 ** ``bits``, so a text has a bounded size, and
    the texts of a path stream through one hash.
    """
    ends = keys.select(path_column(F.transform("turns", lambda t: t["id"])).alias("path"), "conv_id")
    packed = ends.groupBy("path", F.shiftright("conv_id", bits).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches):
        path, digest = None, None
        for batch in batches:
            done = []
            for now, ids in zip(batch["path"].to_pylist(), batch["ids"].to_pylist()):
                if now == path:
                    digest.update(b"," + ids.encode())
                    continue
                if path is not None:
                    done.append((path, digest.hexdigest()))
                path, digest = now, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()),
                                              pa.array([d[1] for d in done], pa.string())], names=["path", "ends_sha256"])
        if path is not None:
            yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])],
                                             names=["path", "ends_sha256"])

    return packed.repartition("path").sortWithinPartitions("path", "part").mapInArrow(
        run, StructType([StructField("path", BinaryType()), StructField("ends_sha256", StringType())]))


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id",
                    turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    ``conv_id`` is the smallest conversation that begins so and ``depth`` the
    number of turns; together they name the node.  ``parent_conv_id`` is the
    parent node's, null at the root.  ``n_convs`` conversations begin so;
    ``n_children`` nodes follow directly; ``n_leaves`` nodes of the subtree have
    none.  ``saved_tokens`` are the words that need no second reading when every
    node of the subtree is read once.  ``ends_sha256`` stands for the
    conversations that end at the node.

    Turns are ordered by ``turn``, null first, and equal ones by content;
    repeated rows are turns of their own.  Null role or text is empty.  Rows
    without conversation are left out.  ``conversations`` may list further
    integer ids, of conversations without any turn.  No conversations give no
    rows.  Other columns are ignored.
    """
    spoken, said = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    ids = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv_id"), F.struct(
            F.col(turn).alias("at"), F.unhex(F.md5(F.concat(F.length(spoken).cast("string"), F.lit(":"), spoken, said))).alias("id"),
            F.regexp_count(said, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")).alias("turn"))
    if conversations is not None:
        more = conversations.select(F.col(conversation).cast("long").alias("conv_id")).dropna()
        ids = ids.unionByName(more, allowMissingColumns=True)
    keys = cut_lineage(ids.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")))

    # who is the first to begin so, and where nobody goes on
    first = _count_nodes(keys.withColumns({"own": F.lit(0), "leaf": F.lit(0)}))
    owners = first.groupBy("conv_id").agg(F.min("depth").alias("own"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf"))
    owned = keys.join(owners, "conv_id", "left").withColumns({
        "own": F.coalesce("own", F.lit(1 << 40)), "leaf": F.coalesce("leaf", F.lit(0))})
    nodes = cut_lineage(_count_nodes(owned).join(_digests_of_ends(keys), "path", "left"))
    parents = nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nobody = hashlib.sha256().hexdigest()
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"))
