"""The manifest, the tree of openings and the vector index against brute force, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoaffinity.llm import manifest, neighbours, prefix_trie


def joined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def plain_root(level: list[str]) -> str:
    while len(level) > 1:
        level = [joined(level[i: i + 16]) for i in range(0, len(level), 16)]
    return level[0]


# ---- manifest -----------------------------------------------------------------------------------

@pytest.mark.parametrize("n", [1, 2, 16, 17, 256, 257, 300])
def test_open_tree_proofs_lead_to_the_plain_root(n):
    leaves = [joined([str(i)]) for i in range(n)]
    tree = manifest.OpenTree()
    for leaf in leaves:
        tree.append(leaf)
    root = tree.close()
    assert root == plain_root(leaves)
    for leaf, proof in zip(leaves, tree.proofs):
        for left, right in proof:
            leaf = joined([left, leaf, right])
        assert leaf == root


@pytest.fixture(scope="module")
def leaves(spark):
    """Groups of one leaf, exactly full runs, one too many, and more than one block; one row is there twice."""
    rng = random.Random(3)
    rows = [(g, rng.randrange(1 << 40), "kept") for g, n in ((None, 1), ("a", 16), ("b", 17), ("", 2), ("é", 530)) for _ in range(n)]
    rows.append(rows[5])
    return spark.createDataFrame(rows, "source string, doc_id long, family string").withColumn(
        "leaf", F.sha2(manifest.encode_fields(F.col("doc_id"), F.col("source")), 256))


def test_every_row_is_proved_under_one_root(leaves):
    rows = manifest.prove_rows(leaves).withColumn("folded", manifest.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    groups = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.source is not None, (r.source or "").encode(), r.doc_id)):
        groups[r.source].append(r.leaf)
    subroots = {g: plain_root(level) for g, level in groups.items()}
    root = plain_root(list(subroots.values()))
    assert len(rows) == leaves.count() and {r.root for r in rows} == {r.folded for r in rows} == {root}
    assert all(r.subroot == subroots[r.source] and r.family == "kept" for r in rows)


def test_a_changed_row_does_not_fold_to_the_root(leaves):
    proved = manifest.prove_rows(leaves.where("source = 'b'"))
    changed = F.sha2(F.concat("leaf", F.lit("x")), 256)
    assert proved.where(manifest.fold_proof(changed, F.col("proof")) == F.col("root")).isEmpty()
    assert manifest.prove_rows(leaves.limit(0)).count() == 0


def test_fields_are_encoded_without_ambiguity(spark):
    row = spark.range(1).select(manifest.encode_fields(F.lit(7), F.lit(None).cast("string"), F.lit("é:1"), F.lit("")).alias("e"))
    assert row.first().e == "1:7-4:é:10:"


# ---- openings of conversations ----------------------------------------------------------------------

@pytest.mark.parametrize("children", [3, 4, 5, 16, 17, 48, 49, 256])
def test_radix_nodes_keep_their_children_in_every_layout(children):
    keys = [bytes([i]) + bytes(15) for i in random.Random(1).sample(range(256), children)]
    root = prefix_trie.Node(b"")
    for i, key in enumerate([*keys, *keys]):
        prefix_trie.insert(root, key, (i, 0, 1))
    assert {c.edge for c in root.below()} == set(keys)
    assert all(root.find(key[0]).edge == key and len(root.find(key[0]).ends) == 2 for key in keys)
    assert all(root.find(b) is None for b in set(range(256)) - {key[0] for key in keys})


def plain_openings(turns: dict) -> collections.Counter:
    members = collections.defaultdict(list)
    for c, said in turns.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(c)
    rows = collections.Counter()
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in under if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in under if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(turns[c]) == len(node))))
        rows[(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
              sum(len(n) == len(node) + 1 for n in under), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())] += 1
    return rows


def test_openings_equal_brute_force(spark):
    """Invented chats: copies, one that stops where others go on, null and empty values, ids on both sides of zero."""
    rng = random.Random(4)
    said = ["a b", "a  b", "", "über das", "one two three"]
    turns = {c: [(rng.choice(["user", "assistant", ""]), rng.choice(said)) for _ in range(rng.randrange(5))] for c in range(-70_000, 70_000, 1400)}
    turns[5], turns[6], turns[200_000] = [("user", "a b")] * 3, [("user", "a b")] * 3, [("user", "a b")]
    rows = [(c, i + 1 if i else None, r or None, t or None, 0) for c, spoken in turns.items() for i, (r, t) in enumerate(spoken)]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, (None, 1, "user", "lost", 0)], "conv_id long, turn long, role string, text string, depth int")
    every = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    assert collections.Counter(map(tuple, prefix_trie.shared_openings(df, every).collect())) == plain_openings(turns)


def test_no_conversations_have_no_openings(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.shared_openings(empty).count() == 0


# ---- vectors ----------------------------------------------------------------------------------------

def test_piece_index_finds_all_codes_within_any_radius():
    draw = np.random.default_rng(2)
    codes = draw.integers(0, 256, (3000, 8), np.uint8)
    codes[1000:2000] = codes[:1000]
    codes[1000:2000, 3] ^= 5
    index = neighbours.PieceIndex(codes)
    for radius in (0, 2, 5, 9, 20, 64):
        for code in codes[:5]:
            want = np.flatnonzero(np.bitwise_count(codes ^ code).sum(axis=1) <= radius)
            assert np.array_equal(index.within(code, radius), want)


def test_neighbours_are_ranked_exactly_and_nearly_complete(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(1500, 24)).astype(np.float32)
    vectors[100:160] = vectors[100]  # more copies than neighbours asked for
    rows = [(i * 5, [float(x) for x in v], "kept") for i, v in enumerate(vectors)]
    odd = [(7501, None), (7520, [0.0] * 24), (7540, [float("nan")] * 24), (7560, [1.0, None] * 12), (7580, [1.0]), (None, [1.0] * 24)]
    df = spark.createDataFrame(rows + [(i, v, "odd") for i, v in odd], "vec_id long, embedding array<float>, code string")
    found = collections.defaultdict(list)
    for r in neighbours.nearest_vectors(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    exact = vectors.astype(np.float64)
    hits = 0
    for q in range(0, 1500, 4):
        score = (exact * exact[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:20]
        got = found.pop(q * 5)
        assert len(got) == 20 and got == sorted(got, key=lambda p: (-p[1], p[0]))
        assert all(s == pytest.approx(score[v // 5], abs=1e-12) for v, s in got)
        hits += len({i * 5 for i in order} & {v for v, _ in got})
    assert not found and hits >= 0.9 * 20 * 375


def test_few_vectors_return_all_there_are(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    rows = neighbours.nearest_vectors(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in rows] == [(1, 1, 0.5), (2, 2, 0.5), (3, 3, -1.0)]
    for n in (0, 1):
        assert neighbours.nearest_vectors(df.limit(n), F.col("vec_id") == 0).count() == 0
