"""Corpus preparation: vocabularies, id sequences, multi-hot labels, seeded samples and splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoaffinity.functions.draws import uniform_draw
from geoaffinity.functions.text import split_labels
from geoaffinity.operators.ranking import ordered_positions
from geoaffinity.session import cut_lineage, small_table_rows

MAX_CLASSES = 100_000


def with_row_key(df: DataFrame, name: str = "_rk") -> DataFrame:
    """A stable row key: ids are assigned once and the keyed rows checkpointed, so a
    recomputed task never renumbers rows (document rows have no key of their own)."""
    return cut_lineage(df.withColumn(name, F.monotonically_increasing_id()))


def word_counts(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Occurrences of each token over all rows (partial counts combine map-side)."""
    return df.select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def vocabulary(df: DataFrame, vocab_size: int = 20000, tokens: str = "tokens", first_id: int = 0) -> DataFrame:
    """The ``vocab_size`` most frequent tokens (ties by word) with dense ids from ``first_id``."""
    top = word_counts(df, tokens).orderBy(F.col("count").desc(), F.col("word").asc()).limit(vocab_size)
    ranked = top.withColumn("id", (F.row_number().over(
        Window.orderBy(F.col("count").desc(), F.col("word").asc())) - 1 + first_id).cast("int"))
    return ranked.select("word", "count", "id")


def encode_sequences(df: DataFrame, vocab: DataFrame, maxlen: int = 300, tokens: str = "tokens",
                     keep: str = "first", pad_id: int = 0) -> DataFrame:
    """Adds ``tokenized_<tokens>``: known-token ids in order, first (or last) ``maxlen`` kept, left-padded."""
    keyed = with_row_key(df)
    pos = keyed.select("_rk", F.posexplode(tokens).alias("pos", "word"))
    ids = pos.join(vocab.select("word", "id"), "word")
    seqs = ids.groupBy("_rk").agg(F.sort_array(F.collect_list(F.struct("pos", "id"))).alias("s"))
    known = F.coalesce(F.transform(F.col("s"), lambda e: e["id"]), F.array().cast("array<int>"))
    n = F.size(known)
    kept = F.when(n <= maxlen, known).otherwise(
        F.slice(known, 1, maxlen) if keep == "first" else F.slice(known, n - maxlen + 1, maxlen))
    padded = F.concat(F.array_repeat(F.lit(pad_id), F.greatest(F.lit(maxlen) - F.size(kept), F.lit(0))), kept)
    out_col = "tokenized_" + ("document" if tokens == "tokens" else tokens)
    return keyed.join(seqs.select("_rk", padded.alias(out_col)), "_rk", "left").withColumn(
        out_col, F.coalesce(F.col(out_col), F.array_repeat(F.lit(pad_id), maxlen))).drop("_rk")


def class_list(docs: DataFrame, sep: str = ";") -> list[str]:
    """Distinct labels over all rows, sorted by code point (size-checked)."""
    labels = docs.select(F.explode(split_labels(F.col("categories"), sep)).alias("l")).distinct()
    return sorted(r["l"] for r in small_table_rows(labels, MAX_CLASSES, "class list"))


def multi_hot(categories: Column, classes: list[str], sep: str = ";") -> Column:
    """One 0/1 integer per class, in class order."""
    labels = split_labels(categories, sep)
    return F.array(*[F.when(F.array_contains(labels, c), 1).otherwise(0) for c in classes]) if classes \
        else F.array().cast("array<int>")


def stratified_sample(df: DataFrame, fraction: float = 0.1, seed: int = 42, key: str = "document",
                      label: str = "categories") -> DataFrame:
    """The same fraction from every label combination, one seeded draw per key (null label dropped)."""
    return df.where(F.col(label).isNotNull() & (uniform_draw(seed, F.col(key)) < fraction))


def multilabel_sample(df: DataFrame, fraction: float = 0.1, seed: int = 42, sep: str = ";") -> DataFrame:
    """One draw per (row, distinct label): a row appears once per label that draws it."""
    labelled = df.select("*", F.explode(F.array_distinct(split_labels(F.col("categories"), sep))).alias("label"))
    key = F.concat(F.col("label"), F.lit(":"), F.col("document"))
    return labelled.where(uniform_draw(seed, key) < fraction)


def shuffle_rows(df: DataFrame, seed: int = 42) -> DataFrame:
    """1-based ``position`` in seeded random order (ties by document, then categories)."""
    u = uniform_draw(seed, F.col("document"))
    ranked = ordered_positions(df.withColumn("_u", u),
                               [F.col("_u").asc(), F.col("document").asc(), F.col("categories").asc()])
    return ranked.select("position", "categories", "document")


def split_dataset(df: DataFrame, weights: list[float] = (0.7, 0.3), names: list[str] = ("train", "test"),
                  seed: int = 42, key: str = "document") -> DataFrame:
    """Disjoint named splits by cumulative bounds of one seeded draw per key."""
    u = uniform_draw(seed, F.col(key))
    total = float(sum(weights))
    bound = 0.0
    expr = None
    for w, n in zip(weights[:-1], names[:-1]):
        bound += w / total
        expr = (F.when(u < bound, F.lit(n)) if expr is None else expr.when(u < bound, F.lit(n)))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn("split", expr)
