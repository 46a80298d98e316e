"""Passages of evaluation items found in training documents.

An item is cut into windows of consecutive words, and a document that holds
all words of a window in order contains it.  A window's words are ordered by
how rare they are in the documents; since all of them must occur, only the
rarest is looked up.  Where it stands fixes where the window would begin and
end, and the words there are compared exactly.  Everything is built from
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

# Words are ASCII letters and digits and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FILTER_BITS = 1 << 17


def words_of(text: Column) -> Column:
    """Words in order as written; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def fold(word: Column) -> Column:
    """A-Z in lower case, nothing else changed."""
    return F.translate(word, _UPPER, _LOWER)


def _bit(word: Column) -> Column:
    return F.pmod(F.xxhash64(F.lower(word)), F.lit(_FILTER_BITS))


def word_filter(words: DataFrame):
    """A test that holds for every word of ``words`` and few others.

    It is a bit table of fixed size, whatever the number of words, so it can
    reach every task; joins afterwards decide exactly.
    """
    bit = _bit(F.col("word"))
    rows = words.groupBy(F.floor(bit / 64).cast("int").alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits")).collect()
    table = [0] * (_FILTER_BITS // 64)
    for r in rows:
        table[r["at"]] = r["bits"]
    bits = F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>")

    def holds(word: Column) -> Column:
        at = _bit(word)
        return F.call_function("shiftrightunsigned", F.get(bits, F.floor(at / 64).cast("int")),
                               (at % 64).cast("int")).bitwiseAND(F.lit(1)) == 1

    return holds


def item_windows(items: DataFrame, item: str, text: str, size: int) -> DataFrame:
    """Distinct windows (``window``: folded words) of the items; an item of fewer words is one window."""
    words = items.select(F.col(item).alias("item"), F.transform(words_of(F.col(text)), fold).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
    return words.where("size(words) > 0").select("item", F.explode(
        F.transform(starts, lambda i: F.slice("words", i, size))).alias("window")).distinct()


def find_windows(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                 item_text: str = "text", size: int = 13) -> DataFrame:
    """Every occurrence of an item's window: ``key``, ``item``, ``start`` (word place from 0) and ``length``."""
    windows = cut_lineage(item_windows(items, item, item_text, size))
    vocabulary = cut_lineage(windows.select(F.explode("window").alias("word")).distinct())
    documents = docs.select(F.col(key).alias("key"), words_of(F.col(text)).alias("words"))
    listed = word_filter(vocabulary)
    counts = (documents.select(F.explode("words").alias("word")).where(listed(F.col("word"))).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).groupBy(fold(F.col("word")).alias("word")).agg(F.sum("n").alias("n")))
    counts = cut_lineage(vocabulary.join(counts, "word"))
    # the first word of a window's rarity order; a window with a word no document has is nowhere
    ranked = windows.select("item", "window", F.posexplode("window").alias("at", "word")).join(counts, "word", "left")
    rarest = ranked.groupBy("item", "window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "at")).alias("r")).where("r.n > 0").select(
        "item", "window", F.col("r.word").alias("word"), F.col("r.at").alias("at"))
    rarest = cut_lineage(rarest)
    wanted = word_filter(rarest.select("word"))
    reach = size - 1
    # a spot takes along only the words a window around it could reach
    spots = documents.select("key", "words", F.posexplode("words").alias("place", "word")).where(wanted(F.col("word"))).select(
        "key", "place", F.slice("words", F.greatest(F.col("place") - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("around"))
    near = spots.select("key", "place", F.least("place", F.lit(reach)).alias("before"),
                        F.transform("around", fold).alias("around")).withColumn(
        "word", F.element_at("around", F.col("before") + 1))
    length = F.size("window")
    fits = (F.col("at") <= F.col("before")) & (F.col("before") - F.col("at") + length <= F.size("around"))
    return near.join(rarest, "word").where(fits).where(
        F.slice("around", F.greatest(F.col("before") - F.col("at"), F.lit(0)) + 1, length) == F.col("window")
    ).select(F.col("key").alias(key), "item", (F.col("place") - F.col("at")).alias("start"), length.alias("length"))


def judge_contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                        item: str = "item_id", item_text: str = "text", size: int = 13, one_in: int = 20) -> DataFrame:
    """``n_words``, ``n_hit``, ``items`` and ``contaminated`` of each document by ``key`` (unique, not null).

    A word is hit inside any occurrence of a window.  ``items`` lists the ids,
    as ascending strings, of items with a window in the document.  A document
    is contaminated if at least one word in ``one_in`` is hit.  Null and blank
    texts have no words.  Items without an id count for hits but are not listed.
    """
    found = find_windows(docs, items, key, text, item, item_text, size)
    # one row for each place and length, then one for each hit word
    runs = found.groupBy(F.col(key).alias("_key"), "start", "length").agg(F.collect_set(F.col("item").cast("string")).alias("items"))
    hits = cut_lineage(runs).select("_key", "items", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at"))
    by_doc = hits.groupBy("_key", "at").agg(F.flatten(F.collect_set("items")).alias("items")).groupBy("_key").agg(
        F.count(F.lit(1)).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    sizes = docs.select(F.col(key).alias("_key"), F.size(words_of(F.col(text))).cast("long").alias("n_words"))
    return sizes.join(by_doc, "_key", "left").select(
        F.col("_key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        (F.coalesce("n_hit", F.lit(0)) * one_in >= F.greatest("n_words", F.lit(1))).alias("contaminated"))
