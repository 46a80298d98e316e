"""Text augmentation of labelled posts: synonym swaps, keyboard typos, word-vector neighbours.

Each copy is made by native expressions: words are split on single spaces,
per-word seeded draws u(seed, 'id:copy:position') decide what changes, and
candidate replacements come from a lexicon table joined on the word (broadcast
only when its size is checked), then words are re-assembled in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoaffinity.functions.draws import uniform_draw
from geoaffinity.operators.vectors import most_similar

# Letter rows of a QWERTY keyboard; neighbours are the keys left and right in the row
# and the keys diagonally above and below.
KEYBOARD_ROWS = ["qwertyuiop", "asdfghjkl", "zxcvbnm"]


def keyboard_neighbours(rows: list[str] = KEYBOARD_ROWS) -> dict[str, str]:
    """Key -> the string of its neighbouring keys, derived from the row layout."""
    out: dict[str, str] = {}
    for r, row in enumerate(rows):
        for i, ch in enumerate(row):
            near = []
            for rr, offsets in ((r, (-1, 1)), (r - 1, (0, 1)), (r + 1, (-1, 0))):
                if 0 <= rr < len(rows):
                    for o in offsets:
                        j = i + o
                        if 0 <= j < len(rows[rr]):
                            near.append(rows[rr][j])
            out[ch] = "".join(near)
    return out


def _copies(df: DataFrame, n: int) -> DataFrame:
    return df.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("copy"))


def _draw(seed: int, *parts: Column) -> Column:
    return uniform_draw(seed, F.concat_ws(":", *[p.cast("string") for p in parts]))


def lexicon(pairs: DataFrame) -> DataFrame:
    """word -> sorted distinct single-word replacements (no empty or multi-word entries)."""
    ok = pairs.where((F.col("synonym") != "") & ~F.col("synonym").contains(" ") & (F.col("synonym") != F.col("word")))
    return ok.groupBy("word").agg(F.array_sort(F.collect_set("synonym")).alias("choices"))


def substitute_words(posts: DataFrame, lex: DataFrame, n: int = 3, seed: int = 42, rate: float = 0.3,
                     insert: bool = False) -> DataFrame:
    """n copies per post with some words swapped for (or followed by) a lexicon entry."""
    copies = _copies(posts, n)
    words = copies.select("id", "copy", F.posexplode(F.split(F.col("tweet"), " ")).alias("pos", "w"))
    joined = words.join(lex, words["w"] == lex["word"], "left")
    u = _draw(seed, F.col("id"), F.col("copy"), F.col("pos"))
    pick = _draw(seed + 1, F.col("id"), F.col("copy"), F.col("pos"))
    choice = F.element_at("choices", (F.floor(pick * F.size("choices")) + 1).cast("int"))
    swap = F.col("choices").isNotNull() & (u < rate)
    new = (F.when(swap, F.concat(F.col("w"), F.lit(" "), choice)) if insert
           else F.when(swap, choice)).otherwise(F.col("w"))
    rebuilt = joined.select("id", "copy", "pos", new.alias("nw")).groupBy("id", "copy").agg(
        F.array_sort(F.collect_list(F.struct("pos", "nw"))).alias("ws"))
    text = F.array_join(F.transform("ws", lambda s: s["nw"]), " ")
    return copies.drop("tweet").join(rebuilt.select("id", "copy", text.alias("tweet")), ["id", "copy"], "left") \
        .select("id", F.col("copy").cast("int").alias("copy"), "tweet", "category", "other")


def augment_typos(posts: DataFrame, n: int = 3, seed: int = 42, rate: float = 0.2) -> DataFrame:
    """n copies per post where some words get one letter replaced by a neighbouring key."""
    near = keyboard_neighbours()
    keymap = F.create_map(*[x for k in sorted(near) for x in (F.lit(k), F.lit(near[k]))])
    copies = _copies(posts, n)
    words = F.split(F.col("tweet"), " ")

    def typo(w: Column, i: Column) -> Column:
        u = _draw(seed, F.col("id"), F.col("copy"), i)
        at = (F.floor(_draw(seed + 1, F.col("id"), F.col("copy"), i) * F.length(w)) + 1).cast("int")
        ch = F.substring(w, at, 1)
        nb = F.try_element_at(keymap, F.lower(ch))
        sub = F.substring(nb, (F.floor(_draw(seed + 2, F.col("id"), F.col("copy"), i) * F.length(nb)) + 1).cast("int"), 1)
        return F.when((u < rate) & (F.length(w) > 0) & nb.isNotNull(), F.overlay(w, sub, at, 1)).otherwise(w)

    return copies.select("id", F.col("copy").cast("int").alias("copy"),
                         F.array_join(F.transform(words, typo), " ").alias("tweet"), "category", "other")


def vector_neighbours(posts: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """word -> its ``k`` nearest other words by cosine, for each word of the ``tweet`` texts that has a vector."""
    used = posts.select(F.explode(F.split(F.col("tweet"), " ")).alias("word")).distinct()
    # entries that could not stand for one word are no neighbours
    single = vectors.where((F.col("word") != "") & ~F.col("word").contains(" "))
    near = most_similar(vectors.join(used, "word", "left_semi").withColumnRenamed("word", "asked"),
                        single, k, "asked", but_itself=True)
    return near.select(F.col("asked").alias("word"), F.col("word").alias("synonym"))


def with_label(df: DataFrame, wanted: str, column: str = "category", sep: str = ",") -> DataFrame:
    """Rows whose delimited label list, each part trimmed, holds ``wanted`` exactly."""
    import re

    parts = F.transform(F.split(F.col(column), re.escape(sep)), lambda p: F.trim(p))
    return df.where(F.coalesce(F.array_contains(parts, wanted), F.lit(False)))
