"""Document fingerprints by winnowing.

Every run of ``gram`` words is hashed, and of each ``window`` neighbouring
hashes the smallest is kept, the rightmost one of equals.  Two texts that share
a run of at least ``gram + window - 1`` words therefore share a kept hash,
wherever the run stands, and its position in each text says where to look.
Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import free_name

_PLACES = (1 << 31) - 1


def with_fingerprint(df: DataFrame, text: str, name: str = "fingerprint", gram: int = 5, window: int = 8) -> DataFrame:
    """Append the kept hashes of ``text`` as an ascending array of bigint.

    Each value packs 32 bits of hash above the word's position counted from the
    end of the range, so comparing values compares hashes and prefers the
    rightmost position; ``kept_hash`` and ``kept_position`` unpack it.
    ``window`` is a power of two.  Runs of visible characters are words, those
    over 24 characters several.  A text of fewer than ``gram`` words is one
    gram; one without words, also null, has an empty fingerprint.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    rest = [f"`{c}`" for c in df.columns if c != name]
    whole = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"(\S{24})", "$1 "))
    words, least = free_name(df, "words"), free_name(df, "least")
    df = df.select(*rest, F.array_remove(F.split(whole, r"\s+"), "").alias(words))
    last = F.greatest(F.size(words) - (gram - 1), F.lit(1))
    grams = F.transform(F.slice(words, F.lit(1), last), lambda w, i: F.shiftleft(
        F.xxhash64(F.slice(words, i + 1, F.lit(gram))).bitwiseAND(F.lit(0xFFFFFFFF)), 31
    ).bitwiseOR(F.lit(_PLACES) - i))
    df = df.select(*rest, grams.alias(least))
    # minima of one hash, then of two neighbours, of four, up to the window
    step = 1
    while step < window:
        left = F.size(least) - step
        halves = F.zip_with(F.slice(least, F.lit(1), left), F.slice(least, F.lit(step + 1), left),
                            lambda a, b: F.least(a, b))
        df = df.select(*rest, F.when(left > 0, halves).when(left > -step, F.array(F.array_min(least)))
                       .otherwise(F.col(least)).alias(least))
        step *= 2
    return df.select(*rest, F.array_sort(F.array_distinct(least)).alias(name))


def kept_hash(value: Column) -> Column:
    """Hash of one fingerprint value."""
    return F.shiftright(value, 31)


def kept_position(value: Column) -> Column:
    """Position in the text, from 0, of one fingerprint value."""
    return F.lit(_PLACES) - value.bitwiseAND(F.lit(_PLACES))


def hash_set(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint, ascending."""
    return F.array_distinct(F.transform(fingerprint, kept_hash))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two hash sets' union, 0 to 1; two empty sets are alike."""
    shared = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - shared
    return F.when(union == 0, 1.0).otherwise(shared / union)
