"""Tokenizers and text cleaners as native Spark column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode letters, Unicode digits and underscore: the word tokenizer used for
# embeddings and classification.  Java's \w is ASCII-only, so the classes are explicit.
WORD_PATTERN = r"[\p{L}\p{Nd}_]+"

# Words, or runs of other non-white-space characters (punctuation runs).
WORD_OR_PUNCT_PATTERN = r"(?U)[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_\s]+"

# Characters deleted inside white-space tokens by the sequence tokenizer (colon and semicolon stay).
SPLIT_STRIP_CHARS = "?!()\"'#@$%^&*-_|+=[]{},./<>~¿"

# Default English stop words removed from content tokens.
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the "
    "their then there these they this to was will with"
).split()

# Entities decoded by the markup cleaner, in the order they are replaced.
MARKUP_ENTITIES = [("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " ")]

_URL_RUN = r"(?<!\S)(?:https?://|www\.)\S*"


def _char_class(chars: str) -> str:
    escaped = "".join("\\" + ch if ch in r"\[]^-" else ch for ch in chars)
    return "[" + escaped + "]"


def simple_lower(c: Column) -> Column:
    """Lower case that maps each character by itself: no added dot for a dotted capital I, no final sigma."""
    return F.lower(F.translate(c, "İΣ", "iσ"))


def word_tokens(c: Column) -> Column:
    """Lower-case Unicode word tokens in order, repeats kept; null text -> empty list."""
    found = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(WORD_PATTERN), 0)
    return F.transform(found, simple_lower)


def split_tokens(c: Column, strip_chars: str = SPLIT_STRIP_CHARS) -> Column:
    """Lower-case, split on white space, delete listed punctuation inside pieces, drop empty pieces."""
    pieces = F.split(F.lower(F.coalesce(c, F.lit(""))), r"(?U)\s+")
    cleaned = F.transform(pieces, lambda p: F.regexp_replace(p, _char_class(strip_chars), ""))
    return F.filter(cleaned, lambda p: p != "")


def punct_tokens(c: Column, min_length: int = 2) -> Column:
    """Words and punctuation runs as separate lower-case tokens, keeping those of at least ``min_length``."""
    found = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(WORD_OR_PUNCT_PATTERN), 0)
    return F.filter(F.transform(found, simple_lower), lambda t: F.length(t) >= min_length)


def remove_stop_words(tokens: Column, words: list[str] | None = None) -> Column:
    """Drop stop words, keeping the order and repeats of the remaining tokens."""
    stop = F.array(*[F.lit(w) for w in (ENGLISH_STOP_WORDS if words is None else words)])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def mask_mentions(c: Column) -> Column:
    """``@name`` (ASCII letters, digits, underscore) -> ``@usermention``."""
    return F.regexp_replace(c, r"@[A-Za-z0-9_]+", "@usermention")


def mask_urls(c: Column, token: str = "sharedurl", ignore_case: bool = True) -> Column:
    """White-space runs that start with ``http://``, ``https://`` or ``www.`` -> ``token``."""
    return F.regexp_replace(c, ("(?i)" if ignore_case else "") + _URL_RUN, token)


def clean_markup(c: Column) -> Column:
    """Decode common entities, strip tags, turn ``|||`` into a space, mask links, lower-case."""
    out = c
    for entity, plain in MARKUP_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(plain))
    out = F.regexp_replace(out, r"<[^<>]*>", "")
    out = F.replace(out, F.lit("|||"), F.lit(" "))
    out = mask_urls(out, ignore_case=False)
    return F.lower(out)


# Characters deleted from review text after entity spans: both quote marks and @#$%^&*<>_-
REVIEW_SYMBOLS = "'\"@#$%^&*<>_-"


def clean_review(c: Column, entity_pattern: str = r"&.+;") -> Column:
    """Delete ``&...;`` spans (greedy within a line), quotes and symbols, then trim spaces.

    The default entity pattern is greedy, deleting from the first ``&`` to the last
    ``;`` of a line; pass ``r"&[#A-Za-z0-9]+;"`` for strict entities.
    """
    no_entities = F.regexp_replace(c, entity_pattern, "")
    return F.trim(F.regexp_replace(no_entities, _char_class(REVIEW_SYMBOLS), ""))


def normalize_answer(c: Column) -> Column:
    """Lower-case; delete ASCII punctuation, then the words a/an/the; squeeze white space."""
    s = F.lower(c)
    s = F.regexp_replace(s, r"[!-/:-@\[-`{-~]", "")
    s = F.regexp_replace(s, r"(?U)\b(a|an|the)\b", " ")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return F.trim(s)


def split_labels(c: Column, sep: str = ";") -> Column:
    """Split a delimited label string exactly (no trimming, no de-duplication)."""
    import re

    return F.split(c, re.escape(sep))
