"""Language identification by compression.

Each language is described by a raw-content zstandard dictionary of sample
text.  A text belongs to the language whose dictionary compresses it to the
fewest bytes: words and letter sequences the dictionary holds cost a short
reference, others cost literals.
"""

from __future__ import annotations

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from .frames import with_columns_by_batch

UNDETERMINED = "und"
_NOT_LETTERS = regex.compile(r"\P{L}+")


def letters_only(text: str) -> str:
    """Lower-case words with everything that is not a letter turned into single spaces."""
    return _NOT_LETTERS.sub(" ", text.lower()).strip()


def sample_dictionaries(labelled: DataFrame, text: str = "text", language: str = "lang",
                        documents: int = 30, excerpt: int = 600) -> dict[str, bytes]:
    """One dictionary per language from a bounded sample of labelled rows.

    Of each language's different texts, the ``documents`` with the smallest
    hashes are chosen, or all if it has fewer, so the sample depends neither on
    partitioning nor on copies; each gives ``excerpt`` characters from a place
    that its hash chooses.
    Rows without text or language are left out.  The driver holds about four
    times the sample.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    # an estimate is enough: it only sets how many more texts than needed are looked at
    counts = {r["language"]: r["n"] for r in
              rows.groupBy("language").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not counts:
        return {}
    scale = 1 << 40
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(scale, 4 * documents * scale // max(n, 1) + 1))])
    order = F.xxhash64("text")
    picked = rows.where(F.pmod(order, F.lit(scale)) < shares[F.col("language")]).select(
        "language", F.pmod(order, F.lit(scale)).alias("order"), 
        F.substring("text", F.lit(1) + F.pmod(order, F.greatest(F.length("text") - excerpt + 1, F.lit(1))).cast("int"),
                    F.lit(excerpt)).alias("text")).distinct()
    found: dict[str, dict[int, str]] = {k: {} for k in counts}
    for r in picked.toLocalIterator():
        found[r["language"]][r["order"]] = r["text"]
    return {k: " ".join(letters_only(v[o]) for o in sorted(v)[:documents]).encode() for k, v in sorted(found.items())}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", level: int = 5,
                      block: int = 2000, min_margin: int = 2) -> DataFrame:
    """Append ``lang_pred``, ``score``, ``margin`` and ``rejected`` to each row.

    The whole text is compressed in blocks of ``block`` letters, so a long text
    keeps leaning on the dictionary instead of on itself.  ``margin`` is how
    many bytes the runner-up needs more, ``score`` the winner's share when each
    byte halves a language's odds.  ``rejected`` marks margins below
    ``min_margin``.  A text that is null or has no letter is ``und`` with score
    0, no margin, and rejected.  Equal sizes go to the first language by name.
    """
    languages = sorted(dictionaries)
    added = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                        StructField("margin", LongType()), StructField("rejected", BooleanType())])

    def start():
        compressors = []
        for name in languages:
            content = zstandard.ZstdCompressionDict(dictionaries[name] or b"        ",
                                                    dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            compressors.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False,
                                                        write_dict_id=False, level=level))

        def judge(value: str | None) -> tuple[str, float, int | None, bool]:
            letters = letters_only(value or "")
            if not letters or not compressors:
                return UNDETERMINED, 0.0, None, True
            blocks = [letters[i: i + block].encode("utf-8", "replace") for i in range(0, len(letters), block)]
            sizes = [sum(len(c.compress(b)) for b in blocks) for c in compressors]
            best = min(sizes)
            odds = sum(0.5 ** min(s - best, 1000) for s in sizes)
            margin = sorted(sizes)[1] - best if len(sizes) > 1 else None
            return languages[sizes.index(best)], 1.0 / odds, margin, margin is not None and margin < min_margin

        def columns(texts: pa.Array) -> list[pa.Array]:
            rows = [judge(t) for t in texts.to_pylist()]
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.bool_())
            return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]

        return columns

    return with_columns_by_batch(docs, text, added, start)


def in_training_part(key: Column) -> Column:
    """True for the three quarters of rows whose language labels may be learned from."""
    return F.crc32(key.cast("string").cast("binary")) % 4 != 2
