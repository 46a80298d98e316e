"""Token ids in Parquet files that can be read in part.

Documents are written in key order with their ids as a list column.  Ids are
dictionary encoded, row groups and pages are kept small, and the writer adds
page indexes, so a reader fetches only the pages of the keys and the columns
it asks for: lengths and keys without any ids, or the ids of a few documents.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from .frames import with_columns_by_batch
from .words import gather_spans

_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


class ChunkEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer, each distinct word once.

    The tokenizer's split pattern never joins a character to the white space
    after it, so a text may be cut before any space that follows a visible
    character without changing its ids.  Ids of such chunks are remembered, up
    to ``remember`` of them.  New chunks are encoded many at a time as one text;
    tokens cover its bytes in order, so their lengths tell where a chunk's ids end.
    """

    def __init__(self, path: str, remember: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        # a byte-level token is written with one character for each byte
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._remember = remember
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._values, self._offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encode_joined(self, chunks: list[str], together: int = 200) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks and how many each has; every chunk begins with a space and ends visibly."""
        texts = ["".join(chunks[i: i + together]) for i in range(0, len(chunks), together)]
        ids = array("i")
        for i in range(0, len(texts), 50):
            for e in self._tokenizer.encode_batch_fast(texts[i: i + 50], add_special_tokens=False):
                ids.extend(e.ids)
        values = np.frombuffer(ids, np.int32) if ids else np.zeros(0, np.int32)
        ends = np.cumsum(pc.binary_length(pa.array(chunks, pa.large_string())).to_numpy())
        return values, np.diff(np.searchsorted(np.cumsum(self._bytes[values]), ends) + 1, prepend=0)

    def _learn(self, chunks: list[str]) -> np.ndarray:
        """Number of each chunk among the remembered ones, after encoding the new ones."""
        if len(self._known) > self._remember:
            self._forget()
        known = self._known
        new = [c for c in dict.fromkeys(chunks) if c not in known]
        inner = [c for c in new if c[:1] == " " and not c[-1].isspace()]
        edge = [c for c in new if c[:1] != " " or c[-1].isspace()]
        values, counts = self._encode_joined(inner)
        alone = [e.ids for e in self._tokenizer.encode_batch_fast(edge, add_special_tokens=False)]
        known.update(zip(inner + edge, range(len(known), len(known) + len(new))))
        self._values = np.concatenate([self._values, values, *[np.array(i, np.int32) for i in alone]])
        counts = np.concatenate([counts, np.array([len(i) for i in alone], np.int64)])
        self._offsets = np.concatenate([self._offsets, self._offsets[-1] + np.cumsum(counts)])
        return np.fromiter(map(known.__getitem__, chunks), np.int64, len(chunks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the offset of each text's ids (one more than texts)."""
        fields = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), " ")
        first = fields.offsets.to_numpy().astype(np.int64)
        first -= first[0]
        coded = fields.flatten().dictionary_encode()
        code, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
        leads = np.zeros(len(code), bool)
        leads[first[:-1]] = True
        ends = np.zeros(len(code), bool)
        ends[first[1:] - 1] = True
        open_ended = np.array([not w or w[-1].isspace() for w in words], bool)
        # a field without a visible last character must stay with the next one
        joined = open_ended[code] & ~ends
        whole = np.unique(np.searchsorted(first, np.flatnonzero(joined), side="right") - 1)
        lead_codes, lead_at = np.unique(code[leads], return_inverse=True)
        chunks = [" " + w for w in words] + [words[c] for c in lead_codes]
        code[leads] = len(words) + lead_at
        row_chunks = np.diff(first)
        if len(whole):
            drop = np.zeros(len(first) - 1, bool)
            drop[whole] = True
            parts, extra = [], []
            for r in whole:
                pieces = _BEFORE_SPACE.split(texts[int(r)].as_py())
                parts.append(np.arange(len(chunks) + len(extra), len(chunks) + len(extra) + len(pieces)))
                extra += pieces
            chunks += extra
            rows = np.split(code, first[1:-1])
            for r, p in zip(whole, parts):
                rows[r] = p
            code, row_chunks = np.concatenate(rows), np.array([len(r) for r in rows])
        code = self._learn(chunks)[code]
        start = self._offsets[code]
        values, offsets = gather_spans(self._values, start, self._offsets[code + 1] - start)
        rows = np.zeros(len(row_chunks) + 1, np.int64)
        np.cumsum(row_chunks, out=rows[1:])
        return values, offsets[rows]


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> ChunkEncoder:
    """One encoder for all tasks of a Python worker, so that later tasks find the words of earlier ones."""
    return ChunkEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", end_id: int | None = 0) -> DataFrame:
    """Append ``ids`` (the whole text's token ids, then ``end_id``) and ``n_tokens``; null text has only the end id."""
    added = StructType([StructField("ids", ArrayType(IntegerType(), False)), StructField("n_tokens", LongType())])

    def start():
        encoder = worker_encoder(tokenizer)

        def columns(texts: pa.Array) -> list[pa.Array]:
            values, offsets = encoder.encode(texts)
            if end_id is not None:
                values = np.insert(values, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            ids = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, pa.int32()))
            return [ids, pa.array(np.diff(offsets))]

        return columns

    return with_columns_by_batch(docs, text, added, start)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                      end_id: int | None = 0, row_group_bytes: int = 16 << 20, page_rows: int = 1000) -> None:
    """Encode ``docs`` and write ``key``, ``n_tokens`` and ``ids`` in ascending key order (null keys first).

    File names sort as the keys do.  Rows with equal keys stay together in no
    fixed order.
    """
    ordered = docs.select(key, text).orderBy(key)
    (encode_documents(ordered, tokenizer, text, end_id).select(key, "n_tokens", "ids")
     .write.option("compression", "zstd")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.row.count.limit", page_rows)
     .option("parquet.enable.dictionary", "true")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Rows of the token files; only the pages of the given ``columns`` and filtered keys are read."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def token_positions(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``start`` of each document in the stream of all ids, from keys and lengths alone.

    Lengths add up inside each file; the few file totals give where a file begins.
    """
    lengths = read_token_files(spark, path).select(key, "n_tokens", F.col("_metadata.file_name").alias("file"))
    in_file = Window.partitionBy("file").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = lengths.groupBy("file").agg(F.sum("n_tokens").alias("total")).select(
        "file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
    return (lengths.withColumn("inside", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
            .join(files, "file").select(key, (F.col("file_start") + F.col("inside")).alias("start")))


def token_checksums(tokens: DataFrame, key: str = "doc_id") -> DataFrame:
    """``ids_crc32``: CRC-32 of each document's ids as little-endian unsigned 32-bit integers."""
    schema = StructType([tokens.schema[key], StructField("n_tokens", LongType()), StructField("ids_crc32", LongType())])

    def run(batches):
        for batch in batches:
            lists = batch.column("ids")
            offsets = lists.offsets.to_numpy()
            data = memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * a: 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(np.diff(offsets).astype(np.int64)),
                                              pa.array(sums, pa.int64())], names=schema.names)

    return tokens.select(key, "ids").mapInArrow(run, schema)
