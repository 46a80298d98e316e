"""Conversations rebuilt from quoted replies.

Replies repeat what they answer, or parts of it, in lines that start with
``>``, one mark for each level.  Every quoted line and paragraph is looked up
among the messages' own ones by the hash of its normalised text; the message
that holds most of the quote is what the reply answers.  Quotes then leave the
text, and answers are ordered under what they answer.
"""

from __future__ import annotations

import hashlib
import itertools
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType

from ..session import cut_lineage
from .frames import with_columns_by_batch

_MARKS = re.compile(r"(?:[ \t]*>)+[ \t]?")
_PIECE = StructType([StructField("level", IntegerType()), StructField("start", IntegerType()),
                     StructField("end", IntegerType()), StructField("digest", BinaryType())])


def split_quotes(text: str) -> list[tuple[int, str]]:
    """Runs of lines with the same number of quote marks, as (level, text without marks)."""
    lines = []
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        lines.append((marks.group().count(">"), line[marks.end():]) if marks else (0, line))
    return [(level, "\n".join(t for _, t in run)) for level, run in itertools.groupby(lines, lambda x: x[0])]


def split_pieces(run: str) -> list[tuple[int, int, bytes]]:
    """Lines, paragraphs and the whole of a run that has words, as (first word, end, hash).

    Hashes disregard case and spacing, those of paragraphs and the whole also
    where lines break.
    """
    words: list[str] = []
    spans = []
    for filled, lines in itertools.groupby((line.split() for line in run.lower().split("\n")), bool):
        if filled:
            first = len(words)
            for line in lines:
                spans.append((len(words), len(words) + len(line)))
                words += line
            spans.append((first, len(words)))
    spans.append((0, len(words)))
    return [(a, b, hashlib.sha256(" ".join(words[a:b]).encode("utf-8", "replace")).digest()[:16])
            for a, b in dict.fromkeys(spans) if b]


def parse_quotes(messages: DataFrame, text: str = "text") -> DataFrame:
    """Append ``body`` (the text without quotes) and ``pieces`` (level, place among the message's words, and hash)."""
    def start():
        def columns(texts: pa.Array) -> list[pa.Array]:
            bodies, pieces, offsets = [], [], [0]
            for value in texts.to_pylist():
                runs = split_quotes(value or "")
                bodies.append("\n".join(t.strip("\n") for level, t in runs if not level).strip("\n"))
                before = 0
                for level, run in runs:
                    found = split_pieces(run)
                    pieces += [(level, before + a, before + b, digest) for a, b, digest in found]
                    before += max((b for _, b, _ in found), default=0)
                offsets.append(len(pieces))
            kinds = {"level": pa.int32(), "start": pa.int32(), "end": pa.int32(), "digest": pa.binary()}
            fields = [pa.array([p[i] for p in pieces], kind) for i, kind in enumerate(kinds.values())]
            return [pa.array(bodies, pa.string()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, list(kinds)))]

        return columns

    return with_columns_by_batch(messages, text, StructType([
        StructField("body", StringType()), StructField("pieces", ArrayType(_PIECE))]), start)


def find_sources(pieces: DataFrame) -> DataFrame:
    """``parent`` of each (conversation, turn) whose quotes have a source, from one row per piece.

    The first turn that wrote a piece may be the source.  Where the shallowest
    quotes with a source leave several, the one that holds most of their words
    is taken, the latest of equals.
    """
    quoted = pieces.where("level > 0")
    written = pieces.where("level = 0").select("conversation", "digest", F.col("turn").alias("source"))
    first = written.groupBy("conversation", "digest").agg(F.min("source").alias("source"))
    found = quoted.join(first, ["conversation", "digest"]).where("source < turn").groupBy("conversation", "turn").agg(
        F.collect_set(F.struct("level", "source")).alias("found"))
    level = F.array_min("found")["level"]
    found = cut_lineage(found.select("conversation", "turn", level.alias("level"), F.transform(
        F.filter("found", lambda x: x["level"] == level), lambda x: x["source"]).alias("sources")))
    several = found.where(F.size("sources") > 1).select("conversation", "turn", "level", F.explode("sources").alias("source"))
    held = several.join(quoted, ["conversation", "turn", "level"]).join(
        written, ["conversation", "digest", "source"], "left_semi").groupBy("conversation", "turn", "source").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    # a line inside a paragraph that is held too counts once
    words = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda done, span: F.struct(
        F.greatest(done["end"], span["end"]).alias("end"),
        (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["start"]))).alias("n")))["n"]
    best = held.groupBy("conversation", "turn").agg(F.max(F.struct(words.alias("n"), "source"))["source"].alias("parent"))
    return found.where(F.size("sources") == 1).select("conversation", "turn", F.col("sources")[0].alias("parent")).union(best)


def link_replies(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row per message: ``body`` without quotes, ``parent`` turn, ``root`` turn, ``depth`` in its thread and ``path``.

    ``path`` lists the turns from the root to the message; sorting by
    (conversation, path) puts every answer under what it answers.  Quotes, whole or in part, are searched among earlier turns of their
    conversation.  The parent is the source of the shallowest quotes that have
    one; without any, the message starts a thread.
    Null text is a message without words.  Rows with the same conversation and
    turn are one message: the first text by order stands.  Rows without
    conversation or turn are left out.
    """
    rows = messages.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                           F.col(role).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.dropna(subset=["conversation", "turn"]).groupBy("conversation", "turn").agg(
        F.min(F.struct("text", "role")).alias("m")).select("conversation", "turn", "m.role", "m.text")
    parsed = cut_lineage(parse_quotes(rows).drop("text"))
    links = find_sources(parsed.select("conversation", "turn", F.explode("pieces").alias("p")).select(
        "conversation", "turn", "p.*"))
    # each step doubles how far every message looks up its thread
    turns = ArrayType(parsed.schema["turn"].dataType)
    paths = cut_lineage(parsed.select("conversation", "turn").join(links, ["conversation", "turn"], "left").select(
        "conversation", "turn", "parent", F.coalesce("parent", "turn").alias("root"),
        F.when(F.col("parent").isNull(), F.array().cast(turns)).otherwise(F.array("turn")).alias("below")))
    while True:
        up = paths.select("conversation", F.col("turn").alias("root"), F.col("root").alias("next"), F.col("below").alias("above"))
        longer = cut_lineage(paths.join(up, ["conversation", "root"]).select(
            "conversation", "turn", "parent", F.col("next").alias("root"), F.concat("above", "below").alias("below"),
            (F.col("next") != F.col("root")).alias("moved")))
        paths = longer.drop("moved")
        if longer.where("moved").isEmpty():
            break
    return parsed.select("conversation", "turn", "role", "body").join(paths, ["conversation", "turn"]).select(
        F.col("conversation").alias(conversation), F.col("turn").alias(turn), F.col("role").alias(role),
        "body", "parent", "root", F.size("below").cast("long").alias("depth"), F.concat(F.array("root"), "below").alias("path"))
