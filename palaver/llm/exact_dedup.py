"""Exact deduplication of documents that differ in white space only.

A Bloom filter finds the texts that may occur more than once. Only those rows
are shuffled and compared; every other row passes straight through.

The filter is a table of 64-bit words. Each text sets two bits of one word.
The first pass counts how often each bit is set and keeps the bits set at
least twice. In the second pass a text is possibly repeated when both of its
bits were kept. Equal texts always set the same bits, so no copy is missed; a
chance hit only sends one more row through the exact comparison.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.sources.tables import read_table, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Bits of the filter for each document; 16 let about 2% of unique texts through.
BITS_PER_TEXT = 16

# A filter of up to this many words (about 50 MB in memory) is sent to every
# executor. A larger one is joined like any table.
BROADCAST_WORDS = 1 << 20

EXACT_DEDUP_SQL = r"""
with d as (
  select doc_id, length(coalesce(text, '')) as n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) as text_sha256
  from documents
), g as (
  select text_sha256, count(*) as group_size, first(doc_id order by n desc, doc_id) as keep_id
  from d group by text_sha256
)
select doc_id, keep_id, group_size, doc_id = keep_id as kept, text_sha256
from d join g using (text_sha256)
"""


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text without its ASCII white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def _with_bits(digests: DataFrame, words: int) -> DataFrame:
    place, bits = F.xxhash64("digest"), F.xxhash64("digest", F.lit(1))
    return digests.withColumns(
        {
            "word": F.pmod(place, F.lit(words)),
            "bit_a": F.pmod(bits, F.lit(64)).cast("int"),
            "bit_b": F.pmod(F.shiftright(bits, 8), F.lit(64)).cast("int"),
        }
    )


def repeated_bits(digests: DataFrame, words: int) -> DataFrame:
    """First pass: the filter words with the bits that are set at least twice."""
    hits = _with_bits(digests, words).select("word", F.explode(F.array("bit_a", "bit_b")).alias("bit"))
    twice = hits.groupBy("word", "bit").count().where("count > 1")
    return twice.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask"))


def mark_possible_copies(rows: DataFrame, bits: DataFrame, words: int) -> DataFrame:
    """Second pass: add ``possible_copy`` to rows that have a ``digest``."""
    bits = F.broadcast(bits) if words <= BROADCAST_WORDS else bits
    hit = F.expr("mask is not null and getbit(mask, bit_a) = 1 and getbit(mask, bit_b) = 1")
    return (
        _with_bits(rows, words)
        .join(bits, "word", "left")
        .withColumn("possible_copy", hit)
        .drop("word", "bit_a", "bit_b", "mask")
    )


def _filter_of(digests: DataFrame) -> tuple[DataFrame, int]:
    words = max(1, math.ceil(digests.count() * BITS_PER_TEXT / 64))
    return stored(repeated_bits(digests, words), "repeated-bits"), words


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Columns: doc_id, keep_id (of the group's row with the most code points, the
    smallest doc_id among equals), group_size, kept, text_sha256. Null and empty
    texts, and texts of white space alone, are equal. Rows that repeat a doc_id
    count as members of their own and share its decision. An empty table gives
    no rows.
    """
    digests = stored(
        docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.length(F.coalesce("text", F.lit(""))).alias("length")),
        "digests",
    )
    marked = mark_possible_copies(digests, *_filter_of(digests))
    copies = marked.where("possible_copy")
    groups = copies.groupBy("digest").agg(
        F.min(F.struct((-F.col("length")).alias("shorter"), "doc_id")).getField("doc_id").alias("keep_id"),
        F.count(F.lit(1)).alias("group_size"),
    )
    compared = copies.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )
    alone = marked.where("not possible_copy").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), F.col("digest").alias("text_sha256")
    )
    return alone.unionByName(compared)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row left of each group of equal texts.

    Keeps the columns of ``docs``, whatever their names. The row that stays is
    chosen as in copy_groups; of rows that are equal in doc_id too, one stays.
    Each task first reduces its copies of a text to one row, so a text with very
    many copies is not gathered anywhere.
    """
    digests = stored(docs.select(text_digest(F.col("text")).alias("digest")), "digests")
    rows = docs.select(F.struct("*").alias("row"), text_digest(F.col("text")).alias("digest"))
    marked = mark_possible_copies(rows, *_filter_of(digests))
    longest = F.struct(F.length(F.coalesce("row.text", F.lit(""))), -F.col("row.doc_id"))
    winners = marked.where("possible_copy").groupBy("digest").agg(F.max_by("row", longest).alias("row"))
    return marked.where("not possible_copy").select("row.*").unionByName(winners.select("row.*"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in the folder's documents."""
    return copy_groups(read_table(spark, folder, "documents"))
