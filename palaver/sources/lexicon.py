"""Caller word lists: flagged words and sentiment words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.functions.text import strip_controls


def load_lexicon(word_lists: DataFrame) -> DataFrame:
    """Clean raw one-word-per-line rows into distinct words per list.

    Characters U+0000-U+0020 are stripped at both ends, blank rows dropped and
    repeats merged; case and inner characters are kept.
    Columns: list_name, word.
    """
    word = strip_controls(F.col("word"))
    return (
        word_lists.select("list_name", word.alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )


def read_lexicon_file(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Load a plain text word list, one word per line, as list ``list_name``."""
    raw = spark.read.text(path).select(F.lit(list_name).alias("list_name"), F.col("value").alias("word"))
    return load_lexicon(raw)


def words_of(lexicon: DataFrame, list_name: str) -> DataFrame:
    """The distinct words of one list. Column: word."""
    return lexicon.where(F.col("list_name") == F.lit(list_name)).select("word").distinct()


LOAD_LEXICON_SQL = """
SELECT DISTINCT list_name, w AS word FROM (
  SELECT list_name,
         regexp_replace(word, '^[\\x{0}-\\x{20}]+|[\\x{0}-\\x{20}]+$', '', 'g') AS w
  FROM word_lists) WHERE w <> ''
"""
