"""Small inputs built inside the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "chat_id string, line_no long, line string"
FILE_SCHEMA = "chat_id string, account_id long, title string, is_group boolean, date_format string, exported_at timestamp, device string"
WORDS_SCHEMA = "list_name string, word string"


def lines_df(spark: SparkSession, chats: dict[str, list[str]]) -> DataFrame:
    rows = [(chat, i + 1, line) for chat, lines in chats.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def files_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, FILE_SCHEMA)


def words_df(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(rows, WORDS_SCHEMA)


# A made-up two-person group chat; its expected statistics are worked out
# by hand in test_golden.py.
GOLDEN = [
    "exported by phone",
    '1/1/16, 9:00 AM - Ann created group "Trip"',
    "1/1/16, 9:05 AM - Ann: hello world",
    "1/1/16, 9:05 AM - Bo-Lin: hello Ann 😂",
    "1/2/16, 9:05 AM - Ann: <Media omitted>",
    "1/3/16, 8:30 PM - Bo-Lin: plan: meet at 10:30",
    "bring snacks",
    "1/3/16, 8:31 PM - Ann: ok",
    "1/10/16, 7:00 AM - Ann: ok",
    "1/11/16, 7:00 AM - Bo-Lin: 😂😂😊 darn fun😂",
    "1/11/16, 9:05 AM - Ann: hello world",
    "1/18/16, 6:15 PM - Bo-Lin: Hello  world 😂",
]

# The test word list: padded, repeated and blank lines.
GOLDEN_LEXICON = [("flagged", "    darn "), ("flagged", "heck"), ("flagged", "heck"), ("flagged", "")]
