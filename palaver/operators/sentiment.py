"""Mood scores from caller-supplied positive and negative word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.config import NOTIFICATION_LABEL, STOP_TOKENS


def _scores(messages: DataFrame, lexicon: DataFrame, keys: list[str]) -> DataFrame:
    """Listed positive and negative tokens of each key, and their balance.

    Tokens are counted per key before the word list is joined. Every text has at
    least one piece, if only an empty one, so every key keeps its row.
    """
    counts = (
        messages.select(*keys, F.explode(F.split(F.col("text"), " ", -1)).alias("token"))
        .groupBy(*keys, "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    listed = (
        lexicon.where(~F.col("word").isin(*STOP_TOKENS))
        .groupBy("word")
        .agg(F.bool_or(F.col("list_name") == "positive").alias("positive"), F.bool_or(F.col("list_name") == "negative").alias("negative"))
    )
    total = lambda kind: F.sum(F.when(F.col(kind), F.col("n")).otherwise(0)).cast("long")
    scored = counts.join(listed, counts["token"] == listed["word"], "left").groupBy(*keys)
    pos, neg = F.col("pos"), F.col("neg")
    return scored.agg(total("positive").alias("pos"), total("negative").alias("neg")).withColumn(
        "score", F.when(pos + neg > 0, (pos - neg) / (pos + neg))
    )


def lexicon_sentiment_daily(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per chat and day: listed positive and negative tokens and their balance.

    Every day with a dated message has a row. Columns: chat_id, msg_date,
    pos, neg, score.
    """
    return _scores(messages.where(F.col("msg_date").isNotNull()), lexicon, ["chat_id", "msg_date"])


def sender_sentiment(messages: DataFrame, lexicon: DataFrame, label: str = NOTIFICATION_LABEL) -> DataFrame:
    """Per chat and sender (notifications left out): listed tokens and balance.

    Columns: chat_id, sender, pos, neg, score.
    """
    return _scores(messages.where(F.col("sender") != F.lit(label)), lexicon, ["chat_id", "sender"])


# DuckDB reference SQL, appended to a messages CTE ``m`` and tokens CTE ``tk``.


def _sentiment_sql(lexicon_sql: str, daily: bool, label: str = NOTIFICATION_LABEL) -> str:
    keys = "chat_id, msg_date" if daily else "chat_id, sender"
    scope_filter = "msg_date IS NOT NULL" if daily else f"sender <> '{label}'"
    return f""",
lex AS (SELECT DISTINCT list_name, word FROM ({lexicon_sql}) WHERE list_name IN ('positive', 'negative')),
hits AS (SELECT m.chat_id, m.msg_date, m.sender, lex.list_name
         FROM tk JOIN m ON tk.chat_id = m.chat_id AND tk.msg_no = m.msg_no JOIN lex ON tk.token = lex.word)
SELECT d.*, CAST(coalesce(h.pos, 0) AS BIGINT) AS pos, CAST(coalesce(h.neg, 0) AS BIGINT) AS neg,
       CASE WHEN coalesce(h.pos, 0) + coalesce(h.neg, 0) > 0
            THEN CAST(h.pos - h.neg AS DOUBLE) / (h.pos + h.neg) END AS score
FROM (SELECT DISTINCT {keys} FROM m WHERE {scope_filter}) d
LEFT JOIN (SELECT {keys}, count(*) FILTER (WHERE list_name = 'positive') AS pos,
                  count(*) FILTER (WHERE list_name = 'negative') AS neg
           FROM hits WHERE {scope_filter} GROUP BY {keys}) h
ON d.chat_id = h.chat_id AND d.{keys.split(", ")[1]} = h.{keys.split(", ")[1]}"""


def lexicon_sentiment_daily_sql(lexicon_sql: str) -> str:
    return _sentiment_sql(lexicon_sql, True)


def sender_sentiment_sql(lexicon_sql: str) -> str:
    return _sentiment_sql(lexicon_sql, False)
