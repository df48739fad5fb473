"""Activity spans: gaps between active days, longest streak, longest silence.

Only the distinct calendar dates of a scope matter, so every window here runs
over at most one row per (scope, day) and stays small however large a chat is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palaver.config import NOTIFICATION_LABEL
from palaver.functions.ranking import scope_keys
from palaver.operators.ingest import on_messages


def active_dates(messages: DataFrame, by_sender: bool = False, label: str = NOTIFICATION_LABEL) -> DataFrame:
    """Distinct non-null message dates per scope.

    At chat scope every message counts, notifications too; at sender scope the
    notification pseudo-sender has no span.
    """
    keys = scope_keys(by_sender)
    m = messages.where(F.col("msg_date").isNotNull())
    if by_sender:
        m = m.where(F.col("sender") != F.lit(label))
    return m.select(*keys, "msg_date").distinct()


def gaps_of(dates: DataFrame, keys: list[str]) -> DataFrame:
    """Day gaps over distinct (keys, msg_date) rows."""
    w = Window.partitionBy(*keys).orderBy("msg_date")
    d = dates.withColumn("prev_date", F.lag("msg_date").over(w))
    return d.where(F.col("prev_date").isNotNull()).withColumn(
        "gap_days", F.datediff("msg_date", "prev_date").cast("long")
    )


def streak_of(dates: DataFrame, keys: list[str]) -> DataFrame:
    """Longest run of consecutive days over distinct (keys, msg_date) rows.

    Gaps and islands: within a run, date minus its position is constant.
    """
    w = Window.partitionBy(*keys).orderBy("msg_date")
    d = dates.withColumn("island", F.date_sub("msg_date", F.row_number().over(w).cast("int")))
    runs = d.groupBy(*keys, "island").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("msg_date").alias("from_date"),
        F.max("msg_date").alias("to_date"),
    )
    best = Window.partitionBy(*keys).orderBy(F.desc("days"), F.asc("from_date"))
    return (
        runs.withColumn("r", F.row_number().over(best))
        .where("r = 1")
        .select(*keys, "days", "from_date", "to_date")
    )


def silence_of(dates: DataFrame, keys: list[str]) -> DataFrame:
    """Largest gap between active days over distinct (keys, msg_date) rows;
    (1, null, null) when no gap exceeds one day."""
    w = Window.partitionBy(*keys).orderBy("msg_date")
    d = dates.withColumn("prev_date", F.lag("msg_date").over(w))
    d = d.withColumn("days", F.datediff("msg_date", "prev_date").cast("long"))
    # the largest gap, and of equal ones the earliest
    gap = F.struct("days", (-F.unix_date("prev_date")).alias("earlier"), "prev_date", "msg_date")
    best = d.groupBy(*keys).agg(F.max(F.when(F.col("days") > 1, gap)).alias("gap"))
    return best.select(
        *keys,
        F.coalesce(F.col("gap.days"), F.lit(1).cast("long")).alias("days"),
        F.col("gap.prev_date").alias("from_date"),
        F.col("gap.msg_date").alias("to_date"),
    )


def day_gaps(messages: DataFrame, by_sender: bool = False, label: str = NOTIFICATION_LABEL) -> DataFrame:
    """Days between successive active dates. Columns: keys, msg_date, prev_date, gap_days."""
    return gaps_of(active_dates(messages, by_sender, label), scope_keys(by_sender))


def longest_streak(messages: DataFrame, by_sender: bool = False, label: str = NOTIFICATION_LABEL) -> DataFrame:
    """Longest run of consecutive active days, earliest run on ties.

    Columns: keys, days, from_date, to_date.
    """
    return streak_of(active_dates(messages, by_sender, label), scope_keys(by_sender))


def longest_silence(messages: DataFrame, by_sender: bool = False, label: str = NOTIFICATION_LABEL) -> DataFrame:
    """Largest gap between two active days, earliest on ties.

    ``days`` is the date difference; with no gap above one day it is 1 and
    both dates are null. Columns: keys, days, from_date, to_date.
    """
    return silence_of(active_dates(messages, by_sender, label), scope_keys(by_sender))


def scope_dates(messages: DataFrame, label: str = NOTIFICATION_LABEL) -> tuple[DataFrame, DataFrame]:
    """Distinct active dates per chat and per sender from one pass.

    The (chat, sender, date) set is taken once; the chat scope keeps every
    sender's dates, the sender scope leaves out the notification label.
    """
    per_sender = messages.where(F.col("msg_date").isNotNull()).select("chat_id", "sender", "msg_date").distinct()
    chat = per_sender.select("chat_id", "msg_date").distinct()
    sender = per_sender.where(F.col("sender") != F.lit(label))
    return chat, sender


# DuckDB reference SQL over the views export_lines and export_files.


_L = NOTIFICATION_LABEL.replace("'", "''")


def _dates_cte(by_sender: bool) -> str:
    keys = "chat_id, sender" if by_sender else "chat_id"
    cond = f" AND sender <> '{_L}'" if by_sender else ""
    return f""",
ad AS (SELECT DISTINCT {keys}, msg_date FROM m WHERE msg_date IS NOT NULL{cond}),
dg AS (SELECT {keys}, msg_date, prev_date, date_diff('day', prev_date, msg_date) AS gap_days FROM (
  SELECT *, lag(msg_date) OVER (PARTITION BY {keys} ORDER BY msg_date) AS prev_date FROM ad)
  WHERE prev_date IS NOT NULL)"""


def _gaps_sql(by_sender: bool) -> str:
    keys = "chat_id, sender" if by_sender else "chat_id"
    return on_messages(f"SELECT {keys}, msg_date, prev_date, gap_days FROM dg", _dates_cte(by_sender))


def _streak_sql(by_sender: bool) -> str:
    keys = "chat_id, sender" if by_sender else "chat_id"
    return on_messages(
        f"""SELECT {keys}, days, from_date, to_date FROM (
  SELECT {keys}, days, from_date, to_date,
         row_number() OVER (PARTITION BY {keys} ORDER BY days DESC, from_date) AS r FROM (
    SELECT {keys}, count(*) AS days, min(msg_date) AS from_date, max(msg_date) AS to_date FROM (
      SELECT *, msg_date - CAST(row_number() OVER (PARTITION BY {keys} ORDER BY msg_date) AS INTEGER) AS island
      FROM ad) GROUP BY {keys}, island)) WHERE r = 1""",
        _dates_cte(by_sender),
    )


def _silence_sql(by_sender: bool) -> str:
    keys = "chat_id, sender" if by_sender else "chat_id"
    on = " AND s.sender = b.sender" if by_sender else ""
    skeys = "s.chat_id, s.sender" if by_sender else "s.chat_id"
    return on_messages(
        f"""SELECT {skeys}, CAST(coalesce(b.days, 1) AS BIGINT) AS days, b.from_date, b.to_date
FROM (SELECT DISTINCT {keys} FROM ad) s LEFT JOIN (
  SELECT {keys}, gap_days AS days, prev_date AS from_date, msg_date AS to_date FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY gap_days DESC, prev_date) AS r
    FROM dg WHERE gap_days > 1) WHERE r = 1) b ON s.chat_id = b.chat_id{on}""",
        _dates_cte(by_sender),
    )


DAY_GAPS_SQL = _gaps_sql(False)
DAY_GAPS_BY_SENDER_SQL = _gaps_sql(True)
LONGEST_STREAK_SQL = _streak_sql(False)
LONGEST_STREAK_BY_SENDER_SQL = _streak_sql(True)
LONGEST_SILENCE_SQL = _silence_sql(False)
LONGEST_SILENCE_BY_SENDER_SQL = _silence_sql(True)
