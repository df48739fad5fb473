"""Conversations that ran at the same time in different chats of one account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.operators.catalog import LATEST_EXPORTS_SQL
from palaver.operators.ingest import on_messages
from palaver.operators.timeline import SESSIONS_SQL


def overlapping_conversations(sessions: DataFrame) -> DataFrame:
    """Pairs of sessions of one account whose times overlap or touch.

    ``sessions`` has account_id, title, session_no, start_ts and end_ts. Sessions meet on
    the days they cover, so each is compared only with those near in time, and a pair
    counts on the day its overlap begins. Sessions that end before they start, after
    a clock step, overlap nothing. Columns: account_id, title_a, session_a, title_b,
    session_b, overlap_start, overlap_end; title_a comes first in code-point order.
    """
    day = lambda c: F.to_date(c)
    spread = sessions.where("end_ts >= start_ts").select(
        "account_id", "title", "session_no", "start_ts", "end_ts", F.explode(F.sequence(day("start_ts"), day("end_ts"))).alias("day")
    )
    side = lambda s: spread.select("account_id", "day", *[F.col(c).alias(f"{c}_{s}") for c in ("title", "session_no", "start_ts", "end_ts")])
    start, end = F.greatest("start_ts_a", "start_ts_b"), F.least("end_ts_a", "end_ts_b")
    pairs = side("a").join(side("b"), ["account_id", "day"]).where((F.col("title_a") < F.col("title_b")) & (start <= end) & (F.col("day") == day(start)))
    return pairs.select(
        "account_id",
        "title_a",
        F.col("session_no_a").alias("session_a"),
        "title_b",
        F.col("session_no_b").alias("session_b"),
        start.alias("overlap_start"),
        end.alias("overlap_end"),
    )


# DuckDB reference SQL over the views export_lines and export_files.

OVERLAPPING_CONVERSATIONS_SQL = on_messages(
    f"""SELECT a.account_id, a.title AS title_a, a.session_no AS session_a, b.title AS title_b, b.session_no AS session_b,
       greatest(a.start_ts, b.start_ts) AS overlap_start, least(a.end_ts, b.end_ts) AS overlap_end
FROM own a JOIN own b ON a.account_id = b.account_id AND a.title < b.title
     AND a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts""",
    SESSIONS_SQL
    + f""",
own AS (SELECT l.account_id, l.title, s.session_no, s.start_ts, s.end_ts
        FROM sess s JOIN ({LATEST_EXPORTS_SQL}) l ON s.chat_id = l.chat_id WHERE s.end_ts >= s.start_ts)""",
)
