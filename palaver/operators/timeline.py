"""Clock times, conversations and reply chains within each chat."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palaver.config import NOTIFICATION_LABEL, SEQUENCE_BLOCK
from palaver.functions.ordered import block_of, gap_sessions, previous_values
from palaver.functions.stats import exact_median
from palaver.operators.ingest import on_messages

# H:mm / HH:mm, or h:mm then a space, U+202F or U+00A0 and AM/PM; optional :ss.
TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:[ \x{202F}\x{00A0}]([AaPp][Mm]))?\z"


def with_timestamps(messages: DataFrame) -> DataFrame:
    """Add ``hour`` (int) and ``msg_ts`` (timestamp_ntz) parsed from
    ``time_raw`` and ``msg_date``; both are null when the clock time does not
    parse, and ``msg_ts`` also when the date is missing."""
    t = F.col("time_raw")
    ok = t.rlike(TIME_PATTERN)
    h = F.regexp_extract(t, TIME_PATTERN, 1).try_cast("int")
    mi = F.regexp_extract(t, TIME_PATTERN, 2).try_cast("int")
    s_raw = F.regexp_extract(t, TIME_PATTERN, 3)
    s = F.when(s_raw == "", F.lit(0)).otherwise(s_raw.try_cast("int"))
    ap = F.upper(F.regexp_extract(t, TIME_PATTERN, 4))
    hour = (
        F.when(~ok | (mi > 59) | (s > 59), F.lit(None))
        .when((ap == "") & (h <= 23), h)
        .when((ap == "AM") & (h >= 1) & (h <= 12), h % 12)
        .when((ap == "PM") & (h >= 1) & (h <= 12), h % 12 + 12)
    ).cast("int")
    d = messages.withColumn("hour", hour).withColumn("__mi", mi).withColumn("__s", s)
    ts = F.when(
        F.col("hour").isNotNull() & F.col("msg_date").isNotNull(),
        F.make_timestamp_ntz(
            F.year("msg_date"), F.month("msg_date"), F.dayofmonth("msg_date"), F.col("hour"), F.col("__mi"), F.col("__s")
        ),
    )
    return d.withColumn("msg_ts", ts).drop("__mi", "__s")


def parse_timestamps(messages: DataFrame) -> DataFrame:
    """Hour of day and wall-clock timestamp of each message.

    Columns: chat_id, msg_no, msg_date, hour, msg_ts (timestamp_ntz).
    """
    m = messages.select("chat_id", "msg_no", "msg_date", "time_raw")
    return with_timestamps(m).select("chat_id", "msg_no", "msg_date", "hour", "msg_ts")


def hourly_activity(messages: DataFrame) -> DataFrame:
    """Messages per chat and hour of day. Columns: chat_id, hour, n."""
    return (
        parse_timestamps(messages)
        .where(F.col("hour").isNotNull())
        .groupBy("chat_id", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _timed(messages: DataFrame) -> DataFrame:
    return with_timestamps(messages)


def conversation_sessions(
    messages: DataFrame,
    gap_minutes: int = 60,
    label: str = NOTIFICATION_LABEL,
    block_size: int = SEQUENCE_BLOCK,
) -> DataFrame:
    """Split each chat at silences longer than ``gap_minutes``.

    Messages with a timestamp are taken in msg_no order; one starts a new
    session when it comes more than the gap after the one before it (a clock
    step backwards never does). Columns: chat_id, session_no, first_msg_no,
    last_msg_no, n_messages, n_senders, starter, start_ts, end_ts.
    """
    m = messages.select("chat_id", "msg_no", "sender", "time_raw", "msg_date")
    timed = _timed(m).where(F.col("msg_ts").isNotNull()).select("chat_id", "msg_no", "sender", "msg_ts")
    blk = block_of("msg_no", block_size)
    s = gap_sessions(timed, ["chat_id"], ["msg_no"], "msg_ts", gap_minutes * 60, blk)
    return s.groupBy("chat_id", "session_no").agg(
        F.min("msg_no").alias("first_msg_no"),
        F.max("msg_no").alias("last_msg_no"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct(F.when(F.col("sender") != F.lit(label), F.col("sender"))).alias("n_senders"),
        F.min_by("sender", "msg_no").alias("starter"),
        F.min_by("msg_ts", "msg_no").alias("start_ts"),
        F.max_by("msg_ts", "msg_no").alias("end_ts"),
    )


def session_starters(sessions: DataFrame) -> DataFrame:
    """How often each sender opens a session. Columns: chat_id, sender, n_started, share."""
    per = sessions.groupBy("chat_id", F.col("starter").alias("sender")).agg(F.count(F.lit(1)).alias("n_started"))
    w = Window.partitionBy("chat_id")
    return per.withColumn("share", F.col("n_started") / F.sum("n_started").over(w))


def _written_sequence(messages: DataFrame, block_size: int, cols: list[str]) -> DataFrame:
    m = messages.where(F.col("kind") == "message")
    return previous_values(m, ["chat_id"], ["msg_no"], cols, block_of("msg_no", block_size))


def reply_transitions(messages: DataFrame, block_size: int = SEQUENCE_BLOCK) -> DataFrame:
    """Who directly follows whom among written messages.

    Columns: chat_id, from_sender, to_sender, n.
    """
    seq = _written_sequence(messages.select("chat_id", "msg_no", "sender", "kind"), block_size, ["sender"])
    return (
        seq.where(F.col("prev_sender").isNotNull() & (F.col("prev_sender") != F.col("sender")))
        .groupBy("chat_id", F.col("prev_sender").alias("from_sender"), F.col("sender").alias("to_sender"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def timed_replies(messages: DataFrame, block_size: int = SEQUENCE_BLOCK) -> DataFrame:
    """Written messages that directly follow another sender's, both with a clock time and in order.

    Columns: chat_id, sender, msg_date, gap (minutes since the message before).
    """
    timed = _timed(messages.select("chat_id", "msg_no", "sender", "kind", "time_raw", "msg_date"))
    seq = _written_sequence(timed, block_size, ["sender", "msg_ts"])
    replies = seq.where(
        F.col("prev_sender").isNotNull()
        & (F.col("prev_sender") != F.col("sender"))
        & F.col("msg_ts").isNotNull()
        & F.col("prev_msg_ts").isNotNull()
        & (F.col("msg_ts") >= F.col("prev_msg_ts"))
    )
    gap = F.timestamp_diff("SECOND", F.col("prev_msg_ts"), F.col("msg_ts")) / 60.0
    return replies.select("chat_id", "sender", "msg_date", gap.alias("gap"))


def reply_gaps(messages: DataFrame, block_size: int = SEQUENCE_BLOCK) -> DataFrame:
    """Minutes between a message and the other sender's message it follows.

    Columns: chat_id, sender, n_replies, median_gap_min, max_gap_min.
    """
    replies = timed_replies(messages, block_size)
    agg = replies.groupBy("chat_id", "sender").agg(
        F.count(F.lit(1)).alias("n_replies"), F.max("gap").alias("max_gap_min")
    )
    med = exact_median(replies, ["chat_id", "sender"], "gap", "median_gap_min")
    return agg.join(med, ["chat_id", "sender"], "inner").select(
        "chat_id", "sender", "n_replies", "median_gap_min", "max_gap_min"
    )


# DuckDB reference SQL over the views export_lines and export_files.


_L = NOTIFICATION_LABEL.replace("'", "''")
_TP = "'^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:[ \\x{202F}\\x{00A0}]([AaPp][Mm]))?$'"

TIMESTAMPS_SQL = f""",
tp AS (
  SELECT chat_id, msg_no, msg_date, regexp_matches(time_raw, {_TP}) AS ok,
         TRY_CAST(regexp_extract(time_raw, {_TP}, 1) AS INTEGER) AS h,
         TRY_CAST(regexp_extract(time_raw, {_TP}, 2) AS INTEGER) AS mi,
         coalesce(TRY_CAST(nullif(regexp_extract(time_raw, {_TP}, 3), '') AS INTEGER), 0) AS s,
         upper(regexp_extract(time_raw, {_TP}, 4)) AS ap
  FROM m
), tsx AS (
  SELECT chat_id, msg_no, msg_date, CAST(CASE
      WHEN NOT ok OR mi > 59 OR s > 59 THEN NULL
      WHEN ap = '' AND h <= 23 THEN h
      WHEN ap = 'AM' AND h BETWEEN 1 AND 12 THEN h % 12
      WHEN ap = 'PM' AND h BETWEEN 1 AND 12 THEN h % 12 + 12 END AS INTEGER) AS hour, mi, s
  FROM tp
), ts AS (
  SELECT chat_id, msg_no, msg_date, hour,
         CASE WHEN hour IS NOT NULL AND msg_date IS NOT NULL THEN
           make_timestamp(year(msg_date), month(msg_date), day(msg_date), hour, mi, s) END AS msg_ts
  FROM tsx
)"""

PARSE_TIMESTAMPS_SQL = on_messages("SELECT chat_id, msg_no, msg_date, hour, msg_ts FROM ts", TIMESTAMPS_SQL)
HOURLY_ACTIVITY_SQL = on_messages(
    "SELECT chat_id, hour, count(*) AS n FROM ts WHERE hour IS NOT NULL GROUP BY chat_id, hour", TIMESTAMPS_SQL
)
SESSIONS_SQL = TIMESTAMPS_SQL + f""",
tm AS (SELECT m.chat_id, m.msg_no, m.sender, ts.msg_ts FROM m JOIN ts ON m.chat_id = ts.chat_id AND m.msg_no = ts.msg_no
       WHERE ts.msg_ts IS NOT NULL),
tl AS (SELECT *, lag(msg_ts) OVER (PARTITION BY chat_id ORDER BY msg_no) AS prev_ts FROM tm),
tsn AS (SELECT *, sum(CASE WHEN prev_ts IS NULL OR date_diff('second', prev_ts, msg_ts) > 3600 THEN 1 ELSE 0 END)
          OVER (PARTITION BY chat_id ORDER BY msg_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
        FROM tl),
sess AS (
  SELECT chat_id, CAST(session_no AS BIGINT) AS session_no, min(msg_no) AS first_msg_no, max(msg_no) AS last_msg_no,
         count(*) AS n_messages, count(DISTINCT CASE WHEN sender <> '{_L}' THEN sender END) AS n_senders,
         arg_min(sender, msg_no) AS starter, arg_min(msg_ts, msg_no) AS start_ts, arg_max(msg_ts, msg_no) AS end_ts
  FROM tsn GROUP BY chat_id, session_no)"""
CONVERSATION_SESSIONS_SQL = on_messages("SELECT * FROM sess", SESSIONS_SQL)
SESSION_STARTERS_SQL = on_messages(
    """SELECT chat_id, starter AS sender, count(*) AS n_started,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY chat_id) AS share
FROM sess GROUP BY chat_id, starter""",
    SESSIONS_SQL,
)
REPLY_TRANSITIONS_SQL = on_messages(
    """SELECT chat_id, prev_sender AS from_sender, sender AS to_sender, count(*) AS n FROM (
  SELECT chat_id, sender, lag(sender) OVER (PARTITION BY chat_id ORDER BY msg_no) AS prev_sender
  FROM m WHERE kind = 'message')
WHERE prev_sender IS NOT NULL AND prev_sender <> sender GROUP BY chat_id, prev_sender, sender"""
)
REPLY_GAPS_SQL = on_messages(
    """SELECT chat_id, sender, count(*) AS n_replies, quantile_cont(gap, 0.5) AS median_gap_min,
       max(gap) AS max_gap_min FROM (
  SELECT chat_id, sender, date_diff('second', prev_ts, msg_ts) / 60.0 AS gap FROM (
    SELECT m.chat_id, m.msg_no, m.sender, ts.msg_ts,
           lag(m.sender) OVER (PARTITION BY m.chat_id ORDER BY m.msg_no) AS prev_sender,
           lag(ts.msg_ts) OVER (PARTITION BY m.chat_id ORDER BY m.msg_no) AS prev_ts
    FROM m JOIN ts ON m.chat_id = ts.chat_id AND m.msg_no = ts.msg_no WHERE m.kind = 'message')
  WHERE prev_sender IS NOT NULL AND prev_sender <> sender AND msg_ts IS NOT NULL
        AND prev_ts IS NOT NULL AND msg_ts >= prev_ts)
GROUP BY chat_id, sender""",
    TIMESTAMPS_SQL,
)
