"""Message counts per chat and per sender: who writes, when, what and how much."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palaver.config import LIMITS, MEDIA_PLACEHOLDER, NOTIFICATION_LABEL
from palaver.functions.ranking import scope_keys, top_k
from palaver.operators.ingest import on_messages, top_sql



def _is_media():
    return F.col("text") == F.lit(MEDIA_PLACEHOLDER)


def _k(stat: str, by_sender: bool, k: int | None) -> int:
    return k if k is not None else LIMITS[stat][1 if by_sender else 0]


def _ranked(m: DataFrame, by_sender: bool, item: str, k: int) -> DataFrame:
    keys = scope_keys(by_sender)
    group = keys if item in keys else [*keys, item]
    counts = m.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, keys, item, k).select(*dict.fromkeys([*keys, item]), "n", "rank")


def top_senders(messages: DataFrame, k: int | None = None, by_sender: bool = False) -> DataFrame:
    """Senders ranked by their number of messages; per sender, its own total.

    Columns: chat_id, sender, n, rank.
    """
    return _ranked(messages, by_sender, "sender", _k("senders", by_sender, k))


def media_counts(messages: DataFrame, by_sender: bool = False) -> DataFrame:
    """Messages whose whole text is the media placeholder; zero is kept."""
    keys = scope_keys(by_sender)
    return messages.groupBy(*keys).agg(F.count_if(_is_media()).cast("long").alias("n"))


def top_dates(messages: DataFrame, k: int | None = None, by_sender: bool = False) -> DataFrame:
    return _ranked(messages, by_sender, "date_raw", _k("dates", by_sender, k))


def top_times(messages: DataFrame, k: int | None = None, by_sender: bool = False) -> DataFrame:
    return _ranked(messages, by_sender, "time_raw", _k("times", by_sender, k))


def top_texts(messages: DataFrame, k: int | None = None, by_sender: bool = False) -> DataFrame:
    """Most repeated whole texts, media placeholders left out."""
    return _ranked(messages.where(~_is_media()), by_sender, "text", _k("texts", by_sender, k))


def list_senders(messages: DataFrame) -> DataFrame:
    """Distinct senders per chat numbered in binary order. Columns: chat_id, sender, sender_no."""
    w = Window.partitionBy("chat_id").orderBy("sender")
    return (
        messages.select("chat_id", "sender")
        .distinct()
        .withColumn("sender_no", F.row_number().over(w).cast("int"))
    )


def message_count_rollup(messages: DataFrame) -> DataFrame:
    """Message and media counts per sender, per chat and overall in one pass.

    A rollup over (chat_id, sender) gives all three levels from one partial
    aggregation. Columns: level, chat_id, sender, n, n_media.
    """
    r = messages.rollup("chat_id", "sender").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_is_media()).cast("long").alias("n_media"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "sender").when(F.col("gid") == 1, "chat").otherwise("all")
    return r.select(level.alias("level"), "chat_id", "sender", "n", "n_media")


def sender_share(messages: DataFrame, label: str = NOTIFICATION_LABEL) -> DataFrame:
    """Each sender's share of the chat's messages, notifications left out.

    Columns: chat_id, sender, n, chat_n, share.
    """
    per = messages.where(F.col("sender") != F.lit(label)).groupBy("chat_id", "sender").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("chat_id")
    return per.withColumn("chat_n", F.sum("n").over(w).cast("long")).withColumn(
        "share", F.col("n") / F.col("chat_n")
    )


def chat_summary(messages: DataFrame, files: DataFrame, label: str = NOTIFICATION_LABEL) -> DataFrame:
    """One overview row per chat with messages."""
    s = messages.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct(F.when(F.col("sender") != F.lit(label), F.col("sender"))).alias("n_senders"),
        F.count_if(F.col("kind") == "notification").cast("long").alias("n_notifications"),
        F.count_if(_is_media()).cast("long").alias("n_media"),
        F.count_if(F.col("text").contains("\n")).cast("long").alias("n_multiline"),
        F.min("msg_date").alias("first_date"),
        F.max("msg_date").alias("last_date"),
        F.count_distinct("msg_date").alias("active_days"),
    )
    return s.join(files.select("chat_id", "is_group"), "chat_id", "left")


def daily_activity(messages: DataFrame, label: str = NOTIFICATION_LABEL) -> DataFrame:
    """Messages, senders and media per chat and calendar day."""
    return (
        messages.where(F.col("msg_date").isNotNull())
        .groupBy("chat_id", "msg_date")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_distinct(F.when(F.col("sender") != F.lit(label), F.col("sender"))).alias("n_senders"),
            F.count_if(_is_media()).cast("long").alias("n_media"),
        )
    )


def sender_tenure(messages: DataFrame, label: str = NOTIFICATION_LABEL) -> DataFrame:
    """First and last active day and number of active days of each sender."""
    return (
        messages.where(F.col("sender") != F.lit(label))
        .groupBy("chat_id", "sender")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.min("msg_date").alias("first_date"),
            F.max("msg_date").alias("last_date"),
            F.count_distinct("msg_date").alias("active_days"),
        )
    )


def top_chats_by_activity(messages: DataFrame, k: int = 20, label: str = NOTIFICATION_LABEL) -> DataFrame:
    """The k chats with most messages. Columns: chat_id, n_messages, n_senders, rank."""
    per = messages.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct(F.when(F.col("sender") != F.lit(label), F.col("sender"))).alias("n_senders"),
    )
    return top_k(per, [], "chat_id", k, n="n_messages").select("chat_id", "n_messages", "n_senders", "rank")


def message_length_stats(messages: DataFrame) -> DataFrame:
    """Length in code points of each sender's written messages (no media, no notices)."""
    written = messages.where((F.col("kind") == "message") & ~_is_media())
    length = F.length("text")
    return written.groupBy("chat_id", "sender").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(length).alias("avg_len"),
        F.max(length).cast("long").alias("max_len"),
        F.count_if(F.col("text").contains("\n")).cast("long").alias("n_multiline"),
    )


def infer_date_order(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Guess month-first or day-first from dates with a part above 12.

    Columns: chat_id, n_first_gt12, n_second_gt12, inferred, declared, agrees.
    """
    pat = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,2})$"
    ok = F.col("date_raw").rlike(pat)
    a = F.regexp_extract("date_raw", pat, 1).try_cast("int")
    b = F.regexp_extract("date_raw", pat, 2).try_cast("int")
    c = messages.groupBy("chat_id").agg(
        F.count_if(ok & (F.when(ok, a) > 12)).cast("long").alias("n_first_gt12"),
        F.count_if(ok & (F.when(ok, b) > 12)).cast("long").alias("n_second_gt12"),
    )
    inferred = (
        F.when(F.col("n_first_gt12") > F.col("n_second_gt12"), "d/M/yy")
        .when(F.col("n_first_gt12") < F.col("n_second_gt12"), "M/d/yy")
    )
    return (
        c.withColumn("inferred", inferred)
        .join(files.select("chat_id", F.col("date_format").alias("declared")), "chat_id", "left")
        .withColumn("agrees", F.col("inferred") == F.col("declared"))
    )


# DuckDB reference SQL over the views export_lines and export_files.


_MEDIA = "text = '<Media omitted>'"
_L = NOTIFICATION_LABEL.replace("'", "''")

TOP_SENDERS_SQL = on_messages(top_sql(["chat_id"], "sender", 50))
TOP_SENDERS_BY_SENDER_SQL = on_messages(
    "SELECT chat_id, sender, count(*) AS n, CAST(1 AS INTEGER) AS rank FROM m GROUP BY chat_id, sender"
)
MEDIA_COUNTS_SQL = on_messages(
    f"SELECT chat_id, CAST(count(*) FILTER (WHERE {_MEDIA}) AS BIGINT) AS n FROM m GROUP BY chat_id"
)
MEDIA_COUNTS_BY_SENDER_SQL = on_messages(
    f"SELECT chat_id, sender, CAST(count(*) FILTER (WHERE {_MEDIA}) AS BIGINT) AS n FROM m GROUP BY chat_id, sender"
)
TOP_DATES_SQL = on_messages(top_sql(["chat_id"], "date_raw", 5))
TOP_DATES_BY_SENDER_SQL = on_messages(top_sql(["chat_id", "sender"], "date_raw", 3))
TOP_TIMES_SQL = on_messages(top_sql(["chat_id"], "time_raw", 5))
TOP_TIMES_BY_SENDER_SQL = on_messages(top_sql(["chat_id", "sender"], "time_raw", 3))
TOP_TEXTS_SQL = on_messages(top_sql(["chat_id"], "text", 5, where=f"WHERE NOT ({_MEDIA})"))
TOP_TEXTS_BY_SENDER_SQL = on_messages(top_sql(["chat_id", "sender"], "text", 3, where=f"WHERE NOT ({_MEDIA})"))
LIST_SENDERS_SQL = on_messages(
    """SELECT chat_id, sender, CAST(row_number() OVER (PARTITION BY chat_id ORDER BY sender) AS INTEGER) AS sender_no
FROM (SELECT DISTINCT chat_id, sender FROM m)"""
)
MESSAGE_COUNT_ROLLUP_SQL = on_messages(
    f"""SELECT 'sender' AS level, chat_id, sender, count(*) AS n, CAST(count(*) FILTER (WHERE {_MEDIA}) AS BIGINT) AS n_media
FROM m GROUP BY chat_id, sender
UNION ALL
SELECT 'chat', chat_id, NULL, count(*), CAST(count(*) FILTER (WHERE {_MEDIA}) AS BIGINT) FROM m GROUP BY chat_id
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(count(*) FILTER (WHERE {_MEDIA}) AS BIGINT) FROM m"""
)
SENDER_SHARE_SQL = on_messages(
    f"""SELECT chat_id, sender, n, CAST(sum(n) OVER (PARTITION BY chat_id) AS BIGINT) AS chat_n,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY chat_id) AS share
FROM (SELECT chat_id, sender, count(*) AS n FROM m WHERE sender <> '{_L}' GROUP BY chat_id, sender)"""
)
CHAT_SUMMARY_SQL = on_messages(
    f"""SELECT s.*, f.is_group FROM (
  SELECT chat_id, count(*) AS n_messages,
         count(DISTINCT CASE WHEN sender <> '{_L}' THEN sender END) AS n_senders,
         CAST(count(*) FILTER (WHERE kind = 'notification') AS BIGINT) AS n_notifications,
         CAST(count(*) FILTER (WHERE {_MEDIA}) AS BIGINT) AS n_media,
         CAST(count(*) FILTER (WHERE contains(text, chr(10))) AS BIGINT) AS n_multiline,
         min(msg_date) AS first_date, max(msg_date) AS last_date,
         count(DISTINCT msg_date) AS active_days
  FROM m GROUP BY chat_id) s LEFT JOIN export_files f ON s.chat_id = f.chat_id"""
)
DAILY_ACTIVITY_SQL = on_messages(
    f"""SELECT chat_id, msg_date, count(*) AS n_messages,
       count(DISTINCT CASE WHEN sender <> '{_L}' THEN sender END) AS n_senders,
       CAST(count(*) FILTER (WHERE {_MEDIA}) AS BIGINT) AS n_media
FROM m WHERE msg_date IS NOT NULL GROUP BY chat_id, msg_date"""
)
SENDER_TENURE_SQL = on_messages(
    f"""SELECT chat_id, sender, count(*) AS n_messages, min(msg_date) AS first_date,
       max(msg_date) AS last_date, count(DISTINCT msg_date) AS active_days
FROM m WHERE sender <> '{_L}' GROUP BY chat_id, sender"""
)
TOP_CHATS_BY_ACTIVITY_SQL = on_messages(
    f"""SELECT chat_id, n_messages, n_senders, CAST(rank AS INTEGER) AS rank FROM (
  SELECT chat_id, count(*) AS n_messages,
         count(DISTINCT CASE WHEN sender <> '{_L}' THEN sender END) AS n_senders,
         row_number() OVER (ORDER BY count(*) DESC, chat_id) AS rank
  FROM m GROUP BY chat_id) WHERE rank <= 20"""
)
MESSAGE_LENGTH_STATS_SQL = on_messages(
    f"""SELECT chat_id, sender, count(*) AS n, avg(length(text)) AS avg_len,
       CAST(max(length(text)) AS BIGINT) AS max_len,
       CAST(count(*) FILTER (WHERE contains(text, chr(10))) AS BIGINT) AS n_multiline
FROM m WHERE kind = 'message' AND NOT ({_MEDIA}) GROUP BY chat_id, sender"""
)
INFER_DATE_ORDER_SQL = on_messages(
    """SELECT c.chat_id, n1 AS n_first_gt12, n2 AS n_second_gt12,
       CASE WHEN n1 > n2 THEN 'd/M/yy' WHEN n1 < n2 THEN 'M/d/yy' END AS inferred,
       f.date_format AS declared,
       (CASE WHEN n1 > n2 THEN 'd/M/yy' WHEN n1 < n2 THEN 'M/d/yy' END) = f.date_format AS agrees
FROM (
  SELECT chat_id,
    CAST(count(*) FILTER (WHERE ok AND CAST(dp[1] AS INTEGER) > 12) AS BIGINT) AS n1,
    CAST(count(*) FILTER (WHERE ok AND CAST(dp[2] AS INTEGER) > 12) AS BIGINT) AS n2
  FROM (SELECT chat_id, regexp_full_match(date_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,2}') AS ok,
               CASE WHEN regexp_full_match(date_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,2}')
                    THEN string_split(date_raw, '/') END AS dp FROM m)
  GROUP BY chat_id) c LEFT JOIN export_files f ON c.chat_id = f.chat_id"""
)
