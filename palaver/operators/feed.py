"""The second chat app's message feed: dedupe, current state and its mapping
into the ``messages`` table so every chat statistic applies to it.

The landing table holds one row per message version (post, edits, a final
delete), delivered at least once and possibly late. A (msg_id, version) pair
always carries the same content, so every reduction here is a per-key
maximum or minimum: order-independent and safe to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palaver.config import MEDIA_PLACEHOLDER, UNAVAILABLE
from palaver.functions.ordered import running_sum
from palaver.functions.text import strip_controls
from palaver.functions.times import (
    hours_between,
    short_us_date,
    twelve_hour_time,
    utc_date,
    utc_day_number,
    utc_seconds_of_day,
)
from palaver.operators.ingest import MESSAGE_COLUMNS

FEED_COLUMNS = [
    "msg_id",
    "version",
    "op",
    "room_id",
    "sender",
    "sent_at",
    "event_at",
    "received_at",
    "body",
    "attachments",
    "client",
]

STATE_COLUMNS = ["msg_id", "room_id", "sender", "sent_at", "version", "body", "n_attachments", "edited", "updated_at"]


def feed_dedupe(events: DataFrame) -> DataFrame:
    """One row per (msg_id, version): the earliest-received copy.

    A partial aggregate folds copies on the map side, so a message delivered
    many times costs one row per task before the shuffle.
    """
    cols = [c for c in FEED_COLUMNS if c in events.columns]
    best = F.min_by(F.struct(*cols), F.col("received_at")).alias("row")
    return events.groupBy("msg_id", "version").agg(best).select("row.*")


def latest_versions(deduped: DataFrame) -> DataFrame:
    """Per msg_id, the row with the highest version (deletes included)."""
    cols = deduped.columns
    return deduped.groupBy("msg_id").agg(F.max_by(F.struct(*cols), F.col("version")).alias("row")).select("row.*")


def label_body_as_of(labels: DataFrame, deduped: DataFrame) -> DataFrame:
    """Each sentiment label with the text its rater saw.

    The version seen is the highest whose event is not after the label; when events
    were received does not matter. ``changed_since`` tells whether the newest version
    has another body, and is null without a version seen. A label meets only the
    versions of its own message, which are folded to two before the join ends. Adds
    version, body and changed_since to the columns of ``labels``.
    """
    versions = deduped.select(F.col("msg_id").alias("of"), F.col("version").alias("v"), "event_at", F.struct("version", "body").alias("text"))
    met = labels.join(versions, labels["msg_id"] == versions["of"], "left").groupBy(*labels.columns)
    seen = F.max_by(F.when(F.col("event_at") <= F.col("labeled_at"), F.col("text")), F.when(F.col("event_at") <= F.col("labeled_at"), F.col("v")))
    newest = met.agg(seen.alias("seen"), F.max_by("text", "v").alias("newest"))
    changed = F.when(F.col("seen").isNotNull(), ~F.col("seen.body").eqNullSafe(F.col("newest.body")))
    return newest.select(*labels.columns, "seen.version", "seen.body", changed.alias("changed_since"))


def current_messages(latest: DataFrame) -> DataFrame:
    """Messages that are not deleted, in the current-state shape.

    Columns: msg_id, room_id, sender, sent_at, version, body, n_attachments,
    edited, updated_at.
    """
    return latest.where(F.col("op") != "delete").select(
        "msg_id",
        "room_id",
        "sender",
        "sent_at",
        "version",
        "body",
        F.when(F.col("attachments").isNull(), F.lit(0))
        .otherwise(F.size("attachments"))
        .cast("int")
        .alias("n_attachments"),
        (F.col("version") > 1).alias("edited"),
        F.col("event_at").alias("updated_at"),
    )


def feed_upsert_messages(events: DataFrame) -> DataFrame:
    """Current state of every feed message from all of its events."""
    return current_messages(latest_versions(feed_dedupe(events)))


def post_sessions(posts: DataFrame, gap_hours: float = 6) -> DataFrame:
    """Posts of a room with no more than ``gap_hours`` between one and the next.

    Posts are first summed over fixed stretches as long as the gap, which no session
    boundary can cut, so only one row per room and stretch has to be put in order.
    ``posts`` has room_id, sender and event_at, one row per post. Columns: room_id,
    session_start, session_end, n_posts, n_senders (distinct, nulls left out).
    """
    gap = F.lit(round(gap_hours * 3_600_000_000))
    at = F.unix_micros("event_at")
    spans = [F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n")]
    cells = posts.groupBy("room_id", (at - F.pmod(at, gap)).alias("stretch"), "sender").agg(
        F.min("event_at").alias("start"), F.max("event_at").alias("end"), F.count(F.lit(1)).alias("n")
    )
    order = Window.partitionBy("room_id").orderBy("stretch")
    opens = F.unix_micros("start") - F.unix_micros(F.lag("end").over(order)) > gap
    stretches = cells.groupBy("room_id", "stretch").agg(*spans).withColumn("opens", opens.cast("int"))
    numbers = stretches.select("room_id", "stretch", F.coalesce(F.sum("opens").over(order), F.lit(0)).alias("session_no"))
    senders = cells.join(numbers, ["room_id", "stretch"]).groupBy("room_id", "session_no", "sender").agg(*spans)
    return senders.groupBy("room_id", "session_no").agg(*spans, F.count("sender").alias("n_senders")).select(
        "room_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"), F.col("n").alias("n_posts"), "n_senders"
    )


def feed_to_messages(current: DataFrame) -> DataFrame:
    """Map current feed messages into the ``messages`` contract.

    A room is a chat; messages are numbered per room by (sent_at, msg_id) in
    blocks of one UTC day, so a busy room does not sit in one task. Dates and
    clock times are rendered in UTC as a phone export would write them.
    """
    body = strip_controls(F.col("body"))
    text = F.when(body.isNull() | (body == ""), F.when(F.col("n_attachments") > 0, F.lit(MEDIA_PLACEHOLDER)).otherwise(F.lit(""))).otherwise(body)
    base = current.select(
        F.col("room_id").alias("chat_id"),
        "msg_id",
        "sent_at",
        F.coalesce(F.col("sender"), F.lit(UNAVAILABLE)).alias("sender"),
        text.alias("text"),
    )
    numbered = running_sum(
        base, ["chat_id"], ["sent_at", "msg_id"], F.lit(1), "msg_no", utc_day_number(F.col("sent_at")).cast("long")
    )
    d = utc_date(F.col("sent_at"))
    return numbered.select(
        "chat_id",
        "msg_no",
        short_us_date(d).alias("date_raw"),
        twelve_hour_time(utc_seconds_of_day(F.col("sent_at"))).alias("time_raw"),
        "sender",
        "text",
        F.lit("message").alias("kind"),
        d.alias("msg_date"),
    ).select(*MESSAGE_COLUMNS)


def feed_edit_history(deduped: DataFrame) -> DataFrame:
    """How each message changed after posting, for messages with version > 1.

    Columns: msg_id, room_id, n_edits, deleted, first_body, last_body,
    posted_at, last_event_at.
    """
    h = deduped.groupBy("msg_id").agg(
        F.max("version").alias("top"),
        F.max("room_id").alias("room_id"),
        F.count_if(F.col("op") == "edit").cast("int").alias("n_edits"),
        F.bool_or(F.col("op") == "delete").alias("deleted"),
        F.max(F.when(F.col("version") == 1, F.struct(F.col("body")))).alias("v1"),
        F.max(F.when(F.col("op") != "delete", F.struct("version", "body"))).alias("live"),
        F.max("sent_at").alias("posted_at"),
        F.max("event_at").alias("last_event_at"),
    )
    return h.where(F.col("top") > 1).select(
        "msg_id",
        "room_id",
        "n_edits",
        "deleted",
        F.col("v1.body").alias("first_body"),
        F.col("live.body").alias("last_body"),
        "posted_at",
        "last_event_at",
    )


def feed_attachment_stats(latest: DataFrame) -> DataFrame:
    """Attachment items of live messages per room and kind.

    Columns: room_id, kind, n_items, n_messages, total_bytes, n_unknown_size.
    """
    items = latest.where(F.col("op") != "delete").select(
        "room_id", "msg_id", F.explode("attachments").alias("a")
    )
    return items.groupBy("room_id", F.col("a.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("msg_id").alias("n_messages"),
        F.coalesce(F.sum("a.size_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        F.count_if(F.col("a.size_bytes").isNull()).cast("long").alias("n_unknown_size"),
    )


def feed_late_arrivals(deduped: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Versions that reached the landing table more than ``max_delay_hours`` late.

    Columns: msg_id, version, room_id, event_at, received_at, delay_hours.
    """
    delay = hours_between(F.col("event_at"), F.col("received_at"))
    return deduped.select(
        "msg_id", "version", "room_id", "event_at", "received_at", delay.alias("delay_hours")
    ).where(F.col("delay_hours") > F.lit(max_delay_hours))


# DuckDB reference SQL over the view feed_events.

FEED_DEDUPE_SQL = """
SELECT msg_id, version, op, room_id, sender, sent_at, event_at, received_at, body, attachments, client FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_id, version ORDER BY received_at) AS rn FROM feed_events)
WHERE rn = 1"""

LABEL_BODY_AS_OF_SQL = f"""WITH v AS ({FEED_DEDUPE_SQL}),
s AS (SELECT l.msg_id, max(version) AS version
      FROM feed_labels l JOIN v ON v.msg_id = l.msg_id AND v.event_at <= l.labeled_at GROUP BY l.msg_id),
n AS (SELECT msg_id, max(version) AS newest FROM v GROUP BY msg_id)
SELECT l.*, s.version, a.body, CASE WHEN s.version IS NOT NULL THEN a.body IS DISTINCT FROM b.body END AS changed_since
FROM feed_labels l LEFT JOIN s ON l.msg_id = s.msg_id LEFT JOIN n ON l.msg_id = n.msg_id
LEFT JOIN v a ON a.msg_id = l.msg_id AND a.version = s.version
LEFT JOIN v b ON b.msg_id = l.msg_id AND b.version = n.newest"""

_LATEST = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY version DESC) AS vr FROM ({FEED_DEDUPE_SQL}))
WHERE vr = 1"""

FEED_UPSERT_MESSAGES_SQL = f"""
SELECT msg_id, room_id, sender, sent_at, version, body,
       CAST(coalesce(len(attachments), 0) AS INTEGER) AS n_attachments, version > 1 AS edited,
       event_at AS updated_at
FROM ({_LATEST}) WHERE op <> 'delete'"""

FEED_TO_MESSAGES_SQL = f"""
WITH cur AS ({FEED_UPSERT_MESSAGES_SQL}),
b AS (
  SELECT room_id AS chat_id, msg_id, sent_at, coalesce(sender, 'unavailable') AS sender,
         regexp_replace(body, '^[\\x{{0}}-\\x{{20}}]+|[\\x{{0}}-\\x{{20}}]+$', '', 'g') AS tb, n_attachments,
         DATE '1970-01-01' + CAST(epoch_us(sent_at) // 86400000000 AS INTEGER) AS d,
         CAST((epoch_us(sent_at) % 86400000000) // 1000000 AS INTEGER) AS sod
  FROM cur)
SELECT chat_id,
       row_number() OVER (PARTITION BY chat_id ORDER BY sent_at, msg_id) AS msg_no,
       month(d) || '/' || day(d) || '/' || lpad(CAST(year(d) % 100 AS VARCHAR), 2, '0') AS date_raw,
       CAST(((sod // 3600) + 11) % 12 + 1 AS VARCHAR) || ':' || lpad(CAST((sod % 3600) // 60 AS VARCHAR), 2, '0')
         || CASE WHEN sod // 3600 < 12 THEN ' AM' ELSE ' PM' END AS time_raw,
       sender,
       CASE WHEN tb IS NULL OR tb = '' THEN CASE WHEN n_attachments > 0 THEN '<Media omitted>' ELSE '' END
            ELSE tb END AS text,
       'message' AS kind, d AS msg_date
FROM b"""

FEED_EDIT_HISTORY_SQL = f"""
SELECT msg_id, max(room_id) AS room_id, CAST(count(*) FILTER (WHERE op = 'edit') AS INTEGER) AS n_edits,
       bool_or(op = 'delete') AS deleted,
       max(body) FILTER (WHERE version = 1) AS first_body,
       arg_max_null(body, version) FILTER (WHERE op <> 'delete') AS last_body,
       max(sent_at) AS posted_at, max(event_at) AS last_event_at
FROM ({FEED_DEDUPE_SQL}) GROUP BY msg_id HAVING max(version) > 1"""

FEED_ATTACHMENT_STATS_SQL = f"""
SELECT room_id, a.kind AS kind, count(*) AS n_items, count(DISTINCT msg_id) AS n_messages,
       CAST(coalesce(sum(a.size_bytes), 0) AS BIGINT) AS total_bytes,
       CAST(count(*) FILTER (WHERE a.size_bytes IS NULL) AS BIGINT) AS n_unknown_size
FROM (SELECT room_id, msg_id, unnest(attachments) AS a FROM ({_LATEST}) WHERE op <> 'delete')
GROUP BY room_id, a.kind"""

FEED_LATE_ARRIVALS_SQL = f"""
SELECT msg_id, version, room_id, event_at, received_at,
       (epoch_us(received_at) - epoch_us(event_at)) / 3600000000.0 AS delay_hours
FROM ({FEED_DEDUPE_SQL}) WHERE (epoch_us(received_at) - epoch_us(event_at)) / 3600000000.0 > 24"""


def reduce_feed_versions(rows: DataFrame) -> DataFrame:
    """Per msg_id keep the highest version, its earliest-received copy.

    Used as the merge rule of the feed state table: a lower version never
    replaces a higher one and a re-delivered copy changes nothing. Delete
    versions stay as tombstones so a late, older version cannot revive a
    deleted message.
    """
    cols = [c for c in rows.columns if c != "msg_id"]
    order = F.struct(F.col("version"), F.negative(F.unix_micros("received_at")))
    return rows.groupBy("msg_id").agg(F.max_by(F.struct(*cols), order).alias("row")).select("msg_id", "row.*")
