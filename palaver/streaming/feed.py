"""Feed events processed as they land in the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.functions.times import utc_day_number
from palaver.operators.feed import current_messages, post_sessions, reduce_feed_versions
from palaver.plans.upsert import merge_into, read_table


def _reader(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def merge_feed_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Merge a batch of feed events into the state table keyed by msg_id.

    The table is split by the day a message was sent, which no edit changes.
    """
    merge_into(spark, table, batch, ["msg_id"], reduce_feed_versions, bucket=utc_day_number(F.col("sent_at")))


def feed_state(spark: SparkSession, table: str) -> DataFrame:
    """Current messages of the state table (tombstones left out)."""
    return current_messages(read_table(spark, table))


def stream_feed_upserts(
    spark: SparkSession, landing: str, schema, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Merge every newly landed batch of feed events into the state table."""
    query = (
        _reader(spark, landing, schema, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, _id: merge_feed_batch(spark, df, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_sender_totals(
    spark: SparkSession, landing: str, schema, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Running post, edit and delete totals per (room_id, sender).

    Of the copies of a (msg_id, version) only the earliest received counts. Each
    batch is merged into a stored table of counted events beside ``table``, so
    nothing is held in memory between batches and a replayed batch changes
    nothing. The totals are then written anew.
    """
    counted = f"{table}-events"
    columns = ["msg_id", "version", "op", "room_id", "sender", "received_at"]
    query = (
        _reader(spark, landing, schema, max_files_per_trigger)
        .select(*columns)
        .writeStream.foreachBatch(lambda df, _id: merge_into(spark, counted, df, ["msg_id"], _earliest_copies))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    totals = read_table(spark, counted).groupBy("room_id", "sender").agg(
        F.count_if(F.col("op") == "post").cast("long").alias("n_posts"),
        F.count_if(F.col("op") == "edit").cast("long").alias("n_edits"),
        F.count_if(F.col("op") == "delete").cast("long").alias("n_deletes"),
    )
    totals.write.mode("overwrite").parquet(table)


def _earliest_copies(rows: DataFrame) -> DataFrame:
    """The copy of each (msg_id, version) that was received first."""
    others = [c for c in rows.columns if c not in ("msg_id", "version")]
    first = F.min_by(F.struct(*others), F.struct("received_at", "room_id", "sender"))
    return rows.groupBy("msg_id", "version").agg(first.alias("row")).select("msg_id", "version", "row.*")


def stream_windowed_post_counts(
    spark: SparkSession,
    landing: str,
    schema,
    table: str,
    checkpoint: str,
    lateness: str = "2 hours",
    window: str = "1 hour",
    max_files_per_trigger: int | None = None,
) -> None:
    """Posts per room in event-time windows, appended once the watermark
    (latest event time seen minus ``lateness``) passes a window's end.

    Copies of a post share its event time, so deduplicating on (msg_id,
    version, event_at) under the watermark keeps the state bounded. Posts
    later than the watermark are left out, as windows are already closed.
    """
    posts = (
        _reader(spark, landing, schema, max_files_per_trigger)
        .where(F.col("op") == "post")
        .withWatermark("event_at", lateness)
        .dropDuplicates(["msg_id", "version", "event_at"])
    )
    counts = posts.groupBy(F.window("event_at", window).alias("w"), "room_id").agg(
        F.count(F.lit(1)).alias("n_posts")
    )
    out = counts.select("room_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_posts")
    query = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_post_sessions(
    spark: SparkSession,
    landing: str,
    schema,
    table: str,
    checkpoint: str,
    gap_hours: float = 6,
    max_files_per_trigger: int | None = None,
) -> None:
    """Conversations of each room, kept right however late a post arrives.

    Every batch is merged into a table of distinct posts beside ``table``, split by the
    day of the post, so a replayed batch or a second copy changes nothing and only the
    days reached are rewritten. The sessions are then written anew from that table, in
    which a late post may have closed the gap between two of them.
    """
    posts = f"{table}-posts"
    day = utc_day_number(F.col("event_at"))
    query = (
        _reader(spark, landing, schema, max_files_per_trigger)
        .where("op = 'post'")
        .select("msg_id", "version", "room_id", "sender", "event_at")
        .writeStream.foreachBatch(lambda df, _id: merge_into(spark, posts, df, ["msg_id"], DataFrame.distinct, bucket=day))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    post_sessions(read_table(spark, posts), gap_hours).write.mode("overwrite").parquet(table)


# DuckDB reference SQL for the final totals, over the view feed_events.

FEED_STREAM_SENDER_TOTALS_SQL = """
SELECT room_id, sender,
       CAST(count(*) FILTER (WHERE op = 'post') AS BIGINT) AS n_posts,
       CAST(count(*) FILTER (WHERE op = 'edit') AS BIGINT) AS n_edits,
       CAST(count(*) FILTER (WHERE op = 'delete') AS BIGINT) AS n_deletes
FROM (SELECT msg_id, version, op, room_id, sender FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_id, version ORDER BY received_at) AS rn FROM feed_events)
  WHERE rn = 1)
GROUP BY room_id, sender"""


FEED_STREAM_SESSIONS_SQL = """
WITH posts AS (SELECT DISTINCT msg_id, version, room_id, sender, event_at FROM feed_events WHERE op = 'post'),
starts AS (
  SELECT *, coalesce(event_at - lag(event_at) OVER w > INTERVAL 6 HOURS, true) AS opens
  FROM posts WINDOW w AS (PARTITION BY room_id ORDER BY event_at, msg_id, version)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY room_id ORDER BY event_at, msg_id, version
    ROWS UNBOUNDED PRECEDING) AS session_no
  FROM starts
)
SELECT room_id, min(event_at) AS session_start, max(event_at) AS session_end, count(*) AS n_posts,
       count(DISTINCT sender) AS n_senders
FROM numbered GROUP BY room_id, session_no"""
