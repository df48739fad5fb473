"""Conversations in a feed whose posts may arrive late, twice or in any order."""

import datetime as dt
import os
import tempfile

import oracle
from palaver.operators.feed import post_sessions
from palaver.streaming.feed import FEED_STREAM_SESSIONS_SQL, stream_post_sessions

SCHEMA = "msg_id long, version int, op string, room_id string, sender string, event_at timestamp"


def at(hour, minute=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour, minutes=minute)


def test_late_post_joins_two_sessions(spark):
    run = tempfile.mkdtemp(prefix="sessions-")
    # Made-up posts of one room, in the order in which they arrive.
    batches = [
        [(1, 1, "post", "r", "Ann", at(1)), (2, 1, "post", "r", "Bo", at(13)), (2, 2, "edit", "r", "Bo", at(7)), (9, 1, "post", "s", None, at(1))],
        [(3, 1, "post", "r", "Ann", at(20)), (1, 1, "post", "r", "Ann", at(1))],
        [(4, 1, "post", "r", None, at(7)), (3, 1, "post", "r", "Ann", at(20))],
    ]
    alone = {("s", at(1), at(1), 1, 0)}
    last = ("r", at(20), at(20), 1, 1)
    want = [
        alone | {("r", at(1), at(1), 1, 1), ("r", at(13), at(13), 1, 1)},
        alone | {("r", at(1), at(1), 1, 1), ("r", at(13), at(13), 1, 1), last},
        alone | {("r", at(1), at(13), 3, 2), last},
    ]
    for batch, sessions in zip(batches, want):
        events = spark.createDataFrame(batch, SCHEMA)
        events.coalesce(1).write.mode("append").parquet(f"{run}/landing")
        stream_post_sessions(spark, f"{run}/landing", events.schema, f"{run}/t", f"{run}/checkpoint")
        rows = spark.read.parquet(f"{run}/t").collect()
        assert {tuple(r) for r in rows} == sessions and len(rows) == len(sessions)


def test_sessions_equal_reference_sql(spark):
    for part in ("sf0.01", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], part)
        posts = spark.read.parquet(f"{folder}/feed_events.parquet").where("op = 'post'")
        sessions = post_sessions(posts.select("msg_id", "version", "room_id", "sender", "event_at").distinct())
        assert oracle.diff(sessions, folder, FEED_STREAM_SESSIONS_SQL) == ""
