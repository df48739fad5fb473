"""Keyed merges give the same table whatever the batch order."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from palaver.operators import feed
from palaver.streaming.feed import feed_state, merge_feed_batch

T = dt.datetime


def feed_rows(spark):
    # Made-up feed events: a post, two edits, a delete and re-deliveries.
    rows = [
        (1, 1, "post", "r", "Ann", T(2024, 1, 1), T(2024, 1, 1), T(2024, 1, 1, 0, 1), "hi", None, "ios"),
        (1, 2, "edit", "r", "Ann", T(2024, 1, 1), T(2024, 1, 2), T(2024, 1, 2, 0, 1), "hi there", None, "ios"),
        (1, 2, "edit", "r", "Ann", T(2024, 1, 1), T(2024, 1, 2), T(2024, 1, 5), "hi there", None, "ios"),
        (2, 1, "post", "r", None, T(2024, 1, 3), T(2024, 1, 3), T(2024, 1, 3), None, [("image", "a.jpg", 5)], "web"),
        (2, 2, "delete", "r", None, T(2024, 1, 3), T(2024, 1, 4), T(2024, 1, 9), None, None, "web"),
        (3, 1, "post", "s", "Bo", T(2024, 1, 5), T(2024, 1, 5), T(2024, 1, 5), "  Yo\n", [], "android"),
        (3, 1, "post", "s", "Bo", T(2024, 1, 5), T(2024, 1, 5), T(2024, 1, 5), "  Yo\n", [], "android"),
    ]
    schema = (
        "msg_id long, version int, op string, room_id string, sender string, sent_at timestamp, event_at timestamp, "
        "received_at timestamp, body string, attachments array<struct<kind:string,name:string,size_bytes:bigint>>, client string"
    )
    return spark.createDataFrame(rows, schema)


def test_feed_current_state(spark):
    cur = {r.msg_id: r for r in feed.feed_upsert_messages(feed_rows(spark)).collect()}
    assert set(cur) == {1, 3}
    assert (cur[1].version, cur[1].body, cur[1].edited) == (2, "hi there", True)
    assert (cur[3].n_attachments, cur[3].edited) == (0, False)
    text = {r.chat_id: r.text for r in feed.feed_to_messages(feed.feed_upsert_messages(feed_rows(spark))).collect()}
    assert text == {"r": "hi there", "s": "Yo"}


def test_feed_merge_any_order(spark):
    events = feed_rows(spark).withColumn("k", F.monotonically_increasing_id())
    want = sorted(feed.feed_upsert_messages(events.drop("k")).collect())
    for order in ("k", F.desc("k")):
        table = tempfile.mkdtemp(prefix="feed-state-") + "/t"
        rows = events.orderBy(order).collect()
        for i in range(0, len(rows), 2):
            batch = spark.createDataFrame(rows[i : i + 2], events.schema).drop("k")
            merge_feed_batch(spark, batch, table)
        merge_feed_batch(spark, spark.createDataFrame(rows[:3], events.schema).drop("k"), table)
        assert sorted(feed_state(spark, table).collect()) == want
