"""Topics have the promised shape; windowed stream counts equal a brute force."""

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from palaver.plans import jobs
from palaver.streaming.feed import stream_windowed_post_counts

SCHEMA = (
    "msg_id long, version int, op string, room_id string, sender string, sent_at timestamp, event_at timestamp, "
    "received_at timestamp, body string, attachments array<struct<kind:string,name:string,size_bytes:bigint>>, client string"
)


def test_topics_shape(spark, sf001):
    topics = jobs.chat_topics_lda(spark, sf001).collect()
    groups = {r.chat_id for r in jobs.files_of(spark, sf001).where("is_group").collect()}
    assert topics and {r.chat_id for r in topics} <= groups
    per_chat = Counter(r.chat_id for r in topics)
    assert max(per_chat.values()) <= 3
    for r in topics:
        assert 0.0 <= r.weight <= 1.0 and 1 <= r.topic_rank <= 3 and len(r.terms) == 8


def test_windowed_counts_equal_brute_force(spark):
    # Made-up posts: three rooms, a re-delivered copy and an edit that must not count.
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(240):
        t = base + dt.timedelta(minutes=7 * i)
        rows.append((i, 1, "post", f"r{i % 3}", "A", t, t, t, "x", None, "web"))
    rows.append((5, 1, "post", "r2", "A", rows[5][5], rows[5][5], rows[5][5], "x", None, "web"))
    rows.append((6, 2, "edit", "r0", "A", rows[6][5], rows[6][5], rows[6][5], "y", None, "web"))
    events = spark.createDataFrame(rows, SCHEMA)
    run = tempfile.mkdtemp(prefix="windows-")
    stamp = F.unix_micros("event_at")
    lo, hi = events.agg(F.min(stamp), F.max(stamp)).first()
    slot = F.floor((stamp - F.lit(lo)) * 3 / F.lit(hi - lo + 1))
    for i in range(3):
        events.where(slot == i).coalesce(1).write.mode("append").parquet(f"{run}/landing")
    stream_windowed_post_counts(spark, f"{run}/landing", events.schema, f"{run}/out", f"{run}/ck", "1 hour", "1 hour", 1)
    got = {(r.room_id, r.window_start): r.n_posts for r in spark.read.parquet(f"{run}/out").collect()}
    watermark = max(r[6] for r in rows) - dt.timedelta(hours=1)
    want = Counter()
    posts = {(r[0], r[1], r[3], r[6]) for r in rows if r[2] == "post"}
    for _msg_id, _version, room, t in posts:
        start = t.replace(minute=0, second=0, microsecond=0)
        if start + dt.timedelta(hours=1) <= watermark:
            want[(room, start)] += 1
    assert got == dict(want)
