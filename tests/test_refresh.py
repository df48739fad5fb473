"""Statistics that grow batch by batch equal those computed at once."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import files_df, lines_df, words_df
from palaver.operators.ingest import assemble_mixed_messages
from palaver.plans import refresh
from palaver.plans.stats import chat_stats

# Made-up exports: "Trip" was exported three times, the last time without any header.
CHATS = {
    "a1": ["1/1/16, 9:00 AM - Ann: hello darn", "1/2/16, 9:00 AM - Bo: ok"],
    "a2": ["1/1/16, 9:00 AM - Ann: hello darn", "1/2/16, 9:00 AM - Bo: ok", "1/3/16, 9:00 AM - Bo: ok ok"],
    "b1": ["[1/1/16, 9:00 AM] Cy: hi"],
    "c1": ["1/5/16, 9:00 AM - Di: one", "more"],
    "c2": ["nothing that can be read"],
    "stray": ["1/1/16, 9:00 AM - Ed: not in the catalog"],
}
FILES = [
    ("a1", 1, "Trip", True, None, dt.datetime(2024, 1, 1), None),
    ("a2", 1, "Trip", True, None, dt.datetime(2024, 2, 1), None),
    ("b1", 2, "Trip", True, None, dt.datetime(2024, 1, 1), None),
    ("c1", 2, "Quiet", True, None, dt.datetime(2024, 1, 1), None),
    ("c2", 2, "Quiet", True, None, dt.datetime(2024, 3, 1), None),
]


def run(spark, table, name, chats):
    files = files_df(spark, [f for f in FILES if f[0] in chats])
    refresh.refresh_chat_stats(spark, table, name, lines_df(spark, {c: CHATS[c] for c in chats}), files, words_df(spark, [("flagged", "darn")]))


def test_only_newer_files_are_computed(spark):
    table = tempfile.mkdtemp(prefix="chat-stats-") + "/t"
    run(spark, table, "first", ["a2", "b1"])
    offered = files_df(spark, [f for f in FILES if f[0] in ("a1", "b1", "c1")])
    assert [r.chat_id for r in refresh.newer_exports(spark, table, "second", offered).collect()] == ["c1"]
    # a repeated batch does not count as known to itself
    assert refresh.newer_exports(spark, table, "first", offered.where(F.col("chat_id") == "b1")).count() == 1
