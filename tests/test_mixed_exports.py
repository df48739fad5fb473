"""Exports with bracketed headers beside dashed ones."""

import datetime as dt

from helpers import files_df, lines_df
from palaver.operators import ingest

# Made-up lines of one bracketed and one dashed file.
CHATS = {
    "new": [
        "\ufeff[1/2/24, 9:05:10 PM] Ann: hi: there",
        "second line",
        "[1/2/24, 9:06:00 PM] Ann left",
        "1/3/24, 9:00 AM - Bob: dashed",
        "[1/4/24, 10-15] Bob - B: a-b",
        "[1/5/24, 8:00]",
        "[1/6/24, no end",
    ],
    "old": ["[1/1/24, 8:00] Ann: before", "1/1/24, 9:00 AM - Ann: one", "[1/1/24, 9:00] Bob: text", "1/2/24, 9:00 AM - Bob: two"],
}


def test_both_layouts(spark):
    lines = lines_df(spark, CHATS)
    files = files_df(spark, [("new", 1, "new", True, "d/M/yy", None, "phone")])
    for block_size in (2, 1 << 20):
        rows = ingest.assemble_mixed_messages(lines, files, block_size=block_size).collect()
        got = {(r.chat_id, r.msg_no): tuple(r)[2:] for r in rows}
        assert len(rows) == 7 and got == {
            ("new", 1): ("1/2/24", "9:05:10 PM", "Ann", "hi: there\nsecond line", "message", dt.date(2024, 2, 1), "bracketed"),
            ("new", 2): ("1/2/24", "9:06:00 PM", "Whatsapp Notification", "Ann left", "notification", dt.date(2024, 2, 1), "bracketed"),
            ("new", 3): ("1/3/24", "9:00 AM", "Bob", "dashed", "message", dt.date(2024, 3, 1), "bracketed"),
            ("new", 4): ("1/4/24", "10-15", "Bob - B", "a-b", "message", dt.date(2024, 4, 1), "bracketed"),
            ("new", 5): ("1/5/24", "8:00", "unavailable", "unavailable\n[1/6/24, no end", "malformed", dt.date(2024, 5, 1), "bracketed"),
            ("old", 1): ("1/1/24", "9:00 AM", "Ann", "one\n[1/1/24, 9:00] Bob: text", "message", dt.date(2024, 1, 1), "dashed"),
            ("old", 2): ("1/2/24", "9:00 AM", "Bob", "two", "message", dt.date(2024, 1, 2), "dashed"),
        }


def test_dashed_files_are_read_as_before(spark, sf0001):
    lines, files = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("export_lines", "export_files"))
    dashed = ingest.assemble_mixed_messages(lines, files).where("layout = 'dashed'").drop("layout")
    plain = ingest.assemble_messages(lines, files).join(dashed.select("chat_id").distinct(), "chat_id", "left_semi")
    assert dashed.exceptAll(plain).isEmpty() and plain.exceptAll(dashed).isEmpty() and not dashed.isEmpty()
