"""Header grammar, continuation lines and date parsing."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import files_df, lines_df
from palaver.config import NOTIFICATION_LABEL as L
from palaver.operators import ingest

U = "unavailable"

CASES = [
    ("1/2/16, 9:05 PM - Ann: hi", "message", "9:05 PM", "Ann", "hi"),
    ("1/2/16, 21:05 - Bo-Lin: a: b - c", "message", "21:05", "Bo-Lin", "a: b - c"),
    ("1/2/16, 9:05 PM - Ann left", "notification", "9:05 PM", L, "Ann left"),
    ('1/2/16, 9:05 PM - Ann changed the subject to "a: b"', "message", "9:05 PM", 'Ann changed the subject to "a', 'b"'),
    ("1/2/16, 9:05 PM - Ann:", "notification", "9:05 PM", L, "Ann"),
    ("1/2/16, 9:05 PM - Ann: ", "message", "9:05 PM", "Ann", ""),
    ("1/2/16, 9:05 PM - ", "notification", "9:05 PM", L, U),
    ("1/2/16, 9:05 PM -", "malformed", "9:05 PM", U, U),
    ("1/2/16, see you then", "malformed", "see you then", U, U),
    ("1/2/16,", "malformed", U, U, U),
    ("1/2/16,-", "malformed", "", U, U),
    ("1/2/16, 9:05:33 PM - Ann: hi", "message", "9:05:33 PM", "Ann", "hi"),
    ("1/2/16, 21.05 - Ann: hi", "message", "21.05", "Ann", "hi"),
]

NOT_HEADERS = ["1/2/2016, 9:05 PM - Ann: hi", "[1/2/16, 9:05:33 PM] Ann: hi", " 1/2/16, x", ""]


def test_header_fields(spark):
    lines = lines_df(spark, {"c": [c[0] for c in CASES]})
    got = {r.line_no: r for r in ingest.parse_headers(lines).collect()}
    for i, (line, kind, time_raw, sender, body) in enumerate(CASES, start=1):
        r = got[i]
        assert (r.kind, r.time_raw, r.sender, r.body) == (kind, time_raw, sender, body), line
    assert got[10].date_raw == U and got[1].date_raw == "1/2/16"


def test_not_headers_and_odd_headers(spark):
    odd = ["13/1/24,", "1/2/16, hi there", "\ufeff1/2/16, 9:05 PM - Ann: hi", "1/2/16,\u0085x\u2028y"]
    lines = lines_df(spark, {"c": NOT_HEADERS + odd})
    flags = [r.is_header for r in ingest.classify_lines(lines).orderBy("line_no").collect()]
    assert flags == [False] * len(NOT_HEADERS) + [True] * len(odd)
    bom = ingest.classify_lines(lines).where("line_no = 7").first().line
    assert bom == "1/2/16, 9:05 PM - Ann: hi"


def test_continuations_and_preamble(spark):
    chat = [
        "preamble line",
        "1/2/16, 9:05 PM - Ann: <Media omitted>",
        "",
        "1/2/16, 9:06 PM - Ann: <Media omitted>",
        "3/4/24, the plan is",
        "1/2/16, 9:07 PM - Bo: x",
        "  indented  ",
        "",
    ]
    m = ingest.assemble_messages(lines_df(spark, {"c": chat, "no header": ["just text", "more"]}))
    rows = m.orderBy("msg_no").collect()
    assert [r.msg_no for r in rows] == [1, 2, 3, 4]
    assert rows[0].text == "<Media omitted>\n"
    assert rows[1].text == "<Media omitted>"
    assert rows[2].kind == "malformed" and rows[2].time_raw == "the plan is"
    assert rows[3].text == "x\n  indented  \n"
    assert {r.chat_id for r in rows} == {"c"}


def test_two_files_stay_apart(spark):
    lines = lines_df(spark, {"a": ["1/1/16, 9:00 AM - A: one"], "b": ["orphan", "1/1/16, 9:00 AM - B: two"]})
    rows = ingest.assemble_messages(lines).orderBy("chat_id").collect()
    assert [(r.chat_id, r.msg_no, r.text) for r in rows] == [("a", 1, "one"), ("b", 1, "two")]


def test_date_order_and_bad_dates(spark):
    chats = {
        "us": ["2/30/24, 9:00 AM - A: x", "12/31/15, 9:00 AM - A: y", "2/29/24, 9:00 AM - A: z", "13/1/24, 9:00 AM - A: w"],
        "eu": ["13/1/24, 9:00 - A: x", "1/13/24, 9:00 - A: y", "29/2/24, 9:00 - A: z"],
        "unknown": ["1/2/24, 9:00 - A: x"],
    }
    files = files_df(
        spark,
        [("us", 1, "us", False, None, dt.datetime(2024, 1, 1), None), ("eu", 1, "eu", True, "d/M/yy", dt.datetime(2024, 1, 1), None)],
    )
    m = ingest.assemble_messages(lines_df(spark, chats), files)
    got = {(r.chat_id, r.msg_no): r.msg_date for r in m.collect()}
    assert got[("us", 1)] is None
    assert got[("us", 2)] == dt.date(2015, 12, 31)
    assert got[("us", 3)] == dt.date(2024, 2, 29)
    assert got[("us", 4)] is None
    assert got[("eu", 1)] == dt.date(2024, 1, 13)
    assert got[("eu", 2)] is None
    assert got[("eu", 3)] == dt.date(2024, 2, 29)
    assert got[("unknown", 1)] == dt.date(2024, 1, 2)


def test_small_blocks_give_the_same_messages(spark):
    lines = lines_df(spark, {"c": ["x"] + [f"1/{1 + i % 28}/16, 9:0{i % 10} AM - P{i % 3}: m{i}" if i % 4 else f"cont {i}" for i in range(60)]})
    big = ingest.assemble_messages(lines)
    small = ingest.assemble_messages(lines, block_size=5)
    assert sorted(big.collect()) == sorted(small.collect())
    assert big.agg(F.max("msg_no")).first()[0] == big.count()


def test_message_spanning_many_blocks(spark):
    chat = ["preamble", "pre 2", "1/1/16, 9:00 AM - A: start"] + [f"line {i}" for i in range(12)] + [
        "1/1/16, 9:01 AM - B: next",
        "1/1/16, 9:02 AM - A: last",
        "tail",
    ]
    lines = lines_df(spark, {"c": chat, "d": ["1/1/16, 9:00 AM - C: only"]})
    want = sorted(ingest.assemble_messages(lines).collect())
    for size in (1, 2, 3, 4):
        got = sorted(ingest.assemble_messages(lines, block_size=size).collect())
        assert got == want
    texts = {(r.chat_id, r.msg_no): r.text for r in want}
    assert texts[("c", 1)] == "start\n" + "\n".join(f"line {i}" for i in range(12))
    assert texts[("c", 3)] == "last\ntail"
    assert len(want) == 4
