"""The golden chat from lines to statistics and report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import GOLDEN, GOLDEN_LEXICON, lines_df, words_df
from palaver.config import NOTIFICATION_LABEL
from palaver.operators import counts, ingest
from palaver.plans.report import render_report
from palaver.plans.stats import chat_stats
from palaver.sources.lexicon import load_lexicon, words_of

D = dt.date


@pytest.fixture(scope="module")
def golden(spark):
    messages = ingest.assemble_messages(lines_df(spark, {"trip": GOLDEN})).cache()
    flagged = words_of(load_lexicon(words_df(spark, GOLDEN_LEXICON)), "flagged")
    stats = chat_stats(messages, flagged).cache()
    return messages, stats


def ranked(stats, stat, scope="chat", sender=None):
    rows = stats.where((F.col("stat") == stat) & (F.col("scope") == scope))
    rows = rows.where(F.col("sender").isNull() if sender is None else F.col("sender") == sender)
    return [(r["item"], r["n"]) for r in rows.orderBy("rank").collect()]


def span(stats, stat, scope="chat", sender=None):
    rows = stats.where((F.col("stat") == stat) & (F.col("scope") == scope))
    rows = rows.where(F.col("sender").isNull() if sender is None else F.col("sender") == sender).collect()
    return [(r["n"], r["from_date"], r["to_date"]) for r in rows]


def test_twelve_lines_make_ten_messages(golden):
    messages, _ = golden
    assert messages.count() == 10
    first = messages.where("msg_no = 1").first()
    assert (first.sender, first.kind, first.text) == (NOTIFICATION_LABEL, "notification", 'Ann created group "Trip"')
    plan = messages.where("msg_no = 5").first()
    assert plan.text == "plan: meet at 10:30\nbring snacks"


def test_counts(golden):
    _, s = golden
    assert ranked(s, "senders") == [("Ann", 5), ("Bo-Lin", 4), (NOTIFICATION_LABEL, 1)]
    assert ranked(s, "media") == [(None, 1)]
    assert ranked(s, "dates") == [("1/1/16", 3), ("1/11/16", 2), ("1/3/16", 2), ("1/10/16", 1), ("1/18/16", 1)]
    assert ranked(s, "times") == [("9:05 AM", 4), ("7:00 AM", 2), ("6:15 PM", 1), ("8:30 PM", 1), ("8:31 PM", 1)]
    assert ranked(s, "texts") == [
        ("hello world", 2),
        ("ok", 2),
        ('Ann created group "Trip"', 1),
        ("Hello  world 😂", 1),
        ("hello Ann 😂", 1),
    ]


def test_words(golden):
    _, s = golden
    assert ranked(s, "words") == [("hello", 3), ("world", 3), ("Ann", 2), ("ok", 2), ("😂", 2)]
    assert ranked(s, "long_words") == [
        ("hello", 3),
        ("world", 3),
        ('"Trip"', 1),
        ("10:30\nbring", 1),
        ("Hello", 1),
        ("created", 1),
        ("fun😂", 1),
        ("group", 1),
        ("plan:", 1),
        ("snacks", 1),
    ]
    assert ranked(s, "flagged_words") == [("darn", 1)]
    assert ranked(s, "smileys") == [("😂", 2), ("😊", 1)]


def test_spans(golden):
    _, s = golden
    assert span(s, "streak") == [(3, D(2016, 1, 1), D(2016, 1, 3))]
    assert span(s, "silence") == [(7, D(2016, 1, 3), D(2016, 1, 10))]
    assert span(s, "streak", "sender", "Ann") == [(3, D(2016, 1, 1), D(2016, 1, 3))]
    assert span(s, "silence", "sender", "Ann") == [(7, D(2016, 1, 3), D(2016, 1, 10))]
    assert span(s, "streak", "sender", "Bo-Lin") == [(1, D(2016, 1, 1), D(2016, 1, 1))]
    assert span(s, "silence", "sender", "Bo-Lin") == [(8, D(2016, 1, 3), D(2016, 1, 11))]
    assert span(s, "streak", "sender", NOTIFICATION_LABEL) == []
    assert span(s, "silence", "sender", NOTIFICATION_LABEL) == []


def test_sender_scope(golden):
    _, s = golden
    assert ranked(s, "media", "sender", "Ann") == [(None, 1)]
    assert ranked(s, "media", "sender", "Bo-Lin") == [(None, 0)]
    assert ranked(s, "senders", "sender", "Bo-Lin") == [("Bo-Lin", 4)]
    assert ranked(s, "words", "sender", "Ann") == [("hello", 2), ("ok", 2), ("world", 2)]
    notif = {r.stat for r in s.where(F.col("sender") == NOTIFICATION_LABEL).collect()}
    assert notif == {"senders", "media", "dates", "times", "texts", "words", "long_words"}


def test_report_order(spark, golden):
    messages, stats = golden
    report = render_report(stats, counts.list_senders(messages)).orderBy("line_no").collect()
    lines = [r.line for r in report]
    assert lines[0] == "ALL STATS"
    blocks = [i for i, line in enumerate(lines) if line.startswith("Stats of ") or line == "ALL STATS"]
    assert [lines[i] for i in blocks] == ["ALL STATS", "Stats of Ann", "Stats of Bo-Lin", f"Stats of {NOTIFICATION_LABEL}"]
    assert lines[1] == "Senders (sender, messages):"
    assert "(Ann,5)" in lines and "(darn, 1)" in lines
    notif_block = lines[blocks[3]:]
    assert not any(line.startswith("Longest") for line in notif_block)
    assert [r.line_no for r in report] == list(range(1, len(report) + 1))


def test_huge_chats_have_the_same_statistics(spark, golden, monkeypatch):
    messages, stats = golden
    monkeypatch.setattr("palaver.plans.stats.CHAT_IN_TASK", 3)
    flagged = words_of(load_lexicon(words_df(spark, GOLDEN_LEXICON)), "flagged")
    assert sorted(map(str, chat_stats(messages, flagged).collect())) == sorted(map(str, stats.collect()))


def test_messages_without_text_count_for_their_sender(spark, golden):
    messages, _ = golden
    flagged = words_df(spark, []).select("word")
    silent = messages.where("sender = 'Ann'").withColumn("text", F.lit(None).cast("string"))
    assert ranked(chat_stats(silent, flagged), "senders") == [("Ann", 5)]
