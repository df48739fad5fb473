"""Date sequences, token rules and word lists."""

import datetime as dt

import pytest

from helpers import lines_df, words_df
from palaver.operators import counts, ingest, spans, tokens
from palaver.sources.lexicon import load_lexicon, words_of

D = dt.date


def chat_of_dates(spark, dates):
    return ingest.assemble_messages(lines_df(spark, {"c": [f"{d}, 9:00 AM - A: hi" for d in dates]}))


@pytest.mark.parametrize(
    "dates, streak, silence",
    [
        (["1/1/16"], (1, D(2016, 1, 1), D(2016, 1, 1)), (1, None, None)),
        (["1/1/16", "1/1/16", "1/2/16"], (2, D(2016, 1, 1), D(2016, 1, 2)), (1, None, None)),
        (["1/1/16", "1/2/16", "1/5/16", "1/6/16", "1/9/16"], (2, D(2016, 1, 1), D(2016, 1, 2)), (3, D(2016, 1, 2), D(2016, 1, 5))),
        (["12/31/15", "1/1/16", "2/28/16", "2/29/16", "3/1/16"], (3, D(2016, 2, 28), D(2016, 3, 1)), (58, D(2016, 1, 1), D(2016, 2, 28))),
        (["1/1/16", "1/2/16", "1/1/16", "1/2/16"], (2, D(2016, 1, 1), D(2016, 1, 2)), (1, None, None)),
        (["1/1/16", "13/1/16", "1/10/16", "1/11/16"], (2, D(2016, 1, 10), D(2016, 1, 11)), (9, D(2016, 1, 1), D(2016, 1, 10))),
    ],
)
def test_streak_and_silence(spark, dates, streak, silence):
    m = chat_of_dates(spark, dates)
    s = spans.longest_streak(m).first()
    g = spans.longest_silence(m).first()
    assert (s.days, s.from_date, s.to_date) == streak
    assert (g.days, g.from_date, g.to_date) == silence


def test_no_dates_no_span_rows(spark):
    m = chat_of_dates(spark, ["2/30/16", "13/13/16"])
    assert spans.longest_streak(m).count() == 0
    assert spans.longest_silence(m).count() == 0
    assert spans.day_gaps(m).count() == 0


def test_gaps_count_calendar_days(spark):
    m = chat_of_dates(spark, ["12/30/15", "1/2/16", "2/28/16", "3/1/16"])
    gaps = [r.gap_days for r in spans.day_gaps(m).orderBy("msg_date").collect()]
    assert gaps == [3, 57, 2]


def msgs(spark, texts, sender="A"):
    return ingest.assemble_messages(lines_df(spark, {"c": [f"1/1/16, 9:00 AM - {sender}: {t}" for t in texts]}))


def test_tokens_keep_case_and_inner_newlines(spark):
    m = ingest.assemble_messages(lines_df(spark, {"c": ["1/1/16, 9:00 AM - A: meet at 10:30", "bring  <Media omitted> ok "]}))
    got = [(r.pos, r.token) for r in tokens.tokenize(m).orderBy("pos").collect()]
    assert got == [(1, "meet"), (2, "at"), (3, "10:30\nbring"), (7, "ok")]


def test_long_words_count_utf16_units(spark):
    m = msgs(spark, ["😂😂😂 fun😂 abcd abcde"])
    got = {r.token for r in tokens.top_long_words(m).collect()}
    assert got == {"😂😂😂", "fun😂", "abcde"}
    assert tokens.top_long_words(msgs(spark, ["a bb ccc dddd"])).count() == 0


def test_smileys_credit_the_last_one(spark):
    m = msgs(spark, ["😂😂😊", "fun😂", "👍", "😂\ufe0f", "😭 😭😭", "😂👍🏽"])
    got = {(r.smiley, r.n) for r in tokens.top_smileys(m).collect()}
    assert got == {("😊", 1), ("😭", 2)}
    newline = ingest.assemble_messages(lines_df(spark, {"c": ["1/1/16, 9:00 AM - A: 😂", "x"]}))
    assert tokens.top_smileys(newline).count() == 0


def test_flagged_words_are_exact(spark):
    lex = load_lexicon(words_df(spark, [("flagged", " gnarf\t"), ("flagged", "gnarf"), ("flagged", "Zorbit"), ("flagged", "")]))
    assert sorted(r.word for r in lex.collect()) == ["Zorbit", "gnarf"]
    m = msgs(spark, ["gnarf Gnarf gnarf! zorbit Zorbit gnarf"])
    got = {(r.token, r.n) for r in tokens.top_flagged_words(m, words_of(lex, "flagged")).collect()}
    assert got == {("gnarf", 2), ("Zorbit", 1)}


def test_sender_limit_and_full_sender_list(spark):
    lines = [f"1/1/16, 9:00 AM - P{i:02d}: hi" for i in range(51)]
    m = ingest.assemble_messages(lines_df(spark, {"c": lines}))
    assert counts.top_senders(m).count() == 50
    listed = counts.list_senders(m).orderBy("sender_no").collect()
    assert [r.sender_no for r in listed] == list(range(1, 52))
    assert listed[0].sender == "P00"


def test_media_counts_keep_zero(spark):
    m = msgs(spark, ["<Media omitted>", "x"], "A").unionByName(msgs(spark, ["y"], "B").withColumn("msg_no", ingest.F.lit(9).cast("long")))
    got = {(r.sender, r.n) for r in counts.media_counts(m, by_sender=True).collect()}
    assert got == {("A", 1), ("B", 0)}
