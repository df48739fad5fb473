"""Influence against a direct solution of its equations."""

from collections import defaultdict

import numpy as np
import pytest

from helpers import lines_df
from palaver.operators import ingest, timeline
from palaver.operators.influence import DAMPING, reply_influence
from palaver.plans import jobs


def solved(people, transitions):
    """The equations of one chat solved as a whole, with those who answer nobody spread evenly."""
    place = {p: i for i, p in enumerate(people)}
    n = len(people)
    m = np.full((n, n), 1 / n)
    given = defaultdict(int)
    for t in transitions:
        given[t.to_sender] += t.n
    for p in given:
        m[place[p]] = 0
    for t in transitions:
        m[place[t.to_sender], place[t.from_sender]] = t.n / given[t.to_sender]
    return dict(zip(people, np.linalg.solve(np.eye(n) - DAMPING * m.T, np.full(n, (1 - DAMPING) / n)), strict=True))


def check(result, messages, transitions):
    people, pairs = defaultdict(set), defaultdict(list)
    for r in messages.where("kind = 'message'").select("chat_id", "sender").distinct().collect():
        people[r.chat_id].add(r.sender)
    for t in transitions.collect():
        pairs[t.chat_id].append(t)
    got = defaultdict(dict)
    for r in result.collect():
        got[r.chat_id][r.sender] = r.influence
    assert set(got) == set(people)
    for chat, names in people.items():
        assert got[chat] == pytest.approx(solved(sorted(names), pairs[chat]), rel=1e-4)


def test_small_chats(spark):
    # Made-up chats: one person alone, two in turn, and one whom all others answer.
    say = lambda names: [f"1/1/16, 9:00 AM - {n}: hi" for n in names]
    chats = {"alone": say("AA"), "pair": say("ABAB"), "star": say("ABACADAEA"), "last": say("ABC")}
    messages = ingest.assemble_messages(lines_df(spark, chats))
    transitions = timeline.reply_transitions(messages)
    result = reply_influence(messages, transitions)
    check(result, messages, transitions)
    # the pair and the star are too large for a task of five rows
    check(reply_influence(messages, transitions, rows_in_a_task=5), messages, transitions)
    star = {r.sender: r.influence for r in result.where("chat_id = 'star'").collect()}
    assert star["A"] == max(star.values()) and sum(star.values()) == pytest.approx(1)
    assert reply_influence(messages.where("false"), transitions.where("false")).count() == 0


def test_test_tables(spark, sf0001):
    messages = jobs.messages_of(spark, sf0001)
    check(jobs.reply_influence(spark, sf0001), messages, timeline.reply_transitions(messages))
