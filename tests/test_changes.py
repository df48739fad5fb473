"""Periods of activity against a search through all divisions."""

import datetime as dt
import itertools
import math

import numpy as np

from palaver.operators.changes import activity_changes, steady_periods


def all_divisions(counts, min_days, penalty):
    days = len(counts)
    noise = sum((a - b) ** 2 for a, b in itertools.pairwise(counts)) / (days - 1) / 2
    best = None
    for n in range(days // min_days):
        for cuts in itertools.combinations(range(1, days), n):
            bounds = [0, *cuts, days]
            if min(b - a for a, b in itertools.pairwise(bounds)) < min_days:
                continue
            cost = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in (counts[a:b] for a, b in itertools.pairwise(bounds)))
            key = (round(cost + n * penalty * noise * math.log(days), 6), n, cuts)
            best = min(best or key, key)
    return [0, *best[2]]


def test_equals_a_search_through_all_divisions():
    rng = np.random.default_rng(2)
    for _ in range(150):
        counts = np.concatenate([rng.poisson(level, rng.integers(3, 9)) for level in rng.choice([0, 1, 8, 20], 3)])
        if len(counts) >= 6:
            assert steady_periods(counts, 3, 1.0) == all_divisions(counts.tolist(), 3, 1.0)


def test_planted_and_flat_series(spark):
    first = dt.date(2024, 1, 1)
    planted = [(2, 1)[i % 2] for i in range(30)] + [(20, 21)[i % 2] for i in range(20)]
    rows = [("planted", first + dt.timedelta(i), n) for i, n in enumerate(planted)]
    rows += [("flat", first + dt.timedelta(i), 5) for i in range(40)] + [("short", first, 1), ("short", first + dt.timedelta(12), 90)]
    daily = spark.createDataFrame(rows, "chat_id string, msg_date date, n_messages long")
    got = sorted(tuple(r) for r in activity_changes(daily).collect())
    assert got == [
        ("flat", first, first + dt.timedelta(39), 200, 5.0),
        ("planted", first, first + dt.timedelta(29), 45, 1.5),
        ("planted", first + dt.timedelta(30), first + dt.timedelta(49), 410, 20.5),
        ("short", first, first + dt.timedelta(12), 91, 7.0),
    ]
