"""Approximate statistics stay within their stated error bounds."""

import pytest
from pyspark.sql import functions as F

from palaver.config import MEDIA_PLACEHOLDER
from palaver.operators import sketches, tokens
from palaver.plans import jobs


@pytest.fixture(scope="module")
def messages(spark, sf001):
    return jobs.messages_of(spark, sf001).cache()


def test_distinct_words_within_bounds(messages):
    exact = tokens.tokenize(messages).groupBy("chat_id").agg(F.count_distinct("token").alias("d"))
    est = sketches.approx_distinct_words(messages)
    rows = exact.join(est, "chat_id").collect()
    assert len(rows) == exact.count() == est.count()
    errors = [abs(r.est_distinct - r.d) / r.d for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_length_quantiles_within_rank_error(messages):
    written = messages.where((F.col("kind") == "message") & (F.col("text") != MEDIA_PLACEHOLDER))
    lengths = {}
    for r in written.select("chat_id", F.length("text").alias("len")).collect():
        lengths.setdefault(r.chat_id, []).append(r.len)
    for r in sketches.approx_length_quantiles(messages).collect():
        xs = sorted(lengths[r.chat_id])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            lo, hi = int((q - 0.01) * n) - 1, int((q + 0.01) * n) + 1
            ranks = [i for i, x in enumerate(xs, start=1) if x == v]
            assert any(lo <= i <= hi for i in ranks), (r.chat_id, q, v)


def test_heavy_hitters_guarantee(messages):
    phi, eps = 0.001, 0.0001
    counts = tokens.tokenize(messages).groupBy("token").agg(F.count(F.lit(1)).alias("f"))
    total = counts.agg(F.sum("f")).first()[0]
    exact = {r.token: r.f for r in counts.collect()}
    got = {r.token: r.est_n for r in sketches.approx_corpus_heavy_hitters(messages.repartition(7), phi, eps).collect()}
    must = {t for t, f in exact.items() if f >= phi * total}
    assert must <= set(got)
    for t, est in got.items():
        assert exact[t] >= (phi - eps) * total
        assert exact[t] - eps * total <= est <= exact[t]
