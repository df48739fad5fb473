"""Approximate statistics with bounded memory per task.

* Vocabulary size per chat: HyperLogLog++ (``approx_count_distinct``).
* Length quantiles per chat: Greenwald-Khanna sketches (``percentile_approx``).
* Corpus heavy hitters: a Misra-Gries summary per partition, built in pandas
  inside ``mapInPandas`` with at most ceil(1/eps) counters, then summed by
  token across partitions. Summed summaries undercount a token by at most
  eps * N, so keeping estimates of at least (phi - eps) * N reports every
  token with frequency >= phi * N and none below (phi - eps) * N.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.config import MEDIA_PLACEHOLDER
from palaver.operators.tokens import tokenize
from palaver.sources.tables import stored


def approx_distinct_words(messages: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated number of distinct tokens per chat. Columns: chat_id, est_distinct."""
    return (
        tokenize(messages)
        .groupBy("chat_id")
        .agg(F.approx_count_distinct("token", rsd).cast("double").alias("est_distinct"))
    )


def approx_length_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of written message length per chat.

    Columns: chat_id, n, p50, p90, p99.
    """
    written = messages.where((F.col("kind") == "message") & (F.col("text") != F.lit(MEDIA_PLACEHOLDER)))
    q = F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], accuracy)
    return (
        written.groupBy("chat_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "chat_id",
            "n",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def _misra_gries(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            counts = batch["token"].value_counts()
            total += int(counts.sum())
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({"token": summary.index.astype(object), "n": summary.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"token": [None], "n": [total]})], ignore_index=True)

    return summarize


def approx_corpus_heavy_hitters(messages: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Tokens making up at least ``phi`` of all token occurrences, found in
    one pass with ceil(1/eps) counters per task. The summaries are stored, as
    both the total and the result are read from them. Columns: token, est_n.
    """
    capacity = math.ceil(1.0 / eps)
    toks = tokenize(messages).select("token")
    summaries = toks.mapInPandas(_misra_gries(capacity), "token string, n long")
    totals = summaries.groupBy("token").agg(F.sum("n").cast("long").alias("est_n"))
    totals = stored(totals, "token-summaries")
    corpus = totals.where(F.col("token").isNull()).select(F.sum("est_n")).scalar()
    return totals.where(F.col("token").isNotNull() & (F.col("est_n") >= F.lit(phi - eps) * corpus)).select(
        "token", "est_n"
    )
