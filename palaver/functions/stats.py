"""Aggregates that stay exact without holding a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median", weight: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of
    the two middle values for an even count.

    The values are first reduced to a histogram (group, value, count) with a
    partial aggregate, so a group with a billion rows costs one row per
    distinct value; the middle positions are then found by a running count
    over the histogram. ``weight`` tells how often a row counts. Columns: keys, out.
    """
    keys = list(keys)
    hist = df.groupBy(*keys, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("__c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = Window.partitionBy(*keys)
    h = (
        hist.withColumn("__hi", F.sum("__c").over(w))
        .withColumn("__n", F.sum("__c").over(g))
        .withColumn("__lo", F.col("__hi") - F.col("__c") + 1)
    )
    lo_pos = F.floor((F.col("__n") + 1) / 2)
    hi_pos = F.floor(F.col("__n") / 2) + 1
    covers_lo = (F.col("__lo") <= lo_pos) & (lo_pos <= F.col("__hi"))
    covers_hi = (F.col("__lo") <= hi_pos) & (hi_pos <= F.col("__hi"))
    return h.groupBy(*keys).agg(
        (
            (F.max(F.when(covers_lo, F.col(value))) + F.max(F.when(covers_hi, F.col(value)))) / 2.0
        ).alias(out)
    )
