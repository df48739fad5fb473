"""Block-wise sequence helpers equal plain whole-group windows."""

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from palaver.functions.ordered import block_of, gap_sessions, previous_values, running_sum
from palaver.functions.stats import exact_median


def sample(spark, n=500, groups=3, seed=3):
    rnd = random.Random(seed)
    rows = [(f"g{rnd.randrange(groups)}", i * 3 + rnd.randrange(3), rnd.randrange(2), rnd.choice("abc")) for i in range(n)]
    return spark.createDataFrame(rows, "g string, o long, v int, s string")


def test_running_sum_matches_window(spark):
    df = sample(spark)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("acc", F.sum("v").over(w).cast("long"))
    for size in (1, 7, 64, 10_000):
        got = running_sum(df, ["g"], ["o"], F.col("v"), "acc", block_of("o", size))
        assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_previous_values_matches_lag(spark):
    df = sample(spark).where("v = 1")
    w = Window.partitionBy("g").orderBy("o")
    want = df.withColumn("prev_s", F.lag("s").over(w)).withColumn("prev_o", F.lag("o").over(w))
    for size in (1, 5, 50, 10_000):
        got = previous_values(df, ["g"], ["o"], ["s", "o"], block_of("o", size))
        assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_exact_median(spark):
    rnd = random.Random(5)
    rows = [(k, float(rnd.randrange(40))) for k in range(4) for _ in range(rnd.randrange(1, 30))]
    df = spark.createDataFrame(rows, "k int, x double")
    got = {r.k: r.median for r in exact_median(df, ["k"], "x").collect()}
    for k in range(4):
        xs = [x for kk, x in rows if kk == k]
        assert got[k] == float(np.median(xs))


def test_gap_sessions_match_two_pass(spark):
    rnd = random.Random(11)
    rows = []
    for g in ("a", "b"):
        t = 0
        for i in range(300):
            t += rnd.choice([10, 30, 200, 4000, -50])
            rows.append((g, i, t))
    df = spark.createDataFrame(rows, "g string, o long, t long").withColumn("ts", F.timestamp_seconds("t"))
    w = Window.partitionBy("g").orderBy("o")
    start = F.lag("ts").over(w).isNull() | (F.timestamp_diff("SECOND", F.lag("ts").over(w), F.col("ts")) > 100)
    want = df.withColumn("s", start.cast("int")).withColumn(
        "session_no", F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long")
    ).select("g", "o", "session_no")
    for size in (1, 7, 64, 10_000):
        got = gap_sessions(df, ["g"], ["o"], "ts", 100, block_of("o", size)).select("g", "o", "session_no")
        assert sorted(got.collect()) == sorted(want.collect())
