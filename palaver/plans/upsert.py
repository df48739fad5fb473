"""Keyed merge into a stored table without a table format that has MERGE.

The table is split into ``bucket`` folders by a hash of its key or by day. A batch
touches only the buckets of its keys: those buckets are read, combined with
the batch, reduced to one winner per key and written back with dynamic
partition overwrite. The merged rows are stored first, so the write
never reads the files it replaces. Every reduction is a per-key maximum, so
merging batches in any order, or one batch twice, gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.sources.tables import stored

DEFAULT_BUCKETS = 64


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_into(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: Sequence[str],
    reduce: Callable[[DataFrame], DataFrame],
    buckets: int = DEFAULT_BUCKETS,
    bucket: Column | None = None,
) -> None:
    """Merge ``batch`` into the table at ``path``.

    ``reduce`` turns the union of stored and new rows of the touched buckets
    into the rows to keep; it must be idempotent and order-independent. ``bucket``, a
    whole number that is the same in all rows of a key, takes the place of the hash:
    with the day of an event, a batch rewrites only the days it reaches.
    """
    new = batch.withColumn("bucket", key_bucket(keys, buckets) if bucket is None else bucket)
    old = _existing(spark, path)
    if old is not None:
        touched = new.select("bucket").distinct()
        combined = old.join(touched, "bucket", "left_semi").unionByName(new)
    else:
        combined = new
    merged = stored(reduce(combined), "merged-buckets")
    (
        merged.hint("rebalance", F.col("bucket"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("bucket")
