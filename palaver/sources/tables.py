"""Access to a folder that holds one Parquet dataset per table."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# No scheme, so the path is resolved by the cluster's default file system.
DEFAULT_SHARED_DIR = "/tmp/checkpoints"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs store tables, reports and streaming checkpoints under it, so that
    every executor sees them and they outlive a lost executor. Where the setting
    is missing, a folder on the cluster's default file system takes its place.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        sc.setCheckpointDir(DEFAULT_SHARED_DIR)
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def run_path(spark: SparkSession, name: str) -> str:
    """A path for one run alone, under the shared folder. Spark creates it on writing."""
    return f"{shared_dir(spark)}/palaver/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of this run and return the written table.

    Later steps read the files instead of computing the plan again, also after
    the loss of an executor.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for ``job`` run over the tables in ``source``.

    The same job over the same input always writes to the same place, so a
    rerun replaces its earlier output instead of adding to it.
    """
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/palaver/{job}/{tag}"
