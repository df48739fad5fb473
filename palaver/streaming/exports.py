"""Ingest export files as they land.

A micro-batch is assembled on its own, so it must hold whole chats. A run without
``max_files_per_trigger`` takes all new files in one micro-batch, and the lines of a
huge chat may then be spread over many files; with it, each file must hold whole
chats. Every micro-batch is written to its
own ``batch_id`` folder with dynamic partition overwrite: a batch replayed
after a failure rewrites exactly its own output, and the file source's
checkpoint makes sure each file is taken once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from palaver.operators.counts import daily_activity
from palaver.operators.ingest import MESSAGE_COLUMNS, assemble_messages

LINE_SCHEMA = StructType(
    [
        StructField("chat_id", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _run(spark, landing, checkpoint, handler, max_files_per_trigger):
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_ingest_exports(
    spark: SparkSession,
    landing: str,
    files: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every export file landed in ``landing`` that the checkpoint has
    not seen yet, appending its messages to the table at ``table``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(assemble_messages(batch, files), table, batch_id)

    _run(spark, landing, checkpoint, handle, max_files_per_trigger)


def stream_daily_activity(
    spark: SparkSession,
    landing: str,
    files: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep per-chat daily counts up to date as export files land."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(daily_activity(assemble_messages(batch, files)), table, batch_id)

    _run(spark, landing, checkpoint, handle, max_files_per_trigger)


def read_stream_table(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table).drop("batch_id")
    return df.select(*(columns or df.columns))


def read_streamed_messages(spark: SparkSession, table: str) -> DataFrame:
    return read_stream_table(spark, table, MESSAGE_COLUMNS)
