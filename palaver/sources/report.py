"""Report sink: one UTF-8 text file per chat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.sources.tables import stored


def report_key(chat_id) -> F.Column:
    """Short folder-safe id of a chat: the first 20 hex digits of its SHA-256."""
    return F.substring(F.sha2(chat_id, 256), 1, 20)


def write_report(report: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store ``report`` (chat_id, line_no, line) as one text file per chat.

    Files land in ``<path>/text/chat=<key>/``; ``<path>/index`` maps each key
    back to its chat_id. Rows are clustered by chat and sorted by line_no
    before the write, so each file reads back in report order.
    """
    keyed = stored(report.withColumn("chat", report_key(F.col("chat_id"))), "report-lines")
    (
        keyed.repartition("chat")
        .sortWithinPartitions("chat", "line_no")
        .select("chat", "line")
        .write.mode(mode)
        .partitionBy("chat")
        .option("encoding", "UTF-8")
        .text(f"{path}/text")
    )
    keyed.select("chat", "chat_id").distinct().write.mode(mode).parquet(f"{path}/index")


def read_report(spark, path: str) -> DataFrame:
    """Read reports back as (chat_id, line) in file order per chat."""
    text = spark.read.text(f"{path}/text").select(
        F.col("chat"), F.col("value").alias("line"), F.monotonically_increasing_id().alias("pos")
    )
    index = spark.read.parquet(f"{path}/index")
    return text.join(index, "chat", "inner").select("chat_id", "pos", "line")
