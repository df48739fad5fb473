"""Chat export text files as rows of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.functions.ordered import running_sum
from palaver.functions.text import drop_leading_bom


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read every text file under ``path`` into (file_path, line_no, line).

    ``line_no`` counts the lines of each file from 1 in file order, even when
    a large file is read in several splits: each split is numbered on its own
    and offset by the line counts of the splits before it. Lines end with LF
    or CRLF, which is not part of ``line``; a CR elsewhere is ordinary text. A
    byte-order mark opening a file is dropped.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("pos"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    numbered = running_sum(raw, ["file_path"], ["block_start", "pos"], F.lit(1), "line_no", F.col("block_start"))
    line = F.when(F.col("line_no") == 1, drop_leading_bom(F.col("line"))).otherwise(F.col("line"))
    return numbered.select("file_path", "line_no", line.alias("line"))
