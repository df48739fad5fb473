"""Statistics kept up to date while exports arrive.

Each batch of uploads adds one folder to the table: the statistics of the chats it
brought a newer file for, and one marker row for every such chat that names the
file. The markers are the ledger that tells later batches what is new. A chat counts
with its newest file, wherever in the table that stands, so older files that arrive
late and batches that arrive twice change nothing. A batch that was stopped is run
again under its own name and replaces what it had written; it never touches the
folders of others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.config import NOTIFICATION_LABEL
from palaver.operators.catalog import latest_exports
from palaver.operators.ingest import assemble_mixed_messages
from palaver.plans.stats import STAT_COLUMNS, chat_stats
from palaver.sources.tables import stored

CHAT = ["account_id", "title"]
TABLE_SCHEMA = (
    "account_id long, title string, chat_id string, exported_at timestamp, scope string, sender string, "
    "stat string, rank int, item string, n long, from_date date, to_date date, batch string"
)


def _table(spark: SparkSession, table: str) -> DataFrame:
    """All batches of the table; none before the first one is written."""
    try:
        return spark.read.schema(TABLE_SCHEMA).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], TABLE_SCHEMA)


def _newest(rows: DataFrame) -> DataFrame:
    """Per chat the newest file that the marker rows name: account_id, title, newest (exported_at, chat_id, batch)."""
    markers = rows.where("stat is null")
    return markers.groupBy(*CHAT).agg(F.max(F.struct("exported_at", "chat_id", "batch")).alias("newest"))


def newer_exports(spark: SparkSession, table: str, batch: str, files: DataFrame) -> DataFrame:
    """The files of a batch that replace what other batches brought for their chat: account_id, title, chat_id, exported_at."""
    known = _newest(_table(spark, table).where(F.col("batch") != batch))
    offered = latest_exports(files).select(*CHAT, "chat_id", "exported_at")
    is_newer = F.struct("exported_at", "chat_id") > F.struct("newest.exported_at", "newest.chat_id")
    return offered.join(known, CHAT, "left").where(F.col("newest").isNull() | is_newer).drop("newest")


def refresh_chat_stats(
    spark: SparkSession,
    table: str,
    batch: str,
    lines: DataFrame,
    files: DataFrame,
    flagged_words: DataFrame,
    label: str = NOTIFICATION_LABEL,
) -> None:
    """Take in one batch of whole export files and bring the statistics of their chats up to date.

    ``files`` holds the catalog rows of the batch; lines of other files are left out.
    Only chats with a newer file are computed. ``batch`` names the batch and must not
    hold a slash; a batch that failed is repeated under the same name.
    """
    newer = stored(newer_exports(spark, table, batch, files), "newer-exports")
    fresh = lines.join(newer.select("chat_id"), "chat_id", "left_semi")
    messages = stored(assemble_mixed_messages(fresh, files, notification_label=label), "refreshed-messages")
    stats = chat_stats(messages, flagged_words, label).join(newer, "chat_id")
    newer.unionByName(stats, allowMissingColumns=True).write.mode("overwrite").parquet(f"{table}/batch={batch}")


def current_chat_stats(spark: SparkSession, table: str) -> DataFrame:
    """The statistics of every chat's newest file, as in chat_stats but keyed by account_id and title."""
    rows = _table(spark, table)
    current = _newest(rows).select(*CHAT, "newest.chat_id", "newest.batch")
    columns = [*CHAT, *[c for c in STAT_COLUMNS if c != "chat_id"]]
    return rows.where("stat is not null").join(current, [*CHAT, "chat_id", "batch"]).select(*columns)
