"""One history per chat, kept while the same chats are exported again and again.

Each batch of uploads adds one folder of messages to the table, and then a ledger entry
for every chat it brought a newer file for. A chat's history is the file that its newest
entry names, so nothing that is stored is read or written again when a batch arrives.
Older files that come late and batches that come twice add nothing. Messages of a
batch that was stopped have no entry and never count. Replaced files stay on disk.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.operators.catalog import HISTORY_COLUMNS, latest_exports
from palaver.sources.tables import stored

CHAT = ["account_id", "title"]
LEDGER_SCHEMA = "account_id long, title string, source_chat_id string, exported_at timestamp, batch string"
MESSAGES_SCHEMA = (
    "account_id long, title string, msg_no long, source_chat_id string, date_raw string, time_raw string, "
    "sender string, text string, kind string, msg_date date, batch string"
)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; no rows before the first batch is written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _newest(spark: SparkSession, table: str) -> DataFrame:
    """Per chat the newest ledger entry: account_id, title, newest (exported_at, source_chat_id, batch)."""
    entries = _read(spark, f"{table}/ledger", LEDGER_SCHEMA)
    return entries.groupBy(*CHAT).agg(F.max(F.struct("exported_at", "source_chat_id", "batch")).alias("newest"))


def merge_reexport_batch(spark: SparkSession, table: str, messages: DataFrame, files: DataFrame) -> None:
    """Take newly ingested files into the history table keyed by (account_id, title).

    A newer export replaces all messages of its chat, also if it has none, and an older
    export loaded later changes nothing. Files without account, title or date are left out.
    """
    batch = f"batch-{uuid.uuid4().hex}"
    offered = latest_exports(files.dropna(subset=[*CHAT, "exported_at"])).withColumnRenamed("chat_id", "source_chat_id")
    is_newer = F.struct("exported_at", "source_chat_id") > F.struct("newest.exported_at", "newest.source_chat_id")
    newer = offered.join(_newest(spark, table), CHAT, "left").where(F.col("newest").isNull() | is_newer)
    # stored, so that Spark knows how small it is and need not shuffle the messages
    newer = stored(newer.select(*CHAT, "source_chat_id", "exported_at"), "newer-exports")
    rows = messages.withColumnRenamed("chat_id", "source_chat_id").join(newer, "source_chat_id")
    rows.select(*HISTORY_COLUMNS).write.parquet(f"{table}/messages/batch={batch}")
    newer.write.parquet(f"{table}/ledger/batch={batch}")


def reexport_history(spark: SparkSession, table: str) -> DataFrame:
    """The messages of every chat's newest export, with the columns of merge_reexports."""
    newest = stored(_newest(spark, table).select(*CHAT, "newest.source_chat_id", "newest.batch"), "newest-exports")
    messages = _read(spark, f"{table}/messages", MESSAGES_SCHEMA)
    return messages.join(newest, [*CHAT, "source_chat_id", "batch"]).select(*HISTORY_COLUMNS)
