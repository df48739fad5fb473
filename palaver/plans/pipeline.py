"""Stored pipelines: ingest, validation, quarantine and the full analysis.

The messages table is written once and every statistic reads it back, so
each reads only the columns it needs. It is laid out in ``chat_bucket``
folders (a hash of chat_id) rather than one folder per chat: a corpus of a
billion small exports would otherwise make a billion folders. Rows are
clustered by bucket before the write, and large buckets are written by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palaver.config import DAY_FIRST_DATE_FORMAT, NOTIFICATION_LABEL, SEQUENCE_BLOCK
from palaver.functions.ordered import block_of
from palaver.functions.text import drop_leading_bom, is_header_line, parse_export_date
from palaver.operators import counts, ingest, privacy
from palaver.plans.report import render_report
from palaver.plans.stats import chat_stats
from palaver.sources.lexicon import load_lexicon, words_of
from palaver.sources.report import write_report
from palaver.sources.tables import stored

MESSAGE_BUCKETS = 64


def store_messages(
    messages: DataFrame, path: str, buckets: int = MESSAGE_BUCKETS
) -> None:
    """Write ``messages`` to ``path``, replacing what is there. Large buckets are
    split by size, so every task shares in the write."""
    bucket = F.pmod(F.xxhash64("chat_id"), F.lit(buckets)).cast("int")
    (
        messages.withColumn("chat_bucket", bucket)
        .hint("rebalance", F.col("chat_bucket"))
        .sortWithinPartitions("chat_id", "msg_no")
        .write.mode("overwrite")
        .partitionBy("chat_bucket")
        .parquet(path)
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*ingest.MESSAGE_COLUMNS)


def ingest_exports(spark: SparkSession, lines: DataFrame, files: DataFrame, path: str) -> DataFrame:
    """Assemble messages from export lines, store them at ``path`` and return
    the stored table. Rerunning replaces the table."""
    store_messages(ingest.assemble_messages(lines, files), path)
    return read_messages(spark, path)


def ingest_mixed_exports(spark: SparkSession, lines: DataFrame, files: DataFrame, path: str) -> DataFrame:
    """Like ingest_exports, for dashed and bracketed files together; adds ``layout``."""
    store_messages(ingest.assemble_mixed_messages(lines, files), path)
    return spark.read.parquet(path).select(*ingest.MESSAGE_COLUMNS, "layout")


def pseudonymise_exports(spark: SparkSession, lines: DataFrame, files: DataFrame, out_dir: str, salt: str = "salt") -> DataFrame:
    """Make a copy of all messages that does not show who wrote them.

    Writes ``<out>/messages`` and, to be kept apart, ``<out>/names`` with each sender's
    pseudonym, replacing an earlier run, and returns the messages. ``salt`` is a secret.
    """
    messages = stored(ingest.assemble_mixed_messages(lines, files), "messages-with-names")
    privacy.participants(messages).write.mode("overwrite").parquet(f"{out_dir}/names")
    people = spark.read.parquet(f"{out_dir}/names")
    store_messages(privacy.pseudonymise(messages, people, salt), f"{out_dir}/messages")
    return read_messages(spark, f"{out_dir}/messages")


def validate_exports(
    lines: DataFrame, files: DataFrame, label: str = NOTIFICATION_LABEL, block_size: int = SEQUENCE_BLOCK
) -> DataFrame:
    """Per export file: lines, preamble, messages by kind, bad dates, catalog.

    Columns: chat_id, n_lines, n_preamble, n_messages, n_notifications,
    n_malformed, n_bad_date, has_header, in_catalog.
    """
    numbered = ingest.number_messages(ingest.classify_lines(lines), block_size)
    f = ingest.header_fields(F.col("line"), label)
    bad_date = lambda day_first: F.col("is_header") & parse_export_date(f["date_raw"], F.lit(day_first)).isNull()
    per_file = numbered.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("msg_no") == 0).alias("n_preamble"),
        F.count_if("is_header").alias("n_messages"),
        F.count_if(F.col("is_header") & (f["kind"] == "notification")).alias("n_notifications"),
        F.count_if(F.col("is_header") & (f["kind"] == "malformed")).alias("n_malformed"),
        # the catalog tells which date order holds once a file is down to one row
        F.count_if(bad_date(False)).alias("bad_month_first"),
        F.count_if(bad_date(True)).alias("bad_day_first"),
    )
    day_first = F.col("date_format") == DAY_FIRST_DATE_FORMAT
    catalog = files.select("chat_id", "date_format", F.lit(True).alias("listed"))
    return per_file.join(catalog, "chat_id", "left").select(
        "chat_id",
        "n_lines",
        "n_preamble",
        "n_messages",
        "n_notifications",
        "n_malformed",
        F.when(day_first, F.col("bad_day_first")).otherwise(F.col("bad_month_first")).alias("n_bad_date"),
        (F.col("n_messages") > 0).alias("has_header"),
        F.coalesce("listed", F.lit(False)).alias("in_catalog"),
    )


def quarantine_bad_lines(
    lines: DataFrame, files: DataFrame, label: str = NOTIFICATION_LABEL, block_size: int = SEQUENCE_BLOCK
) -> DataFrame:
    """Export lines that cannot be analysed, with the reason.

    'no_header': every line of a file without a header. 'malformed': the
    header line of a malformed message. 'bad_date': the header line of a
    message whose date is not a calendar date. Raw lines are kept unchanged.
    Columns: chat_id, line_no, line, reason.
    """
    line = drop_leading_bom(F.col("line"))
    classified = lines.select(
        "chat_id", "line_no", "line", line.alias("clean"), is_header_line(line).alias("is_header"), block_of("line_no", block_size).alias("part")
    )
    # what a line must know of its file, once per block, so that a huge file is not gathered in one task
    parts = classified.groupBy("chat_id", "part").agg(F.max("is_header").alias("has_header"))
    anywhere = F.coalesce(F.max("has_header").over(Window.partitionBy("chat_id")), F.lit(False))
    order = files.select("chat_id", (F.col("date_format") == DAY_FIRST_DATE_FORMAT).alias("day_first"))
    parts = parts.withColumn("has_header", anywhere).join(order, "chat_id", "left")
    f = ingest.header_fields(F.col("clean"), label)
    msg_date = parse_export_date(f["date_raw"], F.coalesce("day_first", F.lit(False)))
    reason = (
        F.when(~F.col("has_header"), "no_header")
        .when(F.col("is_header") & (f["kind"] == "malformed"), "malformed")
        .when(F.col("is_header") & msg_date.isNull(), "bad_date")
    )
    judged = classified.join(parts, ["chat_id", "part"]).select("chat_id", "line_no", "line", reason.alias("reason"))
    return judged.where("reason is not null")


def clean_messages(messages: DataFrame) -> DataFrame:
    """Messages whose header line is not quarantined."""
    return messages.where((F.col("kind") != "malformed") & F.col("msg_date").isNotNull())


def analyze_exports(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    word_lists: DataFrame,
    out_dir: str,
    label: str = NOTIFICATION_LABEL,
) -> DataFrame:
    """The whole job: messages, statistics and one text report per chat.

    Writes ``<out>/messages``, ``<out>/stats`` and ``<out>/reports``, each
    replacing an earlier run, and returns the stored statistics table.
    """
    messages = ingest_exports(spark, lines, files, f"{out_dir}/messages")
    flagged = words_of(load_lexicon(word_lists), "flagged")
    stats = chat_stats(messages, flagged, label)
    stats.repartition("chat_id").write.mode("overwrite").parquet(f"{out_dir}/stats")
    saved = spark.read.parquet(f"{out_dir}/stats")
    report = render_report(saved, counts.list_senders(messages), files, label)
    write_report(report, f"{out_dir}/reports")
    return saved


# DuckDB reference SQL over the views export_lines and export_files.

VALIDATE_EXPORTS_SQL = ingest.on_messages(
    """SELECT l.chat_id, l.n_lines, l.n_preamble, coalesce(g.n_messages, 0) AS n_messages,
       coalesce(g.n_notifications, 0) AS n_notifications, coalesce(g.n_malformed, 0) AS n_malformed,
       coalesce(g.n_bad_date, 0) AS n_bad_date, coalesce(g.n_messages, 0) > 0 AS has_header,
       f.chat_id IS NOT NULL AS in_catalog
FROM (SELECT chat_id, count(*) AS n_lines, CAST(count(*) FILTER (WHERE msg_no = 0) AS BIGINT) AS n_preamble
      FROM nb GROUP BY chat_id) l
LEFT JOIN (SELECT chat_id, count(*) AS n_messages,
                  CAST(count(*) FILTER (WHERE kind = 'notification') AS BIGINT) AS n_notifications,
                  CAST(count(*) FILTER (WHERE kind = 'malformed') AS BIGINT) AS n_malformed,
                  CAST(count(*) FILTER (WHERE msg_date IS NULL) AS BIGINT) AS n_bad_date
           FROM m GROUP BY chat_id) g ON l.chat_id = g.chat_id
LEFT JOIN export_files f ON l.chat_id = f.chat_id"""
)

QUARANTINE_BAD_LINES_SQL = ingest.on_messages(
    """SELECT e.chat_id, e.line_no, e.line, q.reason FROM (
  SELECT hl.chat_id, hl.line_no, CASE WHEN m.kind = 'malformed' THEN 'malformed' ELSE 'bad_date' END AS reason
  FROM m JOIN hl ON m.chat_id = hl.chat_id AND m.msg_no = hl.msg_no
  WHERE m.kind = 'malformed' OR m.msg_date IS NULL
  UNION ALL
  SELECT chat_id, line_no, 'no_header' FROM export_lines
  WHERE chat_id IN (SELECT chat_id FROM nb GROUP BY chat_id HAVING max(msg_no) = 0)
) q JOIN export_lines e ON e.chat_id = q.chat_id AND e.line_no = q.line_no""",
    """,
hl AS (SELECT chat_id, msg_no, min(line_no) AS line_no FROM pieces WHERE is_header GROUP BY chat_id, msg_no)""",
)
