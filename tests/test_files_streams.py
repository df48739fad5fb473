"""Text files in, report files out, and streams that stop and restart."""

import os
import tempfile

from pyspark.sql import functions as F

from helpers import GOLDEN, GOLDEN_LEXICON, files_df, lines_df, words_df
from palaver.operators import counts, ingest
from palaver.plans import pipeline
from palaver.sources.exports import read_exports
from palaver.sources.report import read_report, write_report
from palaver.streaming.exports import read_stream_table, read_streamed_messages, stream_daily_activity, stream_ingest_exports


def write(path, data: bytes):
    with open(path, "wb") as f:
        f.write(data)


def test_read_exports_line_endings_and_bom(spark):
    d = tempfile.mkdtemp(prefix="exports-")
    write(f"{d}/lf.txt", "a\nb\n\nc\n".encode())
    write(f"{d}/crlf.txt", "\ufeffa\r\nb\r\n\r\nc\r\n".encode())
    write(f"{d}/cr.txt", b"one\rtwo\r\r\nend\n")
    write(f"{d}/empty.txt", b"")
    rows = read_exports(spark, d).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.file_path), []).append((r.line_no, r.line))
    assert sorted(by_file["lf.txt"]) == [(1, "a"), (2, "b"), (3, ""), (4, "c")]
    assert sorted(by_file["crlf.txt"]) == sorted(by_file["lf.txt"])
    assert sorted(by_file["cr.txt"]) == [(1, "one\rtwo\r"), (2, "end")]
    assert "empty.txt" not in by_file


def test_read_exports_keeps_order_across_splits(spark):
    d = tempfile.mkdtemp(prefix="exports-")
    lines = [f"line {i:06d} " + "x" * (i % 50) for i in range(40_000)]
    write(f"{d}/big.txt", ("\n".join(lines) + "\n").encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_exports(spark, d)
        got = [r.line for r in df.orderBy("line_no").collect()]
        assert spark.read.text(d).rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == lines


def test_analyze_writes_and_overwrites(spark):
    out = tempfile.mkdtemp(prefix="analyze-")
    lines = lines_df(spark, {"acct1/trip.txt": GOLDEN})
    files = files_df(spark, [("acct1/trip.txt", 1, "Trip", True, None, None, None)])
    words = words_df(spark, GOLDEN_LEXICON)
    first = sorted(pipeline.analyze_exports(spark, lines, files, words, out).collect())
    second = sorted(pipeline.analyze_exports(spark, lines, files, words, out).collect())
    assert first == second
    report = [r.line for r in read_report(spark, f"{out}/reports").orderBy("pos").collect()]
    assert report[0] == "ALL STATS"
    assert report.count("ALL STATS") == 1
    assert any(line.startswith("The group was active on consecutive days for 3 days") for line in report)
    assert pipeline.read_messages(spark, f"{out}/messages").count() == 10


def test_a_report_is_worked_out_once_for_its_files(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(chat):
        seen.add(1)
        return chat

    chat = F.udf(counted, "string")(F.concat(F.lit("chat"), F.col("id").cast("string")))
    report = spark.range(5).select(chat.alias("chat_id"), F.lit(1).alias("line_no"), F.lit("ALL STATS").alias("line"))
    out = tempfile.mkdtemp(prefix="report-")
    write_report(report, out)
    assert seen.value == 5 and read_report(spark, out).count() == 5


def test_quarantine_and_validation(spark):
    chats = {"good": ["pre", "1/1/16, 9:00 AM - A: x", "2/30/16, 9:00 AM - A: y", "1/2/16, see you", "cont"], "bad": ["[1/1/16, 9:00:00 AM] A: x"]}
    lines = lines_df(spark, chats)
    files = files_df(spark, [("good", 1, "g", False, None, None, None)])
    q = {(r.chat_id, r.line_no): r.reason for r in pipeline.quarantine_bad_lines(lines, files).collect()}
    assert q == {("good", 3): "bad_date", ("good", 4): "malformed", ("bad", 1): "no_header"}
    v = {r.chat_id: r for r in pipeline.validate_exports(lines, files).collect()}
    assert (v["good"].n_lines, v["good"].n_preamble, v["good"].n_messages, v["good"].n_malformed, v["good"].n_bad_date) == (5, 1, 3, 1, 1)
    assert (v["bad"].has_header, v["bad"].in_catalog, v["bad"].n_preamble) == (False, False, 1)
    clean = pipeline.clean_messages(ingest.assemble_messages(lines, files)).collect()
    assert [r.msg_no for r in clean] == [1]


def test_stream_restart_equals_batch(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    chats = {f"chat{i}": [f"1/{1 + j % 9}/16, 9:0{j % 10} AM - P{j % 3}: m{j}" if j % 5 else "cont" for j in range(1, 30 + i)] for i in range(6)}
    lines = lines_df(spark, chats)
    files = files_df(spark, [])
    for part in range(3):
        batch = lines.where(F.substring("chat_id", 5, 1).cast("int") % 3 == part)
        batch.coalesce(1).write.mode("append").parquet(f"{run}/landing")
        stream_ingest_exports(spark, f"{run}/landing", files, f"{run}/messages", f"{run}/ck1", max_files_per_trigger=1)
        stream_daily_activity(spark, f"{run}/landing", files, f"{run}/daily", f"{run}/ck2")
    want = ingest.assemble_messages(lines, files)
    assert sorted(read_streamed_messages(spark, f"{run}/messages").collect()) == sorted(want.collect())
    daily = read_stream_table(spark, f"{run}/daily", ["chat_id", "msg_date", "n_messages", "n_senders", "n_media"])
    assert sorted(daily.collect()) == sorted(counts.daily_activity(want).collect())
