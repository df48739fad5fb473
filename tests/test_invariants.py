"""Laws that hold on the real tables whatever the data."""

from pyspark.sql import functions as F

from palaver.operators import counts, ingest
from palaver.plans import jobs


def test_sender_counts_sum_to_messages(spark, sf0001):
    m = jobs.messages_of(spark, sf0001)
    per_chat = {r.chat_id: r.n for r in m.groupBy("chat_id").count().withColumnRenamed("count", "n").collect()}
    sums = {r.chat_id: r.n for r in counts.top_senders(m, by_sender=True).groupBy("chat_id").agg(F.sum("n").alias("n")).collect()}
    assert sums == per_chat
    media = counts.media_counts(m).join(
        counts.media_counts(m, by_sender=True).groupBy("chat_id").agg(F.sum("n").alias("s")), "chat_id"
    )
    assert media.where(F.col("n") != F.col("s")).count() == 0


def test_repartitioning_changes_nothing(spark, sf0001):
    lines = jobs.lines_of(spark, sf0001)
    files = jobs.files_of(spark, sf0001)
    a = ingest.assemble_messages(lines, files)
    b = ingest.assemble_messages(lines.repartition(13).sortWithinPartitions(F.rand(7)), files, block_size=64)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_chats_do_not_affect_each_other(spark, sf0001):
    lines = jobs.lines_of(spark, sf0001)
    files = jobs.files_of(spark, sf0001)
    chat = lines.select("chat_id").distinct().orderBy("chat_id").first().chat_id
    alone = ingest.assemble_messages(lines.where(F.col("chat_id") == chat), files)
    together = ingest.assemble_messages(lines, files).where(F.col("chat_id") == chat)
    assert sorted(alone.collect()) == sorted(together.collect())
