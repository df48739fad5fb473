"""Jobs over a folder of tables (one ``<name>.parquet`` dataset per table).

Each function takes a session and the folder and returns the job's result as
a lazy DataFrame; jobs that store output write it under the cluster's shared
folder (``spark.checkpoint.dir``). Jobs that read the messages more than once
(self-joins of per-block tables, several scopes) first store them as a table,
so the ingest runs once and each read is a pruned Parquet scan. The tables are ``export_lines``,
``export_files``, ``word_lists``, ``feed_events``, ``feed_labels`` and
``rated_texts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.operators import (
    catalog,
    changes,
    counts,
    feed,
    influence,
    ingest,
    keywords,
    models,
    mood,
    overlaps,
    repeats,
    sentiment,
    sketches,
    spans,
    timeline,
    tokens,
)
from palaver.plans import pipeline, report
from palaver.plans import stats as chat_stats_plan
from palaver.sources import report as report_sink
from palaver.sources.lexicon import load_lexicon, words_of
from palaver.sources.tables import job_dir, read_table, stored


def lines_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")


def files_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files")


def messages_of(spark: SparkSession, folder: str) -> DataFrame:
    """The messages table assembled from the folder's export lines."""
    return ingest.assemble_messages(lines_of(spark, folder), files_of(spark, folder))


def stored_messages(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Ingest the folder's exports into ``job``'s own messages table and read it back."""
    path = job_dir(spark, f"{job}/messages", folder)
    return pipeline.ingest_exports(spark, lines_of(spark, folder), files_of(spark, folder), path)


def lexicon_of(spark: SparkSession, folder: str) -> DataFrame:
    return load_lexicon(read_table(spark, folder, "word_lists"))


def flagged_words_of(spark: SparkSession, folder: str) -> DataFrame:
    return words_of(lexicon_of(spark, folder), "flagged")


# Ingest steps


def classify_lines(spark, folder):
    return ingest.classify_lines(lines_of(spark, folder))


def parse_headers(spark, folder):
    return ingest.parse_headers(lines_of(spark, folder))


def assemble_messages(spark, folder):
    return messages_of(spark, folder)


def tokenize(spark, folder):
    return tokens.tokenize(messages_of(spark, folder))


def load_lexicon_table(spark, folder):
    return lexicon_of(spark, folder)


def messages_from(spark, folder, sender: str = "Swap Desk Bot"):
    return ingest.messages_from(messages_of(spark, folder), sender)


# Ranked statistics at chat scope and, with by_sender, per sender


def top_senders(spark, folder, by_sender=False):
    return counts.top_senders(messages_of(spark, folder), by_sender=by_sender)


def top_senders_by_sender(spark, folder):
    return top_senders(spark, folder, True)


def media_counts(spark, folder, by_sender=False):
    return counts.media_counts(messages_of(spark, folder), by_sender)


def media_counts_by_sender(spark, folder):
    return media_counts(spark, folder, True)


def top_dates(spark, folder, by_sender=False):
    return counts.top_dates(messages_of(spark, folder), by_sender=by_sender)


def top_dates_by_sender(spark, folder):
    return top_dates(spark, folder, True)


def top_times(spark, folder, by_sender=False):
    return counts.top_times(messages_of(spark, folder), by_sender=by_sender)


def top_times_by_sender(spark, folder):
    return top_times(spark, folder, True)


def top_texts(spark, folder, by_sender=False):
    return counts.top_texts(messages_of(spark, folder), by_sender=by_sender)


def top_texts_by_sender(spark, folder):
    return top_texts(spark, folder, True)


def top_words(spark, folder, by_sender=False):
    return tokens.top_words(messages_of(spark, folder), by_sender=by_sender)


def top_words_by_sender(spark, folder):
    return top_words(spark, folder, True)


def top_long_words(spark, folder, by_sender=False):
    return tokens.top_long_words(messages_of(spark, folder), by_sender=by_sender)


def top_long_words_by_sender(spark, folder):
    return top_long_words(spark, folder, True)


def top_smileys(spark, folder, by_sender=False):
    return tokens.top_smileys(messages_of(spark, folder), by_sender=by_sender)


def top_smileys_by_sender(spark, folder):
    return top_smileys(spark, folder, True)


def top_flagged_words(spark, folder, by_sender=False):
    return tokens.top_flagged_words(
        messages_of(spark, folder), flagged_words_of(spark, folder), by_sender=by_sender
    )


def top_flagged_words_by_sender(spark, folder):
    return top_flagged_words(spark, folder, True)


def list_senders(spark, folder):
    return counts.list_senders(messages_of(spark, folder))


# Spans


def day_gaps(spark, folder, by_sender=False):
    return spans.day_gaps(messages_of(spark, folder), by_sender)


def day_gaps_by_sender(spark, folder):
    return day_gaps(spark, folder, True)


def longest_streak(spark, folder, by_sender=False):
    return spans.longest_streak(messages_of(spark, folder), by_sender)


def longest_streak_by_sender(spark, folder):
    return longest_streak(spark, folder, True)


def longest_silence(spark, folder, by_sender=False):
    return spans.longest_silence(messages_of(spark, folder), by_sender)


def longest_silence_by_sender(spark, folder):
    return longest_silence(spark, folder, True)


# Activity and participation


def chat_summary(spark, folder):
    return counts.chat_summary(messages_of(spark, folder), files_of(spark, folder))


def daily_activity(spark, folder):
    return counts.daily_activity(messages_of(spark, folder))


def activity_changes(spark, folder):
    return changes.activity_changes(daily_activity(spark, folder))


def message_count_rollup(spark, folder):
    return counts.message_count_rollup(messages_of(spark, folder))


def sender_share(spark, folder):
    return counts.sender_share(messages_of(spark, folder))


def sender_tenure(spark, folder):
    return counts.sender_tenure(messages_of(spark, folder))


def top_chats_by_activity(spark, folder, k: int = 20):
    return counts.top_chats_by_activity(messages_of(spark, folder), k)


def message_length_stats(spark, folder):
    return counts.message_length_stats(messages_of(spark, folder))


def infer_date_order(spark, folder):
    return counts.infer_date_order(messages_of(spark, folder), files_of(spark, folder))


def corpus_top_words(spark, folder, k: int = 100):
    return tokens.corpus_top_words(messages_of(spark, folder), k)


def flagged_messages(spark, folder):
    return tokens.flagged_messages(messages_of(spark, folder), flagged_words_of(spark, folder))


# Timeline


def parse_timestamps(spark, folder):
    return timeline.parse_timestamps(messages_of(spark, folder))


def hourly_activity(spark, folder):
    return timeline.hourly_activity(messages_of(spark, folder))


def conversation_sessions(spark, folder, gap_minutes: int = 60):
    return timeline.conversation_sessions(stored_messages(spark, folder, "conversation_sessions"), gap_minutes)


def session_starters(spark, folder, gap_minutes: int = 60):
    messages = stored_messages(spark, folder, "session_starters")
    return timeline.session_starters(timeline.conversation_sessions(messages, gap_minutes))


def reply_transitions(spark, folder):
    return timeline.reply_transitions(stored_messages(spark, folder, "reply_transitions"))


def reply_gaps(spark, folder):
    return timeline.reply_gaps(stored_messages(spark, folder, "reply_gaps"))


def reply_influence(spark, folder):
    messages = stored(messages_of(spark, folder).select("chat_id", "msg_no", "sender", "kind"), "senders-in-order")
    return influence.reply_influence(messages, timeline.reply_transitions(messages))


# The second app's feed


def feed_events_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_events")


def feed_dedupe(spark, folder):
    return feed.feed_dedupe(feed_events_of(spark, folder))


def feed_upsert_messages(spark, folder):
    return feed.feed_upsert_messages(feed_events_of(spark, folder))


def feed_to_messages(spark, folder):
    return feed.feed_to_messages(feed.feed_upsert_messages(feed_events_of(spark, folder)))


def feed_chat_stats(spark, folder):
    messages = stored(feed_to_messages(spark, folder), "feed-messages")
    return chat_stats_plan.chat_stats(messages, flagged_words_of(spark, folder))


def feed_edit_history(spark, folder):
    return feed.feed_edit_history(feed.feed_dedupe(feed_events_of(spark, folder)))


def feed_attachment_stats(spark, folder):
    return feed.feed_attachment_stats(feed.latest_versions(feed.feed_dedupe(feed_events_of(spark, folder))))


def label_body_as_of(spark, folder):
    return feed.label_body_as_of(read_table(spark, folder, "feed_labels"), feed_dedupe(spark, folder))


def feed_late_arrivals(spark, folder):
    return feed.feed_late_arrivals(feed.feed_dedupe(feed_events_of(spark, folder)))


# Composition


def chat_stats(spark, folder):
    messages = stored_messages(spark, folder, "chat_stats")
    return chat_stats_plan.chat_stats(messages, flagged_words_of(spark, folder))


def render_report(spark, folder):
    messages = stored_messages(spark, folder, "render_report")
    stats = stored(chat_stats_plan.chat_stats(messages, flagged_words_of(spark, folder)), "chat-stats")
    return report.render_report(stats, counts.list_senders(messages), files_of(spark, folder))


def write_report(spark, folder):
    out = job_dir(spark, "write_report", folder)
    report_sink.write_report(render_report(spark, folder), out)
    return report_sink.read_report(spark, out)


def ingest_exports(spark, folder):
    path = job_dir(spark, "ingest_exports", folder)
    return pipeline.ingest_exports(spark, lines_of(spark, folder), files_of(spark, folder), path)


def ingest_mixed_exports(spark, folder):
    path = job_dir(spark, "ingest_mixed_exports", folder)
    return pipeline.ingest_mixed_exports(spark, lines_of(spark, folder), files_of(spark, folder), path)


def pseudonymise_exports(spark, folder, salt: str = "salt"):
    path = job_dir(spark, "pseudonymise_exports", folder)
    return pipeline.pseudonymise_exports(spark, lines_of(spark, folder), files_of(spark, folder), path, salt)


def analyze_exports(spark, folder):
    out = job_dir(spark, "analyze_exports", folder)
    return pipeline.analyze_exports(
        spark, lines_of(spark, folder), files_of(spark, folder), read_table(spark, folder, "word_lists"), out
    )


def validate_exports(spark, folder):
    path = job_dir(spark, "validate_exports", folder)
    pipeline.validate_exports(lines_of(spark, folder), files_of(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine_bad_lines(spark, folder):
    out = job_dir(spark, "quarantine_bad_lines", folder)
    lines, files = lines_of(spark, folder), files_of(spark, folder)
    pipeline.quarantine_bad_lines(lines, files).write.mode("overwrite").parquet(f"{out}/quarantine")
    pipeline.store_messages(pipeline.clean_messages(ingest.assemble_messages(lines, files)), f"{out}/clean_messages")
    return spark.read.parquet(f"{out}/quarantine")


# Upload catalog


def latest_exports(spark, folder):
    return catalog.latest_exports(files_of(spark, folder))


def merge_reexports(spark, folder):
    return catalog.current_histories(lines_of(spark, folder), files_of(spark, folder))


def overlapping_conversations(spark, folder, gap_minutes: int = 60):
    columns = [F.col("source_chat_id").alias("chat_id"), "msg_no", "sender", "time_raw", "msg_date"]
    messages = stored(merge_reexports(spark, folder).select(*columns), "newest-messages")
    chats = latest_exports(spark, folder).select("account_id", "title", "chat_id")
    return overlaps.overlapping_conversations(timeline.conversation_sessions(messages, gap_minutes).join(chats, "chat_id"))


def chat_keywords(spark, folder):
    return keywords.chat_keywords(merge_reexports(spark, folder))


def frequent_phrases(spark, folder):
    return repeats.frequent_phrases(merge_reexports(spark, folder))


def shared_passages(spark, folder):
    return repeats.shared_passages(merge_reexports(spark, folder))


# Sentiment from word lists


def chat_mood_daily(spark, folder):
    columns = ["chat_id", "msg_no", "sender", "kind", "time_raw", "msg_date", "text"]
    messages = stored(messages_of(spark, folder).select(*columns), "mood-messages")
    return mood.chat_mood_daily(messages, lexicon_of(spark, folder))


def lexicon_sentiment_daily(spark, folder):
    return sentiment.lexicon_sentiment_daily(messages_of(spark, folder), lexicon_of(spark, folder))


def sender_sentiment(spark, folder):
    return sentiment.sender_sentiment(messages_of(spark, folder), lexicon_of(spark, folder))


# Sketches


def approx_distinct_words(spark, folder):
    return sketches.approx_distinct_words(messages_of(spark, folder))


def approx_length_quantiles(spark, folder):
    return sketches.approx_length_quantiles(messages_of(spark, folder))


def approx_corpus_heavy_hitters(spark, folder):
    return sketches.approx_corpus_heavy_hitters(messages_of(spark, folder))


# Models


def message_sentiment_model(spark, folder):
    deduped = feed.feed_dedupe(feed_events_of(spark, folder))
    current = feed.current_messages(feed.latest_versions(deduped))
    labels, rated = read_table(spark, folder, "feed_labels"), read_table(spark, folder, "rated_texts")
    return models.message_sentiment_model(deduped, labels, rated, current)


def chat_topics_lda(spark, folder):
    return models.chat_topics_lda(messages_of(spark, folder), files_of(spark, folder))
