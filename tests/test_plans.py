"""Plan shape: native expressions only, and bounded top-k before shuffles."""

import pytest

from palaver.plans import jobs, pipeline

NATIVE = [
    "assemble_messages",
    "top_senders",
    "top_words",
    "top_smileys",
    "top_flagged_words",
    "longest_streak",
    "longest_silence_by_sender",
    "conversation_sessions",
    "reply_gaps",
    "feed_to_messages",
    "lexicon_sentiment_daily",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NATIVE)
def test_no_python_in_plan(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("job", [pipeline.validate_exports, pipeline.quarantine_bad_lines])
def test_lines_never_meet_the_catalog_by_file_alone(spark, sf0001, job):
    """Without broadcasts, lines are joined by file and block; only sums join by file."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = job(jobs.lines_of(spark, sf0001), jobs.files_of(spark, sf0001))
        text = df._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for part in text.split("Join ")[1:]:
        condition, *below = part.split("\n")
        assert condition.count(" = ") > 1 or any(step in "".join(below[:3]) for step in ("Aggregate", "Window"))


def test_top_k_is_limited_before_the_shuffle(spark, sf0001):
    df = jobs.top_words(spark, sf0001)
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan_text(df)
    assert "WindowGroupLimit" in text


def test_scan_prunes_columns(spark, sf0001):
    df = jobs.media_counts(spark, sf0001)
    text = plan_text(df)
    assert "ReadSchema: struct<chat_id:string,line_no:bigint,line:string>" in text


def test_statistics_of_ordinary_chats_are_not_dealt_out_by_item(spark, sf0001):
    text = plan_text(jobs.chat_stats(spark, sf0001))
    dealt = [line for line in text.split("\n") if "hashpartitioning(" in line]
    assert dealt and not any("item" in line.split("hashpartitioning(")[1] for line in dealt)
