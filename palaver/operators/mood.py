"""Mood of each chat per day from smileys, words and the pace of replies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palaver.config import SEQUENCE_BLOCK, SMILEYS, STOP_TOKENS
from palaver.functions.stats import exact_median
from palaver.functions.text import smiley_token
from palaver.operators.ingest import on_messages
from palaver.operators.timeline import TIMESTAMPS_SQL, timed_replies
from palaver.operators.tokens import SMILEY_MATCH_SQL, TOKENS_SQL
from palaver.sources.lexicon import LOAD_LEXICON_SQL
from palaver.sources.tables import stored

DAY = ["chat_id", "msg_date"]


def _balance(plus: str, minus: str) -> Column:
    """(plus - minus) / (plus + minus); null when both are 0 or missing."""
    total = F.col(plus) + F.col(minus)
    return F.when(total > 0, (F.col(plus) - F.col(minus)) / total)


def _listed_uses(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Listed smileys and words of each day: smiley_plus, smiley_minus, word_plus, word_minus."""
    token = F.col("token")
    smiley = smiley_token(token, SMILEYS)
    pieces = messages.select(*DAY, F.explode(F.split("text", " ", -1)).alias("token")).where(~token.isin(*STOP_TOKENS))
    uses = pieces.select(*DAY, smiley.alias("smiley"), F.when(smiley, F.substring(token, -1, 1)).otherwise(token).alias("word"))
    counts = uses.groupBy(*DAY, "smiley", "word").agg(F.count(F.lit(1)).alias("n"))
    listed = lexicon.where(F.col("list_name").isin("positive", "negative")).select("list_name", "word").distinct()
    kinds = [
        F.sum(F.when((F.col("smiley") == is_smiley) & (F.col("list_name") == name), F.col("n")).otherwise(0)).alias(column)
        for column, is_smiley, name in (
            ("smiley_plus", True, "positive"),
            ("smiley_minus", True, "negative"),
            ("word_plus", False, "positive"),
            ("word_minus", False, "negative"),
        )
    ]
    return counts.join(listed, "word").groupBy(*DAY).agg(*kinds)


def _reply_pace(messages: DataFrame, block_size: int) -> DataFrame:
    """Replies of each day that came faster and slower than half of all replies of the chat: faster, slower.

    Replies are counted by their gap before the chat's median joins them.
    """
    replies = timed_replies(messages, block_size)
    gaps = stored(replies.groupBy(*DAY, "gap").agg(F.count(F.lit(1)).alias("n")), "reply-gaps")
    middle = exact_median(gaps.select("chat_id", "gap", "n"), ["chat_id"], "gap", "median", weight="n")
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return gaps.join(middle, "chat_id").groupBy(*DAY).agg(
        count(F.col("gap") < F.col("median")).alias("faster"), count(F.col("gap") > F.col("median")).alias("slower")
    )


def chat_mood_daily(messages: DataFrame, lexicon: DataFrame, block_size: int = SEQUENCE_BLOCK) -> DataFrame:
    """Three scores from -1 to 1 for every chat and day, and their mean.

    smiley_score and word_score weigh positive against negative entries of the word
    lists; a token made only of smileys stands for its last one. gap_score weighs
    replies that came sooner than the chat's median against later ones. A score
    without anything to weigh is null, and so is the mood if all three are. Every day
    with a dated message has a row. Columns: chat_id, msg_date, smiley_score,
    word_score, gap_score, mood.
    """
    dated = messages.where(F.col("msg_date").isNotNull())
    days = dated.select(*DAY).distinct()
    scored = days.join(_listed_uses(dated, lexicon), DAY, "left").join(_reply_pace(messages, block_size), DAY, "left")
    scores = {
        "smiley_score": _balance("smiley_plus", "smiley_minus"),
        "word_score": _balance("word_plus", "word_minus"),
        "gap_score": _balance("faster", "slower"),
    }
    scored = scored.select(*DAY, *[score.alias(name) for name, score in scores.items()])
    total = reduce(Column.__add__, [F.coalesce(name, F.lit(0.0)) for name in scores])
    present = reduce(Column.__add__, [F.col(name).isNotNull().cast("int") for name in scores])
    return scored.withColumn("mood", F.when(present > 0, total / present))


# DuckDB reference SQL over the views export_lines, export_files and word_lists.

_SCORE = "CASE WHEN p + n > 0 THEN CAST(p - n AS DOUBLE) / (p + n) END"
CHAT_MOOD_DAILY_SQL = on_messages(
    f"""SELECT d.chat_id, d.msg_date, s.score AS smiley_score, w.score AS word_score, g.score AS gap_score,
       list_avg([s.score, w.score, g.score]) AS mood
FROM (SELECT DISTINCT chat_id, msg_date FROM m WHERE msg_date IS NOT NULL) d
LEFT JOIN (SELECT *, {_SCORE} AS score FROM uses WHERE smiley) s ON s.chat_id = d.chat_id AND s.msg_date = d.msg_date
LEFT JOIN (SELECT *, {_SCORE} AS score FROM uses WHERE NOT smiley) w ON w.chat_id = d.chat_id AND w.msg_date = d.msg_date
LEFT JOIN (SELECT *, {_SCORE} AS score FROM pace) g ON g.chat_id = d.chat_id AND g.msg_date = d.msg_date""",
    TOKENS_SQL
    + TIMESTAMPS_SQL
    + f""",
lex AS (SELECT DISTINCT list_name, word FROM ({LOAD_LEXICON_SQL})),
entries AS (
  SELECT tk.chat_id, m.msg_date, {SMILEY_MATCH_SQL.format(t="token")} AS smiley,
         CASE WHEN {SMILEY_MATCH_SQL.format(t="token")} THEN right(token, 1) ELSE token END AS word
  FROM tk JOIN m ON tk.chat_id = m.chat_id AND tk.msg_no = m.msg_no WHERE m.msg_date IS NOT NULL),
uses AS (
  SELECT chat_id, msg_date, smiley, count(*) FILTER (WHERE list_name = 'positive') AS p,
         count(*) FILTER (WHERE list_name = 'negative') AS n
  FROM entries JOIN lex USING (word) GROUP BY chat_id, msg_date, smiley),
followed AS (
  SELECT m.chat_id, m.msg_date, m.sender, ts.msg_ts,
         lag(m.sender) OVER (PARTITION BY m.chat_id ORDER BY m.msg_no) AS prev_sender,
         lag(ts.msg_ts) OVER (PARTITION BY m.chat_id ORDER BY m.msg_no) AS prev_ts
  FROM m JOIN ts ON m.chat_id = ts.chat_id AND m.msg_no = ts.msg_no WHERE m.kind = 'message'),
replies AS (
  SELECT chat_id, msg_date, date_diff('second', prev_ts, msg_ts) AS gap FROM followed
  WHERE prev_sender <> sender AND msg_ts >= prev_ts),
pace AS (
  SELECT chat_id, msg_date, count(*) FILTER (WHERE gap < middle) AS p, count(*) FILTER (WHERE gap > middle) AS n
  FROM replies JOIN (SELECT chat_id, quantile_cont(gap, 0.5) AS middle FROM replies GROUP BY chat_id) USING (chat_id)
  GROUP BY chat_id, msg_date)""",
)
