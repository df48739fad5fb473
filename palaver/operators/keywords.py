"""Words that set a chat apart from all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.config import STOP_TOKENS
from palaver.functions.ranking import top_k
from palaver.operators.catalog import merge_reexports_sql
from palaver.operators.ingest import messages_sql
from palaver.sources.tables import stored

CHAT = ["account_id", "title"]


def chat_keywords(histories: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each chat with the greatest weight, n * ln(chats / chats with the word).

    ``histories`` are the messages of merge_reexports, one history per chat. Words are
    counted per chat first, so the number of chats with a word needs no second pass.
    A word found in every chat has no weight and is left out. Columns: account_id,
    title, token, n, weight (rounded to 6 decimals), rank.
    """
    words = histories.where(F.col("kind") == "message").select(*CHAT, F.explode(F.split("text", " ", -1)).alias("token"))
    counts = stored(words.where(~F.col("token").isin(*STOP_TOKENS)).groupBy(*CHAT, "token").agg(F.count(F.lit(1)).alias("n")), "chat-words")
    chats = counts.select(*CHAT).distinct().count()
    spread = counts.groupBy("token").agg(F.count(F.lit(1)).alias("chats"))
    weight = F.round(F.col("n") * F.ln(F.lit(float(chats)) / F.col("chats")), 6)
    weighted = counts.join(spread, "token").withColumn("weight", weight).where("weight > 0")
    return top_k(weighted, CHAT, "token", k, n="weight").select(*CHAT, "token", "n", "weight", "rank")


# DuckDB reference SQL over the views export_lines and export_files.

CHAT_KEYWORDS_SQL = f"""WITH h AS ({merge_reexports_sql(messages_sql())}),
w AS (SELECT account_id, title, unnest(string_split(text, ' ')) AS token FROM h WHERE kind = 'message'),
f AS (SELECT account_id, title, token, count(*) AS n FROM w WHERE token NOT IN ('', '<Media', 'omitted>') GROUP BY ALL),
g AS (SELECT *, round(n * ln((SELECT count(*) FROM (SELECT DISTINCT account_id, title FROM f))::DOUBLE
        / count(*) OVER (PARTITION BY token)), 6) AS weight FROM f),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY account_id, title ORDER BY weight DESC, token) AS INTEGER) AS rank
      FROM g WHERE weight > 0)
SELECT account_id, title, token, n, weight, rank FROM r WHERE rank <= 10"""
