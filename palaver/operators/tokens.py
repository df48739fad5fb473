"""Word statistics: tokens, most used words, long words, smileys, flagged words.

A token is a piece of message text between single U+0020 spaces; nothing
else separates, so a line feed stays inside a token. Case and punctuation
are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.config import LIMITS, LONG_WORD_MIN_UNITS, SMILEYS, STOP_TOKENS
from palaver.functions.ranking import scope_keys, top_k
from palaver.functions.text import smiley_token, utf16_length
from palaver.operators.ingest import on_messages, top_sql
from palaver.sources.lexicon import LOAD_LEXICON_SQL


def tokenize(messages: DataFrame, stop_tokens: Sequence[str] = STOP_TOKENS) -> DataFrame:
    """One row per word piece. Columns: chat_id, msg_no, sender, pos, token.

    ``pos`` numbers all pieces of a text from 1, dropped ones included.
    """
    pieces = messages.select(
        "chat_id",
        "msg_no",
        "sender",
        F.posexplode(F.split(F.col("text"), " ", -1)).alias("pos0", "token"),
    )
    return pieces.where(~F.col("token").isin(*stop_tokens)).select(
        "chat_id",
        "msg_no",
        "sender",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        "token",
    )


def _ranked(tokens: DataFrame, by_sender: bool, k: int, item: str = "token") -> DataFrame:
    keys = scope_keys(by_sender)
    counts = tokens.groupBy(*keys, item).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, keys, item, k).select(*keys, item, "n", "rank")


def _k(stat: str, by_sender: bool, k: int | None) -> int:
    return k if k is not None else LIMITS[stat][1 if by_sender else 0]


def long_tokens(tokens: DataFrame, min_units: int = LONG_WORD_MIN_UNITS) -> DataFrame:
    return tokens.where(utf16_length(F.col("token")) >= min_units)


def smiley_uses(tokens: DataFrame, smileys: str = SMILEYS) -> DataFrame:
    """Tokens made only of smileys, each credited to its last smiley."""
    return tokens.where(smiley_token(F.col("token"), smileys)).withColumn(
        "smiley", F.substring(F.col("token"), -1, 1)
    )


def flagged_tokens(tokens: DataFrame, words: DataFrame) -> DataFrame:
    """Tokens equal to a listed word (exact). ``words`` has a ``word`` column."""
    return tokens.join(words, tokens["token"] == words["word"], "left_semi")


def top_words(messages: DataFrame, k: int | None = None, by_sender: bool = False) -> DataFrame:
    return _ranked(tokenize(messages), by_sender, _k("words", by_sender, k))


def top_long_words(
    messages: DataFrame,
    k: int | None = None,
    by_sender: bool = False,
    min_units: int = LONG_WORD_MIN_UNITS,
) -> DataFrame:
    """Most used tokens of at least ``min_units`` UTF-16 code units."""
    return _ranked(long_tokens(tokenize(messages), min_units), by_sender, _k("long_words", by_sender, k))


def top_smileys(
    messages: DataFrame, k: int | None = None, by_sender: bool = False, smileys: str = SMILEYS
) -> DataFrame:
    uses = smiley_uses(tokenize(messages), smileys)
    return _ranked(uses, by_sender, _k("smileys", by_sender, k), item="smiley")


def top_flagged_words(
    messages: DataFrame, words: DataFrame, k: int | None = None, by_sender: bool = False
) -> DataFrame:
    return _ranked(flagged_tokens(tokenize(messages), words), by_sender, _k("flagged_words", by_sender, k))


def corpus_top_words(messages: DataFrame, k: int = 100) -> DataFrame:
    """Most used tokens of the whole corpus with the number of chats using them.

    Counts are first combined per (chat, token) so the distinct-chat count
    needs no second pass. Columns: token, n, n_chats, rank.
    """
    per_chat = tokenize(messages).groupBy("chat_id", "token").agg(F.count(F.lit(1)).alias("n"))
    counts = per_chat.groupBy("token").agg(
        F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("n_chats")
    )
    return top_k(counts, [], "token", k).select("token", "n", "n_chats", "rank")


def flagged_messages(messages: DataFrame, words: DataFrame) -> DataFrame:
    """Messages using a listed word, with the number of such tokens.

    Columns: chat_id, msg_no, sender, msg_date, n_flagged.
    """
    pieces = messages.select("chat_id", "msg_no", "sender", "msg_date", F.explode(F.split(F.col("text"), " ", -1)).alias("token"))
    hits = flagged_tokens(pieces.where(~F.col("token").isin(*STOP_TOKENS)), words)
    return hits.groupBy("chat_id", "msg_no", "sender", "msg_date").agg(F.count(F.lit(1)).alias("n_flagged"))


# DuckDB SQL, appended to messages_sql(): tokens as the CTE ``tk``.
TOKENS_SQL = """,
tk AS (
  SELECT chat_id, msg_no, sender, CAST(pos AS INTEGER) AS pos, parts[pos] AS token FROM (
    SELECT chat_id, msg_no, sender, parts, generate_subscripts(parts, 1) AS pos
    FROM (SELECT chat_id, msg_no, sender, string_split(text, ' ') AS parts FROM m))
  WHERE parts[pos] NOT IN ('', '<Media', 'omitted>')
)
"""

UTF16_LEN_SQL = "(length({t}) + length(regexp_replace({t}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"
SMILEY_MATCH_SQL = "regexp_full_match({t}, '[" + SMILEYS + "]+')"


# DuckDB reference SQL over the views export_lines, export_files and word_lists.


_FLAGGED = f"token IN (SELECT word FROM ({LOAD_LEXICON_SQL}) WHERE list_name = 'flagged')"
_LONG = UTF16_LEN_SQL.format(t="token") + " >= 5"
_SMILEY_USES = ",\nsm AS (SELECT *, right(token, 1) AS smiley FROM tk WHERE " + SMILEY_MATCH_SQL.format(t="token") + ")"

TOKENIZE_SQL = on_messages("SELECT chat_id, msg_no, sender, pos, token FROM tk", TOKENS_SQL)
TOP_WORDS_SQL = on_messages(top_sql(["chat_id"], "token", 5, "tk"), TOKENS_SQL)
TOP_WORDS_BY_SENDER_SQL = on_messages(top_sql(["chat_id", "sender"], "token", 3, "tk"), TOKENS_SQL)
TOP_LONG_WORDS_SQL = on_messages(top_sql(["chat_id"], "token", 10, "tk", f"WHERE {_LONG}"), TOKENS_SQL)
TOP_LONG_WORDS_BY_SENDER_SQL = on_messages(
    top_sql(["chat_id", "sender"], "token", 4, "tk", f"WHERE {_LONG}"), TOKENS_SQL
)
TOP_SMILEYS_SQL = on_messages(top_sql(["chat_id"], "smiley", 10, "sm"), TOKENS_SQL + _SMILEY_USES)
TOP_SMILEYS_BY_SENDER_SQL = on_messages(
    top_sql(["chat_id", "sender"], "smiley", 5, "sm"), TOKENS_SQL + _SMILEY_USES
)
TOP_FLAGGED_WORDS_SQL = on_messages(top_sql(["chat_id"], "token", 10, "tk", f"WHERE {_FLAGGED}"), TOKENS_SQL)
TOP_FLAGGED_WORDS_BY_SENDER_SQL = on_messages(
    top_sql(["chat_id", "sender"], "token", 5, "tk", f"WHERE {_FLAGGED}"), TOKENS_SQL
)
CORPUS_TOP_WORDS_SQL = on_messages(
    """SELECT token, n, n_chats, CAST(rank AS INTEGER) AS rank FROM (
  SELECT token, count(*) AS n, count(DISTINCT chat_id) AS n_chats,
         row_number() OVER (ORDER BY count(*) DESC, token) AS rank
  FROM tk GROUP BY token) WHERE rank <= 100""",
    TOKENS_SQL,
)
FLAGGED_MESSAGES_SQL = on_messages(
    f"""SELECT m.chat_id, m.msg_no, m.sender, m.msg_date, c.n_flagged FROM m JOIN (
  SELECT chat_id, msg_no, count(*) AS n_flagged FROM tk WHERE {_FLAGGED} GROUP BY chat_id, msg_no) c
ON m.chat_id = c.chat_id AND m.msg_no = c.msg_no""",
    TOKENS_SQL,
)
