"""All eleven chat statistics at both scopes as one long table.

Each message is expanded once into the (statistic, item) pairs it counts
toward; one aggregation counts them per (chat, sender), the whole-chat
figures are sums of those, and the per-sender scope is a grouping key,
never a loop over senders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palaver.config import LIMITS, LONG_WORD_MIN_UNITS, MEDIA_PLACEHOLDER, NOTIFICATION_LABEL, SMILEYS, STOP_TOKENS
from palaver.functions.text import smiley_token, utf16_length
from palaver.operators.spans import scope_dates, silence_of, streak_of
from palaver.operators.feed import FEED_TO_MESSAGES_SQL
from palaver.operators.ingest import messages_sql, top_sql
from palaver.operators.tokens import SMILEY_MATCH_SQL, TOKENS_SQL, UTF16_LEN_SQL
from palaver.sources.lexicon import LOAD_LEXICON_SQL
from palaver.sources.tables import stored

# Chats of up to this many messages are counted in one task each.
CHAT_IN_TASK = 1 << 16

# Messages that a task counts, unless a chat has more; few enough to stay in memory.
MESSAGES_PER_TASK = 1 << 15

STAT_COLUMNS = ["chat_id", "scope", "sender", "stat", "rank", "item", "n", "from_date", "to_date"]

# Order of the sections in a report.
SECTIONS = [
    "senders",
    "media",
    "dates",
    "times",
    "texts",
    "words",
    "long_words",
    "flagged_words",
    "smileys",
    "streak",
    "silence",
]


def _item(stat: str, value: Column, v: Column | None = None) -> Column:
    return F.struct(
        F.lit(stat).alias("stat"),
        value.cast("string").alias("item"),
        (v if v is not None else F.lit(1)).cast("long").alias("v"),
    )


def _items(messages: DataFrame) -> DataFrame:
    """Every (stat, item, v) a message contributes to the count statistics.

    v is 1 except for 'media', which every message carries with v = 1 for
    the placeholder and 0 otherwise, so senders without media keep a zero.
    Long and flagged words are found among the counted words later. Optional
    items are null and dropped after the explode, which keeps the whole
    expansion in generated code. Columns: chat_id, sender, stat, item, v.
    """
    # the whole text comes first, its tokens follow
    pieces = F.concat(F.array("text"), F.coalesce(F.split("text", " ", -1), F.array().cast("array<string>")))
    piece = F.col("piece")
    is_media = piece == F.lit(MEDIA_PLACEHOLDER)
    of_message = F.array(
        _item("senders", F.col("sender")),
        _item("media", F.lit(None), is_media.cast("long")),
        _item("dates", F.col("date_raw")),
        _item("times", F.col("time_raw")),
        F.when(~is_media, _item("texts", piece)),
    )
    of_token = F.array(_item("words", piece), F.when(smiley_token(piece, SMILEYS), _item("smileys", F.substring(piece, -1, 1))))
    split = messages.select("chat_id", "sender", "date_raw", "time_raw", F.posexplode(pieces).alias("pos", "piece"))
    split = split.where((F.col("pos") == 0) | ~piece.isin(*STOP_TOKENS))
    items = split.select("chat_id", "sender", F.explode(F.when(F.col("pos") == 0, of_message).otherwise(of_token)).alias("x"))
    return items.where(F.col("x").isNotNull()).select("chat_id", "sender", "x.*")


def _limits() -> Column:
    return F.create_map(*[x for stat, (kc, ks) in LIMITS.items() for x in (F.lit(stat), F.lit(kc), F.lit(f"{stat}:s"), F.lit(ks))])


def _ranked(messages: DataFrame, listed: DataFrame) -> DataFrame:
    """The count statistics of both scopes, counted and ranked.

    The literal bound (the largest limit) lets Spark cut each partition to at
    most that many rows per scope and statistic before a shuffle; the
    per-statistic limit is applied after. Where ``messages`` are dealt out by chat,
    nothing is shuffled.
    """
    word = F.col("stat") == "words"
    counts = _items(messages).groupBy("chat_id", "sender", "stat", "item").agg(F.sum("v").alias("n"))
    stats = F.array(
        F.col("stat"),
        F.when(word & (utf16_length(F.col("item")) >= LONG_WORD_MIN_UNITS), "long_words"),
        F.when(F.col("word").isNotNull(), "flagged_words"),
    )
    counts = counts.join(listed, word & (F.col("item") == F.col("word")), "left")
    counts = counts.select("chat_id", "sender", F.explode(stats).alias("stat"), "item", "n").where("stat is not null")
    scopes = F.array(
        F.struct(F.lit("chat").alias("scope"), F.lit(None).cast("string").alias("sender")),
        F.struct(F.lit("sender").alias("scope"), F.col("sender").alias("sender")),
    )
    keys = ["chat_id", "scope", "sender", "stat"]
    counts = counts.select("chat_id", F.explode(scopes).alias("s"), "stat", "item", "n").select("chat_id", "s.*", "stat", "item", "n")
    counts = counts.groupBy(*keys, "item").agg(F.sum("n").alias("n"))
    w = Window.partitionBy(*keys).orderBy(F.desc("n"), F.asc("item"))
    largest = max(max(v) for v in LIMITS.values())
    key = F.when(F.col("scope") == "chat", F.col("stat")).otherwise(F.concat(F.col("stat"), F.lit(":s")))
    k = F.coalesce(F.element_at(_limits(), key), F.lit(1))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(largest))
    return ranked.where(F.col("rank") <= k)


def chat_stats(messages: DataFrame, flagged_words: DataFrame, label: str = NOTIFICATION_LABEL) -> DataFrame:
    """The eleven statistics for every chat (scope 'chat') and every sender
    of it (scope 'sender'), one row per ranked item or value.

    All nine count statistics come from one aggregation of (chat, sender,
    stat, item) pairs. The messages of an ordinary chat are sent to one task, which
    counts and ranks them; the counts of a chat of more than CHAT_IN_TASK messages are
    spread over all tasks. ``messages`` are read several times.
    Columns: chat_id, scope, sender, stat, rank, item, n, from_date, to_date.
    """
    listed = flagged_words.select("word").distinct()
    sizes = stored(messages.groupBy("chat_id").agg(F.count(F.lit(1)).alias("n")), "chat-sizes")
    huge = sizes.where(F.col("n") > CHAT_IN_TASK).select("chat_id")
    tasks = 1 + (sizes.agg(F.sum("n")).first()[0] or 0) // MESSAGES_PER_TASK
    ordinary = messages.join(F.broadcast(huge), "chat_id", "left_anti").select("chat_id", "sender", "date_raw", "time_raw", "text")
    parts = [_ranked(ordinary.repartition(tasks, "chat_id"), listed)]
    if not huge.isEmpty():
        parts.append(_ranked(messages.join(F.broadcast(huge), "chat_id", "left_semi"), listed))
    no_date = F.lit(None).cast("date")
    parts = [p.withColumns({"from_date": no_date, "to_date": no_date}).select(*STAT_COLUMNS) for p in parts]

    chat_dates, sender_dates = scope_dates(messages, label)
    for stat, fn in (("streak", streak_of), ("silence", silence_of)):
        for dates, keys, scope in ((chat_dates, ["chat_id"], "chat"), (sender_dates, ["chat_id", "sender"], "sender")):
            sender = F.col("sender") if scope == "sender" else F.lit(None).cast("string")
            span = {"scope": F.lit(scope), "sender": sender, "stat": F.lit(stat), "rank": F.lit(1), "item": F.lit(None).cast("string")}
            parts.append(fn(dates, keys).withColumns({**span, "n": F.col("days").cast("long")}).select(*STAT_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB reference SQL.


def chat_stats_sql(prefix: str) -> str:
    """The statistics table over a messages CTE ``m`` defined by ``prefix``
    (a ``WITH ...`` clause); the flagged list comes from the view word_lists."""
    label = NOTIFICATION_LABEL.replace("'", "''")
    long_cond = UTF16_LEN_SQL.format(t="token") + " >= 5"
    smiley_cond = SMILEY_MATCH_SQL.format(t="token")
    ctes = (
        TOKENS_SQL
        + f""",
fl AS (SELECT DISTINCT word FROM ({LOAD_LEXICON_SQL}) WHERE list_name = 'flagged'),
sm AS (SELECT *, right(token, 1) AS smiley FROM tk WHERE {smiley_cond}),
adc AS (SELECT DISTINCT chat_id, msg_date FROM m WHERE msg_date IS NOT NULL),
ads AS (SELECT DISTINCT chat_id, sender, msg_date FROM m WHERE msg_date IS NOT NULL AND sender <> '{label}')
"""
    )

    def ranked(stat: str, by_sender: bool, item: str, source: str, where: str = "") -> str:
        keys = ["chat_id", "sender"] if by_sender else ["chat_id"]
        k = LIMITS[stat][1 if by_sender else 0]
        sender = "sender" if by_sender else "CAST(NULL AS VARCHAR)"
        scope = "sender" if by_sender else "chat"
        return f"""SELECT chat_id, '{scope}' AS scope, {sender} AS sender, '{stat}' AS stat,
  CAST(rank AS INTEGER) AS rank, CAST({item} AS VARCHAR) AS item, CAST(n AS BIGINT) AS n,
  CAST(NULL AS DATE) AS from_date, CAST(NULL AS DATE) AS to_date
FROM ({top_sql(keys, item, k, source, where)})"""

    def spans(by_sender: bool) -> list[str]:
        keys = "chat_id, sender" if by_sender else "chat_id"
        src = "ads" if by_sender else "adc"
        sender = "s.sender" if by_sender else "CAST(NULL AS VARCHAR)"
        scope = "sender" if by_sender else "chat"
        on = " AND s.sender = b.sender" if by_sender else ""
        streak = f"""SELECT chat_id, '{scope}' AS scope, {sender.replace('s.', '')} AS sender, 'streak' AS stat,
  CAST(1 AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS item, CAST(days AS BIGINT) AS n, from_date, to_date FROM (
  SELECT {keys}, days, from_date, to_date,
         row_number() OVER (PARTITION BY {keys} ORDER BY days DESC, from_date) AS r FROM (
    SELECT {keys}, count(*) AS days, min(msg_date) AS from_date, max(msg_date) AS to_date FROM (
      SELECT *, msg_date - CAST(row_number() OVER (PARTITION BY {keys} ORDER BY msg_date) AS INTEGER) AS island
      FROM {src}) GROUP BY {keys}, island)) WHERE r = 1"""
        silence = f"""SELECT s.chat_id, '{scope}' AS scope, {sender} AS sender, 'silence' AS stat,
  CAST(1 AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS item, CAST(coalesce(b.days, 1) AS BIGINT) AS n,
  b.from_date, b.to_date
FROM (SELECT DISTINCT {keys} FROM {src}) s LEFT JOIN (
  SELECT {keys}, gap AS days, prev_date AS from_date, msg_date AS to_date FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY gap DESC, prev_date) AS r FROM (
      SELECT {keys}, msg_date, prev_date, date_diff('day', prev_date, msg_date) AS gap FROM (
        SELECT *, lag(msg_date) OVER (PARTITION BY {keys} ORDER BY msg_date) AS prev_date FROM {src})
      WHERE prev_date IS NOT NULL) WHERE gap > 1) WHERE r = 1) b ON s.chat_id = b.chat_id{on}"""
        return [streak, silence]

    media = "text = '<Media omitted>'"
    parts = [
        ranked("senders", False, "sender", "m"),
        """SELECT chat_id, 'sender', sender, 'senders', CAST(1 AS INTEGER), sender, count(*),
  CAST(NULL AS DATE), CAST(NULL AS DATE) FROM m GROUP BY chat_id, sender""",
        f"""SELECT chat_id, 'chat', CAST(NULL AS VARCHAR), 'media', CAST(1 AS INTEGER), CAST(NULL AS VARCHAR),
  CAST(count(*) FILTER (WHERE {media}) AS BIGINT), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM m GROUP BY chat_id""",
        f"""SELECT chat_id, 'sender', sender, 'media', CAST(1 AS INTEGER), CAST(NULL AS VARCHAR),
  CAST(count(*) FILTER (WHERE {media}) AS BIGINT), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM m GROUP BY chat_id, sender""",
    ]
    for by_sender in (False, True):
        parts += [
            ranked("dates", by_sender, "date_raw", "m"),
            ranked("times", by_sender, "time_raw", "m"),
            ranked("texts", by_sender, "text", "m", f"WHERE NOT ({media})"),
            ranked("words", by_sender, "token", "tk"),
            ranked("long_words", by_sender, "token", "tk", f"WHERE {long_cond}"),
            ranked("flagged_words", by_sender, "token", "tk", "WHERE token IN (SELECT word FROM fl)"),
            ranked("smileys", by_sender, "smiley", "sm"),
            *spans(by_sender),
        ]
    return prefix + ctes + "\n" + "\nUNION ALL\n".join(parts)


CHAT_STATS_SQL = chat_stats_sql(messages_sql())
FEED_CHAT_STATS_SQL = chat_stats_sql(f"WITH m AS ({FEED_TO_MESSAGES_SQL})\n")
