"""Lay the statistics table out as report text, one ordered block per scope.

A report opens with the whole-chat block, then one block per sender in
binary order of sender name. Each block runs through the sections in a fixed
order; a count section keeps its heading even when it has no rows. Group
chats and one-to-one chats differ only in the wording of the two span lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palaver.config import NOTIFICATION_LABEL
from palaver.functions.ordered import running_sum
from palaver.plans.stats import SECTIONS

# Section headings, in report order.
HEADINGS = {
    "senders": "Senders (sender, messages):",
    "media": "Media files shared:",
    "dates": "Busiest dates (date, messages):",
    "times": "Busiest times (time, messages):",
    "texts": "Most repeated messages (text, times sent):",
    "words": "Most used words (word, uses):",
    "long_words": "Most used long words (word, uses):",
    "flagged_words": "Flagged words (word, uses):",
    "smileys": "Smileys (smiley, uses):",
    "streak": "Longest streak:",
    "silence": "Longest silence:",
}

# Lead-in of the span lines by (group chat, whole-chat scope).
STREAK_LEAD = {
    (True, True): "The group was active on consecutive days for",
    (True, False): "Your longest run of active days in the group was",
    (False, True): "You two talked on consecutive days for",
    (False, False): "Your longest run of active days in this chat was",
}
SILENCE_LEAD = {
    (True, True): "The group's longest silence lasted",
    (True, False): "Your longest silence in the group lasted",
    (False, True): "Your longest silence with each other lasted",
    (False, False): "Your longest silence in this chat lasted",
}

_SPAN = ("streak", "silence")


def _lead(table: dict, group: Column, chat_scope: Column) -> Column:
    expr = None
    for (g, c), text in table.items():
        cond = (group == F.lit(g)) & (chat_scope == F.lit(c))
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr


def render_report(
    stats: DataFrame,
    senders: DataFrame,
    files: DataFrame | None = None,
    label: str = NOTIFICATION_LABEL,
) -> DataFrame:
    """Report lines per chat. Columns: chat_id, line_no, line.

    Lines are numbered one block (the whole chat, or one sender) per window,
    so a chat with very many senders is not numbered in a single task.

    ``stats`` is a chat_stats table, ``senders`` the list_senders table (it
    orders the sender blocks) and ``files`` the catalog whose ``is_group``
    picks the wording (false when null or absent).
    """
    section_no = {s: i for i, s in enumerate(SECTIONS)}
    blocks = senders.select(
        "chat_id", F.col("sender"), F.col("sender_no").cast("int").alias("block_no")
    ).unionByName(
        senders.select("chat_id").distinct().select(
            "chat_id", F.lit(None).cast("string").alias("sender"), F.lit(0).alias("block_no")
        )
    )
    if files is not None:
        blocks = blocks.join(files.select("chat_id", "is_group"), "chat_id", "left")
    else:
        blocks = blocks.withColumn("is_group", F.lit(None).cast("boolean"))
    blocks = blocks.withColumn("is_group", F.coalesce(F.col("is_group"), F.lit(False)))

    title = F.when(F.col("block_no") == 0, F.lit("ALL STATS")).otherwise(
        F.concat(F.lit("Stats of "), F.col("sender"))
    )
    titles = blocks.select(
        "chat_id", "block_no", F.lit(-1).alias("section_no"), F.lit(0).alias("sub"), title.alias("line")
    )
    names = F.array(*[F.lit(s) for s in SECTIONS])
    heads = blocks.select("chat_id", "sender", "block_no", F.posexplode(names).alias("section_no", "stat"))
    heads = heads.where(
        ~((F.col("sender") == F.lit(label)) & F.col("stat").isin(*_SPAN))
    )
    heading = F.element_at(F.create_map(*[x for s in SECTIONS for x in (F.lit(s), F.lit(HEADINGS[s]))]), F.col("stat"))
    head_lines = heads.select(
        "chat_id", "block_no", "section_no", F.lit(0).alias("sub"), heading.alias("line")
    )

    # the whole chat's block has number 0; a sender may have an empty name
    of_sender = F.concat(F.lit("sender "), F.coalesce("sender", F.lit("")))
    keyed = stats.withColumn("block_key", F.when(F.col("scope") == "chat", "chat").otherwise(of_sender))
    bkeys = blocks.select("chat_id", F.when(F.col("block_no") == 0, "chat").otherwise(of_sender).alias("block_key"), "block_no", "is_group")
    rows = keyed.join(bkeys, ["chat_id", "block_key"], "inner")
    sec = F.element_at(F.create_map(*[x for s in SECTIONS for x in (F.lit(s), F.lit(section_no[s]))]), F.col("stat"))
    chat_scope = F.col("scope") == "chat"
    dates = F.when(
        F.col("from_date").isNotNull(),
        F.format_string(" from %s to %s", F.col("from_date").cast("string"), F.col("to_date").cast("string")),
    ).otherwise(F.lit(""))
    span = F.concat(
        F.when(F.col("stat") == "streak", _lead(STREAK_LEAD, F.col("is_group"), chat_scope)).otherwise(
            _lead(SILENCE_LEAD, F.col("is_group"), chat_scope)
        ),
        F.lit(" "),
        F.col("n").cast("string"),
        F.lit(" days"),
        dates,
        F.lit("."),
    )
    line = (
        F.when(F.col("stat") == "media", F.col("n").cast("string"))
        .when(F.col("stat").isin(*_SPAN), span)
        .when(F.col("stat").isin("flagged_words", "smileys"), F.format_string("(%s, %d)", F.col("item"), F.col("n")))
        .otherwise(F.format_string("(%s,%d)", F.col("item"), F.col("n")))
    )
    item_lines = rows.select("chat_id", "block_no", sec.alias("section_no"), F.col("rank").alias("sub"), line.alias("line"))

    lines = titles.unionByName(head_lines).unionByName(item_lines)
    numbered = running_sum(
        lines, ["chat_id"], ["block_no", "section_no", "sub"], F.lit(1), "line_no", F.col("block_no").cast("long")
    )
    return numbered.select("chat_id", "line_no", "line")
