"""Who is central in a chat: influence passed along replies."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.sources.tables import stored

DAMPING = 0.85

# Steps between two stored results; each is one small join and one aggregate.
STEPS = 8

# Iteration ends when the last step changed no value by more than this share.
TOLERANCE = 2e-6

# A chat with at most this many participants and pairs of them is settled in one task (about 100 MB).
ROWS_IN_A_TASK = 1 << 20


def reply_influence(
    messages: DataFrame, transitions: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE, rows_in_a_task: int = ROWS_IN_A_TASK
) -> DataFrame:
    """Influence of each participant: high for those who are answered often, above all by influential ones.

    ``transitions`` are those of reply_transitions. Each participant passes ``damping``
    of their influence on to those they answer, in proportion to how often; the rest,
    and all of those who answer nobody, is spread evenly over the chat. The influence
    of a chat's participants sums to 1. Columns: chat_id, sender, influence.

    Only the part that is passed on has to be iterated: spreading the rest evenly
    scales all values of a chat alike, which dividing by their sum undoes. Values are
    repeated until none changes by more than ``tolerance``. A chat of up to
    ``rows_in_a_task`` participants and pairs does so in one task; larger ones take the
    same steps as joins, spread over the cluster.
    """
    people = messages.where(F.col("kind") == "message").select("chat_id", "sender").distinct()
    answers = transitions.groupBy("chat_id", "to_sender").agg(F.sum("n").alias("all"))
    shares = transitions.join(answers, ["chat_id", "to_sender"]).select(
        "chat_id", F.col("to_sender").alias("sender"), F.col("from_sender").alias("answered"), (damping * F.col("n") / F.col("all")).alias("share")
    )
    rows = stored(people.unionByName(shares, allowMissingColumns=True), "reply-shares")
    large = stored(rows.groupBy("chat_id").count().where(F.col("count") > rows_in_a_task).select("chat_id"), "large-chats")

    def settle(chat: pd.DataFrame) -> pd.DataFrame:
        pairs = chat[chat["answered"].notna()]
        names = pd.Index(chat["sender"][chat["answered"].isna()])
        giver, taker, share = names.get_indexer(pairs["sender"]), names.get_indexer(pairs["answered"]), pairs["share"].to_numpy()
        values, change = np.ones(len(names)), 1.0
        while change > tolerance:
            before, values = values, 1 + np.bincount(taker, values[giver] * share, len(names))
            change = np.max(np.abs(values - before) / values)
        return pd.DataFrame({"chat_id": chat["chat_id"].iloc[0], "sender": names, "influence": values / values.sum()})

    settled = rows.join(large, "chat_id", "left_anti").groupBy("chat_id").applyInPandas(settle, "chat_id string, sender string, influence double")
    if large.isEmpty():
        return settled
    return settled.unionByName(_settle_large(rows.join(large, "chat_id", "left_semi"), tolerance))


def _settle_large(rows: DataFrame, tolerance: float) -> DataFrame:
    """The same steps as joins, one row per pair of participants, so no chat is gathered in one task."""
    values = rows.where("answered is null").select("chat_id", "sender", F.lit(1.0).alias("value"))
    shares, change = rows.where("answered is not null"), 1.0
    while change > tolerance:
        for _ in range(STEPS):
            before = values.select("chat_id", "sender", "value")
            passed = before.join(shares, ["chat_id", "sender"]).select(
                "chat_id", F.col("answered").alias("sender"), (F.col("value") * F.col("share")).alias("value"), F.lit(0.0).alias("was")
            )
            own = before.select("chat_id", "sender", F.lit(1.0).alias("value"), F.col("value").alias("was"))
            values = passed.unionByName(own).groupBy("chat_id", "sender").agg(F.sum("value").alias("value"), F.sum("was").alias("was"))
        values = stored(values, "influence")
        change = values.agg(F.max(F.abs(F.col("value") - F.col("was")) / F.col("value"))).first()[0] or 0.0
    total = values.groupBy("chat_id").agg(F.sum("value").alias("total"))
    return values.join(total, "chat_id").select("chat_id", "sender", (F.col("value") / F.col("total")).alias("influence"))
