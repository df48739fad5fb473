"""Top-k per scope with a deterministic tie-break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHAT_KEYS = ("chat_id",)
SENDER_KEYS = ("chat_id", "sender")


def scope_keys(by_sender: bool) -> list[str]:
    return list(SENDER_KEYS if by_sender else CHAT_KEYS)


def top_k(counts: DataFrame, keys: Sequence[str], item: str, k: int, n: str = "n") -> DataFrame:
    """Keep the ``k`` largest ``n`` of each scope, ties by ``item`` ascending.

    ``rank`` is 1, 2, ... without gaps or shared values. ``k`` is a literal
    bound, so Spark plans a partial WindowGroupLimit before the shuffle and a
    scope with many items never moves more than ``k`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc(n), F.asc(item))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(int(k)))
        .withColumn("rank", F.col("rank").cast("int"))
    )
