"""Per-group sequence helpers that stay parallel inside one huge group.

A plain ``Window.partitionBy(chat_id).orderBy(line_no)`` sends a whole chat to
one task, and a single chat may hold a third of all rows. These helpers cut
each group into blocks of a monotone ``block`` expression (for example
``line_no div 2**20``), work inside ``(group, block)`` windows, and stitch the
blocks together through a small per-block table (one row per block), so no
task ever holds more than one block of a group.

Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLK = "__blk"


def block_of(order: Column | str, size: int) -> Column:
    """Block number of an integer order column: ``order div size``."""
    col = F.col(order) if isinstance(order, str) else order
    return F.floor(col / F.lit(size)).cast("long")


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    block: Column,
) -> DataFrame:
    """Add ``out``: inclusive running sum of ``value`` per key group in ``order``.

    ``block`` must never decrease along ``order`` within a group.
    """
    keys = list(keys)
    d = df.withColumn(_BLK, block).withColumn("__v", value.cast("long"))
    w = (
        Window.partitionBy(*keys, _BLK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    d = d.withColumn("__local", F.sum("__v").over(w))
    totals = d.groupBy(*keys, _BLK).agg(F.sum("__v").alias("__tot"))
    before = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, _BLK, F.coalesce(F.sum("__tot").over(before), F.lit(0)).alias("__off")
    )
    return (
        d.join(offsets, [*keys, _BLK], "inner")
        .withColumn(out, F.col("__local") + F.col("__off"))
        .drop(_BLK, "__v", "__local", "__off")
    )


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    block: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each column: its value on the preceding row of the
    group in ``order`` (null on the first row), like ``lag`` over the group.
    """
    keys, cols, order = list(keys), list(cols), list(order)
    d = df.withColumn(_BLK, block)
    w = Window.partitionBy(*keys, _BLK).orderBy(*order)
    for c in cols:
        d = d.withColumn(prefix + c, F.lag(c).over(w))
    d = d.withColumn("__first", F.row_number().over(w) == 1)
    last = d.groupBy(*keys, _BLK).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("__last")
    )
    wb = Window.partitionBy(*keys).orderBy(_BLK)
    carry = last.select(*keys, _BLK, F.lag("__last").over(wb).alias("__carry"))
    d = d.join(carry, [*keys, _BLK], "inner")
    for c in cols:
        d = d.withColumn(
            prefix + c,
            F.when(F.col("__first"), F.col("__carry")[c]).otherwise(F.col(prefix + c)),
        )
    return d.drop(_BLK, "__first", "__carry")


def gap_sessions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ts: str,
    gap_seconds: int,
    block: Column,
    out: str = "session_no",
) -> DataFrame:
    """Add ``out``: session number per group, a new session starting at the
    first row and wherever ``ts`` is more than ``gap_seconds`` after the
    previous row's ``ts`` (in ``order``; a step backwards never starts one).

    One window pass per (group, block) finds the starts inside each block; a
    per-block table decides whether each block's first row starts a session
    (from the previous block's last ``ts``) and offsets the block's numbers.
    """
    keys, order = list(keys), list(order)
    d = df.withColumn(_BLK, block)
    w = Window.partitionBy(*keys, _BLK).orderBy(*order)
    prev = F.lag(ts).over(w)
    d = d.withColumn("__prev", prev).withColumn("__first", F.row_number().over(w) == 1)
    inner = (~F.col("__first")) & (F.timestamp_diff("SECOND", F.col("__prev"), F.col(ts)) > F.lit(gap_seconds))
    d = d.withColumn("__start", inner.cast("long")).withColumn(
        "__inner", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    pos = F.struct(*order)
    blocks = d.groupBy(*keys, _BLK).agg(
        F.min_by(ts, pos).alias("__first_ts"),
        F.max_by(ts, pos).alias("__last_ts"),
        F.sum("__start").alias("__inner_total"),
    )
    wb = Window.partitionBy(*keys).orderBy(_BLK)
    prev_last = F.lag("__last_ts").over(wb)
    first_starts = (prev_last.isNull() | (F.timestamp_diff("SECOND", prev_last, F.col("__first_ts")) > F.lit(gap_seconds))).cast("long")
    blocks = blocks.withColumn("__first_start", first_starts).withColumn(
        "__total", F.col("__inner_total") + F.col("__first_start")
    )
    blocks = blocks.select(
        *keys,
        _BLK,
        "__first_start",
        F.coalesce(F.sum("__total").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"),
    )
    return (
        d.join(blocks, [*keys, _BLK], "inner")
        .withColumn(out, F.col("__off") + F.col("__first_start") + F.col("__inner"))
        .drop(_BLK, "__prev", "__first", "__start", "__inner", "__first_start", "__off")
    )
