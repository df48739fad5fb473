"""Mixing document sources to target weights.

Every source is cut into blocks of documents by a hash. A source whose target is
2.3 times its size (with a higher repeat limit) uses all its blocks twice and a
random 30% of them once more. How many blocks of each source go to each output
shard is drawn in a splitting tree: a node halves its shards and draws the left
half's blocks from a multivariate hypergeometric distribution. Every draw is
seeded by its node, so any task can walk the tree by itself and all agree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from palaver.sources.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"

# A block holds about this much; a source always has at least one block.
BLOCK_WORDS = 1 << 20
BLOCK_DOCUMENTS = 1 << 12

# Blocks in an output shard.
SHARD_BLOCKS = 16

SEED = 20240601


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, repeat: float) -> list[float]:
    """Divide ``total`` by weight; what lies above ``repeat`` times a size is shared again among the others."""
    limits = [repeat * size for size in sizes]
    targets = [0.0] * len(sizes)
    free = list(range(len(sizes)))
    while free:
        each = total / sum(weights[i] for i in free)
        above = [i for i in free if weights[i] * each > limits[i]]
        if not above:
            for i in free:
                targets[i] = weights[i] * each
            break
        for i in above:
            targets[i] = limits[i]
            total -= limits[i]
        free = [i for i in free if i not in set(above)]
    return targets


class SplittingTree:
    """Deals the drawn blocks of all sources to ``shards`` output shards."""

    def __init__(self, blocks: Sequence[int], shards: int, seed: int):
        self.blocks, self.shards, self.seed = np.asarray(blocks, np.int64), shards, seed
        self.known: dict[tuple[int, int], np.ndarray] = {}

    def _left(self, low: int, high: int, blocks: np.ndarray) -> np.ndarray:
        """Blocks of each source that the left half of shards low..high-1 gets."""
        if (low, high) not in self.known:
            share = int(blocks.sum()) * ((high - low) // 2) // (high - low)
            rng = np.random.default_rng([self.seed, low, high])
            self.known[low, high] = rng.multivariate_hypergeometric(blocks, share, method="marginals")
        return self.known[low, high]

    def shard_of(self, source: int, position: int) -> int:
        """The shard of one block, given its place among the drawn blocks of its source."""
        low, high, blocks = 0, self.shards, self.blocks
        while high - low > 1:
            middle, left = low + (high - low) // 2, self._left(low, high, blocks)
            if position < left[source]:
                high, blocks = middle, left
            else:
                low, blocks, position = middle, blocks - left, position - int(left[source])
        return low


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    repeat: float = 2.0,
    seed: int = SEED,
) -> DataFrame:
    """Decide how often each document is used and in which output shards.

    Sources in code point order, null last, get ``weights`` in turn and together
    ``share`` times the words of all documents, but each at most ``repeat`` times
    its own words. Columns: row (the document with all its columns), size (its
    words; 0 for a null text), source_size, target (words), shards (one entry for
    each use; empty if the mix leaves the document out).

    The last block that a source needs is used in part: its documents are taken
    in random order as long as they fit, then one more if that comes closer to
    the target. Documents are used whole. Rows that share source and doc_id share
    a decision. The same table gives the same mix again. A source of empty
    texts has target 0, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    draw = F.xxhash64("doc_id", F.lit(seed))
    sized = stored(docs.select("source", word_count(F.col("text")).alias("size"), draw.alias("draw")), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs")).collect()
    totals.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r.words for r in totals]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(totals))], share * sum(sizes), repeat)
    sources = spark.createDataFrame(
        [
            (i, r.source, r.words, t, max(1, -(-r.words // BLOCK_WORDS), -(-r.docs // BLOCK_DOCUMENTS)), int(t // r.words) if r.words else 0)
            for i, (r, t) in enumerate(zip(totals, targets, strict=True))
        ],
        "source_no int, source string, source_size long, target double, source_blocks long, rounds int",
    )

    def in_blocks(rows: DataFrame) -> DataFrame:
        known = rows.join(F.broadcast(sources.withColumnRenamed("source", "known")), F.col("source").eqNullSafe(F.col("known")))
        return known.withColumn("block", F.pmod("draw", "source_blocks")).drop("known")

    blocks = _draw_blocks(in_blocks(sized), len(totals), seed)
    last = _fill_last_blocks(in_blocks(sized).join(blocks.where("rest is not null"), ["source_no", "block"]))
    rows = docs.select(F.struct("*").alias("row"), "source", word_count(F.col("text")).alias("size"), draw.alias("draw"))
    uses = F.when(F.col("taken"), F.concat("shards", F.array("last_shard"))).otherwise(F.col("shards"))
    return (
        in_blocks(rows)
        .join(blocks, ["source_no", "block"])
        .join(last, ["source_no", "draw"], "left")
        .select("row", "size", "source_size", "target", uses.alias("shards"))
    )


def _draw_blocks(sized: DataFrame, sources: int, seed: int) -> DataFrame:
    """Per block: the shards of its full uses, and what a use in part may still take (``rest``)."""
    order = Window.partitionBy("source_no").orderBy(F.xxhash64("block", F.lit(seed)), "block")
    blocks = sized.groupBy("source_no", "block", "source_blocks", "rounds", "target", "source_size").agg(F.sum("size").alias("words"))
    more = F.col("target") - F.col("rounds") * F.col("source_size") - (F.col("until") - F.col("words"))
    blocks = (
        blocks.withColumns({"until": F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)), "place": F.row_number().over(order) - 1})
        .withColumn("more", more)
        .withColumn("whole", F.col("rounds") + F.when((F.col("more") >= F.col("words")) & (F.col("words") > 0), 1).otherwise(0))
        .withColumn("rest", F.expr("if(more > 0 and more < words, more, null)"))
    )
    blocks = stored(blocks.select("source_no", "block", "source_blocks", "place", "whole", "rest"), "mixed-blocks")
    drawn = {r.source_no: r.n for r in blocks.groupBy("source_no").agg(F.sum(F.expr("whole + if(rest is null, 0, 1)")).alias("n")).collect()}
    counts = [int(drawn.get(i, 0)) for i in range(sources)]
    tree = SplittingTree(counts, max(1, math.ceil(sum(counts) / SHARD_BLOCKS)), seed)

    @F.pandas_udf("array<int>")
    def shards_of(source_no: pd.Series, place: pd.Series, source_blocks: pd.Series, uses: pd.Series) -> pd.Series:
        rows = zip(source_no, place, source_blocks, uses, strict=True)
        return pd.Series([[tree.shard_of(s, p + i * b) for i in range(n)] for s, p, b, n in rows])

    uses = F.expr("cast(whole + if(rest is null, 0, 1) as int)")
    dealt = blocks.withColumn("dealt", shards_of("source_no", "place", "source_blocks", uses))
    return stored(
        dealt.select("source_no", "block", "rest", F.expr("slice(dealt, 1, cast(whole as int))").alias("shards"), F.expr("if(rest is null, null, element_at(dealt, -1))").alias("last_shard")),
        "dealt-blocks",
    )


def _fill_last_blocks(sized: DataFrame) -> DataFrame:
    """The documents taken from the block that each source uses in part."""

    def fill(docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.groupby(["source_no", "draw"], as_index=False).agg({"size": "sum", "rest": "first"}).sort_values("draw")
        gap, taken = float(docs["rest"].iloc[0]), []
        for size in docs["size"]:
            taken.append(size <= gap)
            gap -= size * taken[-1]
        docs["taken"] = taken
        others = docs.loc[~docs["taken"], "size"]
        if len(others) and others.min() - gap < gap:
            docs.loc[others.idxmin(), "taken"] = True
        return docs[["source_no", "draw", "taken"]]

    one_block = sized.select("source_no", "draw", "size", "rest").groupBy("source_no")
    return one_block.applyInPandas(fill, "source_no int, draw long, taken boolean").where("taken")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, a row for each use, shuffled inside each output shard."""
    uses = mix(docs, **settings).select("row", F.posexplode("shards").alias("use", "shard"))
    return uses.repartition("shard").sortWithinPartitions("shard", F.xxhash64("row.doc_id", "use", F.lit(SEED))).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much the mix takes of each of the folder's documents."""
    taken = F.size("shards") * F.col("size")
    mixed = mix(read_table(spark, folder, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target", taken.alias("taken"), "shards")
