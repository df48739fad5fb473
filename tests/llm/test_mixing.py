"""Source mixing: targets by hand, and what the mix takes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from palaver.llm import mixing


def test_excess_is_shared_again():
    # 150 in all; a may take 20, b and c share the other 130 as 1:2, but b at most 40
    assert mixing.share_out([10, 20, 70], [3, 1, 2], 150, 2) == pytest.approx([20, 130 / 3 if 130 / 3 < 40 else 40, 90])
    assert mixing.share_out([0, 100], [3, 1], 150, 2) == [0, 150]
    assert mixing.share_out([], [], 0, 2) == []


def test_splitting_tree_deals_every_block_once():
    tree = mixing.SplittingTree([50, 0, 131], shards=12, seed=1)
    dealt = np.zeros((12, 3), int)
    for source, blocks in enumerate([50, 0, 131]):
        for place in range(blocks):
            dealt[tree.shard_of(source, place), source] += 1
    assert dealt.sum(axis=0).tolist() == [50, 0, 131]
    assert dealt.sum(axis=1).min() >= 14 and dealt.sum(axis=1).max() <= 16
    again = mixing.SplittingTree([50, 0, 131], shards=12, seed=1)
    assert [again.shard_of(2, p) for p in range(131)] == [tree.shard_of(2, p) for p in range(131)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Three sources and a null one; words of 1 to 40, some texts null or empty."""
    words = F.repeat(F.lit("word "), (F.col("id") * 7 % 40 + 1).cast("int"))
    text = F.when(F.col("id") % 97 == 0, None).when(F.col("id") % 89 == 0, "").otherwise(words)
    source = F.when(F.col("id") % 3 == 0, "Z").when(F.col("id") % 3 == 1, "a").when(F.col("id") % 6 == 2, "é")
    return spark.range(4000).select(F.col("id").alias("doc_id"), text.alias("text"), source.alias("source"), F.lit(1).alias("shards"))


@pytest.mark.parametrize("block_documents", [50, 4096])
def test_every_source_meets_its_target(corpus, monkeypatch, block_documents):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", block_documents)
    mixed = mixing.mix(corpus).withColumn("uses", F.size("shards"))
    sums = {
        r.source: r
        for r in mixed.groupBy("row.source").agg(F.sum("size").alias("size"), F.max("source_size").alias("source_size"), F.max("target").alias("target"), F.sum(F.col("size") * F.col("uses")).alias("taken")).collect()
    }
    weights = {"Z": 3, "a": 1, "é": 2, None: 3}
    assert mixed.count() == 4000 and mixed.agg(F.max("uses")).first()[0] == 2
    total = sum(r["size"] for r in sums.values())
    for source, r in sums.items():
        assert r["size"] == r.source_size and abs(r.taken - r.target) <= 20  # half the longest document
        assert r.target <= 2 * r.source_size
    free = [s for s, r in sums.items() if r.target < 2 * r.source_size]
    assert len({round(sums[s].target / weights[s], 6) for s in free}) == 1
    assert sum(r.target for r in sums.values()) == pytest.approx(1.5 * total)


def test_mixed_documents_repeat_rows_and_rerun_alike(corpus):
    first, second = (mixing.mixed_documents(corpus).groupBy("doc_id").count().orderBy("doc_id").collect() for _ in range(2))
    assert first == second
    assert mixing.mixed_documents(corpus).columns == corpus.columns
    assert mixing.mix(corpus.where("false")).count() == 0
    assert mixing.mix(corpus.where("text is null")).where("size(shards) > 0").count() == 0
