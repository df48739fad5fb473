"""Exact deduplication: hand-worked groups and a comparison with SQL."""

import oracle
import pytest
from pyspark.sql import functions as F

from palaver.llm import exact_dedup


def found(docs):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.copy_groups(docs).collect()}


def test_white_space_does_not_count_and_longest_original_stays(documents):
    docs = documents((1, "a b"), (2, "a  b\n"), (3, "ab"), (4, "A b"), (5, "a b"))
    assert found(docs) == {1: (2, 3, False), 2: (2, 3, True), 3: (2, 3, False), 4: (4, 1, True), 5: (5, 1, True)}


def test_null_empty_and_blank_texts_are_equal(documents):
    assert found(documents((3, None), (2, ""), (4, " \t"), (9, "x"))) == {
        2: (4, 3, False), 3: (4, 3, False), 4: (4, 3, True), 9: (9, 1, True),
    }


def test_ties_go_to_the_smallest_id_and_empty_table_gives_nothing(documents):
    assert found(documents((8, "xy"), (5, "xy"))) == {8: (5, 2, False), 5: (5, 2, True)}
    assert found(documents((1, "x")).where("false")) == {}


def test_drop_copies_keeps_columns_and_one_of_repeated_rows(documents):
    docs = documents((1, "a b", "en"), (1, "a b", "en"), (2, "ab", "de"), (3, None), (4, "long " * 50_000))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_large_group_and_joined_filter(spark, documents, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BROADCAST_WORDS", 0)
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "copy").otherwise(F.col("id").cast("string")).alias("text"))
    groups = exact_dedup.copy_groups(docs)
    assert groups.where("group_size = 1000 and keep_id = 0").count() == 1000
    assert groups.where("group_size = 1 and kept").count() == 2000


@pytest.mark.parametrize("size", ["sf0.01"])
def test_equals_sql(spark, sf001, size):
    assert oracle.diff(exact_dedup.exact_copies(spark, sf001), sf001, exact_dedup.EXACT_DEDUP_SQL) == ""
