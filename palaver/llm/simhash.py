"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a small bit distance are found with a hierarchical index.
Fingerprints that agree in one of several bit blocks are gathered and sorted by
Gray rank, which puts similar bit patterns next to each other. Over the sorted
list lies a tree whose nodes hold the bits that all their members share. Two
nodes whose shared bits already differ too often are set aside with everything
below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.llm.components import connected_components
from palaver.sources.tables import read_table, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Larger groups of fingerprints are divided by a further bit block.
GROUP_LIMIT = 1 << 17

# Members of a tree node, and pairs of nodes compared at a time.
FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half the XXH64 hashes of the text's shingles.

    Letters A-Z are lowered; shingles count as often as they occur. A text with
    fewer words has one shingle of them all, one without words the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 15):
        bits = np.unpackbits(hashes[i : i + (1 << 15)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns doc_id, fingerprint (the 64 bits as a signed long)."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "fingerprint"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(of_batches, "doc_id long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Places of 64-bit patterns in the binary reflected Gray code."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_in_group(codes: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint, the place of the first one it is linked to, directly or through others."""
    order = np.argsort(gray_rank(codes), kind="stable")
    levels = [(codes[order], codes[order])]  # bits set in all members, bits set in any
    while len(levels[-1][0]) > FAN_OUT:
        every, some = levels[-1]
        cuts = np.arange(0, len(every), FAN_OUT)
        levels.append((np.bitwise_and.reduceat(every, cuts), np.bitwise_or.reduceat(some, cuts)))
    top = len(levels[-1][0])
    label = np.arange(len(codes))
    left, right = np.triu_indices(top)
    todo = [(len(levels) - 1, left, right)]
    while todo:
        level, left, right = todo.pop()
        if len(left) > PAIRS_AT_ONCE:
            half = len(left) // 2
            todo += [(level, left[:half], right[:half]), (level, left[half:], right[half:])]
            continue
        every, some = levels[level]
        apart = (every[left] & ~some[right]) | (every[right] & ~some[left])
        near = np.bitwise_count(apart) <= max_distance
        left, right = left[near], right[near]
        if level == 0:
            _unite(label, order[left], order[right])
        elif len(left):
            steps = np.arange(FAN_OUT)
            below = len(levels[level - 1][0])
            a = np.repeat(left * FAN_OUT, FAN_OUT * FAN_OUT) + np.tile(np.repeat(steps, FAN_OUT), len(left))
            b = np.repeat(right * FAN_OUT, FAN_OUT * FAN_OUT) + np.tile(steps, FAN_OUT * len(right))
            real = (a <= b) & (b < below)
            todo.append((level - 1, a[real], b[real]))
    return label


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i]; a label is the smallest place in its group."""
    while True:
        x, y = label[a], label[b]
        differ = x != y
        if not differ.any():
            return
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def _blocks(low: int, high: int, parts: int) -> list[tuple[int, int]]:
    cuts = np.linspace(low, high, parts + 1).astype(int).tolist()
    return list(zip(cuts, cuts[1:], strict=False))


def _divide(codes: DataFrame, width: int, parts: int) -> DataFrame:
    """A row for each bit block of ``rest``: the block goes into the key, the other bits stay as ``rest``."""
    rest, divided = F.col("rest"), None
    for low, high in _blocks(0, width, parts):
        block = F.shiftrightunsigned(rest, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        above = F.shiftleft(F.shiftrightunsigned(rest, high), low) if high < 64 else F.lit(0)
        below = rest.bitwiseAND(F.lit((1 << low) - 1))
        part = codes.select("node", "fingerprint", F.xxhash64("key", F.lit(low), block).alias("key"), above.bitwiseOR(below).alias("rest"))
        divided = part if divided is None else divided.unionByName(part)
    return divided


def close_fingerprints(codes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all nodes within ``max_distance`` bits, directly or through others.

    ``codes`` has distinct fingerprints and a long column node. With one bit block
    more than bits may differ, two close fingerprints agree in a block. Groups
    above GROUP_LIMIT are divided in the same way by their other bits. As the
    members are distinct, the bits that are left bound a group in the end. A group
    gives one link for each member at most, never all its pairs.
    """
    parts, width, links = max_distance + 1, 64, None
    large = codes.select("node", "fingerprint", F.col("fingerprint").alias("rest"), F.lit(0).cast("long").alias("key"))
    while True:
        keyed = _divide(large, width, parts)
        width -= width // parts
        keys = stored(keyed.groupBy("key").count().where(F.col("count") > GROUP_LIMIT).select("key"), "large-groups")
        done = keys.isEmpty()
        found = _links_in_groups(keyed if done else keyed.join(keys, "key", "left_anti"), max_distance)
        links = found if links is None else links.unionByName(found)
        if done:
            return links
        large = stored(keyed.join(keys, "key"), "fingerprints-to-divide")


def _links_in_groups(keyed: DataFrame, max_distance: int) -> DataFrame:
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in frames:
            for codes, nodes in zip(groups["codes"], groups["nodes"], strict=True):
                nodes = np.asarray(nodes)
                label = close_in_group(np.asarray(codes).view(np.uint64), max_distance)
                moved = label != np.arange(len(label))
                if moved.any():
                    yield pd.DataFrame({"a": nodes[moved], "b": nodes[label[moved]]})

    groups = keyed.groupBy("key").agg(F.collect_list(F.struct("fingerprint", "node")).alias("members")).where("size(members) > 1")
    groups = groups.select(F.col("members.fingerprint").alias("codes"), F.col("members.node").alias("nodes"))
    return groups.mapInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; component_id is the smallest doc_id reachable over
    links. Null and empty texts have the fingerprint 0 and are linked like any
    other. Equal fingerprints are reduced to one before the search, so copies
    cost nothing there. Repeated rows are repeated in the result; an empty table
    gives no rows.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    codes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    links = stored(close_fingerprints(codes, max_distance), "fingerprint-links")
    components = connected_components(links)
    ends = codes.join(components, "node", "left").select("fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    return prints.join(ends, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents with the smallest doc_id of each group; rows that repeat a doc_id stay or go together."""
    found = near_duplicates(docs, shingle_words, max_distance)
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the folder's documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
