"""SimHash fingerprints and groups against a brute-force version."""

import random

import numpy as np
import xxhash

from palaver.llm import simhash
from palaver.llm.components import connected_components


def slow_fingerprint(text, n=3):
    words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).encode().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_groups(codes, distance):
    """Smallest reachable key of each fingerprint in a dict."""
    group = {k: k for k in codes}
    changed = True
    while changed:
        changed = False
        for a, x in codes.items():
            for b, y in codes.items():
                if (x ^ y).bit_count() <= distance and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_fingerprint_of_odd_texts():
    for text in [None, "", " \t\n", "One", "one TWO", "a b c", "a b c a b c a b", "É é ß x y\x0bz", "w " * 9000]:
        assert simhash.fingerprint(text) == slow_fingerprint(text), text
    assert simhash.fingerprint("") == 0


def test_groups_equal_brute_force(documents):
    rng = random.Random(5)
    base = [f"w{rng.randrange(50)}" for _ in range(400)]
    texts = [None, "", "short text", "Short  TEXT"]
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randrange(3)):
            words[rng.randrange(400)] = "changed"
        texts.append(" ".join(words))
    docs = documents(*((100 - i, t) for i, t in enumerate(texts)))
    codes = {100 - i: slow_fingerprint(t) for i, t in enumerate(texts)}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    want = slow_groups(codes, 2)
    assert len(set(want.values())) < len(set(codes.values()))
    assert got == {k: (f"{codes[k]:016x}", want[k]) for k in codes}


def test_search_in_group_finds_every_link():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, 600, dtype=np.uint64)
    codes = np.unique(np.concatenate((codes, codes[rng.integers(0, 40, 600)] ^ flips, codes[:5] ^ flips[:5] ^ flips[5:10])))
    label = simhash.close_in_group(codes, 2)
    want = slow_groups({i: int(c) for i, c in enumerate(codes)}, 2)
    assert label.tolist() == [want[i] for i in range(len(codes))]


def test_large_groups_are_divided(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_LIMIT", 18)
    codes = {i: (0xABC << 44) | (1 << i) for i in range(20)} | {30: 0xABC << 44, 31: 0xFFFF}
    table = spark.createDataFrame([(k, v) for k, v in codes.items()], "node long, fingerprint long")
    links = connected_components(simhash.close_fingerprints(table))
    assert {r.node: r.component_id for r in links.collect()} == {k: 0 for k in codes if k != 31}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (8, 7)]
    got = {r.node: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_drop_keeps_one_row_of_each_group(documents):
    docs = documents((4, "x y z"), (2, "X  y z"), (9, "other words here"), (5, None), (6, ""))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 5, 9]
    assert simhash.drop_near_duplicates(docs.where("false")).count() == 0
