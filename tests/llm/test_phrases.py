"""Phrases against counts in plain loops, and passages of known length."""

import random
import re
from collections import Counter, defaultdict

import pytest

from palaver.llm import phrases
from palaver.llm.phrases import collocations


def expected(rows, longest, least, contained, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                for i in range(len(words) - n + 1):
                    counts[lang or "und"][tuple(words[i : i + n])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in found.items():
            score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(inside(q) and 100 * b >= contained * a for q, b in found.items()):
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


def got(df):
    return sorted((r.lang, r["rank"], r.phrase, r.a, r.l, r.r, r.n, r.score) for r in df.collect())


@pytest.mark.parametrize("short_words", [5, 1 << 13])
def test_equals_counts_in_plain_loops(spark, monkeypatch, short_words):
    monkeypatch.setattr(phrases.phrase_counts, "__defaults__", (short_words,))
    rng = random.Random(3)
    words = ["New", "york", "City", "of", "the", "é", "ÉCOLE", "a", "😀", "x"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ; "]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = [(text, rng.choice(["en", "en", "fr", None])) for text in texts] + [(None, "en"), ("", None), (" . ", "de")] + [("over and over again", "es")] * 12
    docs = spark.createDataFrame([(i, t, l, 0) for i, (t, l) in enumerate(rows)], "doc_id long, text string, lang string, n int")
    for longest, least, contained, top in ((3, 10, 50, 2000), (4, 4, 80, 15), (2, 3, 50, 2000)):
        assert got(collocations(docs, longest, least, contained, top)) == expected(rows, longest, least, contained, top)


def test_passages_and_empty_table(documents):
    passage = " ".join(f"w{i}" for i in range(37))
    docs = documents(*[(i, f"{passage}. free words {i}", "en") for i in range(12)])
    lengths = {r.phrase: r.passage_words for r in collocations(docs).collect()}
    assert lengths["w0 w1 w2"] == lengths["w34 w35 w36"] == 37 and lengths["free words"] == 2
    assert len(lengths) == 36
    assert collocations(docs.where("false")).count() == 0
