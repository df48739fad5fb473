"""Alignment against a comparison of all token pairs of each text."""

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from palaver.llm.alignment import ID_BITS, BothTokenizers, align, link_support
from palaver.llm.packing import tokenizer_file
from palaver.llm.tokens import byte_letters

PIECES = "piece_bpe_32k.model"


def ranges(parts):
    ends = [sum(map(len, parts[: i + 1])) for i in range(len(parts))]
    return list(zip([0, *ends], ends, strict=False))


def expected(texts):
    full, model, letters = Tokenizer.from_file(tokenizer_file()), SentencePieceProcessor(model_file=tokenizer_file(PIECES)), byte_letters()
    full.encode_special_tokens = True
    out = []
    for text in texts:
        a = full.encode(" " + text, add_special_tokens=False) if text else None
        b = model.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in t) for t in a.tokens] if a else []
        names_b = [model.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, names_b, strict=True)]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            out.append(((0, 0, 0, ""), []))
            continue
        at_a, at_b = ranges(bytes_a), ranges(bytes_b)
        links = [(x, y) for x, (s, e) in zip(a.ids, at_a, strict=True) for y, (t, f) in zip(b, at_b, strict=True) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            side = lambda ids, at, start=start, end=end: ",".join(str(i) for i, (s, e) in zip(ids, at, strict=True) if start <= s and e <= end)
            groups.append(side(a.ids, at_a) + "|" + side(b, at_b))
            start = end
        out.append(((len(a.ids), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()), links))
    return out


def test_equals_a_comparison_of_all_pairs(documents):
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "the", "straße", "unbelievable", "naïve", "日本語", "😀", "1234", "<s>", "<|endoftext|>", "<0x41>", " ", "é", ".", "'s", "x"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(400)]
    texts += [None, "", "a▁b", "▁", " ", "word " * 3000, "x" * 5000, texts[0]]
    want = expected(texts)
    counts = Counter(link for _, links in want for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    docs = documents(*enumerate(texts)).repartition(3)
    aligned = align(docs, tokenizer_file(), tokenizer_file(PIECES))
    doc_of = {}
    for r in aligned.collect():
        doc_of[r.row] = r.doc_id
        figures, links = want[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.groups_sha256) == figures, texts[r.doc_id]
        assert sorted(r.links) == sorted((a << ID_BITS) | b for a, b in links)
    for at_a_time in (1 << 20, 200):
        support = {doc_of[r.row]: (r.n_links, r.n_best, r.count_sum) for r in link_support(aligned, at_a_time).collect()}
        assert support == {
            i: (len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links))
            for i, (_, links) in enumerate(want)
            if links
        }


def test_tables_without_tokens(documents):
    for docs in (documents((1, "x")).where("false"), documents((1, None), (None, ""))):
        aligned = align(docs, tokenizer_file(), tokenizer_file(PIECES))
        assert [r.n_a for r in aligned.collect()] == [0] * docs.count() and link_support(aligned).count() == 0


def test_many_distinct_words_take_little_memory():
    both = BothTokenizers(tokenizer_file(), tokenizer_file(PIECES))
    tracemalloc.start()
    for first in range(0, 280_000, 20_000):
        data = np.frombuffer("".join(f" w{i}" for i in range(first, first + 20_000)).encode(), np.uint8)
        both.encode(data, np.array([0, len(data)]))
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 50e6, kept
