"""Packing: ids against the tokenizer itself, and sequences without gaps."""

import random
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from palaver.llm import packing
from palaver.llm.batches import text_chunks
from palaver.llm.tokens import WordTokenizer

import pyarrow as pa

TEXTS = [
    "plain words, don't you'll see", "  two  spaces and a tab\t end ", "", "\n\n a\r\n b", "é à la carte  x", "　 wide  space",
    "a  b   c", "emoji 😀 👍🏽 ok", "before<|endoftext|> after <|endoftext|>", "12 345,67 \u0085 y", "日本語 の テキスト", " ",
]


@pytest.fixture(scope="module")
def full():
    return Tokenizer.from_file(packing.tokenizer_file())


def test_word_by_word_ids_equal_the_tokenizer(full):
    rng = random.Random(1)
    letters = [" ", " ", "\n", "\t", " ", " ", "a", "b", "é", "'s", "7", ".", "😀", "ß", "\u0085"]
    texts = TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randrange(30))) for _ in range(3000)]
    words = WordTokenizer(packing.tokenizer_file())
    got = []
    for _, data, offsets in text_chunks([pa.record_batch([pa.array(texts)], ["text"])], limit=5000):
        ids, starts = words.encode(data, offsets)
        got += [ids[a:b].tolist() for a, b in zip(starts, starts[1:])]
    assert got == [full.encode(t, add_special_tokens=False).ids for t in texts]


def test_tokenizing_a_large_batch_takes_little_memory():
    batch = pa.record_batch([pa.array(range(2000)), pa.array(["some of the text " * 250] * 2000)], ["doc_id", "text"])
    packing.word_tokenizer(packing.tokenizer_file())
    tracemalloc.start()
    documents = sum(len(starts) - 1 for _, _, starts in packing.tokenized([batch], packing.tokenizer_file()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert documents == 2000 and peak < 50e6, peak


def test_pieces_cover_documents_and_sequences_have_no_gaps(documents, full):
    docs = documents((1, None), (2, "word " * 5000), (3, "a b c"), (3, "a b c"), (4, "x"), *((i, "some text " * i) for i in range(10, 60)))
    rows = packing.pack(docs, packing.tokenizer_file(), capacity=256, with_ids=True).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(by_doc.pop(3)) == 2
    for doc_id, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.piece)
        ids = full.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert [i for r in pieces for i in r.ids] == ids
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        assert all(r.length == 256 for r in pieces[1:])
    for places in by_sequence.values():
        places.sort()
        ends = [a + n for a, n in places]
        assert [a for a, _ in places] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(by_sequence) <= sum(r.length for r in rows) / 256 * 1.1 + 1
    assert packing.pack(docs.where("false"), packing.tokenizer_file()).count() == 0


def test_placing_pieces_starts_no_python_process(documents):
    packed = packing.pack(documents((1, "a b c"), (2, "d")), packing.tokenizer_file())
    assert "EvalPython" not in packed._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_piece_and_wastes_little(seed):
    rng = np.random.default_rng(seed)
    lengths = np.clip(rng.lognormal(5.5, 1.0, 50_000), 1, 2048).astype(int)
    histogram = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
    plan = packing.plan_sequences(histogram)
    assert plan.placed == histogram
    assert plan.sequences <= lengths.sum() / 2048 * 1.02 + 1


def test_nonnegative_least_squares():
    a = np.array([[1.0, 0, 1], [0, 1, 1], [0, 0, 1]])
    assert packing.nonnegative_least_squares(a, np.array([3.0, 5, 2])) == pytest.approx([1, 3, 2])
    assert packing.nonnegative_least_squares(a, np.array([-1.0, 2, 0]))[0] == 0
