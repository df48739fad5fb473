"""How the tokens of two tokenizers lie over each other in the same text.

Both tokenizers cut the bytes of a space and the text. For the start of each token,
an as-of merge within its document finds the token of the other side that covers
it. Two tokens overlap exactly if one of them starts inside the other, so the links
of both directions together are all overlaps. Where tokens of both sides end
together, a group ends: the smallest stretch that both cut at its ends.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from palaver.llm.batches import text_chunks
from palaver.llm.packing import tokenizer_file
from palaver.llm.tokens import KNOWN_WORDS, word_cuts, word_tokenizer
from palaver.sources.tables import read_table, stored

# Pairs of ids whose counts are sent to every executor at a time, about 100 MB.
PAIRS_AT_A_TIME = 1 << 20

# B ids fit in this many bits of a pair.
ID_BITS = 32


class BothTokenizers:
    """Ids and byte lengths of a byte-level BPE (A) and a piece BPE with byte fallback (B).

    Neither has tokens that reach over the start of white space, so both work word by
    word and remember the words they met.
    """

    def __init__(self, byte_level: str, pieces: str):
        first = word_tokenizer(byte_level)
        self.encode_a = first.fast.encode_ordinary
        vocabulary = first.full.get_vocab(with_added_tokens=False)
        # every byte of a text is one letter of a token
        self.lengths_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.lengths_a[list(vocabulary.values())] = [len(token) for token in vocabulary]
        model = SentencePieceProcessor(model_file=pieces)
        self.encode_b = lambda texts: model.encode(texts, num_threads=1)
        self.space_b = model.piece_to_id("▁")
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
        ]
        self.lengths_b = np.array([len(piece) for piece in self.bytes_b])
        # every id as text, followed by a comma or by the mark that ends its side of a group
        written = lambda ids, mark: np.array([b"%d" % i + end for i in range(ids) for end in (b",", mark)], object)
        self.names_a, self.names_b = written(len(self.lengths_a), b"|"), written(len(self.bytes_b), b";")
        self.known: dict[bytes, tuple] = {}

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of A and B as bytes, with none where the pieces of B do not give back the word."""
        texts = [word.decode() for word in words]
        # the model puts a space before a text, but not before an empty one
        for word, text, b in zip(words, texts, self.encode_b([text[1:] for text in texts]), strict=True):
            b = b or [self.space_b]
            if b"".join([self.bytes_b[i] for i in b]) == word:
                self.known[word] = array("I", self.encode_a(text)).tobytes(), array("I", b).tobytes()
            else:
                self.known[word] = b"", b""

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[pd.DataFrame]:
        """Tokens of all texts, A and B: doc (position of the text), id, start and end. Each text opens with a space."""
        cuts = np.flatnonzero(word_cuts(data, offsets))
        words = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]
        ).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) + len(distinct) > KNOWN_WORDS:
            self.known.clear()
        self._learn([word for word in distinct if word not in self.known])
        found = [self.known[word] for word in distinct]
        which = words.indices.to_numpy()
        docs = np.searchsorted(offsets, cuts[:-1], "right") - 1
        spoilt = np.zeros(len(offsets), bool)
        spoilt[docs[np.array([not word[0] for word in found], bool)[which]]] = True
        sides = []
        for side, table in enumerate((self.lengths_a, self.lengths_b)):
            sizes = np.fromiter([len(word[side]) for word in found], np.int64, len(found)) // 4
            flat = np.frombuffer(b"".join([word[side] for word in found]), np.uint32)
            counts = sizes[which]
            at = np.arange(counts.sum()) + np.repeat((np.cumsum(sizes) - sizes)[which] - (np.cumsum(counts) - counts), counts)
            doc, ids = np.repeat(docs, counts), flat[at].astype(np.int64)
            if spoilt.any():
                keep = ~spoilt[doc]
                doc, ids = doc[keep], ids[keep]
            lengths = table[ids]
            # texts without tokens leave gaps, so tokens are placed from the start of their text
            ends, first = np.cumsum(lengths), np.searchsorted(doc, np.arange(len(offsets)))
            before = np.concatenate(([0], ends))[first]
            ends += (offsets - before)[doc]
            sides.append(pd.DataFrame({"doc": doc, "id": ids, "start": ends - lengths, "end": ends}))
        return sides


@lru_cache(maxsize=1)
def both_tokenizers(byte_level: str, pieces: str) -> BothTokenizers:
    """One pair of tokenizers for each Python process."""
    return BothTokenizers(byte_level, pieces)


def covering(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All overlaps of the tokens of both sides: positions in ``a`` and in ``b``."""
    a = a.assign(nth_a=np.arange(len(a)))
    b = b.assign(nth_b=np.arange(len(b)))
    # B tokens that start with an A token are linked from there
    inside = b[~np.isin(b["start"], a["start"], assume_unique=True)]
    links = pd.concat(
        [
            pd.merge_asof(a[["doc", "start", "nth_a"]], b[["doc", "start", "nth_b"]], on="start", by="doc"),
            pd.merge_asof(inside[["doc", "start", "nth_b"]], a[["doc", "start", "nth_a"]], on="start", by="doc"),
        ]
    )
    return links["nth_a"].to_numpy(np.int64), links["nth_b"].to_numpy(np.int64)


def write_groups(a: pd.DataFrame, b: pd.DataFrame, names_a: np.ndarray, names_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the A tokens that end a group, and gives all ids in the order a1,a2|b1;a3|b2,b3, each with the mark behind it."""
    last_a, last_b = np.isin(a["end"], b["end"], assume_unique=True), np.isin(b["end"], a["end"], assume_unique=True)
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    written = np.empty(len(a) + len(b), object)
    written[np.arange(len(a)) + np.searchsorted(group_b, group_a, "left")] = names_a[2 * a["id"].to_numpy() + last_a]
    written[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = names_b[2 * b["id"].to_numpy() + last_b]
    return last_a, written


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of every document.

    ``byte_level`` is a tokenizer file with a byte-level BPE, ``pieces`` a model file with
    a piece BPE. Special tokens in a text are plain text. Columns: row (a number of its own for each
    row), doc_id, n_a, n_b, n_groups, groups_sha256 and links, one number for each
    overlap: the A id times 2 ** ID_BITS plus the B id.

    A text that is null, empty, or not given back by both tokenizers has no tokens: its
    counts are 0, its digest is empty. Repeated rows are aligned each by itself. An
    empty table gives no rows. Other columns are not read.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = both_tokenizers(byte_level, pieces)
        for rows, data, offsets in text_chunks(batches, limit=1 << 20):
            n = len(offsets) - 1
            a, b = both.encode(data, offsets)
            in_a, in_b = covering(a, b)
            pairs = (a["id"].to_numpy()[in_a] << ID_BITS) | b["id"].to_numpy()[in_b]
            doc = a["doc"].to_numpy()[in_a]
            order = np.argsort(doc, kind="stable")
            last_a, written = write_groups(a, b, both.names_a, both.names_b)
            bounds = np.arange(n + 1)
            from_a, from_b = np.searchsorted(a["doc"], bounds), np.searchsorted(b["doc"], bounds)
            places = (from_a + from_b).tolist()
            digests = [
                hashlib.sha256(b"".join(written[start:end].tolist())[:-1]).hexdigest() if end > start else ""
                for start, end in zip(places, places[1:], strict=False)
            ]
            ends = np.concatenate(([0], np.cumsum(last_a)))[from_a]
            links = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[order], bounds), pa.int32()), pa.array(pairs[order]))
            counts = [pa.array(np.diff(x).astype(np.int64)) for x in (from_a, from_b, ends)]
            yield pa.record_batch([rows.column(0), rows.column(1), *counts, pa.array(digests), links], ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    text = F.col("text").cast("string")
    spaced = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.when(text != "", F.concat(F.lit(" "), text)).alias("text"))
    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"
    return stored(spaced.mapInArrow(aligned, schema), "aligned-tokens")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked, and whether no other A id is linked more often to its B id.

    Columns: link, n, best.
    """
    counts = stored(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n")), "link-counts")
    b_id = F.col("link").bitwiseAND(F.lit((1 << ID_BITS) - 1))
    most = counts.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("most"))
    return counts.join(most, b_id == F.col("b_id")).select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def link_support(aligned: DataFrame, at_a_time: int = PAIRS_AT_A_TIME) -> DataFrame:
    """How well the links of each document are supported by all documents.

    Columns: row, n_links, n_best (links to the A id that is linked most often to
    their B id), count_sum (the counts of all links). The counts are looked up in
    parts of about ``at_a_time`` pairs, so links are never shuffled.
    """
    counts = stored(link_counts(aligned), "link-support")
    links = aligned.select("row", F.explode("links").alias("link"))
    shares = counts.count() // at_a_time + 1
    found = None
    for share in range(shares):
        part = F.broadcast(counts.where(F.pmod(F.xxhash64("link"), F.lit(shares)) == share))
        sums = links.join(part, "link").groupBy("row").agg(F.count(F.lit(1)).alias("n_links"), F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
        found = sums if found is None else found.unionByName(sums)
    return found.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents aligned, with the support of their links."""
    aligned = align(read_table(spark, folder, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    sums = ["n_links", "n_best", "count_sum"]
    joined = aligned.drop("links").join(link_support(aligned), "row", "left")
    return joined.select("doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in sums], "groups_sha256")
