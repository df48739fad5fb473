"""Token ids of whole texts, computed once for each distinct word of a batch."""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

# How the tokenizer cuts a text before it merges bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Distinct words whose ids a task remembers (about 20 MB).
KNOWN_WORDS = 100_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def word_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks the bytes where a text, or a space after a visible character, starts."""
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    spaces = np.flatnonzero(data == 0x20)
    spaces = spaces[spaces > 0]
    before, lead = data[spaces - 1], data[np.maximum(spaces - 2, 0)]
    # visible ASCII, or the second byte of a letter from U+00C0 on
    cut[spaces[((before > 0x20) & (before < 0x7F)) | ((before >= 0x80) & (lead >= 0xC3) & (lead < 0xE0))]] = True
    return cut


class WordTokenizer:
    """A byte-level BPE tokenizer file, applied word by word.

    No token reaches over the start of white space, so a text can be cut before
    every space that follows a visible character. Words recur, so most of them
    are looked up. Words that hold a special token go to the tokenizer itself,
    all others to a faster encoder with the same vocabulary.
    """

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        letters = byte_letters()
        vocabulary = self.full.get_vocab(with_added_tokens=False)
        special = {t.content for t in self.full.get_added_tokens_decoder().values()}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.fast = tiktoken.Encoding("words", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.special = [s.encode() for s in special]
        # ids as bytes, which are quick to put together
        self.known: dict[bytes, bytes] = {}

    def _ids(self, word: bytes) -> list[int]:
        if any(s in word for s in self.special):
            return self.full.encode(word.decode(), add_special_tokens=False).ids
        return self.fast.encode_ordinary(word.decode())

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids start (see text_chunks)."""
        cuts = np.flatnonzero(word_cuts(data, offsets))
        if len(cuts) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        words = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]
        ).dictionary_encode()
        whole = data.tobytes()
        new = self._ids if any(s in whole for s in self.special) else lambda word: self.fast.encode_ordinary(word.decode())
        ids = []
        for word in words.dictionary.to_pylist():
            found = self.known.get(word)
            if found is None:
                if len(self.known) >= KNOWN_WORDS:
                    self.known.clear()
                found = self.known[word] = array("I", new(word)).tobytes()
            ids.append(found)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        which = words.indices.to_numpy()
        counts = lengths[which]
        ends = np.concatenate(([0], np.cumsum(counts)))
        first = (np.cumsum(lengths) - lengths)[which]
        tokens = flat[np.repeat(first - ends[:-1], counts) + np.arange(ends[-1])]
        return tokens, ends[np.searchsorted(cuts, offsets)]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python process."""
    return WordTokenizer(path)
