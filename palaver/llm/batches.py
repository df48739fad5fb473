"""Whole texts as flat byte arrays, for vectorized work inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into slices of about ``limit`` bytes of text.

    Yields the slice, the UTF-8 bytes of its texts one after another, and where
    each text starts (one entry more than there are rows). A null text has no
    bytes. A single text longer than ``limit`` makes a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            start, end = int(offsets[first]), int(offsets[last])
            yield batch.slice(first, last - first), data[start:end], offsets[first : last + 1] - start
            first = last
