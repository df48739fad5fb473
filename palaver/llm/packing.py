"""Packing documents into training sequences of a fixed number of tokens.

The plan needs only the histogram of piece lengths. Patterns of up to three
lengths that fill a sequence are enumerated, and non-negative least squares
finds how often to repeat each so that together they match the histogram. The
repeats are rounded down. Best fit, longest first, packs what is left, also into
the gaps of the patterns. The plan has at most some thousand runs of equal
sequences, however many documents there are.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from palaver.llm.batches import text_chunks
from palaver.llm.tokens import word_tokenizer
from palaver.sources.tables import read_table, stored

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0

# Patterns are fitted on lengths rounded up to a multiple of 1/FIT_STEPS of a sequence.
FIT_STEPS = 256

# Counts of this many (task, length) pairs, about 100 MB, are sent to every executor.
BROADCAST_COUNTS = 1 << 21

# Bytes of text that a task tokenizes at once. Its arrays take over ten times as much memory.
TOKENIZED_BYTES = 1 << 20


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimizes |ax - b|, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        if gain.max(initial=-np.inf) <= tolerance:
            break
        active[np.argmax(gain)] = True
        while True:
            fit = np.zeros_like(x)
            fit[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            below = active & (fit <= 0)
            if not below.any():
                break
            step = np.min(x[below] / np.maximum(x[below] - fit[below], 1e-300))
            x += step * (fit - x)
            active &= x > tolerance
            x[~active] = 0
        x = fit
    return x


@dataclass
class Run:
    """``count`` sequences from number ``first`` on that are filled alike up to ``used``."""

    first: int
    count: int
    used: int = 0


@dataclass
class Plan:
    """Where the pieces of each length go: slots (length, rank from, count, first sequence, offset)."""

    capacity: int
    sequences: int = 0
    slots: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    placed: dict[int, int] = field(default_factory=dict)

    def open(self, count: int) -> Run:
        self.sequences += count
        return Run(self.sequences - count, count)

    def put(self, run: Run, length: int) -> None:
        """One more piece of ``length`` into every sequence of the run."""
        rank = self.placed.get(length, 0)
        self.slots.append((length, rank, run.count, run.first, run.used))
        self.placed[length] = rank + run.count
        run.used += length


def _fit_patterns(plan: Plan, left: np.ndarray) -> list[Run]:
    """Take whole patterns from the histogram ``left``; returns the runs with their gaps."""
    steps = min(FIT_STEPS, plan.capacity)
    sizes = -(-np.arange(len(left)) * steps // plan.capacity)
    wanted = np.bincount(sizes, left, steps + 1)[1:]
    present = set(np.flatnonzero(wanted) + 1)
    patterns = [
        (*some, last)
        for n in (0, 1, 2)
        for some in combinations_with_replacement(sorted(present), n)
        if (last := steps - sum(some)) in present and last >= max(some, default=0)
    ]
    if not patterns:
        return []
    matrix = np.zeros((steps, len(patterns)))
    for j, pattern in enumerate(patterns):
        for size in pattern:
            matrix[size - 1, j] += 1
    runs = []
    for pattern, repeats in zip(patterns, nonnegative_least_squares(matrix, wanted), strict=True):
        count = min([int(repeats + 1e-6), *(int(left[sizes == s].sum()) // pattern.count(s) for s in pattern)])
        open_runs = [plan.open(count)] if count else []
        for size in pattern if count else ():
            filled = []
            for length in np.flatnonzero((sizes == size) & (left > 0))[::-1].tolist():
                while left[length] and open_runs:
                    run = open_runs.pop()
                    n = min(run.count, int(left[length]))
                    if n < run.count:
                        open_runs.append(Run(run.first + n, run.count - n, run.used))
                        run.count = n
                    plan.put(run, length)
                    left[length] -= n
                    filled.append(run)
            open_runs = filled
        runs += open_runs
    return runs


def _best_fit(plan: Plan, left: np.ndarray, runs: list[Run]) -> None:
    """Put the pieces that are left, longest first, where the least room stays free."""
    gaps: dict[int, list[Run]] = {}
    for run in runs:
        gaps.setdefault(plan.capacity - run.used, []).append(run)
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                run = plan.open(-(-n // (plan.capacity // length)))
            else:
                run = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap]
            if run.count > n:
                gaps.setdefault(plan.capacity - run.used, []).append(Run(run.first + n, run.count - n, run.used))
                run.count = n
            plan.put(run, length)
            n -= run.count
            gaps.setdefault(plan.capacity - run.used, []).append(run)


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Plan:
    """Pack ``histogram[length]`` pieces of each length into sequences of ``capacity``."""
    plan, left = Plan(capacity), np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    _best_fit(plan, left, _fit_patterns(plan, left))
    return plan


def tokenized(batches: Iterable[pa.RecordBatch], tokenizer: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches, the ids of their texts one after another, and where each text's ids start."""
    encode = word_tokenizer(tokenizer).encode
    for rows, data, offsets in text_chunks(batches, limit=TOKENIZED_BYTES):
        yield rows, *encode(data, offsets)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenize documents and cut those longer than a sequence.

    Columns: doc_id, piece (from 0), start, length, ids_crc32, ids if asked for,
    part (the task) and nth (the number of earlier pieces of that length in the
    task). A document ends with END_OF_TEXT; a null text is empty. Only the first
    piece of a cut document may be shorter than a sequence.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for rows, ids, starts in tokenized(batches, tokenizer):
            out: list[tuple] = []
            for doc_id, a, b in zip(rows.column(0).to_pylist(), starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                whole = np.append(ids[a:b], np.uint32(END_OF_TEXT)).astype("<u4")
                ends = range(len(whole) % capacity or capacity, len(whole) + 1, capacity)
                for piece, end in enumerate(ends):
                    own = whole[max(0, end - capacity) : end]
                    ids_too = [own.view(np.int32)] if with_ids else []
                    out.append((doc_id, piece, end - len(own), len(own), zlib.crc32(own.tobytes()), part, seen[len(own)], *ids_too))
                    seen[len(own)] += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth", "ids"]
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64(), pa.list_(pa.int32())]
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=False)]
            yield pa.record_batch(columns, names[: len(columns)])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences as it can.

    Adds to the columns of token_pieces sequence_id and offset, the piece's place
    in its sequence. Tasks number their own pieces, so no token is shuffled. Sequences have no gaps before their last piece. Repeated
    rows are packed as often as they occur. An empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, with_ids), "token-pieces")
    counts = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(
        [(length, rank, rank + count, first, offset) for length, rank, count, first, offset in plan_sequences(histogram, capacity).slots],
        "length long, rank_from long, rank_to long, first long, offset long",
    )

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    before = F.broadcast(before) if counts.count() <= BROADCAST_COUNTS else before
    rank = F.col("before") + F.col("nth")
    placed = (
        pieces.join(before, ["part", "length"])
        .withColumn("rank", rank)
        .join(F.broadcast(slots), "length")
        .where("rank >= rank_from and rank < rank_to")
        .withColumn("sequence_id", F.col("first") + F.col("rank") - F.col("rank_from"))
    )
    return placed.select(*[c for c in pieces.columns if c not in ("part", "nth")], "sequence_id", "offset")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents packed into sequences."""
    return pack(read_table(spark, folder, "documents"), tokenizer_file())
