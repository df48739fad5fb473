"""Language identification of documents that may mix languages.

Byte n-grams are counted for each language of the labelled documents. A text is
read as a mixture: expectation-maximization estimates the share of each language
from the n-gram likelihoods of its segments. Languages are added in the order of
their shares as long as the likelihood gains more than the penalty for one more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.llm.batches import text_chunks
from palaver.sources.tables import read_table

UNDETERMINED = "und"

# N-grams of this many bytes are hashed to a table of 2**TABLE_BITS entries.
NGRAM_BYTES = 4
TABLE_BITS = 17

# Bytes of a segment, which is taken to be in one language.
SEGMENT_BYTES = 64

ROUNDS = 12

# N-grams overlap, so their likelihoods count for a part only.
EVIDENCE = 0.25


def _lower(data: np.ndarray) -> np.ndarray:
    """ASCII letters in lower case, everything else that is ASCII as a space."""
    table = np.full(256, 0x20, np.uint8)
    table[0x80:] = np.arange(0x80, 0x100)
    for letter in range(0x61, 0x7B):
        table[letter] = table[letter - 0x20] = letter
    return table[data]


def ngram_codes(data: np.ndarray) -> np.ndarray:
    """The table entry of the n-gram that starts at each byte; texts end in blanks."""
    padded = np.concatenate((_lower(data), np.full(NGRAM_BYTES, 0x20, np.uint8))).astype(np.uint32)
    gram = np.zeros(len(data), np.uint32)
    for i in range(NGRAM_BYTES):
        gram = (gram << np.uint32(8)) | padded[i : i + len(data)]
    return (gram * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)


@dataclass
class LanguageModel:
    languages: list[str]
    log_likelihood: np.ndarray  # a row for each table entry, a column for each language

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text the share of each language, 0 outside its language set, and how sure its main language is."""
        count, texts = len(self.languages), len(offsets) - 1
        lengths = np.diff(offsets)
        parts = np.maximum(1, -(-lengths // SEGMENT_BYTES))
        owner = np.repeat(np.arange(texts), parts)
        first = np.concatenate(([0], np.cumsum(parts)[:-1]))
        starts = offsets[owner] + (np.arange(len(owner)) - first[owner]) * SEGMENT_BYTES
        codes = ngram_codes(data)
        ends = np.minimum(starts + SEGMENT_BYTES, offsets[owner + 1])
        score = np.empty((len(owner), count))
        for k in range(count):
            total = np.concatenate(([0.0], np.cumsum(self.log_likelihood[codes, k], dtype=np.float64)))
            score[:, k] = (total[ends] - total[starts]) * EVIDENCE
        best = score.max(axis=1, keepdims=True)
        likelihood = np.exp(score - best)
        order = np.argsort(-self._mixture(likelihood, first, parts, np.ones((texts, count), bool)), axis=1, kind="stable")
        place = np.argsort(order, axis=1)
        chosen, penalized = np.zeros((texts, count)), np.full(texts, -np.inf)
        for size in range(1, count + 1):
            share = self._mixture(likelihood, first, parts, place < size)
            fit = np.add.reduceat(np.log(np.maximum((likelihood * share[owner]).sum(axis=1), 1e-300)), first)
            fit -= (size - 1) * (1 + np.log(parts))
            better = fit > penalized
            chosen[better], penalized[better] = share[better], fit[better]
            if not better.any():
                break
        flat = likelihood / likelihood.sum(axis=1, keepdims=True)
        sure = np.add.reduceat(flat, first) / parts[:, None]
        return chosen, sure[np.arange(texts), chosen.argmax(axis=1)]

    @staticmethod
    def _mixture(likelihood: np.ndarray, first: np.ndarray, parts: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        owner = np.repeat(np.arange(len(parts)), parts)
        share = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(ROUNDS):
            weight = likelihood * share[owner]
            weight /= np.maximum(weight.sum(axis=1, keepdims=True), 1e-300)
            share = np.add.reduceat(weight, first) / parts[:, None]
        return share


def train(docs: DataFrame) -> LanguageModel:
    """Count the n-grams of every document with a language (columns text, lang).

    Each task sums its documents in a table of fixed size, so what is shuffled and
    collected grows with the number of languages only.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for rows, data, offsets in text_chunks(batches):
            codes, langs = ngram_codes(data), np.array(rows.column(1).to_pylist(), object)
            owner = np.repeat(langs, np.diff(offsets))
            for lang in set(langs):
                found = np.bincount(codes[owner == lang], minlength=1 << TABLE_BITS)
                sums[lang] = sums.get(lang, 0) + found
        for lang, table in sums.items():
            at = np.flatnonzero(table)
            yield pa.record_batch([pa.array([lang] * len(at)), pa.array(at), pa.array(table[at])], ["lang", "entry", "n"])

    rows = docs.where("lang is not null and text is not null").select("text", "lang").mapInArrow(count, "lang string, entry long, n long")
    sums = rows.groupBy("lang", "entry").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(sums["lang"].to_pylist()))
    table = np.full((1 << TABLE_BITS, len(languages)), 0.5)
    column = np.searchsorted(languages, sums["lang"].to_numpy()) if languages else []
    table[sums["entry"].to_numpy(), column] += sums["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (0 to 1), languages (the set, main one first).

    A null text, one without a letter, and every text under a model without
    languages are UNDETERMINED with score 0. Repeated rows are repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, data, offsets in text_chunks(batches):
            known = rows.column(2).to_pylist()
            out = [(UNDETERMINED, 0.0, [])] * len(known)
            if model.languages:
                shares, sure = model.shares(data, offsets)
                for i in np.flatnonzero(known):
                    found = [model.languages[k] for k in np.argsort(-shares[i], kind="stable") if shares[i, k] > 0]
                    out[i] = (found[0], min(1.0, float(sure[i])), found)
            names, scores, sets = zip(*out, strict=True)
            yield pa.record_batch(
                [rows.column(0), pa.array(names), pa.array(scores, pa.float64()), pa.array(sets, pa.list_(pa.string()))],
                ["doc_id", "lang_pred", "score", "languages"],
            )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), has_letter.alias("has_letter"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, languages array<string>")


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number from 0 for each document."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of the folder's documents; a fold of four is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
