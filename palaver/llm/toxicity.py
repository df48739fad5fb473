"""Toxicity of documents by compression distance.

Two zstandard dictionaries are made from labelled text: both hold the same ordinary
text, one also phrases that mark toxic documents, the other as much ordinary text
in their place. A window of text that compresses better with the first dictionary
uses toxic phrases. How much a document gains over all its windows is turned into
a score by a logistic curve that is calibrated on labelled documents.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from palaver.llm.batches import text_chunks
from palaver.llm.language import fold
from palaver.sources.tables import read_table

WINDOW_WORDS = 8
LEVEL = 12

# Bytes of ordinary text in both dictionaries; one has all toxic phrases besides.
ORDINARY_BYTES = 30_000

# Labelled documents to learn from, those with the smallest hash of their doc_id:
# a bounded sample of any corpus. Their whole texts are used.
TRAINING_DOCUMENTS = 6_000

# A document of few words needs more than one hit to stand out.
PRIOR_WORDS = 20

EDGES = b".,;:!?\"'()"
STEMS = (4, 5, 6, 7, 8, 10, 12)


def _windows(text: bytes) -> list[bytes]:
    words = text.lower().split()
    return [b" %b " % b" ".join(words[i : i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS)]


def _stems(word: bytes) -> list[bytes]:
    return [word[:n] for n in STEMS if len(word) >= n]


def _counts(samples: Iterable[tuple[str | None, int]]) -> Counter:
    """How many documents of a label there are, how many have a stem, and how often a word occurs in them."""
    counts = Counter()
    for text, label in samples:
        words = Counter(w.strip(EDGES) for w in (text or "").encode().lower().split())
        counts[label, "documents", b""] += 1
        counts.update((label, "stem", s) for s in {s for w in words for s in _stems(w)})
        for word, n in words.items():
            counts[label, "word", word] += n
    return counts


def _marking_words(sample: Counter) -> list[bytes]:
    """Words of toxic documents whose beginning is clearly more frequent there, rarest first."""
    counts = [Counter({s: n for (of, kind, s), n in sample.items() if of == label and kind == "stem"}) for label in (1, 0)]
    a, b = (sample[label, "documents", b""] for label in (1, 0))

    def gain(stem: bytes) -> float:
        """Log-likelihood ratio of two document frequencies against a common one."""
        x, y = counts[0][stem], counts[1][stem]
        both = (x + y) / (a + b)
        part = lambda k, n: k * np.log(max(k / n, 1e-9) / both) + (n - k) * np.log(max(1 - k / n, 1e-9) / max(1 - both, 1e-9))
        return part(x, a) + part(y, b)

    marks = {s for s, x in counts[0].items() if x >= 3 and x / a > 3 * (counts[1][s] + 0.5) / b and gain(s) > 12}
    found = [(n, w) for (label, kind, w), n in sample.items() if label == 1 and kind == "word" and not marks.isdisjoint(_stems(w))]
    return [w for _, w in sorted(found)]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary, level=LEVEL, write_content_size=False, write_dict_id=False)


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    slope: float = 1.0
    middle: float = 0.0

    def __post_init__(self) -> None:
        phrases = np.frombuffer(self.toxic[: len(self.toxic) - len(self.shared)], np.uint8)
        self.marks = np.zeros(1 << 20, bool)
        if len(phrases):
            self.marks[_five_grams(phrases)] = True

    @property
    def shared(self) -> bytes:
        """The ordinary text at the end of both dictionaries."""
        return self.ordinary[-ORDINARY_BYTES:]

    def gain(self, text: bytes, compressors: tuple) -> float:
        """Bytes that the toxic dictionary saves for each word.

        Only windows that share five bytes in a row with a toxic phrase can gain
        from it; the others count as 0.
        """
        text = text.lower()
        words, saved = len(text.split()), 0
        for window in self._suspects(text):
            saved += len(compressors[1].compress(window)) - len(compressors[0].compress(window))
        return saved / (words + PRIOR_WORDS)

    def _suspects(self, text: bytes) -> list[bytes]:
        windows = _windows(text)
        if not windows:
            return []
        data = np.frombuffer(b"".join(windows), np.uint8)
        starts = np.cumsum([0, *map(len, windows[:-1])])
        hits = np.zeros(len(data), bool)
        hits[: max(0, len(data) - 4)] = self.marks[_five_grams(data)]
        return [w for w, hit in zip(windows, np.logical_or.reduceat(hits, starts), strict=True) if hit]

    def score(self, gain: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * (gain - self.middle), -30, 30))))


def _five_grams(data: np.ndarray) -> np.ndarray:
    """A 20-bit hash of the five bytes from each place on."""
    n, code = max(0, len(data) - 4), np.uint32(0)
    for i in range(5):
        code = code * np.uint32(0x9E3779B1) + data[i : n + i].astype(np.uint32) + np.uint32(1)
    return (code * np.uint32(0x85EBCA6B)) >> np.uint32(12) if n else np.zeros(0, np.uint32)


def fit(samples: list[tuple[str | None, int]]) -> ToxicityModel | None:
    """Make the dictionaries from one half of labelled texts and calibrate on the other.

    Returns None when one of the two labels is missing in a half.
    """
    learn, check = samples[::2], samples[1::2]
    if (model := _dictionaries(_counts(learn))) is None:
        return None
    compressors = _compressor(model.toxic), _compressor(model.ordinary)
    return _calibrated(model, [(model.gain((text or "").encode(), compressors), label) for text, label in check])


def _dictionaries(sample: Counter) -> ToxicityModel | None:
    """A model that is not calibrated yet; None when a label is missing."""
    if not all(sample[label, "documents", b""] for label in (0, 1)):
        return None
    marking = b" ".join(_marking_words(sample))
    words = sorted((w, n) for (label, kind, w), n in sample.items() if label == 0 and kind == "word")
    size = min((ORDINARY_BYTES + len(marking)) // 2, sum(n for _, n in words))
    text = b" ".join(random.Random(0).sample([w for w, _ in words], size, counts=[n for _, n in words])) if words else b""
    shared, filler = text[:ORDINARY_BYTES], text[ORDINARY_BYTES : ORDINARY_BYTES + len(marking)]
    return ToxicityModel(marking + b" " + shared, filler + b" " + shared)


def _calibrated(model: ToxicityModel, gains: list[tuple[float, int]]) -> ToxicityModel | None:
    """The model with a threshold and slope after labelled gains; None when a label is missing."""
    if {label for _, label in gains} != {0, 1}:
        return None
    model.slope, model.middle = _calibrate(np.array([gain for gain, _ in gains]), np.array([label for _, label in gains]))
    return model


def _calibrate(gains: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The threshold with the fewest errors, and a slope that fits the labels around it."""
    order = np.argsort(gains, kind="stable")
    x, y = gains[order], labels[order]
    errors = np.concatenate(([0], np.cumsum(y))) + np.concatenate((np.cumsum((1 - y)[::-1])[::-1], [0]))
    places = np.flatnonzero(np.concatenate(([True], x[1:] > x[:-1], [True])))
    least = places[errors[places] == errors[places].min()]
    at = int(least[len(least) // 2])
    low, high = x[max(at - 1, 0)], x[min(at, len(x) - 1)]
    middle = float((low + high) / 2)
    slopes = np.geomspace(1, 1000, 40)
    loss = [np.logaddexp(0, -s * (x - middle) * (2 * y - 1)).sum() for s in slopes]
    return float(slopes[int(np.argmin(loss))]), middle


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit on at most TRAINING_DOCUMENTS labelled documents (see fit).

    ``labels`` has doc_id and toxic (0 or 1); rows with a null label are left out.
    Texts are counted and measured in tasks, as they may be too long for the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = _counts((text.as_py(), label.as_py()) for text, label in zip(rows["text"], rows["toxic"], strict=True))
            names, kinds = ["toxic", "kind", "word", "n"], [pa.int32(), pa.string(), pa.binary(), pa.int64()]
            columns = zip(*((*key, n) for key, n in found.items()), strict=True) if found else [[]] * 4
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    marked = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    sample = marked.orderBy(order, "doc_id").limit(TRAINING_DOCUMENTS)
    # every other document of each label is kept for calibration
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(order, "doc_id"))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample.withColumn("checks", place % 2 == 0)), "doc_id")
    counted = texts.where("not checks").select("text", "toxic").mapInArrow(count, "toxic int, kind string, word binary, n long")
    totals = counted.groupBy("toxic", "kind", "word").agg(F.sum("n").alias("n")).toArrow()
    model = _dictionaries(Counter({tuple(key): n for *key, n in zip(*(c.to_pylist() for c in totals.columns), strict=True)}))
    if model is None:
        return None
    gain = _measure(F.col("text"), model, docs.sparkSession, scored=False)
    gains = texts.where("checks").select(gain.alias("gain"), "toxic").toArrow()
    return _calibrated(model, sorted(zip(gains["gain"].to_pylist(), gains["toxic"].to_pylist(), strict=True)))


def _measure(text: Column, model: ToxicityModel, spark: SparkSession, scored: bool) -> Column:
    """What the toxic dictionary gains on each text, or the score for it."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def measure(texts: pa.Array) -> pa.Array:
        model, values = shared.value, []
        compressors = _compressor(model.toxic), _compressor(model.ordinary)
        for _, data, offsets in text_chunks([pa.record_batch([texts], ["text"])]):
            whole, cuts = data.tobytes(), offsets.tolist()
            values += [model.gain(whole[a:b], compressors) for a, b in zip(cuts, cuts[1:], strict=False)]
        return pa.array([model.score(gain) for gain in values] if scored else values, pa.float64())

    return measure(text)


def toxicity_of(text: Column, model: ToxicityModel | None, spark: SparkSession) -> Column:
    """The score of a text from 0 to 1; 0 without a model."""
    return F.lit(0.0) if model is None else _measure(text, model, spark, scored=True)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """One row per document: doc_id, score (0 to 1), predicted (1 from 0.5 on).

    Whole texts are scored. Null and empty texts gain nothing and get the score of
    a document without toxic phrases. Without a model every score is 0. Repeated
    rows are repeated; an empty table gives no rows.
    """
    scored = docs.select("doc_id", toxicity_of(F.col("text"), model, docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The documents with a score below 0.5, with all their columns; no row is shuffled."""
    return docs.where(toxicity_of(docs["text"], model, docs.sparkSession) < 0.5)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from; a fold of five is held out."""
    return labels.where(fold(F.col("doc_id"), 5) != 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the folder's documents for toxicity."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, training_labels(read_table(spark, folder, "labels")))
    held_out = fold(F.col("doc_id"), 5) == 0
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
