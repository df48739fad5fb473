"""Phrases whose words belong together, from a weighted graph of word sequences.

Nodes are sequences of words, and an edge is the next longer sequence: it leads
from its first words to its last ones and weighs as much as it occurs. Only the
longest sequences are counted in the text. What flows through a node gives the
counts of shorter ones; the last words of a piece, which start no full sequence,
are counted as the shorter sequences that they are, so the flow is exact.

A node that all text enters by one edge and leaves by one edge lies inside a fixed
passage. Such edges are joined into paths, which shows how long the passage is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.functions.ranking import top_k
from palaver.llm.batches import text_chunks
from palaver.sources.tables import read_table, stored

# This many frequent words travel as two bytes each, which start no character.
SHORT_WORDS = 1 << 13

WHITE, BREAK = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = WHITE
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The words of texts (see text_chunks), the text of each and the piece of each.

    A piece ends at ``.,;:!?`` or a line end, a word at a space or tab; A-Z are lower-cased.
    """
    kinds = _KINDS[data]
    inside = kinds == 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    starts[borders] = inside[borders]
    starts = np.flatnonzero(starts)
    letters = _LOWER[data[inside]]
    # the bytes between words are dropped, so a word moves forward by those before it
    places = np.append(starts - np.searchsorted(np.flatnonzero(~inside), starts), len(letters))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(letters)])
    doc = np.searchsorted(offsets, starts, "right") - 1
    return words.cast(pa.binary()).dictionary_encode(), doc, np.searchsorted(np.flatnonzero(kinds == BREAK), starts) + doc


def frequent_words(docs: DataFrame, most: int) -> list[bytes]:
    """About the ``most`` most frequent words of all documents, to be sent as codes. They have no part in any result."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_chunks(batches, limit=1 << 22):
            words = words_of(data, offsets)[0]
            counts = np.bincount(words.indices, minlength=len(words.dictionary))
            # only words that recur within a chunk are worth a code
            recurring = np.flatnonzero(counts > 4)
            yield pa.record_batch([words.dictionary.take(pa.array(recurring)), pa.array(counts[recurring])], ["word", "n"])

    words = docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long")
    best = words.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [bytes(r["word"]) for r in best.collect()]


def word_sequences(docs: DataFrame, longest: int, codes: dict[bytes, bytes]) -> DataFrame:
    """The up to ``longest`` words from each word on, counted within a few megabytes of text.

    Columns: node, last and n. Small rows keep the shuffle small, so a node is one value:
    its words (those in ``codes`` replaced) with a space behind each, a line feed, and
    the language. ``last`` is the last of ``longest`` words; it and words of the node are
    missing behind a piece's end.
    """
    names = [f"w{i}" for i in range(longest)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, limit=1 << 22):
            words, doc, piece = words_of(data, offsets)
            langs = rows.column(0).cast(pa.binary()).dictionary_encode()
            columns = {"lang": langs.indices.take(pa.array(doc)), "w0": words.indices}
            for i in range(1, longest):
                behind = np.append(piece[i:] != piece[:-i], np.ones(min(i, len(doc)), bool))
                columns[f"w{i}"] = pa.array(np.roll(words.indices, -i), mask=behind)
            counted = pa.table(columns).group_by(["lang", *names]).aggregate([([], "count_all")])
            # equal nodes side by side compress well
            counted = counted.sort_by([(name, "ascending") for name in ["lang", *names[:-1]]]).combine_chunks()
            spelled = pa.array([codes.get(word, word) + b" " for word in words.dictionary.to_pylist()], pa.binary())
            behind = pc.binary_join_element_wise(b"\n", langs.dictionary, b"")
            for part in counted.to_batches(max_chunksize=1 << 16):
                *first, last = [pc.fill_null(spelled.take(part[name]), b"") for name in names]
                node = pc.binary_join_element_wise(*first, behind.take(part["lang"]), b"")
                yield pa.record_batch([node, last, part["count_all"]], ["node", "last", "n"])

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    return docs.select(lang, F.col("text").cast("string").alias("text")).mapInArrow(count, "node binary, last binary, n long")


def phrase_counts(docs: DataFrame, longest: int, least: int, short_words: int = SHORT_WORDS) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs, if at least ``least`` times.

    Columns: lang, phrase, words, n. The count of all words of a language stands
    beside them, with 0 words. Edges move once, to where their first node is counted.
    """
    book = frequent_words(docs, short_words)
    codes = {word: bytes([0x80 | i >> 7, 0x80 | i & 0x7F]) for i, word in enumerate(book)}
    spelling = {code: word for word, code in codes.items()}

    flow = word_sequences(docs, longest, codes).select(F.col("node").cast("string"), F.col("last").cast("string"), "n")
    flow = flow.repartition("node").groupBy("node", "last").agg(F.sum("n").alias("n"))
    levels = [flow.where(F.col("n") >= least).select("node", "last", F.lit(longest).alias("words"), "n")]
    for length in range(longest - 1, -1, -1):
        if length < longest - 1:
            words = F.substring_index("node", " ", length) if length else F.lit("")
            flow = flow.select(F.concat(words, F.lit("\n"), F.substring_index("node", "\n", -1)).alias("node"), "n")
        flow = flow.groupBy("node").agg(F.sum("n").alias("n"))
        levels.append(flow.where(F.col("n") >= (least if length else 0)).select("node", F.lit("").alias("last"), F.lit(length).alias("words"), "n"))

    @F.pandas_udf("lang string, phrase string, found int")
    def spell(nodes: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for node, last in zip(nodes, lasts, strict=True):
            words, _, lang = node.partition(b"\n")
            found = [*words.split(), *last.split()]
            rows.append((lang.decode(), b" ".join(spelling.get(word, word) for word in found).decode(), len(found)))
        return pd.DataFrame(rows, columns=["lang", "phrase", "found"])

    # stored before it is spelled out, or Spark would spell every sequence before counting
    counts = stored(reduce(DataFrame.unionByName, levels), "frequent-sequences")
    spelled = counts.select(spell(F.col("node").cast("binary"), F.col("last").cast("binary")).alias("s"), "words", "n")
    # the end of a piece is no word, but its flow belongs to the nodes before it
    return stored(spelled.where("s.found = words").select("s.lang", "s.phrase", "words", "n"), "phrase-counts")


def _part(words: Column) -> Column:
    return F.array_join(words, " ")


def score_cuts(counts: DataFrame) -> DataFrame:
    """Phrases of two words and more with the cut that scores lowest.

    A cut after k words splits a phrase that occurs a times into parts that occur l
    and r times, and scores floor(1000000 * a * a / (l * r)). Ties go to the smallest
    k. Also tells whether all text enters the phrase from its first words (opens) and
    leaves it by its last ones (closes).
    """
    whole = lambda column: F.col(column).cast("decimal(14,0)")
    parts = counts.where("words > 0").select("lang", "phrase", "n")
    split = F.split("phrase", " ")
    cuts = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), split.alias("split"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "words", "a", "k", _part(F.slice("split", 1, F.col("k"))).alias("left"), _part(F.slice("split", F.col("k") + 1, F.col("words"))).alias("right")
    )
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    product = F.lit(1000000).cast("decimal(7,0)") * whole("a") * whole("a")
    cuts = cuts.withColumns({"square": product, "parts": whole("l") * whole("r")}).withColumn("score", F.expr("square div parts"))
    lowest = cuts.groupBy("lang", "phrase", "words", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"),
        F.bool_or((F.col("k") == F.col("words") - 1) & (F.col("l") == F.col("a"))).alias("opens"),
        F.bool_or((F.col("k") == 1) & (F.col("r") == F.col("a"))).alias("closes"),
    )
    return lowest.select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score", "opens", "closes")


def passage_lengths(scored: DataFrame, longest: int) -> DataFrame:
    """The length in words of the fixed passage around each phrase of ``longest`` words: lang, phrase, passage_words.

    An edge is followed by the next where their common node has no other way in or
    out. Every round doubles the steps that an edge has taken along its path, so even
    a long passage needs few rounds. A path has an end, as every piece of text has.
    """
    edges = scored.where(F.col("words") == longest)
    last = F.array_join(F.slice(F.split("phrase", " "), 2, longest), " ")
    first = F.array_join(F.slice(F.split("phrase", " "), 1, longest - 1), " ")
    following = edges.where("opens").select("lang", F.col("phrase").alias("next"), first.alias("node"))
    ways = edges.select("lang", "phrase", F.when(F.col("closes"), last).alias("node")).join(following, ["lang", "node"], "left")
    ways = stored(ways.select("lang", "phrase", F.coalesce("next", "phrase").alias("end"), F.col("next").isNull().alias("done")), "phrase-paths")
    while not ways.where("not done").isEmpty():
        onward = ways.select("lang", F.col("phrase").alias("end"), F.col("end").alias("further"), F.col("done").alias("at_end"))
        moved = ways.where("not done").join(onward, ["lang", "end"]).select("lang", "phrase", F.col("further").alias("end"), F.col("at_end").alias("done"))
        ways = stored(ways.where("done").unionByName(moved), "phrase-paths")
    lengths = ways.groupBy("lang", "end").agg((F.count(F.lit(1)) + longest - 1).alias("passage_words"))
    return ways.join(lengths, ["lang", "end"]).select("lang", "phrase", "passage_words")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, contained: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    A phrase has 2 to ``longest`` words and occurs ``least`` times or more. It is left
    out where a longer one that contains it occurs at least ``contained`` percent as
    often. Columns: lang, rank, phrase, a (occurrences), l and r (those of the two parts
    of its weakest cut), n (all words of the language), score, passage_words.

    A null lang counts as ``und``, a null text as empty. Repeated rows count as often as
    they occur. An empty table gives no rows. Other columns are not read.
    """
    counts = phrase_counts(docs, longest, least)
    scored = stored(score_cuts(counts), "scored-phrases")
    split = F.split("phrase", " ")
    inner = [(start, size) for size in range(2, longest) for start in range(1, longest - size + 2)]
    held = scored.where("words > 2").select(
        "lang", "words", F.col("a").alias("longer"), F.explode(F.array(*[F.when(F.size(split) >= start + size - 1, F.when(F.size(split) > size, _part(F.slice(split, start, size)))) for start, size in inner])).alias("phrase")
    ) if inner else scored.where("false").select("lang", F.col("a").alias("longer"), "phrase")
    held = held.where("phrase is not null").groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = scored.join(held, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < contained * F.col("a"), F.lit(True)))
    free = free.join(passage_lengths(scored, longest), ["lang", "phrase"], "left")
    size = counts.where("words = 0").select("lang", F.col("n"))
    order = free.withColumn("order", F.struct(-F.col("a"), F.col("phrase")))
    best = top_k(order, ["lang"], "order", top, n="score").join(size, "lang")
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score", F.coalesce("passage_words", F.col("words")).cast("long").alias("passage_words"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Firm phrases in the folder's documents."""
    found = collocations(read_table(spark, folder, "documents"))
    return found.withColumns({c: F.col(c).cast("long") for c in ("rank", "a", "l", "r", "n", "score")})
