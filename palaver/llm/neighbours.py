"""Nearest neighbours of vectors by shifted space-filling curves.

Each curve projects the vectors to a few dimensions, shifts them at random and
orders them along a Hilbert curve. The order is cut into ranges of equal size. A
query is compared with the rows of its own range and of the two beside it; the
finds of all curves are merged and ranked by the original vectors.

The ranges hold a fixed share of all rows, as recall depends on the share that is
compared; a small table has fewer, so that each holds enough rows to choose from.
Slabs bound what a task holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from palaver.sources.tables import read_table, stored

NEIGHBOURS = 20
CURVES = 10
RANGES = 12
CURVE_DIMENSIONS = 4
KEY_BITS = 15  # for each dimension of a curve

# Rows or queries that one task compares at a time.
SLAB_ROWS = 1 << 16

SEED = 20240602


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points with ``bits``-bit coordinates (a row for each point)."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    # undo the turns and mirrorings of each level, from the coarsest to the finest
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            upper = (x[i] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


def curve_keys(vectors: np.ndarray, seed: int = SEED) -> np.ndarray:
    """The key of each vector on every curve; only directions count, not lengths."""
    size = vectors.shape[1]
    rng = np.random.default_rng(seed)
    turns = [np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(-(-CURVES * CURVE_DIMENSIONS // size))]
    axes = np.hstack(turns)[:, : CURVES * CURVE_DIMENSIONS]
    shifts = rng.random(CURVES * CURVE_DIMENSIONS)
    # a coordinate of a unit vector rarely exceeds three standard deviations
    places = np.clip((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ axes * (size**0.5 / 6) + 0.5, 0, 1)
    cells = ((places + shifts) / 2 * ((1 << KEY_BITS) - 1)).astype(np.int64)
    return np.stack([hilbert_key(c, KEY_BITS) for c in np.split(cells, CURVES, axis=1)], axis=1)


def usable(vector: Column) -> Column:
    """Neither null nor all zero nor with null, infinite or NaN components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series | pa.Array) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column])


def _with_keys(vectors: DataFrame) -> DataFrame:
    @F.pandas_udf("array<long>")
    def keys(column: pd.Series) -> pd.Series:
        return pd.Series(list(curve_keys(_matrix(column)))) if len(column) else pd.Series([], dtype=object)

    return vectors.withColumn("keys", keys("vector"))


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k rows with the largest inner product for each query, ties to the smaller id."""
    found = []
    for start in range(0, len(queries), 256):
        some = queries[start : start + 256]
        scores = some @ rows.T
        for query_id, query, row_scores in zip(query_ids[start : start + 256], some, scores, strict=True):
            row_scores[row_ids == query_id] = -np.inf
            if len(row_scores) > k:
                least = np.partition(row_scores, -k)[-k]
                # a product formed with many others may differ in its last digits
                at = np.flatnonzero(row_scores >= least - 1e-9 * max(1.0, abs(least)))
            else:
                at = np.arange(len(row_scores))
            at = at[row_scores[at] > -np.inf]
            exact = (rows[at] * query).sum(axis=1)
            best = np.lexsort((row_ids[at], -exact))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": row_ids[at][best], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def find_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest rows of each query row: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding, all of one length. Nearness is the inner
    product of the original vectors in double precision; ties go to the smaller
    vec_id, and a row with the query's own vec_id is left out. Vectors that are
    not usable take no part. Rows that repeat a vec_id count once. With fewer than
    k other rows all are returned; an empty table gives no rows.
    """
    known = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), is_query.alias("is_query"))
    known = stored(_with_keys(known.where(usable(F.col("vector")))), "curve-keys")
    count = known.count()
    ranges = max(1, min(RANGES, count // (2 * k)))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = [[]] * CURVES
    if shares:
        cuts = known.select([F.percentile_approx(F.col("keys")[c], shares, 10_000).alias(str(c)) for c in range(CURVES)]).first()
    # a key that fills several ranges gives equal cuts; they count once, so that no number between two ranges is left out
    place = [sum(((F.col("keys")[c] > cut).cast("int") for cut in set(cuts[c])), F.lit(0)) for c in range(CURVES)]
    placed = known.select("vec_id", "vector", "is_query", F.posexplode(F.array(*place)).alias("curve", "range"))

    slabs = -(-count // (SLAB_ROWS * ranges)) or 1
    slab = F.pmod(F.xxhash64("vec_id"), F.lit(slabs)).cast("int")
    rows = placed.withColumns({"slab": slab, "part": F.explode(F.sequence(F.lit(0), F.lit(slabs - 1)))})
    near = F.explode(F.sequence(F.greatest(F.col("range") - 1, F.lit(0)), F.least(F.col("range") + 1, F.lit(ranges - 1))))
    queries = placed.where("is_query").withColumns({"part": slab, "range": near}).withColumn("slab", F.explode(F.sequence(F.lit(0), F.lit(slabs - 1))))

    # new names for the columns' identities, as both sides come from one table
    rows = rows.toDF(*rows.columns)

    def compare(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or there.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(_matrix(asked["vector"]), asked["vec_id"].to_numpy(), _matrix(there["vector"]), there["vec_id"].to_numpy(), k)

    keys = ["curve", "range", "slab", "part"]
    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best))
    return merged.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def sampled_neighbours(spark: SparkSession, folder: str, every: int = 20) -> DataFrame:
    """Neighbours of the folder's vectors whose vec_id is divisible by ``every``, among all others."""
    return find_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % every == 0)
