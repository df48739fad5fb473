"""Connected components of a graph whose links are the rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node, component_id (the smallest node it is linked to) of every linked node.

    ``links`` has two long columns, a and b. Each turn first links every
    node's larger neighbours, then its smaller ones, to the smallest node it
    knows. The links turn into stars after a number of turns that grows with the
    logarithm of the longest chain. A star's centre may have any number of
    links: minima are formed before the shuffle, and joins may split its rows.
    """
    links = _tidy(links.select("a", "b"))
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = stored(_tidy(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))), "links")
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        near = links.join(least, "a")
        links = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(near.select("a", F.col("least").alias("b")))
        links = stored(_tidy(links), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(centres)


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
