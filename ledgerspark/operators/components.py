"""Connected components of a graph given as pairs of node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import checkpoint_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked to, itself included.

    Rows with a null end are left out; a node occurs only if some edge names
    it. Each round ties every node's larger neighbours, then its smaller ones,
    to the smallest of them. The edges shrink to stars within a logarithmic
    number of rounds. Nothing but a count and a checksum reaches the driver.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).dropna()
    alone = edges.where("a = b").select("a", "b")
    stars = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        stars = stars.checkpoint()
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
        stars = _tie(_tie(stars, larger=True), larger=False)
    roots = stars.select(F.col("b").alias("a"), "b").union(alone).distinct()
    return (stars.union(roots).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")))


def _tie(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger neighbours, or its smaller ones and itself, to the smallest neighbour."""
    if larger:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
        # Edges lead from the larger node to the smaller.
        tied = edges.join(lowest, edges["b"] == lowest["node"]).select("a", F.col("low").alias("b"))
    else:
        lowest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        tied = (edges.join(lowest, edges["a"] == lowest["node"]).select(F.col("b").alias("a"), F.col("low").alias("b"))
                .union(lowest.select("node", "low")))
    return tied.where("a != b").distinct()
