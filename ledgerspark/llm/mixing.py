"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words. Within a source each document is
expected ``target / size of the source`` times. The expected copies are summed
along the source, a random offset per source is added, and a document is taken
once for each whole number that the sum crosses at it. Documents run in order
of size, so every part of the sum holds documents of all sizes and the words
taken miss the target by about one large document at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.words import word_count
from ledgerspark.operators.ids import dense_index
from ledgerspark.session import checkpoint_root


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Per source (null is one): its size, its rank by name and its target.

    The sources, in code-point order with null last, weigh ``weights`` over
    and over, and share the sum of all sizes by weight. A target stops at
    ``most`` times the source's size; what is over goes to the other sources by
    weight, until no target is above its limit.
    """
    checkpoint_root(sizes.sparkSession)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    ranked = dense_index(sources, [F.col("source").asc_nulls_last()], out="rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))

    # Words per unit of weight. Each step one row: what the limited sources leave for the others.
    level, limited = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) > F.col("limit")
        row = ranked.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("all"),
            F.count_if(full).alias("limited"),
            F.coalesce(F.sum(F.when(full, F.col("limit"))), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open")).first()
        if row["limited"] == limited or not row["open"]:
            break
        limited, level = row["limited"], (row["all"] - row["given"]) / row["open"]
    return ranked.withColumn("target", F.least(F.col("weight") * F.lit(level), F.col("limit")))


def _with_copies(sizes: DataFrame, weights: Sequence[float], most: float, seed: int,
                 ties: Sequence[str] = ()) -> DataFrame:
    """``sizes`` (doc_id, source, size and any others) with source_size, target and copies to take.

    ``ties`` are columns that put rows that agree in id, source and size in order.
    """
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id"), *map(F.col, ties)]
    numbered = dense_index(sizes, order, out="row")
    targets = source_targets(numbered.select("source", "size"), weights, most)
    first = numbered.groupBy("source").agg(F.min("row").alias("first"))
    sources = (targets.join(first, targets["source"].eqNullSafe(first["source"]))
               .select(targets["source"].alias("name"), "source_size", "target", "first"))

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # A multiple of 1/1024, so that sums of whole rates stay exact.
    offset = F.pmod(F.xxhash64(F.lit(seed + 1), "name"), F.lit(1024)) / F.lit(1024.0)
    place = F.col("row") - F.col("first")
    crossed = F.floor((place + 1) * rate + offset) - F.floor(place * rate + offset)
    return (numbered.join(sources, F.col("source").eqNullSafe(F.col("name")))
            .select(*sizes.columns, "source_size", "target", F.least(crossed, F.ceil(rate)).cast("int").alias("copies")))


def copies_to_take(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3,
                   seed: int = 0) -> DataFrame:
    """Per document: doc_id, source, size in words, its source's size and target, and copies to take.

    A null text has size 0. A null source is a source of its own. No document
    is taken more than ``most`` times, rounded up. Equal input gives equal output; documents that
    agree in id, source and size are interchangeable.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return _with_copies(sizes, weights, most, seed)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3,
                seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` with their columns, each as often as it is taken.

    Every row has its own number of copies, also if others share its id or it has none.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("mark"),
                       F.struct("*").alias("document"))
    return (_with_copies(rows, weights, most, seed, ["mark"]).where("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("document.*"))
