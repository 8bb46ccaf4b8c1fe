"""Dense, ordered row numbers without a global window.

A window without ``partitionBy`` sends every row to one task. Instead the
rows are range-partitioned on the order, sorted inside each partition, and
numbered by partition offset plus position: the per-partition counts are one
small aggregate (one row per partition) and the offsets are a running sum of
those counts, joined back by partition. The position comes from ``monotonically_increasing_id``, which
encodes (partition, position) exactly. The number a row gets is its rank in
the total order, whatever the input partitioning.

Spark samples range bounds afresh for every job, so the partitioned rows are
materialised once with a reliable checkpoint (in the session's shared
checkpoint folder); the counts and the final numbers then read the same data,
also after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import checkpoint_root, shuffle_partitions


def dense_index(df: DataFrame, order: Sequence[str | Column], start: int = 0,
                out: str = "row_index", partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` (ties broken by the order given)."""
    n_parts = partitions or shuffle_partitions(df.sparkSession)
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33))
              .checkpoint(eager=True))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)  # over one row per partition
    offsets = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).select(
        "_pid", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + F.lit(start)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_pid").withColumn(out, F.col("_offset") + F.col("_pos"))
            .drop("_pid", "_pos", "_offset"))


def assign_surrogate_ids(batch: DataFrame, after: int = 0, order: Sequence[str] | None = None,
                         out: str = "new_id", partitions: int | None = None) -> DataFrame:
    """Give each row (copies included) an id ``after+1 ... after+n`` in ``order``.

    The default order is the event time, then the original id, then the rest
    of the row, so ids never run against time.
    """
    if order is None:
        first = ["trans_time_created", "transaction_id"]
        order = first + [c for c in batch.columns if c not in first]
    return dense_index(batch, order, start=after + 1, out=out, partitions=partitions)
