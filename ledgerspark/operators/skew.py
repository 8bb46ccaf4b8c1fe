"""Joins that stay balanced when one key holds a large share of the rows.

One client may own a large part of all transfers. A plain shuffle join sends
all of that client's rows to one task. Here the few hot keys are found first
with a partial-aggregated count (at most ``1 / share`` keys can pass the
threshold, so the list is small by construction), each hot key gets a number
of salts proportional to its share, its rows on the large side are spread over
those salts by a hash, and the matching rows of the small side are repeated
once per salt. Cold keys keep salt 0, so the join stays one shuffle join.

The share that makes a key hot follows the shuffle width: a key is hot once it
holds about ``PARTITIONS_PER_HOT_KEY`` tasks' worth of rows (and at most 0.1%
of all rows), so a cluster shuffling into many partitions salts proportionally
smaller keys. The hot-key list, bounded by ``1 / share`` rows, is broadcast as
a small table rather than written into the plan as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_HOT_SHARE = 0.001
PARTITIONS_PER_HOT_KEY = 4
DEFAULT_MIN_ROWS = 10_000


def hot_share_for(partitions: int, share: float = DEFAULT_HOT_SHARE) -> float:
    """The share of rows that makes a key hot for a shuffle into ``partitions`` tasks."""
    return min(share, PARTITIONS_PER_HOT_KEY / max(1, partitions))


def hot_keys(df: DataFrame, key: str, partitions: int,
             share: float | None = None, min_rows: int = DEFAULT_MIN_ROWS) -> dict:
    """Keys holding at least ``share`` of the rows and ``min_rows`` rows, with salt counts.

    ``share`` defaults to :func:`hot_share_for` ``(partitions)``. The result has
    at most ``1 / share`` entries, whatever the data size. A key's salt count is
    its share of the rows times ``partitions``, at least 2.
    """
    if share is None:
        share = hot_share_for(partitions)
    total = df.count()
    keyed = df.select(key).where(F.col(key).isNotNull())
    if total == 0:
        return {}
    threshold = max(1, min_rows, math.ceil(total * share))
    if total < threshold:
        return {}
    hot = keyed.groupBy(key).count().where(F.col("count") >= threshold)
    out = {}
    for row in hot.collect():
        salts = math.ceil(row["count"] / total * partitions)
        out[row[key]] = max(2, min(partitions, salts))
    return out


def salted_left_join(left: DataFrame, right: DataFrame, key: str, hot: dict,
                     spread_cols: Sequence[str]) -> DataFrame:
    """Left join on ``key`` where the hot keys' left rows are spread over salts.

    ``right`` must be small per key (e.g. one profile row per client); its
    hot rows are repeated once per salt, so every salt sees all of them and
    the result equals the plain left join.
    """
    if not hot:
        return left.join(right, key, "left")
    salts = left.sparkSession.createDataFrame(
        list(hot.items()),
        T.StructType([T.StructField(key, left.schema[key].dataType),
                      T.StructField("_salts", T.IntegerType())]))
    n_salts = F.coalesce(F.col("_salts"), F.lit(1))
    salted_left = (left.join(F.broadcast(salts), key, "left")
                   .withColumn("_salt", F.pmod(F.xxhash64(*spread_cols), n_salts.cast("long")).cast("int"))
                   .drop("_salts"))
    salted_right = (right.join(F.broadcast(salts), key, "left")
                    .withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
                    .drop("_salts"))
    return salted_left.join(salted_right, [key, "_salt"], "left").drop("_salt")
