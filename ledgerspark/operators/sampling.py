"""Reproducible sampling that does not depend on partitioning.

Random numbers are derived from the data, not from task order: the uniform
number of a key is the first 15 hex digits of ``md5('<seed>:<key>')`` divided
by 16**15, which every engine computes the same way.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Keep probability by hour of the day (0-23), as the bank's sign-up traffic curve.
HOUR_WEIGHTS: dict[int, float] = {
    0: 0.01, 1: 0.02, 2: 0.03, 3: 0.03, 4: 0.04, 5: 0.05, 6: 0.06, 7: 0.07,
    8: 0.05, 9: 0.06, 10: 0.07, 11: 0.10, 12: 0.15, 13: 0.17, 14: 0.20, 15: 0.23,
    16: 0.25, 17: 0.21, 18: 0.16, 19: 0.12, 20: 0.07, 21: 0.06, 22: 0.02, 23: 0.01,
}

_SCALE = float(16 ** 15)
#: Rows per bucket that are ranked together.
BUCKET_ROWS = 100_000


def seeded_uniform(seed: int | str, key: Column) -> Column:
    """A number in [0, 1) fixed by (seed, key)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("double") / F.lit(_SCALE)


def seeded_draw(seed: int | str, j: Column, n: Column | int) -> Column:
    """An index in [0, n) for draw number ``j``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:draw:"), j.cast("string")))
    big = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    return F.pmod(big, n if isinstance(n, Column) else F.lit(n))


def sample_by_hour(df: DataFrame, key: str, ts: str, seed: int,
                   weights: Mapping[int, float] = HOUR_WEIGHTS) -> DataFrame:
    """Keep each row with the probability of the hour of ``ts``."""
    w = F.create_map(*[x for h, p in weights.items() for x in (F.lit(h), F.lit(float(p)))])
    prob = F.coalesce(F.try_element_at(w, F.hour(F.col(ts))), F.lit(0.0))
    return df.where(seeded_uniform(seed, F.col(key)) < prob)


def sample_keys(spark: SparkSession, df: DataFrame, key: str, p: float, seed: int,
                order: list[str] | None = None) -> DataFrame:
    """Exactly floor(n x p) values of ``key`` drawn with replacement, uniformly over rows.

    Rows are dealt into buckets by a hash of their columns, and ranked there in
    a total order; the bucket's offset makes that a dense index 0..n-1, without
    sorting the table as a whole. Draw ``j`` picks index ``hash(seed, j) mod n``;
    the draws meet the rows in one equi-join on the index, so no row list
    passes through the driver.
    """
    if not 0 <= p <= 1:
        raise ValueError("p must lie in [0, 1]")
    order = order or df.columns
    n = df.count()
    k = math.floor(Decimal(str(p)) * n)
    if k == 0:
        return df.select(key).limit(0)
    buckets = math.ceil(n / BUCKET_ROWS)
    rows = df.select(*order, F.pmod(F.xxhash64(*order), F.lit(buckets)).alias("_bucket"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # over one row per bucket
    offsets = rows.groupBy("_bucket").count().select(
        "_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)) - 1
    indexed = rows.withColumn("_place", place).join(offsets, "_bucket").withColumn("_idx", F.col("_offset") + F.col("_place"))
    draws = spark.range(k).select(seeded_draw(seed, F.col("id"), n).alias("_idx"))
    return draws.join(indexed.select("_idx", key), "_idx", "inner").select(key)
