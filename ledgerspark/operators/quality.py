"""Integrity checks that report violations instead of rejecting a statement.

Each check is a table-wide scan that returns one row per finding. NULL and
length checks read each table once, counting every rule in the same pass;
key checks pre-aggregate by value before any join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.schemas import (
    FOREIGN_KEYS, INT32_MAX, INT32_MIN, MONEY_COLUMNS, PRIMARY_KEYS, RAW_TABLES, TEXT_LIMITS,
    required_columns,
)


def _long_format(df: DataFrame, table: str, counts: dict[str, F.Column], value: str) -> DataFrame:
    """One pass of counts, turned into (table_name, column_name, value) rows above 0."""
    if not counts:
        return None
    wide = df.agg(*[c.cast("long").alias(name) for name, c in counts.items()])
    stacked = wide.unpivot([], list(counts), "column_name", value)
    return (stacked.where(F.col(value) > 0)
            .select(F.lit(table).alias("table_name"), "column_name", value))


def _union(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    parts = [p for p in parts if p is not None]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def check_not_null(spark: SparkSession, t: Mapping[str, DataFrame],
                   tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Per table and required column with NULLs: how many."""
    parts = [_long_format(t[n], n, {c: F.count_if(F.col(c).isNull()) for c in required_columns(n)},
                          "nulls") for n in tables]
    return _union(spark, parts, "table_name string, column_name string, nulls long")


def check_domains(spark: SparkSession, t: Mapping[str, DataFrame],
                  tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Per table and column: values over the declared text length or outside 32-bit money."""
    parts = []
    for n in tables:
        df = t[n]
        rules = {}
        for c in df.columns:
            if c in TEXT_LIMITS:
                rules[c] = F.count_if(F.char_length(c) > TEXT_LIMITS[c])
            elif c in MONEY_COLUMNS:
                rules[c] = F.count_if((F.col(c) < INT32_MIN) | (F.col(c) > INT32_MAX))
        parts.append(_long_format(df, n, rules, "violations"))
    return _union(spark, parts, "table_name string, column_name string, violations long")


def check_unique(spark: SparkSession, t: Mapping[str, DataFrame],
                 keys: Mapping[str, str] = PRIMARY_KEYS) -> DataFrame:
    """Declared key values that occur more than once, with their row count."""
    parts = [t[n].groupBy(k).count().where(F.col("count") > 1)
             .select(F.lit(n).alias("table_name"), F.col(k).cast("long").alias("key_value"),
                     F.col("count").alias("occurrences"))
             for n, k in keys.items()]
    return _union(spark, parts, "table_name string, key_value long, occurrences long")


def check_foreign_keys(spark: SparkSession, t: Mapping[str, DataFrame],
                       keys: Sequence[tuple[str, str, str, str]] = FOREIGN_KEYS) -> DataFrame:
    """References that name no parent row: one row per missing value with its row count.

    Child rows are counted per value first, so the anti join sees each value once.
    """
    parts = []
    for child, col, parent, pcol in keys:
        per_value = t[child].where(F.col(col).isNotNull()).groupBy(col).count()
        parents = t[parent].select(F.col(pcol).alias(col))
        orphans = per_value.join(parents, col, "left_anti")
        parts.append(orphans.select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                                    F.col(col).cast("long").alias("missing_value"),
                                    F.col("count").alias("orphan_rows")))
    return _union(spark, parts,
                  "child_table string, child_column string, missing_value long, orphan_rows long")


def violations_of(df: DataFrame, table: str) -> DataFrame:
    """Rows of one batch that break a declared rule: NULL in a required column or over-long text."""
    conds = [F.col(c).isNull() for c in required_columns(table) if c in df.columns]
    conds += [F.char_length(c) > TEXT_LIMITS[c] for c in df.columns if c in TEXT_LIMITS]
    if not conds:
        return df.limit(0)
    return df.where(reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds]))
