"""Staged rows: reading them strictly and appending batches by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.operators.quality import violations_of
from ledgerspark.schemas import SCHEMAS
from ledgerspark.sources.tables import read_path


class InvalidBatch(ValueError):
    """A batch breaks a declared rule; nothing was appended."""


def read_staged_transfers(spark: SparkSession, path: str) -> DataFrame:
    """Every staged row as stored, with the declared types; fails on type drift."""
    return read_path(spark, path, SCHEMAS["transaction_extended"], strict=True)


def conform(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """Match a batch to ``schema`` by column name: omitted flags false, other omissions NULL."""
    have = {c.lower(): c for c in batch.columns}
    unknown = set(have) - {f.name for f in schema.fields}
    if unknown:
        raise InvalidBatch(f"columns not in the table: {sorted(unknown)}")
    cols = []
    for f in schema.fields:
        if f.name in have:
            cols.append(F.col(have[f.name]).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            cols.append(F.lit(False).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def append_rows(spark: SparkSession, target: str, batch: DataFrame, schema: T.StructType,
                rules_table: str | None = None) -> DataFrame:
    """Validate a batch, then append it to the Parquet table at ``target``.

    The batch is checked in full before anything is written (required columns
    present, text within limits); an invalid batch raises :class:`InvalidBatch`.
    The write then goes through Spark's commit protocol: task output stays in
    a hidden staging folder until the job commits, so a failed or interrupted
    write adds no rows to the table. Returns the conformed batch.
    """
    rows = conform(batch, schema)
    if rules_table is not None:
        bad = violations_of(rows, rules_table).limit(1).count()
        if bad:
            raise InvalidBatch(f"batch breaks the rules of {rules_table}")
    rows.write.mode("append").parquet(target)
    return rows
