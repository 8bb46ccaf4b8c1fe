"""Reading the bank's tables with their declared schemas.

A table is a Parquet file or folder named ``<table>.parquet`` inside a tables
folder. Reads always apply the declared schema, so column order and types do
not depend on the files, and a strict read first compares the files' own
schema with the declared one and refuses files whose types differ.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerspark.schemas import RAW_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """Raised when stored files do not carry the declared column types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def schema_differences(found: T.StructType, declared: T.StructType) -> list[str]:
    """Human-readable differences between a file schema and the declared one."""
    stored = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        actual = stored.get(field.name)
        if actual is None:
            problems.append(f"{field.name}: missing")
        elif actual != field.dataType:
            problems.append(
                f"{field.name}: stored {actual.simpleString()}, declared "
                f"{field.dataType.simpleString()}")
    return problems


def read_path(spark: SparkSession, path: str, schema: T.StructType,
              strict: bool = True) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; with ``strict``, fail if any file's types differ."""
    if strict:
        for file in spark.read.schema(schema).parquet(path).inputFiles() or [path]:
            problems = schema_differences(spark.read.parquet(file).schema, schema)
            if problems:
                raise SchemaMismatch(f"{file}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str, strict: bool = False) -> DataFrame:
    """Scan one raw table: all rows, declared columns, declared types."""
    return read_path(spark, table_path(tables_dir, name), SCHEMAS[name], strict=strict)


class Tables(Mapping[str, DataFrame]):
    """Lazily opened raw tables of one tables folder, keyed by table name.

    Each table is opened on first use and kept, so a plan that names a table
    twice scans the same relation and Spark can reuse the exchange.
    """

    def __init__(self, spark: SparkSession, tables_dir: str,
                 overrides: Mapping[str, DataFrame] | None = None, strict: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir
        self.strict = strict
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.tables_dir, name, self.strict)
        return self._frames[name]

    def __iter__(self):
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced, e.g. by a derived snapshot."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.tables_dir, merged, self.strict)


def open_tables(spark: SparkSession, tables_dir: str, strict: bool = False) -> Tables:
    return Tables(spark, tables_dir, strict=strict)


def from_frames(spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
    """Tables backed only by given DataFrames (no folder)."""
    return Tables(spark, "", frames)



def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str,
                   args: dict | None = None) -> DataFrame:
    """Run parameterised SQL over the tables as temporary views, which don't outlast the call."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(sql, args=args or {})
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
