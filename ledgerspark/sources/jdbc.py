"""Reading from and writing to the bank's operational database over JDBC.

Reads are split into parallel ranges of a numeric key, so a large table is
not pulled through one connection. Time columns are read without zone, as
the bank declares them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.schemas import PRIMARY_KEYS, SCHEMAS

# Column used to split a JDBC read into ranges, per raw table.
PARTITION_COLUMNS: dict[str, str] = {
    **PRIMARY_KEYS,
    "client_personalinfo": "client_id", "client_identify_document": "client_id",
    "client_address": "client_id", "client_cards": "client_id",
    "loan_payment": "ingest_seq", "deposit_replenishment": "ingest_seq",
    "p2p_trans": "ingest_seq", "p2b_trans": "ingest_seq",
}


def jdbc_read_options(table: str, lower: int, upper: int, num_partitions: int,
                      partition_column: str | None = None) -> dict[str, str]:
    """Options for a range-partitioned read of one table."""
    return {
        "dbtable": table,
        "partitionColumn": partition_column or PARTITION_COLUMNS[table],
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(num_partitions),
        "preferTimestampNTZ": "true",
        "fetchsize": "10000",
    }


def extract_from_database(spark: SparkSession, url: str, table: str, props: Mapping[str, str],
                          lower: int, upper: int, num_partitions: int,
                          partition_column: str | None = None) -> DataFrame:
    """Read one table in ``num_partitions`` parallel key ranges, cast to its declared schema."""
    options = {"url": url, **props,
               **jdbc_read_options(table, lower, upper, num_partitions, partition_column)}
    df = spark.read.format("jdbc").options(**options).load()
    if table in SCHEMAS:
        lower_cols = {c.lower(): c for c in df.columns}
        df = df.select(*[df[lower_cols[f.name]].cast(f.dataType).alias(f.name)
                         for f in SCHEMAS[table].fields if f.name in lower_cols])
    return df


def export_to_database(df: DataFrame, url: str, table: str, props: Mapping[str, str],
                       batch_size: int = 10000) -> None:
    """Append rows to a database table; Spark's JDBC writer creates the table when absent."""
    (df.write.format("jdbc").mode("append")
     .options(url=url, dbtable=table, batchsize=str(batch_size), **props)
     .save())
