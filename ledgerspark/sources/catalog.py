"""Creating the bank's tables as Parquet tables with their declared schemas."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.schemas import ACTIONS, LEDGER_SCHEMA, RAW_TABLES, SCHEMAS, TRANS_TYPES


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_tables(spark: SparkSession, location: str, names: Iterable[str] = RAW_TABLES,
                  reset: bool = False, database: str | None = None) -> list[str]:
    """Create each missing table at ``<location>/<name>``; ``reset`` starts them anew and empty.

    Returns the qualified names. A reset table gets a new folder,
    ``<location>/<name>-<id>``; the files of the old one stay where they are,
    for their owner to delete.
    """
    schemas = {**SCHEMAS, "analytic_runs": LEDGER_SCHEMA}
    created = []
    prefix = f"`{database}`." if database else ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in names:
        qualified = f"{prefix}`{name}`"
        folder = f"{location.rstrip('/')}/{name}"
        if reset:
            folder += f"-{uuid.uuid4().hex}"
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl(schemas[name])}) "
                  f"USING parquet LOCATION '{folder}'")
        created.append(qualified.replace("`", ""))
    return created


def seed_lookups(spark: SparkSession) -> dict[str, DataFrame]:
    """The fixed lookups: user-interface actions and transfer types."""
    return {
        "actions": spark.createDataFrame(list(ACTIONS), "action_id long, action_name string"),
        "trans_type": spark.createDataFrame(list(TRANS_TYPES),
                                            "type_id long, type_name string, started_from string"),
    }
