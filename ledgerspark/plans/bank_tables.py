"""Loading the raw tables into the bank's own tables, with every declared rule enforced.

Rows are checked level by level along the references: clients first, then what
names a client, then what names a loan, a deposit or a transfer. A row that
names a rejected parent is rejected with it. Each raw table is stored once,
in one folder per broken rule, and the accepted rows go on to catalog tables:

* loans, deposits and transfers in their state after all accepted movements
  and receipts, transfers split into their three records;
* everything that is joined by client or by transfer in buckets of that key,
  so that later joins and latest-row picks on it need no shuffle. Movements
  stay unbucketed, because one product may have most of them.

Every load writes below a new folder and then replaces the catalog entries, so
a repeated load never duplicates rows, and one that stops while it writes leaves
the tables as they were. Folders of earlier loads stay, for their owner to delete.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.accounts import deposit_balances, loan_balances
from ledgerspark.operators.transfers import (
    TID, distinct_transfers, posted_records, receipt_summary, settle, trans_type_lookup,
)
from ledgerspark.schemas import (
    FOREIGN_KEYS, INT32_MAX, INT32_MIN, MONEY_COLUMNS, RAW_TABLES, SCHEMAS, TEXT_LIMITS, TRANSFER_COLUMNS,
    required_columns,
)
from ledgerspark.session import shuffle_partitions

ACCEPTED = "none"
PARENTS = {child: (column, parent, key) for child, column, parent, key in FOREIGN_KEYS}
BUCKET_KEYS = {
    **dict.fromkeys(("bank_clients", "client_personalinfo", "client_identify_document", "client_address",
                     "client_cards", "loans", "deposits"), "client_id"),
    **dict.fromkeys(("transactions", "trans_amounts", "trans_forwarding", "p2p_trans", "p2b_trans"), TID),
}


def broken_rules(table: str, *more: Column) -> Column:
    """The rules that a row of ``table`` breaks, separated by commas; ``none`` if it breaks no rule."""
    rules = [F.when(F.col(c).isNull(), f"{c} is null") for c in required_columns(table)]
    for field in SCHEMAS[table].names:
        if field in TEXT_LIMITS:
            rules.append(F.when(F.char_length(field) > TEXT_LIMITS[field], f"{field} over {TEXT_LIMITS[field]} characters"))
        if field in MONEY_COLUMNS:
            rules.append(F.when(~F.col(field).between(INT32_MIN, INT32_MAX), f"{field} outside 32 bits"))
    found = F.concat_ws(", ", *rules, *more)
    return F.when(found == "", ACCEPTED).otherwise(found)


def check_rows(spark: SparkSession, t: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Store every raw table's rows with the rules they break (``broken``), parents before their children.

    Of a table's references only the distinct values are looked up. Those
    without an accepted parent are stored by themselves, so Spark knows their
    size before it joins them back and broadcasts them only if they are few.
    """
    checked = {}
    for table in RAW_TABLES:
        rows = distinct_transfers(t[table]) if table == "transaction_extended" else t[table]
        stray = []
        if table in PARENTS:
            column, parent, key = PARENTS[table]
            known = checked[parent].where(F.col("broken") == ACCEPTED).select(F.col(key).alias(column))
            (t[table].select(column).where(F.col(column).isNotNull()).distinct().join(known, column, "left_anti")
             .write.parquet(f"{folder}/stray/{table}"))
            strays = spark.read.schema(f"{column} long").parquet(f"{folder}/stray/{table}").withColumn("stray", F.lit(True))
            rows = rows.join(strays, column, "left")
            stray.append(F.when(F.col("stray"), f"{column} names nothing accepted in {parent}"))
        (rows.select(*SCHEMAS[table].names, broken_rules(table, *stray).alias("broken"))
         .write.partitionBy("broken").parquet(f"{folder}/checked/{table}"))
        checked[table] = spark.read.schema(f"{_ddl(table)}, broken string").parquet(f"{folder}/checked/{table}")
    return checked


def _ddl(table: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[table].fields)


def _loaded(spark: SparkSession, accepted: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The fifteen tables to write, from the accepted rows."""
    posted = accepted["transaction_extended"]
    records = posted_records(posted)
    records["transactions"] = settle(posted, receipt_summary(accepted["p2p_trans"], accepted["p2b_trans"])).select(*TRANSFER_COLUMNS)
    types = trans_type_lookup(spark).withColumn("started_from", F.col("started_from").cast("date"))
    return {"trans_type": types, **records,
            **{name: accepted[name] for name in RAW_TABLES if name != "transaction_extended"},
            "loans": loan_balances(accepted["loans"], accepted["loan_payment"]),
            "deposits": deposit_balances(accepted["deposits"], accepted["deposit_replenishment"])}


def load_bank_tables(spark: SparkSession, t: Mapping[str, DataFrame], root: str, database: str,
                     buckets: int | None = None) -> DataFrame:
    """Load the raw tables ``t`` into the tables of ``database``; report rows loaded and rejected per table.

    Rejected rows go to the table ``quarantine`` as (table_name, broken, row),
    the row as JSON. ``buckets`` should be about the largest table's size over
    256 MB; by default it is the number of shuffle partitions.
    """
    folder = f"{root.rstrip('/')}/load-{uuid.uuid4().hex}"
    checked = check_rows(spark, t, folder)
    tables = _loaded(spark, {name: rows.where(F.col("broken") == ACCEPTED).drop("broken") for name, rows in checked.items()})
    tables["quarantine"] = reduce(DataFrame.unionByName, [
        rows.where(F.col("broken") != ACCEPTED).select(
            F.lit(name).alias("table_name"), "broken", F.to_json(F.struct(*SCHEMAS[name].names)).alias("row"))
        for name, rows in checked.items()])

    buckets = buckets or shuffle_partitions(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    stored = {}
    for name, rows in tables.items():
        key = BUCKET_KEYS.get(name)
        stored[name] = f"{database}.{name}_{folder[-32:]}"
        writer = (rows.repartition(buckets, key) if key else rows).write.option("path", f"{folder}/{name}")
        (writer.bucketBy(buckets, key).sortBy(key) if key else writer).saveAsTable(stored[name])
    for name, new in stored.items():  # nothing is replaced before everything is written
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(f"ALTER TABLE {new} RENAME TO `{database}`.`{name}`")
    return load_report(spark, database)


def load_report(spark: SparkSession, database: str) -> DataFrame:
    """Rows held and rejected per loaded table; rejected transfers count under ``transactions``."""
    names = ["trans_type", "transactions", "trans_amounts", "trans_forwarding",
             *(name for name in RAW_TABLES if name != "transaction_extended")]
    held = reduce(DataFrame.unionByName, [
        spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("rows_loaded"))
        .select(F.lit(name).alias("table_name"), "rows_loaded") for name in names])
    rejected = (spark.table(f"{database}.quarantine")
                .groupBy(F.when(F.col("table_name") == "transaction_extended", "transactions")
                         .otherwise(F.col("table_name")).alias("table_name"))
                .agg(F.count(F.lit(1)).alias("rows_rejected")))
    return held.join(rejected, "table_name", "left").fillna(0, "rows_rejected")


def open_bank(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The loaded tables under the names of the raw ones, as the analytic plans take them.

    Loans and deposits hold their balances already, so the tables of their
    movements are empty here.
    """
    bank = {name: spark.table(f"{database}.{name}") for name in RAW_TABLES if name != "transaction_extended"}
    posted = spark.table(f"{database}.transactions")
    for record in ("trans_amounts", "trans_forwarding"):
        posted = posted.join(spark.table(f"{database}.{record}"), TID)
    return bank | {"transaction_extended": posted.select(*SCHEMAS["transaction_extended"].names),
                   **{name: bank[name].where("false") for name in ("loan_payment", "deposit_replenishment")}}
