"""Keeping a loaded analytic table current as transfers and late receipts arrive.

A receipt may come weeks after its transfer was loaded, and changes the rows
that the transfer yields. Each stored row therefore knows how many receipts
its transfer had when it was written. A refresh compares that number with the
receipts there are now, builds the rows of new and changed transfers alone,
and replaces only the partitions that hold them; all other rows stay as they
are, also those next to a changed one.

Partitions are ranges of transfer ids, so late receipts, which mostly concern
recent transfers, touch few of them. A partition is replaced as a whole when
the write commits. Should a stop lose one at that moment, its transfers count
as new in the next refresh.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.transfers import TID, receipt_fanout
from ledgerspark.plans.analytic import analytic_table
from ledgerspark.plans.load import now_whole_seconds
from ledgerspark.schemas import ANALYTIC_COLUMNS, LEDGER_SCHEMA, RAW_TABLES
from ledgerspark.session import new_work_dir
from ledgerspark.sources.io import list_dirs

#: Transfer ids per partition; about 100 MB of analytic rows.
RANGE_WIDTH = 1_000_000
KEYED_BY_TRANSFER = ("transaction_extended", "p2p_trans", "p2b_trans")


def compare_with_stored(t: Mapping[str, DataFrame], stored: DataFrame | None) -> DataFrame:
    """Per distinct staged transfer: change, rows_before and rows_after."""
    now = receipt_fanout(*(t[name] for name in KEYED_BY_TRANSFER)).select(
        TID, (F.col("p2p_receipts") + F.col("p2b_receipts")).alias("receipts"), F.col("wide_rows").alias("rows_after"))
    if stored is None:
        now = now.withColumns({"rows_before": F.lit(0).cast("long"), "had": F.lit(None).cast("long")})
    else:
        before = stored.groupBy(TID).agg(F.count(F.lit(1)).alias("rows_before"), F.max("receipts").alias("had"))
        now = now.join(before, TID, "left").fillna(0, "rows_before")
    change = (F.when(F.col("rows_before") == 0, "added").when(F.col("receipts") != F.col("had"), "rewritten")
              .otherwise("unchanged"))
    return now.select(TID, change.alias("change"), "rows_before", "rows_after")


def refresh_analytic_table(spark: SparkSession, t: Mapping[str, DataFrame], target: str, ledger: str,
                           range_width: int = RANGE_WIDTH, run_at: dt.datetime | None = None) -> DataFrame:
    """Bring the table at ``target`` up to date with ``t``; report per transfer what changed.

    The table is created if there is none. A refresh that finds nothing new
    writes nothing, neither rows nor a ledger entry. If an earlier one stopped
    before its entry was written, that is made up for.
    """
    exists = bool(list_dirs(spark, target))
    stored = spark.read.parquet(target) if exists else None
    run = _complete_ledger(spark, stored, ledger) + 1 if exists else 1

    work = new_work_dir(spark, "refresh")
    compared = compare_with_stored(t, stored)
    compared.write.partitionBy("change").parquet(work)
    report = spark.read.schema(compared.schema).parquet(work).select(*compared.columns)
    changed = report.where("change != 'unchanged'")
    if changed.isEmpty():
        return report

    rows = changed_partitions(spark, t, stored, report, range_width, run)
    (rows.hint("rebalance", "id_range").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy("id_range").parquet(target))
    _record(spark.read.parquet(target), ledger, run, run_at or now_whole_seconds())
    return report


def changed_partitions(spark: SparkSession, t: Mapping[str, DataFrame], stored: DataFrame | None, report: DataFrame,
                       range_width: int, run: int) -> DataFrame:
    """All rows of the partitions with new or changed transfers, as they are to be stored.

    The wide rows are moved only to be written: the receipt counts come along
    with the transfers, and stored rows are dropped by the ids of the rewritten
    transfers alone, few beside the new ones, which no stored row can have.
    """
    id_range = F.floor(F.col(TID) / F.lit(range_width)).cast("long").alias("id_range")
    changed = report.where("change != 'unchanged'").select(TID, id_range)
    batch = {name: t[name] for name in RAW_TABLES}
    # Picking out the clients of more transfers than there are clients costs more than it spares.
    few = stored is not None and changed.count() < t["bank_clients"].count()
    if stored is not None:
        batch |= {name: t[name].join(changed, TID, "left_semi") for name in KEYED_BY_TRANSFER}
    counts = ("p2p_receipts", "p2b_receipts")
    rows = analytic_table(spark, batch, restrict_clients=few, keep=counts).select(
        *ANALYTIC_COLUMNS, sum(F.coalesce(c, F.lit(0)) for c in counts).alias("receipts"),
        F.lit(run).cast("long").alias("run"), id_range)
    if stored is None:
        return rows
    ranges = F.broadcast(changed.select("id_range").distinct())  # as many as the table has folders
    rewritten = report.where("change = 'rewritten'").select(TID)
    return rows.unionByName(stored.join(ranges, "id_range", "left_semi").join(rewritten, TID, "left_anti"))


def _record(stored: DataFrame, ledger: str, run: int, run_at: dt.datetime) -> None:
    """Write the ledger row of a run from the rows that it left in the table."""
    last_id, rows = stored.where(F.col("run") == run).agg(F.max(TID), F.count(F.lit(1))).first()
    (stored.sparkSession.createDataFrame([(last_id, run_at, rows)], LEDGER_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(f"{ledger.rstrip('/')}/run={run}"))


def _complete_ledger(spark: SparkSession, stored: DataFrame, ledger: str) -> int:
    """The number of the last run that wrote rows; its ledger row is added if a stop left it out."""
    last = stored.agg(F.max("run")).first()[0]
    if f"run={last}" not in list_dirs(spark, ledger):
        _record(stored, ledger, last, now_whole_seconds())
    return last


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The analytic rows of a refreshed table."""
    return spark.read.parquet(target).select(*ANALYTIC_COLUMNS)
