"""Loading the analytic table per micro-batch, and counting its rows per channel.

The transfer stream is deduplicated on ``transaction_id`` (state across
batches), and each micro-batch of new transfers is built into analytic rows
with the client attributes, receipts, loans and deposits current at that time.
The clients' current attributes are kept in a table of their own: a micro-batch
first takes in the history rows that have arrived since the last one, then
looks its clients up there, so no history is read or ranked twice. Progress is
the stream's checkpoint, not an id mark, so a transfer with a lower id that
arrives late is still loaded. The rows of batch ``n`` go to
``analytic_table/batch_id=n`` and its ledger row to ``analytic_runs/batch_id=n``
(data first); a replayed batch overwrites both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.labels import label_status
from ledgerspark.operators.transfers import TID
from ledgerspark.plans.analytic import HISTORY_ORDER, analytic_table
from ledgerspark.plans.load import now_whole_seconds, write_batch
from ledgerspark.schemas import ANALYTIC_COLUMNS, LEDGER_SCHEMA, SCHEMAS
from ledgerspark.sources.io import list_dirs
from ledgerspark.sources.tables import open_tables, table_path
from ledgerspark.streaming.common import batch_dir, compacted_updates, read_stream, run_to_end, start
from ledgerspark.streaming.profile import current_history, drain_histories

#: Batches of changed client attributes that are read side by side before they are merged into one table.
COMPACT_EVERY = 20


def analytic_load_stream(spark: SparkSession, tables_dir: str, root: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         processing_time: str | None = None):
    stream = read_stream(spark, table_path(tables_dir, "transaction_extended"),
                         SCHEMAS["transaction_extended"], max_files_per_trigger)
    fresh = stream.dropDuplicates([TID])

    def each(fresh_batch: DataFrame, batch_id: int) -> None:
        # Dealt and sorted by transfer once, for all joins and aggregations that follow.
        batch = fresh_batch.repartition(TID).sortWithinPartitions(TID).persist()
        t = open_tables(batch.sparkSession, tables_dir)
        # Only the batch's receipts are summarised; a small batch is broadcast, so no others are shuffled.
        receipts = {name: t[name].join(batch.select(TID), TID, "left_semi").persist() for name in ("p2p_trans", "p2b_trans")}
        try:
            t = t.with_tables(transaction_extended=batch, **receipts)
            drain_histories(spark, tables_dir, f"{root}/profile")
            current = {table: current_history(spark, f"{root}/profile", table, COMPACT_EVERY) for table in HISTORY_ORDER}
            # Picking out the clients of more transfers than there are clients costs more than it spares.
            few = batch.count() < t["bank_clients"].count()
            rows = analytic_table(spark, t, restrict_clients=few, current=current)
            written, last = write_batch_at(rows, batch_dir(root, "analytic_table", batch_id))
            if written:
                ledger_row = spark.createDataFrame([(last, now_whole_seconds(), written)], LEDGER_SCHEMA)
                ledger_row.coalesce(1).write.mode("overwrite").parquet(
                    batch_dir(root, "analytic_runs", batch_id))
        finally:
            for kept in (batch, *receipts.values()):
                kept.unpersist()

    return start(fresh, f"{root}/_checkpoint", each, available_now=available_now,
                 processing_time=processing_time)


def write_batch_at(rows: DataFrame, path: str) -> tuple[int, int | None]:
    base, from_part = path.rsplit("/", 1)
    return write_batch(rows, base, int(from_part.split("=", 1)[1]), folder="batch_id")


def run_analytic_load(spark: SparkSession, tables_dir: str, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the staged transfers into the analytic table and return all rows loaded."""
    run_to_end(analytic_load_stream(spark, tables_dir, root, True, max_files_per_trigger))
    if not list_dirs(spark, f"{root}/analytic_table"):  # nothing has arrived yet
        return analytic_table(spark, open_tables(spark, tables_dir)).where("false")
    return spark.read.parquet(f"{root}/analytic_table").select(*ANALYTIC_COLUMNS)


def status_counts_stream(spark: SparkSession, analytic_path: str, root: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Running per-channel row counts over analytic rows arriving as files."""
    schema = spark.read.parquet(analytic_path).select(*ANALYTIC_COLUMNS).schema
    stream = read_stream(spark, analytic_path, schema, max_files_per_trigger)
    counts = (label_status(stream, "type_name", "status_label")
              .groupBy("status_label").agg(F.count(F.lit(1)).alias("rows")))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_dir(root, "counts", batch_id))

    return start(counts, f"{root}/_checkpoint", each, output_mode="update",
                 available_now=available_now)


def current_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return compacted_updates(spark, root, "counts", "status_label").select("status_label", "rows")


def run_status_counts(spark: SparkSession, tables_dir: str, root: str,
                      run_at: dt.datetime | None = None) -> DataFrame:
    """Load the analytic table, stream its rows into running channel counts, return them."""
    target = f"{root}/analytic_table"
    rows = analytic_table(spark, open_tables(spark, tables_dir))
    rows.write.mode("overwrite").parquet(target)
    run_to_end(status_counts_stream(spark, target, f"{root}/status"))
    return current_status_counts(spark, f"{root}/status")
