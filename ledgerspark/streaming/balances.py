"""Loan and deposit balances kept current as money movements stream in.

Deposits: a stateful streaming sum per deposit (update mode); each micro-batch
writes the changed running totals, and the current snapshot is the opening
deposits joined to the newest total of each deposit.

Loans: closing depends on the order in which payments were inserted, not on
that in which they arrive. The stream's state therefore keeps, per loan and
range of ``ingest_seq``, the payments seen so far; a range holds a bounded
number of them, so a heavily paid loan is spread over many keys. A micro-batch
touches only the ranges that it has payments for, and writes the total and the
best running sum of each, in insertion order. The current snapshot joins the
newest of these per loan, exactly as the batch operator does, so it equals the
batch result over all payments seen, in whatever order they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.accounts import apply_payments, join_ranges
from ledgerspark.schemas import SCHEMAS
from ledgerspark.streaming.common import batch_dir, compacted_updates, read_stream, run_to_end, start

#: Inserted payments per range, and so the most that one key of the state can hold.
RANGE_PAYMENTS = 1 << 16
PAYMENT_RANGES = "loan_id long, chunk long, chunk_total long, chunk_best long"


def deposit_totals_stream(spark: SparkSession, topups_path: str, root: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    stream = read_stream(spark, topups_path, SCHEMAS["deposit_replenishment"], max_files_per_trigger)
    totals = (stream.where(F.col("deposit_id").isNotNull())
              .groupBy("deposit_id")
              .agg(F.sum("amount_deposit_replenishment").alias("total")))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_dir(root, "totals", batch_id))

    return start(totals, f"{root}/_checkpoint", each, output_mode="update",
                 available_now=available_now)


def current_deposits(spark: SparkSession, deposits: DataFrame, root: str) -> DataFrame:
    """Opening deposits plus the newest streamed total of each."""
    newest = compacted_updates(spark, root, "totals", "deposit_id", empty="deposit_id long, total long").select("deposit_id", "total")
    return (deposits.join(newest, "deposit_id", "left")
            .withColumn("amount_deposit", F.col("amount_deposit") + F.coalesce("total", F.lit(0)))
            .select(*deposits.columns))


def run_deposit_balances(spark: SparkSession, deposits: DataFrame, topups_path: str, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the top-up folder, write the current snapshot, return (deposit_id, amount_deposit)."""
    run_to_end(deposit_totals_stream(spark, topups_path, root, True, max_files_per_trigger))
    snapshot = f"{root}/snapshot"
    current_deposits(spark, deposits, root).write.mode("overwrite").parquet(snapshot)
    return spark.read.parquet(snapshot).select("deposit_id", "amount_deposit")


def payment_ranges_stream(spark: SparkSession, payments_path: str, root: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None,
                          range_payments: int = RANGE_PAYMENTS):
    """Per micro-batch the changed ranges of payments, each with its total and its best running sum."""
    stream = read_stream(spark, payments_path, SCHEMAS["loan_payment"], max_files_per_trigger)
    in_order = F.sort_array(F.collect_list(F.struct("ingest_seq", "amount_loan_payment")))
    add = lambda sums, paid: F.struct(
        (sums["total"] + paid["amount_loan_payment"]).alias("total"),
        F.greatest(sums["best"], sums["total"] + paid["amount_loan_payment"]).alias("best"))
    nothing = F.struct(F.lit(0).cast("long").alias("total"), F.lit(None).cast("long").alias("best"))
    ranges = (stream.where("loan_id is not null and amount_loan_payment is not null")
              .groupBy("loan_id", F.floor(F.col("ingest_seq") / F.lit(range_payments)).alias("chunk"))
              .agg(in_order.alias("payments"))
              .select("loan_id", "chunk", F.aggregate("payments", nothing, add).alias("sums"))
              .select("loan_id", "chunk", F.col("sums.total").alias("chunk_total"), F.col("sums.best").alias("chunk_best")))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_dir(root, "ranges", batch_id))

    return start(ranges, f"{root}/_checkpoint", each, output_mode="update", available_now=available_now)


def current_loans(spark: SparkSession, loans: DataFrame, root: str) -> DataFrame:
    """Opening loans with all payments streamed so far applied."""
    ranges = compacted_updates(spark, root, "ranges", ("loan_id", "chunk"), empty=PAYMENT_RANGES)
    return apply_payments(loans, join_ranges(ranges, "loan_id"))


def run_loan_balances(spark: SparkSession, loans: DataFrame, payments_path: str, root: str,
                      max_files_per_trigger: int | None = None, range_payments: int = RANGE_PAYMENTS) -> DataFrame:
    """Drain the payment folder, write the current snapshot, return the loan balances."""
    run_to_end(payment_ranges_stream(spark, payments_path, root, True, max_files_per_trigger, range_payments))
    snapshot = f"{root}/snapshot"
    current_loans(spark, loans, root).write.mode("overwrite").parquet(snapshot)
    return spark.read.parquet(snapshot).select("loan_id", "amount_loan_received", "is_loan_closed")
