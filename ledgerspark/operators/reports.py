"""Counts, histograms, top-k and marks over the raw and the analytic tables.

The channel reports count analytic rows. They accept either the analytic rows
themselves or one row per transfer with a ``weight`` column holding the number
of analytic rows that transfer fans out to; the weighted form gives the same
counts without materialising the receipt product.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions.labels import label_status
from ledgerspark.functions.times import hour_bucket
from ledgerspark.schemas import RAW_TABLES


def _rows(weight: str | None) -> Column:
    return F.count(F.lit(1)) if weight is None else F.sum(weight).cast("long")


def row_counts(spark: SparkSession, t: Mapping[str, DataFrame],
               names: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Row count of every named table, one row each (every row counted)."""
    parts = [t[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n in names]
    return reduce(DataFrame.unionByName, parts)


def received_count(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Number of analytic rows whose transfer is received."""
    w = F.lit(1) if weight is None else F.col(weight)
    return rows.agg(F.coalesce(F.sum(F.when(F.col("is_received"), w).otherwise(0)), F.lit(0))
                    .cast("long").alias("received_rows"))


def count_by_type(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Per type_name (NULL its own group): rows whose trans_type is not NULL.

    The NULL group therefore reports 0 although it holds every unreceived row.
    """
    w = F.lit(1) if weight is None else F.col(weight)
    return rows.groupBy("type_name").agg(
        F.coalesce(F.sum(F.when(F.col("trans_type").isNotNull(), w).otherwise(0)), F.lit(0))
        .cast("long").alias("typed_rows"))


def count_by_status(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows per channel, the unmatched group labelled 'Not received'."""
    return (label_status(rows, "type_name", "status_label")
            .groupBy("status_label").agg(_rows(weight).alias("rows")))


def hourly_counts(rows: DataFrame, ts: str = "date_created", weight: str | None = None) -> DataFrame:
    """Rows per hour of ``ts`` (by default the client's sign-up time); empty hours absent."""
    return (rows.select(hour_bucket(F.col(ts)).alias("hour"),
                        *([] if weight is None else [weight]))
            .groupBy("hour").agg(_rows(weight).alias("rows")))


def scaled_count(df: DataFrame, fraction: str = "0.01") -> DataFrame:
    """Row count times an exact decimal fraction: ``count(*) * 0.01`` is decimal(23,2)."""
    return df.agg((F.count(F.lit(1)) * F.expr(fraction)).alias("value"))


def newest_transfers(rows: DataFrame, k: int = 5, tiebreak: tuple[str, ...] = ()) -> DataFrame:
    """The k rows with the largest transaction_id (a top-k, not a full sort).

    On the analytic table ids repeat across fan-out rows; ``tiebreak`` columns
    make the pick deterministic there.
    """
    order = [F.col("transaction_id").desc(), *[F.col(c).desc_nulls_last() for c in tiebreak]]
    return sort_rows(rows, *order).limit(k)


def newest_ids(rows: DataFrame, k: int, buckets: int = 16) -> DataFrame:
    """The k largest distinct transaction ids.

    Ranked within buckets of ids, each task keeps only its k best of every
    bucket before anything is shuffled, however often an id repeats.
    """
    ids = Window.partitionBy(F.pmod(F.xxhash64("transaction_id"), F.lit(buckets))).orderBy(F.col("transaction_id").desc())
    best = rows.select("transaction_id").withColumn("place", F.dense_rank().over(ids)).where(F.col("place") <= k)
    return newest_transfers(best.select("transaction_id").distinct(), k)


def preview(df: DataFrame, n: int = 11) -> DataFrame:
    """Any n rows."""
    return df.limit(n)


def sort_rows(df: DataFrame, *by: str | Column) -> DataFrame:
    """All rows in order; followed by a limit, Spark keeps only the first of each task."""
    return df.orderBy(*by)



def high_water_marks(ledger: DataFrame, staged: DataFrame) -> DataFrame:
    """Largest loaded id (from the ledger) and largest source id; NULL when empty.

    One aggregate over both id columns stacked; no sort, no collect.
    """
    none = F.lit(None).cast("long")
    stacked = (ledger.select(F.col("last_unloaded_trans_id").cast("long").alias("loaded"),
                             none.alias("source"))
               .unionByName(staged.select(none.alias("loaded"),
                                          F.col("transaction_id").cast("long").alias("source"))))
    return stacked.agg(F.max("loaded").alias("loaded_last_id"),
                       F.max("source").alias("source_last_id"))


def batch_stats(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Row count (fan-out included) and largest transaction_id of a batch."""
    return rows.agg(F.coalesce(_rows(weight), F.lit(0)).cast("long").alias("rows"),
                    F.max("transaction_id").cast("long").alias("last_id"))


def transfer_corridors(settled: DataFrame) -> DataFrame:
    """Per day and route (countries and currencies): transfers, amount, received transfers.

    ``settled`` holds one row per transfer with its route, amounts and settled
    flag; the aggregation combines on the map side, so a busy route costs one
    row per task before the shuffle.
    """
    return (settled
            .groupBy(F.to_date("trans_time_created").alias("day"), "country_from", "country_to",
                     "currency_from", "currency_to")
            .agg(F.count(F.lit(1)).alias("transfers"),
                 F.sum("trans_amount").cast("long").alias("amount"),
                 F.count_if("is_received").alias("received")))


def payee_fan_in(posted: DataFrame) -> DataFrame:
    """Per payee phone: distinct paying clients, transfers, amount in rubles, first and last transfer.

    ``posted`` holds one row per transfer. Spark plans the distinct-client count
    as an aggregation on (payee, client) pairs, shuffled by the pair, then one
    on the payee, both combined on the map side; a payee receiving a large
    share of all transfers therefore reaches its final task as one row per
    upstream task, not one per transfer.
    """
    return (posted.groupBy("payee_phone")
            .agg(F.count_distinct("client_id").alias("paying_clients"),
                 F.count(F.lit(1)).alias("transfers"),
                 F.sum("trans_amount_rubles").cast("long").alias("amount_rubles"),
                 F.min("trans_time_created").alias("first_transfer"),
                 F.max("trans_time_created").alias("last_transfer")))


def client_activity_by_month(transfers_df: DataFrame, loans: DataFrame, payments: DataFrame,
                             deposits: DataFrame, topups: DataFrame) -> DataFrame:
    """Per client and calendar month: transfers made, loan payments and deposit top-ups.

    Movements are tied to clients through their loan or deposit. Payments and
    top-ups are counted per (product, month) before the join to their product,
    so the joins see one row per product and month rather than one per
    movement; all three sources then meet in one aggregation per (client,
    month), which combines on the map side, so a very active client reaches
    its final task as one row per upstream task.
    """
    def month(c: str) -> Column:
        return F.trunc(F.col(c), "month").alias("month")

    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    tx = transfers_df.select("client_id", month("trans_time_created"), one.alias("transfers"),
                             zero.alias("loan_payments"), zero.alias("deposit_topups"))
    pay = (payments.where(F.col("loan_id").isNotNull())
           .groupBy("loan_id", month("date_loan_replenishment")).agg(F.count(F.lit(1)).alias("n"))
           .join(loans.select("loan_id", "client_id"), "loan_id", "inner")
           .select("client_id", "month", zero.alias("transfers"), F.col("n").alias("loan_payments"),
                   zero.alias("deposit_topups")))
    top = (topups.where(F.col("deposit_id").isNotNull())
           .groupBy("deposit_id", month("date_deposit_replenishment")).agg(F.count(F.lit(1)).alias("n"))
           .join(deposits.select("deposit_id", "client_id"), "deposit_id", "inner")
           .select("client_id", "month", zero.alias("transfers"), zero.alias("loan_payments"),
                   F.col("n").alias("deposit_topups")))
    return tx.unionByName(pay).unionByName(top).groupBy("client_id", "month").agg(
        F.sum("transfers").cast("long").alias("transfers"),
        F.sum("loan_payments").cast("long").alias("loan_payments"),
        F.sum("deposit_topups").cast("long").alias("deposit_topups"))
