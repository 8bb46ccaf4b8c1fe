"""What happened to products and clients over time: statements, interest, loan vintages and profile periods."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.accounts import SEQ_CHUNK
from ledgerspark.schemas import HISTORIES

STATEMENT_COLUMNS = ("product", "product_id", "line_no", "client_id", "ingest_seq", "moved_at",
                     "amount", "balance", "is_loan_closed")


def account_statements(loans: DataFrame, payments: DataFrame, deposits: DataFrame, topups: DataFrame,
                       seq_chunk: int = SEQ_CHUNK) -> DataFrame:
    """Every loan's and deposit's opening and movements with the balance after each.

    Running sums are taken inside fixed ``ingest_seq`` ranges and completed
    with the totals of earlier ranges, so a product with very many movements
    is spread over tasks.
    """
    product = ["product", "product_id"]
    opened = loans.select(
        F.lit("loan").alias("product"), F.col("loan_id").alias("product_id"), "client_id",
        F.col("date_loan_created").alias("moved_at"), F.col("amount_loan_received").alias("amount"),
        F.col("is_loan_closed").alias("closed"), F.col("amount_loan").alias("principal"),
    ).unionByName(deposits.select(
        F.lit("deposit").alias("product"), F.col("deposit_id").alias("product_id"), "client_id",
        F.col("date_deposit_created").alias("moved_at"), F.col("amount_deposit").alias("amount"),
        F.lit(None).cast("boolean").alias("closed"), F.lit(None).cast("long").alias("principal")))
    moves = payments.select(
        F.lit("loan").alias("product"), F.col("loan_id").alias("product_id"), "ingest_seq",
        F.col("date_loan_replenishment").alias("moved_at"), F.col("amount_loan_payment").alias("amount"),
    ).unionByName(topups.select(
        F.lit("deposit").alias("product"), F.col("deposit_id").alias("product_id"), "ingest_seq",
        F.col("date_deposit_replenishment").alias("moved_at"),
        F.col("amount_deposit_replenishment").alias("amount")))

    so_far = (Window.partitionBy(*product, "range").orderBy("ingest_seq")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = (moves.where(F.col("product_id").isNotNull())
            .withColumn("range", F.floor(F.col("ingest_seq") / F.lit(seq_chunk)))
            .repartition(*product, "range")
            .withColumn("run", F.sum("amount").over(so_far))
            .withColumn("line", F.count(F.lit(1)).over(so_far))
            .withColumn("peak", F.max("run").over(so_far)))
    earlier = Window.partitionBy(*product).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (runs.groupBy(*product, "range")
              .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("lines"), F.max("run").alias("best"))
              .withColumn("sum_before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
              .withColumn("lines_before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
              .withColumn("peak_before", F.max(F.col("sum_before") + F.col("best")).over(earlier))
              .join(opened.select(*product, "client_id", F.col("amount").alias("opening"), "closed", "principal"), product))
    peak = F.greatest("peak_before", F.col("sum_before") + F.col("peak"))
    lines = runs.join(ranges, [*product, "range"]).select(
        *product, (F.col("lines_before") + F.col("line")).alias("line_no"), "client_id", "ingest_seq", "moved_at", "amount",
        (F.col("opening") + F.col("sum_before") + F.col("run")).alias("balance"),
        (F.col("closed") | (F.col("opening") + peak >= F.col("principal"))).alias("is_loan_closed"))
    return lines.unionByName(opened.select(
        *product, F.lit(0).cast("long").alias("line_no"), "client_id", F.lit(None).cast("long").alias("ingest_seq"),
        "moved_at", "amount", F.col("amount").alias("balance"), F.col("closed").alias("is_loan_closed"),
    )).select(*STATEMENT_COLUMNS)


def deposit_interest(deposits: DataFrame, topups: DataFrame, last_day: dt.date) -> DataFrame:
    """What each deposit earns per calendar month on its daily balance, up to ``last_day``.

    A deposit earns on as many days as it was opened for, from the day of its
    opening. A top-up counts from its own day, or from the first day if it is
    dated earlier; interest is never added to the balance. Days are not written
    out: a top-up adds its amount times the days left in its month, and all days
    of later months.
    """
    first = F.to_date("date_deposit_created")
    terms = (deposits.select("deposit_id", "client_id", "amount_deposit", "year_percentage_deposit", first.alias("first"),
                             F.least(F.date_add(first, F.col("duration_days_deposit") - 1), F.lit(last_day)).alias("last"))
             .where("first <= last"))
    months = (terms.withColumn("month", F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))))
              .withColumn("days", F.datediff(F.least("last", F.last_day("month")), F.greatest("first", "month")) + 1))

    # Top-ups of a day are added up before they are shuffled.
    moved = (topups.where("deposit_id is not null").groupBy("deposit_id", F.to_date("date_deposit_replenishment").alias("day"))
             .agg(F.sum("amount_deposit_replenishment").alias("amount"))
             .join(terms.select("deposit_id", "first", "last"), "deposit_id")
             .withColumn("day", F.greatest("day", "first")).where("day <= last")
             .groupBy("deposit_id", F.trunc("day", "month").alias("month"))
             .agg(F.sum("amount").alias("added"),
                  F.sum(F.col("amount") * (F.datediff(F.least("last", F.last_day("day")), "day") + 1)).alias("added_days")))
    earlier = Window.partitionBy("deposit_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    balance = F.col("amount_deposit") + F.coalesce(F.sum("added").over(earlier), zero)
    return (months.join(moved, ["deposit_id", "month"], "left")
            .withColumn("balance_days", balance * F.col("days") + F.coalesce("added_days", zero))
            .select("deposit_id", "month", "client_id", "days", "balance_days",
                    (F.col("balance_days") * F.col("year_percentage_deposit").cast("double") / 365).alias("interest")))


def _month(column: str):
    return F.year(column) * 12 + F.month(column) - 1


def loan_vintages(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month of opening and months since: how much of the lent principal has come back."""
    opened = loans.select("loan_id", F.trunc("date_loan_created", "month").alias("cohort"),
                          "amount_loan", "amount_loan_received")
    paid = (payments.where(F.col("loan_id").isNotNull())
            .groupBy("loan_id", _month("date_loan_replenishment").alias("month"))
            .agg(F.sum("amount_loan_payment").alias("paid"))
            .join(opened.select("loan_id", "cohort"), "loan_id")
            .groupBy("cohort", F.greatest(F.col("month") - _month("cohort"), F.lit(0)).alias("age_months"))
            .agg(F.sum("paid").alias("paid"), F.max("month").alias("month")))
    ages = (opened.groupBy("cohort")
            .agg(F.count(F.lit(1)).alias("loans"), F.sum("amount_loan").alias("lent"),
                 F.sum("amount_loan_received").alias("opening"))
            .withColumn("newest", paid.agg(F.max("month")).scalar())
            .withColumn("age_months", F.explode(F.sequence(
                F.lit(0), F.greatest(F.col("newest") - _month("cohort"), F.lit(0))))))
    so_far = (Window.partitionBy("cohort").orderBy("age_months")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    got = paid.select(F.col("cohort").alias("c"), F.col("age_months").alias("a"), "paid")
    return (ages.join(got, F.col("cohort").eqNullSafe(F.col("c")) & (F.col("age_months") == F.col("a")), "left")
            .withColumn("received", F.col("opening") + F.coalesce(F.sum("paid").over(so_far), F.lit(0)))
            .select("cohort", "age_months", "loans", "lent", "received",
                    F.when(F.col("lent") != 0, F.col("received").cast("double") / F.col("lent")).alias("repaid_share")))


def client_profile_history(histories: dict[str, DataFrame]) -> DataFrame:
    """Periods of each client's profile: what was known from ``valid_from`` until before ``valid_to``.

    ``histories`` has the attribute histories by table name. Rows without a
    client or a date belong to no period.
    """
    def changes(table: str) -> DataFrame:
        date, attrs = HISTORIES[table]
        return histories[table].where(F.col("client_id").isNotNull() & F.col(date).isNotNull()).select(
            "client_id", F.col(date).alias("valid_from"),
            F.col("ingest_seq").alias(f"{table}_seq"), F.struct(*attrs).alias(table))

    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(changes, HISTORIES))
    by_time = Window.partitionBy("client_id").orderBy("valid_from")
    periods = rows.groupBy("client_id", "valid_from").agg(
        *[F.max_by(table, f"{table}_seq").alias(table) for table in HISTORIES])
    known = periods.select(
        "client_id", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"),
        *[F.last(table, ignorenulls=True).over(by_time).alias(table) for table in HISTORIES])
    order = ("client_personalinfo", "client_identify_document", "client_address", "client_cards")
    return known.select("client_id", "valid_from", "valid_to", *[f"{table}.{a}" for table in order for a in HISTORIES[table][1]])
