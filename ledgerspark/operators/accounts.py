"""Loan and deposit balances derived from money movements.

Balances are sums, done as partial-then-final hash aggregations, so a product
that takes most of the movements is combined on the map side.

A loan closes once the opening received amount plus the running sum of its
payments, in ``ingest_seq`` order, reaches the principal; it never reopens and
interest is never applied. That is a question about the maximum prefix sum of
each loan's payment sequence. Instead of one window over all payments of a
loan, which would put a heavily paid loan into one task, the sequence is cut
into fixed ``ingest_seq`` ranges: a window inside each (loan, range) finds the
range's total and its best prefix, and a second, much smaller window over the
ranges of a loan adds the totals of earlier ranges. Both windows are bounded:
a range holds at most ``seq_chunk`` payments because ``ingest_seq`` is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.latest import latest_per_key

SEQ_CHUNK = 1 << 20


def _ranged_runs(moves: DataFrame, key: str, amount: str, seq: str, seq_chunk: int,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Movements with their ``ingest_seq`` range and the running sum inside it."""
    rows = (moves.where(F.col(key).isNotNull())
            .select(key, F.col(amount).alias("amt"), F.col(seq).alias("seq"), *keep)
            .withColumn("chunk", F.floor(F.col("seq") / F.lit(seq_chunk)))
            # The window's own shuffle, named so that ranges stay apart after a join on the key.
            .repartition(key, "chunk"))
    inner = Window.partitionBy(key, "chunk").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("run", F.sum("amt").over(inner))


def _range_sums(runs: DataFrame, key: str) -> DataFrame:
    """Per (key, range): its total and its best running sum."""
    return runs.groupBy(key, "chunk").agg(F.sum("amt").alias("chunk_total"), F.max("run").alias("chunk_best"))


def _range_prefixes(ranges: DataFrame, key: str) -> DataFrame:
    """Ranges with the total of the key's earlier ranges."""
    outer = Window.partitionBy(key).orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    return ranges.withColumn("before", F.coalesce(F.sum("chunk_total").over(outer), F.lit(0)))


def join_ranges(ranges: DataFrame, key: str) -> DataFrame:
    """Per key: the total and the maximum running sum, from those of its ranges."""
    return (_range_prefixes(ranges, key).groupBy(key)
            .agg(F.sum("chunk_total").alias("total"),
                 F.max(F.col("before") + F.col("chunk_best")).alias("best_prefix")))


def payment_prefix_summary(moves: DataFrame, key: str, amount: str,
                           seq: str = "ingest_seq", seq_chunk: int = SEQ_CHUNK) -> DataFrame:
    """Per key: the total amount and the maximum running sum over the sequence.

    Rows with a NULL key are ignored. ``best_prefix`` is the largest value the
    running sum takes after some movement, in ``seq`` order.
    """
    return join_ranges(_range_sums(_ranged_runs(moves, key, amount, seq, seq_chunk), key), key)


def loan_closing_payments(loans: DataFrame, payments: DataFrame,
                          seq_chunk: int = SEQ_CHUNK) -> DataFrame:
    """Loans repaid by their payments, with the payment that first reached the principal.

    A loan open at the start closes at the first payment, in ``ingest_seq``
    order, after which opening received plus the running sum reaches
    ``amount_loan``. Loans closed from the start and loans never repaid are
    left out. The search stays inside bounded ranges: the closing range is the
    first whose earlier total plus best running sum reaches what was owed, and
    only that range's payments are searched for the first one that does.
    """
    owed = (loans.where(~F.col("is_loan_closed"))
            .select("loan_id", (F.col("amount_loan") - F.col("amount_loan_received")).alias("owed")))
    runs = _ranged_runs(payments, "loan_id", "amount_loan_payment", "ingest_seq", seq_chunk,
                        keep=("date_loan_replenishment",))
    first_range = (_range_prefixes(_range_sums(runs, "loan_id"), "loan_id").join(owed, "loan_id", "inner")
                   .where(F.col("before") + F.col("chunk_best") >= F.col("owed"))
                   .groupBy("loan_id")
                   .agg(F.min("chunk").alias("chunk"),
                        F.min_by(F.col("before"), F.col("chunk")).alias("before"),
                        F.first("owed").alias("owed")))
    closing = (runs.join(first_range, ["loan_id", "chunk"], "inner")
               .where(F.col("before") + F.col("run") >= F.col("owed"))
               .groupBy("loan_id")
               .agg(F.min("seq").alias("closing_seq"),
                    F.min_by("date_loan_replenishment", "seq").alias("closed_at")))
    return (loans.select("loan_id", "client_id", "date_loan_created", "amount_loan")
            .join(closing, "loan_id", "inner")
            .withColumn("days_to_close", F.datediff("closed_at", "date_loan_created")))


def movement_totals(moves: DataFrame, key: str, amount: str) -> DataFrame:
    """Per key: the sum of all movements (copies, zeros and negatives included)."""
    return (moves.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.sum(amount).alias("total")))


def loan_balances(loans: DataFrame, payments: DataFrame, seq_chunk: int = SEQ_CHUNK) -> DataFrame:
    """Every loan after all payments: received total and whether it ever got repaid."""
    return apply_payments(loans, payment_prefix_summary(payments, "loan_id", "amount_loan_payment", seq_chunk=seq_chunk))


def apply_payments(loans: DataFrame, summary: DataFrame) -> DataFrame:
    """Loans with the total and the maximum running sum of their payments applied."""
    joined = loans.join(summary, "loan_id", "left")
    reached = (F.col("amount_loan_received") + F.col("best_prefix")) >= F.col("amount_loan")
    return joined.select(
        *[c for c in loans.columns if c not in ("amount_loan_received", "is_loan_closed")],
        (F.col("amount_loan_received") + F.coalesce("total", F.lit(0))).alias("amount_loan_received"),
        (F.col("is_loan_closed") | F.coalesce(reached, F.lit(False))).alias("is_loan_closed"),
    ).select(*loans.columns)


def deposit_balances(deposits: DataFrame, topups: DataFrame) -> DataFrame:
    """Every deposit with its opening amount plus all top-ups naming it."""
    totals = movement_totals(topups, "deposit_id", "amount_deposit_replenishment")
    return (deposits.join(totals, "deposit_id", "left")
            .withColumn("amount_deposit", F.col("amount_deposit") + F.coalesce("total", F.lit(0)))
            .select(*deposits.columns))


def open_loans(balances: DataFrame) -> DataFrame:
    """Loans not closed after all payments."""
    return (balances.where(~F.col("is_loan_closed"))
            .select("loan_id", "client_id", "amount_loan", "amount_loan_received"))


def client_deposits(balances: DataFrame, client_id: int) -> DataFrame:
    """One client's deposits; the equality filter reaches the scan."""
    return balances.where(F.col("client_id") == F.lit(client_id))


def movements_of(moves: DataFrame, products: DataFrame, key: str) -> DataFrame:
    """The movements that name one of ``products``, so that others aren't shuffled and summed."""
    return moves.join(products.select(key), key, "left_semi")


def latest_loan(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Each client's newest loan after its payments, open or closed; ties go to the higher loan_id."""
    newest = latest_per_key(loans, "client_id", "date_loan_created", "loan_id")
    return loan_balances(newest, movements_of(payments, newest, "loan_id")).select(
        "client_id", "loan_id", "date_loan_created", "amount_loan", "duration_days_loan",
        "year_percentage_loan", "amount_loan_received", "is_loan_closed")


def latest_deposit(deposits: DataFrame, topups: DataFrame) -> DataFrame:
    """Each client's newest deposit after its top-ups; ties go to the higher deposit_id."""
    newest = latest_per_key(deposits, "client_id", "date_deposit_created", "deposit_id")
    return deposit_balances(newest, movements_of(topups, newest, "deposit_id")).select(
        "client_id", "deposit_id", "date_deposit_created", "amount_deposit",
        "duration_days_deposit", "year_percentage_deposit")


def client_balance_sheet(clients: DataFrame, loans_now: DataFrame, deposits_now: DataFrame) -> DataFrame:
    """Per client, after all movements: loans open and closed, principal still owed, deposits held.

    ``loans_now`` and ``deposits_now`` are the balances of :func:`loan_balances`
    and :func:`deposit_balances`. Each is summed per client before the join, so
    a client holding many accounts reaches the join as one row; every client is
    kept, with zeros where they hold nothing.
    """
    open_flag = ~F.col("is_loan_closed")
    loan_side = (loans_now.groupBy("client_id")
                 .agg(F.count_if(open_flag).alias("open_loans"),
                      F.count_if(F.col("is_loan_closed")).alias("closed_loans"),
                      F.sum(F.when(open_flag, F.col("amount_loan") - F.col("amount_loan_received")))
                      .alias("owed")))
    deposit_side = (deposits_now.groupBy("client_id")
                    .agg(F.count(F.lit(1)).alias("deposits"),
                         F.sum("amount_deposit").alias("deposit_amount")))
    zero = F.lit(0).cast("long")
    return (clients.select("client_id")
            .join(loan_side, "client_id", "left")
            .join(deposit_side, "client_id", "left")
            .select("client_id",
                    F.coalesce("open_loans", zero).alias("open_loans"),
                    F.coalesce("closed_loans", zero).alias("closed_loans"),
                    F.coalesce("owed", zero).alias("outstanding_principal"),
                    F.coalesce("deposits", zero).alias("deposits"),
                    F.coalesce("deposit_amount", zero).alias("deposit_amount")))
