"""Posting and settling money transfers.

A staged transfer (``transaction_extended``) is posted as three records: the
transfer itself, its amounts and its route. Receipts from two channels settle
it: a person-to-person (P2P) receipt types it ``CRD2CSH`` and a bank (P2B)
receipt ``CRD2BANK``. When both exist, the receipt inserted last (highest
``ingest_seq``, a sequence shared by both receipt tables) decides the type;
receipt times play no part. The staged type is always dropped on posting.

Everything here is keyed by ``transaction_id``. Deduplicating the staged rows
and summarising receipts are both hash aggregations on that key with partial
aggregation before the shuffle, so the joins that follow line up on the same
partitioning, and a transfer delivered many times collapses on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.schemas import (
    AMOUNT_COLUMNS, P2B_TYPE, P2P_TYPE, ROUTE_COLUMNS, TEXT_LIMITS, TRANS_TYPES,
    TRANSFER_COLUMNS, required_columns,
)

TID = "transaction_id"


def transfers_after(tx: DataFrame, last_id: int = -1) -> DataFrame:
    """Transfers with an id strictly above the high-water mark (pushed to the scan)."""
    return tx.where(F.col(TID) > F.lit(last_id))


def distinct_transfers(staged: DataFrame) -> DataFrame:
    """One row per transaction_id; re-sent copies agree in every column."""
    return staged.dropDuplicates([TID])


def split_transfers(staged: DataFrame) -> dict[str, DataFrame]:
    """Post staged transfers: transfers (7 columns), amounts (7) and route (3).

    The staged ``trans_type`` is dropped, so a posted transfer carries NULL
    until a receipt settles it; ``is_received`` passes through.
    """
    return posted_records(distinct_transfers(staged))


def posted_records(posted: DataFrame) -> dict[str, DataFrame]:
    """The three records of transfers that are already one row per ``transaction_id``.

    A caller writing all three stores ``posted`` first, so the deduplicating
    shuffle runs once rather than once per record.
    """
    return {
        "transactions": posted.select(
            *[F.lit(None).cast("string").alias(c) if c == "trans_type" else F.col(c)
              for c in TRANSFER_COLUMNS]),
        "trans_amounts": posted.select(*AMOUNT_COLUMNS),
        "trans_forwarding": posted.select(*ROUTE_COLUMNS),
    }


def posting_violations(staged: DataFrame) -> DataFrame:
    """Staged rows that break a declared limit: a NULL required column or over-long text.

    One row per (transaction_id, column, problem); such rows are still posted.
    """
    checks: list[Column] = []
    for c in required_columns("transaction_extended"):
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"),
                                                         F.lit("null").alias("problem"))))
    for c in staged.columns:
        if c in TEXT_LIMITS:
            checks.append(F.when(F.char_length(c) > TEXT_LIMITS[c],
                                 F.struct(F.lit(c).alias("column_name"),
                                          F.lit(f"longer than {TEXT_LIMITS[c]}").alias("problem"))))
    found = staged.select(TID, F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("v"))
    return (found.select(TID, F.explode("v").alias("v"))
            .select(TID, "v.column_name", "v.problem")
            .dropDuplicates())


def trans_type_lookup(spark: SparkSession) -> DataFrame:
    """The transfer-type lookup (two rows), a fixed-size broadcast side."""
    return spark.createDataFrame(
        [(i, n, s) for i, n, s in TRANS_TYPES],
        "type_id long, type_name string, started_from string")


def tagged_receipts(p2p: DataFrame, p2b: DataFrame) -> DataFrame:
    """Both receipt tables as (transaction_id, ingest_seq, channel type)."""
    return (p2p.select(TID, "ingest_seq", F.lit(P2P_TYPE).alias("channel"))
            .unionByName(p2b.select(TID, "ingest_seq", F.lit(P2B_TYPE).alias("channel"))))


def receipt_summary(p2p: DataFrame, p2b: DataFrame) -> DataFrame:
    """Per receipted transfer: the winning type and the receipt count on each channel."""
    return (tagged_receipts(p2p, p2b)
            .groupBy(TID)
            .agg(F.max_by("channel", "ingest_seq").alias("settled_type"),
                 F.count_if(F.col("channel") == P2P_TYPE).alias("p2p_receipts"),
                 F.count_if(F.col("channel") == P2B_TYPE).alias("p2b_receipts")))


def settle(posted: DataFrame, summary: DataFrame, type_col: str = "settled_type",
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply a receipt summary to posted transfers (left join on transaction_id).

    ``keep`` names further summary columns (such as the receipt counts) to
    carry along from the same join.
    """
    joined = posted.drop("trans_type").join(summary.select(TID, type_col, *keep), TID, "left")
    return joined.withColumns({
        "is_received": F.col("is_received") | F.col(type_col).isNotNull(),
        "trans_type": F.col(type_col),
    }).drop(type_col)


def settle_transfers(staged: DataFrame, p2p: DataFrame, p2b: DataFrame,
                     columns: tuple[str, ...] = TRANSFER_COLUMNS) -> DataFrame:
    """Settled state of every distinct staged transfer, from both receipt channels."""
    posted = distinct_transfers(staged)
    return settle(posted, receipt_summary(p2p, p2b)).select(*columns)


def _settle_one_channel(staged: DataFrame, receipts: DataFrame, channel: str) -> DataFrame:
    hit = receipts.select(TID).distinct().withColumn("settled_type", F.lit(channel))
    posted = distinct_transfers(staged.select(TID, "is_received", "trans_type"))
    return settle(posted, hit).select(TID, "is_received", "trans_type")


def settle_p2p(staged: DataFrame, p2p: DataFrame) -> DataFrame:
    """Transfers named by a P2P receipt become received, typed CRD2CSH."""
    return _settle_one_channel(staged, p2p, P2P_TYPE)


def settle_p2b(staged: DataFrame, p2b: DataFrame) -> DataFrame:
    """Transfers named by a P2B receipt become received, typed CRD2BANK."""
    return _settle_one_channel(staged, p2b, P2B_TYPE)


def pending_transfers(settled: DataFrame) -> DataFrame:
    """Settled transfers that are still not received."""
    return settled.where(~F.col("is_received"))


def typed_transfers(settled: DataFrame, types: DataFrame) -> DataFrame:
    """Inner join to the type lookup; the names hold no wildcards, so equality is the match."""
    return settled.join(F.broadcast(types), settled["trans_type"] == types["type_name"], "inner")


def attach_type(settled: DataFrame, types: DataFrame) -> DataFrame:
    """Left form of :func:`typed_transfers`: untyped transfers keep NULL type columns."""
    return settled.join(F.broadcast(types), settled["trans_type"] == types["type_name"], "left")


P2P_DETAIL = ("payee_card_hash", "time_received_p2p")
P2B_DETAIL = ("time_received_p2b", "bank", "payee_real_fullname", "payee_real_phone")


def attach_receipts(settled: DataFrame, p2p: DataFrame, p2b: DataFrame) -> DataFrame:
    """Left-join every P2P and every P2B receipt: max(1,p) x max(1,b) rows per transfer."""
    return (settled
            .join(p2p.select(TID, *P2P_DETAIL), TID, "left")
            .join(p2b.select(TID, *P2B_DETAIL), TID, "left"))


def transfer_details(staged: DataFrame, p2p: DataFrame, p2b: DataFrame) -> DataFrame:
    """Settled transfers with their receipts on both channels, route and amounts.

    The route and amounts records are projections of the same staged row, so
    they come along with the deduplicated transfer instead of two more joins.
    """
    posted = distinct_transfers(staged)
    settled = settle(posted, receipt_summary(p2p, p2b))
    return attach_receipts(settled, p2p, p2b).select(
        TID, "client_id", "trans_type", "is_received", "trans_time_created",
        *P2P_DETAIL, *P2B_DETAIL, "country_from", "country_to",
        "trans_amount", "trans_amount_rubles", "commission", "currency_from", "currency_to",
        "exchange_rate")


def receipt_fanout(staged: DataFrame, p2p: DataFrame, p2b: DataFrame) -> DataFrame:
    """Per distinct transfer: receipts per channel and the analytic rows it yields."""
    ids = staged.select(TID).distinct()
    counts = receipt_summary(p2p, p2b).drop("settled_type")
    return (ids.join(counts, TID, "left")
            .select(TID,
                    F.coalesce("p2p_receipts", F.lit(0)).alias("p2p_receipts"),
                    F.coalesce("p2b_receipts", F.lit(0)).alias("p2b_receipts"))
            .withColumn("wide_rows",
                        F.greatest("p2p_receipts", F.lit(1)) * F.greatest("p2b_receipts", F.lit(1))))


def transfers_on_both_channels(staged: DataFrame, p2p: DataFrame, p2b: DataFrame) -> DataFrame:
    """Transfers with receipts on both channels, their counts and the winning channel."""
    ids = staged.select(TID).distinct()
    summary = receipt_summary(p2p, p2b).where((F.col("p2p_receipts") > 0) & (F.col("p2b_receipts") > 0))
    return (summary.join(ids, TID, "left_semi")
            .select(TID, "p2p_receipts", "p2b_receipts", F.col("settled_type").alias("winning_type")))


def exclude_claimed(candidates: DataFrame, claimed: DataFrame) -> DataFrame:
    """Distinct set difference of ids (EXCEPT DISTINCT)."""
    return candidates.select(TID).subtract(claimed.select(TID))


def p2b_candidates(staged: DataFrame, p2p: DataFrame, p2b: DataFrame) -> DataFrame:
    """Pending transfer ids not already claimed by a P2P receipt."""
    settled = settle_transfers(staged, p2p, p2b, columns=(TID, "is_received"))
    return exclude_claimed(pending_transfers(settled), p2p)


def channel_counts(staged: DataFrame, p2p: DataFrame, p2b: DataFrame) -> DataFrame:
    """Analytic rows per channel label straight from the raw tables.

    Counts the fan-out arithmetically (max(1,p) x max(1,b) per transfer)
    instead of materialising the receipt product.
    """
    ids = staged.select(TID).distinct()
    summary = receipt_summary(p2p, p2b)
    per_transfer = ids.join(summary, TID, "left").select(
        F.coalesce("settled_type", F.lit("Not received")).alias("status_label"),
        (F.greatest(F.coalesce("p2p_receipts", F.lit(0)), F.lit(1))
         * F.greatest(F.coalesce("p2b_receipts", F.lit(0)), F.lit(1))).alias("w"))
    return per_transfer.groupBy("status_label").agg(F.sum("w").cast("long").alias("rows"))


def reconcile_receipts(staged: DataFrame, p2p: DataFrame, p2b: DataFrame) -> DataFrame:
    """Receipts that don't fit their transfer, and transfers marked received without a receipt.

    One row per exception: ``no_transfer``, ``repeated`` (an earlier inserted
    receipt names the same transfer), ``before_transfer`` and ``no_receipt``.
    Transfers and receipts are dealt and sorted once, together, so that a task
    holds each row a single time.
    """
    receipts = p2p.select(TID, F.lit("CRD2CSH").alias("channel"), "ingest_seq",
                          F.col("time_received_p2p").alias("received_at")).unionByName(
        p2b.select(TID, F.lit("CRD2BANK").alias("channel"), "ingest_seq",
                   F.col("time_received_p2b").alias("received_at")))
    rows = staged.select(TID, "is_received", "trans_time_created").unionByName(receipts, allowMissingColumns=True)
    is_receipt = F.col("channel").isNotNull()
    # A transfer comes before its receipts. Missing ids name nothing, so there the two are kept apart.
    in_order = (Window.partitionBy(TID, F.when(F.col(TID).isNull(), is_receipt))
                .orderBy(is_receipt, "ingest_seq"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({
        "staged": F.max(~is_receipt).over(so_far),
        "created": F.max("trans_time_created").over(so_far),
        "first_seq": F.min("ingest_seq").over(so_far),
        "is_last": F.lead(F.lit(True)).over(in_order).isNull()})
    kinds = F.array_compact(F.array(
        F.when(~F.col("staged"), "no_transfer"),
        F.when(F.col("staged") & (F.col("ingest_seq") > F.col("first_seq")), "repeated"),
        F.when(F.col("received_at") < F.col("created"), "before_transfer"),
        F.when(~is_receipt & F.col("is_last") & F.col("is_received"), "no_receipt")))
    return rows.select(F.explode(kinds).alias("kind"), TID, "channel", "ingest_seq", "received_at")
