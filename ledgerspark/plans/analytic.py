"""The wide analytic row set: settled transfers with receipts and client profile.

Plan shape, chosen for large inputs:

1. Transfers above the mark are filtered at the scan, deduplicated and
   settled; receipts above the mark are summarised. All of this is keyed by
   ``transaction_id`` and shares one hash partitioning, so the receipt joins
   that fan each transfer out to ``max(1,p) x max(1,b)`` rows add no shuffle
   of the transfer side.
2. The route and amounts records are columns of the same staged row and are
   carried along rather than joined back.
3. The type lookup has two rows and is broadcast (an exact-name match).
4. The client profile is built once (one row per client, each part a
   per-client latest pick that is reduced before its shuffle) and joined by
   ``client_id`` with hot clients salted, so a client owning a large share of
   all transfers is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.accounts import latest_deposit, latest_loan
from ledgerspark.operators.latest import latest_history
from ledgerspark.operators.skew import DEFAULT_MIN_ROWS, hot_keys, salted_left_join
from ledgerspark.operators.transfers import (
    P2B_DETAIL, P2P_DETAIL, TID, attach_receipts, attach_type, distinct_transfers,
    receipt_summary, settle, trans_type_lookup, transfers_after,
)
from ledgerspark.schemas import ANALYTIC_COLUMNS, PROFILE_COLUMNS
from ledgerspark.session import shuffle_partitions

HISTORY_ORDER = ("client_cards", "client_personalinfo", "client_identify_document", "client_address")


def client_profile(t: Mapping[str, DataFrame], clients: DataFrame | None = None,
                   current: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """One current profile row per client (every client kept; missing parts NULL).

    ``clients`` optionally restricts the profile to some client ids (a frame
    with a ``client_id`` column); the restriction is applied to every input
    before its latest-row pick, so an incremental load ranks only the
    histories of clients it needs. ``current`` has the current row per client
    of each history where these are kept up to date elsewhere; then no history
    is read at all.
    """
    def restrict(df: DataFrame) -> DataFrame:
        return df if clients is None else df.join(clients, "client_id", "left_semi")

    profile = restrict(t["bank_clients"])
    for table in HISTORY_ORDER:
        newest = restrict(current[table]) if current else latest_history(restrict(t[table]), table)
        profile = profile.join(newest, "client_id", "left")
    profile = (profile.join(latest_deposit(restrict(t["deposits"]), t["deposit_replenishment"]), "client_id", "left")
               .join(latest_loan(restrict(t["loans"]), t["loan_payment"]), "client_id", "left"))
    return profile.select("client_id", *PROFILE_COLUMNS)


def id_window(df: DataFrame, last_id: int, upto: int | None) -> DataFrame:
    """Rows with ``last_id < transaction_id`` (and ``<= upto`` when given)."""
    df = transfers_after(df, last_id)
    return df if upto is None else df.where(F.col(TID) <= F.lit(upto))


def settled_wide_transfers(spark: SparkSession, t: Mapping[str, DataFrame],
                           last_id: int = -1, upto: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Settled, typed transfers in the id window, fanned out over their receipts."""
    staged = id_window(t["transaction_extended"], last_id, upto)
    p2p = id_window(t["p2p_trans"], last_id, upto)
    p2b = id_window(t["p2b_trans"], last_id, upto)
    settled = settle(distinct_transfers(staged), receipt_summary(p2p, p2b), keep=keep)
    typed = attach_type(settled, trans_type_lookup(spark))
    return attach_receipts(typed, p2p, p2b)


def analytic_table(spark: SparkSession, t: Mapping[str, DataFrame], last_id: int = -1,
                   upto: int | None = None, hot_share: float | None = None,
                   hot_min_rows: int = DEFAULT_MIN_ROWS,
                   restrict_clients: bool | None = None,
                   current: Mapping[str, DataFrame] | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """The 58-column analytic rows of all transfers with an id above ``last_id``.

    ``upto`` optionally caps the id window from above (one round of a catch-up).
    ``restrict_clients`` ranks only the histories of the batch's clients; by
    default it is on for partial loads (a mark or an upper bound) and off for
    a full load, which needs nearly every client anyway. ``current`` is passed
    on to :func:`client_profile`. ``keep`` names columns of the receipt summary
    to add to the 58, such as the receipt counts.
    """
    wide = settled_wide_transfers(spark, t, last_id, upto, keep)
    batch = id_window(t["transaction_extended"], last_id, upto)
    clients = None
    if restrict_clients is None:
        restrict_clients = last_id >= 0 or upto is not None
    if restrict_clients:
        clients = batch.select("client_id").distinct()
    profile = client_profile(t, clients, current)
    hot = hot_keys(batch, "client_id", shuffle_partitions(spark), hot_share, hot_min_rows)
    joined = salted_left_join(wide, profile, "client_id", hot,
                              spread_cols=(TID, *P2P_DETAIL, *P2B_DETAIL))
    return joined.select(*ANALYTIC_COLUMNS, *keep)


def weighted_status_rows(spark: SparkSession, t: Mapping[str, DataFrame],
                         last_id: int = -1, sign_up: bool = True) -> DataFrame:
    """One row per settled transfer with ``weight`` = the analytic rows it yields.

    Carries the columns the channel reports read (type, received flag and, with
    ``sign_up``, the client's sign-up time), so reports get the analytic row counts
    without materialising the receipt product. The clients join is pre-aggregated:
    transfers are first summed per (client, type, flag), so a client owning
    most transfers reaches the join as a handful of rows.
    """
    staged = transfers_after(t["transaction_extended"], last_id)
    p2p = transfers_after(t["p2p_trans"], last_id)
    p2b = transfers_after(t["p2b_trans"], last_id)
    summary = receipt_summary(p2p, p2b)
    settled = settle(distinct_transfers(staged.select(TID, "client_id", "is_received", "trans_type")),
                     summary, keep=("p2p_receipts", "p2b_receipts"))
    weighted = (settled
                .withColumn("weight",
                            F.greatest(F.coalesce("p2p_receipts", F.lit(0)), F.lit(1))
                            * F.greatest(F.coalesce("p2b_receipts", F.lit(0)), F.lit(1))))
    typed = attach_type(weighted, trans_type_lookup(spark))
    if not sign_up:
        return typed
    per_client = (typed.groupBy("client_id", "trans_type", "is_received", "type_id", "type_name")
                  .agg(F.sum("weight").cast("long").alias("weight"),
                       F.max(TID).alias(TID)))
    clients = t["bank_clients"].select("client_id", "date_created")
    return per_client.join(clients, "client_id", "left")


KEYED_JOINS = (
    ("trans_type", "type_name"),
    ("p2p_trans", TID), ("p2b_trans", TID), ("trans_forwarding", TID), ("trans_amounts", TID),
    ("bank_clients", "client_id"), ("client_cards", "client_id"),
    ("client_personalinfo", "client_id"), ("client_identify_document", "client_id"),
    ("client_address", "client_id"), ("deposits", "client_id"), ("loans", "client_id"),
)


def analytic_view_with_keys(spark: SparkSession, t: Mapping[str, DataFrame], hot_share: float | None = None,
                            hot_min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Console form of the analytic join: no id filter, each right-hand key kept.

    The eleven right-hand join keys appear as ``<table>_<key>`` next to the
    58 analytic columns (the type lookup's key is its ``type_name``), 69 in all.
    """
    staged = t["transaction_extended"]
    p2p, p2b = t["p2p_trans"], t["p2b_trans"]
    settled = settle(distinct_transfers(staged), receipt_summary(p2p, p2b))
    typed = attach_type(settled, trans_type_lookup(spark))
    wide = (typed
            .join(p2p.select(F.col(TID).alias("p2p_trans_transaction_id"), *P2P_DETAIL),
                  F.col(TID) == F.col("p2p_trans_transaction_id"), "left")
            .join(p2b.select(F.col(TID).alias("p2b_trans_transaction_id"), *P2B_DETAIL),
                  F.col(TID) == F.col("p2b_trans_transaction_id"), "left")
            .withColumns({"trans_forwarding_transaction_id": F.col(TID),
                          "trans_amounts_transaction_id": F.col(TID)}))
    parts = {
        "bank_clients": t["bank_clients"].select("client_id", "phone", "date_created"),
        **{table: latest_history(t[table], table) for table in HISTORY_ORDER},
        "deposits": latest_deposit(t["deposits"], t["deposit_replenishment"]),
        "loans": latest_loan(t["loans"], t["loan_payment"]),
    }
    profile = staged.select("client_id").distinct()
    for table, part in parts.items():
        alias = f"{table}_client_id"
        profile = profile.join(part.withColumnRenamed("client_id", alias),
                               F.col("client_id") == F.col(alias), "left")
    hot = hot_keys(staged, "client_id", shuffle_partitions(spark), hot_share, hot_min_rows)
    out = salted_left_join(wide, profile, "client_id", hot, spread_cols=(TID, *P2P_DETAIL, *P2B_DETAIL))
    key_cols = [f"{table}_{key}" if table != "trans_type" else "type_name"
                for table, key in KEYED_JOINS]
    extra = [k for k in key_cols if k not in ANALYTIC_COLUMNS]
    return out.select(*ANALYTIC_COLUMNS, *extra)
