"""Runnable jobs: each takes a session and a tables folder and returns a DataFrame.

A tables folder holds one ``<table>.parquet`` per raw table. Jobs that write
(snapshots, loads, streams) put their output in a fresh folder below the
session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.amounts import price_transfers as price
from ledgerspark.functions.amounts import whole_amount
from ledgerspark.functions.text import cleaned_values
from ledgerspark.functions.times import normalize_times as shift_and_cut
from ledgerspark.operators import accounts, clients, duplicates, features, ids, latest, quality, reports, sampling, statements, transfers
from ledgerspark.plans import analytic, bank_tables, load, refresh
from ledgerspark.schemas import HISTORIES, RAW_TABLES, SCHEMAS, TRANSFER_COLUMNS
from ledgerspark.session import new_work_dir
from ledgerspark.sources.catalog import create_tables as create_catalog_tables
from ledgerspark.sources.staging import read_staged_transfers as read_staged
from ledgerspark.sources.tables import Tables, open_tables, sql_over_views, table_path

DEFAULT_CLIENT = 7
DEFAULT_SEED = 42
DEFAULT_SAMPLE_FRACTION = 0.1
REPLAY_BATCH = 5000
LAST_INTEREST_DAY = dt.date(2024, 12, 31)


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return open_tables(spark, tables_dir)


def _write_snapshot(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a derived table as a new snapshot and return it read back."""
    path = new_work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Transfers -----------------------------------------------------------------

def split_staged_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post staged transfers into transfers, amounts, route and a violations report."""
    staged = read_staged(spark, table_path(tables_dir, "transaction_extended"))
    root = new_work_dir(spark, "posting")
    posted = _write_snapshot(spark, transfers.distinct_transfers(staged), "posted-transfers")
    for name, df in transfers.posted_records(posted).items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    transfers.posting_violations(staged).write.mode("overwrite").parquet(f"{root}/violations")
    return spark.read.parquet(f"{root}/transactions").select(*TRANSFER_COLUMNS)


def settle_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled state of every distinct transfer from both receipt channels, written as a snapshot."""
    t = _t(spark, tables_dir)
    settled = transfers.settle_transfers(t["transaction_extended"], t["p2p_trans"], t["p2b_trans"])
    return _write_snapshot(spark, settled, "settled-transfers").select(*TRANSFER_COLUMNS)


def settle_p2p(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers settled by P2P receipts alone: received and typed CRD2CSH when a receipt names them."""
    t = _t(spark, tables_dir)
    return transfers.settle_p2p(t["transaction_extended"], t["p2p_trans"])


def settle_p2b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers settled by P2B receipts alone: received and typed CRD2BANK when a receipt names them."""
    t = _t(spark, tables_dir)
    return transfers.settle_p2b(t["transaction_extended"], t["p2b_trans"])


def pending_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled transfers that are still not received."""
    t = _t(spark, tables_dir)
    settled = transfers.settle_transfers(t["transaction_extended"], t["p2p_trans"], t["p2b_trans"])
    return transfers.pending_transfers(settled)


def typed_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled transfers joined to their transfer type; untyped transfers drop out."""
    t = _t(spark, tables_dir)
    settled = transfers.settle_transfers(t["transaction_extended"], t["p2p_trans"], t["p2b_trans"])
    return transfers.typed_transfers(settled, transfers.trans_type_lookup(spark))


def transfer_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled transfers with every P2P and P2B receipt, their route and amounts."""
    t = _t(spark, tables_dir)
    return transfers.transfer_details(t["transaction_extended"], t["p2p_trans"], t["p2b_trans"])


def p2b_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending transfer ids not already claimed by a P2P receipt."""
    t = _t(spark, tables_dir)
    return transfers.p2b_candidates(t["transaction_extended"], t["p2p_trans"], t["p2b_trans"])


def transfers_on_both_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers receipted on both channels, their receipt counts and the winning channel."""
    t = _t(spark, tables_dir)
    return transfers.transfers_on_both_channels(
        t["transaction_extended"], t["p2p_trans"], t["p2b_trans"])


def wide_rows_per_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct transfer: receipts per channel and the analytic rows it yields."""
    t = _t(spark, tables_dir)
    return transfers.receipt_fanout(t["transaction_extended"], t["p2p_trans"], t["p2b_trans"])


def channel_counts_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytic row counts per channel label, computed from the raw tables."""
    t = _t(spark, tables_dir)
    return transfers.channel_counts(t["transaction_extended"], t["p2p_trans"], t["p2b_trans"])


def price_transfers(spark: SparkSession, tables_dir: str, rate: float = 1,
                    commission: int = 0) -> DataFrame:
    """Distinct transfers priced at a rate and commission: amounts in rubles and the fee."""
    t = _t(spark, tables_dir)
    priced = price(transfers.distinct_transfers(t["transaction_extended"]), rate, commission)
    return priced.select("transaction_id", "trans_amount", "trans_amount_rubles", "commission",
                         "exchange_rate")


def newest_transfers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k distinct transfers with the highest ids."""
    t = _t(spark, tables_dir)
    staged = t["transaction_extended"]
    newest = reports.newest_ids(staged, k)
    return reports.newest_transfers(
        transfers.distinct_transfers(staged.join(newest, "transaction_id", "left_semi")), k)


def normalize_times(spark: SparkSession, tables_dir: str, offset_seconds: int = 0) -> DataFrame:
    """Transfer times shifted by an offset and cut to whole seconds."""
    t = _t(spark, tables_dir)
    tx = transfers.distinct_transfers(t["transaction_extended"].select(
        "transaction_id", "trans_time_created"))
    return shift_and_cut(tx, "trans_time_created", offset_seconds)


def read_staged_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged transfers read with the declared schema; refuses files whose types drift."""
    return read_staged(spark, table_path(tables_dir, "transaction_extended"))


def assign_surrogate_ids(spark: SparkSession, tables_dir: str, after: int = 0) -> DataFrame:
    """Dense new ids for staged rows in event-time order, starting after a given id."""
    t = _t(spark, tables_dir)
    return ids.assign_surrogate_ids(t["transaction_extended"], after).select(
        "transaction_id", "trans_time_created", "new_id")


# Accounts ------------------------------------------------------------------

def loan_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loan after all payments: amount received and whether it ever got repaid, as a snapshot."""
    t = _t(spark, tables_dir)
    return _write_snapshot(spark, accounts.loan_balances(t["loans"], t["loan_payment"]),
                           "loan-balances").select(*SCHEMAS["loans"].names)


def loan_closing_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan repaid by its payments: the closing payment, its date and the days it took."""
    t = _t(spark, tables_dir)
    return accounts.loan_closing_payments(t["loans"], t["loan_payment"])


def client_balance_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: open and closed loans, principal still owed, deposits and their amount."""
    t = _t(spark, tables_dir)
    return accounts.client_balance_sheet(
        t["bank_clients"], accounts.loan_balances(t["loans"], t["loan_payment"]),
        accounts.deposit_balances(t["deposits"], t["deposit_replenishment"]))


def deposit_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every deposit with its opening amount plus all top-ups, as a snapshot."""
    t = _t(spark, tables_dir)
    return _write_snapshot(spark, accounts.deposit_balances(t["deposits"], t["deposit_replenishment"]),
                           "deposit-balances").select(*SCHEMAS["deposits"].names)


def open_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans still open after all payments."""
    t = _t(spark, tables_dir)
    return accounts.open_loans(accounts.loan_balances(t["loans"], t["loan_payment"]))


def client_deposits(spark: SparkSession, tables_dir: str, client_id: int = DEFAULT_CLIENT) -> DataFrame:
    """One client's deposits with their current amounts."""
    t = _t(spark, tables_dir)
    mine = accounts.client_deposits(t["deposits"], client_id)
    return accounts.deposit_balances(mine, accounts.movements_of(t["deposit_replenishment"], mine, "deposit_id"))


def latest_loan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's newest loan after all payments, open or closed."""
    t = _t(spark, tables_dir)
    return accounts.latest_loan(t["loans"], t["loan_payment"])


def latest_deposit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's newest deposit after all top-ups."""
    t = _t(spark, tables_dir)
    return accounts.latest_deposit(t["deposits"], t["deposit_replenishment"])


def whole_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan payments as whole, non-negative amounts (truncated toward zero, then absolute)."""
    t = _t(spark, tables_dir)
    return t["loan_payment"].select("ingest_seq", whole_amount(F.col("amount_loan_payment")).alias("amount"))


# Client histories and profile ------------------------------------------------

def latest_personal_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's newest personal details."""
    return latest.latest_personal_info(_t(spark, tables_dir)["client_personalinfo"])


def latest_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's newest identity document."""
    return latest.latest_document(_t(spark, tables_dir)["client_identify_document"])


def latest_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's newest address."""
    return latest.latest_address(_t(spark, tables_dir)["client_address"])


def latest_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's newest card."""
    return latest.latest_card(_t(spark, tables_dir)["client_cards"])


def client_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current profile row per client: card, details, document, address, newest loan and deposit."""
    return analytic.client_profile(_t(spark, tables_dir))


def clean_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text fields of the history and receipt tables shaped to their declared forms and lengths."""
    t = _t(spark, tables_dir)
    parts = [cleaned_values(t[n], n) for n in
             ("client_personalinfo", "client_cards", "client_identify_document", "p2b_trans")]
    return reduce(DataFrame.unionByName, parts)


# Clients ---------------------------------------------------------------------

def client_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client id named by the referencing tables, one row per referencing row."""
    return clients.client_references(_t(spark, tables_dir))


def references_to_client(spark: SparkSession, tables_dir: str,
                         client_id: int = DEFAULT_CLIENT) -> DataFrame:
    """Every reference to one client across the referencing tables."""
    return clients.references_to_client(_t(spark, tables_dir), client_id)


def client_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client, the number of rows each referencing table holds for it."""
    return clients.client_footprint(_t(spark, tables_dir))


def clients_without_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of clients that never made a transfer."""
    t = _t(spark, tables_dir)
    return clients.clients_without_transfers(t["bank_clients"], t["transaction_extended"])


def approx_clients_without_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of clients that never made a transfer, from HyperLogLog sketches."""
    t = _t(spark, tables_dir)
    return clients.approx_clients_without_transfers(t["bank_clients"], t["transaction_extended"])


def purge_inactive_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raises :class:`~ledgerspark.operators.clients.PurgeRefused` when the purge is blocked."""
    remaining = clients.purge_inactive_clients(_t(spark, tables_dir))
    return _write_snapshot(spark, remaining, "clients-after-purge").select(*SCHEMAS["bank_clients"].names)


def purge_unreferenced_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients named by at least one referencing table, written as a snapshot."""
    remaining = clients.purge_unreferenced_clients(_t(spark, tables_dir))
    return _write_snapshot(spark, remaining, "clients-referenced").select(*SCHEMAS["bank_clients"].names)


def verified_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients joined with each of their documents that carry a passport serial."""
    t = _t(spark, tables_dir)
    return clients.verified_clients(t["bank_clients"], t["client_identify_document"])


def documents_with_passport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity documents that carry a passport serial."""
    return clients.documents_with_passport(_t(spark, tables_dir)["client_identify_document"])


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 11) -> DataFrame:
    """Any n client rows, for a quick look."""
    return reports.preview(_t(spark, tables_dir)["bank_clients"], n)


def sample_keys(spark: SparkSession, tables_dir: str, p: float = DEFAULT_SAMPLE_FRACTION,
                seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly floor(n x p) client ids drawn with replacement from the document rows, reproducibly."""
    docs = _t(spark, tables_dir)["client_identify_document"]
    # Rows equal in ingest_seq are copies, so (ingest_seq, client_id) orders the population fully.
    return sampling.sample_keys(spark, docs.select("ingest_seq", "client_id"), "client_id", p, seed,
                                order=["ingest_seq", "client_id"])


def sample_by_hour(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Clients kept with a probability set by the hour of sign-up, reproducibly."""
    return sampling.sample_by_hour(_t(spark, tables_dir)["bank_clients"], "client_id",
                                   "date_created", seed)


# Integrity -------------------------------------------------------------------

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts in the columns each table requires, per table and column."""
    return quality.check_not_null(spark, _t(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared key values that occur more than once, with their row counts."""
    return quality.check_unique(spark, _t(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References that name no parent row, per missing value with its row count."""
    return quality.check_foreign_keys(spark, _t(spark, tables_dir))


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values over their declared text length or outside the 32-bit integer range."""
    return quality.check_domains(spark, _t(spark, tables_dir))


# Reports ---------------------------------------------------------------------

def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every raw table."""
    return reports.row_counts(spark, _t(spark, tables_dir))


def scaled_client_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One percent of the client count, as an exact decimal."""
    return reports.scaled_count(_t(spark, tables_dir)["bank_clients"])


def _status_rows(spark: SparkSession, tables_dir: str, last_id: int = -1, sign_up: bool = False) -> DataFrame:
    return analytic.weighted_status_rows(spark, _t(spark, tables_dir), last_id, sign_up)


def received_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytic rows whose transfer is received."""
    return reports.received_count(_status_rows(spark, tables_dir), weight="weight")


def count_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed analytic rows per type name (the untyped group counts 0)."""
    return reports.count_by_type(_status_rows(spark, tables_dir), weight="weight")


def count_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytic rows per channel, untyped transfers labelled Not received."""
    return reports.count_by_status(_status_rows(spark, tables_dir), weight="weight")


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytic rows per hour of the client's sign-up time."""
    return reports.hourly_counts(_status_rows(spark, tables_dir, sign_up=True), weight="weight")


def batch_stats(spark: SparkSession, tables_dir: str, last_id: int = -1) -> DataFrame:
    """Row count and largest transaction id of the analytic rows above a mark."""
    return reports.batch_stats(_status_rows(spark, tables_dir, last_id), weight="weight")


def high_water_marks(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Largest loaded id in the ledger of ``root`` (empty without one) and largest staged id."""
    t = _t(spark, tables_dir)
    ledger = load.read_ledger(spark, f"{root or new_work_dir(spark, 'ledger')}/analytic_runs")
    return reports.high_water_marks(ledger, t["transaction_extended"])


# Analytic table and loads ------------------------------------------------------

def analytic_table(spark: SparkSession, tables_dir: str, last_id: int = -1) -> DataFrame:
    """The 58-column analytic rows of every transfer above a mark."""
    return analytic.analytic_table(spark, _t(spark, tables_dir), last_id)


def analytic_view_with_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytic join without a mark, keeping every right-hand join key (69 columns)."""
    return analytic.analytic_view_with_keys(spark, _t(spark, tables_dir))


def analytic_load_status(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """What the next analytic load below ``root`` must do, from the staged ids and the ledger there."""
    t = _t(spark, tables_dir)
    ledger = load.read_ledger(spark, f"{root or new_work_dir(spark, 'ledger')}/analytic_runs")
    return load.load_status(t["transaction_extended"], ledger)


def analytic_full_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load every transfer into a new analytic table and record the run; returns rows written and last id."""
    root = root or new_work_dir(spark, "analytic-full")
    result = load.full_load(spark, _t(spark, tables_dir), f"{root}/analytic_table", f"{root}/analytic_runs")
    return result.to_frame(spark, with_from=False)


def analytic_incremental_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the transfers above the ledger's mark and record the run; returns the batch written.

    Runs with the same ``root`` go on from one another; without one the run starts from nothing.
    """
    root = root or new_work_dir(spark, "analytic-incremental")
    result = load.incremental_load(spark, _t(spark, tables_dir), f"{root}/analytic_table",
                                   f"{root}/analytic_runs")
    return result.to_frame(spark)


def replay_incremental_loads(spark: SparkSession, tables_dir: str,
                             max_transfers: int = REPLAY_BATCH) -> DataFrame:
    """Catch up in bounded rounds of incremental loads until nothing new is left; returns all rows."""
    root = new_work_dir(spark, "analytic-replay")
    target = f"{root}/analytic_table"
    load.replay_incremental_loads(spark, _t(spark, tables_dir), target, f"{root}/analytic_runs",
                                  max_transfers)
    return load.read_target(spark, target)


def refresh_analytic_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Bring the analytic table below ``root`` up to date: add new transfers, rewrite those with receipts since.

    Returns per transfer what changed and how many rows it had and has.
    """
    root = root or new_work_dir(spark, "analytic-current")
    return refresh.refresh_analytic_table(spark, _t(spark, tables_dir), f"{root}/analytic_table", f"{root}/analytic_runs")


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the bank's tables in a fresh location, fill them from the folder, count them."""
    location = new_work_dir(spark, "catalog")
    database = "bank_" + location.rsplit("-", 1)[-1][:12]
    names = create_catalog_tables(spark, location, (*RAW_TABLES, "analytic_runs"), database=database)
    t = _t(spark, tables_dir)
    for name in RAW_TABLES:
        t[name].write.insertInto(f"{database}.{name}")
    counts = [spark.table(q).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(q.split(".")[-1]).alias("table_name"), "rows") for q in names]
    return reduce(DataFrame.unionByName, counts)


def load_bank_tables(spark: SparkSession, tables_dir: str, root: str | None = None,
                     database: str | None = None) -> DataFrame:
    """Load the raw tables into the bank's catalog tables, with bad rows in quarantine; counts both per table.

    A load into the same ``database`` replaces its tables.
    """
    root = root or new_work_dir(spark, "bank-tables")
    database = database or "bank_" + root.rsplit("-", 1)[-1][:12]
    return bank_tables.load_bank_tables(spark, _t(spark, tables_dir), root, database)


# Streaming -------------------------------------------------------------------
# With the ``root`` of an earlier run a stream goes on from there.

def stream_split_transfers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Post staged transfers as a stream, dropping copies that arrive later; returns the transfers."""
    from ledgerspark.streaming import posting
    root = root or new_work_dir(spark, "stream-posting")
    posting.run_split_transfers(spark, table_path(tables_dir, "transaction_extended"), root)
    return spark.read.parquet(f"{root}/transactions").select(*TRANSFER_COLUMNS)


def stream_loan_balances(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep loan balances current as payments stream in, in any arrival order."""
    from ledgerspark.streaming import balances
    root = root or new_work_dir(spark, "stream-loans")
    t = _t(spark, tables_dir)
    return balances.run_loan_balances(spark, t["loans"], table_path(tables_dir, "loan_payment"), root)


def stream_deposit_balances(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep deposit amounts current as top-ups stream in."""
    from ledgerspark.streaming import balances
    root = root or new_work_dir(spark, "stream-deposits")
    t = _t(spark, tables_dir)
    return balances.run_deposit_balances(
        spark, t["deposits"], table_path(tables_dir, "deposit_replenishment"), root)


def stream_settlements(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep transfer settlement current as receipts stream in on both channels."""
    from ledgerspark.streaming import settlements
    root = root or new_work_dir(spark, "stream-settlements")
    t = _t(spark, tables_dir)
    return settlements.run_settlements(
        spark, t["transaction_extended"], table_path(tables_dir, "p2p_trans"),
        table_path(tables_dir, "p2b_trans"), root)


def stream_analytic_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the analytic table per micro-batch of new transfers, tracking progress in a checkpoint."""
    from ledgerspark.streaming import analytic_load
    root = root or new_work_dir(spark, "stream-analytic")
    return analytic_load.run_analytic_load(spark, tables_dir, root)


def stream_client_profile(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep each client's current profile as history rows stream in."""
    from ledgerspark.streaming import profile
    root = root or new_work_dir(spark, "stream-profile")
    return profile.run_client_profile(spark, tables_dir, root)


def stream_status_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Running per-channel counts over analytic rows arriving as files."""
    from ledgerspark.streaming import analytic_load
    root = root or new_work_dir(spark, "stream-status")
    return analytic_load.run_status_counts(spark, tables_dir, root)



# Domain reports ----------------------------------------------------------------

def payee_fan_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payee phone: how many clients pay it, how often, how much and over what span."""
    t = _t(spark, tables_dir)
    posted = transfers.distinct_transfers(t["transaction_extended"].select(
        "transaction_id", "client_id", "payee_phone", "trans_amount_rubles", "trans_time_created"))
    return reports.payee_fan_in(posted)


def transfer_corridors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily transfer counts, amounts and received counts per route and currency pair."""
    t = _t(spark, tables_dir)
    settled = transfers.settle_transfers(
        t["transaction_extended"], t["p2p_trans"], t["p2b_trans"],
        columns=("transaction_id", "trans_time_created", "is_received", "trans_amount",
                 "country_from", "country_to", "currency_from", "currency_to"))
    return reports.transfer_corridors(settled)


def client_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers, loan payments and deposit top-ups per client and month."""
    t = _t(spark, tables_dir)
    return reports.client_activity_by_month(
        transfers.distinct_transfers(t["transaction_extended"]), t["loans"], t["loan_payment"],
        t["deposits"], t["deposit_replenishment"])


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement of every loan and deposit: its opening and each movement with the balance after it."""
    t = _t(spark, tables_dir)
    return _write_snapshot(spark, statements.account_statements(
        t["loans"], t["loan_payment"], t["deposits"], t["deposit_replenishment"]), "account-statements")


def deposit_interest(spark: SparkSession, tables_dir: str, last_day: dt.date = LAST_INTEREST_DAY) -> DataFrame:
    """Interest of every deposit per calendar month on its daily balance, written as a table."""
    t = _t(spark, tables_dir)
    return _write_snapshot(spark, statements.deposit_interest(t["deposits"], t["deposit_replenishment"], last_day), "deposit-interest")


def transfer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the bank knew of the client when each transfer was made, written as a table."""
    t = _t(spark, tables_dir)
    posted = _write_snapshot(spark, transfers.distinct_transfers(t["transaction_extended"].select(
        "transaction_id", "client_id", "country_to", "trans_time_created", "trans_amount_rubles")), "made-transfers")
    return _write_snapshot(spark, features.transfer_features(
        posted, t["bank_clients"], {table: t[table] for table in HISTORIES}), "transfer-features")


def loan_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the lent principal repaid, per month of opening and months since."""
    t = _t(spark, tables_dir)
    return statements.loan_vintages(t["loans"], t["loan_payment"])


def client_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's profile as periods, to match past events with what was known then."""
    t = _t(spark, tables_dir)
    return _write_snapshot(spark, statements.client_profile_history(
        {table: t[table] for table in HISTORIES}), "client-profile-history")


def reconcile_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts that don't fit their transfer, and transfers marked received without a receipt."""
    t = _t(spark, tables_dir)
    return transfers.reconcile_receipts(t["transaction_extended"], t["p2p_trans"], t["p2b_trans"])


def group_duplicate_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients registered more than once, grouped by shared phones, cards and passports."""
    t = _t(spark, tables_dir)
    return duplicates.group_duplicate_clients(t["bank_clients"], t["client_cards"], t["client_identify_document"])


LARGE_TRANSFERS = """
SELECT country_to, count(DISTINCT transaction_id) AS transfers
FROM transaction_extended WHERE trans_amount_rubles >= :least GROUP BY country_to
"""


def sql_over_tables(spark: SparkSession, tables_dir: str, sql: str = LARGE_TRANSFERS,
                    args: dict | None = None) -> DataFrame:
    """Any query text with named parameters over all tables; by default large transfers per country."""
    t = _t(spark, tables_dir)
    return sql_over_views(spark, {name: t[name] for name in RAW_TABLES}, sql,
                          {"least": 1000} if args is None and sql == LARGE_TRANSFERS else args)
