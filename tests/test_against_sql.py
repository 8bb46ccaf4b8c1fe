"""Every job with SQL stating its result returns the same rows as that SQL run by DuckDB.

Runs on the smallest tables folder and on the deliberately dirty copy (nulls,
repeated rows and repeated keys).
"""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import pytest

from ledgerspark import jobs
from ledgerspark.functions import text_sql
from ledgerspark.operators import (
    accounts_sql, clients_sql, features_sql, latest_sql, quality_sql, reports_sql, statements_sql, transfers_sql,
)
from ledgerspark.plans import analytic_sql, bank_tables_sql

CASES = {
    "split_staged_transfers": (jobs.split_staged_transfers, transfers_sql.SPLIT_STAGED_TRANSFERS),
    "settle_transfers": (jobs.settle_transfers, transfers_sql.SETTLE_TRANSFERS),
    "settle_p2p": (jobs.settle_p2p, transfers_sql.SETTLE_P2P),
    "settle_p2b": (jobs.settle_p2b, transfers_sql.SETTLE_P2B),
    "pending_transfers": (jobs.pending_transfers, transfers_sql.PENDING_TRANSFERS),
    "typed_transfers": (jobs.typed_transfers, transfers_sql.TYPED_TRANSFERS),
    "transfer_details": (jobs.transfer_details, transfers_sql.TRANSFER_DETAILS),
    "p2b_candidates": (jobs.p2b_candidates, transfers_sql.P2B_CANDIDATES),
    "transfers_on_both_channels": (jobs.transfers_on_both_channels, transfers_sql.TRANSFERS_ON_BOTH_CHANNELS),
    "wide_rows_per_transfer": (jobs.wide_rows_per_transfer, transfers_sql.WIDE_ROWS_PER_TRANSFER),
    "channel_counts_from_raw": (jobs.channel_counts_from_raw, transfers_sql.CHANNEL_COUNTS_FROM_RAW),
    "price_transfers": (jobs.price_transfers, transfers_sql.PRICE_TRANSFERS),
    "newest_transfers": (jobs.newest_transfers, transfers_sql.NEWEST_TRANSFERS),
    "normalize_times": (jobs.normalize_times, transfers_sql.NORMALIZE_TIMES),
    "read_staged_transfers": (jobs.read_staged_transfers, transfers_sql.READ_STAGED_TRANSFERS),
    "assign_surrogate_ids": (jobs.assign_surrogate_ids, transfers_sql.ASSIGN_SURROGATE_IDS),
    "loan_balances": (jobs.loan_balances, accounts_sql.LOAN_BALANCES),
    "deposit_balances": (jobs.deposit_balances, accounts_sql.DEPOSIT_BALANCES),
    "open_loans": (jobs.open_loans, accounts_sql.OPEN_LOANS),
    "client_deposits": (jobs.client_deposits, accounts_sql.CLIENT_DEPOSITS),
    "latest_loan": (jobs.latest_loan, accounts_sql.LATEST_LOAN),
    "latest_deposit": (jobs.latest_deposit, accounts_sql.LATEST_DEPOSIT),
    "whole_amounts": (jobs.whole_amounts, accounts_sql.WHOLE_AMOUNTS),
    "latest_personal_info": (jobs.latest_personal_info, latest_sql.LATEST_PERSONAL_INFO),
    "latest_document": (jobs.latest_document, latest_sql.LATEST_DOCUMENT),
    "latest_address": (jobs.latest_address, latest_sql.LATEST_ADDRESS),
    "latest_card": (jobs.latest_card, latest_sql.LATEST_CARD),
    "client_profile": (jobs.client_profile, analytic_sql.CLIENT_PROFILE),
    "clean_text_fields": (jobs.clean_text_fields, text_sql.CLEAN_TEXT_FIELDS),
    "client_references": (jobs.client_references, clients_sql.CLIENT_REFERENCES),
    "references_to_client": (jobs.references_to_client, clients_sql.REFERENCES_TO_CLIENT),
    "client_footprint": (jobs.client_footprint, clients_sql.CLIENT_FOOTPRINT),
    "clients_without_transfers": (jobs.clients_without_transfers, clients_sql.CLIENTS_WITHOUT_TRANSFERS),
    "purge_unreferenced_clients": (jobs.purge_unreferenced_clients, clients_sql.PURGE_UNREFERENCED_CLIENTS),
    "verified_clients": (jobs.verified_clients, clients_sql.VERIFIED_CLIENTS),
    "documents_with_passport": (jobs.documents_with_passport, clients_sql.DOCUMENTS_WITH_PASSPORT),
    "sample_by_hour": (jobs.sample_by_hour, clients_sql.SAMPLE_BY_HOUR),
    "check_not_null": (jobs.check_not_null, quality_sql.CHECK_NOT_NULL),
    "check_unique": (jobs.check_unique, quality_sql.CHECK_UNIQUE),
    "check_foreign_keys": (jobs.check_foreign_keys, quality_sql.CHECK_FOREIGN_KEYS),
    "check_domains": (jobs.check_domains, quality_sql.CHECK_DOMAINS),
    "row_counts": (jobs.row_counts, reports_sql.ROW_COUNTS),
    "scaled_client_count": (jobs.scaled_client_count, reports_sql.SCALED_CLIENT_COUNT),
    "create_tables": (jobs.create_tables, reports_sql.CREATED_TABLE_COUNTS),
    "load_bank_tables": (jobs.load_bank_tables, bank_tables_sql.LOAD_BANK_TABLES),
    "received_count": (jobs.received_count, analytic_sql.RECEIVED_COUNT),
    "count_by_type": (jobs.count_by_type, analytic_sql.COUNT_BY_TYPE),
    "count_by_status": (jobs.count_by_status, analytic_sql.COUNT_BY_STATUS),
    "hourly_counts": (jobs.hourly_counts, analytic_sql.HOURLY_COUNTS),
    "batch_stats": (jobs.batch_stats, analytic_sql.BATCH_STATS),
    "high_water_marks": (jobs.high_water_marks, analytic_sql.HIGH_WATER_MARKS),
    "analytic_table": (jobs.analytic_table, analytic_sql.ANALYTIC_TABLE),
    "analytic_load_status": (jobs.analytic_load_status, analytic_sql.ANALYTIC_LOAD_STATUS),
    "analytic_full_load": (jobs.analytic_full_load, analytic_sql.ANALYTIC_FULL_LOAD),
    "analytic_incremental_load": (jobs.analytic_incremental_load, analytic_sql.ANALYTIC_INCREMENTAL_LOAD),
    "replay_incremental_loads": (jobs.replay_incremental_loads, analytic_sql.REPLAY_INCREMENTAL_LOADS),
    "stream_split_transfers": (jobs.stream_split_transfers, transfers_sql.SPLIT_STAGED_TRANSFERS),
    "stream_loan_balances": (jobs.stream_loan_balances, accounts_sql.STREAM_LOAN_BALANCES),
    "stream_deposit_balances": (jobs.stream_deposit_balances, accounts_sql.STREAM_DEPOSIT_BALANCES),
    "stream_settlements": (jobs.stream_settlements, transfers_sql.STREAM_SETTLEMENTS),
    "stream_analytic_load": (jobs.stream_analytic_load, analytic_sql.ANALYTIC_TABLE),
    "stream_client_profile": (jobs.stream_client_profile, analytic_sql.STREAM_CLIENT_PROFILE),
    "stream_status_counts": (jobs.stream_status_counts, analytic_sql.COUNT_BY_STATUS),
    "transfer_corridors": (jobs.transfer_corridors, reports_sql.TRANSFER_CORRIDORS),
    "client_activity_by_month": (jobs.client_activity_by_month, reports_sql.CLIENT_ACTIVITY_BY_MONTH),
    "loan_closing_payments": (jobs.loan_closing_payments, accounts_sql.LOAN_CLOSING_PAYMENTS),
    "client_balance_sheet": (jobs.client_balance_sheet, accounts_sql.CLIENT_BALANCE_SHEET),
    "payee_fan_in": (jobs.payee_fan_in, reports_sql.PAYEE_FAN_IN),
    "account_statements": (jobs.account_statements, statements_sql.ACCOUNT_STATEMENTS),
    "deposit_interest": (jobs.deposit_interest, statements_sql.DEPOSIT_INTEREST),
    "transfer_features": (jobs.transfer_features, features_sql.TRANSFER_FEATURES),
    "loan_vintages": (jobs.loan_vintages, statements_sql.LOAN_VINTAGES),
    "client_profile_history": (jobs.client_profile_history, statements_sql.CLIENT_PROFILE_HISTORY),
    "reconcile_receipts": (jobs.reconcile_receipts, transfers_sql.RECONCILE_RECEIPTS),
    "group_duplicate_clients": (jobs.group_duplicate_clients, clients_sql.GROUP_DUPLICATE_CLIENTS),
    "sql_over_tables": (jobs.sql_over_tables, reports_sql.LARGE_TRANSFERS_BY_COUNTRY),
}

FOLDERS = ("sf0.001", "odd")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 4)
    if isinstance(v, Decimal):
        return float(v)
    return v


def _sorted_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        for path in sorted(glob.glob(f"{data_root}/{folder}/*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, duck, folder, name):
    job, sql = CASES[name]
    got = job(spark, f"{data_root}/{folder}").collect()
    want = duck[folder].execute(sql).fetchall()
    assert len(got) == len(want)
    assert _sorted_rows(got) == _sorted_rows(want)
