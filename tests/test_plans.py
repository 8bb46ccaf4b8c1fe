"""Plan shape: filters reach the scans, no Python in the plans, no global sorts or pairings."""

from __future__ import annotations

import re

import pytest

from ledgerspark import jobs
from ledgerspark.operators.latest import latest_card
from ledgerspark.plans import analytic
from ledgerspark.sources.tables import open_tables

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
# A window whose first spec element is a sort order has no partitioning.
GLOBAL_WINDOW = re.compile(r"windowspecdefinition\([^,()]+ (ASC|DESC)")
GLOBAL_SORT = re.compile(r"Sort \[.*\], true, \d+")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mark_is_pushed_to_every_transfer_scan(spark, data_root):
    t = open_tables(spark, f"{data_root}/sf0.001")
    text = analytic.analytic_table(spark, t, last_id=500)._jdf.queryExecution().sparkPlan().toString()
    assert text.count("GreaterThan(transaction_id,500)") >= 3


def test_latest_row_is_reduced_before_the_shuffle(spark, data_root):
    cards = open_tables(spark, f"{data_root}/sf0.001")["client_cards"]
    text = latest_card(cards)._jdf.queryExecution().sparkPlan().toString()
    assert text.count("WindowGroupLimit") == 2


def test_scans_read_only_needed_columns(spark, data_root):
    t = open_tables(spark, f"{data_root}/sf0.001")
    text = analytic.weighted_status_rows(spark, t)._jdf.queryExecution().sparkPlan().toString()
    staged_scan = [line for line in text.splitlines() if "transaction_extended" in line][0]
    assert "payee_fullname" not in staged_scan and "trans_amount" not in staged_scan


@pytest.mark.parametrize("name", [
    "analytic_table", "client_profile", "loan_balances", "check_foreign_keys", "client_footprint",
    "transfer_details", "count_by_status", "hourly_counts", "purge_unreferenced_clients",
    "approx_clients_without_transfers", "clean_text_fields", "sample_by_hour",
    "loan_closing_payments", "client_balance_sheet", "payee_fan_in", "transfer_corridors",
    "client_activity_by_month",
    "latest_personal_info", "latest_document", "latest_address", "latest_card", "latest_loan",
    "latest_deposit", "deposit_balances", "settle_transfers", "settle_p2p", "settle_p2b",
    "pending_transfers", "typed_transfers", "p2b_candidates", "transfers_on_both_channels",
    "received_count", "channel_counts_from_raw", "wide_rows_per_transfer", "verified_clients",
    "documents_with_passport", "client_deposits", "open_loans", "check_not_null", "check_unique",
    "check_domains", "client_references", "clients_without_transfers", "whole_amounts",
    "normalize_times", "count_by_type", "references_to_client", "row_counts", "high_water_marks",
    "scaled_client_count", "analytic_view_with_keys", "read_staged_transfers",
])
def test_plans_stay_in_the_jvm_and_partitioned(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().sparkPlan().toString()
    for banned in BANNED:
        assert banned not in text, f"{name} plan contains {banned}"
    assert not GLOBAL_WINDOW.search(text), f"{name} has a window without partitioning"
    assert not GLOBAL_SORT.search(text), f"{name} sorts globally"


def test_checks_catch_a_global_window(spark):
    from pyspark.sql import Window, functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert GLOBAL_WINDOW.search(df._jdf.queryExecution().sparkPlan().toString())
    assert GLOBAL_SORT.search(spark.range(10).orderBy("id")._jdf.queryExecution().sparkPlan().toString())


def test_channel_reports_scan_each_receipt_table_once(spark, data_root):
    t = open_tables(spark, f"{data_root}/sf0.001")
    text = analytic.weighted_status_rows(spark, t)._jdf.queryExecution().sparkPlan().toString()
    for table in ("p2p_trans", "p2b_trans"):
        scans = [line for line in text.splitlines() if "FileScan" in line and f"/{table}.parquet" in line]
        assert len(scans) == 1, f"{table} scanned {len(scans)} times"


@pytest.mark.parametrize("name", ["received_count", "count_by_type", "count_by_status", "batch_stats"])
def test_channel_reports_leave_clients_unread(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    assert "bank_clients" not in df._jdf.queryExecution().sparkPlan().toString()


def test_only_payments_of_newest_loans_are_shuffled(spark, data_root):
    lines = jobs.latest_loan(spark, f"{data_root}/sf0.001")._jdf.queryExecution().sparkPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(lines) if "/loan_payment.parquet" in line)
    shuffle = max(i for i, line in enumerate(lines[:scan]) if "Exchange" in line)
    assert any("LeftSemi" in line for line in lines[shuffle:scan])
