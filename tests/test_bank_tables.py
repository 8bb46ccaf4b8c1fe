"""Loading the bank's tables: cascading rejection, final balances, repeated loads and bucketed joins."""

from __future__ import annotations

import json
import re

import pytest
from fixtures import small_bank, small_bank_rows, ts

from ledgerspark.plans import analytic, bank_tables


def dirty_bank(spark):
    """Client 6 has an over-long phone; a loan, a transfer and what belongs to them hang on it."""
    rows = small_bank_rows()
    return small_bank(
        spark,
        bank_clients=rows["bank_clients"] + [(6, "6" * 21, ts(2))],
        loans=rows["loans"] + [(106, 6, ts(2), 10, 30, 0.1, 0, False)],
        loan_payment=rows["loan_payment"] + [(106, 5, ts(6), 8), (999, 5, ts(6), 9), (103, 2 ** 31, ts(6), 10)],
        deposits=rows["deposits"] + [(206, 9, ts(2), 10, 30, 0.1)],
        deposit_replenishment=rows["deposit_replenishment"] + [(206, 1, ts(6), 3), (None, 1, ts(6), 4)],
        transaction_extended=rows["transaction_extended"] * 2
        + [(14, 6, None, "7", "Payee", False, ts(5), 1, 1, 0, "RUB", "RUB", 1.0, "RUS", "RUS")],
        p2p_trans=rows["p2p_trans"] + [(14, "1", ts(6), 6), (99, "1", ts(6), 7)])


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("bank"))
    report = bank_tables.load_bank_tables(spark, dirty_bank(spark), root, "bank_load_test", buckets=4)
    return root, {r["table_name"]: (r["rows_loaded"], r["rows_rejected"]) for r in report.collect()}


def test_rejection_cascades_from_clients_to_their_loans_to_payments(spark, loaded):
    _, report = loaded
    assert len(report) == 15
    assert report["bank_clients"] == (5, 1)
    assert report["loans"] == (4, 1) and report["loan_payment"] == (7, 3)
    assert report["deposits"] == (1, 1) and report["deposit_replenishment"] == (3, 1)
    assert report["transactions"] == (4, 1) and report["trans_amounts"] == report["trans_forwarding"] == (4, 0)
    assert report["p2p_trans"] == (3, 2) and report["p2b_trans"] == (2, 0) and report["trans_type"] == (2, 0)
    broken = {(r["table_name"], r["broken"]) for r in spark.table("bank_load_test.quarantine").collect()}
    assert broken == {
        ("bank_clients", "phone over 20 characters"),
        ("loans", "client_id names nothing accepted in bank_clients"),
        ("deposits", "client_id names nothing accepted in bank_clients"),
        ("transaction_extended", "client_id names nothing accepted in bank_clients"),
        ("loan_payment", "loan_id names nothing accepted in loans"),
        ("loan_payment", "amount_loan_payment outside 32 bits"),
        ("deposit_replenishment", "deposit_id names nothing accepted in deposits"),
        ("p2p_trans", "transaction_id names nothing accepted in transaction_extended")}
    row = spark.table("bank_load_test.quarantine").where("table_name = 'bank_clients'").first()["row"]
    assert json.loads(row)["client_id"] == 6


def test_tables_hold_their_final_state(spark, loaded):
    bank = {name: spark.table(f"bank_load_test.{name}") for name in ("loans", "deposits", "transactions")}
    assert {r["loan_id"]: (r["amount_loan_received"], r["is_loan_closed"]) for r in bank["loans"].collect()} == {
        100: (1005, True), 101: (999, False), 102: (0, False), 103: (400, True)}
    assert [r["amount_deposit"] for r in bank["deposits"].collect()] == [5350]
    assert {r["transaction_id"]: (r["trans_type"], r["is_received"]) for r in bank["transactions"].collect()} == {
        10: ("CRD2CSH", True), 11: ("CRD2BANK", True), 12: ("CRD2BANK", True), 13: (None, False)}


def test_a_repeated_load_replaces_the_tables(spark, loaded):
    root, first = loaded
    again = bank_tables.load_bank_tables(spark, dirty_bank(spark), root, "bank_load_test", buckets=4)
    assert {r["table_name"]: (r["rows_loaded"], r["rows_rejected"]) for r in again.collect()} == first
    assert spark.sql("SHOW TABLES IN bank_load_test").count() == 16


def test_histories_are_ranked_and_joined_without_a_shuffle(spark, loaded):
    bank = bank_tables.open_bank(spark, "bank_load_test")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        profile = analytic.client_profile(bank)
        plan = profile._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = [line for line in plan.splitlines() if re.search(r"Exchange hashpartitioning\(client_id", line)]
    assert not shuffled
    want = analytic.analytic_table(spark, small_bank(spark)).collect()
    assert sorted(map(str, analytic.analytic_table(spark, bank).collect())) == sorted(map(str, want))
