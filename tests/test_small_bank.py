"""Semantics pinned on a hand-worked bank (see tests/fixtures.py)."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerspark.operators import accounts, reports, transfers
from ledgerspark.operators.latest import latest_personal_info
from ledgerspark.plans import analytic
from ledgerspark.schemas import ANALYTIC_COLUMNS

from fixtures import small_bank, small_bank_rows, ts


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_settlement_last_receipt_inserted_wins(spark):
    t = small_bank(spark)
    settled = by_key(transfers.settle_transfers(t["transaction_extended"], t["p2p_trans"], t["p2b_trans"]),
                     "transaction_id")
    assert settled[10]["trans_type"] == "CRD2CSH"
    assert settled[11]["trans_type"] == "CRD2BANK"
    # P2B seq 5 beats P2P seq 4 although its time is earlier.
    assert settled[12]["trans_type"] == "CRD2BANK"
    assert settled[13]["trans_type"] is None and settled[13]["is_received"] is False
    assert all(settled[i]["is_received"] for i in (10, 11, 12))


def test_split_drops_staged_type(spark):
    t = small_bank(spark)
    parts = transfers.split_transfers(t["transaction_extended"])
    assert {r.trans_type for r in parts["transactions"].collect()} == {None}
    assert parts["trans_amounts"].columns == [
        "transaction_id", "trans_amount", "trans_amount_rubles", "commission",
        "currency_from", "currency_to", "exchange_rate"]
    assert parts["trans_forwarding"].columns == ["transaction_id", "country_from", "country_to"]
    assert parts["transactions"].count() == 4


def test_loan_closing_follows_payment_order(spark):
    t = small_bank(spark)
    loans = by_key(accounts.loan_balances(t["loans"], t["loan_payment"]), "loan_id")
    assert (loans[100]["amount_loan_received"], loans[100]["is_loan_closed"]) == (1005, True)
    assert (loans[101]["amount_loan_received"], loans[101]["is_loan_closed"]) == (999, False)
    # Principal 0 without payments keeps its opening flag.
    assert (loans[102]["amount_loan_received"], loans[102]["is_loan_closed"]) == (0, False)
    # Reached 600 >= 500 before the reversal; a closed loan stays closed.
    assert (loans[103]["amount_loan_received"], loans[103]["is_loan_closed"]) == (400, True)


def test_loan_closing_with_tiny_sequence_chunks(spark):
    t = small_bank(spark)
    loans = by_key(accounts.loan_balances(t["loans"], t["loan_payment"], seq_chunk=2), "loan_id")
    assert loans[103]["is_loan_closed"] is True
    assert loans[101]["is_loan_closed"] is False
    assert loans[100]["amount_loan_received"] == 1005


CLOSING_LOANS = [
    (100, 1, ts(1, 11), 1000, 30, 0.1, 0, False),
    (101, 1, ts(1, 12), 1000, 30, 0.1, 0, False),
    (103, 2, ts(1, 13), 500, 30, 0.1, 0, False),
    # Closed from the start: no closing payment, even though it is paid again.
    (104, 4, ts(1, 9), 300, 30, 0.1, 0, True),
    # Opened with more received than lent: the first payment, even a negative one, closes it.
    (105, 5, ts(1, 10), 300, 30, 0.1, 400, False),
    # Dips back to zero before a late payment reaches the principal.
    (106, 5, ts(1, 11), 300, 30, 0.1, 0, False),
]
CLOSING_PAYMENTS = [
    (100, 400, ts(6), 1), (100, 600, ts(6, 15), 2), (101, 999, ts(6), 3),
    (103, 600, ts(6), 4), (103, -200, ts(6), 5), (None, 50, ts(6), 6), (100, 5, ts(7), 7),
    (104, 500, ts(6), 8), (105, -50, ts(8), 9), (105, 10, ts(9), 10),
    (106, 100, ts(3), 11), (106, -100, ts(4), 12), (106, 300, ts(10), 13),
    # A payment naming no known loan changes nothing.
    (999, 10_000, ts(5), 14),
]


@pytest.mark.parametrize("seq_chunk", [1 << 20, 2, 1])
def test_loan_closing_payments(spark, seq_chunk):
    t = small_bank(spark, loans=CLOSING_LOANS, loan_payment=CLOSING_PAYMENTS)
    got = by_key(accounts.loan_closing_payments(t["loans"], t["loan_payment"], seq_chunk=seq_chunk),
                 "loan_id")
    assert sorted(got) == [100, 103, 105, 106]
    assert (got[100]["closing_seq"], got[100]["closed_at"], got[100]["days_to_close"]) == (2, ts(6, 15), 5)
    assert (got[103]["closing_seq"], got[103]["closed_at"]) == (4, ts(6))
    assert (got[105]["closing_seq"], got[105]["closed_at"], got[105]["days_to_close"]) == (9, ts(8), 7)
    assert (got[106]["closing_seq"], got[106]["closed_at"], got[106]["days_to_close"]) == (13, ts(10), 9)
    # The loans found are exactly those the balances close that were open at the start.
    balances = accounts.loan_balances(t["loans"], t["loan_payment"], seq_chunk=seq_chunk)
    closed_now = {r.loan_id for r in balances.where("is_loan_closed").collect()}
    assert set(got) == closed_now - {104}


def test_client_balance_sheet(spark):
    t = small_bank(spark)
    sheet = by_key(accounts.client_balance_sheet(
        t["bank_clients"], accounts.loan_balances(t["loans"], t["loan_payment"]),
        accounts.deposit_balances(t["deposits"], t["deposit_replenishment"])), "client_id")
    as_tuple = {k: (r.open_loans, r.closed_loans, r.outstanding_principal, r.deposits, r.deposit_amount)
                for k, r in sheet.items()}
    assert as_tuple == {
        1: (1, 1, 1, 0, 0),        # loan 100 repaid, loan 101 owes 1000 - 999
        2: (0, 1, 0, 1, 5350),     # loan 103 closed; deposit 5000 + 100 + 250
        3: (1, 0, 0, 0, 0),        # a zero-principal loan stays open and owes nothing
        4: (0, 0, 0, 0, 0),
        5: (0, 0, 0, 0, 0),
    }


def test_deposit_topups(spark):
    t = small_bank(spark)
    deposits = accounts.deposit_balances(t["deposits"], t["deposit_replenishment"]).collect()
    assert [d.amount_deposit for d in deposits] == [5350]


def test_latest_personal_info_and_tie_break(spark):
    t = small_bank(spark)
    names = by_key(latest_personal_info(t["client_personalinfo"]), "client_id")
    assert names[1]["client_name"] == "Anna"
    assert names[2]["client_name"] == "Bob"


def test_analytic_rows_fan_out(spark):
    t = small_bank(spark)
    rows = analytic.analytic_table(spark, t, hot_min_rows=1)
    assert rows.columns == list(ANALYTIC_COLUMNS)
    got = rows.collect()
    assert len(got) == 5
    assert sorted(r.transaction_id for r in got) == [10, 10, 11, 12, 13]
    stats = reports.batch_stats(rows).collect()[0]
    assert (stats.rows, stats.last_id) == (5, 13)
    anna = [r for r in got if r.transaction_id == 11][0]
    assert anna.client_name == "Anna" and anna.loan_id == 101 and anna.is_loan_closed is False


def test_salted_and_plain_client_join_agree(spark):
    t = small_bank(spark)
    salted = analytic.analytic_table(spark, t, hot_share=0.1, hot_min_rows=1)
    plain = analytic.analytic_table(spark, t, hot_min_rows=10 ** 9)
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_channel_reports(spark):
    t = small_bank(spark)
    rows = analytic.analytic_table(spark, t)
    weighted = analytic.weighted_status_rows(spark, t)
    for source, weight in ((rows, None), (weighted, "weight")):
        assert reports.received_count(source, weight).collect()[0].received_rows == 4
        by_type = {r.type_name: r.typed_rows for r in reports.count_by_type(source, weight).collect()}
        assert by_type == {"CRD2CSH": 2, "CRD2BANK": 2, None: 0}
        by_status = {r.status_label: r.rows for r in reports.count_by_status(source, weight).collect()}
        assert by_status == {"CRD2CSH": 2, "CRD2BANK": 2, "Not received": 1}
        hours = reports.hourly_counts(source, weight=weight).collect()
        assert [(h.hour, h.rows) for h in hours] == [(dt.datetime(2023, 1, 1, 9, 0), 5)]
    raw = {r.status_label: r.rows for r in
           transfers.channel_counts(t["transaction_extended"], t["p2p_trans"], t["p2b_trans"]).collect()}
    assert raw == {"CRD2CSH": 2, "CRD2BANK": 2, "Not received": 1}


def test_receipts_are_reconciled_in_one_shuffle(spark):
    staged = small_bank_rows()["transaction_extended"]
    received = lambda row: (*row[:5], True, *row[6:])
    t = small_bank(spark, transaction_extended=[staged[0], staged[0], received(staged[1]), received(staged[3]), received(staged[3])],
                   p2p_trans=[(10, "1", ts(6, month=12), 7), (10, "1", ts(4), 9), (99, "1", ts(6), 1), (99, "1", ts(6), 2)],
                   p2b_trans=[(11, ts(6, month=12), "Bank A", "Payee Person", "70000000000", 3)])
    found = transfers.reconcile_receipts(t["transaction_extended"], t["p2p_trans"], t["p2b_trans"])
    assert sorted((r["kind"], r["transaction_id"], r["ingest_seq"]) for r in found.collect()) == [
        ("before_transfer", 10, 9), ("no_receipt", 13, None), ("no_transfer", 99, 1), ("no_transfer", 99, 2), ("repeated", 10, 9)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
