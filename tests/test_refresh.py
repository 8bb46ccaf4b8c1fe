"""Refreshing a stored analytic table after new transfers and late receipts."""

from __future__ import annotations

import shutil

from fixtures import small_bank, small_bank_rows, ts

from ledgerspark.plans import refresh
from ledgerspark.plans.analytic import analytic_table


def changes(report):
    return {r["transaction_id"]: tuple(r)[1:] for r in report.collect()}


def rows(df):
    return sorted(map(str, df.collect()))


def test_refresh_adds_and_rewrites_only_what_changed(spark, tmp_path):
    target, ledger = str(tmp_path / "table"), str(tmp_path / "runs")
    full = small_bank_rows()
    late = lambda receipts: [r for r in receipts if r[0] != 12]  # both receipts of transfer 12 come later
    before = small_bank(spark, transaction_extended=[r for r in full["transaction_extended"] if r[0] != 10],
                        p2p_trans=late(full["p2p_trans"]), p2b_trans=late(full["p2b_trans"]))
    run = lambda t: refresh.refresh_analytic_table(spark, t, target, ledger, range_width=2)
    files = lambda: {str(p.relative_to(target)) for p in (tmp_path / "table").rglob("*.parquet")}

    assert changes(run(before)) == {11: ("added", 0, 1), 12: ("added", 0, 1), 13: ("added", 0, 1)}
    first = files()
    # Transfer 10 is new below the stored ids, 12 has receipts now, 13 shares a partition with 12.
    assert changes(run(small_bank(spark))) == {
        10: ("added", 0, 2), 11: ("unchanged", 1, 1), 12: ("rewritten", 1, 1), 13: ("unchanged", 1, 1)}
    assert rows(refresh.read_current(spark, target)) == rows(analytic_table(spark, small_bank(spark)))

    second = files()
    assert not first & second
    assert set(changes(run(small_bank(spark))).values()) == {("unchanged", 2, 2), ("unchanged", 1, 1)}
    assert files() == second
    assert spark.read.parquet(ledger).count() == 2

    # One more receipt for transfer 13 leaves the partition of 10 and 11 alone, and their rows as they were.
    more = small_bank(spark, p2p_trans=full["p2p_trans"] + [(13, "1", ts(9), 9)],
                      bank_clients=[(c, "new phone", at) for c, _, at in full["bank_clients"]])
    assert changes(run(more))[13] == ("rewritten", 1, 1)
    assert {f for f in files() if "id_range=5" in f} == {f for f in second if "id_range=5" in f}
    phones = {r["transaction_id"]: r["phone"] for r in refresh.read_current(spark, target).collect()}
    assert phones == {10: "111", 11: "111", 12: "222", 13: "new phone"}


def test_a_stop_before_the_ledger_entry_is_made_up_for(spark, tmp_path):
    target, ledger = str(tmp_path / "table"), str(tmp_path / "runs")
    refresh.refresh_analytic_table(spark, small_bank(spark), target, ledger)
    entry = spark.read.parquet(ledger).select("last_unloaded_trans_id", "cnt_transactions_pushed").collect()
    assert [tuple(r) for r in entry] == [(13, 5)]
    shutil.rmtree(ledger)
    again = refresh.refresh_analytic_table(spark, small_bank(spark), target, ledger)
    assert {c for c, *_ in changes(again).values()} == {"unchanged"}
    assert spark.read.parquet(ledger).select(*entry[0].__fields__).collect() == entry


def test_an_empty_bank_writes_nothing(spark, tmp_path):
    empty = small_bank(spark, transaction_extended=[])
    assert refresh.refresh_analytic_table(spark, empty, str(tmp_path / "t"), str(tmp_path / "l")).count() == 0
    assert not (tmp_path / "t").exists() and not (tmp_path / "l").exists()


def test_receipt_counts_and_ids_need_no_further_shuffle_of_the_wide_rows(spark, tmp_path):
    target = str(tmp_path / "table")
    t = small_bank(spark)
    report = refresh.refresh_analytic_table(spark, t, target, str(tmp_path / "runs"))
    stored = spark.read.parquet(target)
    assert {(r["transaction_id"], r["receipts"]) for r in stored.collect()} == {(10, 2), (11, 1), (12, 2), (13, 0)}
    for rows in (refresh.changed_partitions(spark, t, None, report, 2, 1), refresh.changed_partitions(spark, t, stored, report, 2, 2)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert "Join LeftOuter" in plan and "Join Inner" not in plan
