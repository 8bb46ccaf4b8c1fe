"""Streams over several files and a restart give the batch result, without duplicates.

Each table of the smallest tables folder is cut into parts written as separate
files; a stream first sees some parts, is stopped, and is restarted from its
checkpoint after the remaining parts arrive.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerspark.operators import accounts, transfers
from ledgerspark.plans import analytic
from ledgerspark.schemas import ANALYTIC_COLUMNS
from ledgerspark.sources.tables import open_tables, table_path
from ledgerspark.streaming import analytic_load, balances, posting, profile, settlements


def _parts(data_root: str, table: str, order: str, n: int) -> list[pa.Table]:
    t = pq.read_table(f"{data_root}/sf0.001/{table}.parquet").sort_by(order)
    size = -(-t.num_rows // n)
    return [t.slice(i * size, size) for i in range(n)]


def _write_part(folder: str, i: int, part: pa.Table) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(part, f"{folder}/part-{i:03d}.parquet")


def _rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return sorted(map(tuple, df.collect()), key=str)


def test_posting_stream_restart_drops_late_copies(spark, data_root, workdir):
    parts = _parts(data_root, "transaction_extended", "transaction_id", 3)
    # A copy of a transfer from the first part arrives again with the last part.
    parts[2] = pa.concat_tables([parts[2], parts[0].slice(0, 5)])
    src, root = f"{workdir}/staged", f"{workdir}/out"
    for i in (0, 1):
        _write_part(src, i, parts[i])
    posting.run_split_transfers(spark, src, root, max_files_per_trigger=1)
    _write_part(src, 2, parts[2])
    posting.run_split_transfers(spark, src, root, max_files_per_trigger=1)
    got = spark.read.parquet(f"{root}/transactions")
    staged = spark.read.parquet(src)
    want = transfers.split_transfers(staged)["transactions"]
    assert got.count() == staged.select("transaction_id").distinct().count()
    assert _rows(got, want.columns) == _rows(want)
    amounts = spark.read.parquet(f"{root}/trans_amounts")
    assert amounts.count() == amounts.select("transaction_id").distinct().count() == got.count()


def test_loan_stream_matches_batch_across_restart(spark, data_root, workdir):
    t = open_tables(spark, f"{data_root}/sf0.001")
    parts = _parts(data_root, "loan_payment", "ingest_seq", 4)
    src, root = f"{workdir}/payments", f"{workdir}/loans"
    for i in (0, 1):
        _write_part(src, i, parts[i])
    balances.run_loan_balances(spark, t["loans"], src, root, max_files_per_trigger=1)
    for i in (2, 3):
        _write_part(src, i, parts[i])
    got = balances.run_loan_balances(spark, t["loans"], src, root, max_files_per_trigger=1)
    want = accounts.loan_balances(t["loans"], t["loan_payment"]).select(
        "loan_id", "amount_loan_received", "is_loan_closed")
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize("range_payments", [1 << 16, 50])
def test_loan_stream_matches_batch_when_payments_arrive_out_of_order(spark, data_root, workdir, range_payments):
    t = open_tables(spark, f"{data_root}/sf0.001")
    parts = _parts(data_root, "loan_payment", "ingest_seq", 5)
    src, root = f"{workdir}/payments", f"{workdir}/loans"
    run = lambda: balances.run_loan_balances(spark, t["loans"], src, root, max_files_per_trigger=1,
                                             range_payments=range_payments)
    # Later insertions arrive first; the stream stops and restarts in between.
    arrival = [4, 0, 3, 1, 2]
    for i in arrival[:2]:
        _write_part(src, i, parts[i])
    seen = spark.read.schema(t["loan_payment"].schema).parquet(src)
    columns = ["loan_id", "amount_loan_received", "is_loan_closed"]
    assert _rows(run()) == _rows(accounts.loan_balances(t["loans"], seen), columns)
    for i in arrival[2:]:
        _write_part(src, i, parts[i])
    assert _rows(run()) == _rows(accounts.loan_balances(t["loans"], t["loan_payment"]), columns)


def test_late_payment_reopens_a_loan_and_touches_only_its_range(spark, workdir):
    from fixtures import small_bank, ts

    src, root = f"{workdir}/payments", f"{workdir}/loans"
    t = small_bank(spark, loans=[(1, 1, ts(1), 100, 30, 0.1, 0, False), (2, 1, ts(1), 100, 30, 0.1, 0, False)])

    def arrive(*payments):
        spark.createDataFrame(payments, t["loan_payment"].schema).coalesce(1).write.mode("append").parquet(src)
        return {r["loan_id"]: tuple(r)[1:] for r in balances.run_loan_balances(spark, t["loans"], src, root).collect()}

    assert arrive((1, 100, ts(6), 5), (2, 40, ts(6), 6), (None, 7, ts(6), 7)) == {1: (100, True), 2: (40, False)}
    # Inserted before the payment that closed the loan, so that one no longer reaches the principal.
    assert arrive((1, -50, ts(6), 4)) == {1: (50, False), 2: (40, False)}
    changed = spark.read.parquet(f"{root}/ranges").where("batch_id = 1").collect()
    assert [(r["loan_id"], r["chunk_total"], r["chunk_best"]) for r in changed] == [(1, 50, 50)]


def test_deposit_stream_matches_batch_across_restart(spark, data_root, workdir):
    t = open_tables(spark, f"{data_root}/sf0.001")
    parts = _parts(data_root, "deposit_replenishment", "ingest_seq", 3)
    src, root = f"{workdir}/topups", f"{workdir}/deposits"
    _write_part(src, 0, parts[0])
    balances.run_deposit_balances(spark, t["deposits"], src, root, max_files_per_trigger=1)
    for i in (1, 2):
        _write_part(src, i, parts[i])
    got = balances.run_deposit_balances(spark, t["deposits"], src, root, max_files_per_trigger=1)
    want = accounts.deposit_balances(t["deposits"], t["deposit_replenishment"]).select(
        "deposit_id", "amount_deposit")
    assert _rows(got) == _rows(want)


def test_settlement_stream_is_independent_of_batch_boundaries(spark, data_root, workdir):
    t = open_tables(spark, f"{data_root}/sf0.001")
    p2p_src, p2b_src, root = f"{workdir}/p2p", f"{workdir}/p2b", f"{workdir}/settled"
    # Receipts arrive in reverse insertion order, across several batches.
    for i, part in enumerate(reversed(_parts(data_root, "p2p_trans", "ingest_seq", 3))):
        _write_part(p2p_src, i, part)
    for i, part in enumerate(_parts(data_root, "p2b_trans", "ingest_seq", 2)):
        _write_part(p2b_src, i, part)
    got = settlements.run_settlements(spark, t["transaction_extended"], p2p_src, p2b_src, root,
                                      max_files_per_trigger=1)
    want = transfers.settle_transfers(t["transaction_extended"], t["p2p_trans"], t["p2b_trans"]).select(
        "transaction_id", "is_received", "trans_type")
    assert _rows(got, ["transaction_id", "is_received", "trans_type"]) == _rows(want)


def test_analytic_stream_loads_each_transfer_once(spark, data_root, workdir):
    tables = f"{workdir}/tables"
    os.makedirs(tables)
    for name in os.listdir(f"{data_root}/sf0.001"):
        if name != "transaction_extended.parquet":
            os.symlink(f"{data_root}/sf0.001/{name}", f"{tables}/{name}")
    parts = _parts(data_root, "transaction_extended", "transaction_id", 2)
    src = table_path(tables, "transaction_extended")
    _write_part(src, 0, parts[0])
    root = f"{workdir}/stream"
    analytic_load.run_analytic_load(spark, tables, root, max_files_per_trigger=1)
    _write_part(src, 1, pa.concat_tables([parts[1], parts[0].slice(0, 3)]))
    got = analytic_load.run_analytic_load(spark, tables, root, max_files_per_trigger=1)
    want = analytic.analytic_table(spark, open_tables(spark, f"{data_root}/sf0.001"))
    assert got.columns == list(ANALYTIC_COLUMNS)
    assert _rows(got) == _rows(want)
    ledger = spark.read.parquet(f"{root}/analytic_runs")
    assert ledger.count() == 2
    assert ledger.agg({"cnt_transactions_pushed": "sum"}).collect()[0][0] == want.count()


def test_analytic_stream_loads_lower_ids_that_arrive_late(spark, data_root, workdir):
    tables = f"{workdir}/tables"
    os.makedirs(tables)
    for name in os.listdir(f"{data_root}/sf0.001"):
        if name != "transaction_extended.parquet":
            os.symlink(f"{data_root}/sf0.001/{name}", f"{tables}/{name}")
    low, high = _parts(data_root, "transaction_extended", "transaction_id", 2)
    src = table_path(tables, "transaction_extended")
    root = f"{workdir}/stream"
    # The higher ids are staged first; an id mark would then skip every lower id.
    _write_part(src, 0, high)
    analytic_load.run_analytic_load(spark, tables, root, max_files_per_trigger=1)
    _write_part(src, 1, low)
    got = analytic_load.run_analytic_load(spark, tables, root, max_files_per_trigger=1)
    want = analytic.analytic_table(spark, open_tables(spark, f"{data_root}/sf0.001"))
    assert _rows(got) == _rows(want)


def test_profile_stream_keeps_newest_rows(spark, data_root, workdir):
    tables = f"{workdir}/tables"
    os.makedirs(tables)
    for name in os.listdir(f"{data_root}/sf0.001"):
        if name not in {f"{h}.parquet" for h in analytic.HISTORY_ORDER}:
            os.symlink(f"{data_root}/sf0.001/{name}", f"{tables}/{name}")
    for table in analytic.HISTORY_ORDER:
        date_col = {"client_cards": "date_added_client_card",
                    "client_personalinfo": "date_added_personal_info",
                    "client_identify_document": "date_added_client_identify_document",
                    "client_address": "date_added_client_address"}[table]
        # Newest rows first, so older rows arrive late.
        for i, part in enumerate(reversed(_parts(data_root, table, date_col, 2))):
            _write_part(table_path(tables, table), i, part)
    got = profile.run_client_profile(spark, tables, f"{workdir}/profile", max_files_per_trigger=1)
    want = analytic.client_profile(open_tables(spark, f"{data_root}/sf0.001"))
    assert _rows(got, list(profile.STREAM_PROFILE_COLUMNS)) == _rows(want, list(profile.STREAM_PROFILE_COLUMNS))


def test_compacted_updates_read_only_batches_after_the_last_compaction(spark, workdir):
    from ledgerspark.streaming.common import batch_dir, compacted_updates

    root = f"{workdir}/updates"

    def write(batch_id, rows):
        spark.createDataFrame(rows, "deposit_id long, total long").write.mode("overwrite").parquet(
            batch_dir(root, "totals", batch_id))

    write(0, [(1, 10), (2, 20)])
    write(1, [(1, 15)])
    first = {r.deposit_id: r.total for r in compacted_updates(spark, root, "totals", "deposit_id").collect()}
    assert first == {1: 15, 2: 20}
    assert os.path.isdir(f"{root}/totals_compact/upto=1")
    # Batches already compacted are not read again: a changed copy of batch 0 has no effect.
    write(0, [(1, 999), (2, 999)])
    write(2, [(2, 26), (3, 30)])
    second = compacted_updates(spark, root, "totals", "deposit_id")
    assert {r.deposit_id: r.total for r in second.collect()} == {1: 15, 2: 26, 3: 30}
    assert os.path.isdir(f"{root}/totals_compact/upto=2")
    # Nothing new: the compacted table is returned as it is.
    again = compacted_updates(spark, root, "totals", "deposit_id")
    assert sorted(map(tuple, again.select("deposit_id", "total").collect())) == [(1, 15), (2, 26), (3, 30)]


def test_analytic_stream_looks_up_attributes_that_changed_between_batches(spark, workdir):
    from fixtures import small_bank, small_bank_rows, ts, write_tables

    rows = small_bank_rows()
    early, late = rows["transaction_extended"][:2], rows["transaction_extended"][2:]
    tables, root = write_tables(spark, rows | {"transaction_extended": early}, f"{workdir}/tables"), f"{workdir}/stream"
    analytic_load.run_analytic_load(spark, tables, root)
    moved = [(2, "Bobby", "Ray", None, None, ts(20), 5), (2, "Old", "Ray", None, None, ts(1), 6)]
    schema = open_tables(spark, tables)["client_personalinfo"].schema
    spark.createDataFrame(moved, schema).write.mode("append").parquet(f"{tables}/client_personalinfo.parquet")
    staged = open_tables(spark, tables)["transaction_extended"].schema
    spark.createDataFrame(late, staged).write.mode("append").parquet(f"{tables}/transaction_extended.parquet")
    got = analytic_load.run_analytic_load(spark, tables, root)
    want = small_bank(spark, client_personalinfo=rows["client_personalinfo"] + moved)
    assert _rows(got) == _rows(analytic.analytic_table(spark, want))
    assert {r["client_name"] for r in got.where("client_id = 2").collect()} == {"Bobby"}


def test_analytic_stream_deals_a_batch_once_and_reads_its_receipts_once(spark, workdir, monkeypatch):
    from fixtures import small_bank_rows, write_tables

    build, kept, above_cache = analytic_load.analytic_table, {}, []

    def watched(session, t, **options):
        kept.update({name: t[name].storageLevel.useMemory for name in ("transaction_extended", "p2p_trans", "p2b_trans")})
        plan = transfers.distinct_transfers(t["transaction_extended"])._jdf.queryExecution().executedPlan().toString()
        above_cache.append(plan.split("InMemoryTableScan")[0])
        return build(session, t, **options)

    monkeypatch.setattr(analytic_load, "analytic_table", watched)
    tables = write_tables(spark, small_bank_rows(), f"{workdir}/tables")
    assert analytic_load.run_analytic_load(spark, tables, f"{workdir}/stream").count() == 5
    assert kept == dict.fromkeys(("transaction_extended", "p2p_trans", "p2b_trans"), True)
    assert "Aggregate" in above_cache[0] and "Exchange" not in above_cache[0] and "Sort [" not in above_cache[0]
