"""Loads that go on from earlier runs, exact prices, strict reads and refused purges."""

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark import __main__ as command
from ledgerspark import jobs
from ledgerspark.functions.amounts import price_transfers
from ledgerspark.schemas import SCHEMAS
from ledgerspark.sources.catalog import create_tables
from ledgerspark.sources.staging import read_staged_transfers
from ledgerspark.sources.tables import SchemaMismatch


def test_incremental_loads_go_on_from_their_root(spark, data_root, workdir):
    folder = f"{data_root}/sf0.001"
    first = jobs.analytic_incremental_load(spark, folder, workdir).first()
    rows = spark.read.parquet(f"{workdir}/analytic_table").count()
    again = jobs.analytic_incremental_load(spark, folder, workdir).first()
    assert first["rows_written"] == rows > 0 and again["rows_written"] == 0
    assert spark.read.parquet(f"{workdir}/analytic_table").count() == rows
    marks = jobs.high_water_marks(spark, folder, workdir).first()
    assert marks[0] == marks[1]


def test_full_load_refuses_a_target_with_later_batches(spark, data_root, workdir):
    folder = f"{data_root}/sf0.001"
    jobs.analytic_full_load(spark, folder, workdir)
    jobs.analytic_full_load(spark, folder, workdir)  # a retry replaces the first
    spark.range(1).write.parquet(f"{workdir}/analytic_table/from_id=7")
    with pytest.raises(ValueError, match="incremental"):
        jobs.analytic_full_load(spark, folder, workdir)


@pytest.mark.parametrize("rate", [1.2345674, 0.00000051, 93.123456789, 2])
def test_prices_are_exact(spark, rate):
    amounts = [1, 7, -3, 1_000_003, 987_654_321_987]
    df = spark.createDataFrame([(a,) for a in amounts], "trans_amount long")
    got = {r["trans_amount"]: r["trans_amount_rubles"] for r in price_transfers(df, rate).collect()}
    assert got == {a: int((a * Decimal(repr(rate))).quantize(Decimal(1), ROUND_HALF_UP)) for a in amounts}


def test_every_staged_file_is_checked(spark, data_root, workdir):
    staged = spark.read.parquet(f"{data_root}/sf0.001/transaction_extended.parquet").limit(20)
    staged.write.parquet(f"{workdir}/staged")
    assert read_staged_transfers(spark, f"{workdir}/staged").count() == 20
    staged.withColumn("trans_amount", F.lit(1)).drop("payee_phone").write.mode("append").parquet(f"{workdir}/staged")
    with pytest.raises(SchemaMismatch):
        read_staged_transfers(spark, f"{workdir}/staged")


def test_a_reset_table_is_empty(spark, workdir):
    row = spark.createDataFrame([[None] * len(SCHEMAS["loans"])], SCHEMAS["loans"])
    create_tables(spark, workdir, ["loans"], database="reset_bank")
    row.write.insertInto("reset_bank.loans")
    assert spark.table("reset_bank.loans").count() == 1
    create_tables(spark, workdir, ["loans"], reset=True, database="reset_bank")
    assert spark.table("reset_bank.loans").count() == 0


def test_a_refused_purge_lists_every_client(spark, data_root, workdir):
    folder = f"{data_root}/sf0.01"
    assert command.main(["run", "purge_inactive_clients", folder, "--out", f"{workdir}/blocking"]) == 1
    assert spark.read.parquet(f"{workdir}/blocking").count() > 20


def test_streams_without_events_give_the_opening_state(spark, data_root, workdir):
    from ledgerspark.streaming.balances import run_deposit_balances
    from ledgerspark.streaming.settlements import run_settlements

    for name in ("topups", "p2p", "p2b"):
        os.makedirs(f"{workdir}/{name}")
    deposits = spark.read.parquet(f"{data_root}/sf0.001/deposits.parquet")
    got = run_deposit_balances(spark, deposits, f"{workdir}/topups", f"{workdir}/balances")
    assert sorted(got.collect()) == sorted(deposits.select("deposit_id", "amount_deposit").collect())
    staged = spark.read.parquet(f"{data_root}/sf0.001/transaction_extended.parquet")
    settled = run_settlements(spark, staged, f"{workdir}/p2p", f"{workdir}/p2b", f"{workdir}/settled")
    assert settled.count() == staged.select("transaction_id").distinct().count()
