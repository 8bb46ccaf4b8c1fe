"""Reading, appending, catalog tables, JDBC options and small jobs without SQL."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.operators import transfers
from ledgerspark.schemas import ANALYTIC_COLUMNS, SCHEMAS
from ledgerspark.sources.catalog import create_tables, seed_lookups
from ledgerspark.sources.jdbc import jdbc_read_options
from ledgerspark.sources.staging import InvalidBatch, append_rows, conform, read_staged_transfers
from ledgerspark.sources.tables import SchemaMismatch, open_tables, read_path, sql_over_views


def test_strict_read_refuses_type_drift(spark, data_root, workdir):
    t = pq.read_table(f"{data_root}/sf0.001/transaction_extended.parquet")
    drifted = t.set_column(1, "client_id", t.column("client_id").cast(pa.int32()))
    pq.write_table(drifted, f"{workdir}/drifted.parquet")
    with pytest.raises(SchemaMismatch, match="client_id"):
        read_staged_transfers(spark, f"{workdir}/drifted.parquet")
    ok = read_staged_transfers(spark, f"{data_root}/sf0.001/transaction_extended.parquet")
    assert ok.schema == SCHEMAS["transaction_extended"]
    assert ok.count() == t.num_rows


def test_read_path_without_strict_applies_declared_schema(spark, data_root):
    df = read_path(spark, f"{data_root}/sf0.001/loans.parquet", SCHEMAS["loans"], strict=False)
    assert df.columns == SCHEMAS["loans"].names


def test_posting_violations_list_over_long_and_null_fields(spark, data_root):
    staged = open_tables(spark, f"{data_root}/odd")["transaction_extended"]
    found = transfers.posting_violations(staged)
    got = {(r.column_name, r.problem) for r in found.collect()}
    assert ("country_to", "longer than 10") in got
    limits = staged.where(F.char_length("payee_fullname") > 40).select("transaction_id").distinct().count()
    assert found.where("column_name = 'payee_fullname'").count() == limits


def test_conform_fills_flags_and_nulls(spark):
    schema = SCHEMAS["transaction_extended"]
    batch = spark.createDataFrame([(5, 7)], "client_id long, transaction_id long")
    row = conform(batch, schema).collect()[0]
    assert (row.transaction_id, row.client_id, row.is_received, row.trans_type) == (7, 5, False, None)
    with pytest.raises(InvalidBatch):
        conform(spark.createDataFrame([(1,)], "unknown_column long"), schema)


def test_append_rows_validates_before_writing(spark, workdir):
    schema = SCHEMAS["bank_clients"]
    target = f"{workdir}/clients"
    spark.createDataFrame([], schema).write.parquet(target)
    # Made-up clients; the second phone is longer than the declared 20 characters.
    good = spark.createDataFrame([(1, "123")], "client_id long, phone string").withColumn(
        "date_created", F.lit("2023-01-01 00:00:00").cast("timestamp_ntz"))
    bad = good.withColumn("phone", F.lit("1" * 21))
    with pytest.raises(InvalidBatch):
        append_rows(spark, target, bad, schema, rules_table="bank_clients")
    append_rows(spark, target, good, schema, rules_table="bank_clients")
    assert spark.read.parquet(target).count() == 1


def test_create_tables_and_reset(spark, workdir):
    names = create_tables(spark, f"{workdir}/catalog", ["loans", "analytic_runs"], database="test_bank")
    assert names == ["test_bank.loans", "test_bank.analytic_runs"]
    assert spark.table("test_bank.loans").schema.names == SCHEMAS["loans"].names
    spark.createDataFrame([(1, 2, None, 3, 4, 0.1, 0, False)], SCHEMAS["loans"]).write.insertInto("test_bank.loans")
    create_tables(spark, f"{workdir}/catalog", ["loans"], database="test_bank")
    assert spark.table("test_bank.loans").count() == 1
    create_tables(spark, f"{workdir}/catalog", ["loans"], reset=True, database="test_bank")
    assert spark.table("test_bank.loans").schema.names == SCHEMAS["loans"].names


def test_lookups(spark):
    lookups = seed_lookups(spark)
    assert [r.type_name for r in lookups["trans_type"].orderBy("type_id").collect()] == ["CRD2CSH", "CRD2BANK"]
    assert lookups["actions"].count() == 4


def test_jdbc_read_options_split_by_key():
    opts = jdbc_read_options("transaction_extended", 0, 1000, 16)
    assert opts["partitionColumn"] == "transaction_id"
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("0", "1000", "16")
    assert opts["preferTimestampNTZ"] == "true"
    assert jdbc_read_options("p2p_trans", 0, 10, 2)["partitionColumn"] == "ingest_seq"


def test_preview_rows_are_distinct_table_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = jobs.preview_rows(spark, folder).collect()
    assert len(got) == 11 and len({r.client_id for r in got}) == 11
    table = {tuple(r) for r in open_tables(spark, folder)["bank_clients"].collect()}
    assert all(tuple(r) in table for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_clients_without_transfers_within_five_percent(spark, data_root, folder):
    approx = jobs.approx_clients_without_transfers(spark, f"{data_root}/{folder}").collect()[0].clients
    exact = jobs.clients_without_transfers(spark, f"{data_root}/{folder}").collect()[0].clients
    n = open_tables(spark, f"{data_root}/{folder}")["bank_clients"].count()
    assert abs(approx - exact) <= 0.05 * n


def test_view_with_keys_has_all_join_keys(spark, data_root):
    folder = f"{data_root}/sf0.001"
    view = jobs.analytic_view_with_keys(spark, folder)
    assert len(view.columns) == 69
    assert view.columns[:58] == list(ANALYTIC_COLUMNS)
    assert view.count() == jobs.analytic_table(spark, folder).count()
    mismatched = view.where("p2p_trans_transaction_id IS NOT NULL AND p2p_trans_transaction_id <> transaction_id")
    assert mismatched.count() == 0


def test_sql_over_views_takes_the_mark_as_a_parameter(spark, data_root):
    t = open_tables(spark, f"{data_root}/sf0.001")
    sql = """
    WITH above AS (SELECT DISTINCT transaction_id FROM transaction_extended
                   WHERE transaction_id > :last_id)
    SELECT count(*) AS n FROM above
    """
    staged = t["transaction_extended"]
    mark = staged.agg(F.percentile_approx("transaction_id", 0.5)).first()[0]
    got = sql_over_views(spark, {"transaction_extended": staged}, sql, {"last_id": mark}).first()["n"]
    want = transfers.transfers_after(staged, mark).select("transaction_id").distinct().count()
    assert got == want > 0
