"""Laws of the operators: sampling, ids, shaping, latest rows, loans against a simple model."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.text import TEXT_RULES, cleaned_values, clean_text_fields
from ledgerspark.functions.times import normalize_times
from ledgerspark.functions.amounts import price_transfers
from ledgerspark.operators import accounts, ids, sampling
from ledgerspark.operators.latest import latest_card
from ledgerspark.operators.sampling import HOUR_WEIGHTS
from ledgerspark.schemas import SCHEMAS
from ledgerspark.sources.tables import open_tables


def test_sample_keys_exact_size_and_partition_independent(spark, data_root):
    docs = open_tables(spark, f"{data_root}/sf0.01")["client_identify_document"]
    n = docs.count()
    a = sampling.sample_keys(spark, docs, "client_id", 0.3, seed=7)
    b = sampling.sample_keys(spark, docs.repartition(5), "client_id", 0.3, seed=7)
    got_a = Counter(r.client_id for r in a.collect())
    assert sum(got_a.values()) == math.floor(n * 0.3)
    assert got_a == Counter(r.client_id for r in b.collect())
    other = Counter(r.client_id for r in sampling.sample_keys(spark, docs, "client_id", 0.3, seed=8).collect())
    assert other != got_a


def test_sample_keys_draws_are_uniform_over_rows(spark):
    # Ten rows of made-up client ids; client 1 owns half of them.
    rows = [(1 if i < 5 else i, None, None, None, None, dt.datetime(2023, 1, 1), i) for i in range(10)]
    docs = spark.createDataFrame(rows, SCHEMAS["client_identify_document"])
    draws = Counter(r.client_id for r in sampling.sample_keys(
        spark, spark.createDataFrame(rows * 400, SCHEMAS["client_identify_document"]),
        "client_id", 0.5, seed=3).collect())
    total = sum(draws.values())
    assert total == 2000
    expected = {1: 0.5 * total, **{i: 0.1 * total for i in range(5, 10)}}
    chi2 = sum((draws.get(k, 0) - e) ** 2 / e for k, e in expected.items())
    # 5 degrees of freedom, 0.001 level.
    assert chi2 < 20.52
    assert docs.count() == 10


def test_sample_by_hour_rates_and_reproducibility(spark, data_root):
    clients = open_tables(spark, f"{data_root}/sf0.1")["bank_clients"]
    kept = sampling.sample_by_hour(clients, "client_id", "date_created", seed=11)
    again = sampling.sample_by_hour(clients.repartition(3), "client_id", "date_created", seed=11)
    assert sorted(r.client_id for r in kept.collect()) == sorted(r.client_id for r in again.collect())
    per_hour = {r.h: r.n for r in clients.groupBy(F.hour("date_created").alias("h")).count()
                .withColumnRenamed("count", "n").collect()}
    kept_hour = {r.h: r.n for r in kept.groupBy(F.hour("date_created").alias("h")).count()
                 .withColumnRenamed("count", "n").collect()}
    for h, n in per_hour.items():
        w = HOUR_WEIGHTS[h]
        sd = math.sqrt(n * w * (1 - w))
        assert abs(kept_hour.get(h, 0) - n * w) <= 4 * sd + 1e-9


def test_surrogate_ids_follow_time(spark, data_root):
    tx = open_tables(spark, f"{data_root}/sf0.01")["transaction_extended"]
    out = ids.assign_surrogate_ids(tx, after=100, partitions=5).collect()
    new_ids = sorted(r.new_id for r in out)
    assert new_ids == list(range(101, 101 + len(out)))
    by_id = sorted(out, key=lambda r: r.new_id)
    assert all(a.trans_time_created <= b.trans_time_created for a, b in zip(by_id, by_id[1:]))


def test_text_shaping_is_idempotent_and_counts_characters(spark, data_root):
    t = open_tables(spark, f"{data_root}/odd")
    for name in ("client_personalinfo", "client_cards", "client_identify_document", "p2b_trans"):
        once = clean_text_fields(t[name])
        twice = clean_text_fields(once)
        cols = [c for c in TEXT_RULES if c in once.columns]
        assert sorted(map(tuple, once.select(*cols).collect()), key=str) == \
            sorted(map(tuple, twice.select(*cols).collect()), key=str)
    # A made-up place name with apostrophes and multi-byte letters.
    row = [(1, "Ann", "Lee", None, "Saint-Étienne-d'Ô " * 4, dt.datetime(2023, 1, 1), 1)]
    df = spark.createDataFrame(row, SCHEMAS["client_personalinfo"])
    value = cleaned_values(df, "client_personalinfo").where("column_name = 'place_of_birth'").collect()[0].value
    assert len(value) == 39 and "'" not in value


def test_normalize_times_truncates(spark):
    df = spark.createDataFrame([(1, dt.datetime(2023, 1, 1, 10, 0, 0, 900000))],
                               "transaction_id long, trans_time_created timestamp_ntz")
    got = normalize_times(df, "trans_time_created", 30).collect()[0].trans_time_created
    assert got == dt.datetime(2023, 1, 1, 10, 0, 30)


def test_price_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 5), (2, -5), (3, 3)], "transaction_id long, trans_amount long")
    got = {r.transaction_id: r.trans_amount_rubles for r in price_transfers(df, 0.5, 7).collect()}
    assert got == {1: 3, 2: -3, 3: 2}


def test_latest_row_law_adding_older_row_changes_nothing(spark, data_root):
    cards = open_tables(spark, f"{data_root}/odd")["client_cards"]
    before = sorted(map(tuple, latest_card(cards).collect()), key=str)
    # A made-up card row dated before every real one.
    older = spark.createDataFrame([(r.client_id, "OLD HOLDER", 1, "01/20", dt.datetime(2000, 1, 1), 10 ** 12)
                                   for r in cards.select("client_id").distinct().collect()],
                                  SCHEMAS["client_cards"])
    after = sorted(map(tuple, latest_card(cards.unionByName(older)).collect()), key=str)
    assert before == after


def _model_loans(loans, payments):
    """Row-at-a-time model: apply payments one by one in ingest_seq order."""
    state = {l[0]: [l[6], l[7], l[3]] for l in loans}
    for loan_id, amount, _, _ in sorted(payments, key=lambda p: p[3]):
        if loan_id in state:
            s = state[loan_id]
            s[0] += amount
            if s[0] >= s[2]:
                s[1] = True
    return {k: (v[0], v[1]) for k, v in state.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_loans_match_row_at_a_time_model(spark, seed):
    rnd = random.Random(seed)
    loans = [(i, i % 7, dt.datetime(2023, 1, 1), rnd.choice([0, 100, 500, 1000]), 30, 0.1,
              rnd.choice([0, 0, 50]), rnd.random() < 0.1) for i in range(40)]
    seqs = rnd.sample(range(1, 10 ** 6), 600)
    payments = [(rnd.choice([None] + list(range(45))), rnd.randint(-150, 300), dt.datetime(2023, 2, 1), s)
                for s in seqs]
    got = accounts.loan_balances(spark.createDataFrame(loans, SCHEMAS["loans"]),
                                 spark.createDataFrame(payments, SCHEMAS["loan_payment"]),
                                 seq_chunk=1000)
    want = _model_loans(loans, payments)
    assert {r.loan_id: (r.amount_loan_received, r.is_loan_closed) for r in got.collect()} == want


@pytest.mark.parametrize("seed", [4, 5])
def test_streamed_loans_match_the_model_after_every_batch_in_any_order(spark, seed, workdir):
    from ledgerspark.streaming.balances import run_loan_balances

    rnd = random.Random(seed)
    loans = [(i, i % 7, dt.datetime(2023, 1, 1), rnd.choice([0, 100, 500, 1000]), 30, 0.1,
              rnd.choice([0, 0, 50]), rnd.random() < 0.1) for i in range(40)]
    seqs = sorted(rnd.sample(range(1, 10 ** 6), 400))
    payments = [(rnd.choice([None] + list(range(45))), rnd.randint(-150, 300), dt.datetime(2023, 2, 1), s)
                for s in seqs]
    # Interleaved slices of the insertion order, applied in a shuffled order:
    # nearly every batch holds payments older than ones already applied.
    batches = [payments[i::4] for i in range(4)]
    rnd.shuffle(batches)
    loans_df = spark.createDataFrame(loans, SCHEMAS["loans"])
    seen: list = []
    for batch in batches:
        seen += batch
        spark.createDataFrame(batch, SCHEMAS["loan_payment"]).coalesce(1).write.mode("append").parquet(f"{workdir}/payments")
        got = run_loan_balances(spark, loans_df, f"{workdir}/payments", f"{workdir}/loans", range_payments=100_000)
        assert {r.loan_id: (r.amount_loan_received, r.is_loan_closed) for r in got.collect()} == _model_loans(loans, seen)


@pytest.mark.parametrize("seed,seq_chunk", [(6, 1000), (7, 50_000), (8, 1 << 20)])
def test_closing_payments_match_row_at_a_time_model(spark, seed, seq_chunk):
    rnd = random.Random(seed)
    loans = [(i, i % 7, dt.datetime(2023, 1, 1), rnd.choice([0, 100, 500, 1000]), 30, 0.1,
              rnd.choice([0, 0, 50, 700]), rnd.random() < 0.1) for i in range(40)]
    seqs = rnd.sample(range(1, 10 ** 6), 600)
    payments = [(rnd.choice([None] + list(range(45))), rnd.randint(-150, 300),
                 dt.datetime(2023, 2, 1) + dt.timedelta(hours=s % 5000), s) for s in seqs]
    got = {r.loan_id: (r.closing_seq, r.closed_at)
           for r in accounts.loan_closing_payments(spark.createDataFrame(loans, SCHEMAS["loans"]),
                                                   spark.createDataFrame(payments, SCHEMAS["loan_payment"]),
                                                   seq_chunk=seq_chunk).collect()}
    want = {}
    for loan_id, _c, _d, amount, _days, _rate, received, closed in loans:
        if closed:
            continue
        running = received
        for pay_loan, pay, when, seq in sorted(payments, key=lambda p: p[3]):
            if pay_loan == loan_id:
                running += pay
                if running >= amount:
                    want[loan_id] = (seq, when)
                    break
    assert got == want and want


@pytest.mark.parametrize("seed", [9, 10])
def test_settlement_matches_row_at_a_time_model(spark, seed):
    from ledgerspark.operators import transfers

    rnd = random.Random(seed)
    when = dt.datetime(2023, 3, 1)
    # Made-up transfers (some re-sent, some already received) and receipts on
    # both channels sharing one insertion sequence, some naming unknown ids.
    staged = [(i, i % 9, rnd.choice([None, "CRD2CSH"]), "7000", "Payee", rnd.random() < 0.1, when,
               100, 100, 0, "RUB", "RUB", 1.0, "RUS", "RUS") for i in range(200)]
    staged += staged[:15]
    seqs = rnd.sample(range(1, 10 ** 6), 300)
    p2p, p2b = [], []
    for seq in seqs:
        tid = rnd.randint(0, 230)
        if rnd.random() < 0.5:
            p2p.append((tid, "4000", when, seq))
        else:
            p2b.append((tid, when, "Bank", "Payee", "7000", seq))
    model = {row[0]: [row[5], None] for row in staged}
    receipts = [(r[0], r[3], "CRD2CSH") for r in p2p] + [(r[0], r[5], "CRD2BANK") for r in p2b]
    for tid, _seq, channel in sorted(receipts, key=lambda r: r[1]):
        if tid in model:
            model[tid] = [True, channel]
    got = transfers.settle_transfers(spark.createDataFrame(staged, SCHEMAS["transaction_extended"]),
                                     spark.createDataFrame(p2p, SCHEMAS["p2p_trans"]),
                                     spark.createDataFrame(p2b, SCHEMAS["p2b_trans"]))
    assert {r.transaction_id: [r.is_received, r.trans_type] for r in got.collect()} == model


def test_deposit_batches_apply_in_turn(spark, data_root):
    t = open_tables(spark, f"{data_root}/sf0.01")
    topups = t["deposit_replenishment"]
    middle = topups.approxQuantile("ingest_seq", [0.5], 0.0)[0]
    first = topups.where(F.col("ingest_seq") <= middle)
    second = topups.where(F.col("ingest_seq") > middle)
    step = accounts.deposit_balances(accounts.deposit_balances(t["deposits"], first), second)
    once = accounts.deposit_balances(t["deposits"], topups)
    assert sorted(map(tuple, step.collect())) == sorted(map(tuple, once.collect()))


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/New_York"])
def test_hour_buckets_ignore_session_zone(spark, data_root, zone):
    from ledgerspark.functions.times import hour_bucket

    clients = open_tables(spark, f"{data_root}/sf0.01")["bank_clients"]
    before = sorted(map(tuple, clients.select("client_id", hour_bucket(F.col("date_created"))).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        after = sorted(map(tuple, clients.select("client_id", hour_bucket(F.col("date_created"))).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert all(h.minute == 0 and h.second == 0 for _, h in after)


def test_sample_keys_ranks_rows_in_several_buckets_alike(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BUCKET_ROWS", 30)
    rows = spark.range(200).selectExpr("id div 2 as client_id", "id as n")
    draw = lambda df: Counter(r.client_id for r in sampling.sample_keys(spark, df, "client_id", 1.0, seed=3).collect())
    got = draw(rows)
    assert sum(got.values()) == 200 and set(got) <= set(range(100)) and len(got) > 70
    assert got == draw(rows.repartition(7))
    assert "rangepartitioning" not in sampling.sample_keys(
        spark, rows, "client_id", 0.5, seed=3)._jdf.queryExecution().executedPlan().toString()


def test_newest_ids_keeps_the_best_of_each_task(spark):
    from ledgerspark.operators.reports import newest_ids

    rows = spark.range(3000).selectExpr("id % 1000 as transaction_id")
    newest = newest_ids(rows, 5)
    assert [r[0] for r in newest.collect()] == [999, 998, 997, 996, 995]
    assert "WindowGroupLimit" in newest._jdf.queryExecution().executedPlan().toString()
