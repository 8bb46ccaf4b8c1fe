"""Hot keys: one client owning half the transfers, one loan taking most payments.

The data is generated by the test (made-up clients, transfers and payments).
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerspark.operators import accounts
from ledgerspark.operators.skew import hot_keys, salted_left_join
from ledgerspark.plans import analytic
from ledgerspark.schemas import SCHEMAS
from ledgerspark.sources.tables import from_frames


def _skewed_bank(spark):
    rnd = random.Random(5)
    clients = [(c, f"{c:010d}", dt.datetime(2023, 1, 1, c % 24)) for c in range(1, 101)]
    owners = [1] * 3000 + [c for c in range(2, 101) for _ in range(30)]
    staged = [(i, c, None, "7000", "Payee", False, dt.datetime(2023, 2, 1) + dt.timedelta(minutes=i),
               100 + i, 100 + i, 0, "RUB", "RUB", 1.0, "RUS", "KAZ") for i, c in enumerate(owners)]
    staged += staged[:50]  # re-sent copies
    p2p = [(i, "4000", dt.datetime(2023, 3, 1), 10 * i) for i in range(0, len(owners), 3)]
    p2b = [(i, dt.datetime(2023, 3, 2), "Bank", "Payee", "7000", 10 * i + 1) for i in range(0, len(owners), 5)]
    loans = [(100 + c, c, dt.datetime(2023, 1, 2), 50_000 if c == 1 else 500, 90, 0.1, 0, False)
             for c in range(1, 101)]
    pays = [(101 if k < 2000 else 100 + rnd.randint(2, 100), rnd.choice([-40, 10, 25, 60]),
             dt.datetime(2023, 4, 1), 7 * k + 3) for k in range(2600)]
    cards = [(c, f"HOLDER {c}", 4000000000000000 + c, "01/30", dt.datetime(2023, 1, 3), c) for c in range(1, 101)]
    rows = {"bank_clients": clients, "transaction_extended": staged, "p2p_trans": p2p, "p2b_trans": p2b,
            "loans": loans, "loan_payment": pays, "client_cards": cards}
    frames = {n: spark.createDataFrame(rows.get(n, []), SCHEMAS[n]) for n in SCHEMAS}
    return from_frames(spark, frames), rows


def test_hot_client_is_found_and_salted(spark):
    t, _ = _skewed_bank(spark)
    hot = hot_keys(t["transaction_extended"], "client_id", partitions=16, share=0.01, min_rows=500)
    assert list(hot) == [1] and hot[1] >= 8


def test_salted_join_spreads_the_hot_client(spark):
    t, _ = _skewed_bank(spark)
    left = t["transaction_extended"].select("transaction_id", "client_id")
    right = t["bank_clients"]
    hot = {1: 8}
    joined = salted_left_join(left, right, "client_id", hot, spread_cols=("transaction_id",))
    plain = left.join(right, "client_id", "left")
    assert sorted(map(tuple, joined.select(*plain.columns).collect())) == sorted(map(tuple, plain.collect()))
    salts = (left.where("client_id = 1")
             .select(F.pmod(F.xxhash64("transaction_id"), F.lit(8)).alias("s")).distinct().count())
    assert salts == 8


def test_analytic_rows_identical_with_and_without_salting(spark):
    t, _ = _skewed_bank(spark)
    salted = analytic.analytic_table(spark, t, hot_share=0.01, hot_min_rows=500)
    plain = analytic.analytic_table(spark, t, hot_min_rows=10 ** 12)
    a = sorted(map(tuple, salted.collect()), key=str)
    b = sorted(map(tuple, plain.collect()), key=str)
    assert len(a) == len(b) and a == b


def test_hot_loan_closing_matches_model(spark):
    t, rows = _skewed_bank(spark)
    got = {r.loan_id: (r.amount_loan_received, r.is_loan_closed)
           for r in accounts.loan_balances(t["loans"], t["loan_payment"], seq_chunk=64).collect()}
    state = {l[0]: [l[6], l[7], l[3]] for l in rows["loans"]}
    for loan_id, amount, _, _ in sorted(rows["loan_payment"], key=lambda p: p[3]):
        s = state[loan_id]
        s[0] += amount
        s[1] = s[1] or s[0] >= s[2]
    assert got == {k: (v[0], v[1]) for k, v in state.items()}


def test_payee_fan_in_with_a_hot_payee(spark):
    from ledgerspark.operators import reports, transfers

    rnd = random.Random(11)
    # Made-up transfers: payee "7000" takes half of them, one payee phone is NULL,
    # and the first forty transfers are re-sent.
    rows = []
    for i in range(4000):
        payee = "7000" if i % 2 == 0 else (None if i % 97 == 1 else f"79{i % 37:03d}")
        rows.append((i, rnd.randint(1, 300), None, payee, "Payee", False,
                     dt.datetime(2023, 2, 1) + dt.timedelta(minutes=i), 10 + i, 10 + i, 0,
                     "RUB", "RUB", 1.0, "RUS", "RUS"))
    rows += rows[:40]
    staged = spark.createDataFrame(rows, SCHEMAS["transaction_extended"])
    got = {r.payee_phone: (r.paying_clients, r.transfers, r.amount_rubles, r.first_transfer, r.last_transfer)
           for r in reports.payee_fan_in(transfers.distinct_transfers(staged)).collect()}
    want: dict = {}
    for row in {r[0]: r for r in rows}.values():
        client, payee, created, rubles = row[1], row[3], row[6], row[8]
        entry = want.setdefault(payee, [set(), 0, 0, created, created])
        entry[0].add(client)
        entry[1] += 1
        entry[2] += rubles
        entry[3], entry[4] = min(entry[3], created), max(entry[4], created)
    assert got == {k: (len(v[0]), v[1], v[2], v[3], v[4]) for k, v in want.items()}
    assert got["7000"][1] == 2000 and None in got


def test_closing_payment_of_a_heavily_paid_loan(spark):
    t, rows = _skewed_bank(spark)
    # Principals low enough that the hot loan and most others get repaid part-way.
    loans = [(loan_id, client, created, 20_000 if loan_id == 101 else 40, days, rate, received, closed)
             for loan_id, client, created, _amount, days, rate, received, closed in rows["loans"]]
    loans_df = spark.createDataFrame(loans, SCHEMAS["loans"])
    got = {r.loan_id: (r.closing_seq, r.closed_at)
           for r in accounts.loan_closing_payments(loans_df, t["loan_payment"], seq_chunk=700).collect()}
    want = {}
    for loan_id, _client, _created, amount, _days, _rate, received, closed in loans:
        if closed:
            continue
        running = received
        for pay_loan, pay, when, seq in sorted((p for p in rows["loan_payment"] if p[0] == loan_id),
                                               key=lambda p: p[3]):
            running += pay
            if running >= amount:
                want[loan_id] = (seq, when)
                break
    assert got == want
    assert 101 in want and len(want) > 10


def test_hot_share_follows_the_shuffle_width():
    from ledgerspark.operators.skew import DEFAULT_HOT_SHARE, hot_share_for

    assert hot_share_for(8) == DEFAULT_HOT_SHARE
    assert hot_share_for(400_000) == 4 / 400_000
    assert hot_share_for(0) == DEFAULT_HOT_SHARE


def test_salted_join_with_many_hot_keys_equals_plain_join(spark):
    # Made-up rows: sixty keys of 120 rows each, all salted, plus cold and NULL keys.
    left = spark.createDataFrame(
        [(i, k) for k in range(60) for i in range(k * 1000, k * 1000 + 120)]
        + [(900_000 + i, 500 + i % 7) for i in range(50)] + [(990_000, None)],
        "transaction_id long, client_id long")
    right = spark.createDataFrame([(k, f"c{k}") for k in list(range(60)) + list(range(500, 503))],
                                  "client_id long, label string")
    hot = {k: 2 + k % 5 for k in range(60)}
    salted = salted_left_join(left, right, "client_id", hot, spread_cols=("transaction_id",))
    plain = left.join(right, "client_id", "left")
    rows = lambda df: sorted(map(tuple, df.select("transaction_id", "client_id", "label").collect()), key=str)
    assert salted.columns == plain.columns
    assert rows(salted) == rows(plain)


def test_view_with_keys_is_the_same_when_hot_clients_are_spread(spark, data_root):
    from ledgerspark.plans.analytic import analytic_view_with_keys
    from ledgerspark.sources.tables import open_tables

    t = open_tables(spark, f"{data_root}/sf0.001")
    plain = analytic_view_with_keys(spark, t)
    spread = analytic_view_with_keys(spark, t, hot_share=0.01, hot_min_rows=1)
    assert "_salt" in spread._jdf.queryExecution().analyzed().toString()
    assert sorted(map(str, spread.collect())) == sorted(map(str, plain.collect()))
