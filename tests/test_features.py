"""Features of transfers at the edges of their time frames, and their independence of what comes later."""

import datetime as dt

import pytest

from ledgerspark.operators import features
from ledgerspark.operators.features import transfer_features
from ledgerspark.schemas import HISTORIES
from fixtures import frames, small_bank_rows

NOON = dt.datetime(2023, 3, 31, 12)


def _features(spark, made, changed=()):
    rows = small_bank_rows() | {table: [] for table in HISTORIES}
    rows["client_cards"] = [(1, "HOLDER", 4, "01/30", at, i) for i, at in enumerate(changed)]
    tables = frames(spark, rows)
    transfers = spark.createDataFrame(made, "transaction_id long, client_id long, country_to string, "
                                            "trans_time_created timestamp_ntz, trans_amount_rubles long")
    found = transfer_features(transfers, tables["bank_clients"], {table: tables[table] for table in HISTORIES})
    return {row["transaction_id"]: row.asDict() for row in found.collect()}


@pytest.mark.parametrize("hot", [{}, {1: 2}])
def test_frames_begin_exactly_a_day_and_thirty_days_before(spark, monkeypatch, hot):
    monkeypatch.setattr(features, "hot_keys", lambda *_: hot)
    hours = lambda n: NOON - dt.timedelta(hours=n)
    micro = dt.timedelta(microseconds=1)
    made = [(1, 1, "RUS", hours(720) - micro, 1), (2, 1, "RUS", hours(720), 10), (3, 1, "RUS", hours(24) - micro, 100),
            (4, 1, "RUS", hours(24), 1000), (5, 1, "KAZ", NOON, 5555), (6, 1, "KAZ", NOON, 7), (7, 99, "RUS", NOON, 0)]
    found = _features(spark, made, [hours(2), NOON, NOON + micro])
    assert found[5] == {
        "transaction_id": 5, "client_id": 1, "trans_time_created": NOON, "transfers_24h": 1, "rubles_24h": 1000,
        "transfers_30d": 3, "rubles_30d": 1110, "amount_ratio": 5555 / (1111 / 4), "new_country": True,
        "since_previous": 86_400.0, "since_sign_up": (NOON - small_bank_rows()["bank_clients"][0][2]).total_seconds(),
        "since_profile_change": 0.0}
    assert found[6]["new_country"] and found[6]["transfers_24h"] == 1
    assert [found[7][c] for c in ("transfers_30d", "rubles_30d", "amount_ratio", "since_previous", "since_sign_up",
                                  "since_profile_change")] == [0, 0, None, None, None, None]

    later = made + [(8, 1, "USA", NOON + micro, 9), (9, 99, "RUS", NOON + dt.timedelta(days=40), 9)]
    again = _features(spark, later, [hours(2), NOON, NOON + micro, NOON + dt.timedelta(days=1)])
    assert {i: again[i] for i in found} == found
    assert _features(spark, []) == {}


def test_only_hot_clients_are_split_by_day(spark):
    points = [(client, day * features.DAY + 5) for client in (1, 2, None) for day in (3, 4)] + [(1, None), (2, None)]
    split = features._split_by_day(spark.createDataFrame(points, "client_id long, point long"), [1])
    assert sorted(((r["client_id"], r["day"]) for r in split.where("point is not null").collect()), key=str) == [
        (1, 3), (1, 4), (2, 0), (2, 0), (None, 0), (None, 0)]
    assert [r["day"] for r in split.where("point is null").collect()] == [None, None]
