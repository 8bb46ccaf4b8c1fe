"""A small hand-made bank, built by the tests, with results worked out by hand.

All names, phones and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ledgerspark.schemas import SCHEMAS
from ledgerspark.sources.tables import from_frames


def ts(day: int, hour: int = 12, minute: int = 0, month: int = 1) -> dt.datetime:
    return dt.datetime(2023, month, day, hour, minute)


def _staged(tid: int, client: int, trans_type: str | None = None) -> tuple:
    return (tid, client, trans_type, "70000000000", "Payee Person", False, ts(5, 10, tid),
            1000 + tid, 1000 + tid, 0, "RUB", "RUB", 1.0, "RUS", "RUS")


def small_bank_rows() -> dict[str, list[tuple]]:
    return {
        "bank_clients": [
            (1, "111", ts(1, 9, 10)), (2, "222", ts(1, 9, 50)),
            (3, "333", ts(2, 8)), (4, "444", ts(2, 9)), (5, "555", ts(2, 10)),
        ],
        "client_personalinfo": [
            (1, "Ann", "Lee", dt.date(1990, 1, 1), "Town", ts(2), 1),
            (1, "Anna", "Lee", dt.date(1990, 1, 1), "Town", ts(9), 2),
            (2, "Bo", "Ray", None, None, ts(3), 3),
            (2, "Bob", "Ray", None, None, ts(3), 4),
        ],
        "client_identify_document": [],
        "client_address": [],
        "client_cards": [(4, "HOLDER FOUR", 4000000000000004, "01/30", ts(3), 1)],
        "loans": [
            (100, 1, ts(1, 11), 1000, 30, 0.1, 0, False),
            (101, 1, ts(1, 12), 1000, 30, 0.1, 0, False),
            (102, 3, ts(2, 11), 0, 30, 0.1, 0, False),
            (103, 2, ts(1, 13), 500, 30, 0.1, 0, False),
        ],
        "loan_payment": [
            (100, 400, ts(6), 1), (100, 600, ts(6), 2), (101, 999, ts(6), 3),
            (103, 600, ts(6), 4), (103, -200, ts(6), 5), (None, 50, ts(6), 6), (100, 5, ts(7), 7),
        ],
        "deposits": [(200, 2, ts(1, 14), 5000, 90, 0.05)],
        "deposit_replenishment": [(200, 100, ts(6), 1), (200, 250, ts(7), 2)],
        "transaction_extended": [_staged(10, 1), _staged(11, 1), _staged(12, 2), _staged(13, 2, "CRD2BANK")],
        "p2p_trans": [(10, "1111222233334444", ts(6), 1), (10, "1111222233334444", ts(6), 2),
                      (12, "5555666677778888", ts(8), 4)],
        "p2b_trans": [(11, ts(6), "Bank A", "Payee Person", "70000000000", 3),
                      (12, ts(7), "Bank B", "Payee Person", "70000000000", 5)],
    }


def frames(spark: SparkSession, rows: dict[str, list[tuple]]):
    return {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS}


def small_bank(spark: SparkSession, **overrides: list[tuple]):
    rows = small_bank_rows()
    rows.update(overrides)
    return from_frames(spark, frames(spark, rows))


def write_tables(spark: SparkSession, rows: dict[str, list[tuple]], folder: str) -> str:
    """Write the rows as a tables folder (one Parquet folder per table)."""
    for name, df in frames(spark, rows).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
