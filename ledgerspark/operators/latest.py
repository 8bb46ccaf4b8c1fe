"""The current row of an append-only attribute history.

History tables carry many rows per client and no end date; the current value
is the row added last. Ties on the time (same-second corrections, re-sent
copies) go to the higher tie-break column, so the choice is deterministic.

``row_number() == 1`` over a window is planned by Spark as a window group
limit: each map task keeps only its best row per key before the shuffle, so
a client with a very long history costs one row of shuffle per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.schemas import HISTORIES


def latest_per_key(df: DataFrame, key: str, ts: str, tiebreak: str) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``ts``, then the greatest ``tiebreak``."""
    w = Window.partitionBy(key).orderBy(F.col(ts).desc_nulls_last(), F.col(tiebreak).desc_nulls_last())
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .drop("_rn"))


def latest_history(df: DataFrame, table: str) -> DataFrame:
    """Current row per client of one history table, with its date added."""
    date_col, attrs = HISTORIES[table]
    return latest_per_key(df, "client_id", date_col, "ingest_seq").select(
        "client_id", *attrs, date_col)


def latest_personal_info(df: DataFrame) -> DataFrame:
    return latest_history(df, "client_personalinfo")


def latest_document(df: DataFrame) -> DataFrame:
    return latest_history(df, "client_identify_document")


def latest_address(df: DataFrame) -> DataFrame:
    return latest_history(df, "client_address")


def latest_card(df: DataFrame) -> DataFrame:
    return latest_history(df, "client_cards")
