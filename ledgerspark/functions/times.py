"""Timestamp shaping for event times without zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hour_bucket(ts: Column) -> Column:
    """Start of the hour of a zone-less timestamp, kept zone-less.

    Built from the wall-clock fields, so no session time zone (and no daylight
    saving gap) can shift a bucket.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def whole_seconds(ts: Column) -> Column:
    """Drop any fraction of a second (truncates, never rounds), staying zone-less."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts), F.second(ts))


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970 to a zone-less timestamp, by its wall-clock fields."""
    seconds = (F.unix_date(F.to_date(ts)) * F.lit(86_400).cast("long")) + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def shift_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), ts)


def normalize_times(df: DataFrame, ts: str, offset_seconds: int = 0) -> DataFrame:
    """Shift ``ts`` by a number of seconds and cut it to whole seconds."""
    return df.withColumn(ts, whole_seconds(shift_seconds(F.col(ts), offset_seconds)))
