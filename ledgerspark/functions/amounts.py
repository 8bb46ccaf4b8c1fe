"""Money shaping and transfer pricing."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_amount(c: Column) -> Column:
    """Truncate toward zero, then take the absolute value (NULL stays NULL)."""
    return F.abs(c.cast("long"))


def whole_amounts(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: whole_amount(F.col(c)) for c in cols})


def _as_column(value: float | int | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _exact(rate: float | int | Column) -> Column:
    """The rate as the decimal that it is written as; a column keeps 12 decimals."""
    if isinstance(rate, Column):
        return rate.cast("string").cast("decimal(18,12)")
    return F.lit(Decimal(repr(rate)))


def price_transfers(df: DataFrame, rate: float | Column = 1,
                    commission: int | Column = 0) -> DataFrame:
    """Set rate and commission and price the rubles amount as amount x rate.

    The product is rounded half away from zero before the cast to long; the
    commission is recorded but not deducted.
    """
    rate_col = _as_column(rate)
    rubles = F.round(F.col("trans_amount").cast("decimal(19,0)") * _exact(rate), 0)
    return df.withColumns({
        "exchange_rate": rate_col.cast("float"),
        "commission": _as_column(commission).cast("long"),
        "trans_amount_rubles": rubles.cast("long"),
    })
