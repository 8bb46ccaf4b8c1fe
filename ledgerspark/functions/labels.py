"""Labels used by the channel reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_RECEIVED = "Not received"


def label_status(df: DataFrame, col: str = "type_name", out: str = "status_label") -> DataFrame:
    """Name the channel of a row, 'Not received' where it has none."""
    return df.withColumn(out, F.coalesce(F.col(col), F.lit(NOT_RECEIVED)))
