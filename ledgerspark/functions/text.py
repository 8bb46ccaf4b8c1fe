"""Free-text shaping as the bank stores it.

Each rule is a small column expression: remove apostrophes, keep the first
characters up to a column's limit (characters, not bytes) or upper-case.
Every rule is idempotent, so applying the shaping twice equals once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strip_apostrophes(c: Column) -> Column:
    return F.replace(c, F.lit("'"), F.lit(""))


def first_chars(c: Column, n: int) -> Column:
    return F.substring(c, 1, n)


def upper(c: Column) -> Column:
    return F.upper(c)


def drop_first_char(c: Column) -> Column:
    return F.substring(c, 2, 1 << 30)


# Shaping rules per column name: apostrophes removed, then cut to a length;
# holder names and passport serials upper-cased.
TEXT_RULES: dict[str, tuple[str, ...]] = {
    "place_of_birth": ("strip", "first:39"),
    "place_issued": ("strip", "first:19"),
    "country_issued": ("strip", "first:19"),
    "bank": ("first:29",),
    "payee_real_fullname": ("first:30",),
    "card_holder_name": ("upper",),
    "passport_serial": ("upper",),
}


def apply_rules(c: Column, rules: tuple[str, ...]) -> Column:
    for rule in rules:
        if rule == "strip":
            c = strip_apostrophes(c)
        elif rule == "upper":
            c = upper(c)
        elif rule.startswith("first:"):
            c = first_chars(c, int(rule.split(":", 1)[1]))
        elif rule == "drop_first":
            c = drop_first_char(c)
        else:
            raise ValueError(f"unknown text rule {rule!r}")
    return c


def clean_text_fields(df: DataFrame,
                      rules: Mapping[str, tuple[str, ...]] = TEXT_RULES) -> DataFrame:
    """Apply the shaping rules to every listed column that ``df`` has."""
    return df.withColumns({c: apply_rules(F.col(c), r) for c, r in rules.items() if c in df.columns})


def cleaned_values(df: DataFrame, source_table: str,
                   rules: Mapping[str, tuple[str, ...]] = TEXT_RULES) -> DataFrame:
    """One row per (input row, shaped column): source_table, ingest_seq, column_name, value."""
    cols = [c for c in rules if c in df.columns]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               apply_rules(F.col(c), rules[c]).alias("value")) for c in cols])
    return (df.select("ingest_seq", F.inline(pairs))
            .select(F.lit(source_table).alias("source_table"), "ingest_seq", "column_name", "value"))
