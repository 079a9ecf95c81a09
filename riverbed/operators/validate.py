"""Vote checks ("signature rules"): native predicates that keep a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def accept_all() -> Column:
    return F.lit(True)


def reject_value(col: str, value) -> Column:
    """Reject rows whose ``col`` equals ``value`` exactly; nulls are accepted,
    and a null ``value`` rejects nothing."""
    v = value if isinstance(value, Column) else F.lit(value)
    return ~F.coalesce(F.col(col) == v, F.lit(False))


def reject_containing(col: str, text: str) -> Column:
    """Reject rows whose ``col`` contains ``text`` (case-sensitive); a null
    ``col`` is rejected too."""
    return F.col(col).isNotNull() & ~F.contains(F.col(col), F.lit(text))


def validate(df: DataFrame, rule: Column) -> DataFrame:
    """Keep the rows the rule accepts. A rule that is null counts as a reject."""
    return df.where(F.coalesce(rule, F.lit(False)))
