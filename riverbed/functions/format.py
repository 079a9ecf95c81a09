"""Report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def two_decimals(x) -> Column:
    """A number printed with exactly two decimals, rounded half-up, without
    thousands separators; null prints as ``null``."""
    v = _c(x)
    return F.when(v.isNull(), F.lit("null")).otherwise(
        F.format_string("%.2f", F.round(v.cast("double"), 2)))


def format_summary(key, n, mean) -> Column:
    """``'{key}: {n} houses at {mean}$'`` with the mean at two decimals."""
    k = F.coalesce(_c(key).cast("string"), F.lit("null"))
    c = F.coalesce(_c(n).cast("string"), F.lit("null"))
    return F.concat(k, F.lit(": "), c, F.lit(" houses at "), two_decimals(mean), F.lit("$"))
