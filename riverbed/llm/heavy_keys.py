"""Joins to a table of totals when a few keys hold much of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is heavy when it holds more than this share of all rows, so fewer than 10,000 keys are.
HEAVY_SHARE = 1e-4


def join_totals(rows: DataFrame, totals: DataFrame, keys: list[str], n_rows: str) -> DataFrame:
    """Inner join of ``rows`` to ``totals``, which has one row per key with its number of rows in ``n_rows``.

    Heavy keys are broadcast, so their rows stay where they are; all others meet
    through a shuffle. Both tables are read more than once: pass stored ones.
    """
    least = HEAVY_SHARE * (totals.agg(F.sum(n_rows)).first()[0] or 0)
    heavy = F.broadcast(totals.where(F.col(n_rows) > least))
    light = totals.where(F.col(n_rows) <= least)
    return rows.join(heavy, keys).unionByName(rows.join(heavy, keys, "left_anti").join(light, keys))
