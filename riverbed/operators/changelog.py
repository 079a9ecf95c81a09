"""Changelogs read as tables: the latest record per key wins, a null value
(tombstone) deletes the key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_by_key(df: DataFrame, key: str, order: list[str], payload: list[str],
                  deleted: Column | str | None = None, keep_deleted: bool = False) -> DataFrame:
    """The current table of a changelog.

    For each non-null ``key`` the row with the greatest ``order`` tuple wins
    (``max_by`` over a struct, so the winner's payload travels whole and a null
    payload still counts as the newest record). Rows whose ``deleted`` flag is
    true are tombstones: they remove the key unless ``keep_deleted``, which
    instead returns them with ``deleted = true`` so downstream readers of an
    update-mode stream can retract the key.

    ``max_by`` is a partial aggregate, so a hot key is reduced on the map side
    and redelivered copies need no prior dedup. The state of a streaming run
    keeps one row per key ever seen.
    """
    flag = F.lit(False) if deleted is None else (F.col(deleted) if isinstance(deleted, str) else deleted)
    winner = F.max_by(F.struct(*_cols(payload), F.coalesce(flag, F.lit(False)).alias("deleted")),
                      F.struct(*_cols(order)))
    table = (df.where(F.col(key).isNotNull())
               .groupBy(key).agg(winner.alias("_latest"))
               .select(key, "_latest.*"))
    if keep_deleted:
        return table
    return table.where(~F.col("deleted")).drop("deleted")
