"""Running totals over tables that were sorted and written shard by shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_shard_start(table: DataFrame, tokens: str = "n_tokens") -> DataFrame:
    """Add ``shard_start``, the tokens in all earlier shards, and ``all_tokens``.

    A shard is one task's output, so the table of shard totals stays as small
    as the number of tasks and can be broadcast.
    """
    totals = table.groupBy("shard").agg(F.sum(tokens).alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("shard_start"),
        F.sum("shard_tokens").over(Window.partitionBy()).alias("all_tokens"))
    return table.join(F.broadcast(starts), "shard")
