"""Aggregates: tallies, summaries, running means, dashboard counters and
ordered running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.time import time_bucket


def tally(df: DataFrame, keys: list[str], name: str = "votos") -> DataFrame:
    """Running ``count(*)`` per key combination (nulls form their own groups).

    Counted partially on the map side, so a hot key never gathers its rows in
    one task. On a stream the state keeps one row per group ever seen.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def tally_summary(tally_df: DataFrame, keys: list[str], value: str = "votos",
                  min_value: int | None = None, where: Column | None = None) -> DataFrame:
    """Filter fine tally rows, then sum them to coarser ``keys``.

    ``min_value`` applies to each fine row before summing (it is not a HAVING).
    """
    rows = tally_df
    if min_value is not None:
        rows = rows.where(F.col(value) > F.lit(min_value))
    if where is not None:
        rows = rows.where(where)
    return rows.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def running_average(df: DataFrame, keys: list[str], value: str,
                    avg_name: str = "avg_price", count_name: str = "num_houses") -> DataFrame:
    """Mean and non-null count of ``value`` per key over all rows, no window.

    The mean is sum / count, null when the count is 0.
    """
    return (df.groupBy(*keys)
              .agg(F.sum(value).alias("_sum"), F.count(value).alias(count_name))
              .select(*keys, F.try_divide(F.col("_sum"), F.col(count_name)).alias(avg_name),
                      count_name))


def signed_counts(df: DataFrame, counters: dict[str, Column]) -> DataFrame:
    """One row of global counters, each the sum of a per-row signed amount."""
    return df.agg(*[F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias(k)
                    for k, v in counters.items()])


def running_totals(df: DataFrame, amounts: dict[str, Column], order: list[str],
                   time_col: str, bucket_seconds: int = 60) -> DataFrame:
    """Running sums of ``amounts`` over the total order ``order``.

    ``order`` must start with ``time_col``. Instead of one global window (a
    single task), rows are grouped in epoch buckets of ``time_col``: the
    totals per bucket are summed in bucket order (one row per bucket), and
    each row adds the running sum inside its own bucket. The output has all
    input columns plus one column per amount.
    """
    if df.isStreaming:
        raise ValueError("running_totals orders a finished table; on a stream keep the "
                         "counters themselves with signed_counts in complete mode")
    names = list(amounts)
    rows = df.withColumn("_bucket", time_bucket(time_col, bucket_seconds))
    for n, a in amounts.items():
        rows = rows.withColumn(f"_a_{n}", a.cast("bigint"))
    # One shuffle by bucket serves both the bucket totals and the window.
    rows = rows.repartition("_bucket")
    per_bucket = rows.groupBy("_bucket").agg(*[F.sum(f"_a_{n}").alias(f"_t_{n}") for n in names])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_bucket", *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0))
                                             .alias(f"_o_{n}") for n in names])
    inside = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    for n in names:
        rows = rows.withColumn(f"_r_{n}", F.sum(f"_a_{n}").over(inside))
    out = rows.join(offsets, "_bucket", "inner")
    for n in names:
        out = out.withColumn(n, (F.col(f"_r_{n}") + F.col(f"_o_{n}")).cast("bigint"))
    return out.drop("_bucket", *[f"_{p}_{n}" for n in names for p in ("a", "r", "o")])


def running_max_before(df: DataFrame, value: str, group: str, order: str,
                       block: int = 100_000) -> DataFrame:
    """Adds ``_max_before``: the greatest ``value`` of earlier rows of the same
    ``group`` in ``order`` (an integer sequence such as an offset).

    Rows are blocked by ``order // block``: per-block maxima are carried
    forward over blocks, and a window inside each block finishes the job, so a
    group with many rows is spread over many tasks.
    """
    rows = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)).cast("bigint"))
    per_block = rows.groupBy(group, "_blk").agg(F.max(value).alias("_bmax"))
    carry = per_block.select(group, "_blk", F.max("_bmax").over(
        Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"))
    inside = Window.partitionBy(group, "_blk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.withColumn("_in", F.max(value).over(inside))
                .join(carry, [group, "_blk"], "inner")
                .withColumn("_max_before", F.greatest("_in", "_carry"))
                .drop("_blk", "_in", "_carry"))
