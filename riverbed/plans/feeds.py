"""Reports on the feeds themselves: how late and how often repeated their records arrive."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.aggregates import running_max_before
from riverbed.session import work_path
from riverbed.sources.envelope import read_table

FEEDS = ["ballots", "house_sales", "game_feed", "sensor_feed", "tweet_feed", "site_feed", "text_feed"]


def record_delays(rows: DataFrame, log: list[str]) -> DataFrame:
    """One row per record with its ``copies`` and its ``delay_ms``: how much older it is than the newest record before it.

    ``log`` names the columns that tell one sequence of offsets from another."""
    records = (rows.groupBy(F.struct(*log).alias("log"), "offset").agg(F.min("timestamp").alias("timestamp"), (F.count("*") - 1).alias("copies"))
               .withColumn("us", F.unix_micros("timestamp")))
    behind = F.greatest(F.coalesce(F.col("_max_before") - F.col("us"), F.lit(0)), F.lit(0))
    return running_max_before(records, "us", "log", "offset").select("log.*", "copies", F.ceil(behind / 1000).alias("delay_ms"))


def exact_percentiles(counts: DataFrame, group: str, value: str, shares: dict[str, str], width: int = 1 << 20) -> DataFrame:
    """One row per ``group``: for each name in ``shares``, the smallest ``value`` that at least this share of its rows don't exceed.

    ``counts`` has one row per group and value, with its number of rows in ``n``; values are whole
    and not negative. A group of several columns is a struct, whose fields may be null. Rows are added up by ranges of ``width`` values first, so that only
    the range with the percentile is put in order, and no task holds all values of a group."""
    ranged = counts.withColumn("_range", F.floor(F.col(value) / width))
    in_order = Window.partitionBy(group).orderBy("_range")
    ranges = (ranged.groupBy(group, "_range").agg(F.sum("n").alias("_rows"))
              .withColumn("_upto", F.sum("_rows").over(in_order)).withColumn("_all", F.sum("_rows").over(Window.partitionBy(group))))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.ceil(F.col("_all") * F.lit(share).cast("decimal(10,9)")).cast("bigint").alias("rank"))
                                 for name, share in shares.items()]))
    holding = (ranges.select(group, "_range", (F.col("_upto") - F.col("_rows")).alias("_before"), "_upto", wanted.alias("_wanted"))
               .where((F.col("_before") < F.col("_wanted.rank")) & (F.col("_wanted.rank") <= F.col("_upto"))))
    # At most one range per group and share.
    inside = Window.partitionBy(group, "_wanted.name").orderBy(value)
    reached = (ranged.join(F.broadcast(holding), [group, "_range"])
               .withColumn("_reached", F.col("_before") + F.sum("n").over(inside)).where(F.col("_reached") >= F.col("_wanted.rank")))
    return reached.groupBy(group).agg(*[F.min(F.when(F.col("_wanted.name") == name, F.col(value))).alias(name) for name in shares])


def feed_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late and how often repeated the records of every topic arrive, to choose the lateness that streams allow."""
    rows = [read_table(spark, data_dir, feed).select(F.lit(feed).alias("feed"), "topic", "partition", "offset", "timestamp") for feed in FEEDS]
    delays = record_delays(functools.reduce(DataFrame.unionAll, rows), ["feed", "topic", "partition"])
    stored = work_path(spark, "delays")
    delays.groupBy(F.struct("feed", "topic").alias("of"), "delay_ms").agg(F.count("*").alias("n"), F.sum("copies").alias("copies")).write.parquet(stored)
    counts = spark.read.parquet(stored)
    late = F.when(F.col("delay_ms") > 0, F.col("n")).otherwise(0)
    totals = counts.groupBy("of").agg(F.sum("n").alias("records"), F.sum("copies").alias("copies"), F.sum(late).alias("late_records"),
                                                 F.max("delay_ms").alias("max_delay_ms"))
    within = exact_percentiles(counts, "of", "delay_ms", {"delay_99_ms": "0.99", "delay_999_ms": "0.999"})
    return totals.join(within, "of").select("of.feed", "of.topic", "records", "copies", "late_records", "delay_99_ms", "delay_999_ms", "max_delay_ms")


# DuckDB statement of the expected result, over the tables as views.
_ROWS_SQL = " UNION ALL ".join(f"""SELECT '{feed}' AS feed, topic, "partition" AS p, "offset" AS o, "timestamp" AS ts FROM {feed}""" for feed in FEEDS)
FEED_LATENESS_REPORT_SQL = f"""
WITH records AS (SELECT feed, topic, p, o, epoch_us(min(ts)) AS us, count(*) - 1 AS copies FROM ({_ROWS_SQL}) GROUP BY ALL),
delays AS (SELECT *, CAST(ceil(greatest(0, coalesce(max(us) OVER (PARTITION BY feed, topic, p ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                                                    - us, 0)) / 1000) AS BIGINT) AS d FROM records)
SELECT feed, topic, count(*) AS records, CAST(sum(copies) AS BIGINT) AS copies, count(*) FILTER (d > 0) AS late_records,
       quantile_disc(d, 0.99) AS delay_99_ms, quantile_disc(d, 0.999) AS delay_999_ms, max(d) AS max_delay_ms
FROM delays GROUP BY feed, topic"""
