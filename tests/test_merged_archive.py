"""Merging the files of a sales archive that a stream writes and others read."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riverbed.plans import houses
from riverbed.sources.merged_archive import live_files, merge_closed_hours, read_archive
from tests.conftest import assert_same_rows, scale_dir


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_compaction_matches_duckdb(spark, duck):
    assert_same_rows(houses.house_archive_compaction(spark, scale_dir()), duck.sql(houses.HOUSE_ARCHIVE_COMPACTION_SQL))


def test_large_hours_keep_several_files(spark, tmp_path):
    path = f"{tmp_path}/archive"
    rows = spark.range(40_000).select("id", F.rand(1).alias("x"), F.lit("2026-06-01 10:00:00").cast("timestamp").alias("sale_hour"))
    rows.repartition(12).write.partitionBy("sale_hour").parquet(path)
    merge_closed_hours(spark, path, F.lit("2026-06-02").cast("timestamp"), file_bytes=150_000)
    files = live_files(spark, path).collect()
    assert 1 < len(files) < 12 and max(f.bytes for f in files) < 2 * min(f.bytes for f in files)
    assert same(read_archive(spark, path).select("id", "x"), rows.select("id", "x"))
