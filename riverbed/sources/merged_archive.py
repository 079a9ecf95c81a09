"""Merging the many small files of an hourly archive while others read and write it.

:func:`riverbed.streaming.run.archive_stream` adds files with every micro-batch. A merge
writes the rows of a closed hour again, into few files of a folder beside the archive,
and then publishes a new listing: which files were replaced, and which now stand in for
them. A listing counts from the moment it is complete, so a reader finds every row once
at any time, also after a merge that broke off. Nothing is deleted: readers that have
started keep their files, and :func:`replaced_files` tells what may go once none is left.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import path_exists

FILE_BYTES = 128 << 20


def _files(spark: SparkSession, path: str, hour: str) -> DataFrame:
    """``file, bytes, hour`` of the data files of an archive or merged folder."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], "file string, bytes bigint, hour timestamp")
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return listed.select(F.col("path").alias("file"), F.col("length").alias("bytes"), F.col(hour).cast("timestamp").alias("hour"))


def _listing(spark: SparkSession, path: str) -> tuple[int, DataFrame]:
    """The first free number for a listing, and ``file, replaced`` of the newest complete one."""
    free, newest, schema = 1, None, "file string, replaced boolean"
    while path_exists(spark, f"{path}-listings/{free}"):
        newest = free if path_exists(spark, f"{path}-listings/{free}/_SUCCESS") else newest
        free += 1
    return free, spark.read.schema(schema).parquet(f"{path}-listings/{newest}") if newest else spark.createDataFrame([], schema)


def live_files(spark: SparkSession, path: str, hour: str = "sale_hour") -> DataFrame:
    """``file, bytes, hour, merged`` of the files that hold the archive's rows now."""
    _, listing = _listing(spark, path)
    written = _files(spark, path, hour).join(listing.where("replaced"), "file", "left_anti").withColumn("merged", F.lit(False))
    merged = _files(spark, f"{path}-merged", hour).join(listing.where("not replaced"), "file", "left_semi").withColumn("merged", F.lit(True))
    return written.unionByName(merged)


def replaced_files(spark: SparkSession, path: str) -> DataFrame:
    """``file`` of every file that readers no longer start on."""
    return _listing(spark, path)[1].where("replaced").select("file")


def _rows(spark: SparkSession, path: str, files: list) -> DataFrame:
    """All rows of the given live files."""
    roots = {path: [f.file for f in files if not f.merged], f"{path}-merged": [f.file for f in files if f.merged]}
    parts = [spark.read.option("basePath", root).parquet(*names) for root, names in roots.items() if names]
    return functools.reduce(DataFrame.unionByName, parts) if parts else spark.read.parquet(path).limit(0)


def read_archive(spark: SparkSession, path: str, hour: str = "sale_hour") -> DataFrame:
    """Every row of the archive once, from merged files where there are any."""
    return _rows(spark, path, live_files(spark, path, hour).collect())


def merge_closed_hours(spark: SparkSession, path: str, latest, hour: str = "sale_hour", file_bytes: int = FILE_BYTES) -> int:
    """Merge the files of hours that ended by ``latest``, an expression of a timestamp; returns the number of hours merged.

    An hour is left alone if it has no more files than its size asks for, so a second
    run changes nothing, while a row that came late is merged by the next one. Only one
    merge may run at a time.
    """
    number, listing = _listing(spark, path)
    live = live_files(spark, path, hour)
    needed = F.greatest(F.lit(1), F.ceil(F.sum("bytes") / file_bytes))
    crowded = (live.where(F.col("hour") + F.expr("INTERVAL 1 HOUR") <= latest).groupBy("hour")
               .agg(F.count("*").alias("files"), needed.alias("needed")).where("files > needed").drop("files"))
    old = live.join(crowded, "hour").collect()
    if not old:
        return 0
    pieces = {r.hour: r.needed for r in old}
    first, total = {}, 0
    for start, count in sorted(pieces.items()):
        first[start], total = total, total + count
    # One task a file: each hour has as many tasks as it needs files.
    places = spark.createDataFrame([(h, first[h], pieces[h]) for h in pieces], f"`{hour}` timestamp, first bigint, pieces bigint")
    rows = _rows(spark, path, old)
    spread = rows.join(F.broadcast(places), hour).withColumn("piece", (F.col("first") + F.pmod(F.monotonically_increasing_id(), F.col("pieces"))).cast("int"))
    before = _files(spark, f"{path}-merged", hour).select("file").collect()
    spread.repartitionById(total, "piece").drop("first", "pieces", "piece").write.mode("append").partitionBy(hour).parquet(f"{path}-merged")
    known = spark.createDataFrame(before, "file string")
    new = _files(spark, f"{path}-merged", hour).select("file").join(known, "file", "left_anti").withColumn("replaced", F.lit(False))
    gone = spark.createDataFrame([(f.file, True) for f in old], "file string, replaced boolean")
    kept = listing.join(gone.select("file"), "file", "left_anti")
    kept.unionByName(new).unionByName(gone).coalesce(1).write.parquet(f"{path}-listings/{number}")
    return len(pieces)
