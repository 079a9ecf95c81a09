"""Removal of boilerplate lines: lines that many different sites carry.

A line's spread is its number of distinct sites. It is estimated for all lines
with HyperLogLog sketches, which merge while they are aggregated; only lines
whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.heavy_keys import join_totals
from riverbed.session import work_path


def line_hash(line: Column) -> Column:
    """Identifies a line apart from white space around it; null for a blank line."""
    return F.when(F.trim(line) != "", F.xxhash64(F.trim(line)))


def _lines(text: Column) -> Column:
    return F.split(F.regexp_replace(text, "\r\n?", "\n"), "\n")


def widespread_lines(lines: DataFrame, min_sites: int, sketch_bits: int = 8) -> DataFrame:
    """``line, first_id, rows`` of lines found on at least ``min_sites`` sites, as a stored table.

    ``lines`` has ``line`` (a hash), ``site`` and ``doc_id``; ``first_id`` is the
    smallest ``doc_id`` with the line, ``rows`` how many there are. Null sites don't count.
    """
    path = work_path(lines.sparkSession, "line-spread")
    error = 3 * 1.04 / math.sqrt(1 << sketch_bits)
    spread = (lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(sketch_bits)).alias("sites"), F.min("doc_id").alias("first_id"), F.count("*").alias("rows"))
              .withColumn("estimate", F.hll_sketch_estimate("sites")).where(F.col("estimate") >= math.floor(min_sites * (1 - error)))
              .select("line", "first_id", "rows", (F.col("estimate") > math.ceil(min_sites * (1 + error))).alias("clear")))
    spread.write.parquet(f"{path}/estimated")
    spread = lines.sparkSession.read.parquet(f"{path}/estimated")
    counted = (join_totals(lines, spread.where("not clear"), ["line"], "rows").groupBy("line", "first_id", "rows")
               .agg(F.count_distinct("site").alias("exact")).where(F.col("exact") >= min_sites))
    spread.where("clear").drop("clear").unionAll(counted.drop("exact")).write.parquet(f"{path}/counted")
    return lines.sparkSession.read.parquet(f"{path}/counted")


def without_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 4, removed: str | None = None) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``.

    The document with the smallest ``doc_id`` keeps its copy of the line, so no
    line vanishes from the corpus. Every row stays, even if its text becomes
    empty; ``removed`` names an extra column for the number of lines taken out.
    Null texts and blank lines stay as they are, rows without a ``doc_id`` count
    towards the spread but are not changed, and rows that share a ``doc_id`` are
    one document.
    """
    spark = docs.sparkSession
    path = work_path(spark, "line-hashes")
    hashes = F.array_compact(F.transform(_lines(F.col("text")), line_hash))
    docs.select("doc_id", F.col(site).cast("string").alias("site"), F.explode(F.array_distinct(hashes)).alias("line")).write.parquet(path)
    lines = spark.read.parquet(path)
    spread = widespread_lines(lines, min_sites)
    drop = (join_totals(lines, spread, ["line"], "rows").where(F.col("doc_id") != F.col("first_id"))
            .groupBy("doc_id").agg(F.collect_set("line").alias("drop")))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    kept = F.filter(_lines(F.col("row.text")), lambda line: ~F.coalesce(F.array_contains("drop", line_hash(line)), F.lit(False)))
    joined = rows.join(drop, "doc_id", "left").withColumn("kept", F.when(F.col("drop").isNotNull(), kept))
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(F.array_join("kept", "\n"))
    columns = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    if removed:
        columns.append(F.coalesce(F.size(_lines(F.col("row.text"))) - F.when(F.col("kept").isNotNull(), F.size("kept")), F.lit(0)).cast("bigint").alias(removed))
    return joined.select(*columns)
