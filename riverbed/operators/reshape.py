"""Reshaping: struct access, unpivot, expansion, routing, unions,
ordering, limits and fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def flatten_struct(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """Lift the fields of struct ``col`` to top-level columns."""
    fields = df.schema[col].dataType.fieldNames()
    others = [F.col(f"`{c}`") for c in df.columns if c != col]
    return df.select(*others, *[F.col(f"{col}.`{f}`").alias(prefix + f) for f in fields])


def filter_like(df: DataFrame, col: str, patterns: list[str]) -> DataFrame:
    """Rows whose ``col`` matches any SQL LIKE pattern (``%`` any run, ``_`` one
    character, case-sensitive); null never matches."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.coalesce(F.col(col).like(p), F.lit(False))
    return df.where(cond)


def parse_count(cell) -> Column:
    """A text cell trimmed of spaces and read as a decimal integer; null if it is none."""
    text = F.trim(F.col(cell) if isinstance(cell, str) else cell)
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("bigint"))


def unpivot_counts(df: DataFrame, id_cols: list[str], name: str = "partido",
                   value: str = "votos", value_cols: list[str] | None = None) -> DataFrame:
    """Every non-id column -> one (name, value) row; keep counts above 0.

    Cells are text: trimmed of spaces and read as a decimal integer; empty or
    non-integer cells (``n/d``, ``1.234``) give no row.
    """
    value_cols = value_cols or [c for c in df.columns if c not in id_cols]
    long = df.unpivot(id_cols, value_cols, name, "_raw")
    return long.withColumn(value, parse_count("_raw")).where(F.col(value) > 0).drop("_raw")


def expand_counts(df: DataFrame, count_col: str, seq_name: str = "seq",
                  chunk: int = 100_000) -> DataFrame:
    """A row with count n -> n rows numbered 1..n (none when n <= 0).

    Large counts are first cut into chunks of ``chunk`` numbers and the chunks
    are spread over tasks before the final explode, so one huge count is not
    generated by a single task.
    """
    n = F.col(count_col)
    chunks = (df.where(n > 0)
                .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk)
                                                           .cast("bigint")))))
    chunks = chunks.repartition("_chunk", *[c for c in df.columns if c != count_col])
    lo = (F.col("_chunk") * chunk + 1).cast("bigint")
    hi = F.least(n.cast("bigint"), (F.col("_chunk") + 1) * chunk).cast("bigint")
    return (chunks.withColumn(seq_name, F.explode(F.sequence(lo, hi)))
                  .drop("_chunk", count_col))


def route_partition(key: Column, n: int) -> Column:
    """Output partition from the key's first character read as a hex digit,
    modulo ``n``. A null or empty key, or one starting with a non-hex
    character, goes to partition 0."""
    first = F.lower(F.substring(key, 1, 1))
    digit = F.instr(F.lit("0123456789abcdef"), first) - 1
    return F.when(first.rlike("^[0-9a-f]$"), F.pmod(digit, F.lit(n))).otherwise(F.lit(0)).cast("int")


def tagged_union(frames: dict[str, DataFrame], label: str = "src") -> DataFrame:
    """Merge frames with the same columns into one, adding their label as a
    column. Duplicates are kept (a UNION ALL)."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(label, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (make it total) with ``rank`` 1..k.

    Planned as a per-task top-k followed by a merge of k rows per task, never a
    global sort of the input."""
    first = df.orderBy(*order).limit(k)
    return first.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_records(df: DataFrame, n: int, keys: list[str]) -> DataFrame:
    """``n`` rows that differ in ``keys`` (all, if fewer), without reading the whole input.

    A few rows are taken and their copies dropped; more are taken only while
    fewer than ``n`` remain. ``n`` is meant for display: the rows pass through
    Spark's driver."""
    taken = n
    while True:
        rows = df.take(taken)
        found = list({tuple(r[k] for k in keys): r for r in rows}.values())
        if len(found) >= n or len(rows) < taken:
            return df.sparkSession.createDataFrame(found[:n], df.schema)
        taken *= 4


def fan_out(df: DataFrame, routes: dict[str, Column], keep: list[str] | None = None,
            route: str = "route", value: str = "value") -> DataFrame:
    """One input row -> one row per route whose value is not null, for a single
    sink that publishes each ``route`` to its own topic."""
    entries = F.array(*[F.struct(F.lit(r).alias(route), v.alias(value)) for r, v in routes.items()])
    return (df.select(*(keep or []), F.explode(entries).alias("_r"))
              .where(F.col(f"_r.{value}").isNotNull())
              .select(*(keep or []), f"_r.{route}", f"_r.{value}"))


def rekey(df: DataFrame, key: Column | str, partitions: int | None = None) -> DataFrame:
    """Take the record key from a column (as text). ``partitions`` only
    shapes the output files or topic partitions; joins and aggregations
    partition by their own keys without it."""
    k = F.col(key) if isinstance(key, str) else key
    out = df.withColumn("key", k.cast("string"))
    return out.repartition(partitions, "key") if partitions else out
