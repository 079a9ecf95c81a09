"""Event-time windows: tumbling, hopping and sliding aggregates, closed-window
reports, window lookups and watermark-bounded revisions.

Windows are half-open ``[start, end)`` and aligned to the Unix epoch; bounds are
reported as epoch milliseconds. Overlapping windows are made of panes as long as the
slide: rows are summed up once per pane, and the panes into windows, so no row is
copied into each window it falls in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.operators.aggregates import running_max_before


SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86_400}


def seconds_of(length: str) -> int:
    """The seconds in a length of time such as ``10 seconds``."""
    number, unit = length.split()
    return int(number) * SECONDS[unit.removesuffix("s")]


def panes(df: DataFrame, ts: str, slide: str, keys: list[str], sums: dict[str, Column], watermark: str | None = None) -> DataFrame:
    """``sums``, aggregates that can be added up, per ``pane_start`` and ``keys``.

    On a stream this is the whole state of overlapping windows: store it with
    :func:`riverbed.streaming.run.append_changelog`, and readers make windows of it."""
    if watermark and df.isStreaming:
        df = df.withWatermark(ts, watermark)
    return (df.groupBy(F.window(ts, slide).alias("_pane"), *keys).agg(*[c.alias(name) for name, c in sums.items()])
              .withColumn("pane_start", F.col("_pane.start")).drop("_pane"))


def windows_of_panes(pane_sums: DataFrame, size: str, slide: str, keys: list[str], sums: list[str]) -> DataFrame:
    """Overlapping windows from what :func:`panes` returns. ``size`` is a multiple of ``slide``."""
    if seconds_of(size) % seconds_of(slide):
        raise ValueError("a window must hold whole panes")
    return _with_bounds(pane_sums.groupBy(F.window("pane_start", size, slide).alias("_w"), *keys).agg(*[F.sum(name).alias(name) for name in sums]))


def _with_bounds(grouped: DataFrame) -> DataFrame:
    return (grouped.withColumn("window_start", F.unix_millis(F.col("_w.start")))
                   .withColumn("window_end", F.unix_millis(F.col("_w.end")))
                   .drop("_w"))


def windowed(df: DataFrame, ts: str, size: str, keys: list[str], sums: dict[str, Column],
             slide: str | None = None, watermark: str | None = None) -> DataFrame:
    """``sums``, aggregates that can be added up, per event-time window and ``keys``; bounds in epoch ms.

    ``watermark`` bounds streaming state (rows later than it are dropped);
    batch runs ignore it. A stream can't add up panes in complete or update mode, so
    there rows are copied into their windows; :func:`panes` avoids that.
    """
    if slide and not df.isStreaming and seconds_of(size) % seconds_of(slide) == 0:
        return windows_of_panes(panes(df, ts, slide, keys, sums), size, slide, keys, list(sums))
    if watermark and df.isStreaming:
        df = df.withWatermark(ts, watermark)
    window = F.window(ts, size, slide) if slide else F.window(ts, size)
    return _with_bounds(df.groupBy(window.alias("_w"), *keys).agg(*[c.alias(name) for name, c in sums.items()]))


def window_count(df: DataFrame, ts: str, size: str, keys: list[str], name: str = "count",
                 slide: str | None = None, more_than: int | None = None,
                 watermark: str | None = None) -> DataFrame:
    """Rows per window and key; optionally only groups with more than
    ``more_than`` rows (a HAVING)."""
    out = windowed(df, ts, size, keys, {name: F.count(F.lit(1))}, slide, watermark)
    if more_than is not None:
        out = out.where(F.col(name) > F.lit(more_than))
    return out


def window_average(df: DataFrame, ts: str, size: str, key: str, value: str,
                   slide: str | None = None, watermark: str | None = None,
                   avg_name: str = "avg_price", count_name: str = "num_houses") -> DataFrame:
    """Mean and non-null count of ``value`` per window and key (tumbling when
    ``slide`` is None, hopping otherwise). The mean is null when the count is 0."""
    out = windowed(df, ts, size, [key],
                   {"_sum": F.sum(value), count_name: F.count(value)},
                   slide, watermark)
    return out.select(key, "window_start", "window_end",
                      F.try_divide(F.col("_sum"), F.col(count_name)).alias(avg_name), count_name)


def closed_windows(windows: DataFrame, latest_time: Column) -> DataFrame:
    """Windows whose end is at or before ``latest_time`` (epoch ms), i.e. those a
    later window has begun after. The newest, still open window is withheld.
    On a stream the same report is a watermark plus append mode."""
    return windows.where(F.col("window_end") <= latest_time)


def window_lookup(windows: DataFrame, at_ms: int, mode: str = "containing") -> DataFrame:
    """Windows containing instant ``at_ms`` strictly, ending at it, or ending
    before it."""
    t = F.lit(at_ms).cast("bigint")
    if mode == "containing":
        cond = (F.col("window_start") < t) & (t < F.col("window_end"))
    elif mode == "ending":
        cond = F.col("window_end") == t
    elif mode == "before":
        cond = F.col("window_end") < t
    else:
        raise ValueError("mode must be 'containing', 'ending' or 'before'")
    return windows.where(cond)


def late_tolerant_records(df: DataFrame, ts: str, lateness_seconds: int | None,
                          group: str = "partition", order: str = "offset") -> DataFrame:
    """Records a watermark of ``lateness_seconds`` would still accept.

    Arrival order is ``order`` within each ``group`` (a topic partition); the
    watermark before a record is the greatest earlier event time of its group
    minus the lateness, and a record older than it is dropped. ``None`` keeps
    everything. Adds ``_max_before`` (epoch us) for callers that count
    revisions.
    """
    tagged = running_max_before(df.withColumn("_us", F.unix_micros(ts)), "_us", group, order)
    if lateness_seconds is None:
        return tagged
    limit = F.col("_max_before") - F.lit(lateness_seconds * 1_000_000)
    return tagged.where(F.col("_max_before").isNull() | (F.col("_us") >= limit))
