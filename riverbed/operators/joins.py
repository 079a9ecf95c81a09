"""Joins: equi-joins on renamed keys, stream enrichment, interval, bag and
table joins, and the latitude-band proximity join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.geo import haversine_km, latitude_band_deg
from riverbed.streaming.counted_pairs import counted_pairs


# Copies that one step of a repetition produces from one row.
REPEAT_BLOCK = 1000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame
    is returned unhinted and the planner chooses (a shuffled join, or a
    broadcast that adaptive execution picks from the real size).
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_time: str, right_time: str, within: str,
                  watermark: str | None = None) -> DataFrame:
    """Pairs with equal keys whose times are at most ``within`` apart, either way.

    Bounds are inclusive. Two streams need a ``watermark``: how late a record may
    arrive. State older than that is released, and pairs of later records are lost.
    """
    if left.isStreaming and right.isStreaming:
        if not watermark:
            raise ValueError("joining two streams needs a watermark: how late a record may arrive")
        left = left.withWatermark(left_time, watermark)
        right = right.withWatermark(right_time, watermark)
    span = F.expr(f"INTERVAL {within}")
    cond = ((left[left_key] == right[right_key])
            & (right[right_time] >= left[left_time] - span)
            & (right[right_time] <= left[left_time] + span))
    return left.join(right, cond, "inner")


def bag_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
             right_cols: list[str]) -> DataFrame:
    """Inner join keeping every copy on both sides (bag semantics).

    Batch: identical right rows are first counted per key (a partial
    aggregate), the left side joins the distinct variants, and each joined row
    is repeated by its count. The shuffle carries distinct right variants
    instead of every copy, and the repetition happens where the left row lives,
    so a key with n rows on each side never makes one task hold n x n pairs
    before output (adaptive execution also splits a skewed left partition).

    Two streams: equal records are counted in the state of their key, see
    :mod:`riverbed.streaming.counted_pairs`. One stream: a plain join.
    """
    if left.isStreaming and right.isStreaming:
        return _repeated(counted_pairs(left, right.select(*right_cols), left_key, right_key))
    if left.isStreaming or right.isStreaming:
        return left.join(right, left[left_key] == right[right_key], "inner")
    variants = (right.where(F.col(right_key).isNotNull())
                     .groupBy(*right_cols).agg(F.count(F.lit(1)).alias("_copies")))
    return _repeated(left.join(variants, left[left_key] == variants[right_key], "inner"))


def _repeated(joined: DataFrame) -> DataFrame:
    """Each row as often as its ``_copies`` say."""
    # Repeated in two steps, so that no row holds an array as long as its count.
    blocks = F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / REPEAT_BLOCK).cast("bigint"))
    here = F.least(F.lit(REPEAT_BLOCK), F.col("_copies") - F.col("_block") * REPEAT_BLOCK).cast("int")
    return (joined.withColumn("_block", F.explode(blocks))
                  .withColumn("_rep", F.explode(F.array_repeat(F.lit(True), here)))
                  .drop("_copies", "_block", "_rep"))


def table_table_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Inner join of two current tables (each from ``latest_by_key``)."""
    return left.join(right, on, "inner")


def _lon_cells(band: Column, band_deg: float, reach_rad: float) -> Column:
    """Number of longitude cells of a latitude band: each cell is at least as
    wide as the longitude span of a circle of angular radius ``reach_rad``
    centred anywhere in the band, and a band whose circles can reach a pole
    is one cell."""
    import math
    edge = F.greatest(F.abs(band * band_deg), F.abs((band + 1) * band_deg))
    cos_edge = F.cos(F.radians(F.least(edge, F.lit(90.0))))
    span = F.degrees(F.asin(F.lit(math.sin(reach_rad)) / cos_edge)) * F.lit(1 + 1e-9)
    return F.when(cos_edge <= F.lit(math.sin(reach_rad)), F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.floor(F.lit(360.0) / span).cast("int")))


def _lon_cell(lon: Column, cells: Column) -> Column:
    return F.pmod(F.floor((lon + F.lit(180.0)) / (F.lit(360.0) / cells)).cast("int"), cells)


def radius_join(points: DataFrame, centers: DataFrame, km: float,
                point_lat: str = "lat", point_lon: str = "lon",
                center_lat: str = "center_lat", center_lon: str = "center_lon",
                centers_max_rows: int | None = None) -> DataFrame:
    """All (center, point) pairs strictly nearer than ``km`` (rounded distance).

    An equi-join on grid cells replaces comparing every pair. Latitude bands
    are ``latitude_band_deg(km)`` high; each band is cut into longitude cells
    at least as wide as the longitude span of a ``km`` circle at the band's
    highest latitude (one cell when such a circle can reach the pole), and
    cells wrap at the date line. A point is keyed by its own (band, cell); a
    center by the cells around it in its own and both neighbouring bands, so
    no pair within the distance is missed anywhere on the globe. The exact
    haversine test then filters the candidates. Points with a null coordinate
    never match.

    The output has ``distance_km`` plus all columns of both sides. With
    ``centers_max_rows`` the centers are broadcast after a size check, so the
    point side is never shuffled; otherwise both sides shuffle on the cell and
    adaptive execution splits a crowded cell.
    """
    from riverbed.functions.geo import EARTH_RADIUS_KM
    band_deg = latitude_band_deg(km)
    reach = (km + 0.005) / EARTH_RADIUS_KM
    pts = points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull())
    pband = F.floor(F.col(point_lat) / F.lit(band_deg)).cast("bigint")
    pts = (pts.withColumn("_band", pband)
              .withColumn("_cell", _lon_cell(F.col(point_lon), _lon_cells(pband, band_deg, reach))))
    cband = F.floor(F.col(center_lat) / F.lit(band_deg)).cast("bigint")
    ctr = centers.withColumn("_band", F.explode(F.sequence(cband - 1, cband + 1)))
    cells = _lon_cells(F.col("_band"), band_deg, reach)
    own = _lon_cell(F.col(center_lon), cells)
    around = F.array_distinct(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)),
                                          lambda d: F.pmod(own + d, cells)))
    ctr = ctr.withColumn("_cell", F.explode(around))
    if centers_max_rows:
        ctr = bounded_broadcast(ctr, 9 * centers_max_rows)
    dist = haversine_km(center_lat, center_lon, point_lat, point_lon)
    return (pts.join(ctr, ["_band", "_cell"], "inner")
               .withColumn("distance_km", dist)
               .where(F.col("distance_km") < F.lit(km))
               .drop("_band", "_cell"))


def within_radius(points: DataFrame, lat0: float, lon0: float, km: float,
                  lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Points strictly nearer than ``km`` to one position, with ``distance_km``.

    The rounded distance is tested, as the distance is reported."""
    dist = haversine_km(F.lit(lat0), F.lit(lon0), lat, lon)
    return (points.withColumn("distance_km", dist)
                  .where(F.col("distance_km") < F.lit(km)))


