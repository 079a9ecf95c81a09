"""Great-circle distance."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used by the haversine formula, in kilometres.
EARTH_RADIUS_KM = 6371.0


def _c(col) -> Column:
    if isinstance(col, (int, float)):
        return F.lit(float(col))
    return F.col(col) if isinstance(col, str) else col


def haversine_km(lat1, lon1, lat2, lon2, decimals: int | None = 2) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km.

    Rounded half-up to ``decimals`` (None keeps full precision). The haversine
    term is clamped to [0, 1] against rounding drift near antipodes.
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # greatest/least would skip a null term; a null coordinate must stay null.
    a = F.when(a < 0.0, F.lit(0.0)).when(a > 1.0, F.lit(1.0)).otherwise(a)
    d = F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(1 - a))
    return F.round(d, decimals) if decimals is not None else d


def latitude_band_deg(km: float, slack_km: float = 0.005) -> float:
    """Height in degrees of latitude bands such that two points nearer than
    ``km`` (after rounding to 0.01 km) lie in the same or adjacent bands."""
    return math.degrees((km + slack_km) / EARTH_RADIUS_KM)
