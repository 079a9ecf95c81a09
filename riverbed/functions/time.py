"""Time expressions: epoch milliseconds, parsing, truncation and decades.

Everything is computed on the epoch scale, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ms(ts) -> Column:
    """Milliseconds since the Unix epoch of a timestamp."""
    return F.unix_millis(_c(ts))


def parse_event_time(text, fmt: str = "MMM d, yyyy h:mm:ss a") -> Column:
    """Epoch milliseconds of a formatted UTC time, null when it does not fit.

    The default pattern reads ``Oct 27, 2014 10:00:00 PM``; one-letter day and
    hour fields accept one or two digits. The text is pinned to UTC by an
    explicit offset, so the session time zone plays no part.
    """
    pinned = F.concat(_c(text), F.lit(" +0000"))
    return F.unix_millis(F.try_to_timestamp(pinned, F.lit(fmt + " Z")))


def truncate_seconds(ts, seconds: int) -> Column:
    """A timestamp rounded down to a multiple of ``seconds`` since the epoch."""
    step = seconds * US_PER_SECOND
    us = F.unix_micros(_c(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def decade(year) -> Column:
    """The decade of a year: 1987 -> 1980 (floor, also for negative years)."""
    y = _c(year).cast("bigint")
    return y - F.pmod(y, F.lit(10))


def time_bucket(ts, seconds: int) -> Column:
    """Index of the ``seconds``-wide epoch-aligned bucket holding ``ts``."""
    return F.floor(F.unix_micros(_c(ts)) / F.lit(seconds * US_PER_SECOND)).cast("bigint")
