"""Time arithmetic on zone-less timestamps (TIMESTAMP_NTZ).

All functions are independent of the session time zone: an NTZ value is read as
UTC wall time and converted through microseconds since the Unix epoch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    """Microseconds from the epoch to an NTZ timestamp, as a long.

    Built from the calendar date and the time of day, which for a zone-less
    timestamp do not depend on the session time zone (a timestamp difference
    would first convert to the session zone and shift across daylight saving).
    """
    t = _col(ts)
    day_micros = F.unix_date(F.to_date(t)).cast("long") * F.lit(86_400_000_000)
    minute_micros = (F.hour(t) * 60 + F.minute(t)).cast("long") * F.lit(60_000_000)
    second_micros = (F.extract(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    return day_micros + minute_micros + second_micros


def epoch_seconds(ts) -> Column:
    """Seconds from the epoch to an NTZ timestamp, as a double."""
    return epoch_micros(ts).cast("double") / F.lit(1_000_000.0)


def from_epoch_micros(micros) -> Column:
    """NTZ timestamp holding the UTC wall time of an epoch microsecond count."""
    return F.timestamp_add("MICROSECOND", _col(micros), _epoch())


def from_epoch_seconds(seconds, tz: str = "UTC") -> Column:
    """NTZ timestamp of epoch seconds (a double) as wall time in ``tz`` (UTC by default).

    Fractions are rounded to the microsecond. Null stays null.
    """
    micros = F.round(_col(seconds) * F.lit(1_000_000.0)).cast("long")
    utc = from_epoch_micros(micros)
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def _width_micros(width: dt.timedelta) -> int:
    micros = (width.days * 86_400 + width.seconds) * 1_000_000 + width.microseconds
    if micros <= 0:
        raise ValueError(f"bucket width must be positive, got {width!r}")
    return micros


def floor_time(ts, width: dt.timedelta) -> Column:
    """Start of the fixed-width bucket holding ``ts``; buckets are anchored at the epoch."""
    w = _width_micros(width)
    m = epoch_micros(ts)
    return from_epoch_micros(m - F.pmod(m, F.lit(w)))


def ceil_time(ts, width: dt.timedelta) -> Column:
    """``ts`` itself when it is on a bucket start, else the next bucket start."""
    w = _width_micros(width)
    m = epoch_micros(ts)
    r = F.pmod(m, F.lit(w))
    return from_epoch_micros(F.when(r == 0, m).otherwise(m - r + F.lit(w)))


def width_micros(width: dt.timedelta) -> int:
    """Bucket width in microseconds, validated positive."""
    return _width_micros(width)
