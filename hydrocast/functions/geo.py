"""Column expressions for cast times and positions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrocast.functions.text import finite_or_null

EARTH_RADIUS_KM = 6371.0


def cast_time(year: Column, month: Column, day: Column, hour: Column, minute: Column) -> Column:
    """Zone-less cast time: the calendar date plus hours and minutes as durations.

    Clock values past the hour or day roll forward (``24 60`` is 01:00 the next
    day). An impossible date gives NULL.
    """
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return midnight + F.make_dt_interval(F.lit(0), hour, minute, F.lit(0))


def is_real_date(year: Column, month: Column, day: Column) -> Column:
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).isNotNull()


def decimal_coordinate(degrees: Column, minutes: Column, positive: Column, signed: bool = False) -> Column:
    """Degrees and minutes to decimal degrees.

    ``positive`` is true when the hemisphere letter is the positive one (N or
    E). By default the sign applies to the minutes only, as the survey's
    existing tables were built: any other letter, or none, subtracts the
    minutes, so 42 30.0 S gives 41.5. With ``signed=True`` the whole value is
    negated when the hemisphere field holds anything but the positive letter
    (42 30.0 S gives -42.5), and a missing field leaves the value positive.
    Non-finite results are NULL.
    """
    if signed:
        magnitude = degrees + minutes / 60.0
        return finite_or_null(F.when(positive.isNotNull() & ~positive, -magnitude).otherwise(magnitude))
    sign = F.when(positive, F.lit(1.0)).otherwise(F.lit(-1.0))
    return finite_or_null(degrees + minutes / 60.0 * sign)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371.0 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


EPOCH = "1970-01-01 00:00:00"


def micros_between(earlier: Column, later: Column) -> Column:
    """Microseconds from one zone-less timestamp to another (no time zone involved)."""
    return F.timestamp_diff("MICROSECOND", earlier, later)


def epoch_micros(ts: Column) -> Column:
    return micros_between(F.lit(EPOCH).cast("timestamp_ntz"), ts)


def days_since_epoch(ts: Column) -> Column:
    """Fractional days from 1970-01-01 00:00 to a zone-less timestamp."""
    return epoch_micros(ts) / 86_400_000_000.0


def hours_between(earlier: Column, later: Column) -> Column:
    """Hours from one zone-less timestamp to another, as a double."""
    return micros_between(earlier, later) / 3_600_000_000.0


def days_between(earlier: Column, later: Column) -> Column:
    """Days from one zone-less timestamp to another, as a double."""
    return micros_between(earlier, later) / 86_400_000_000.0


TWO_PI = 2.0 * math.pi
