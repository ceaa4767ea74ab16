"""Time expressions that do not depend on the session time zone.

Snapshots carry UTC instants. Days, hours and weekdays are computed from the
epoch microseconds of an instant, so a mart gives the same rows whatever
``spark.sql.session.timeZone`` a caller runs with. All of these stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c) -> Column:
    """ISO-8601 text ('Z' or a numeric offset, 0 to 6 fraction digits) to an instant.

    Text that is not a timestamp gives NULL instead of failing the job.
    """
    return _col(c).try_cast(T.TimestampType())


def epoch_micros(c) -> Column:
    return F.unix_micros(_col(c))


def utc_unix_date(c) -> Column:
    """Days since 1970-01-01 of the instant's UTC calendar date."""
    return F.floor(epoch_micros(c) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_midnight(c) -> Column:
    """The instant of UTC midnight that starts the instant's day."""
    return F.timestamp_micros(utc_unix_date(c).cast("long") * F.lit(MICROS_PER_DAY))


def utc_date(c) -> Column:
    """The instant's UTC calendar date as a DATE."""
    return F.date_from_unix_date(utc_unix_date(c))


def utc_hour(c) -> Column:
    """Hour of day, 0-23, in UTC."""
    return F.pmod(F.floor(epoch_micros(c) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start(c) -> Column:
    """The instant that starts the instant's UTC hour."""
    hours = F.floor(epoch_micros(c) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def utc_day_of_week(c) -> Column:
    """Day of week in UTC with Sunday = 0 ... Saturday = 6.

    1970-01-01 was a Thursday (4).
    """
    return F.pmod(utc_unix_date(c) + F.lit(4), F.lit(7)).cast("int")


def seconds_between(later, earlier) -> Column:
    """later - earlier in seconds, as a double with microsecond precision."""
    return (epoch_micros(later) - epoch_micros(earlier)).cast("double") / F.lit(float(MICROS_PER_SECOND))


def iso_utc_text(c) -> Column:
    """Render an instant as ISO-8601 UTC text with microseconds and a final 'Z'.

    Built from the epoch value, so the session zone plays no part.
    """
    us = epoch_micros(c)
    day = F.date_from_unix_date(F.floor(us / F.lit(MICROS_PER_DAY)).cast("int")).cast("string")
    of_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    sec_of_day = F.floor(of_day / F.lit(MICROS_PER_SECOND))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    hh = two(F.floor(sec_of_day / 3600))
    mm = two(F.floor(F.pmod(sec_of_day, F.lit(3600)) / 60))
    ss = two(F.pmod(sec_of_day, F.lit(60)))
    frac = F.lpad(F.pmod(of_day, F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0")
    text = F.concat(day, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, F.lit("."), frac, F.lit("Z"))
    return F.when(us.isNotNull(), text)


def utc_midnight_micros(as_of: _dt.date | str | None, days_before: int = 0) -> int:
    """Epoch microseconds of UTC midnight ``days_before`` days before ``as_of``, by default today."""
    d = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of or _dt.datetime.now(_dt.timezone.utc).date()
    d = d - _dt.timedelta(days=days_before)
    return (d - _dt.date(1970, 1, 1)).days * MICROS_PER_DAY


def instant_at(micros: int) -> Column:
    """A literal instant from epoch microseconds."""
    return F.timestamp_micros(F.lit(micros))
