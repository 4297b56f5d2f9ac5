"""Time rules on epoch-millisecond columns.

Every expression here is independent of ``spark.sql.session.timeZone``:
instants stay epoch milliseconds, and a zone's wall clock is reached with
``from_utc_timestamp`` / ``to_utc_timestamp`` and read back as epoch
milliseconds, which never consults the session zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000

NEW_YORK = "America/New_York"


# Milliseconds of the years 1 to 9999, the times that have a calendar day.
FIRST_MS, LAST_MS = -719162 * DAY_MS, 2932897 * DAY_MS - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ms) -> Column:
    """UTC calendar date of epoch milliseconds; 0 gives 1970-01-01. Null outside the years 1 to 9999."""
    day = F.floor(_col(ms) / DAY_MS)
    return F.when(day.between(-719162, 2932896), F.date_from_unix_date(day.try_cast("int")))


def timestamp_to_ms(ts) -> Column:
    """A TIMESTAMP as epoch milliseconds, microseconds truncated."""
    return F.unix_millis(_col(ts))


def epoch_seconds_to_ms(seconds) -> Column:
    """Fractional epoch seconds (a decimal) to epoch milliseconds, floored exactly; null beyond 64 bits."""
    return F.floor(F.try_multiply(_col(seconds), F.lit(1000))).try_cast("bigint")


def local_wallclock_ms(ms, tz: str = NEW_YORK) -> Column:
    """The wall-clock time in ``tz`` of epoch milliseconds, written as epoch milliseconds.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant, daylight saving included; reading the result back as epoch
    milliseconds gives the local clock's digits, whatever the session zone.
    Null outside the years 1 to 9999.
    """
    dated = F.when(_col(ms).between(FIRST_MS, LAST_MS), _col(ms))
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(dated), tz))


def local_day(ms, tz: str = NEW_YORK) -> Column:
    """The local calendar day in ``tz`` of epoch milliseconds, as days since 1970-01-01."""
    return F.floor(local_wallclock_ms(ms, tz) / DAY_MS).cast("bigint")


def local_time_on_day_ms(day, hour: int, tz: str = NEW_YORK) -> Column:
    """Epoch milliseconds of ``hour``:00 local time in ``tz`` on ``day`` (days since 1970-01-01)."""
    wall = F.timestamp_millis(_col(day) * DAY_MS + hour * HOUR_MS)
    return F.unix_millis(F.to_utc_timestamp(wall, tz))


def previous_day_cutoff_ms(ms, tz: str = NEW_YORK, hour: int = 17) -> Column:
    """``hour``:00 local time in ``tz`` on the calendar day before the local date of ``ms``.

    With the defaults this is 5 PM New York of the previous day, daylight saving
    applied; ``tz='UTC', hour=21`` gives 21:00 UTC of the previous UTC day. There
    is no weekend logic.
    """
    return local_time_on_day_ms(local_day(ms, tz) - 1, hour, tz)


def coded_cutoff_ms(ms) -> Column:
    """21:00 UTC on the UTC day before ``ms``: the cutoff as the scheduled jobs compute it."""
    return (F.floor(_col(ms) / DAY_MS) - 1) * DAY_MS + 21 * HOUR_MS


def refresh_due(ms) -> Column:
    """The coded refresh gate: true when the UTC hour is 21 or the UTC minute is 0."""
    m = _col(ms)
    hour = F.floor(F.pmod(m, F.lit(DAY_MS)) / HOUR_MS)
    minute = F.floor(F.pmod(m, F.lit(HOUR_MS)) / MINUTE_MS)
    return (hour == 21) | (minute == 0)
