"""Time column functions pinned to UTC, whatever the session time zone.

Payload times carry no zone and are UTC by convention; archives, keys and
reports render UTC text. Parsing appends an explicit ``+0000`` so the
instant never depends on ``spark.sql.session.timeZone``; rendering shifts
by the session zone first so the printed wall clock is UTC.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_utc(text: Column, fmt: str) -> Column:
    """Parse zone-less ``text`` strictly with ``fmt`` as a UTC instant.

    Unpadded fields, impossible dates (``2026/02/30``), leading or trailing
    characters and NULL all give NULL, never an error.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))


def parse_zoned(text: Column, fmt: str) -> Column:
    """Parse ``text`` that carries its own zone offset (``fmt`` ends in ``Z``)."""
    return F.try_to_timestamp(text, F.lit(fmt))


def utc_wall(ts: Column) -> Column:
    """Timestamp whose session-zone wall clock equals the UTC wall clock of ``ts``."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def format_utc(ts: Column, fmt: str) -> Column:
    """Render instant ``ts`` as UTC text with ``fmt``."""
    return F.date_format(utc_wall(ts), fmt)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of instant ``ts``."""
    return F.to_date(utc_wall(ts))


def floor_seconds(ts: Column, seconds: int) -> Column:
    """Instant ``ts`` truncated to a multiple of ``seconds`` on the epoch grid."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return floor_seconds(ts, 3600)


def utc_minute(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return floor_seconds(ts, 60)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
