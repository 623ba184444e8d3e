"""Time handling that never depends on ``spark.sql.session.timeZone``.

Instants are ``TimestampType``. Wall clocks are ``TimestampNTZType`` derived
from the instant's epoch microseconds, so the session zone plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EASTERN = "America/New_York"

# An instant is yyyy-MM-dd, 'T' or one space, HH:mm:ss, then 'Z', +HH:MM,
# -HH:MM or nothing (meaning UTC).
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?\z"



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text: Column | str) -> Column:
    """Parse ISO-8601 text to an instant; anything else, or an impossible date, is null.

    Text matching the pattern is rewritten to ``yyyy-MM-ddTHH:mm:ss`` plus an
    explicit zone (``Z`` when none is given) and cast to a timestamp, which
    rejects impossible dates and times; with the zone written out, the session
    time zone plays no part.
    """
    s = _col(text)
    suffix = F.coalesce(F.nullif(F.substring(s, 20, 6), F.lit("")), F.lit("Z"))
    canonical = F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 8), suffix)
    return F.when(s.rlike(ISO_INSTANT), canonical.try_cast("timestamp"))


def utc_wall_clock(instant: Column | str) -> Column:
    """UTC wall clock of an instant, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), _epoch_ntz())


def _zone_shifted_micros(instant: Column | str, zone: str) -> Column:
    """Epoch microseconds of the zone's wall clock read as if it were UTC.

    ``from_utc_timestamp`` stores exactly this value, whatever the session
    zone; only its display depends on the session, and it is never displayed.
    """
    return F.unix_micros(F.from_utc_timestamp(_col(instant), zone))


def local_wall_clock(instant: Column | str, zone: str = EASTERN) -> Column:
    """Wall clock in ``zone`` at an instant, as ``TIMESTAMP_NTZ``, daylight saving included."""
    return F.timestamp_add("MICROSECOND", _zone_shifted_micros(instant, zone), _epoch_ntz())


def offset_minutes(instant: Column | str, zone: str = EASTERN) -> Column:
    """Local minus UTC in minutes at the instant (-300 or -240 for US Eastern)."""
    diff = _zone_shifted_micros(instant, zone) - F.unix_micros(_col(instant))
    return (diff / F.lit(60_000_000)).cast("int")


def format_offset(minutes: Column) -> Column:
    """Minutes east of UTC as ``+HH:MM`` / ``-HH:MM``."""
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(minutes)
    return F.concat(
        sign,
        F.lpad(F.floor(mag / 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((mag % 60).cast("string"), 2, "0"),
    )


def wall_clock_text(wall: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a ``TIMESTAMP_NTZ`` with whole seconds."""
    return wall.cast("string")


def local_label(instant: Column | str, zone: str = EASTERN) -> Column:
    """Local wall clock followed by its offset, as in ``2026-03-15 05:30:00-04:00``."""
    return F.concat(
        wall_clock_text(local_wall_clock(instant, zone)), format_offset(offset_minutes(instant, zone))
    )


def localize_text(text: Column | str, zone: str = EASTERN) -> Column:
    """Raw ISO text to its labelled local time; null when the text is not an instant."""
    return local_label(parse_utc(text), zone)


def month_of_label(label: Column | str) -> Column:
    """Reporting month ``yyyy-MM``: the first seven characters of a local label."""
    return F.substring(_col(label), 1, 7)


def utc_month(instant: Column | str) -> Column:
    return F.substring(wall_clock_text(utc_wall_clock(instant)), 1, 7)


def local_month(instant: Column | str, zone: str = EASTERN) -> Column:
    return F.substring(wall_clock_text(local_wall_clock(instant, zone)), 1, 7)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed minutes between two instants (not between wall clocks), as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(60_000_000.0)


def local_midnight(day: Column | str, zone: str = EASTERN) -> Column:
    """Instant at which a calendar day begins in ``zone``."""
    return F.to_utc_timestamp(F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * 86_400), zone)


def local_day(instant: Column | str, zone: str = EASTERN) -> Column:
    """Calendar day in ``zone`` at an instant."""
    return local_wall_clock(instant, zone).cast("date")
