"""Time parsing and calendar parts, all computed in UTC.

Calendar parts come from epoch arithmetic rather than ``hour()`` or
``weekday()`` so that they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 with an optional fraction of up to six digits and a 'Z' or +hh:mm offset.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# RFC 1123 after its weekday prefix, e.g. '03 May 2024 14:22:05 GMT'.
RFC1123_BODY_PATTERN = "dd MMM yyyy HH:mm:ss z"
RFC1123_SHAPE = r"^[A-Z][a-z]{2}, (\d{2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2} GMT)$"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def parse_instant(text: Column) -> Column:
    """Parse exported time text to a UTC instant.

    Accepts ISO 8601 with 'Z' or a numeric offset, and RFC 1123 with the GMT
    zone. Anything else (blank, junk, naive times, impossible dates) is NULL.
    The weekday prefix of RFC 1123 is checked for shape only.
    """
    # +hhmm and +hh are offsets as well
    full = F.regexp_replace(F.regexp_replace(text, r"(T.*[+-]\d\d)$", "$1:00"), r"(T.*[+-]\d\d)(\d\d)$", "$1:$2")
    iso = F.try_to_timestamp(full, F.lit(ISO_INSTANT_PATTERN))
    rfc_body = F.regexp_extract(text, RFC1123_SHAPE, 1)
    rfc = F.try_to_timestamp(F.nullif(rfc_body, F.lit("")), F.lit(RFC1123_BODY_PATTERN))
    return F.coalesce(iso, rfc)


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 of an instant in UTC."""
    return F.pmod(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """Day of week of an instant in UTC, Monday 0 (1970-01-01 was a Thursday)."""
    return F.pmod(F.floor(F.unix_micros(ts) / MICROS_PER_DAY) + 3, F.lit(7)).cast("int")


def weekend_flag(day_of_week: Column) -> Column:
    """1 for Saturday and Sunday (day_of_week >= 5), else 0; NULL stays NULL."""
    return F.when(day_of_week.isNotNull(), (day_of_week >= 5).cast("int"))


def hour_floor(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def calendar_columns(ts: Column, time_zone: str | Column | None = None) -> dict[str, Column]:
    """hour_of_day, day_of_week (Monday 0) and is_weekend of ``ts``, in UTC or in
    ``time_zone`` (a zone name, or a column of names such as a site's zone;
    a NULL zone counts as UTC). The wall-clock shift is done by
    ``from_utc_timestamp``, then parts come from epoch arithmetic, so the
    session time zone never enters."""
    if time_zone is not None:
        zone = time_zone if isinstance(time_zone, Column) else F.lit(time_zone)
        ts = F.from_utc_timestamp(ts, F.coalesce(zone, F.lit("UTC")))
    dow = utc_weekday(ts)
    return {
        "hour_of_day": utc_hour(ts),
        "day_of_week": dow,
        "is_weekend": weekend_flag(dow),
    }


def clock_instant(year: Column, month: Column, day: Column, hour: Column, minute: Column,
                  second: Column) -> Column:
    """Timestamp of six clock parts read as UTC; NULL when they form no valid time."""
    return F.try_make_timestamp(year, month, day, hour, minute, second.cast("decimal(16,6)"),
                                F.lit("UTC"))
