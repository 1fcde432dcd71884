"""Time columns: parsing zone-tagged text, UTC calendar parts and flooring.

All of these are built-in Spark expressions and give the same answer in any session
time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: date, 'T' or space, time, optional fraction of 1 to 6 digits, then
# 'Z', a +HH:MM / -HH:MM offset, or nothing (which means UTC).
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc(value: str | datetime) -> datetime:
    """A zone-aware UTC datetime from ISO text or a datetime; naive input means UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def from_micros(micros: int) -> datetime:
    """The UTC datetime of ``unix_micros``. Collected timestamps would depend on the process time zone."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def ts_lit(value: str | datetime) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session time zone."""
    return F.lit(utc(value))


def parse_time_text(text: Column) -> Column:
    """Read time text written with ``Z``, with an offset, or naive (UTC) as one instant.

    Text that fits none of these styles, or names an impossible date, gives null.
    """
    # the strict pattern decides what is accepted; the cast then reads the checked text, with
    # 'Z' appended to naive text so that it means UTC in any session time zone
    well_formed = text.rlike(TIME_TEXT_PATTERN)
    zoned = F.when(F.substring(text, 20, 20).rlike(r"(Z|[+-]\d{2}:\d{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(well_formed, zoned.try_cast("timestamp"))


def naive_as_utc(ts_ntz: Column) -> Column:
    """A TIMESTAMP_NTZ wall-clock value read as a UTC instant."""
    return F.try_to_timestamp(F.concat(ts_ntz.cast("string"), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"))


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """``yyyy-MM`` of the UTC calendar month of an instant."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def floor_to_millis(ts: Column) -> Column:
    """Floor an instant to a whole millisecond, towards the past."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(1000)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
