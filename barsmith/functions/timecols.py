"""Column functions for bar time stamps.

Vendor time stamps are ISO text in UTC with a trailing ``Z`` and up to nine
fractional digits.  They are read as ``TIMESTAMP_NTZ`` holding UTC wall-clock
time, so dates and hours never depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time(ts_text: Column) -> Column:
    """Parse vendor ISO text (``2025-03-04T14:31:00.000000000Z``) to UTC wall-clock time.

    Accepts nine, fewer or no fractional digits; digits beyond microseconds are
    dropped.  Unparseable text gives NULL.
    """
    return ts_text.try_cast("timestamp_ntz")


def trade_date(ts: Column) -> Column:
    """Calendar date of a UTC wall-clock time stamp."""
    return F.to_date(ts)


def hour_of_day(ts: Column) -> Column:
    """Hour (0-23) of a UTC wall-clock time stamp."""
    return F.hour(ts)


def local_wall_clock(ts_utc: Column, zone: str) -> Column:
    """Show a UTC wall-clock ``TIMESTAMP_NTZ`` as wall-clock time in ``zone``.

    ``convert_timezone`` works on NTZ values with explicit source and target
    zones, so the session time zone plays no part.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_utc)


def session_label(hour: Column, first_hour: int = 9, last_hour: int = 16) -> Column:
    """``REGULAR_HOURS`` for hours ``first_hour``..``last_hour`` inclusive, else ``EXTENDED_HOURS``."""
    return F.when(hour.between(first_hour, last_hour), F.lit("REGULAR_HOURS")).otherwise(
        F.lit("EXTENDED_HOURS"))


def file_date(path: Column) -> Column:
    """Trade date encoded as ``YYYYMMDD`` in a delivered file name (``xfut-md1-20250915...``)."""
    name = F.element_at(F.split(path, "/"), -1)
    digits = F.regexp_extract(name, r"-(\d{8})", 1)
    return F.when(digits != "", F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date"))
