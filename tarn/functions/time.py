"""Wall-clock arithmetic on timezone-naive (`timestamp_ntz`) timestamps.

`date_trunc`, `timestamp_diff` and `unix_timestamp` convert through the session time zone, which shifts timestamps
that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(moment: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, truncating fractional seconds."""
    return (end - start).cast("interval second").cast("bigint")


def to_epoch_seconds(moment: Column) -> Column:
    """Convert a timestamp to epoch seconds, for bucketing into intervals of any length."""
    return seconds_between(wall_clock(datetime(1970, 1, 1)), moment)


def start_of_hour(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return moment.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def start_of_month(moment: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(moment.cast("date"), "month")
