"""Conversions between batch IDs (`yyyyMMdd_HHmmss`) and TIMESTAMP_NTZ values in UTC.

Spark's pattern-based date functions convert through the session time zone, which shifts times that fall in a
daylight-saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CYCLE_MINUTES = 30


def minutes_interval(minutes: int) -> Column:
    """Return a day-time interval of the given number of minutes."""
    return F.make_dt_interval(mins=F.lit(minutes))


def format_batch_id(ts: Column) -> Column:
    """Format a whole-second timestamp as a batch ID."""
    return F.translate(ts.cast("string"), " -:", "_")


def to_batch_id(ts: Column) -> Column:
    """Return the batch ID of the 30-minute cycle that contains `ts`."""
    start_minute = F.minute(ts) - F.minute(ts) % CYCLE_MINUTES
    cycle_start = F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), start_minute, F.lit(0)
    )
    return format_batch_id(cycle_start)


def parse_batch_id(batch_id: Column) -> Column:
    """Parse a batch ID into a timestamp. Return null unless it is a valid time in the exact batch ID format."""
    fields = ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2), (14, 2))
    parsed = F.try_make_timestamp_ntz(
        *(batch_id.substr(start, width).try_cast("int") for start, width in fields)
    )
    return F.when(batch_id.rlike(r"\A\d{8}_\d{4}[0-5]\d\z"), parsed)


def to_timestamp_ltz(ts: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to TIMESTAMP_LTZ, which watermarks require."""
    since_epoch = ts - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds(since_epoch.cast("decimal(18,6)"))
