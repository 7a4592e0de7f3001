"""Column expressions for timestamps, local dates and lead times, all independent of the session time zone."""

from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F

from faretrail.functions.columns import ColumnOrName, as_column
from faretrail.settings import LOCAL_ZONE

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# ISO 8601 with seconds and an offset. A plain cast would also accept date-only strings and naive timestamps.
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})"


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    return F.unix_seconds(timestamp)


def truncate_to_seconds(timestamp: ColumnOrName) -> Column:
    """Drop fractional seconds to match the precision at which the store saves and compares timestamps."""
    return F.timestamp_seconds(epoch_seconds(timestamp))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return epoch_seconds(end) - epoch_seconds(start)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed 24-hour periods, rounded down: 0 for under a day even across midnight, -1 for minus one hour."""
    return F.floor(seconds_between(start, end) / DAY_SECONDS).cast("int")


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(epoch_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def local_date(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    return utc_date(F.from_utc_timestamp(timestamp, zone))


def local_hour(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    second_of_day = F.pmod(
        epoch_seconds(F.from_utc_timestamp(timestamp, zone)), F.lit(DAY_SECONDS)
    )
    return F.floor(second_of_day / HOUR_SECONDS).cast("int")


def local_weekday(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return the local ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(local_date(timestamp, zone)) + 1


def week_start(day: Column) -> Column:
    return F.trunc(day, "week")


def local_time_to_utc(
    day: ColumnOrName, local_time: time, zone: str = LOCAL_ZONE
) -> Column:
    """Convert a local date and wall-clock time to a UTC timestamp, accounting for daylight saving time."""
    second_of_day = (
        local_time.hour * HOUR_SECONDS + local_time.minute * 60 + local_time.second
    )
    local_timestamp = F.timestamp_seconds(
        F.unix_date(day).cast("long") * DAY_SECONDS + second_of_day
    )
    return F.to_utc_timestamp(local_timestamp, zone)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with seconds and an offset; return null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a YYYY-MM-DD date; return null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))
