"""Column expressions for ``timestamp_ntz`` values, all independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockloom.functions.text import ColumnOrName, as_column

# The run log's timestamp format and its matching regex. Year 0000 is not a valid calendar year.
RUN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
RUN_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_run_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp for the run log, truncated to seconds.

    ``date_format`` is avoided because it converts through the session time zone and shifts
    timestamps that fall in a daylight saving gap.
    """
    return F.substring(as_column(timestamp).cast("string"), 1, len(RUN_TIME_FORMAT))


def parse_run_timestamp(text: ColumnOrName) -> Column:
    """Parse a run log timestamp, returning null unless it is valid and in the exact format."""
    text = as_column(text)
    return F.when(text.rlike(RUN_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return _decimal_seconds_between(start, end).cast("double")


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket. ``width`` must be whole seconds."""
    return F.floor(
        F.floor(_seconds_since_epoch(timestamp)).cast("long") / width.total_seconds()
    )


def arrived_late(event_time: ColumnOrName, allowed_lateness: timedelta) -> Column:
    """Return whether ``received_at`` is more than ``allowed_lateness`` after ``event_time``."""
    return F.col("received_at") > as_column(event_time) + F.lit(allowed_lateness)


def _decimal_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def _seconds_since_epoch(timestamp: ColumnOrName) -> Column:
    return _decimal_seconds_between(
        timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp
    )
