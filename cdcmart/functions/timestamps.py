"""Column expressions for timezone-naive timestamps (`timestamp_ntz`).

Spark's `date_trunc`, `timestamp_millis` and datetime literals depend on the session time zone. These helpers
do not, so jobs produce the same results in any time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    floor,
    hour,
    lit,
    timestamp_add,
    to_date,
    trunc,
)

from cdcmart.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a `timestamp_ntz` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return `day` as a date literal. Works for any year."""
    return lit(day.isoformat()).cast("date")


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timezone-naive timestamp in UTC."""
    return timestamp_add("MILLISECOND", millis, timestamp_literal(EPOCH))


def hour_of(time: ColumnOrName) -> Column:
    """Truncate `time` to the hour."""
    return timestamp_add("HOUR", hour(time), to_date(time).cast("timestamp_ntz"))


def truncate_to_week(time: ColumnOrName) -> Column:
    """Return the Monday on or before `time`."""
    return trunc(to_date(time), "week")


def truncate_to_month(time: ColumnOrName) -> Column:
    """Return the first day of the month containing `time`."""
    return trunc(to_date(time), "month")


def get_period_index(time: ColumnOrName, length: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing `time`. `length` is truncated to whole seconds."""
    return floor(
        seconds_between(timestamp_literal(EPOCH), time) / int(length.total_seconds())
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from `start` to `end`, negative if `end` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from `start` to `end`, negative if `end` is earlier."""
    return datediff(to_date(end), to_date(start))
