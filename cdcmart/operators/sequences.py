"""Skew-resistant time series operators that never process a key's full history in a single task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from cdcmart.functions.columns import alias_columns
from cdcmart.functions.timestamps import (
    truncate_to_month,
    get_period_index,
    seconds_between,
)

# A key's history is bucketed by each interval in turn, and buckets are sorted independently. A larger bucket
# receives two rows from each smaller one, so at most 86,400, and the final per-key pass receives 25 per year.
_BUCKET_INTERVALS = (timedelta(minutes=1), timedelta(days=30))


def with_next(
    df: DataFrame, keys: Sequence[str], time_column: str, columns: Sequence[str]
) -> DataFrame:
    """Add a `next` struct with `columns` from the key's next row, or null for its last row.

    Rows must be unique by `keys` and `time_column`. Null times sort last.
    """
    return _with_adjacent_row(
        df, keys, time_column, asc_nulls_last(time_column), struct(*columns), "next"
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], time_column: str, columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with `columns` from the key's previous row. See `with_next`."""
    return _with_adjacent_row(
        df,
        keys,
        time_column,
        desc_nulls_first(time_column),
        struct(*columns),
        "previous",
    )


def _with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    order: Column,
    values: Column,
    output_column: str,
) -> DataFrame:
    """Compute `lead` over successively larger time buckets, promoting only each bucket's first and last rows."""
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(order)
    bucket_indexes = [
        *(get_period_index(time_column, interval) for interval in _BUCKET_INTERVALS),
        lit(0),
    ]
    df = df.withColumns(
        {"_goes_on": lit(True), "_slice": lit(None), output_column: lit(None)}
    )
    for level, bucket_index in enumerate(bucket_indexes):
        bucket_key = struct(
            *alias_columns(level=lit(level), period=bucket_index.cast("bigint"))
        )
        df = df.withColumn(
            "_slice", when(col("_goes_on"), bucket_key).otherwise(col("_slice"))
        )
        adjacent_row = lead(values).over(bucket_window)
        is_boundary = adjacent_row.isNull() | (row_number().over(bucket_window) == 1)
        df = df.withColumns(
            {
                output_column: coalesce(output_column, adjacent_row),
                "_goes_on": col("_goes_on") & is_boundary,
            }
        )
    return df.drop("_slice", "_goes_on")


def join_value_as_of(
    df: DataFrame,
    intervals: DataFrame,
    key: str,
    time_column: str,
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add `output_column` with the key's `value_column` as of `time_column`, or null if no interval matches.

    A key's intervals are [`valid_from`, `valid_to`), open-ended if `valid_to` is null, and must not overlap.
    Each row is compared only with its key's open interval and the closed intervals that overlap its month.
    """
    closed_intervals = intervals.filter(isnotnull("valid_to")).select(
        key, "valid_from", "valid_to", *alias_columns(_past=value_column)
    )
    open_intervals = intervals.filter(isnull("valid_to")).select(
        key, *alias_columns(_since="valid_from", _present=value_column)
    )
    as_of_value = when(col(time_column) >= col("_since"), col("_present")).otherwise(
        col("_past")
    )
    return (
        range_join(df, closed_intervals, time_column, [key])
        .join(open_intervals, key, "left")
        .select(*df.columns, as_of_value.alias(output_column))
    )


def range_join(
    df: DataFrame, intervals: DataFrame, time_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join each row to the interval with matching `keys` that contains `time_column`, adding its other columns.

    `valid_from` and `valid_to` must be non-null. Each row is compared only with intervals that overlap its month.
    """
    months = sequence(
        truncate_to_month("valid_from"),
        truncate_to_month("valid_to"),
        expr("INTERVAL 1 MONTH"),
    )
    temp_names = {name: f"_{name}" for name in (*keys, "valid_from", "valid_to")}
    monthly_intervals = intervals.withColumn(
        "_month", explode(months)
    ).withColumnsRenamed(temp_names)
    join_conditions = [
        *(col(key) == col(temp_names[key]) for key in keys),
        truncate_to_month(time_column) == col("_month"),
        col(time_column) >= col("_valid_from"),
        col(time_column) < col("_valid_to"),
    ]
    return df.join(monthly_intervals, join_conditions, "left").drop(
        "_month", *temp_names.values()
    )


def build_partial_sessions(
    df: DataFrame, key: str, time_column: str, gap: timedelta
) -> DataFrame:
    """Aggregate rows into partial sessions (`first`, `last`, `events`), one per key and time bucket of length `gap`.

    Rows in the same bucket are at most `gap` apart, so `merge_sessions` can build complete sessions from these.
    """
    buckets = df.filter(isnotnull(time_column)).groupBy(
        key, get_period_index(time_column, gap).alias("period")
    )
    return buckets.agg(
        *alias_columns(
            first=F.min(time_column), last=F.max(time_column), events=count("*")
        )
    ).drop("period")


def merge_sessions(sessions: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge a key's sessions that overlap or are at most `gap` apart. The time range bounds the rows per key."""
    key_window = Window.partitionBy(key).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = sessions.withColumn(
        "starts_anew",
        seconds_between(max_previous_end, "first") > int(gap.total_seconds()),
    )
    session_groups = flagged_df.withColumn(
        "spell", count_if("starts_anew").over(key_window)
    ).groupBy(key, "spell")
    return session_groups.agg(
        *alias_columns(first=F.min("first"), last=F.max("last"), events=F.sum("events"))
    ).drop("spell")
