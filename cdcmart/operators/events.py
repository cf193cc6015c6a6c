"""Ordering and deduplication of CDC events.

A record is one row of one store's source table. Its latest event determines its current state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
    when,
)

from cdcmart.functions.columns import is_true
from cdcmart.operators.joins import MIN_LOG_WORDS, apply_bloom_filter, aggregate_by_key

RECORD_KEY_COLUMNS = ("table_name", "store_id", "record_key")
TABLE_RECORD_KEY_COLUMNS = ("store_id", "record_key")

# Rows that match on these columns are duplicates of the same loaded line.
LOADED_ROW_KEY = ("filename", "file_row_number", "load_date")

DELIVERY_ORDER = ("load_date", "file_last_modified", "file_row_number", "filename")
ORDER_COLUMNS = ("sync_date", *DELIVERY_ORDER)


def event_order(*payload_columns: str) -> Column:
    """Build a sort key that orders events by capture time (nulls last), then by delivery. Only duplicates tie.

    `payload_columns` follow the ordering columns, so the maximum struct holds the latest event's values.
    """
    return struct(
        isnull("sync_date").alias("undated"),
        *dict.fromkeys([*ORDER_COLUMNS, *payload_columns]),
    )


def with_is_live(events: DataFrame) -> DataFrame:
    """Add `is_live`, which is true unless the event is flagged as deleted, is a delete, or has a null operation."""
    return events.withColumn(
        "is_live", ~is_true("deleted") & is_true(col("debezium_op") != "d")
    )


def get_latest_events(
    events: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from the latest event for each key.

    Partial aggregation runs before the shuffle, so a record with a very long history does not cause skew.
    """
    # When `columns` includes the ordering columns, `max_by` would sort and shuffle them twice.
    latest = (
        F.max(event_order(*columns)).alias("latest")
        if set(ORDER_COLUMNS) <= set(columns)
        else _latest_event_agg(columns)
    )
    return aggregate_by_key(events, keys, latest).select(
        *keys, *(f"latest.{column}" for column in columns)
    )


def get_latest_events_sorted(
    events: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest event for each key, sorted by key within each partition. Use for writes rather than joins.

    Adjacent records tend to be similar, so the shuffle, the output files and later shuffles compress better.
    """
    return (
        events.groupBy(*keys).agg(_latest_event_agg(columns)).select(*keys, "latest.*")
    )


def get_latest_for_affected_keys(
    events: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    condition: Column,
    log_words: int = MIN_LOG_WORDS,
) -> DataFrame:
    """Return `columns` from the overall latest event for each key that has any event matching `condition`.

    An event captured before a matching event cannot be the latest. A Bloom filter of 2^`log_words` words drops
    nearly all such events, and those of unaffected keys, at the scan. The aggregation drops the rest.
    """
    candidate_events = apply_bloom_filter(
        events,
        events.filter(condition).select(*keys, "sync_date"),
        "sync_date",
        log_words,
    )
    latest_df = aggregate_by_key(
        candidate_events,
        keys,
        _latest_event_agg(columns),
        bool_or(condition).alias("is_touched"),
    )
    return latest_df.filter("is_touched").select(*keys, "latest.*")


def get_first_live_and_latest_events(
    events: DataFrame,
    keys: Sequence[str],
    first_columns: Sequence[str],
    latest_columns: Sequence[str],
) -> DataFrame:
    """Return structs `first` (first live event) and `latest` (latest event) for each key that has a live event."""
    first_live = min_by(
        struct(*first_columns), when(col("is_live"), event_order())
    ).alias("first")
    return aggregate_by_key(
        events, keys, first_live, _latest_event_agg(latest_columns)
    ).filter(isnotnull("first"))


def _latest_event_agg(columns: Sequence[str]) -> Column:
    return max_by(struct(*columns), event_order()).alias("latest")
