"""Streaming monitors for the change feed: deduplication, hourly activity counts and sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull

from cdcmart.functions.columns import sum_columns
from cdcmart.functions.timestamps import hour_of, seconds_between
from cdcmart.operators.events import RECORD_KEY_COLUMNS
from cdcmart.operators.selections import (
    KeySelection,
    get_date_range_selection,
    get_store_selection,
)
from cdcmart.operators.sequences import merge_sessions, build_partial_sessions
from cdcmart.plans.warehouse import Warehouse
from cdcmart.sinks.scratch import materialized
from cdcmart.sinks.table import Table
from cdcmart.sinks.writes import append, merge
from cdcmart.streaming.feed import BatchUpdate, start_table_stream, stream_staging

# The interval between scheduled runs. An event delayed longer misses a run; a longer gap ends a session.
RUN_INTERVAL = timedelta(hours=3)

# Deduplication key: rows equal in these columns are the same change, regardless of source file.
CHANGE_COLUMNS = (
    *RECORD_KEY_COLUMNS,
    "sync_date",
    "debezium_op",
    "deleted",
    "record_data",
)

_ACTIVITY_KEY = ("store_id", "table_name", "sync_hour")
_OPERATION_COUNTS = {"creates": "c", "updates": "u", "deletes": "d", "snapshots": "r"}
_SESSION_COLUMNS = ("store_id", "first_sync_date", "last_sync_date", "event_count")


def deliver_new_changes(table: Table, batch: DataFrame, notes: dict) -> None:
    """Append distinct changes not yet in the table, scanning only the batch's capture dates for duplicates."""
    changes_df = batch.select(*CHANGE_COLUMNS)
    if table.exists:
        existing_df = table.read_around(
            batch.select(*RECORD_KEY_COLUMNS, "sync_date"),
            get_date_range_selection(batch, "sync_date"),
        )
        changes_df = changes_df.subtract(existing_df)
    append(table, changes_df.distinct(), notes)


def add_activity(table: Table, batch: DataFrame, notes: dict) -> None:
    """Add the batch's events to the counts per store, source table and capture hour."""
    events_df = batch.filter(isnotnull("sync_date")).withColumn(
        "sync_hour", hour_of("sync_date")
    )
    counts_df = events_df.groupBy(*_ACTIVITY_KEY).agg(
        count("*").alias("event_count"),
        *(
            count_if(col("debezium_op") == code).alias(name)
            for name, code in _OPERATION_COUNTS.items()
        ),
        count_if(
            seconds_between("sync_date", "load_date") > RUN_INTERVAL.total_seconds()
        ).alias("late_count"),
    )
    if not table.exists:
        append(table, counts_df, notes)
        return
    with materialized(counts_df, "activity") as increments_df:
        existing_df = table.read_part(
            KeySelection(increments_df.select(*_ACTIVITY_KEY))
        )
        aggregations = sum_columns(*increments_df.drop(*_ACTIVITY_KEY).columns)
        merge(
            table,
            existing_df.unionByName(increments_df)
            .groupBy(*_ACTIVITY_KEY)
            .agg(*aggregations),
            _ACTIVITY_KEY,
            notes,
        )


def extend_spells(table: Table, batch: DataFrame, notes: dict) -> None:
    """Merge the batch's events into each store's sessions. A late event can join two sessions into one."""
    sessions_df = build_partial_sessions(batch, "store_id", "sync_date", RUN_INTERVAL)
    if table.exists:
        sessions_df = sessions_df.union(table.read_part(get_store_selection(batch)))
    merge(
        table,
        merge_sessions(sessions_df, "store_id", RUN_INTERVAL).toDF(*_SESSION_COLUMNS),
        ["store_id"],
        notes,
    )


def stream_delivery_dedup(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate the feed and return its distinct changes. Pass the same `root` again to resume."""
    table = Warehouse.at(spark, root).side_table(
        "delivered_changes", ("table_name",), "sync_date"
    )
    return _process_available_events(source_dir, table, deliver_new_changes)


def stream_hourly_activity(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Count changes per store, source table and capture hour. Pass the same `root` again to resume."""
    return _process_available_events(
        source_dir,
        Warehouse.at(spark, root).side_table("hourly_activity", (), "sync_hour"),
        add_activity,
    )


def stream_feed_sessions(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Group each store's feed activity into sessions. Pass the same `root` again to resume."""
    return _process_available_events(
        source_dir, Warehouse.at(spark, root).side_table("feed_sessions"), extend_spells
    )


def _process_available_events(
    source_dir: str, table: Table, update: BatchUpdate
) -> DataFrame:
    start_table_stream(
        stream_staging(table.spark, source_dir), table, update
    ).awaitTermination()
    return table.newest().read()
