"""Maintain warehouse tables from the CDC stream, as an alternative to scheduled runs.

Each micro-batch is first upserted into a log of the latest event per record, including deletes, so a
late-arriving older event has no effect. Changes then propagate from the log to the base tables, and on to the
silver and gold tables, recomputing only the affected rows. Each table tracks its own progress, so if the
stream stops between any two writes, the remaining tables catch up on restart.
"""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from cdcmart.functions.columns import alias_columns
from cdcmart.functions.payload import find_cast_failures
from cdcmart.models.catalog import BASE_TABLES, MODELS, with_upstream
from cdcmart.operators.events import (
    ORDER_COLUMNS,
    TABLE_RECORD_KEY_COLUMNS,
    event_order,
    get_latest_events,
)
from cdcmart.operators.rows import conform_to_schema, union_all
from cdcmart.operators.selections import KeySelection
from cdcmart.plans.ordering import concurrently, run_in_dependency_order
from cdcmart.plans.refresh import refresh
from cdcmart.plans.warehouse import Warehouse
from cdcmart.sinks.scratch import materialized
from cdcmart.sinks.table import Table
from cdcmart.sinks.upkeep import compact_if_due
from cdcmart.sinks.writes import merge, replace_all, replace_where
from cdcmart.sources.feed import Sources
from cdcmart.streaming.feed import start, stream_staging

log = logging.getLogger(__name__)

_RECORD_KEY_COLUMNS = list(TABLE_RECORD_KEY_COLUMNS)
_LOG_COLUMNS = ("record_data", "process_date", *ORDER_COLUMNS, "is_live")


class QuarantinedRecordsError(ValueError):
    """Raised when the latest events of some records contain values that cannot be cast."""


def start_warehouse_stream(
    warehouse: Warehouse,
    events: DataFrame,
    table_names: Iterable[str],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains `table_names` and their upstream tables, except the stored `tenant_stores`.

    On restart, pending changes are applied first, since there may be no new micro-batch to trigger them.
    """
    maintained_names = [
        name for name in with_upstream(table_names) if name != "tenant_stores"
    ]
    base_names = [name for name in maintained_names if name in BASE_TABLES]

    def update_table(name: str, batch: DataFrame | None = None) -> None:
        if name not in base_names:
            refresh(warehouse, name)
            return
        if batch is not None:
            _upsert_latest_events(warehouse, name, batch)
        _apply_log_changes(warehouse, name)

    def apply_batch(batch: DataFrame, _batch_id: int) -> None:
        run_in_dependency_order(
            warehouse.spark, maintained_names, lambda name: update_table(name, batch)
        )

    if all(_get_latest_events_table(warehouse, name).exists for name in base_names):
        run_in_dependency_order(warehouse.spark, maintained_names, update_table)
    return start(
        events,
        apply_batch,
        f"{warehouse.root}/_checkpoints/{'+'.join(base_names)}",
        every,
    )


def get_quarantine_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table of live records excluded from a streamed base table, with their payloads and failed columns.

    A running stream skips these records and warns after every batch, since a later batch may correct them.
    """
    return warehouse.side_table(f"unreadable/{name}")


def validate_quarantine_empty(warehouse: Warehouse, name: str) -> None:
    """Raise `QuarantinedRecordsError` if a streamed base table has quarantined records."""
    if quarantined_count := get_quarantine_table(warehouse, name).row_count:
        raise QuarantinedRecordsError(
            f"{name} lacks {quarantined_count} records whose latest event does not convert"
        )


def _get_latest_events_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.side_table(f"latest_events/{name}", time="process_date")


def _upsert_latest_events(warehouse: Warehouse, name: str, batch: DataFrame) -> None:
    """Upsert the batch's latest event per record into the log, unless the logged event is at least as recent."""
    log_table = _get_latest_events_table(warehouse, name)
    candidates = get_latest_events(
        BASE_TABLES[name].events(batch), _RECORD_KEY_COLUMNS, _LOG_COLUMNS
    )
    if not log_table.exists:
        replace_all(log_table, candidates)
        return
    with materialized(candidates, name) as candidates:
        logged = log_table.read_around(candidates.select(_RECORD_KEY_COLUMNS)).select(
            *_RECORD_KEY_COLUMNS, event_order().alias("logged")
        )
        joined = candidates.join(logged, _RECORD_KEY_COLUMNS, "left")
        newer_events = joined.filter(
            isnull("logged") | (event_order() > col("logged"))
        ).drop("logged")
        merge(log_table, newer_events, _RECORD_KEY_COLUMNS)


def _apply_log_changes(warehouse: Warehouse, name: str) -> None:
    """Update a base table and its quarantine table with the events logged since each one's last applied version."""
    base = BASE_TABLES[name]
    log_table = _get_latest_events_table(warehouse, name)
    commit_metadata = {"log_version": log_table.number}

    def get_valid_rows(latest_events: DataFrame) -> DataFrame:
        return conform_to_schema(
            base.rows(latest_events, skip_unconvertible=True), MODELS[name].schema
        )

    def get_invalid_rows(latest_events: DataFrame) -> DataFrame:
        return find_cast_failures(
            latest_events.filter("is_live"), base.typed_fields
        ).withColumnRenamed("record_key", base.key)

    def sync_table(table: Table, transform: Callable[[DataFrame], DataFrame]) -> Table:
        applied_version = table.version.notes.get("log_version")
        if applied_version is None:
            return replace_all(
                table, transform(log_table.read()), commit_metadata
            ).after
        if applied_version == log_table.number:
            return table
        _, new_events = log_table.read_changes(applied_version)
        latest_events = get_latest_events(new_events, _RECORD_KEY_COLUMNS, _LOG_COLUMNS)
        return replace_where(
            table,
            transform(latest_events),
            KeySelection(base.keys(new_events)),
            commit_metadata,
        ).after

    table, quarantine_table = concurrently(
        warehouse.spark,
        lambda: sync_table(warehouse.table(name), get_valid_rows),
        lambda: sync_table(get_quarantine_table(warehouse, name), get_invalid_rows),
    )
    if quarantine_table.row_count:
        log.warning(
            "%s lacks %d records that do not convert; see %s",
            name,
            quarantine_table.row_count,
            quarantine_table.folder.path,
        )
    for updated_table in (table, quarantine_table, log_table):
        compact_if_due(updated_table)


def stream_tables(
    warehouse: Warehouse,
    source_dir: str,
    table_names: Iterable[str],
    every: str | None = None,
) -> Warehouse:
    """Stream all available events from `source_dir` into `table_names`, or run indefinitely if `every` is set.

    The store dimension is built once, when the stream starts.
    """
    spark = warehouse.spark
    required_names = with_upstream(table_names)
    if "tenant_stores" in required_names:
        stores = MODELS["tenant_stores"].compute(
            Sources.open(spark, source_dir).by_name()
        )
        replace_all(warehouse.table("tenant_stores"), stores)
    start_warehouse_stream(
        warehouse, stream_staging(spark, source_dir), required_names, every
    ).awaitTermination()
    run_in_dependency_order(
        spark,
        set(required_names) & set(BASE_TABLES),
        lambda name: validate_quarantine_empty(warehouse, name),
    )
    return warehouse


def stream_ticket_upsert(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Stream upserts and deletes into the ticket table and return it."""
    return stream_tables(
        Warehouse.at(spark, root), source_dir, ["base_pos_ticket"]
    ).read("base_pos_ticket")


def stream_bronze_routing(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Route the stream into the five base tables and return row counts and freshness per table and store."""
    warehouse = stream_tables(Warehouse.at(spark, root), source_dir, BASE_TABLES)
    rows = union_all(
        warehouse.read(name).select(
            lit(name).alias("target_table"), "store_id", "sync_date", "load_date"
        )
        for name in BASE_TABLES
    )
    aggregations = alias_columns(
        row_count=count("*"),
        last_sync_date=F.max("sync_date"),
        last_load_date=F.max("load_date"),
    )
    return rows.groupBy("target_table", "store_id").agg(*aggregations)


def stream_ticket_sales(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain ticket totals as headers and lines are inserted, updated and deleted in any order."""
    return stream_tables(Warehouse.at(spark, root), source_dir, ["ticket_sales"]).read(
        "ticket_sales"
    )


def stream_visit_types(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain visit types, reclassifying visits whenever a customer's first purchase changes."""
    return stream_tables(
        Warehouse.at(spark, root), source_dir, ["customer_first_tx"]
    ).read("customer_first_tx")


def stream_hourly_sales(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the hourly sales report, recomputing past hours as corrections and deletes arrive."""
    return stream_tables(Warehouse.at(spark, root), source_dir, ["hourly_sales"]).read(
        "hourly_sales"
    )
