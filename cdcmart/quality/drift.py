"""Detect drift between incrementally merged tables and a full rebuild, to identify what needs repair."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from cdcmart.defaults import BACKFILL_SCOPE, CUTOFF, INCREMENTAL_SCOPE
from cdcmart.functions.columns import is_true, alias_columns, sum_columns
from cdcmart.functions.timestamps import timestamp_literal
from cdcmart.jobs.runs import report_after_run
from cdcmart.models.catalog import BASE_TABLES, MODELS, get_base_table_events
from cdcmart.operators.events import RECORD_KEY_COLUMNS, event_order
from cdcmart.operators.joins import (
    order_join_keys,
    bloom_filter_log_words,
    apply_bloom_filter,
    aggregate_by_key,
)
from cdcmart.operators.rows import classify_change, compare_by_key, union_all
from cdcmart.plans.derive import derive_table
from cdcmart.plans.ordering import concurrently
from cdcmart.plans.replay import build_warehouse_as_of
from cdcmart.plans.runner import run
from cdcmart.sinks.scratch import materialize
from cdcmart.sinks.table import Table
from cdcmart.sources.feed import Sources, read_staging

# Maps the action needed to bring a stored row in line with the rebuild to the column that counts such rows.
_DRIFT_COUNT_COLUMNS = {
    "insert": "missing_rows",
    "delete": "stale_rows",
    "update": "changed_rows",
}

# A scheduled run does not apply deletes, and a subsequent backfill reverts records to older states.
_DRIFT_SCOPES = (INCREMENTAL_SCOPE, BACKFILL_SCOPE)


def find_unapplied_deletes(
    pos_staging: DataFrame, rebuilt_at: datetime = CUTOFF
) -> DataFrame:
    """Find records that were live at the last rebuild and have since been deleted. Merges leave them in bronze."""
    event = struct(event_order().alias("place"), "is_live")
    loaded_before_rebuild = col("load_date") < timestamp_literal(rebuilt_at)
    aggregations = alias_columns(
        stored=F.max(when(loaded_before_rebuild, event)), latest=F.max(event)
    )
    records = aggregate_by_key(
        get_base_table_events(pos_staging), RECORD_KEY_COLUMNS, *aggregations
    )
    return records.filter(col("stored.is_live") & ~col("latest.is_live")).select(
        *RECORD_KEY_COLUMNS,
        *alias_columns(
            stored_sync_date="stored.place.sync_date",
            deleted_sync_date="latest.place.sync_date",
            deleted_load_date="latest.place.load_date",
        ),
    )


def find_drifted_stores(pos_staging: DataFrame, **tables: DataFrame) -> DataFrame:
    """Find stores whose base table rows differ from the change log, with the scope key to repair each.

    Row versions are compared by event capture and load time, so no payload is read. `event_count` is the
    number of events that the repair has to process.
    """
    events = get_base_table_events(pos_staging)
    version = struct("sync_date", "load_date")
    log_versions = events.select(
        *RECORD_KEY_COLUMNS,
        *alias_columns(place=event_order(), current=when(col("is_live"), version)),
    )
    stored_versions = (
        tables[name]
        .select(lit(base_table.source_table), "store_id", base_table.key, version)
        .toDF(*RECORD_KEY_COLUMNS, "stored")
        for name, base_table in BASE_TABLES.items()
    )
    aggregations = alias_columns(
        current=max_by("current", "place"),
        stored=F.max("stored"),
        events=count("place"),
    )
    records = aggregate_by_key(
        union_all([log_versions, *stored_versions]), RECORD_KEY_COLUMNS, *aggregations
    )
    action = classify_change(col("stored"), col("current"))
    scope_key = concat(lit("store:"), "store_id").alias("scope_key")
    store_drift = records.groupBy("store_id", scope_key).agg(
        *_drift_counts(action), *sum_columns(event_count="events")
    )
    return store_drift.filter(_has_drifted())


def rebuild_base_tables(
    pos_staging: DataFrame, snapshots: Mapping[str, Table], cutoff: datetime
) -> dict[str, DataFrame]:
    """Rebuild the base tables from the full change log, given `snapshots` from a clean load of events before `cutoff`.

    Records with no further events keep their snapshot row. The rest, plus a few Bloom filter false positives, are
    recomputed from their full history, so only their payloads are shuffled and parsed.
    """
    events = get_base_table_events(pos_staging, snapshots)
    new_events = events.filter(~is_true(col("load_date") < timestamp_literal(cutoff)))
    log_words = bloom_filter_log_words(
        sum(table.row_count for table in snapshots.values())
    )
    histories = materialize(
        apply_bloom_filter(
            events, new_events.select(*RECORD_KEY_COLUMNS), log_words=log_words
        ),
        "histories",
    )

    def rebuild_table(name: str) -> DataFrame:
        base_table = BASE_TABLES[name]
        model = MODELS[name]
        snapshot_df = snapshots[name].read()
        affected_keys = aggregate_by_key(
            base_table.keys(base_table.events(histories)), model.keys
        )
        unchanged_df = snapshot_df.join(
            affected_keys,
            [
                snapshot_df[key].eqNullSafe(affected_keys[key])
                for key in order_join_keys(model.keys)
            ],
            "left_anti",
        )
        return unchanged_df.unionByName(model.compute({"pos_staging": histories}))

    return {name: rebuild_table(name) for name in snapshots}


def compare_reports(stored_report: DataFrame, rebuilt_report: DataFrame) -> DataFrame:
    """Find the stores and dates where the stored hourly report has missing, stale or changed rows versus a rebuild."""
    comparison = compare_by_key(
        stored_report, rebuilt_report, MODELS["hourly_sales"].keys
    )
    daily_drift = comparison.groupBy(
        "store_id", to_date("hour_close").alias("sale_date")
    ).agg(
        *_drift_counts(col("action")),
        *sum_columns(
            stored_net_sales="old.net_sales", rebuilt_net_sales="new.net_sales"
        ),
    )
    return daily_drift.filter(_has_drifted())


def _drift_counts(action: Column) -> list[Column]:
    return [
        count_if(action == change_type).alias(column)
        for change_type, column in _DRIFT_COUNT_COLUMNS.items()
    ]


def _has_drifted() -> Column:
    return greatest(*_DRIFT_COUNT_COLUMNS.values()) > 0


def delete_drift(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """List the deletes that merges since `cutoff` have not applied, to decide which stores to repair."""
    return find_unapplied_deletes(read_staging(spark, source_dir), cutoff)


def store_repair_queue(
    spark: SparkSession,
    source_dir: str,
    scope_keys: Sequence[str] = _DRIFT_SCOPES,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Replay runs on the base tables as of `cutoff`, and list the stores that need repair afterwards."""
    sources = Sources.open(spark, source_dir)
    warehouse = build_warehouse_as_of(sources, cutoff, BASE_TABLES)
    for scope_key in scope_keys:
        run(warehouse, sources, scope_key, BASE_TABLES)
    return find_drifted_stores(
        sources.pos_staging, **{name: warehouse.read(name) for name in BASE_TABLES}
    )


def hourly_drift(
    spark: SparkSession,
    source_dir: str,
    scope_key: str = INCREMENTAL_SCOPE,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Replay a run on the warehouse as of `cutoff`, and compare its report with a full rebuild.

    The rebuild reuses the base table snapshots from the initial load, but reads nothing that the run writes.
    """
    sources = Sources.open(spark, source_dir)
    warehouse = build_warehouse_as_of(sources, cutoff)
    snapshots = {name: warehouse.table(name) for name in BASE_TABLES}
    stored_report, rebuilt_report = concurrently(
        spark,
        lambda: report_after_run(
            spark, source_dir, scope_key, cutoff, earlier=warehouse
        ),
        lambda: derive_table(
            sources,
            "hourly_sales",
            **rebuild_base_tables(sources.pos_staging, snapshots, cutoff),
        ),
    )
    return compare_reports(stored_report, rebuilt_report)
