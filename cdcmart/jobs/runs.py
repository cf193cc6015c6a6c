"""End-to-end pipeline runs, replayed in a fresh warehouse.

Except for the initial load, each job builds the warehouse as of a cutoff and then executes a run on
all source data. This shows the effect of the run without modifying a live warehouse. To update a live
warehouse, use `cdcmart.plans.runner.run` or the CLI.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, lit

from cdcmart.defaults import (
    BACKFILL_SCOPE,
    CUTOFF,
    INCREMENTAL_SCOPE,
    ORG_SCOPE,
    STORE_SCOPE,
    WEEKLY_SCOPE,
)
from cdcmart.functions.columns import alias_columns, sum_columns
from cdcmart.models.catalog import MODELS
from cdcmart.operators.rows import union_all
from cdcmart.plans.ordering import concurrently
from cdcmart.plans.refresh import catch_up
from cdcmart.plans.replay import run_initial_load, build_warehouse_as_of
from cdcmart.plans.requests import read_requests_since, process_requests
from cdcmart.plans.runner import run
from cdcmart.plans.scope import Scope
from cdcmart.plans.strategies import RunOptions
from cdcmart.plans.warehouse import Warehouse
from cdcmart.sinks.scratch import materialize
from cdcmart.sinks.table import Table
from cdcmart.sources.feed import Sources


def warehouse_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the initial load of all sixteen tables and return row counts per table and store."""
    warehouse = run_initial_load(Sources.open(spark, source_dir))
    loaded_rows = union_all(
        warehouse.read(table_name).select(
            *alias_columns(layer=lit(model.layer), table_name=lit(table_name)),
            "store_id"
        )
        for table_name, model in MODELS.items()
    )
    return loaded_rows.groupBy("layer", "table_name", "store_id").agg(
        count("*").alias("row_count")
    )


def report_after_run(
    spark: SparkSession,
    source_dir: str,
    scope: str | Scope,
    cutoff: datetime = CUTOFF,
    options: RunOptions = RunOptions(),
    earlier: Warehouse | None = None,
) -> DataFrame:
    """Return the hourly report after one run on the warehouse as of `cutoff`. Pass `earlier` to reuse a prebuilt one."""
    sources = Sources.open(spark, source_dir)
    warehouse = earlier or build_warehouse_as_of(sources, cutoff)
    run(warehouse, sources, scope, options=options)
    return warehouse.read("hourly_sales")


def incremental_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the three-hourly load: merge new changes into bronze and the last two days into silver and gold."""
    return report_after_run(spark, source_dir, INCREMENTAL_SCOPE)


def strict_incremental_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the three-hourly load with deletes propagated to every layer, so its window matches a full rebuild."""
    options = RunOptions(apply_deletes=True, replace_window=True)
    return report_after_run(spark, source_dir, INCREMENTAL_SCOPE, options=options)


def repair_then_incremental_run(
    spark: SparkSession,
    source_dir: str,
    repaired_after: timedelta = timedelta(days=1),
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Repair a store, then run an incremental load. The repair preserves watermarks so other stores' changes aren't skipped."""
    sources = Sources.open(spark, source_dir)
    warehouse = build_warehouse_as_of(sources, cutoff)
    run(
        warehouse,
        sources.before(cutoff + repaired_after),
        STORE_SCOPE,
        options=RunOptions(hold_watermark=True),
    )
    run(warehouse, sources, INCREMENTAL_SCOPE)
    return warehouse.read("hourly_sales")


def catch_up_run(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Apply the changes that a scheduled run skipped and count the corrected rows per table and store."""
    sources = Sources.open(spark, source_dir)
    warehouse = build_warehouse_as_of(sources, cutoff)
    writes = run(warehouse, sources, INCREMENTAL_SCOPE).writes
    catch_up(warehouse, sources)

    def count_corrections(table_name: str) -> DataFrame:
        counts = count_row_changes(
            warehouse.table(table_name), writes[table_name].after.number
        )
        return materialize(
            counts.select(lit(table_name).alias("table_name"), "*"), "corrections"
        )

    # Materialize each table's counts separately: in a single plan, Spark would replan all tables after every stage.
    return union_all(
        concurrently(
            spark, *(partial(count_corrections, table_name) for table_name in writes)
        )
    )


def count_row_changes(table: Table, since_version: int) -> DataFrame:
    """Return `rows_before`, `rows_removed`, `rows_added` and `rows_after` per store, relative to `since_version`.

    Only written or tombstoned rows can differ, so the full-row comparison is limited to those.
    Totals are derived from the earlier version, which can be counted without reading later rows or tombstones.
    """
    removed, added = table.read_changes(since_version)
    signed_rows = removed.withColumn("_sign", lit(-1)).unionByName(
        added.withColumn("_sign", lit(1))
    )
    count_delta = col("_gain")
    baseline_count = col("_held")
    changed_rows = (
        signed_rows.groupBy(added.columns)
        .agg(*sum_columns(_gain="_sign"))
        .filter(count_delta != 0)
    )
    baseline_rows = (
        table.at(since_version)
        .read()
        .selectExpr("store_id", "0 AS _gain", "1 AS _held")
    )
    combined_rows = baseline_rows.unionByName(
        changed_rows.selectExpr("store_id", "_gain", "0 AS _held")
    )
    removed_count = greatest(-count_delta, lit(0))
    added_count = greatest(count_delta, lit(0))
    counts = sum_columns(
        rows_before=baseline_count,
        rows_removed=removed_count,
        rows_added=added_count,
        rows_after=baseline_count + count_delta,
    )
    return combined_rows.groupBy("store_id").agg(*counts)


def weekly_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the weekly 30-day refresh to pick up late-arriving corrections that the three-hourly load missed."""
    return report_after_run(spark, source_dir, WEEKLY_SCOPE)


def range_backfill_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill a date range by reapplying its events."""
    return report_after_run(spark, source_dir, BACKFILL_SCOPE)


def monthly_full_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the monthly full refresh: merge new changes into bronze, then rebuild silver and gold from it."""
    return report_after_run(spark, source_dir, "full")


def store_repair_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair one store by reloading its full history."""
    return report_after_run(spark, source_dir, STORE_SCOPE)


def org_repair_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair all stores in one organisation."""
    return report_after_run(spark, source_dir, ORG_SCOPE)


def lookback_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run without a fixed date window: each table resumes one day before its latest row, regardless of that row's age."""
    return report_after_run(spark, source_dir, Scope.looking_back())


def queued_runs(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Process all valid run requests made at or after `cutoff` and return the hourly report."""
    sources = Sources.open(spark, source_dir)
    warehouse = build_warehouse_as_of(sources, cutoff)
    process_requests(warehouse, sources, read_requests_since(spark, source_dir, cutoff))
    return warehouse.read("hourly_sales")


def run_write_metrics(
    spark: SparkSession,
    source_dir: str,
    scope_key: str = INCREMENTAL_SCOPE,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Execute a run and return its per-table row counts and durations from the run log."""
    sources = Sources.open(spark, source_dir)
    warehouse = build_warehouse_as_of(sources, cutoff)
    run_id = run(warehouse, sources, scope_key).run_id
    log_entries = (
        warehouse.run_log()
        .filter(col("run_id") == run_id)
        .withColumnRenamed("rows_removed", "rows_replaced")
    )
    return log_entries.select(
        "table_name",
        "rows_before",
        "rows_staged",
        "rows_replaced",
        "rows_after",
        "seconds",
    )
