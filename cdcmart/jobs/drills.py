"""Drills that exercise crash recovery and concurrent runs on a cluster's own file system."""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from cdcmart.defaults import CUTOFF, INCREMENTAL_SCOPE, STORE_SCOPE, WEEKLY_SCOPE
from cdcmart.functions.columns import sum_columns_or_zero
from cdcmart.models.catalog import MODELS
from cdcmart.operators.rows import union_all
from cdcmart.plans.ordering import concurrently
from cdcmart.plans.replay import build_warehouse_as_of
from cdcmart.plans.runner import run
from cdcmart.plans.strategies import RunOptions
from cdcmart.plans.warehouse import Warehouse
from cdcmart.sources.feed import Sources


class DrillStop(Exception):
    """Raised by a drill to simulate a crash during a run."""


def inject_write_failure(warehouse: Warehouse, table_name: str) -> Warehouse:
    """Return a copy of `warehouse` whose writes to `table_name` fail after writing files but before committing."""

    def fail_before_commit(name: str, _df: DataFrame) -> None:
        if name == table_name:
            raise DrillStop(name)

    return replace(warehouse, audit=fail_before_commit)


def run_restart(
    spark: SparkSession,
    source_dir: str,
    scope_key: str = WEEKLY_SCOPE,
    stop_at: str = "ticket_sales",
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Fail a run mid-write and resume it. Return each table's visible row counts before, at the failure and after."""
    sources = Sources.open(spark, source_dir)
    warehouse = build_warehouse_as_of(sources, cutoff)
    before_run = _read_visible_rows(warehouse)
    with suppress(DrillStop):
        run(inject_write_failure(warehouse, stop_at), sources, scope_key)
    at_failure = _read_visible_rows(warehouse)
    run(Warehouse(spark, warehouse.root), sources, scope_key, resume=True)
    after_resume = _read_visible_rows(warehouse)

    # A table version shared by several snapshots is scanned once and counts towards each of them.
    snapshots = {
        "rows_before": before_run,
        "rows_at_stop": at_failure,
        "rows_after": after_resume,
    }
    flagged_dfs = (
        df.withColumns(
            {
                count_column: lit(int(version in snapshot))
                for count_column, snapshot in snapshots.items()
            }
        )
        for version, df in (before_run | at_failure | after_resume).items()
    )
    table_names_df = spark.range(1).select(
        explode(lit(list(MODELS))).alias("table_name")
    )
    return (
        union_all([table_names_df, *flagged_dfs])
        .groupBy("table_name")
        .agg(*sum_columns_or_zero(*snapshots))
    )


def _read_visible_rows(warehouse: Warehouse) -> dict[tuple[str, int], DataFrame]:
    """Map each (table name, current version) to its visible rows, projected to a single `table_name` column."""
    return {
        (table_name, warehouse.table(table_name).number): warehouse.read(
            table_name
        ).select(lit(table_name).alias("table_name"))
        for table_name in MODELS
    }


def run_concurrently(warehouse: Warehouse, sources: Sources, *scope_keys: str) -> None:
    """Execute one run per scope key concurrently.

    On a write conflict, the later run retries that table. Repairs do not advance the watermarks,
    so a scheduled run misses no changes regardless of commit order.
    """
    options = RunOptions(hold_watermark=True)
    concurrently(
        warehouse.spark,
        *(partial(run, warehouse, sources, key, options=options) for key in scope_keys)
    )


def overlapping_runs(
    spark: SparkSession,
    source_dir: str,
    repair_key: str = STORE_SCOPE,
    scheduled_key: str = INCREMENTAL_SCOPE,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Execute a store repair and a scheduled run concurrently and return the hourly report.

    The result is the same as executing the scheduled run first and the repair second.
    """
    sources = Sources.open(spark, source_dir)
    warehouse = build_warehouse_as_of(sources, cutoff)
    run_concurrently(warehouse, sources, repair_key, scheduled_key)
    return warehouse.read("hourly_sales")
