"""Single-table update strategies, each replayed against a snapshot of the table as of a cutoff."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, to_date

from cdcmart.defaults import (
    BACKFILL_SCOPE,
    CUTOFF,
    INCREMENTAL_SCOPE,
    RELOADED_STORES,
    RUN_TIMES,
    WEEKLY_SCOPE,
)
from cdcmart.functions.columns import alias_columns, sum_columns
from cdcmart.functions.timestamps import truncate_to_week
from cdcmart.models.catalog import MODELS, with_upstream
from cdcmart.operators.rows import compare_by_key
from cdcmart.plans.derive import derive_table
from cdcmart.plans.ordering import concurrently
from cdcmart.plans.refresh import catch_up
from cdcmart.plans.replay import write_standalone_table, build_warehouse_as_of
from cdcmart.plans.runner import run
from cdcmart.plans.scope import Scope
from cdcmart.plans.strategies import (
    RunOptions,
    get_lookback_start,
    merge_rows_since,
    write_window,
)
from cdcmart.plans.warehouse import Warehouse
from cdcmart.sinks.layout import Layout
from cdcmart.sinks.table import Table
from cdcmart.sinks.writes import WriteResult, replace_all
from cdcmart.sources.feed import Sources


def ticket_watermark_merge(
    spark: SparkSession, source_dir: str, earlier_runs: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Return the ticket table after watermark-based merges at each of `earlier_runs` and a final one on all sources."""
    sources = Sources.open(spark, source_dir)
    warehouse = Warehouse.fresh(spark)
    for source_snapshot in (*map(sources.before, earlier_runs), sources):
        run(warehouse, source_snapshot, INCREMENTAL_SCOPE, ["base_pos_ticket"])
    return warehouse.read("base_pos_ticket")


def line_merge_with_deletes(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Merge new events, including deletes, into the ticket line table and return the changed lines."""
    model = MODELS["base_pos_ticketline"]
    write_result = _rerun_bronze(
        spark,
        source_dir,
        model.name,
        cutoff,
        INCREMENTAL_SCOPE,
        RunOptions(apply_deletes=True),
    )
    diff_df = compare_by_key(
        *write_result.after.read_changes(write_result.before.number), model.keys
    )
    return diff_df.filter(isnotnull("action")).select(
        *model.keys,
        "action",
        *alias_columns(
            old_line_total="old.line_total", new_line_total="new.line_total"
        ),
        *alias_columns(old_sync_date="old.sync_date", new_sync_date="new.sync_date"),
    )


def tenant_stores_merge(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the store dimension after merging the stores that changed since its watermark."""
    return _rerun_bronze(
        spark, source_dir, "tenant_stores", cutoff, INCREMENTAL_SCOPE
    ).after.read()


def inventory_backfill_by_keys(
    spark: SparkSession,
    source_dir: str,
    scope_key: str = BACKFILL_SCOPE,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Return the inventory table after backfilling the latest state of every unit with an event in the date range."""
    options = RunOptions(apply_deletes=True, backfill_by_record=True)
    return _rerun_bronze(
        spark, source_dir, "base_inventory", cutoff, scope_key, options
    ).after.read()


def store_list_reload(
    spark: SparkSession,
    source_dir: str,
    store_ids: Sequence[str] = RELOADED_STORES,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Return the tax log after reloading the given stores from their full history."""
    scope = Scope.of_stores(*store_ids)
    return _rerun_bronze(
        spark, source_dir, "base_pos_ticketline_tax_log", cutoff, scope
    ).after.read()


def ticket_sales_window_merge(
    spark: SparkSession,
    source_dir: str,
    scope_key: str = INCREMENTAL_SCOPE,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Return ticket totals after merging tickets whose latest line is in the window, aggregated over all their lines."""
    model = MODELS["ticket_sales"]
    window = Scope.of(scope_key).window(model.scope_column)
    table, current_df = _get_stored_and_current(spark, source_dir, model.name, cutoff)
    return write_window(table, model, current_df, window).after.read()


def line_taxes_lookback_merge(
    spark: SparkSession,
    source_dir: str,
    lookback: timedelta = timedelta(days=1),
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Return line taxes after merging rows since the table's latest date minus `lookback`. No scope key is needed."""
    model = MODELS["ticketline_taxes"]
    table, current_df = _get_stored_and_current(spark, source_dir, model.name, cutoff)
    return merge_rows_since(
        table, model, current_df, get_lookback_start(table, lookback) or datetime.max
    ).after.read()


def hourly_window_replace(
    spark: SparkSession,
    source_dir: str,
    scope_key: str = WEEKLY_SCOPE,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Return the hourly report after overwriting each day in the window, so no stale rows remain in it."""
    model = MODELS["hourly_sales"]
    window = Scope.of(scope_key).window(model.scope_column)
    table, current_df = _get_stored_and_current(spark, source_dir, model.name, cutoff)
    return write_window(
        table, model, current_df, window, replace_window=True
    ).after.read()


def hourly_changed_hours_refresh(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Refresh the (store, hour) groups affected by new events and return those whose report rows changed.

    A refresh replaces entire groups, so only the rows it removed and added need to be compared.
    """
    sources = Sources.open(spark, source_dir)
    model = MODELS["hourly_sales"]
    warehouse = build_warehouse_as_of(sources, cutoff, with_upstream([model.name]))
    table_before = warehouse.table(model.name)
    catch_up(warehouse, sources, [model.name])

    diff_df = compare_by_key(
        *table_before.newest().read_changes(table_before.number), model.keys
    )
    hourly_diff = diff_df.groupBy("store_id", "hour_close").agg(
        *alias_columns(
            rows_before=count("old"), rows_after=count("new"), changes=count("action")
        ),
        *sum_columns(net_sales_before="old.net_sales", net_sales_after="new.net_sales"),
    )
    return hourly_diff.filter(col("changes") > 0).drop("changes")


def clustered_rewrite(
    spark: SparkSession, source_dir: str, rows_per_file: int = Layout.rows_per_file
) -> DataFrame:
    """Write sale lines clustered by closing week, store and day, and return totals and file counts per store and day.

    Sorting by week first lets single-date queries skip most files, even when a store's lines fill less than one file.
    """
    table_name = "ticketline_sales"
    layout = Layout(
        (truncate_to_week("date_close"), "store_id"),
        ordered=True,
        rows_per_file=rows_per_file,
    )
    table = replace(Warehouse.fresh(spark), layout=layout).table(table_name)
    clustered_df = replace_all(
        table, derive_table(Sources.open(spark, source_dir), table_name)
    ).after.read()
    return clustered_df.groupBy(
        "store_id", to_date("date_close").alias("sale_date")
    ).agg(
        count("*").alias("line_count"),
        F.sum("line_total").alias("gross_sales"),
        count_distinct("_metadata.file_name").alias("file_count"),
    )


def _rerun_bronze(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    cutoff: datetime,
    scope: str | Scope,
    options: RunOptions = RunOptions(),
) -> WriteResult:
    sources = Sources.open(spark, source_dir)
    return run(
        build_warehouse_as_of(sources, cutoff, [table_name]),
        sources,
        scope,
        [table_name],
        options,
    ).writes[table_name]


def _get_stored_and_current(
    spark: SparkSession, source_dir: str, table_name: str, cutoff: datetime
) -> tuple[Table, DataFrame]:
    sources = Sources.open(spark, source_dir)
    stored_table, current_df = concurrently(
        spark,
        lambda: write_standalone_table(sources.before(cutoff), table_name),
        lambda: derive_table(sources, table_name),
    )
    return stored_table, current_df
