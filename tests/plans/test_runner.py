from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from cdcmart.defaults import CUTOFF, INCREMENTAL_SCOPE
from cdcmart.jobs.drills import DrillStop, inject_write_failure
from cdcmart.jobs.sql import INCREMENTAL_CTES, LOOKBACK_CTES
from cdcmart.models.catalog import MODELS, with_upstream
from cdcmart.models.sql import with_model_ctes
from cdcmart.plans.runner import run
from cdcmart.plans.scope import InvalidScope, Scope
from cdcmart.plans.strategies import RunOptions, ScopedWriter
from cdcmart.plans.warehouse import Warehouse
from cdcmart.sinks.layout import Layout
from cdcmart.sinks.upkeep import restore
from cdcmart.sources.feed import Sources
from tests.support.compare import (
    assert_matches_sql,
    collect_by_key,
    collect_tables,
    to_multiset,
    rows_of,
)
from tests.support.feeds import TICKET_LINE_TABLE, TICKET_TABLE, february

SALES_TABLES = with_upstream(["ticket_sales"])


@pytest.mark.parametrize("name", MODELS)
def test_initial_load_matches_reference_sql(loaded, mixed_dir, name):
    assert_matches_sql(loaded.read(name), with_model_ctes(f"FROM {name}"), mixed_dir)


@pytest.mark.parametrize(
    ("scope", "steps"),
    [(INCREMENTAL_SCOPE, INCREMENTAL_CTES), (Scope.looking_back(), LOOKBACK_CTES)],
    ids=["incremental", "lookback"],
)
def test_data_skipping_on_large_tables_preserves_results(
    spark, mixed_dir, scope, steps
):
    sources = Sources.open(spark, mixed_dir)
    warehouse = replace(Warehouse.fresh(spark), layout=Layout(rows_per_file=25))
    run(warehouse, sources.before(CUTOFF), "full")
    run(warehouse, sources, scope)
    for name in MODELS:
        assert not warehouse.table(name).is_small
        assert_matches_sql(
            warehouse.read(name),
            with_model_ctes(f"FROM after_{name}", **steps),
            mixed_dir,
        )


def test_reruns_are_idempotent(spark, mixed_dir, loaded):
    sources = Sources.open(spark, mixed_dir)
    warehouse = Warehouse.fresh(spark)
    for scope in ("full", "full", "org:O001"):
        run(warehouse, sources, scope)
    assert collect_tables(warehouse) == collect_tables(loaded)


def test_empty_sources_produce_empty_tables(spark, empty_dir):
    warehouse = Warehouse.fresh(spark)
    run(warehouse, Sources.open(spark, empty_dir), INCREMENTAL_SCOPE)
    assert collect_tables(warehouse) == dict.fromkeys(MODELS, to_multiset([]))


def test_invalid_scope_key_raises_before_any_write(spark, empty_dir, tmp_path):
    with pytest.raises(InvalidScope):
        run(
            Warehouse(spark, str(tmp_path)),
            Sources.open(spark, empty_dir),
            "stores:S0001",
        )
    assert list(tmp_path.iterdir()) == []


def test_run_log_records_row_counts_and_duplicate_keys(spark, feed, sources_of):
    warehouse = Warehouse.fresh(spark)
    tables = with_upstream(["ticketline_sales"])
    feed.sale("1", february(28), 5)
    run(warehouse, sources_of(feed), "full", tables)
    feed.event(TICKET_TABLE, "twin", {"id": "1"}, february(29))
    run(warehouse, sources_of(feed), INCREMENTAL_SCOPE, tables)
    log_df = warehouse.run_log().filter(
        "table_name = 'ticketline_sales' AND seconds > 0"
    )
    assert collect_by_key(
        log_df,
        "scope_key",
        "strategy",
        "rows_before",
        "rows_staged",
        "rows_removed",
        "repeated_keys",
    ) == {
        "full": ("truncate_insert", 0, 1, 0, None),
        INCREMENTAL_SCOPE: ("merge", 1, 2, 1, 1),
    }


def test_failed_run_logs_completed_writes(spark, feed, sources_of):
    feed.event(TICKET_TABLE, "1", {"subtotal": "unavailable"})
    warehouse = Warehouse.fresh(spark)
    with pytest.raises(PySparkException, match="cannot read subtotal"):
        run(
            warehouse,
            sources_of(feed),
            "full",
            ["tenant_stores", "base_pos_ticket", "daily_customer_cnt"],
        )
    assert collect_by_key(warehouse.run_log(), "table_name", "run_finished") == {
        "tenant_stores": False
    }


def test_write_retries_after_concurrent_commit(spark, feed, sources_of):
    feed.event(TICKET_TABLE, "1", {})
    feed.event(TICKET_TABLE, "1", {}, store_id="S0002")
    sources = sources_of(feed)
    warehouse = Warehouse.fresh(spark)
    tables = ["base_pos_ticket"]

    def inject_concurrent_run(table_name, _df):
        if not warehouse.table(table_name).exists:
            run(warehouse, sources, "store:S0002", tables)

    run(replace(warehouse, audit=inject_concurrent_run), sources, "store:S0001", tables)
    assert rows_of(warehouse.read("base_pos_ticket"), "store_id") == to_multiset(
        [("S0001",), ("S0002",)]
    )


def test_watermark_rollback_during_run_does_not_skip_changes(spark, feed, sources_of):
    for day in (1, 10, 20):
        feed.sale(str(day), february(day), 1)
    sources = sources_of(feed)
    warehouse = Warehouse.fresh(spark)
    tables = ["base_pos_ticket", "base_pos_ticketline"]
    run(warehouse, sources.before(february(5)), "full", tables)
    run(warehouse, sources, "full", tables)
    with ScopedWriter(
        warehouse, sources, Scope.of("full"), None, RunOptions()
    ).sharing_log(tables) as writer:
        restore(warehouse.table("base_pos_ticket"), 1)
        writer.write(MODELS["base_pos_ticket"])
    assert rows_of(warehouse.read("base_pos_ticket"), "ticket_id") == to_multiset(
        [("1",), ("10",), ("20",)]
    )


def test_resumed_run_writes_remaining_tables_and_logs_all_tables(
    spark, feed, sources_of
):
    warehouse = Warehouse.fresh(spark)
    feed.sale("1", february(28), 5)
    feed.sale("twin", february(28), 7, record_data='{"id": "1"}')
    feed.event(TICKET_LINE_TABLE, "without a payload", None, february(28))
    sources = sources_of(feed)
    for _ in range(2):
        with pytest.raises(DrillStop):
            run(
                inject_write_failure(warehouse, "ticket_sales"),
                sources,
                INCREMENTAL_SCOPE,
                SALES_TABLES,
                resume=True,
            )
    run(warehouse, sources, INCREMENTAL_SCOPE, SALES_TABLES, resume=True)

    baseline_warehouse = Warehouse.fresh(spark)
    run(baseline_warehouse, sources, INCREMENTAL_SCOPE, SALES_TABLES)
    assert collect_tables(warehouse, SALES_TABLES) == collect_tables(
        baseline_warehouse, SALES_TABLES
    )
    assert {warehouse.table(name).number for name in SALES_TABLES} == {1}
    log_df, expected_log_df = (
        wh.run_log().filter("run_finished").drop("run_id", "seconds")
        for wh in (warehouse, baseline_warehouse)
    )
    assert rows_of(log_df) == rows_of(expected_log_df)
    assert (
        collect_by_key(log_df, "table_name", "repeated_keys")["ticketline_sales"] == 1
    )


@pytest.mark.parametrize("difference", [None, "scope", "options", "input", "finished"])
def test_resume_reuses_only_valid_writes_from_matching_unfinished_run(
    spark, feed, sources_of, difference
):
    feed.sale("1", february(28), 5, "C1")
    sources = sources_of(feed)
    warehouse = Warehouse.fresh(spark)
    tables = with_upstream(["customer_first_tx"])
    with pytest.raises(DrillStop):
        run(
            inject_write_failure(warehouse, "customer_first_tx"),
            sources,
            "full",
            tables,
        )
    if difference == "input":
        restore(warehouse.table("base_pos_ticket"), 1)
    if difference == "finished":
        run(warehouse, sources, "full", tables, resume=True)
    scope = "store:S0001" if difference == "scope" else "full"
    run(
        warehouse,
        sources,
        scope,
        tables,
        RunOptions(apply_deletes=difference == "options"),
        resume=True,
    )
    assert warehouse.table("customer_first_tx_timestamp").number == (
        2 if difference else 1
    )
