"""Tests for how each run scope and option affects a single table."""

import pytest

from cdcmart.models.catalog import with_upstream
from cdcmart.plans.runner import run
from cdcmart.plans.scope import Scope
from cdcmart.plans.strategies import RunOptions
from cdcmart.plans.warehouse import Warehouse
from tests.support.compare import collect_by_key
from tests.support.feeds import (
    TICKET_LINE_TABLE,
    TICKET_TABLE,
    INVENTORY_TABLE,
    february,
    make_line_payload,
)

INCREMENTAL_KEY = "incr:2024-02-29"


@pytest.fixture
def run_on(spark, feed, sources_of):
    """Run a scope on the current feed for a table and its upstream dependencies, then return that table."""
    warehouse = Warehouse.fresh(spark)

    def run_and_read(table_name, scope, **options):
        run(
            warehouse,
            sources_of(feed),
            scope,
            with_upstream([table_name]),
            RunOptions(**options),
        )
        return warehouse.read(table_name)

    return run_and_read


@pytest.fixture
def stock_after(run_on):
    def run_and_collect_quantities(scope, **options):
        return collect_by_key(
            run_on("base_inventory", scope, **options),
            "inventory_id",
            "quantity_on_hand",
        )

    return run_and_collect_quantities


def count(feed, inventory_id, quantity, day, **overrides):
    feed.event(
        INVENTORY_TABLE,
        inventory_id,
        {"quantity_on_hand": quantity},
        february(day),
        **overrides
    )


@pytest.mark.parametrize("scope", [INCREMENTAL_KEY, "full"])
@pytest.mark.parametrize("apply_deletes", [False, True])
def test_bronze_ingests_events_loaded_at_or_after_watermark(
    feed, stock_after, scope, apply_deletes
):
    count(feed, "overtaken", 1, day=5)
    count(feed, "deleted", 2, day=5)
    stock_after("full")
    count(feed, "overtaken", 3, day=1, load_date=february(9))
    count(feed, "at the watermark", 4, day=5)
    count(feed, "before the watermark", 5, day=4)
    feed.delete(INVENTORY_TABLE, "deleted", february(9))
    expected = {"overtaken": 1, "at the watermark": 4} | (
        {} if apply_deletes else {"deleted": 2}
    )
    assert stock_after(scope, apply_deletes=apply_deletes) == expected


@pytest.mark.parametrize(("backfill_by_record", "quantity"), [(False, 1), (True, 2)])
def test_range_scope_replays_only_events_in_range_unless_backfilling_by_record(
    feed, stock_after, backfill_by_record, quantity
):
    count(feed, "unit", 1, day=5)
    count(feed, "unit", 2, day=9)
    stock_after("full")
    count(feed, "outside", 3, day=6)
    assert stock_after("range:2024-02-05:1", backfill_by_record=backfill_by_record) == {
        "unit": quantity
    }


@pytest.mark.parametrize("hold_watermark", [False, True])
def test_incremental_run_after_repair_skips_other_store_changes_unless_watermark_is_held(
    feed, stock_after, hold_watermark
):
    count(feed, "old", 1, day=1)
    stock_after("full")
    count(feed, "other store", 2, day=5, store_id="S0002")
    count(feed, "repaired", 3, day=9)
    assert stock_after("store:S0001", hold_watermark=hold_watermark) == {
        "old": 1,
        "repaired": 3,
    }
    assert ("other store" in stock_after(INCREMENTAL_KEY)) == hold_watermark


def test_repair_clears_store_with_no_live_records(feed, stock_after):
    count(feed, "ours", 1, day=1)
    count(feed, "theirs", 2, day=1, store_id="S0002")
    stock_after("full")
    feed.delete(INVENTORY_TABLE, "ours", february(2))
    feed.delete(INVENTORY_TABLE, "theirs", february(2), store_id="S0002")
    assert stock_after("store:S0001") == {"theirs": 2}


def test_org_scope_resolves_stores_at_run_start(feed, run_on):
    run_on("tenant_stores", "full")
    feed.store("S0001", "O002", february(1))
    feed.store("joined", "O001", february(1))
    assert collect_by_key(
        run_on("tenant_stores", "org:O001"), "store_id", "org_id"
    ) == {"S0001": "O002"}


def test_totals_for_ticket_in_window_include_older_lines(feed, run_on):
    feed.sale("inside", february(1), 1)
    feed.sale("outside", february(1), 1)
    run_on("ticket_sales", "full")
    feed.event(TICKET_LINE_TABLE, "a", make_line_payload("inside", 2), february(27, 0))
    feed.event(
        TICKET_LINE_TABLE, "b", make_line_payload("outside", 2), february(26, 23)
    )
    assert collect_by_key(
        run_on("ticket_sales", INCREMENTAL_KEY), "ticket_id", "gross_sales"
    ) == {"inside": 3, "outside": 1}


@pytest.mark.parametrize(("replace_window", "days_left"), [(False, 1), (True, 0)])
def test_stale_daily_row_remains_unless_window_is_replaced(
    feed, run_on, replace_window, days_left
):
    feed.sale("1", february(28), 1, "C1")
    run_on("daily_customer_cnt", "full")
    feed.delete(TICKET_TABLE, "1", february(29))
    daily_counts_df = run_on(
        "daily_customer_cnt",
        INCREMENTAL_KEY,
        replace_window=replace_window,
        apply_deletes=True,
    )
    assert daily_counts_df.count() == days_left


def test_replace_window_with_deletes_removes_voided_tickets_in_window(feed, run_on):
    for key, day in (("voided long ago", 1), ("voided", 28), ("kept", 28)):
        feed.sale(key, february(day), len(key))
    run_on("hourly_sales", "full")
    feed.delete(TICKET_TABLE, "voided long ago", february(29))
    feed.delete(TICKET_TABLE, "voided", february(29))
    hourly_sales_df = run_on(
        "hourly_sales", INCREMENTAL_KEY, replace_window=True, apply_deletes=True
    )
    assert collect_by_key(hourly_sales_df, "hour_close", "net_sales") == {
        february(1): 15,
        february(28): 4,
    }


def test_lookback_populates_empty_table(feed, run_on):
    run_on("daily_customer_cnt", "full")
    feed.sale("1", february(5), 1, "C1")
    assert run_on("daily_customer_cnt", Scope.looking_back()).count() == 1
