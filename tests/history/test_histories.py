from datetime import date

import pytest

from cdcmart.history import sql, stock, stores, tickets
from tests.support.compare import assert_matches_sql, collect_by_key
from tests.support.feeds import INVENTORY_TABLE, february

REFERENCE_SQL = {
    stores.store_history: sql.STORE_HISTORY_SQL,
    stores.sales_by_org_at_sale_time: sql.SALES_BY_ORG_AT_SALE_TIME_SQL,
    tickets.ticket_history: sql.TICKET_HISTORY_SQL,
    tickets.line_price_corrections: sql.LINE_PRICE_CORRECTIONS_SQL,
    tickets.visit_type_changes: sql.VISIT_TYPE_CHANGES_SQL,
    stock.inventory_daily_value: sql.INVENTORY_DAILY_VALUE_SQL,
    stock.cost_lot_groups: sql.COST_LOT_GROUPS_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, mixed_dir, job):
    assert_matches_sql(job(spark, mixed_dir), REFERENCE_SQL[job], mixed_dir)


def test_daily_stock_is_forward_filled_except_while_deleted(feed, sources_of):
    feed.event(
        INVENTORY_TABLE,
        "1",
        {"quantity_on_hand": 2, "cost_with_excise": 3},
        february(-5),
    )
    feed.delete(INVENTORY_TABLE, "1", february(3))
    feed.event(
        INVENTORY_TABLE,
        "1",
        {"quantity_on_hand": 9, "cost_with_excise": 3},
        february(4, 8),
    )
    feed.event(INVENTORY_TABLE, "1", {"quantity_on_hand": -1}, february(4, 9))
    feed.delete(INVENTORY_TABLE, "1", february(6))
    daily_stock = stock.daily_stock(
        sources_of(feed).pos_staging, date(2024, 2, 1), date(2024, 2, 5)
    )
    levels = {
        stock_date.day: level
        for stock_date, level in collect_by_key(
            daily_stock, "stock_date", "quantity_on_hand", "stock_value"
        ).items()
    }
    assert levels == {1: (2, 6), 2: (2, 6), 4: (-1, 0), 5: (-1, 0)}


def test_chain_exceeding_max_task_edges_forms_single_lot(feed, build):
    for i in range(100, 160):
        feed.event(
            INVENTORY_TABLE,
            str(i),
            {"batch_id": i // 2, "invoice_line_id": (i + 1) // 2},
        )
    feed.event(INVENTORY_TABLE, "alone", {"batch_id": 80})
    lots = collect_by_key(
        stock.group_lots(build("base_inventory"), max_task_edges=10),
        "inventory_id",
        "lot_id",
        "lot_units",
    )
    assert lots == {str(i): ("100", 60) for i in range(100, 160)} | {
        "alone": ("alone", 1)
    }
