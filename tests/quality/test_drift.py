from cdcmart.defaults import CUTOFF
from cdcmart.models.catalog import BASE_TABLES
from cdcmart.plans.derive import derive_table
from cdcmart.plans.replay import build_warehouse_as_of
from cdcmart.plans.runner import run
from cdcmart.quality.drift import hourly_drift, rebuild_base_tables
from tests.support.compare import collect_by_key, rows_of
from tests.support.feeds import TICKET_TABLE, INVENTORY_TABLE, february


def test_base_tables_rebuilt_from_initial_load_match_full_log_replay(feed, sources_of):
    def add_inventory_event(inventory_id, quantity, day, **overrides):
        return feed.event(
            INVENTORY_TABLE,
            inventory_id,
            {"quantity_on_hand": quantity},
            february(day),
            **overrides
        )

    for inventory_id in (
        "untouched",
        "corrected",
        "deleted",
        "overtaken",
        "stays deleted",
        "revived",
        "no load date",
        None,
    ):
        add_inventory_event(inventory_id, 1, day=5)
    add_inventory_event("corrected", 1, day=5, store_id=None)
    feed.events.append(add_inventory_event("corrected", 2, day=29))
    add_inventory_event(None, 2, day=29)
    feed.delete(INVENTORY_TABLE, "deleted", february(27), load_date=CUTOFF)
    add_inventory_event("overtaken", 2, day=1, load_date=february(29))
    feed.delete(INVENTORY_TABLE, "stays deleted", february(9))
    add_inventory_event("stays deleted", 2, day=7, load_date=february(29))
    feed.delete(INVENTORY_TABLE, "revived", february(9))
    add_inventory_event("revived", 2, day=29)
    add_inventory_event("no load date", 2, day=9, load_date=None)
    feed.event(INVENTORY_TABLE, "no payload", None, february(29))
    sources = sources_of(feed)
    warehouse = build_warehouse_as_of(sources, CUTOFF, BASE_TABLES)
    initial_tables = {name: warehouse.table(name) for name in BASE_TABLES}
    run(warehouse, sources, "range:2024-02-05:0", ["base_inventory"])

    rebuilt_tables = rebuild_base_tables(sources.pos_staging, initial_tables, CUTOFF)
    assert rebuilt_tables["base_inventory"].count() == 8
    for name in BASE_TABLES:
        assert rows_of(rebuilt_tables[name]) == rows_of(derive_table(sources, name))


def test_hourly_drift_does_not_rescan_change_log_per_base_table(spark, feed, tmp_path):
    feed.sale("voided", february(1), 1)
    feed.sale("kept", february(1), 2)
    feed.delete(TICKET_TABLE, "voided", february(29))
    drift_df = hourly_drift(spark, feed.write(tmp_path))
    assert not any("pos_staging" in file for file in drift_df.inputFiles())
    assert collect_by_key(
        drift_df, "store_id", "changed_rows", "stored_net_sales", "rebuilt_net_sales"
    ) == {"S0001": (1, 3, 2)}
