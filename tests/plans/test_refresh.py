from dataclasses import replace

from cdcmart.models.catalog import with_upstream
from cdcmart.plans.refresh import catch_up
from cdcmart.plans.runner import run
from cdcmart.plans.warehouse import Warehouse
from cdcmart.sinks.layout import Layout
from cdcmart.sources.feed import Sources
from tests.support.compare import collect_by_key, collect_tables
from tests.support.feeds import TICKET_TABLE, february


def test_catch_up_matches_full_rebuild(spark, mixed_dir, loaded):
    sources = Sources.open(spark, mixed_dir)
    warehouse = replace(Warehouse.fresh(spark), layout=Layout(rows_per_file=50))
    catch_up(warehouse, sources.before(february(29, 2)))
    catch_up(warehouse, sources)
    assert collect_tables(warehouse) == collect_tables(loaded)


def test_catch_up_rewrites_only_affected_rows(spark, feed, sources_of):
    warehouse = Warehouse.fresh(spark)
    table_name = "customer_first_tx"
    feed.sale("was first", february(5), 1, "C1")
    feed.sale("unrelated", february(5), 1, "C2")
    catch_up(warehouse, sources_of(feed), [table_name])
    feed.sale("came late", february(1), 1, "C1", load_date=february(9))
    catch_up(warehouse, sources_of(feed), [table_name])
    _, added_df = warehouse.table(table_name).read_changes(1)
    assert collect_by_key(added_df, "ticket_id", "customer_visit_type") == {
        "was first": "returning",
        "came late": "new",
    }


def test_catch_up_rebuilds_table_written_by_scoped_run(spark, feed, sources_of):
    warehouse = Warehouse.fresh(spark)
    table_name = "daily_customer_cnt"
    feed.sale("outside the window", february(1), 1, "C1")
    feed.sale("inside", february(29), 1, "C1")
    run(warehouse, sources_of(feed), "incr:2024-02-29", with_upstream([table_name]))
    assert warehouse.table(table_name).row_count == 1
    catch_up(warehouse, sources_of(feed), [table_name])
    assert warehouse.table(table_name).row_count == 2


def test_catch_up_incrementally_applies_changes_skipped_or_reverted_by_scoped_runs(
    spark, feed, sources_of
):
    warehouse = Warehouse.fresh(spark)
    table_name = "customer_first_tx"
    feed.sale("voided", february(1), 1, "C1")
    feed.sale("untouched", february(1), 1, "C2")
    feed.sale("reassigned", february(3), 1, "C3")
    feed.sale("reassigned", february(5), 1, "C1")
    run(warehouse, sources_of(feed), "full", with_upstream([table_name]))
    feed.delete(TICKET_TABLE, "voided", february(10))
    feed.sale("recent", february(29), 1)
    expected = {
        "untouched": ("C2", "new"),
        "reassigned": ("C1", "new"),
        "recent": (None, "walk_in"),
    }
    for scope in ("incr:2024-02-29", "range:2024-02-03:0"):
        run(warehouse, sources_of(feed), scope, with_upstream([table_name]))
        catch_up(warehouse, sources_of(feed), [table_name])
        assert (
            collect_by_key(
                warehouse.read(table_name),
                "ticket_id",
                "customer_id",
                "customer_visit_type",
            )
            == expected
        )
        assert not warehouse.table(table_name).version.replaced_all
