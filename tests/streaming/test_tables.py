import pytest
from pyspark.errors import StreamingQueryException

from cdcmart.jobs.drills import inject_write_failure
from cdcmart.models import sql as model_sql
from cdcmart.models.catalog import with_upstream
from cdcmart.plans.warehouse import Warehouse
from cdcmart.streaming import sql, tables
from cdcmart.streaming.feed import stream_staging
from tests.support.compare import assert_matches_sql, collect_by_key, collect_tables
from tests.support.feeds import TICKET_TABLE, write_staging_file, february

REFERENCE_SQL = {
    tables.stream_ticket_upsert: model_sql.BASE_POS_TICKET_SQL,
    tables.stream_bronze_routing: sql.BASE_ROWS_PER_STORE_SQL,
    tables.stream_ticket_sales: model_sql.TICKET_SALES_SQL,
    tables.stream_visit_types: model_sql.CUSTOMER_FIRST_TX_SQL,
    tables.stream_hourly_sales: model_sql.HOURLY_SALES_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_resumed_stream_matches_reference_sql_after_each_batch(
    spark, deliveries, root, job
):
    for source_dir in deliveries(2):
        assert_matches_sql(job(spark, source_dir, root), REFERENCE_SQL[job], source_dir)


def test_lagging_tables_catch_up_after_write_failure(spark, deliveries, root, loaded):
    warehouse = Warehouse(spark, root)
    table_names = with_upstream(["ticketline_sales"])
    batches = deliveries(2)
    tables.stream_tables(warehouse, next(batches), table_names)
    source_dir = next(batches)
    with pytest.raises(StreamingQueryException, match="DrillStop"):
        tables.stream_tables(
            inject_write_failure(warehouse, "base_pos_ticket"), source_dir, table_names
        )
    assert (
        warehouse.table("base_pos_ticket").number
        < warehouse.table("base_pos_ticketline").number
    )
    tables.stream_tables(warehouse, source_dir, table_names)
    assert collect_tables(warehouse, table_names) == collect_tables(loaded, table_names)


def test_table_added_to_stream_is_backfilled_without_new_events(spark, mixed_dir, root):
    tables.stream_ticket_upsert(spark, mixed_dir, root)
    assert_matches_sql(
        tables.stream_visit_types(spark, mixed_dir, root),
        model_sql.CUSTOMER_FIRST_TX_SQL,
        mixed_dir,
    )


def test_processing_time_trigger_picks_up_new_files(spark, feed, tmp_path, root):
    warehouse = Warehouse(spark, root)
    events_df = stream_staging(spark, feed.write(tmp_path))
    query = tables.start_warehouse_stream(
        warehouse, events_df, ["base_pos_ticket"], every="1 second"
    )
    try:
        query.processAllAvailable()
        write_staging_file([feed.event(TICKET_TABLE, "1", {})], tmp_path)
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.table("base_pos_ticket").row_count == 1


def test_running_stream_quarantines_and_logs_malformed_record_in_same_batch(
    spark, feed, tmp_path, root, caplog
):
    feed.event(TICKET_TABLE, "1", {"subtotal": 5})
    warehouse = Warehouse(spark, root)
    events_df = stream_staging(spark, feed.write(tmp_path))
    query = tables.start_warehouse_stream(
        warehouse, events_df, ["base_pos_ticket"], every="1 second"
    )
    try:
        query.processAllAvailable()
        write_staging_file(
            [feed.event(TICKET_TABLE, "1", {"subtotal": "unavailable"}, february(2))],
            tmp_path,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    quarantined_df = tables.get_quarantine_table(warehouse, "base_pos_ticket").read()
    assert collect_by_key(quarantined_df, "ticket_id", "failed_columns") == {
        "1": "subtotal"
    }
    assert "base_pos_ticket lacks 1 records" in caplog.text


def test_invalid_value_fails_job_until_corrected(spark, feed, tmp_path, root):
    feed.event(TICKET_TABLE, "1", {"subtotal": "unavailable"}, february(1))
    source_dir = feed.write(tmp_path)
    with pytest.raises(tables.QuarantinedRecordsError):
        tables.stream_ticket_upsert(spark, source_dir, root)
    write_staging_file(
        [feed.event(TICKET_TABLE, "1", {"subtotal": 5}, february(2))], tmp_path
    )
    assert collect_by_key(
        tables.stream_ticket_upsert(spark, source_dir, root), "ticket_id", "subtotal"
    ) == {"1": 5}
