import pytest

from cdcmart.jobs import merges, sql
from tests.support.compare import assert_matches_sql

REFERENCE_SQL = {
    merges.ticket_watermark_merge: sql.TICKET_WATERMARK_MERGE_SQL,
    merges.line_merge_with_deletes: sql.LINE_MERGE_WITH_DELETES_SQL,
    merges.tenant_stores_merge: sql.TENANT_STORES_MERGE_SQL,
    merges.inventory_backfill_by_keys: sql.INVENTORY_BACKFILL_BY_KEYS_SQL,
    merges.store_list_reload: sql.STORE_LIST_RELOAD_SQL,
    merges.ticket_sales_window_merge: sql.TICKET_SALES_WINDOW_MERGE_SQL,
    merges.line_taxes_lookback_merge: sql.LINE_TAXES_LOOKBACK_MERGE_SQL,
    merges.hourly_window_replace: sql.HOURLY_WINDOW_REPLACE_SQL,
    merges.hourly_changed_hours_refresh: sql.HOURLY_CHANGED_HOURS_REFRESH_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, mixed_dir, job):
    assert_matches_sql(job(spark, mixed_dir), REFERENCE_SQL[job], mixed_dir)


def test_clustered_rewrite_bounds_file_count_per_store_day(spark, mixed_dir):
    rows_per_file = 10
    daily_counts = merges.clustered_rewrite(spark, mixed_dir, rows_per_file)
    assert_matches_sql(
        daily_counts.drop("file_count"), sql.SALE_LINES_PER_DAY_SQL, mixed_dir
    )
    assert all(
        1 <= row.file_count < row.line_count / rows_per_file + 2
        for row in daily_counts.collect()
    )
