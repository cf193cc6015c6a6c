from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, md5

from cdcmart.defaults import CUTOFF
from cdcmart.functions.columns import sum_columns
from cdcmart.jobs import runs, sql
from cdcmart.monitoring.run_costs import aggregate_run_costs, labelled, recording_events
from cdcmart.operators.selections import StoreSelection
from cdcmart.sinks.table import Table
from cdcmart.sinks.upkeep import compact, tidy
from cdcmart.sinks.writes import merge, replace_all, replace_where
from tests.support.compare import (
    assert_matches_sql,
    collect_by_key,
    to_multiset,
    rows_of,
)
from tests.support.feeds import (
    TICKET_LINE_TABLE,
    TICKET_TABLE,
    Feed,
    february,
    make_line_payload,
)
from tests.support.replay import ReferenceWarehouse

REFERENCE_SQL = {
    runs.warehouse_first_load: sql.WAREHOUSE_FIRST_LOAD_SQL,
    runs.incremental_run: sql.INCREMENTAL_RUN_SQL,
    runs.weekly_refresh_run: sql.WEEKLY_REFRESH_RUN_SQL,
    runs.range_backfill_run: sql.RANGE_BACKFILL_RUN_SQL,
    runs.monthly_full_run: sql.MONTHLY_FULL_RUN_SQL,
    runs.store_repair_run: sql.STORE_REPAIR_RUN_SQL,
    runs.org_repair_run: sql.ORG_REPAIR_RUN_SQL,
    runs.lookback_run: sql.LOOKBACK_RUN_SQL,
    runs.strict_incremental_run: sql.STRICT_INCREMENTAL_RUN_SQL,
    runs.repair_then_incremental_run: sql.REPAIR_THEN_INCREMENTAL_RUN_SQL,
    runs.catch_up_run: sql.CATCH_UP_RUN_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, mixed_dir, job):
    assert_matches_sql(job(spark, mixed_dir), REFERENCE_SQL[job], mixed_dir)


def test_write_metrics_match_reference_sql(spark, mixed_dir):
    metrics = runs.run_write_metrics(spark, mixed_dir)
    assert_matches_sql(
        metrics.filter("seconds > 0").drop("seconds"),
        sql.RUN_WRITE_COUNTS_SQL,
        mixed_dir,
    )


def test_queue_with_all_run_types_matches_reference_warehouse(
    spark, mixed_dir, tmp_path
):
    run_keys = (
        "full",
        "range:2024-02-26:6",
        "org:O001",
        "daily:2024-02-29",
        "store:moved",
        "incr:2024-02-29",
    )
    feed = Feed.read(mixed_dir)
    expected = ReferenceWarehouse(mixed_dir, CUTOFF)
    feed.tables["run_requests"].clear()
    for i, run_key in enumerate(run_keys, start=1):
        requested_at = CUTOFF + i * timedelta(hours=8)
        feed.request(run_key, requested_at)
        expected.run(run_key, requested_at)
    assert rows_of(runs.queued_runs(spark, feed.write(tmp_path))) == to_multiset(
        expected.read("hourly_sales")
    )


def test_queued_runs_execute_in_order_as_of_request_time(spark, feed, tmp_path, caplog):
    feed.sale("voided", february(1), 1)
    feed.request("full", february(27))
    feed.delete(TICKET_TABLE, "voided", february(28, 1))
    feed.request("incr:2024-02-29", february(28, 3))
    feed.request("store:S0001", february(28, 4))
    feed.request("stores:S0001", february(28, 5))
    feed.sale("corrected", february(28, 6), 2)
    feed.request("incr:2024-02-29", february(29, 1))
    feed.event(
        TICKET_LINE_TABLE,
        "corrected",
        make_line_payload("corrected", 3),
        february(29, 2),
    )

    report = runs.queued_runs(spark, feed.write(tmp_path))
    assert rows_of(report, "hour_close", "net_sales") == to_multiset(
        [(february(28, 6), 2)]
    )
    assert "request 4 is skipped: 'stores:S0001'" in caplog.text


def test_count_row_changes_does_not_shuffle_unchanged_rows(spark, tmp_path):
    df = spark.range(50_000).withColumns(
        {"store_id": lit("a"), "note": md5(F.bin("id"))}
    )
    initial_table = replace_all(Table.open(spark, str(tmp_path)), df).after
    with_null_notes = merge(
        initial_table,
        df.filter("id < 3").withColumn("note", lit(None).cast("string")),
        ["id"],
    ).after
    # Row 2 has its note restored, row 3 is rewritten unchanged, and row 4 is duplicated.
    final_table = merge(
        with_null_notes, df.filter("id IN (2, 3, 4)").union(df.filter("id = 4")), ["id"]
    ).after
    aggregations = sum_columns(
        "rows_before", "rows_removed", "rows_added", "rows_after"
    )
    with recording_events(spark) as event_log, labelled(spark, "counting"):
        assert runs.count_row_changes(final_table, initial_table.number).agg(
            *aggregations
        ).first() == (50_000, 2, 3, 50_001)
    assert aggregate_run_costs(spark, event_log).first().bytes_shuffled < 50_000


@pytest.mark.parametrize("upkeep", [Table.newest, tidy, compact])
def test_count_row_changes_handles_nulls_duplicates_and_rewritten_files(
    spark, tmp_path, upkeep
):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "store_id string, id int, note string")

    null_key_row = ("a", None, None)
    unchanged_row = ("a", 1, "kept")
    table = replace_all(
        Table.open(spark, str(tmp_path)),
        make_df(
            null_key_row, null_key_row, unchanged_row, unchanged_row, (None, 2, "old")
        ),
    ).after
    baseline_table = merge(table, make_df((None, 2, "newer")), ["id"]).after
    after_maintenance = upkeep(
        merge(
            baseline_table, make_df(null_key_row, ("came and went", 3, None)), ["id"]
        ).after
    )
    after_delete = replace_where(
        after_maintenance, make_df(), StoreSelection(("came and went",))
    ).after
    final_table = merge(
        after_delete, make_df((None, 2, None), ("b", 4, None), ("b", 4, None)), ["id"]
    ).after

    columns = ("store_id", "rows_before", "rows_removed", "rows_added", "rows_after")
    changed, unchanged = (
        collect_by_key(runs.count_row_changes(final_table, snapshot.number), *columns)
        for snapshot in (baseline_table, final_table)
    )
    assert changed == {"a": (4, 1, 0, 3), None: (1, 1, 1, 1), "b": (0, 0, 2, 2)}
    assert unchanged == {"a": (3, 0, 0, 3), None: (1, 0, 0, 1), "b": (2, 0, 0, 2)}
