import pytest
from pyspark.errors import StreamingQueryException

from cdcmart.plans.warehouse import Warehouse
from cdcmart.streaming import monitors, sql
from cdcmart.streaming.feed import start_table_stream, stream_staging
from tests.support.compare import assert_matches_sql

REFERENCE_SQL = {
    monitors.stream_delivery_dedup: sql.DISTINCT_CHANGES_SQL,
    monitors.stream_hourly_activity: sql.HOURLY_ACTIVITY_SQL,
    monitors.stream_feed_sessions: sql.FEED_SESSIONS_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_resumed_stream_matches_reference_sql_after_each_batch(
    spark, deliveries, root, job
):
    for source_dir in deliveries(3):
        assert_matches_sql(job(spark, source_dir, root), REFERENCE_SQL[job], source_dir)


def test_stream_supports_single_file_source(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    assert_matches_sql(
        monitors.stream_feed_sessions(spark, source_dir),
        sql.FEED_SESSIONS_SQL,
        source_dir,
    )


def test_batch_written_but_not_checkpointed_is_counted_once(spark, deliveries, root):
    *_, source_dir = deliveries(3)
    table = Warehouse(spark, root).side_table("activity")
    events_df = stream_staging(spark, source_dir, files_per_batch=1)

    def write_and_crash(target_table, batch_df, commit_metadata):
        monitors.add_activity(target_table, batch_df, commit_metadata)
        if commit_metadata["batch"] == 1:
            raise RuntimeError("stopped by the test")

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        start_table_stream(events_df, table, write_and_crash).awaitTermination()
    start_table_stream(events_df, table, monitors.add_activity).awaitTermination()
    assert_matches_sql(table.newest().read(), sql.HOURLY_ACTIVITY_SQL, source_dir)
