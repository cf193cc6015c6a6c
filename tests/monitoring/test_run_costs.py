from hashlib import sha512

import pytest

from cdcmart.defaults import INCREMENTAL_SCOPE, STORE_SCOPE
from cdcmart.jobs.sql import PRUNED_CHANGE_READS_SQL
from cdcmart.monitoring.run_costs import (
    aggregate_run_costs,
    labelled,
    pruned_change_reads,
    recording_events,
    run_cost_report,
)
from cdcmart.plans.replay import replay_through_loader
from cdcmart.plans.scope import Scope
from cdcmart.sinks.layout import Layout
from tests.support.compare import assert_matches_sql, collect_by_key
from tests.support.feeds import TICKET_TABLE, Feed, february


def test_reports_exact_row_counts_for_labelled_jobs_only(spark, tmp_path):
    with recording_events(spark) as event_log:
        with labelled(spark, "writing"):
            spark.range(1000).write.parquet(str(tmp_path / "counted"))
        spark.range(50).write.parquet(str(tmp_path / "not counted"))
        with labelled(spark, "reading"):
            spark.read.schema("id bigint").parquet(str(tmp_path / "counted")).collect()
    costs = collect_by_key(
        aggregate_run_costs(spark, event_log), "run", "rows_read", "rows_written"
    )
    assert costs == {"writing": (1000, 1000), "reading": (1000, 0)}


def test_bytes_read_approximates_file_size(spark, tmp_path):
    spark.range(200_000, numPartitions=1).write.parquet(str(tmp_path / "numbers"))
    size_bytes = sum(file.stat().st_size for file in tmp_path.glob("numbers/*.parquet"))
    with recording_events(spark) as event_log, labelled(spark, "reading"):
        spark.read.parquet(str(tmp_path / "numbers")).groupBy().sum().collect()
    assert aggregate_run_costs(spark, event_log).first().bytes_read == pytest.approx(
        size_bytes, rel=0.1
    )


def test_scoped_runs_write_fewer_bytes_than_full_run(spark, data_dir):
    # File skipping requires multiple files per table, so use small files to simulate a large table.
    multi_file_layout = Layout(ordered=True, rows_per_file=400)
    costs = {
        row.run: row
        for row in run_cost_report(
            spark, str(data_dir / "sf0.01"), layout=multi_file_layout
        ).collect()
    }
    assert costs.keys() == {"first load", INCREMENTAL_SCOPE, STORE_SCOPE, "full"}
    for scope in (INCREMENTAL_SCOPE, STORE_SCOPE):
        assert 0 < costs[scope].bytes_written < costs["full"].bytes_written
    assert 0 < costs[STORE_SCOPE].bytes_read < costs["full"].bytes_read


def test_pruned_reads_match_reference_sql(spark, mixed_dir):
    assert_matches_sql(
        pruned_change_reads(spark, mixed_dir), PRUNED_CHANGE_READS_SQL, mixed_dir
    )


def test_10x_history_does_not_double_bytes_read_by_date_filtered_scans(
    spark, sources_of
):
    def measure_bytes_read(history_size: int) -> int:
        feed = Feed()
        for i, day in enumerate([20, *[28] * 20, *[1] * history_size]):
            feed.event(
                TICKET_TABLE,
                str(i),
                {"note": sha512(bytes(i)).hexdigest()},
                february(day),
            )
        *_, sources = replay_through_loader(
            sources_of(feed), february(10), february(25)
        )
        with recording_events(spark) as event_log, labelled(spark, "reading"):
            assert len(sources.log.changed_since(february(20)).collect()) == 21
            assert (
                len(
                    sources.events_on(
                        Scope.of(INCREMENTAL_SCOPE).window("process_date")
                    ).collect()
                )
                == 20
            )
        return aggregate_run_costs(spark, event_log).first().bytes_read

    assert measure_bytes_read(history_size=20_000) < 2 * measure_bytes_read(
        history_size=2000
    )
