from dataclasses import replace

from cdcmart.jobs import drills, sql
from cdcmart.models.catalog import MODELS, with_upstream
from cdcmart.models.sql import with_model_ctes
from cdcmart.plans.runner import run
from tests.support.compare import assert_matches_sql, collect_by_key
from tests.support.feeds import february


def test_interrupted_run_leaves_no_partial_writes_and_completes_on_restart(
    spark, mixed_dir
):
    counts = drills.run_restart(spark, mixed_dir)
    expected_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM earlier_{name}) AS rows_before,
                   (SELECT count(*) FROM after_{name}) AS rows_after"""
        for name in MODELS
    )
    assert_matches_sql(
        counts.drop("rows_at_stop"),
        with_model_ctes(expected_sql, **sql.WEEKLY_CTES),
        mixed_dir,
    )
    for row in counts.collect():
        was_blocked = "ticket_sales" in with_upstream([row.table_name])
        assert row.rows_at_stop == (row.rows_before if was_blocked else row.rows_after)


def test_restart_reads_no_events_and_counts_each_version_once(
    spark, feed, tmp_path, monkeypatch, capsys
):
    def run_without_events_on_restart(warehouse, sources, *args, **kwargs):
        is_restart = warehouse.audit is None
        return run(
            warehouse,
            replace(sources, pos_staging=None) if is_restart else sources,
            *args,
            **kwargs,
        )

    monkeypatch.setattr(drills, "run", run_without_events_on_restart)
    feed.sale("earlier", february(20), 1, "C1")
    feed.sale("later", february(29), 2)
    counts = drills.run_restart(spark, feed.write(tmp_path))
    counts.explain()
    assert capsys.readouterr().out.count("[ticketline_sales AS table_name") == 2
    counts_by_table = collect_by_key(
        counts, "table_name", "rows_before", "rows_at_stop", "rows_after"
    )
    assert counts_by_table["ticketline_sales"] == (1, 2, 2)
    assert counts_by_table["hourly_sales"] == (1, 1, 2)
    assert counts_by_table["invoice_line"] == (0, 0, 0)


def test_overlapping_runs_match_sequential_execution(spark, mixed_dir):
    assert_matches_sql(
        drills.overlapping_runs(spark, mixed_dir), sql.OVERLAPPING_RUNS_SQL, mixed_dir
    )
