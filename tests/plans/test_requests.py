from datetime import UTC, datetime

from cdcmart.defaults import SCHEDULE_ZONE
from cdcmart.plans.requests import run_request_scopes, scheduled_run_keys
from cdcmart.plans.scope import resolve_scope_key
from cdcmart.plans.sql import RUN_REQUEST_SCOPES_SQL, SCHEDULED_RUN_KEYS_SQL
from tests.support.compare import assert_matches_sql
from tests.support.feeds import TICKET_TABLE, february


def test_run_request_scopes_match_reference_sql(spark, mixed_dir):
    assert_matches_sql(
        run_request_scopes(spark, mixed_dir), RUN_REQUEST_SCOPES_SQL, mixed_dir
    )


def test_scheduled_run_keys_match_reference_sql(spark, mixed_dir):
    assert_matches_sql(
        scheduled_run_keys(spark, mixed_dir), SCHEDULED_RUN_KEYS_SQL, mixed_dir
    )


def test_scheduled_run_uses_local_date_and_events_loaded_since_previous_run(
    spark, feed, tmp_path
):
    winter_ts = february(10, 7, 30)
    summer_ts = datetime(2024, 7, 10, 7, 30)
    jobs = [
        ("incremental_job", winter_ts),
        ("monthly_full_job", winter_ts),
        (None, summer_ts),
        ("weekly_refresh_job", summer_ts),
    ]
    for job_name, started_at in jobs:
        feed.request("incr:2024-02-09", started_at)
        feed.tables["run_requests"][-1]["job_name"] = job_name
    for capture_day, loaded_at in (
        (-400, february(-400)),
        (7, february(9)),
        (9, winter_ts),
        (9, summer_ts),
    ):
        feed.event(TICKET_TABLE, "1", {}, february(capture_day), load_date=loaded_at)

    assert sorted(scheduled_run_keys(spark, feed.write(tmp_path)).collect()) == [
        (1, february(9, 23, 30), "incr:2024-02-09", True, 2, 1),
        (2, february(9, 23, 30), "full", False, 0, 0),
        (4, datetime(2024, 7, 10, 0, 30), "daily:2024-07-10", False, 1, 1),
    ]
    assert (
        resolve_scope_key("incr", SCHEDULE_ZONE, winter_ts.replace(tzinfo=UTC))
        == "incr:2024-02-09"
    )
    assert (
        resolve_scope_key("daily", SCHEDULE_ZONE, summer_ts.replace(tzinfo=UTC))
        == "daily:2024-07-10"
    )
