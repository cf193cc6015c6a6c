import pytest

from cdcmart.monitoring import delivery, payloads, sql
from tests.support.compare import assert_matches_sql, collect_by_key
from tests.support.feeds import TICKET_TABLE, february

REFERENCE_SQL = {
    delivery.stage_file_audit: sql.STAGE_FILE_AUDIT_SQL,
    delivery.change_sequence_anomalies: sql.CHANGE_SEQUENCE_ANOMALIES_SQL,
    delivery.store_freshness: sql.STORE_FRESHNESS_SQL,
    delivery.late_arrival_coverage: sql.LATE_ARRIVAL_COVERAGE_SQL,
    payloads.payload_field_profile: sql.PAYLOAD_FIELD_PROFILE_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, mixed_dir, job):
    assert_matches_sql(job(spark, mixed_dir), REFERENCE_SQL[job], mixed_dir)


def test_flags_each_sequence_anomaly_independently(feed, sources_of):
    flags = ("no_create", "revived", "out_of_order", "conflicting_tie")
    for key in ("sound", *flags):
        first_event = feed.event(
            TICKET_TABLE,
            key,
            "a",
            february(2),
            debezium_op="u" if key == "no_create" else "r",
        )
        feed.events.append(first_event)
    feed.delete(TICKET_TABLE, "sound", february(3))
    feed.delete(TICKET_TABLE, "revived", february(3))
    feed.event(TICKET_TABLE, "revived", "b", february(4))
    feed.event(TICKET_TABLE, "out_of_order", "b", february(1), load_date=february(5))
    feed.event(TICKET_TABLE, "conflicting_tie", "b", february(2))
    actual = collect_by_key(
        delivery.find_sequence_anomalies(sources_of(feed).pos_staging),
        "record_key",
        *flags
    )
    assert actual == {key: tuple(flag == key for flag in flags) for key in flags}


def test_store_is_stale_only_when_lag_exceeds_two_days(spark, feed, tmp_path):
    for store_id, loaded_at in (
        ("unregistered", february(9)),
        ("fresh", february(7)),
        ("stale", february(7, 11, 59)),
    ):
        feed.event(TICKET_TABLE, "1", None, store_id=store_id, load_date=loaded_at)
    feed.store("fresh")
    feed.store("stale")
    statuses = collect_by_key(
        delivery.store_freshness(spark, feed.write(tmp_path)), "store_id", "status"
    )
    assert statuses == {
        "unregistered": "unregistered",
        "fresh": "fresh",
        "stale": "stale",
        "S0001": "silent",
    }
