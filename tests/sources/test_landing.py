import json
import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from cdcmart.monitoring.run_costs import aggregate_run_costs, labelled, recording_events
from cdcmart.operators.selections import StoreSelection
from cdcmart.plans.replay import run_initial_load, replay_through_loader
from cdcmart.plans.runner import run
from cdcmart.sources.feed import STAGING_COLUMNS, Sources
from cdcmart.sources.landing import load_deliveries
from cdcmart.streaming.tables import stream_ticket_upsert
from tests.support.compare import collect_by_key, to_multiset, rows_of
from tests.support.feeds import TICKET_TABLE, Feed, february
from tests.support.odd_rows import add_edge_case_rows


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that writes the given lines to a landing file and ingests any new files."""
    landing_dir = tmp_path / "landing"
    source_dir = str(tmp_path / "sources")
    landing_dir.mkdir()

    def write_and_load(filename, lines):
        (landing_dir / filename).write_text("\n".join(lines))
        return load_deliveries(spark, str(landing_dir), source_dir)

    return write_and_load


def to_json_lines(events):
    return [json.dumps(event, default=datetime.isoformat) for event in events]


def test_rows_are_loaded_exactly_once_and_unchanged(load):
    feed = add_edge_case_rows(Feed(), seed=2, events=200)
    for table in ("", "007", "a/b=c%20"):
        feed.event(
            table, "", "", datetime(2024, 3, 10, 2, 30, 0, 123456), database_name=""
        )
    load("first.json", to_json_lines(feed.events[:100]))
    load("second.json", to_json_lines(feed.events[100:]))
    staging_df = load("second.json", to_json_lines(feed.events[100:]))
    expected = to_multiset(
        tuple(event[column] for column in STAGING_COLUMNS) for event in feed.events
    )
    assert rows_of(staging_df, *STAGING_COLUMNS) == expected


def test_schema_mismatch_fails_load(load):
    # The record is intentionally malformed.
    with pytest.raises(StreamingQueryException):
        load("broken.json", ['{"file_row_number": "first"}'])


def test_load_rejects_externally_created_staging_table(load, feed, tmp_path):
    feed.write(tmp_path / "sources")
    with pytest.raises(FileExistsError):
        load("first.json", [])


def test_loaded_table_works_as_streaming_source(spark, load, feed, tmp_path):
    for day, ticket_type in ((1, "sale"), (2, "refund")):
        load(
            f"{day}.json",
            to_json_lines(
                [
                    feed.event(
                        TICKET_TABLE, "1", {"ticket_type": ticket_type}, february(day)
                    )
                ]
            ),
        )
        tickets_df = stream_ticket_upsert(
            spark, str(tmp_path / "sources"), str(tmp_path / "warehouse")
        )
        assert collect_by_key(tickets_df, "ticket_id", "ticket_type") == {
            "1": ticket_type
        }


def test_loaded_log_and_plain_sources_produce_same_rows(spark, mixed_dir):
    plain_sources = Sources.open(spark, mixed_dir)
    cutoff = february(28, 0)
    name = "base_pos_ticket"

    def collect_run_snapshots(initial_sources: Sources, sources: Sources) -> list:
        warehouse = run_initial_load(initial_sources, [name])
        scopes = ("incr:2024-02-29", "range:2024-02-26:6", "store:S0001")
        return [
            rows_of(run(warehouse, sources, scope, [name]).writes[name].after.read())
            for scope in scopes
        ]

    assert collect_run_snapshots(
        *replay_through_loader(plain_sources, cutoff)
    ) == collect_run_snapshots(plain_sources.before(cutoff), plain_sources)


def test_initial_load_shuffles_each_payload_once(spark, feed, sources_of):
    num_events, payload_bytes = 500, 4000
    for i in range(num_events):
        # Use random synthetic payloads so the shuffle data does not compress.
        feed.event(
            TICKET_TABLE, str(i), random.Random(i).randbytes(payload_bytes // 2).hex()
        )
    with recording_events(spark) as event_log, labelled(spark, "loading"):
        (loaded_sources,) = replay_through_loader(sources_of(feed))
    assert loaded_sources.log.latest.row_count == num_events
    assert (
        0
        < aggregate_run_costs(spark, event_log).first().bytes_shuffled
        < 1.5 * num_events * payload_bytes
    )


def test_reading_latest_events_for_one_store_skips_most_rows(spark, feed, sources_of):
    for i in range(20_000):
        feed.event(TICKET_TABLE, str(i), "{}", store_id=f"S{i % 100:04d}")
    (loaded_sources,) = replay_through_loader(sources_of(feed))
    with recording_events(spark) as event_log, labelled(spark, "reading"):
        assert (
            len(
                loaded_sources.log.latest.read_part(
                    StoreSelection(("S0001",))
                ).collect()
            )
            == 200
        )
    assert aggregate_run_costs(spark, event_log).first().rows_read < 5000


def test_bronze_is_built_from_loaded_log_without_shuffle(spark, feed, sources_of):
    feed.event(TICKET_TABLE, "changed", {"ticket_type": "sale"}, february(1))
    feed.event(TICKET_TABLE, "changed", {"ticket_type": "refund"}, february(3))
    feed.event(TICKET_TABLE, "voided", {"ticket_type": "sale"}, february(1))
    feed.delete(TICKET_TABLE, "voided", february(3))
    *_, loaded_sources = replay_through_loader(sources_of(feed), february(2))
    with recording_events(spark) as event_log, labelled(spark, "building"):
        warehouse = run_initial_load(loaded_sources, ["base_pos_ticket"])
    assert collect_by_key(
        warehouse.read("base_pos_ticket"), "ticket_id", "ticket_type"
    ) == {"changed": "refund"}
    assert aggregate_run_costs(spark, event_log).first().bytes_shuffled == 0


def test_replayed_load_compresses_every_written_copy(spark, feed, sources_of):
    num_events = 500
    payload_bytes = 4000
    num_copies = 3
    for i in range(num_events):
        # Synthetic hex payloads carry 4 bits per character, so they compress to about half their size.
        feed.event(
            TICKET_TABLE, str(i), random.Random(i).randbytes(payload_bytes // 2).hex()
        )
    with recording_events(spark) as event_log, labelled(spark, "loading"):
        list(replay_through_loader(sources_of(feed)))
    assert (
        0
        < aggregate_run_costs(spark, event_log).first().bytes_written
        < 0.62 * num_copies * num_events * payload_bytes
    )
