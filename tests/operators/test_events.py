from pyspark.sql.functions import col

from cdcmart.functions.timestamps import timestamp_literal
from cdcmart.operators.events import (
    RECORD_KEY_COLUMNS,
    get_first_live_and_latest_events,
    get_latest_events,
    get_latest_for_affected_keys,
    with_is_live,
)
from tests.support.compare import collect_by_key
from tests.support.feeds import TICKET_TABLE, february


def test_latest_event_follows_sort_column_precedence(feed, sources_of):
    low_values = {
        "sync_date": february(1),
        "load_date": february(1),
        "file_last_modified": february(1),
    }
    low_values |= {"file_row_number": 9, "filename": "Z"}
    high_values = dict.fromkeys(low_values, february(2)) | {
        "file_row_number": 10,
        "filename": "a",
    }
    for position, column in enumerate(low_values):
        feed.event(
            TICKET_TABLE, column, "wins", **low_values | {column: high_values[column]}
        )
        feed.event(
            TICKET_TABLE,
            column,
            "loses",
            **low_values | dict(list(high_values.items())[position + 1 :])
        )
    feed.event(TICKET_TABLE, "undated", "wins", **low_values | {"sync_date": None})
    feed.event(TICKET_TABLE, "undated", "loses", **high_values)

    latest_df = get_latest_events(
        sources_of(feed).pos_staging, RECORD_KEY_COLUMNS, ["record_data"]
    )
    assert collect_by_key(latest_df, "record_key", "record_data") == dict.fromkeys(
        [*low_values, "undated"], "wins"
    )


def test_is_live_requires_non_null_operation_and_no_delete(feed, sources_of):
    cases = {
        ("u", False): True,
        ("r", None): True,
        ("d", False): False,
        ("u", True): False,
        (None, False): False,
    }
    for operation, deleted in cases:
        feed.event(TICKET_TABLE, "1", None, debezium_op=operation, deleted=deleted)
    events = with_is_live(sources_of(feed).pos_staging).collect()
    assert {
        (event.debezium_op, event.deleted): event.is_live for event in events
    } == cases


def test_latest_for_affected_keys_uses_full_history(feed, sources_of):
    feed.event(TICKET_TABLE, "late", "newer", february(2))
    feed.event(TICKET_TABLE, "late", "older", february(1), load_date=february(9))
    feed.event(TICKET_TABLE, "untouched", "old", february(2))
    is_new = col("load_date") >= timestamp_literal(february(9))
    latest_df = get_latest_for_affected_keys(
        sources_of(feed).pos_staging, RECORD_KEY_COLUMNS, ["record_data"], is_new
    )
    assert collect_by_key(latest_df, "record_key", "record_data") == {"late": "newer"}


def test_first_live_event_skips_earlier_deletes(feed, sources_of):
    feed.delete(TICKET_TABLE, "revived", february(1))
    feed.event(TICKET_TABLE, "revived", "first", february(2))
    feed.event(TICKET_TABLE, "revived", "second", february(3))
    feed.delete(TICKET_TABLE, "revived", february(4))
    feed.delete(TICKET_TABLE, "never live", february(1))
    result_df = get_first_live_and_latest_events(
        with_is_live(sources_of(feed).pos_staging),
        RECORD_KEY_COLUMNS,
        ["record_data"],
        ["is_live"],
    )
    assert collect_by_key(
        result_df, "record_key", "first.record_data", "latest.is_live"
    ) == {"revived": ("first", False)}
