from datetime import timedelta
from random import Random

from cdcmart.operators.sequences import (
    merge_sessions,
    build_partial_sessions,
    with_next,
    with_previous,
    join_value_as_of,
)
from tests.support.compare import collect_by_key, to_multiset, rows_of
from tests.support.feeds import february

GAP = timedelta(hours=3)


def test_previous_and_next_rows_match_sort_order(spark):
    rng, rows, expected = Random(1), [], {}
    for key, span_seconds, count in (
        ("dense", 300, 200),
        ("sparse", 10**7, 50),
        ("alone", 1, 0),
    ):
        timestamps = [
            february(1) + timedelta(seconds=offset)
            for offset in sorted(rng.sample(range(span_seconds), count))
        ]
        ids = [None, *(f"{key}{i}" for i in range(count + 1)), None]
        rows += [(key, ts, row_id) for ts, row_id in zip([*timestamps, None], ids[1:])]
        expected |= {
            row_id: (previous_id, next_id)
            for previous_id, row_id, next_id in zip(ids, ids[1:], ids[2:])
        }
    rng.shuffle(rows)

    events_df = spark.createDataFrame(rows, "key string, time timestamp_ntz, id string")
    result_df = with_next(
        with_previous(events_df, ["key"], "time", ["id"]), ["key"], "time", ["id"]
    )
    assert collect_by_key(result_df, "id", "previous.id", "next.id") == expected


def test_as_of_join_includes_valid_from_and_excludes_valid_to(spark):
    bounds = [february(-70), february(2), february(3), None]
    intervals = [
        ("a", start, end, value)
        for start, end, value in zip(bounds, bounds[1:], ["old", None, "new"])
    ]
    expected = {
        february(-71): None,
        february(-70): "old",
        february(-15): "old",
        february(2): None,
        february(3): "new",
    }
    rows = [*(("a", ts) for ts in expected), ("a", None), ("b", february(9))]
    events_df = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    versions_df = spark.createDataFrame(
        intervals,
        "k string, valid_from timestamp_ntz, valid_to timestamp_ntz, v string",
    )
    joined_df = join_value_as_of(events_df, versions_df, "k", "t", "v", "found")
    assert collect_by_key(joined_df, "t", "found") == expected | {
        None: None,
        february(9): None,
    }


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    start = february(1)
    next_session_start = start + 3 * GAP + timedelta(microseconds=1)
    timestamps = [start, start, start + GAP, start + 2 * GAP, next_session_start, None]
    events_df = spark.createDataFrame(
        [("a", ts) for ts in timestamps] + [("b", start)],
        "key string, time timestamp_ntz",
    )
    sessions_df = merge_sessions(
        build_partial_sessions(events_df, "key", "time", GAP), "key", GAP
    )
    expected = [
        ("a", start, start + 2 * GAP, 4),
        ("a", next_session_start, next_session_start, 1),
        ("b", start, start, 1),
    ]
    assert rows_of(sessions_df) == to_multiset(expected)
