from datetime import date

import pytest

from cdcmart.operators.selections import StoreSelection, DateRangeSelection
from cdcmart.sinks.layout import Layout
from cdcmart.sinks.table import Table
from cdcmart.sinks.writes import append, merge, replace_all, replace_where
from tests.support.compare import to_multiset, rows_of
from tests.support.feeds import february

SCHEMA = "store_id string, id string, time timestamp_ntz, value int"
KEY_COLUMNS = ("store_id", "id")
EXISTING_ROWS = [
    ("a", "1", february(1), 1),
    ("a", "2", february(2), 2),
    ("a", "2", february(20), 3),
    ("a", None, None, 4),
    ("b", "1", february(2), 5),
    ("b", "2", february(21), 6),
]


@pytest.fixture
def frame(spark):
    return lambda rows, schema=SCHEMA: spark.createDataFrame(rows, schema)


@pytest.fixture(params=[1000, 1], ids=["one file", "many files"])
def table(request, spark, tmp_path, frame):
    empty_table = Table.open(
        spark,
        str(tmp_path / "a table"),
        Layout(time="time", rows_per_file=request.param),
    )
    return replace_all(empty_table, frame(EXISTING_ROWS)).after


def assert_table_rows(table, expected_rows):
    reopened = Table.open(table.spark, table.folder.path)
    assert rows_of(reopened.read()) == to_multiset(expected_rows)
    assert reopened.row_count == len(expected_rows)


def test_merge_replaces_all_rows_with_matching_keys_and_is_idempotent(table, frame):
    source_rows = [
        ("a", "2", february(3), 7),
        ("a", None, None, 8),
        ("c", "1", None, 9),
        ("c", "1", None, 9),
    ]
    result = merge(table, frame(source_rows), KEY_COLUMNS)
    assert (result.staged.rows, result.rows_removed) == (4, 3)
    assert_table_rows(table, [EXISTING_ROWS[0], *EXISTING_ROWS[4:], *source_rows])
    merge(result.after, frame(source_rows), KEY_COLUMNS)
    assert_table_rows(table, [EXISTING_ROWS[0], *EXISTING_ROWS[4:], *source_rows])


def test_empty_merge_creates_no_version_or_files(table, frame, tmp_path):
    files = set(tmp_path.rglob("*"))
    merge(table, frame([]), KEY_COLUMNS)
    assert (table.newest().number, set(tmp_path.rglob("*"))) == (table.number, files)


def test_high_watermark_requires_scan_only_if_its_row_may_be_deleted(
    spark, tmp_path, frame, monkeypatch
):
    initial = replace_all(
        Table.open(spark, str(tmp_path), Layout(mark="time")), frame(EXISTING_ROWS)
    ).after
    advanced = merge(initial, frame([("b", "2", february(25), 7)]), KEY_COLUMNS).after
    rolled_back = merge(
        advanced, frame([("b", "2", february(3), 8)]), KEY_COLUMNS
    ).after
    assert rolled_back.newest_mark() == february(20)
    monkeypatch.delattr(Table, "read")
    assert (initial.newest_mark(), initial.at(advanced.number).newest_mark()) == (
        february(21),
        february(25),
    )


def test_empty_merge_creates_missing_table(spark, tmp_path, frame):
    created = merge(Table.open(spark, str(tmp_path)), frame([]), KEY_COLUMNS).after
    assert created.read().dtypes == frame([]).dtypes
    assert_table_rows(created, [])


def test_merge_requires_key_columns(spark, tmp_path, frame):
    with pytest.raises(ValueError, match="needs key columns"):
        merge(Table.open(spark, str(tmp_path)), frame(EXISTING_ROWS), [])


def test_replacing_store_with_empty_dataframe_deletes_its_rows(table, frame):
    assert (
        replace_where(table, frame([]), StoreSelection(("a", "unknown"))).rows_removed
        == 4
    )
    assert_table_rows(table, EXISTING_ROWS[4:])


def test_replacing_date_range_preserves_other_dates_and_null_timestamps(table, frame):
    source_rows = [("c", "1", february(9), 7)]
    replace_where(
        table,
        frame(source_rows),
        DateRangeSelection("time", date(2024, 2, 2), date(2024, 2, 20)),
    )
    assert_table_rows(
        table, [EXISTING_ROWS[0], EXISTING_ROWS[3], EXISTING_ROWS[5], *source_rows]
    )


def test_replace_all_with_empty_dataframe_truncates_table(table, frame):
    replace_all(table, frame([]))
    assert_table_rows(table, [])


def test_schema_evolution_matches_adds_and_drops_columns_by_name(table, frame):
    evolved_df = frame(
        [("x", february(5), "1", "b")],
        "NOTE string, time timestamp_ntz, id string, store_id string",
    )
    after = merge(table, evolved_df, KEY_COLUMNS).after
    assert after.read().columns == ["note", "time", "id", "store_id"]
    unmatched_rows = [
        (None, time, row_id, store_id)
        for store_id, row_id, time, value in EXISTING_ROWS
        if value != 5
    ]
    assert_table_rows(table, [*unmatched_rows, ("x", february(5), "1", "b")])


def test_dropped_column_is_null_when_added_again(table, frame):
    after_drop = merge(table, frame([]).drop("value"), KEY_COLUMNS).after
    merge(after_drop, frame([]), KEY_COLUMNS)
    assert_table_rows(table, [(*row[:3], None) for row in EXISTING_ROWS])


def test_type_change_casts_existing_rows(table, frame):
    append(table, frame([("c", "1", None, "many")], SCHEMA.replace("int", "string")))
    assert_table_rows(
        table,
        [*((*row[:3], str(row[3])) for row in EXISTING_ROWS), ("c", "1", None, "many")],
    )


def test_small_merge_does_not_rewrite_existing_files(table, frame):
    after = merge(table, frame([("b", "1", None, 7)]), KEY_COLUMNS).after
    assert set(table.read().inputFiles()) < set(after.read().inputFiles())
    assert (after.version.content.rows, after.version.tombstones.rows) == (
        len(EXISTING_ROWS) + 1,
        1,
    )
