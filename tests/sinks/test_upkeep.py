import pytest

from cdcmart.operators.selections import KeySelection
from cdcmart.sinks.layout import Layout
from cdcmart.sinks.table import Table
from cdcmart.sinks.upkeep import (
    COMPACTION_INTERVAL,
    compact,
    restore,
    tidy,
    compact_if_due,
)
from cdcmart.sinks.writes import append, merge, replace_all, replace_where
from tests.support.compare import to_multiset, rows_of


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(
        rows, "store_id string, value int"
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return Table.open(spark, str(tmp_path), Layout(rows_per_file=20))


def test_purges_tombstones_from_dirs_with_high_tombstone_ratio(table, frame):
    rows = [(store_id, i) for store_id in "abcd" for i in range(20)]
    deleted_rows = [*rows[:59], rows[79]]
    remaining_rows = rows[59:79]
    before = append(replace_all(table, frame(rows[:60])).after, frame(rows[60:])).after
    after_delete = replace_where(
        before, frame([]), KeySelection(frame(deleted_rows))
    ).after
    assert after_delete.version.content == before.version.content
    after = tidy(after_delete, small_bytes=0)
    assert rows_of(after.read()) == to_multiset(remaining_rows)
    assert (after.version.content.rows, after.version.tombstones.rows) == (21, 1)
    assert len(set(before.read().inputFiles()) & set(after.read().inputFiles())) == 1
    assert list(map(rows_of, after.read_changes(before.number))) == [
        to_multiset(deleted_rows),
        to_multiset([]),
    ]


def test_small_files_are_compacted_periodically(spark, table, frame):
    table = append(table, frame([("merged", 0), ("kept", 0)])).after
    table = merge(table, frame([("merged", 1)]), ["store_id"]).after
    while table.number < COMPACTION_INTERVAL:
        compact_if_due(
            append(table, spark.sql("SELECT 'appended' AS store_id, 2 AS value")).after
        )
        table = table.newest()
    assert rows_of(table.read()) == to_multiset(
        [("merged", 1), ("kept", 0), *[("appended", 2)] * (COMPACTION_INTERVAL - 2)]
    )
    assert (table.row_count, len(table.read().inputFiles())) == (COMPACTION_INTERVAL, 1)


def test_compaction_combines_files_without_changing_rows(table, frame):
    for i in range(3):
        table = append(table, frame([("a", i)]), {"last": i}).after
    compacted = compact(table)
    assert (len(table.read().inputFiles()), len(compacted.read().inputFiles())) == (
        3,
        1,
    )
    assert rows_of(compacted.read()) == rows_of(table.read())
    assert compacted.version.notes == {"last": 2}
    assert [
        changes_df.count() for changes_df in compacted.read_changes(table.number)
    ] == [0, 0]


def test_restore_rolls_back_later_writes(table, frame):
    first = replace_all(table, frame([("a", 1)])).after
    second = merge(first, frame([("a", 2)]), ["store_id"]).after
    restored = restore(second, first.number)
    assert rows_of(table.newest().read()) == to_multiset([("a", 1)])
    assert list(map(rows_of, restored.read_changes(second.number))) == [
        to_multiset([("a", 2)]),
        to_multiset([("a", 1)]),
    ]
