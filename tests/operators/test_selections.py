from datetime import date, datetime

import pytest

from cdcmart.operators.selections import (
    StoreSelection,
    DateRangeSelection,
    KeySelection,
    get_date_range_selection,
    get_store_selection,
)

ROWS = [
    (1, "a", datetime(2024, 2, 26, 23, 59, 59, 999999)),
    (2, "a", datetime(2024, 2, 27)),
    (3, "it's", datetime(2024, 2, 29, 23, 59, 59, 999999)),
    (4, "A", datetime(2024, 3, 1)),
    (5, None, None),
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "id int, store_id string, time timestamp_ntz")


def assert_selected_ids(selection, df, expected_ids):
    assert sorted(row.id for row in selection.inside(df).collect()) == expected_ids


def test_store_selection_matches_exact_ids(rows):
    assert_selected_ids(StoreSelection(("a", "it's")), rows, [1, 2, 3])
    assert_selected_ids(StoreSelection(()), rows, [])


def test_date_range_is_inclusive_and_matches_nulls_only_when_requested(rows):
    assert_selected_ids(
        DateRangeSelection("time", date(2024, 2, 27), date(2024, 2, 29)), rows, [2, 3]
    )
    assert_selected_ids(
        get_date_range_selection(rows.filter("id >= 4"), "time"), rows, [4, 5]
    )
    assert_selected_ids(
        get_date_range_selection(rows.filter("id > 5"), "time"), rows, []
    )


def test_key_selection_handles_null_and_duplicate_keys(rows):
    assert_selected_ids(
        KeySelection(rows.filter("id IN (1, 2, 5)").select("store_id")), rows, [1, 2, 5]
    )


@pytest.mark.parametrize(
    ("max_listed", "kind"), [(2, StoreSelection), (1, KeySelection)]
)
def test_store_selection_falls_back_to_join_above_list_limit(rows, max_listed, kind):
    selection = get_store_selection(rows.filter("id <= 3"), max_listed)
    assert isinstance(selection, kind)
    assert_selected_ids(selection, rows, [1, 2, 3])
