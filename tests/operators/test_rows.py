import pytest

from cdcmart.operators.rows import (
    compare_by_key,
    conform_to_schema,
    find_differing_rows,
)
from tests.support.compare import collect_by_key, to_multiset, rows_of

KEY_VALUE_SCHEMA = "key string, value int"


def test_conform_to_schema_reorders_casts_and_drops_columns(spark):
    df = spark.createDataFrame([(1, "x", "a")], "value int, extra string, key string")
    assert conform_to_schema(df, "key string, value bigint").dtypes == [
        ("key", "string"),
        ("value", "bigint"),
    ]


def test_conform_to_schema_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="total"):
        conform_to_schema(spark.range(1), "id bigint, total int")


def test_find_differing_rows_compares_duplicate_counts(spark):
    old_df = spark.createDataFrame(
        [("same", None), ("twice", 1), ("twice", 1), ("gone", 1)], KEY_VALUE_SCHEMA
    )
    new_df = spark.createDataFrame(
        [("same", None), ("twice", 1), (None, 2)], KEY_VALUE_SCHEMA
    )
    assert rows_of(find_differing_rows(old_df, new_df)) == to_multiset(
        [("twice", 1), ("gone", 1), (None, 2)]
    )


def test_compare_by_key_distinguishes_null_value_from_missing_row(spark):
    old_df = spark.createDataFrame(
        [("same", None), ("gone", None), (None, None)], KEY_VALUE_SCHEMA
    )
    new_df = spark.createDataFrame(
        [("same", None), ("came", None), (None, 2)], KEY_VALUE_SCHEMA
    )
    actions = collect_by_key(compare_by_key(old_df, new_df, ["key"]), "key", "action")
    assert actions == {"same": None, "gone": "delete", "came": "insert", None: "update"}
