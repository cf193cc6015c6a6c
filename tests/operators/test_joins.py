import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, nullif

from cdcmart.operators.joins import apply_bloom_filter, aggregate_by_key
from tests.support.compare import collect_by_key


@pytest.fixture
def numbers(spark):
    return spark.range(5000).select(nullif("id", lit(0)).alias("key"))


def collect_keys(df):
    return {row.key for row in df.collect()}


def test_bloom_filter_keeps_all_matches_with_few_false_positives(numbers):
    keys_df = numbers.filter("key IS NULL OR key < 100")
    actual_keys = collect_keys(apply_bloom_filter(numbers, keys_df))
    assert actual_keys >= {None, *range(1, 100)}
    assert len(actual_keys) < 110


def test_saturated_bloom_filter_has_no_false_negatives(numbers):
    assert collect_keys(
        apply_bloom_filter(numbers, numbers.filter("key < 2000"), log_words=2)
    ) >= set(range(1, 2000))


def test_saturated_bloom_filter_still_drops_rows_older_than_all_keys(spark):
    df = spark.range(6000).select(
        (col("id") % 2000).alias("key"), nullif(floor(col("id") / 2000), lit(2))
    )
    df = df.toDF("key", "time")
    filtered_df = apply_bloom_filter(
        df, df.filter("time = 1"), since="time", log_words=2
    )
    assert collect_by_key(filtered_df.groupBy("time").count(), "time", "count") == {
        1: 2000,
        None: 2000,
    }


def test_aggregate_by_key_returns_one_row_per_key_including_null(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 3), (None, 4)], "key string, value int"
    )
    assert collect_by_key(
        aggregate_by_key(df, ["key"], F.sum("value").alias("total")), "key", "total"
    ) == {"a": 3, None: 7}
    assert aggregate_by_key(df, ["key"]).count() == 2
