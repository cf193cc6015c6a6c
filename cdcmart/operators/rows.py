"""Helpers for enforcing schemas and for combining and comparing DataFrames."""

from collections.abc import Iterable, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType


@cache
def parse_schema(ddl: str) -> StructType:
    """Parse a DDL string such as `id string, total decimal(18,4)` into a schema."""
    return StructType.fromDDL(ddl)


def conform_to_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Select, reorder and cast the columns of `df` to match `ddl`. Values that do not fit their type raise an error."""
    schema = parse_schema(ddl)
    if missing_columns := set(schema.names) - set(df.columns):
        raise ValueError(
            f"the rows lack the declared columns {sorted(missing_columns)}"
        )
    return df.to(schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def find_differing_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the two DataFrames, using null-safe equality."""
    signed_df = old_df.withColumn("_sign", lit(-1)).unionByName(
        new_df.withColumn("_sign", lit(1))
    )
    net_counts = signed_df.groupBy(*old_df.columns).agg(
        F.sum("_sign").alias("_surplus")
    )
    return net_counts.filter(col("_surplus") != 0).drop("_surplus")


def compare_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare two DataFrames with unique `keys`, returning one row per key. Keys use null-safe equality.

    The structs `old` and `new` hold the non-key columns, or are null if the key is missing from that side.
    `action` is the change type.
    """
    key_struct = struct(*keys).alias("key")
    value_struct = struct(*(column for column in old_df.columns if column not in keys))
    joined_df = old_df.select(key_struct, value_struct.alias("old")).join(
        new_df.select(key_struct, value_struct.alias("new")), "key", "full"
    )
    return joined_df.select(
        "key.*", "old", "new", classify_change(col("old"), col("new")).alias("action")
    )


def classify_change(old: Column, new: Column) -> Column:
    """Return 'insert', 'delete', 'update' or null (unchanged) for two row structs. A null struct is a missing row."""
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return when(~old.eqNullSafe(new), change_type)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values of `keys` that occur more than once, with their `count`. Nulls compare equal."""
    return df.groupBy(*keys).count().filter(col("count") > 1)
