"""Schema drift detection for change event payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    count,
    count_distinct,
    explode,
    left,
    lit,
    map_entries,
    schema_of_variant,
    substr,
    to_json,
    transform,
    translate,
    when,
)

from cdcmart.functions.columns import look_up, alias_columns
from cdcmart.functions.payload import parse_json_column
from cdcmart.sources.feed import read_staging

# Maps a JSON value's first character to its type. Numbers are normalised to "0" and booleans to "t".
_JSON_TYPES = {
    '"': "string",
    "0": "number",
    "t": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}


def profile_fields(pos_staging: DataFrame) -> DataFrame:
    """Profile top-level fields by source table, exact name and JSON type, with counts and load date ranges.

    Most of a store's payloads share a few schemas, so events are counted per schema before exploding the fields.
    """
    parsed = parse_json_column(
        pos_staging, "payload", "record_data", "map<string,variant>"
    )
    schema_signature = array_distinct(
        transform(map_entries("payload"), _type_and_name)
    ).alias("shape")
    schema_stats = parsed.groupBy("table_name", "store_id", schema_signature).agg(
        *alias_columns(
            events=count("*"),
            first_load=F.min("load_date"),
            last_load=F.max("load_date"),
        )
    )
    field_columns = alias_columns(
        field_name=substr("field", lit(2)),
        json_type=look_up(left("field", lit(1)), _JSON_TYPES),
    )
    return (
        schema_stats.withColumn("field", explode("shape"))
        .groupBy("table_name", *field_columns)
        .agg(
            *alias_columns(
                event_count=F.sum("events"),
                store_count=count_distinct("store_id"),
                first_load_date=F.min("first_load"),
                last_load_date=F.max("last_load"),
            )
        )
    )


def _type_and_name(entry: Column) -> Column:
    """Return the field name prefixed with its `_JSON_TYPES` type code."""
    json_text = coalesce(to_json(entry["value"]), lit("null"))
    # A number that overflows a double is serialised as a string.
    is_overflow = json_text.endswith('Infinity"') & (
        schema_of_variant(entry["value"]) == "DOUBLE"
    )
    first_char = when(is_overflow, "0").otherwise(left(json_text, lit(1)))
    return concat(translate(first_char, "-123456789f", "0000000000t"), entry["key"])


def payload_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile payloads across the full change log to detect renamed fields, type changes and new fields."""
    return profile_fields(read_staging(spark, source_dir))
