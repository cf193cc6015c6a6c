"""Jobs over the CDC staging log: control totals, log compaction and quarantine of malformed events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from cdcmart.functions.columns import look_up, alias_columns, sum_columns_or_zero
from cdcmart.functions.payload import parse_payload
from cdcmart.models.bronze import BaseTable
from cdcmart.models.catalog import BASE_TABLES, get_base_table_events
from cdcmart.operators.events import (
    LOADED_ROW_KEY,
    RECORD_KEY_COLUMNS,
    get_latest_events,
    with_is_live,
)
from cdcmart.plans.warehouse import Warehouse
from cdcmart.sinks.writes import replace_all
from cdcmart.sources.feed import STAGING_COLUMNS, read_staging

_SOURCE_KEY_COLUMNS = ("table_name", "store_id")


def summarise_staging(pos_staging: DataFrame) -> DataFrame:
    """Compute control totals per source table, store and day, for reconciliation against the source feed."""
    return pos_staging.groupBy(*_SOURCE_KEY_COLUMNS, "process_date").agg(
        count("*").alias("event_count"),
        count("record_data").alias("payload_count"),
        *sum_columns_or_zero(payload_chars=length("record_data")),
        F.max("sync_date").alias("last_sync_date"),
    )


def compact_log(pos_staging: DataFrame) -> DataFrame:
    """Return the latest event per record, unchanged. Deletes are kept so late-arriving events cannot undo them."""
    value_columns = [
        column for column in STAGING_COLUMNS if column not in RECORD_KEY_COLUMNS
    ]
    return with_is_live(
        get_latest_events(pos_staging, RECORD_KEY_COLUMNS, value_columns).select(
            *STAGING_COLUMNS
        )
    )


def staging_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the compacted log. Rebuilding bronze from it produces the same rows as the full log."""
    table = Warehouse.fresh(spark).side_table(
        "compacted_staging", _SOURCE_KEY_COLUMNS, "process_date"
    )
    return replace_all(table, compact_log(read_staging(spark, source_dir))).after.read()


def find_faults(pos_staging: DataFrame) -> DataFrame:
    """Validate base table events and return one row per event and payload error, including the raw payload.

    The reason is 'no_payload' for a live event with a null payload, 'bad_json' for text that is not a complete JSON
    object, and 'bad_value' for a field that cannot be cast to its column type.
    """
    failed_casts_by_table = {
        base.source_table: _get_failed_cast_columns(base)
        for base in BASE_TABLES.values()
    }
    is_missing = isnull("record_data")
    is_unparseable = isnull("payload")
    failed_columns = when(is_unparseable, lit(["record_data"])).otherwise(
        look_up("table_name", failed_casts_by_table)
    )
    reason = (
        when(is_missing, "no_payload")
        .when(is_unparseable, "bad_json")
        .otherwise("bad_value")
    )
    events = parse_payload(
        get_base_table_events(pos_staging).filter(col("is_live") | ~is_missing)
    )
    validation_results = events.select(
        *RECORD_KEY_COLUMNS,
        *LOADED_ROW_KEY,
        *alias_columns(column_name=explode(failed_columns), reason=reason),
        "record_data",
    )
    return validation_results.filter(isnotnull("column_name")).distinct()


def _get_failed_cast_columns(base: BaseTable) -> Column:
    """Return an array with one element per typed column: its name if the payload value fails to cast, else null."""
    payload = col("payload")
    return array(
        *(
            when(field.rejects(field.text_in(payload)), field.column)
            for field in base.typed_fields
        )
    )


def payload_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write invalid events and their payloads to a quarantine table, and return the errors without the payloads."""
    table = Warehouse.fresh(spark).side_table("quarantine", _SOURCE_KEY_COLUMNS)
    return (
        replace_all(table, find_faults(read_staging(spark, source_dir)))
        .after.read()
        .drop("record_data")
    )
