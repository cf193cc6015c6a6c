"""Ingest landing files into the change log and maintain a table of each record's latest event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, to_date

from cdcmart.functions.columns import alias_columns
from cdcmart.functions.timestamps import truncate_to_week
from cdcmart.operators.events import RECORD_KEY_COLUMNS, event_order
from cdcmart.operators.joins import aggregate_by_key
from cdcmart.operators.selections import KeySelection, get_date_range_selection
from cdcmart.sinks.folder import Folder
from cdcmart.sinks.layout import Layout
from cdcmart.sinks.scratch import materialized
from cdcmart.sinks.table import Table
from cdcmart.sinks.writes import merge, replace_all
from cdcmart.sources.feed import (
    FILES_PER_BATCH,
    LOG_COMPRESSION,
    LOG_PARTITION_COLUMNS,
    STAGING_COLUMNS,
    StoredChangeLog,
    log_to_events,
    event_stream_reader,
    read_staging,
    source_path,
)
from cdcmart.streaming.feed import start_table_stream, stream_staging

# Commit a load's latest events in one batch. A partial commit could advance a watermark past unprocessed events.
_UNLIMITED_FILES = 2**31 - 1


def load_deliveries(
    spark: SparkSession,
    landing_dir: str,
    source_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "json",
    rows_per_file: int = Layout.rows_per_file,
) -> DataFrame:
    """Append new files under `landing_dir` to the staging table and return that table.

    Spark's checkpoint tracks loaded files and its sink commits each batch atomically, so every file is
    ingested exactly once across restarts and reruns. A record that does not match the declared schema fails
    the load. A second stream then reads the log to update the latest-events table of the `StoredChangeLog`;
    scheduled runs see the load only after that stream finishes.
    """
    staging = Folder(spark, source_path(source_dir, "pos_staging"))
    # Once a stream has written to a directory, Spark reads only the files listed in the sink's metadata log.
    if staging.has() and not staging.has("_spark_metadata"):
        raise FileExistsError(
            f"{staging.path} was not made by this loader, and a load would hide its rows"
        )
    if staging.times_of("table_name=*/*.parquet"):
        raise FileExistsError(
            f"{staging.path} is not divided by week; load the deliveries into a new folder"
        )
    reader = event_stream_reader(spark, files_per_batch)
    query = (
        reader.load(landing_dir, file_format, mode="FAILFAST", recursiveFileLookup=True)
        .withColumns(
            {
                "process_day": to_date("process_date"),
                "process_week": truncate_to_week("process_date"),
            }
        )
        .writeStream.partitionBy(*LOG_PARTITION_COLUMNS)
        .option("checkpointLocation", f"{source_dir}/_loaded_files")
        .trigger(availableNow=True)
        .start(staging.path, format="parquet", compression=LOG_COMPRESSION)
    )
    query.awaitTermination()
    events_df = log_to_events(
        stream_staging(spark, source_dir, files_per_batch=_UNLIMITED_FILES)
    )
    start_table_stream(
        events_df,
        StoredChangeLog.latest_table(spark, source_dir, rows_per_file),
        _upsert_latest_events,
    ).awaitTermination()
    return log_to_events(read_staging(spark, source_dir))


def _upsert_latest_events(table: Table, batch: DataFrame, notes: dict) -> None:
    """Upsert the latest event for each record in `batch`.

    The comparison reads only the key and ordering columns of stored events. Their payloads are read only for
    the load dates of stored events that supersede the incoming ones.
    """
    latest_df = _get_latest_per_record(
        batch.withColumn("last_load_date", col("load_date"))
    )
    if not table.exists:
        replace_all(table, latest_df, notes)
        return
    stored_columns = alias_columns(stored=event_order(), stored_load="last_load_date")
    joined_df = latest_df.join(
        table.read_around(batch.select(*RECORD_KEY_COLUMNS)).select(
            *RECORD_KEY_COLUMNS, *stored_columns
        ),
        list(RECORD_KEY_COLUMNS),
        "left",
    )
    needs_upsert = (
        isnull("stored")
        | (event_order() > col("stored"))
        | (col("last_load_date") > col("stored_load"))
    )
    with materialized(joined_df.filter(needs_upsert), "latest-events") as changes_df:
        superseded_df = changes_df.filter(event_order() < col("stored"))
        stored_date_range = get_date_range_selection(
            superseded_df.select(*alias_columns(last_load_date="stored_load")),
            "last_load_date",
        )
        retained_df = table.read_part(
            KeySelection(superseded_df.select(*RECORD_KEY_COLUMNS)), stored_date_range
        )
        incoming_df = changes_df.withColumn(
            "last_load_date", greatest("last_load_date", "stored_load")
        )
        merge(
            table,
            _get_latest_per_record(
                incoming_df.select(latest_df.columns).unionByName(retained_df)
            ),
            RECORD_KEY_COLUMNS,
            notes,
        )


def _get_latest_per_record(events_df: DataFrame) -> DataFrame:
    value_columns = [
        column for column in STAGING_COLUMNS if column not in RECORD_KEY_COLUMNS
    ]
    aggregations = alias_columns(
        latest=F.max(event_order(*value_columns)),
        last_load_date=F.max("last_load_date"),
    )
    return aggregate_by_key(events_df, RECORD_KEY_COLUMNS, *aggregations).select(
        *RECORD_KEY_COLUMNS,
        *(f"latest.{name}" for name in value_columns),
        "last_load_date",
    )
