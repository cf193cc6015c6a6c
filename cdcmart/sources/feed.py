"""Source table readers with explicit schemas."""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from cdcmart.functions.timestamps import EPOCH, timestamp_literal
from cdcmart.operators.selections import DateRangeSelection, Selection
from cdcmart.session import apply_job_settings
from cdcmart.sinks.layout import Layout
from cdcmart.sinks.table import Table

STAGING_COLUMNS = {
    "store_id": "string",
    "database_name": "string",
    "table_name": "string",
    "sync_date": "timestamp_ntz",
    "process_date": "timestamp_ntz",
    "load_date": "timestamp_ntz",
    "debezium_op": "string",
    "deleted": "boolean",
    "record_key": "string",
    "record_data": "string",
    "filename": "string",
    "file_row_number": "bigint",
    "file_content_key": "string",
    "file_last_modified": "timestamp_ntz",
}

SCHEMAS = {
    "pos_staging": ", ".join(
        f"{name} {data_type}" for name, data_type in STAGING_COLUMNS.items()
    ),
    "platform_organization_entity": (
        "id string, organization_id string, name string, analyticsid string, internal_ids string, "
        "__source_ts_ms bigint, __deleted boolean"
    ),
    "platform_organization_organization": "id string, name string, __source_ts_ms bigint",
    "run_requests": "request_id bigint, requested_at timestamp_ntz, job_name string, partition_key string",
}

# Partition columns and full schema of the change log as written by the loader. Spark can prune partitions and
# skip files on dates, but not on timestamp_ntz. In logs not written by the loader, both date columns are null.
LOG_PARTITION_COLUMNS = ("table_name", "process_week")
LOG_SCHEMA = (
    SCHEMAS["pos_staging"].replace("table_name string, ", "")
    + ", process_day date, table_name string, process_week date"
)

# Codec for files containing payloads, which are much larger with Spark's default codec.
LOG_COMPRESSION = "zstd"

# Maximum number of files per micro-batch. Remaining files are deferred to later batches.
FILES_PER_BATCH = 10_000


def source_path(source_dir: str, name: str) -> str:
    """Return the path of a source table, which may be a single Parquet file or a directory."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table."""
    apply_job_settings(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(source_path(source_dir, name))
    return df.select(*STAGING_COLUMNS) if name == "pos_staging" else df


def read_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the change log: one row per delivered event, across all point-of-sale tables."""
    return read_source(spark, source_dir, "pos_staging")


def event_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Create a streaming reader that picks up change event files regardless of their age."""
    apply_job_settings(spark)
    reader = spark.readStream.schema(SCHEMAS["pos_staging"])
    # By default, Spark ignores files modified more than a week before the newest file.
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")


def log_to_events(log_df: DataFrame) -> DataFrame:
    """Select the staging columns and restore empty table names.

    Spark reads an empty partition value as null, and table names are never null in the source.
    """
    return log_df.select(*STAGING_COLUMNS).fillna({"table_name": ""})


@dataclass(frozen=True)
class StoredChangeLog:
    """The change log as stored by the loader, laid out so that a run scans only the data in its scope.

    events: all events, in `LOG_SCHEMA`.
    latest: each record's latest event, including deletes, with the record's maximum load date as `last_load_date`.
    """

    events: DataFrame
    latest: Table

    @staticmethod
    def latest_table(
        spark: SparkSession, source_dir: str, rows_per_file: int = Layout.rows_per_file
    ) -> Table:
        """Open the latest-events table stored alongside the log in `source_dir`. It may not exist yet."""
        layout = Layout(
            ("table_name", "store_id"),
            "last_load_date",
            rows_per_file=rows_per_file,
            compression=LOG_COMPRESSION,
        )
        return Table.open(spark, f"{source_dir.rstrip('/')}/latest_events", layout)

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str) -> Self | None:
        """Open the log in `source_dir`, or return None if the loader has not created it."""
        latest_table = cls.latest_table(spark, source_dir)
        if not latest_table.exists:
            return None
        return cls(
            spark.read.schema(LOG_SCHEMA).parquet(
                source_path(source_dir, "pos_staging")
            ),
            latest_table,
        )

    def changed_since(self, start_time: datetime) -> DataFrame:
        """Return the latest event of each record with any event loaded at or after `start_time`."""
        recent_df = self.latest.read(
            DateRangeSelection("last_load_date", start_time.date())
        )
        return recent_df.filter(col("last_load_date") >= timestamp_literal(start_time))

    def events_on(self, date_range: DateRangeSelection) -> DataFrame:
        """Return the events whose `process_date` is in `date_range`."""
        week_range = replace(
            date_range, first=date_range.first - timedelta(date_range.first.weekday())
        )
        return log_to_events(
            self.events.filter(
                week_range.holds(col("process_week"))
                & date_range.holds(col("process_day"))
            )
        )


@dataclass(frozen=True)
class Sources:
    """The three change feeds from which the warehouse is built. `log` holds the same events as `pos_staging`."""

    pos_staging: DataFrame
    platform_organization_entity: DataFrame
    platform_organization_organization: DataFrame
    log: StoredChangeLog | None = None

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str) -> Self:
        """Open the feeds stored in `source_dir`."""
        return cls(
            read_staging(spark, source_dir),
            read_source(spark, source_dir, "platform_organization_entity"),
            read_source(spark, source_dir, "platform_organization_organization"),
            StoredChangeLog.open(spark, source_dir),
        )

    @property
    def spark(self) -> SparkSession:
        return self.pos_staging.sparkSession

    def before(self, cutoff: datetime) -> Self:
        """Return a point-in-time view of the feeds as of `cutoff` (exclusive)."""
        cutoff_ms = -((EPOCH - cutoff) // timedelta(milliseconds=1))
        is_before_cutoff = col("__source_ts_ms") < cutoff_ms
        return type(self)(
            self.pos_staging.filter(col("load_date") < timestamp_literal(cutoff)),
            self.platform_organization_entity.filter(is_before_cutoff),
            self.platform_organization_organization.filter(is_before_cutoff),
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the feeds keyed by table name."""
        return {name: df for name, df in vars(self).items() if name in SCHEMAS}

    def current(self, stores: Selection | None = None) -> dict[str, DataFrame]:
        """Like `by_name`, but `pos_staging` may omit superseded events and is filtered to `stores` if given."""
        if self.log:
            events_df = (
                self.log.latest.read_part(stores) if stores else self.log.latest.read()
            )
        else:
            events_df = stores.inside(self.pos_staging) if stores else self.pos_staging
        return self.by_name() | {"pos_staging": events_df}

    def events_on(self, date_range: DateRangeSelection) -> DataFrame:
        """Return the events whose `process_date` is in `date_range`."""
        return (
            self.log.events_on(date_range)
            if self.log
            else date_range.inside(self.pos_staging)
        )
