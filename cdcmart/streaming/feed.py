"""Read and process the change log as a stream.

Events can arrive weeks late and must not be dropped, so these jobs do not set a watermark. Without one,
Spark's state store would grow without bound. Each job therefore keeps its state in tables and is
idempotent, so a batch replayed after a restart has no effect.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cdcmart.sinks.folder import Folder
from cdcmart.sinks.table import Table
from cdcmart.sinks.upkeep import compact_if_due
from cdcmart.sources.feed import (
    FILES_PER_BATCH,
    LOG_SCHEMA,
    STAGING_COLUMNS,
    event_stream_reader,
    source_path,
)

# Applies a micro-batch to a table and commits the given notes (commit metadata) in the same write.
BatchUpdate = Callable[[Table, DataFrame, dict], None]


def stream_staging(
    spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the staging table as a file stream with the declared schema."""
    path = source_path(source_dir, "pos_staging")
    # A file stream requires a directory or a glob, so address a single file with a glob that matches only it.
    pattern = f"{path[:-1]}[{path[-1]}]" if Folder(spark, path).is_file() else path
    return (
        event_stream_reader(spark, files_per_batch)
        .schema(LOG_SCHEMA)
        .parquet(pattern)
        .select(*STAGING_COLUMNS)
    )


def start(
    events_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run `apply_batch` on all available events and stop, or keep running at a `trigger_interval` like '1 minute'."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        events_df.writeStream.foreachBatch(apply_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_dir)
    )


def start_table_stream(
    events_df: DataFrame,
    table: Table,
    update: BatchUpdate,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to `table` exactly once, even if `update` is not idempotent.

    The table's notes record the last committed batch ID, which is used to skip replayed batches. The
    checkpoint is stored in the table's directory because neither is usable without the other.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = table.newest()
        if snapshot.version.notes.get("batch") != batch_id:
            update(snapshot, batch, {"batch": batch_id})
            compact_if_due(snapshot.newest())

    return start(
        events_df, apply_batch, f"{table.folder.path}/_checkpoint", trigger_interval
    )
