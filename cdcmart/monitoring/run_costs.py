"""Run cost metrics derived from the Spark event log."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cdcmart.defaults import (
    BACKFILL_SCOPE,
    CUTOFF,
    INCREMENTAL_SCOPE,
    PREVIOUS_RUN,
    STORE_SCOPE,
)
from cdcmart.functions.columns import alias_columns, sum_columns_or_zero
from cdcmart.models.bronze import EVENT_TIMESTAMP_COLUMNS, STATE_COLUMNS
from cdcmart.operators.events import RECORD_KEY_COLUMNS, get_latest_events, with_is_live
from cdcmart.operators.rows import union_all
from cdcmart.operators.selections import StoreSelection
from cdcmart.plans.replay import run_initial_load, replay_through_loader
from cdcmart.plans.runner import run
from cdcmart.plans.scope import Scope
from cdcmart.session import with_settings
from cdcmart.sinks.folder import Folder
from cdcmart.sinks.layout import Layout
from cdcmart.sinks.scratch import materialize, new_scratch_path
from cdcmart.sinks.upkeep import restore
from cdcmart.sources.feed import Sources

log = logging.getLogger(__name__)

# The Spark job property that identifies which run a stage belongs to.
RUN_PROPERTY = "cdcmart.run"

# Maps each report column to its task metrics field in the event log.
_TASK_METRICS = {
    "bytes_read": "`Input Metrics`.`Bytes Read`",
    "rows_read": "`Input Metrics`.`Records Read`",
    "bytes_written": "`Output Metrics`.`Bytes Written`",
    "rows_written": "`Output Metrics`.`Records Written`",
    "bytes_shuffled": "`Shuffle Write Metrics`.`Shuffle Bytes Written`",
}

_EVENT_SCHEMA = """
    Event string, Properties map<string,string>, `Stage ID` bigint, `Stage Info` struct<`Stage ID`: bigint>,
    `Task Info` struct<`Launch Time`: bigint, `Finish Time`: bigint>,
    `Task Metrics` struct<
        `Executor Run Time`: bigint,
        `Input Metrics`: struct<`Bytes Read`: bigint, `Records Read`: bigint>,
        `Output Metrics`: struct<`Bytes Written`: bigint, `Records Written`: bigint>,
        `Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: bigint>>
"""


def aggregate_run_costs(spark: SparkSession, event_log_path: str) -> DataFrame:
    """Aggregate bytes, rows and duration per run from an uncompressed Spark event log."""
    events = spark.read.schema(_EVENT_SCHEMA).json(event_log_path)
    stage_events = events.filter(col("Event") == "SparkListenerStageSubmitted")
    stages = stage_events.select(
        *alias_columns(
            stage="`Stage Info`.`Stage ID`", run=col("Properties")[RUN_PROPERTY]
        )
    )
    task_events = events.filter(col("Event") == "SparkListenerTaskEnd")
    tasks = task_events.select(
        *alias_columns(stage="`Stage ID`"), "`Task Info`.*", "`Task Metrics`.*"
    )
    durations_ms = {
        "task_seconds": F.sum("Executor Run Time"),
        "seconds": F.max("Finish Time") - F.min("Launch Time"),
    }
    by_run = tasks.join(stages.dropna().distinct(), "stage").groupBy("run")
    return by_run.agg(
        *sum_columns_or_zero(**_TASK_METRICS),
        *((duration / 1000).alias(name) for name, duration in durations_ms.items()),
    )


@contextmanager
def labelled(spark: SparkSession, label: str) -> Iterator[None]:
    """Attribute Spark jobs submitted inside the block to the run `label`."""
    sc = spark.sparkContext
    previous_label = sc.getLocalProperty(RUN_PROPERTY)
    sc.setLocalProperty(RUN_PROPERTY, label)
    try:
        yield
    finally:
        sc.setLocalProperty(RUN_PROPERTY, previous_label)


@contextmanager
def recording_events(spark: SparkSession) -> Iterator[str]:
    """Write the block's Spark event log to a new folder, whether or not the session has event logging enabled."""
    folder = Folder(spark, new_scratch_path(spark, "events"))
    jvm_sc = spark.sparkContext._jsc.sc()
    path = folder.at()
    folder.file_system.mkdirs(path)
    conf = (
        jvm_sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        jvm_sc.applicationId(),
        jvm_sc.applicationAttemptId(),
        path.toUri(),
        conf,
        jvm_sc.hadoopConfiguration(),
    )
    listener.start()
    jvm_sc.addSparkListener(listener)
    try:
        # Disable vectored reads: they run on other threads, so their bytes are missing from task metrics.
        with with_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
            yield folder.path
    finally:
        jvm_sc.listenerBus().waitUntilEmpty(600_000)
        jvm_sc.removeSparkListener(listener)
        listener.stop()


def run_cost_report(
    spark: SparkSession,
    source_dir: str,
    scope_keys: Sequence[str] = (INCREMENTAL_SCOPE, STORE_SCOPE, "full"),
    cutoff: datetime = PREVIOUS_RUN,
    layout: Layout = Layout(),
) -> DataFrame:
    """Report the cost of an initial load up to `cutoff` and of each run on that warehouse, to compare scopes.

    Events are first replayed through the loader in three batches: the history, the day before the cutoff and the
    remainder. Each run is rolled back before the next, so all runs start from the same table state.
    """
    cutoffs = (cutoff - timedelta(days=1), cutoff)
    *_, sources_at_cutoff, sources = replay_through_loader(
        Sources.open(spark, source_dir), *cutoffs, layout=layout
    )
    with recording_events(spark) as event_log_path:
        with labelled(spark, "first load"):
            warehouse = run_initial_load(sources_at_cutoff, layout=layout)
        for scope_key in scope_keys:
            with labelled(spark, scope_key):
                writes = run(warehouse, sources, scope_key).writes
            for write in writes.values():
                restore(write.after.newest(), write.before.number)
    return aggregate_run_costs(spark, event_log_path)


def pruned_change_reads(
    spark: SparkSession,
    source_dir: str,
    range_key: str = BACKFILL_SCOPE,
    store_key: str = STORE_SCOPE,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Load the change log in two batches, then read the latest events for a scheduled run, a backfill and a repair.

    Logs the rows and bytes read by each of the three scopes.
    """
    *_, sources = replay_through_loader(Sources.open(spark, source_dir), cutoff)
    events_in_range = sources.log.events_on(Scope.of(range_key).window("process_date"))
    events_by_scope = {
        "incr": with_is_live(sources.log.changed_since(cutoff)),
        "range": get_latest_events(
            with_is_live(events_in_range), RECORD_KEY_COLUMNS, STATE_COLUMNS
        ),
        "store": with_is_live(
            sources.log.latest.read_part(StoreSelection(Scope.of(store_key).store_ids))
        ),
    }
    with recording_events(spark) as event_log_path:
        for scope, events in events_by_scope.items():
            states = events.select(
                lit(scope).alias("scope"),
                *RECORD_KEY_COLUMNS,
                *EVENT_TIMESTAMP_COLUMNS,
                "record_data",
                "is_live",
            )
            with labelled(spark, scope):
                events_by_scope[scope] = materialize(states, scope)
    for cost in aggregate_run_costs(spark, event_log_path).collect():
        log.info(
            "scope %s read %d rows and %d bytes",
            cost.run,
            cost.rows_read,
            cost.bytes_read,
        )
    return union_all(events_by_scope.values())
