"""Size, audit and process run requests."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    convert_timezone,
    explode,
    expr,
    greatest,
    lag,
    lit,
    sequence,
    struct,
    to_date,
    transform,
    when,
)

from cdcmart.defaults import SCHEDULE_ZONE
from cdcmart.functions.columns import (
    is_true,
    look_up,
    alias_columns,
    explode_rows,
    coalesce_zero,
    sum_columns,
    sum_columns_or_zero,
)
from cdcmart.functions.timestamps import timestamp_literal
from cdcmart.operators.joins import aggregate_by_key
from cdcmart.operators.sequences import range_join
from cdcmart.plans.derive import derive_tables_from_dir
from cdcmart.plans.runner import run
from cdcmart.plans.scope import with_scopes
from cdcmart.plans.strategies import RunOptions
from cdcmart.plans.warehouse import Warehouse
from cdcmart.sources.feed import Sources, read_source, read_staging

log = logging.getLogger(__name__)

_SCOPE_COLUMNS = (
    "request_id",
    "strategy",
    "date_from",
    "date_to",
    "store_id",
    "org_id",
)

# Maps each scheduled job to the kind of scope it runs.
SCHEDULED_JOBS = {
    "incremental_job": "incr",
    "weekly_refresh_job": "daily",
    "monthly_full_job": "full",
}


def read_requests_since(
    spark: SparkSession, source_dir: str, start_time: datetime
) -> DataFrame:
    """Read the run requests made at or after `start_time`."""
    return read_source(spark, source_dir, "run_requests").filter(
        col("requested_at") >= timestamp_literal(start_time)
    )


def process_requests(
    warehouse: Warehouse,
    sources: Sources,
    run_requests: DataFrame,
    options: RunOptions = RunOptions(),
) -> list[str]:
    """Execute run requests in order, each against the sources as of its request time.

    Invalid scope keys are logged before any write. Requests are deduplicated by scope key, keeping the latest.
    Return the run IDs.
    """
    requests = with_scopes(run_requests)
    is_invalid = col("strategy") == "invalid"
    for invalid_request in requests.filter(is_invalid).toLocalIterator():
        log.warning(
            "request %d is skipped: %r is not a scope key",
            invalid_request.request_id,
            invalid_request.partition_key,
        )
    latest_request = F.max(struct("requested_at", "request_id")).alias("last")
    queue = (
        requests.filter(~is_invalid)
        .groupBy("partition_key")
        .agg(latest_request)
        .orderBy("last")
    )
    return [
        run(
            warehouse,
            sources.before(request.last.requested_at),
            request.partition_key,
            options=options,
        ).run_id
        for request in queue.toLocalIterator()
    ]


def size_requests(
    run_requests: DataFrame, pos_staging: DataFrame, tenant_stores: DataFrame
) -> DataFrame:
    """Return each request's strategy, scope and number of change events in scope.

    Requests are equi-joined to pre-aggregated counts. Date windows join on year, then filter by day.
    """
    strategy, day = col("strategy"), col("day")
    year_keys = transform(
        sequence(F.year("date_from"), F.year("date_to")),
        lambda year: _event_count_key("year", year),
    )
    join_keys = when(strategy == "merge", year_keys).otherwise(array("partition_key"))
    exploded_requests = with_scopes(run_requests).select(
        *_SCOPE_COLUMNS, explode(join_keys).alias("tally")
    )
    events_in_scope = when(
        day.isNull() | day.between(col("date_from"), col("date_to")), col("events")
    )
    event_count = when(
        strategy != "invalid", coalesce_zero(F.sum(events_in_scope))
    ).alias("event_count")
    return (
        exploded_requests.join(
            _count_events_by_scope(pos_staging, tenant_stores), "tally", "left"
        )
        .groupBy(*_SCOPE_COLUMNS)
        .agg(event_count)
    )


def _count_events_by_scope(
    pos_staging: DataFrame, tenant_stores: DataFrame
) -> DataFrame:
    """Count events overall, per store, per organisation and per `day` of each year, in a single scan."""
    store_day_counts = pos_staging.groupBy(
        "store_id", to_date("process_date").alias("day")
    ).count()
    scope_counts = store_day_counts.join(
        tenant_stores.select("store_id", "org_id"), "store_id", "left"
    ).select(
        "count",
        explode_rows(
            {"tally": lit("full"), "day": lit(None)},
            {"tally": _event_count_key("store", col("store_id")), "day": lit(None)},
            {"tally": _event_count_key("org", col("org_id")), "day": lit(None)},
            {"tally": _event_count_key("year", F.year("day")), "day": "day"},
        ),
    )
    return aggregate_by_key(
        scope_counts, ["tally", "day"], *sum_columns(events="count")
    )


def _event_count_key(prefix: str, value: Column) -> Column:
    return concat(lit(f"{prefix}:"), value.cast("string"))


def audit_schedule(
    run_requests: DataFrame, pos_staging: DataFrame, time_zone: str = SCHEDULE_ZONE
) -> DataFrame:
    """Derive each scheduled run's scope key from its start time, and count its new and out-of-window events.

    An event is assigned to the first run that starts after it was loaded. Events are pre-aggregated per load before
    the range join, and only the requests (a few per day) are globally sorted.
    """
    scope_kind = look_up("job_name", SCHEDULED_JOBS)
    local_time = convert_timezone(lit("UTC"), lit(time_zone), "requested_at")
    expected_key = when(scope_kind == "full", scope_kind).otherwise(
        concat_ws(":", scope_kind, to_date(local_time).cast("string"))
    )
    audit_columns = alias_columns(
        local_time=local_time,
        partition_key=expected_key,
        key_matches=expected_key.eqNullSafe(col("partition_key")),
    )
    runs = with_scopes(
        run_requests.filter(scope_kind.isNotNull()).select(
            "request_id", "requested_at", *audit_columns
        )
    )

    # Clamp load dates to one day before the first run, so all earlier loads are assigned to that run.
    day_before = col("requested_at") - expr("INTERVAL 1 DAY")
    previous_run_time = lag("requested_at").over(
        Window.orderBy("requested_at", "request_id")
    )
    run_intervals = runs.select(
        "request_id",
        *alias_columns(
            valid_from=coalesce(previous_run_time, day_before), valid_to="requested_at"
        ),
    )
    load_counts = pos_staging.groupBy(
        "load_date", to_date("process_date").alias("day")
    ).count()
    load_counts = load_counts.withColumn(
        "load_date", greatest("load_date", runs.select(F.min(day_before)).scalar())
    )
    daily_counts = (
        range_join(load_counts, run_intervals, "load_date")
        .groupBy("request_id", "day")
        .agg(*sum_columns(events="count"))
    )

    in_window = (col("kind") == "full") | is_true(
        col("day").between(col("date_from"), col("date_to"))
    )
    group_keys = (
        "request_id",
        "local_time",
        col("partition_key").alias("scope_key"),
        "key_matches",
    )
    aggregates = sum_columns_or_zero(
        new_events="events", outside_window=when(~in_window, col("events"))
    )
    return (
        runs.join(daily_counts, "request_id", "left")
        .groupBy(*group_keys)
        .agg(*aggregates)
    )


def scheduled_run_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the scheduled runs in `source_dir`."""
    return audit_schedule(
        read_source(spark, source_dir, "run_requests"), read_staging(spark, source_dir)
    )


def run_request_scopes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and size every run request in `source_dir`."""
    requests = read_source(spark, source_dir, "run_requests")
    staging_df = read_staging(spark, source_dir)
    return size_requests(
        requests,
        staging_df,
        **derive_tables_from_dir(spark, source_dir, "tenant_stores"),
    )
