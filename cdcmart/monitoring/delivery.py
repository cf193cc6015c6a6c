"""Completeness, duplication, ordering and timeliness checks for the change feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    sha2,
    struct,
    to_date,
    unhex,
    when,
)

from cdcmart.functions.columns import (
    any_of,
    is_true,
    alias_columns,
    coalesce_zero,
    sum_columns,
)
from cdcmart.functions.timestamps import days_between, seconds_between
from cdcmart.operators.events import (
    DELIVERY_ORDER,
    ORDER_COLUMNS,
    RECORD_KEY_COLUMNS,
    with_is_live,
)
from cdcmart.operators.joins import aggregate_by_key
from cdcmart.operators.sequences import with_next
from cdcmart.plans.derive import derive_tables_from_dir
from cdcmart.plans.scope import WINDOW_DAYS
from cdcmart.sinks.scratch import materialize
from cdcmart.sources.feed import read_staging

# A store is stale once its last load falls outside the incremental window.
STALENESS_THRESHOLD = timedelta(days=WINDOW_DAYS["incr"])

_FILE_LOAD_KEY = ("filename", "load_date")


def audit_loads(pos_staging: DataFrame) -> DataFrame:
    """Audit each stage file load for duplicate rows, missing lines and previously loaded content.

    Duplicates of a line share a content key, so line counts are additive across a load's content keys.
    """
    line_number = col("file_row_number")
    load_order = struct("load_date", "filename")
    line_counts = pos_staging.groupBy(
        *_FILE_LOAD_KEY, "file_content_key", line_number
    ).count()
    content_stats = line_counts.groupBy(*_FILE_LOAD_KEY, "file_content_key").agg(
        *alias_columns(
            rows=F.sum("count"),
            lines=count("*"),
            numbered_lines=count_if(line_number >= 1),
            last_line=F.max(line_number),
        )
    )
    content_stats = materialize(content_stats, "load-contents")
    first_loads = aggregate_by_key(
        content_stats, ["file_content_key"], F.min(load_order).alias("first_load")
    )
    return (
        content_stats.join(first_loads, "file_content_key")
        .groupBy(*_FILE_LOAD_KEY)
        .agg(
            *sum_columns(row_count="rows", line_count="lines"),
            (greatest(F.max("last_line"), lit(0)) - F.sum("numbered_lines")).alias(
                "missing_lines"
            ),
            bool_or(col("first_load") < load_order).alias("is_reload"),
        )
    )


def find_sequence_anomalies(pos_staging: DataFrame) -> DataFrame:
    """Find records with no initial create, a live event after a delete, out-of-order events or conflicting ties.

    Events with the same capture time follow load order, so each capture time can be aggregated into one row.
    Only consecutive capture times are then compared.
    """
    # `min_by` skips the group with a null `sync_date`, which comes first only if it is the record's only group.
    begins_with_create = coalesce(
        min_by("first.creates", "sync_date"), bool_or("first.creates")
    )
    flags = {
        "no_create": ~begins_with_create,
        "revived": bool_or(
            col("revives") | (~col("last.is_live") & col("next.first.is_live"))
        ),
        "out_of_order": bool_or(col("last.load_date") > col("next.first.load_date")),
        "conflicting_tie": bool_or("conflicts"),
    }
    by_record = with_next(
        _group_by_capture_time(pos_staging), RECORD_KEY_COLUMNS, "sync_date", ["first"]
    ).groupBy(*RECORD_KEY_COLUMNS)
    flagged = by_record.agg(
        *sum_columns(event_count="events"),
        *(is_true(flag).alias(name) for name, flag in flags.items()),
    )
    return flagged.filter(any_of(flags))


def _group_by_capture_time(pos_staging: DataFrame) -> DataFrame:
    """Aggregate events per record and capture time. Payloads are compared by SHA-256 to avoid shuffling them."""
    derived_columns = alias_columns(
        creates=is_true(col("debezium_op").isin("c", "r")),
        digest=unhex(sha2("record_data", 256)),
    )
    events = (
        with_is_live(pos_staging)
        .select(*RECORD_KEY_COLUMNS, *ORDER_COLUMNS, "is_live", *derived_columns)
        .distinct()
    )
    delivery_order = struct(*DELIVERY_ORDER)
    is_live = col("is_live")
    return aggregate_by_key(
        events,
        [*RECORD_KEY_COLUMNS, "sync_date"],
        *alias_columns(
            events=count("*"),
            first=min_by(struct("load_date", "is_live", "creates"), delivery_order),
            last=max_by(struct("load_date", "is_live"), delivery_order),
            revives=F.min(when(~is_live, delivery_order))
            < F.max(when(is_live, delivery_order)),
            conflicts=isnotnull("sync_date") & (F.min("digest") != F.max("digest")),
        ),
    )


def measure_freshness(pos_staging: DataFrame, tenant_stores: DataFrame) -> DataFrame:
    """Measure how long each store's feed has been idle, relative to the latest load across all stores."""
    feed_stats = pos_staging.groupBy("store_id").agg(
        *alias_columns(
            event_count=count("*"),
            last_load_date=F.max("load_date"),
            last_sync_date=F.max("sync_date"),
        )
    )
    registered_stores = tenant_stores.select(
        "store_id", "org_id", lit(True).alias("is_registered")
    )
    latest_load_date = pos_staging.select(F.max("load_date")).scalar()
    idle_seconds = floor(seconds_between("last_load_date", latest_load_date)).cast(
        "bigint"
    )
    status = (
        when(isnull("is_registered"), "unregistered")
        .when(col("event_count") == 0, "silent")
        .when(col("idle_seconds") > STALENESS_THRESHOLD.total_seconds(), "stale")
        .otherwise("fresh")
    )
    stores = registered_stores.join(feed_stats, "store_id", "full")
    with_idle_time = stores.withColumns(
        {"event_count": coalesce_zero("event_count"), "idle_seconds": idle_seconds}
    )
    return with_idle_time.withColumn("status", status).drop("is_registered")


def measure_lateness(pos_staging: DataFrame) -> DataFrame:
    """Count the events covered by each scheduled lookback window, per source table and load day."""
    lag = col("lag")
    short_window = WINDOW_DAYS["incr"]
    long_window = WINDOW_DAYS["daily"]
    events_with_lag = pos_staging.withColumn(
        "lag", days_between("process_date", "load_date")
    )
    return events_with_lag.groupBy(
        "table_name", to_date("load_date").alias("load_day")
    ).agg(
        *alias_columns(
            event_count=count("*"),
            within_incremental=count_if(lag <= short_window),
            within_weekly=count_if((lag > short_window) & (lag <= long_window)),
            beyond_windows=count_if(lag > long_window),
            undated=count_if(lag.isNull()),
            late_stores=count_distinct(when(lag > short_window, col("store_id"))),
            max_lag_days=F.max(lag),
        )
    )


def stage_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit every stage file load to find files that need redelivery."""
    return audit_loads(read_staging(spark, source_dir))


def change_sequence_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find records with an anomalous change history across all source tables."""
    return find_sequence_anomalies(read_staging(spark, source_dir))


def store_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report feed freshness per store, including unregistered stores and stores with no events."""
    return measure_freshness(
        read_staging(spark, source_dir),
        **derive_tables_from_dir(spark, source_dir, "tenant_stores"),
    )


def late_arrival_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count late-arriving changes that scheduled runs miss, to size the required backfill."""
    return measure_lateness(read_staging(spark, source_dir))
