"""SCD Type 2 store history and point-in-time attribution of sales to store owners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from cdcmart.functions.columns import is_true, alias_columns, sum_columns
from cdcmart.functions.timestamps import from_epoch_millis
from cdcmart.models.bronze import STORE_CHANGE_COLUMNS
from cdcmart.operators.sequences import with_next, with_previous, join_value_as_of
from cdcmart.plans.derive import derive_table
from cdcmart.plans.warehouse import Warehouse
from cdcmart.sinks.scratch import materialize
from cdcmart.sinks.writes import replace_all
from cdcmart.sources.feed import Sources, read_source

_TRACKED_COLUMNS = ("org_id", "store_name", "analytics_id", "is_deleted")


def store_versions(platform_organization_entity: DataFrame) -> DataFrame:
    """Return one row per store version, valid from `valid_from` until the next version starts at `valid_to`."""
    events_by_timestamp = platform_organization_entity.groupBy("id", "__source_ts_ms")
    changes = events_by_timestamp.agg(
        F.max(struct(*STORE_CHANGE_COLUMNS)).alias("change")
    ).select(
        *alias_columns(
            store_id="id",
            org_id="change.organization_id",
            store_name="change.name",
            analytics_id="change.analyticsid",
            is_deleted=is_true("change.__deleted"),
            valid_from=from_epoch_millis("__source_ts_ms"),
        )
    )
    is_unchanged = col("previous").eqNullSafe(struct(*_TRACKED_COLUMNS))
    versions = with_previous(
        changes, ["store_id"], "valid_from", _TRACKED_COLUMNS
    ).filter(~is_unchanged)
    intervals = with_next(versions, ["store_id"], "valid_from", ["valid_from"])
    return intervals.select(
        "store_id",
        *_TRACKED_COLUMNS,
        "valid_from",
        *alias_columns(valid_to="next.valid_from")
    )


def credit_past_owners(
    ticket_sales: DataFrame, platform_organization_entity: DataFrame
) -> DataFrame:
    """Aggregate sales by store, owning organisation at ticket close, and current organisation."""
    versions = materialize(
        store_versions(platform_organization_entity), "store-versions"
    )
    attributed_sales = join_value_as_of(
        ticket_sales, versions, "store_id", "date_close", "org_id", "org_id_at_sale"
    )
    sales_by_owner = attributed_sales.groupBy(
        "store_id", "org_id_at_sale", *alias_columns(current_org_id="org_id")
    )
    return sales_by_owner.agg(
        count("*").alias("ticket_count"), *sum_columns("net_sales")
    )


def store_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all store versions to the `store_history` table and return its rows."""
    versions = store_versions(
        read_source(spark, source_dir, "platform_organization_entity")
    )
    return replace_all(
        Warehouse.fresh(spark).side_table("store_history"), versions
    ).after.read()


def sales_by_org_at_sale_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute all sales to the organisation that owned the store at the time of sale."""
    sources = Sources.open(spark, source_dir)
    return credit_past_owners(
        derive_table(sources, "ticket_sales"), sources.platform_organization_entity
    )
