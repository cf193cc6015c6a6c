"""Change history for tickets, ticket lines and visit types."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, isnotnull, struct, when

from cdcmart.defaults import CUTOFF
from cdcmart.functions.columns import is_true, alias_columns, coalesce_zero
from cdcmart.functions.money import subtract_amounts
from cdcmart.functions.payload import extract_typed_fields
from cdcmart.functions.timestamps import days_between
from cdcmart.models.bronze import TICKET_LINES, TICKETS
from cdcmart.models.silver import TICKET_KEY
from cdcmart.operators.events import (
    TABLE_RECORD_KEY_COLUMNS,
    get_first_live_and_latest_events,
    get_latest_events,
)
from cdcmart.operators.sequences import with_next
from cdcmart.plans.derive import derive_table
from cdcmart.plans.ordering import concurrently
from cdcmart.plans.warehouse import Warehouse
from cdcmart.sinks.writes import replace_all
from cdcmart.sources.feed import Sources, read_staging

_AUDITED_COLUMNS = (
    "date_close",
    "ticket_type",
    "revenue_source",
    "customer_id",
    "total_price",
)
_PRICING_COLUMNS = ("quantity", "unit_price", "discount_amount", "return_amount")


def ticket_versions(pos_staging: DataFrame) -> DataFrame:
    """Return one row per live ticket header version, valid until the next event. Events with a null `sync_date` are ignored."""
    dated_events = TICKETS.events(pos_staging).filter(isnotnull("sync_date"))
    states = get_latest_events(
        dated_events,
        [*TABLE_RECORD_KEY_COLUMNS, "sync_date"],
        ["record_data", "is_live"],
    )
    parsed_states = extract_typed_fields(
        states,
        TICKETS.fields_of(*_AUDITED_COLUMNS),
        when(col("is_live"), col("record_data")),
    )
    intervals = with_next(
        parsed_states.drop("record_data"),
        TABLE_RECORD_KEY_COLUMNS,
        "sync_date",
        ["sync_date", "is_live"],
    )
    return intervals.filter("is_live").select(
        "store_id",
        *alias_columns(
            ticket_id="record_key", valid_from="sync_date", valid_to="next.sync_date"
        ),
        is_true(~col("next.is_live")).alias("ended_by_delete"),
        *_AUDITED_COLUMNS,
    )


def find_price_corrections(pos_staging: DataFrame) -> DataFrame:
    """Return live lines whose quantity, price, discount or return amount differs from their first live version."""
    state_columns = ("record_data", "sync_date")
    lines = get_first_live_and_latest_events(
        TICKET_LINES.events(pos_staging),
        TABLE_RECORD_KEY_COLUMNS,
        state_columns,
        (*state_columns, "is_live"),
    )
    # Most lines are never edited, so filter first to avoid parsing their payloads.
    edited_lines = lines.filter(
        col("latest.is_live") & ~equal_null("first.record_data", "latest.record_data")
    )
    for event_column, pricing_column in (("first", "old"), ("latest", "new")):
        parsed_lines = extract_typed_fields(
            edited_lines,
            TICKET_LINES.fields_of(*_PRICING_COLUMNS),
            f"{event_column}.record_data",
        )
        edited_lines = parsed_lines.withColumn(
            pricing_column, struct(*_PRICING_COLUMNS)
        )
    return edited_lines.filter(col("old") != col("new")).select(
        "store_id",
        *alias_columns(
            ticketline_id="record_key",
            old_net=_net_value(col("old")),
            new_net=_net_value(col("new")),
        ),
        days_between("first.sync_date", "latest.sync_date").alias("days_later"),
    )


def _net_value(pricing: Column) -> Column:
    deductions = coalesce_zero(pricing["discount_amount"]) + coalesce_zero(
        pricing["return_amount"]
    )
    return subtract_amounts(pricing["quantity"] * pricing["unit_price"], deductions)


def compare_visits(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return tickets whose visit type differs between two snapshots of `customer_first_tx`.

    `own_change` is false when the ticket itself is unchanged and other tickets changed the customer's first purchase.
    """
    visit = struct("customer_id", "date_close")
    old_visits = old_df.select(
        *TICKET_KEY,
        *alias_columns(old_visit_type="customer_visit_type", old_visit=visit),
    )
    changed_visits = new_df.join(old_visits, TICKET_KEY).filter(
        col("old_visit_type") != col("customer_visit_type")
    )
    return changed_visits.select(
        *TICKET_KEY,
        "customer_id",
        "date_close",
        "old_visit_type",
        *alias_columns(
            new_visit_type="customer_visit_type", own_change=col("old_visit") != visit
        ),
    )


def ticket_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all ticket header versions to `ticket_history` for audits and as-of reports, and return its rows."""
    table = Warehouse.fresh(spark).side_table("ticket_history", time="valid_from")
    return replace_all(
        table, ticket_versions(read_staging(spark, source_dir))
    ).after.read()


def line_price_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return corrected sale lines with their old and new net values and the correction delay in days."""
    return find_price_corrections(read_staging(spark, source_dir))


def visit_type_changes(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return tickets whose visit type changed because of events loaded at or after `cutoff`."""
    sources = Sources.open(spark, source_dir)
    table_name = "customer_first_tx"
    old_df, new_df = concurrently(
        spark,
        lambda: derive_table(sources.before(cutoff), table_name),
        lambda: derive_table(sources, table_name),
    )
    return compare_visits(old_df, new_df)
