"""Ticket-level tables computed directly from bronze, for builds that skip the intermediate line-level tables.

Line-level tables fan out to one row per line and matching header. This module pre-aggregates lines and multiplies
the sums by the number of identical headers, so the work stays linear however many rows share an ID.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from cdcmart.functions.columns import alias_columns, sum_columns
from cdcmart.functions.money import multiply_amount
from cdcmart.models import silver
from cdcmart.models.gold import TICKET_COST_COLUMNS
from cdcmart.models.silver import TICKET_KEY, max_process_date
from cdcmart.operators.joins import aggregate_by_key


def ticket_sales(
    base_pos_ticketline: DataFrame, base_pos_ticket: DataFrame, tenant_stores: DataFrame
) -> DataFrame:
    """Compute the same rows as `silver.build_ticket_sales` directly from bronze."""
    totals = aggregate_by_key(
        silver.with_line_flags(base_pos_ticketline),
        TICKET_KEY,
        *silver.line_aggregates()
    )
    tickets = totals.join(
        _count_distinct_headers(base_pos_ticket, *silver.HEADER_ATTRIBUTES), TICKET_KEY
    )
    stores = tenant_stores.select("store_id", *silver.STORE_ATTRIBUTES)
    return silver.with_net_sales(_scale_by_copies(tickets, silver.SALES_MEASURES)).join(
        stores, "store_id"
    )


def ticketline_tax_totals(
    base_pos_ticketline_tax_log: DataFrame,
    base_pos_ticketline: DataFrame,
    base_pos_ticket: DataFrame,
    tenant_stores: DataFrame,
) -> DataFrame:
    """Compute the same rows as `silver.build_ticketline_tax_totals`. An entry's ticket may differ from its line's."""
    measures = silver.tax_measures()
    line_key = ["store_id", "ticketline_id"]
    tax_entries = base_pos_ticketline_tax_log.withColumnRenamed("ticket_id", "taxed_id")
    per_line = aggregate_by_key(
        tax_entries,
        [*line_key, "taxed_id"],
        *sum_columns(**measures),
        max_process_date()
    )
    lines = _deduplicate_with_counts(
        base_pos_ticketline.select(*TICKET_KEY, *alias_columns(ticketline_id="id"))
    )
    agg_exprs = (*sum_columns(*measures), max_process_date())
    per_ticket = aggregate_by_key(
        _scale_by_copies(per_line.join(lines, line_key), measures),
        [*TICKET_KEY, "taxed_id"],
        *agg_exprs
    )
    with_close_date = _scale_by_copies(
        per_ticket.join(
            _count_distinct_headers(base_pos_ticket, "date_close"), TICKET_KEY
        ),
        measures,
    )
    totals = with_close_date.groupBy(
        "store_id", *alias_columns(ticket_id="taxed_id"), "date_close"
    ).agg(*agg_exprs)
    return totals.join(tenant_stores, "store_id", "left_semi")


def invoice_fact(
    base_invoice_line_cost: DataFrame,
    base_inventory: DataFrame,
    base_pos_ticketline: DataFrame,
    base_pos_ticket: DataFrame,
    tenant_stores: DataFrame,
) -> DataFrame:
    """Compute the same rows as `silver.build_invoice_fact` directly from bronze."""
    header_ids = aggregate_by_key(
        base_pos_ticket.select("store_id", *alias_columns(ticket_id="id")), TICKET_KEY
    )
    sale_lines = silver.with_line_flags(base_pos_ticketline).join(
        header_ids, TICKET_KEY, "left_semi"
    )
    undated_lines = sale_lines.join(tenant_stores, "store_id", "left_semi").withColumn(
        "date_close", lit(None)
    )
    totals = invoice_fact_of_sales(
        base_invoice_line_cost, base_inventory, undated_lines
    ).drop("date_close")
    with_close_date = totals.join(
        _count_distinct_headers(base_pos_ticket, "date_close"), TICKET_KEY, "left"
    )
    return _scale_by_copies(with_close_date.fillna({"copies": 1}), TICKET_COST_COLUMNS)


def invoice_fact_of_sales(
    base_invoice_line_cost: DataFrame,
    base_inventory: DataFrame,
    ticketline_sales: DataFrame,
) -> DataFrame:
    """Compute `invoice_fact` from existing sale lines, pre-aggregating costs per invoice line to avoid join fan-out."""
    costs = aggregate_by_key(
        base_invoice_line_cost,
        silver.INVOICE_LINE_KEY,
        *sum_columns(*silver.COST_MEASURES),
        max_process_date()
    )
    return silver.build_invoice_fact(
        silver.build_invoice_line(costs, base_inventory, ticketline_sales)
    )


def _count_distinct_headers(base_pos_ticket: DataFrame, *attributes: str) -> DataFrame:
    return _deduplicate_with_counts(
        base_pos_ticket.select("store_id", *alias_columns(ticket_id="id"), *attributes)
    )


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns).agg(count("*").alias("copies"))


def _scale_by_copies(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    return df.withColumns(
        {measure: multiply_amount(measure, col("copies")) for measure in measures}
    ).drop("copies")
