"""Silver models: sales, taxes, visits and costs at line and ticket grain.

IDs are scoped to a store, so every join key and grouping key includes `store_id`. Parameters are named
after their input tables, and the catalogue selects the declared columns from each result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    isnotnull,
    isnull,
    lower,
    to_date,
    when,
)

from cdcmart.functions.columns import is_true, alias_columns, sum_columns
from cdcmart.functions.money import subtract_amounts
from cdcmart.operators.joins import order_join_keys, aggregate_by_key
from cdcmart.operators.rows import union_all

TICKET_KEY = ["store_id", "ticket_id"]
CUSTOMER_KEY = ["store_id", "customer_id"]
UNIT_KEY = ["store_id", "unit_id"]
INVOICE_LINE_KEY = ["store_id", "invoice_line_id"]

STORE_ATTRIBUTES = (
    "org_id",
    "org_name",
    "store_name",
    "store_url",
    "external_store_id",
    "analytics_id",
)
TICKET_DIMENSIONS = ("ticket_type", "revenue_source", "ticket_source", "customer_type")
HEADER_ATTRIBUTES = ("date_close", "date_open", *TICKET_DIMENSIONS, "customer_id")
UNIT_SALE_COLUMNS = (
    "ticketline_id",
    "ticket_id",
    "date_close",
    "is_sample",
    "is_promo",
)
COST_MEASURES = (
    "cost_with_excise",
    "cost_without_excise",
    "true_cost_without_excise",
    "base_cost",
)

# Maps each ticket-level measure to the line-level column it sums.
SALES_MEASURES = {
    "units_sold": "quantity",
    "gross_sales": "line_total",
    "discounts": "discount_amount",
    "returns": "return_amount",
}

# Maps each sale line flag to the description keyword that sets it.
_FLAG_KEYWORDS = {"is_sample": "sample", "is_promo": "promo"}


def with_line_flags(base_pos_ticketline: DataFrame) -> DataFrame:
    """Add flags derived from each line's description and rename `id` to `ticketline_uuid`."""
    flags = {
        flag: is_true(lower("description").contains(keyword))
        for flag, keyword in _FLAG_KEYWORDS.items()
    }
    return base_pos_ticketline.withColumnRenamed("id", "ticketline_uuid").withColumns(
        flags
    )


def build_ticketline_sales(
    base_pos_ticketline: DataFrame, base_pos_ticket: DataFrame, tenant_stores: DataFrame
) -> DataFrame:
    """Return sale lines for registered stores, with one row per line and matching ticket header."""
    lines = with_line_flags(base_pos_ticketline)
    headers = base_pos_ticket.select(
        "store_id", col("id").alias("ticket_id"), *HEADER_ATTRIBUTES
    )
    stores = tenant_stores.select("store_id", *STORE_ATTRIBUTES)
    return lines.join(headers, order_join_keys(TICKET_KEY)).join(stores, "store_id")


def build_ticket_sales(ticketline_sales: DataFrame) -> DataFrame:
    """Aggregate sale lines into ticket totals."""
    return with_net_sales(
        ticketline_sales.groupBy(
            *TICKET_KEY, *STORE_ATTRIBUTES, *HEADER_ATTRIBUTES
        ).agg(*line_aggregates())
    )


def line_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll sale lines up to ticket grain."""
    return [
        *(bool_or(flag).alias(flag) for flag in _FLAG_KEYWORDS),
        *sum_columns(**SALES_MEASURES),
        max_process_date(),
    ]


def with_net_sales(totals: DataFrame) -> DataFrame:
    """Add `net_sales`, which is null if the gross sales, discounts or returns total is null."""
    return totals.withColumn(
        "net_sales",
        subtract_amounts(subtract_amounts("gross_sales", "discounts"), "returns"),
    )


def build_ticketline_taxes(
    base_pos_ticketline_tax_log: DataFrame, ticketline_sales: DataFrame
) -> DataFrame:
    """Join tax entries to current sale lines. Entries reference a line's `id`, not its record key."""
    close_dates = ticketline_sales.select(
        "store_id", col("ticketline_uuid").alias("ticketline_id"), "date_close"
    )
    return base_pos_ticketline_tax_log.join(
        close_dates, order_join_keys(["store_id", "ticketline_id"])
    )


def build_ticketline_tax_totals(ticketline_taxes: DataFrame) -> DataFrame:
    """Aggregate taxes per ticket."""
    return ticketline_taxes.groupBy(*TICKET_KEY, "date_close").agg(
        *sum_columns(**tax_measures()), max_process_date()
    )


def tax_measures() -> dict[str, Column]:
    """Return the expression to sum for each tax measure. Entries with null `is_excise` count only in the total."""
    return {
        "taxes": col("tax_amount"),
        "excise_taxes": _amount_if(col("is_excise"), "tax_amount"),
        "sales_taxes": _amount_if(~col("is_excise"), "tax_amount"),
    }


def filter_customer_visits(tickets: DataFrame) -> DataFrame:
    """Return closed tickets that have a customer."""
    return tickets.filter(isnotnull("customer_id") & isnotnull("date_close"))


def build_customer_first_tx_timestamp(base_pos_ticket: DataFrame) -> DataFrame:
    """Return the earliest ticket close time per store and customer."""
    first_close = F.min("date_close").alias("customer_first_ticket_timestamp")
    return aggregate_by_key(
        filter_customer_visits(base_pos_ticket), CUSTOMER_KEY, first_close
    )


def build_customer_first_tx(
    base_pos_ticket: DataFrame, customer_first_tx_timestamp: DataFrame
) -> DataFrame:
    """Classify each ticket as a new, returning or walk-in visit. Tickets that tie for first are all new."""
    visit_type = (
        when(isnull("customer_id"), "walk_in")
        .when(col("date_close") == col("customer_first_ticket_timestamp"), "new")
        .otherwise("returning")
    )
    visits = base_pos_ticket.join(
        customer_first_tx_timestamp, order_join_keys(CUSTOMER_KEY), "left"
    )
    return visits.withColumn("customer_visit_type", visit_type)


def build_daily_customer_cnt(base_pos_ticket: DataFrame) -> DataFrame:
    """Compute the exact distinct customer count per store and day."""
    by_store_day = filter_customer_visits(base_pos_ticket).groupBy(
        "store_id", to_date("date_close").alias("sale_date")
    )
    return by_store_day.agg(
        count_distinct("customer_id").alias("unique_customer_count"), max_process_date()
    )


def join_units_to_sales(
    base_inventory: DataFrame, ticketline_sales: DataFrame
) -> DataFrame:
    """Return inventory units with their invoice line: one row per sale, or one with null sale columns if unsold.

    Sold and unsold units are joined separately because Spark can split a skewed unit's sale lines across
    tasks in an inner join, but not on the nullable side of an outer join.
    """
    # Filter out null keys up front so both joins share the same subplan and Spark computes it once.
    units = base_inventory.select(
        *INVOICE_LINE_KEY, *alias_columns(unit_id="inventory_id")
    )
    units = units.filter(isnotnull("store_id") & isnotnull("unit_id"))
    sold = units.join(
        ticketline_sales.select(*UNIT_KEY, *UNIT_SALE_COLUMNS),
        order_join_keys(UNIT_KEY),
    )
    unsold = units.join(
        aggregate_by_key(ticketline_sales, UNIT_KEY),
        order_join_keys(UNIT_KEY),
        "left_anti",
    )
    return union_all([sold, unsold])


def build_invoice_line(
    base_invoice_line_cost: DataFrame,
    base_inventory: DataFrame,
    ticketline_sales: DataFrame,
) -> DataFrame:
    """Join each supplier cost to its inventory units, with one row per sale and one per unsold unit."""
    return base_invoice_line_cost.join(
        join_units_to_sales(base_inventory, ticketline_sales),
        order_join_keys(INVOICE_LINE_KEY),
    )


def build_invoice_fact(invoice_line: DataFrame) -> DataFrame:
    """Aggregate cost of goods per ticket. Unsold costs roll up to one row per store with a null `ticket_id`."""
    return invoice_line.groupBy(*TICKET_KEY, "date_close").agg(
        *sum_columns(
            *COST_MEASURES,
            sample_cost_with_excise=_amount_if(col("is_sample"), "cost_with_excise"),
            promo_cost_with_excise=_amount_if(col("is_promo"), "cost_with_excise"),
        ),
        max_process_date(),
    )


def _amount_if(condition: Column, amount_column: str) -> Column:
    return when(condition, col(amount_column)).otherwise(0)


def max_process_date() -> Column:
    """Return the aggregate expression for a group's latest `process_date`."""
    return F.max("process_date").alias("process_date")
