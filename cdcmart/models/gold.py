"""Gold layer: the hourly sales report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    greatest,
    isnull,
    lit,
    md5,
    when,
)

from cdcmart.functions.columns import (
    any_of,
    coalesce_zero,
    sum_columns,
    sum_columns_or_zero,
)
from cdcmart.functions.money import subtract_amounts, add_amounts, multiply_amount
from cdcmart.functions.timestamps import hour_of
from cdcmart.models.silver import COST_MEASURES, STORE_ATTRIBUTES, TICKET_KEY
from cdcmart.operators.joins import order_join_keys, aggregate_by_key
from cdcmart.operators.rows import union_all

# Report grain: one row per store, hour and combination of sale dimensions.
GRAIN = (
    "store_id",
    "hour_close",
    "ticket_type",
    "ticket_source",
    "revenue_source",
    "customer_type",
    "customer_visit_type",
    "is_sample",
    "is_promo",
)

TICKET_COST_COLUMNS = (
    *COST_MEASURES,
    "sample_cost_with_excise",
    "promo_cost_with_excise",
)
_SALES_MEASURES = ("units_sold", "gross_sales", "net_sales", "discounts", "returns")

# Columns hashed into `synth_key`, in order. Downstream consumers persist the key, so this must not
# change, even though it omits `ticket_source` and the key is therefore not unique.
_SYNTH_KEY_COLUMNS = (
    "org_id",
    "store_id",
    "revenue_source",
    "hour_close",
    "ticket_type",
    "is_sample",
    "customer_visit_type",
    "customer_type",
    "is_promo",
)


def build_hourly_sales(
    ticket_sales: DataFrame,
    customer_first_tx: DataFrame,
    ticketline_tax_totals: DataFrame,
    invoice_fact: DataFrame,
    tenant_stores: DataFrame,
) -> DataFrame:
    """Aggregate customer counts, ticket counts, revenue, taxes and costs by store, hour and sale dimensions.

    When headers share an id, a ticket has multiple tax and cost rows and contributes once per (tax, cost) pair.
    Measures are multiplied by the row counts rather than materializing that join fan-out. Store attributes
    and derived measures are added after the aggregation to keep its rows narrow.

    Distinct counts are computed separately from the sums. Otherwise Spark would shuffle all measures 3x per ticket.
    """
    visits_df = customer_first_tx.select(*TICKET_KEY, "customer_visit_type")
    taxes_and_costs_df = _aggregate_taxes_and_costs(ticketline_tax_totals, invoice_fact)
    tax_fanout = greatest("tax_rows", lit(1))
    cost_fanout = greatest("cost_rows", lit(1))
    sales_df = ticket_sales.join(
        visits_df, order_join_keys(TICKET_KEY), "left"
    ).withColumns(
        {
            "hour_close": hour_of("date_close"),
            "customer_visit_type": coalesce("customer_visit_type", lit("walk_in")),
        }
    )
    tickets_df = sales_df.join(
        taxes_and_costs_df, order_join_keys(TICKET_KEY), "left"
    ).withColumns(
        {
            "taxes": multiply_amount("taxes", cost_fanout),
            **{cost: multiply_amount(cost, tax_fanout) for cost in TICKET_COST_COLUMNS},
            **{
                measure: multiply_amount(measure, tax_fanout * cost_fanout)
                for measure in _SALES_MEASURES
            },
        }
    )
    distinct_counts_df = sales_df.groupBy(*GRAIN).agg(
        count_distinct("customer_id").alias("customer_count"),
        count_distinct("ticket_id").alias("ticket_count"),
    )
    totals_df = (
        union_all([tickets_df, distinct_counts_df])
        .groupBy(*GRAIN)
        .agg(
            *sum_columns_or_zero("customer_count", "ticket_count"),
            *sum_columns(
                *_SALES_MEASURES,
                gross_receipts=add_amounts("net_sales", coalesce_zero("taxes")),
            ),
            *sum_columns_or_zero("taxes", *TICKET_COST_COLUMNS),
            F.max("process_date").alias("last_sync"),
        )
    )
    return totals_df.join(
        tenant_stores.select("store_id", *STORE_ATTRIBUTES), "store_id"
    ).withColumns(
        {
            "synth_key": _synth_key(),
            "tier_discounts": subtract_amounts(
                coalesce_zero("discounts"), coalesce_zero("returns")
            ),
        }
    )


def _aggregate_taxes_and_costs(
    ticketline_tax_totals: DataFrame, invoice_fact: DataFrame
) -> DataFrame:
    """Aggregate taxes and costs to one row per ticket key, with the row count and totals of each."""
    taxes_df = ticketline_tax_totals.select(
        *TICKET_KEY, "taxes", lit(1).alias("tax_rows")
    )
    costs_df = invoice_fact.select(
        *TICKET_KEY, *TICKET_COST_COLUMNS, lit(1).alias("cost_rows")
    )
    return aggregate_by_key(
        union_all([taxes_df, costs_df]),
        TICKET_KEY,
        *sum_columns("tax_rows", "cost_rows", "taxes", *TICKET_COST_COLUMNS),
    )


def _synth_key() -> Column:
    """Build the MD5 surrogate key, formatting the hour with milliseconds. The key is null if any input is null."""
    key_parts = {column: col(column).cast("string") for column in _SYNTH_KEY_COLUMNS}
    key_parts["hour_close"] = concat(key_parts["hour_close"], lit(".000"))
    return when(
        ~any_of(map(isnull, _SYNTH_KEY_COLUMNS)),
        md5(concat_ws("|", *key_parts.values())),
    )
