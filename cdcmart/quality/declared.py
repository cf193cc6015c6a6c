"""Data-quality tests declared on the tables. Failures are reported and never stop a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from cdcmart.functions.columns import (
    any_of,
    alias_columns,
    sum_columns,
    sum_columns_or_zero,
)
from cdcmart.functions.money import TOTAL_DECIMAL_TYPE, multiply_amount
from cdcmart.models.catalog import MODELS
from cdcmart.models.rules import (
    VISIT_TYPE_RULE,
    REQUIRED_REPORT_COLUMNS,
    non_negative,
    not_null,
)
from cdcmart.models.silver import INVOICE_LINE_KEY, join_units_to_sales
from cdcmart.operators.joins import aggregate_by_key
from cdcmart.operators.rows import union_all
from cdcmart.plans.derive import derive_tables_from_dir
from cdcmart.quality.row_rules import count_failures

NOT_NULL_TESTS = {
    "base_pos_ticket": not_null("store_id", "ticket_id", "date_close", "ticket_type"),
    "base_pos_ticketline": not_null("store_id", "ticketline_id", "ticket_id"),
    "base_pos_ticketline_tax_log": not_null("store_id", "tax_log_id"),
    "base_inventory": not_null("store_id", "inventory_id"),
    "base_invoice_line_cost": not_null("store_id", "invoice_line_cost_id"),
    "tenant_stores": not_null("store_id", "org_id", "analytics_id"),
    "ticketline_sales": not_null(
        "store_id", "ticketline_id", "ticket_id", "date_close"
    ),
    "ticket_sales": not_null("store_id", "ticket_id", "date_close"),
    "ticketline_taxes": not_null("store_id", "tax_log_id"),
    "ticketline_tax_totals": not_null("store_id", "ticket_id"),
    "customer_first_tx_timestamp": not_null("store_id", "customer_id"),
    "customer_first_tx": not_null("store_id", "ticket_id"),
    "daily_customer_cnt": not_null("store_id", "sale_date"),
    "invoice_line": not_null("store_id", "invoice_line_cost_id"),
    "invoice_fact": not_null("store_id", "ticket_id"),
    "hourly_sales": not_null(*REQUIRED_REPORT_COLUMNS, "last_sync"),
}

VALUE_TESTS = {
    "customer_first_tx": [VISIT_TYPE_RULE],
    "hourly_sales": [
        VISIT_TYPE_RULE,
        *non_negative(
            "customer_count", "ticket_count", "units_sold", "taxes", "cost_with_excise"
        ),
    ],
}


def check_not_null(**tables: DataFrame) -> DataFrame:
    """Count the nulls in each tested column of the given tables."""
    results = union_all(
        count_failures(name, df, NOT_NULL_TESTS[name]) for name, df in tables.items()
    )
    null_counts = results.drop("rule").withColumnRenamed("failed_count", "null_count")
    return null_counts.withColumn("passed", col("null_count") == 0)


def check_values(customer_first_tx: DataFrame, hourly_sales: DataFrame) -> DataFrame:
    """Count rows per store with an unknown visit type or a negative measure. Sales returns can cause the latter."""
    tables = {"customer_first_tx": customer_first_tx, "hourly_sales": hourly_sales}
    return union_all(
        count_failures(name, df, VALUE_TESTS[name], "store_id")
        for name, df in tables.items()
    )


def check_unique_keys(**tables: DataFrame) -> DataFrame:
    """Count duplicate and null keys in each table. The hourly report is tested on its published `synth_key`."""
    results = union_all(_compute_key_stats(name, df) for name, df in tables.items())
    return results.withColumn(
        "passed", (col("repeated_keys") == 0) & (col("null_key_rows") == 0)
    )


def _compute_key_stats(table_name: str, df: DataFrame) -> DataFrame:
    keys = ("synth_key",) if table_name == "hourly_sales" else MODELS[table_name].keys
    rows_per_key = col("count")
    return (
        df.groupBy(*keys)
        .count()
        .select(
            lit(table_name).alias("table_name"),
            *sum_columns_or_zero(row_count=rows_per_key),
            *alias_columns(
                key_count=count("*"), repeated_keys=count_if(rows_per_key > 1)
            ),
            *sum_columns_or_zero(
                null_key_rows=when(any_of(map(isnull, keys)), rows_per_key)
            ),
        )
    )


def find_key_collisions(hourly_sales: DataFrame) -> DataFrame:
    """Find duplicate `synth_key` values in the report, with the sales at risk in an upsert on that key."""
    grouped_by_key = hourly_sales.filter(isnotnull("synth_key")).groupBy("synth_key")
    totals = grouped_by_key.agg(
        *alias_columns(
            store_id=F.min("store_id"),
            hour_close=F.min("hour_close"),
            row_count=count("*"),
        ),
        *sum_columns("ticket_count", "net_sales"),
        array_join(sort_array(collect_set("ticket_source")), ",").alias(
            "ticket_sources"
        ),
    )
    return totals.filter(col("row_count") > 1)


def find_cost_fanout(
    base_invoice_line_cost: DataFrame,
    base_inventory: DataFrame,
    ticketline_sales: DataFrame,
) -> DataFrame:
    """Find supplier costs duplicated by join fan-out in `invoice_line`, with their recorded and inflated amounts.

    All costs of an invoice line have the same fan-out, so it is counted once per line without building the duplicates.
    """
    counts = alias_columns(
        row_count=count("*"),
        unsold_rows=count_if(isnull("ticketline_id")),
        ticket_count=count_distinct("ticket_id"),
    )
    fanouts = aggregate_by_key(
        join_units_to_sales(base_inventory, ticketline_sales), INVOICE_LINE_KEY, *counts
    )
    attributed_cost = multiply_amount("cost_with_excise", col("row_count")).cast(
        TOTAL_DECIMAL_TYPE
    )
    return base_invoice_line_cost.join(
        fanouts.filter(col("row_count") > 1), INVOICE_LINE_KEY
    ).select(
        *(
            "store_id",
            "invoice_line_cost_id",
            "row_count",
            "unsold_rows",
            "ticket_count",
        ),
        *alias_columns(
            recorded_cost="cost_with_excise", attributed_cost=attributed_cost
        ),
    )


def not_null_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the not-null tests on a clean build of all sixteen tables."""
    return check_not_null(**derive_tables_from_dir(spark, source_dir, *MODELS))


def value_rule_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the accepted-value and non-negative tests per store on a clean build."""
    return check_values(**derive_tables_from_dir(spark, source_dir, *VALUE_TESTS))


def unique_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check all sixteen tables for duplicate and null keys, which make a merge ambiguous."""
    return check_unique_keys(**derive_tables_from_dir(spark, source_dir, *MODELS))


def synth_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the key collisions that would cause consumers to lose rows when upserting on `synth_key`."""
    return find_key_collisions(
        **derive_tables_from_dir(spark, source_dir, "hourly_sales")
    )


def cost_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the supplier costs that violate the unique key of `invoice_line`."""
    inputs = MODELS["invoice_line"].inputs
    return find_cost_fanout(
        **derive_tables_from_dir(
            spark, source_dir, *inputs, reused=["ticketline_sales"]
        )
    )
