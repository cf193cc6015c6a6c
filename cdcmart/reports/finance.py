"""Gross margin and tax liability reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    try_divide,
    unix_date,
    when,
)

from cdcmart.functions.columns import alias_columns, coalesce_zero, sum_columns_or_zero
from cdcmart.functions.money import TOTAL_DECIMAL_TYPE, subtract_amounts
from cdcmart.functions.timestamps import truncate_to_week, truncate_to_month
from cdcmart.plans.derive import derive_tables_from_dir

_COST_COLUMNS = (
    "cost_with_excise",
    "sample_cost_with_excise",
    "promo_cost_with_excise",
)
_TAX_DIMENSIONS = ("tax_name", "tax_rate", "is_excise")


def weekly_margins(hourly_sales: DataFrame) -> DataFrame:
    """Compute each store's weekly gross margin and its change from the previous calendar week."""
    closed_df = hourly_sales.filter(isnotnull("hour_close"))
    weekly_df = closed_df.groupBy(
        "store_id", truncate_to_week("hour_close").alias("week_start")
    ).agg(
        *sum_columns_or_zero("net_sales"),
        *(
            coalesce_zero(F.sum(cost_col)).cast(TOTAL_DECIMAL_TYPE).alias(cost_col)
            for cost_col in _COST_COLUMNS
        ),
    )
    previous_week_window = (
        Window.partitionBy("store_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_df.withColumn(
        "margin", subtract_amounts("net_sales", "cost_with_excise")
    ).withColumns(
        {
            "margin_rate": try_divide(
                col("margin").cast("double"), col("net_sales").cast("double")
            ),
            "margin_change": subtract_amounts(
                "margin", F.max("margin").over(previous_week_window)
            ),
        }
    )


def monthly_taxes(ticketline_taxes: DataFrame) -> DataFrame:
    """Sum collected and refunded taxes per store, month and tax, deduplicating entries repeated by join fan-out."""
    closed_df = ticketline_taxes.filter(isnotnull("date_close"))
    grouped_entries = closed_df.groupBy(
        "store_id",
        "tax_log_id",
        "ticketline_id",
        "ticket_id",
        "tax_amount",
        *_TAX_DIMENSIONS,
    )
    deduplicated_df = grouped_entries.agg(
        truncate_to_month(F.min("date_close")).alias("tax_month")
    )
    amount = col("tax_amount")
    return deduplicated_df.groupBy("store_id", "tax_month", *_TAX_DIMENSIONS).agg(
        *alias_columns(
            entry_count=count("*"), ticket_count=count_distinct("ticket_id")
        ),
        *sum_columns_or_zero(
            collected=when(amount > 0, amount),
            refunded=when(amount < 0, amount),
            net_tax=amount,
        ),
    )


def store_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report weekly gross margin per store, along with sample and promotion costs."""
    return weekly_margins(**derive_tables_from_dir(spark, source_dir, "hourly_sales"))


def tax_liability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the totals for each store's monthly tax filing."""
    return monthly_taxes(
        **derive_tables_from_dir(spark, source_dir, "ticketline_taxes")
    )
