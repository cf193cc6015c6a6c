"""Approximate distinct counts, quantiles and frequent items using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    to_date,
)

from cdcmart.functions.columns import alias_columns, explode_rows, sum_columns
from cdcmart.functions.timestamps import (
    truncate_to_week,
    truncate_to_month,
    seconds_between,
)
from cdcmart.models.silver import filter_customer_visits
from cdcmart.plans.derive import derive_tables_from_dir
from cdcmart.plans.warehouse import Warehouse
from cdcmart.sinks.scratch import materialize
from cdcmart.sinks.writes import replace_all
from cdcmart.sources.feed import read_staging

# A sketch of 2^14 buckets takes at most 16 KiB and has a standard error below one percent.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_PERCENTILES = (50, 95, 99)


def sketch_daily_customers(base_pos_ticket: DataFrame) -> DataFrame:
    """Return a HyperLogLog sketch of customers and a ticket count per store and day."""
    # Prefix the ID because HLL sketches ignore empty strings, which are valid customer IDs.
    customer_sketch = hll_sketch_agg(concat(lit("#"), "customer_id"), _HLL_LG_CONFIG_K)
    by_store_day = filter_customer_visits(base_pos_ticket).groupBy(
        "store_id", to_date("date_close").alias("sale_date")
    )
    return by_store_day.agg(
        *alias_columns(ticket_count=count("*"), customers=customer_sketch)
    )


def estimate_customers(sketches_df: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate weekly, monthly and all-time distinct customers per store."""
    periods = explode_rows(
        {"period": lit("week"), "period_start": truncate_to_week("sale_date")},
        {"period": lit("month"), "period_start": truncate_to_month("sale_date")},
        {"period": lit("all"), "period_start": lit(None)},
    )
    customer_estimate = hll_sketch_estimate(hll_union_agg("customers")).alias(
        "customer_estimate"
    )
    by_store_period = sketches_df.select("*", periods).groupBy(
        "store_id", "period", "period_start"
    )
    return by_store_period.agg(*sum_columns("ticket_count"), customer_estimate)


def estimate_lag_quantiles(pos_staging: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 capture-to-load lag in seconds per store and source table."""
    lag = seconds_between("sync_date", "load_date").cast("double")
    quantiles = percentile_approx(
        lag, [percentile / 100 for percentile in _PERCENTILES], _QUANTILE_ACCURACY
    )
    by_store_table = pos_staging.filter(isnotnull("sync_date")).groupBy(
        "store_id", "table_name"
    )
    return by_store_table.agg(
        count("*").alias("event_count"),
        *(
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(_PERCENTILES)
        ),
    )


def find_best_sellers(base_pos_ticketline: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the (store, product) pairs that account for at least 1 / `one_in` of all sale lines.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    lines_df = base_pos_ticketline.filter(isnotnull("product_id"))
    counts_df = materialize(
        lines_df.groupBy("store_id", "product_id").agg(
            count("*").alias("line_estimate")
        ),
        "pairs",
    )
    with_total_df = counts_df.withColumn(
        "total_lines", counts_df.select(F.sum("line_estimate")).scalar()
    )
    return with_total_df.filter(col("line_estimate") * one_in >= col("total_lines"))


def approx_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the daily customer sketches to a table and roll them up into estimates for longer periods."""
    table = Warehouse.fresh(spark).side_table(
        "daily_customer_sketches", time="sale_date"
    )
    sketches_df = sketch_daily_customers(
        **derive_tables_from_dir(spark, source_dir, "base_pos_ticket")
    )
    return estimate_customers(replace_all(table, sketches_df).after.read())


def approx_load_lag_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report ingestion lag to identify stores with slow connections."""
    return estimate_lag_quantiles(read_staging(spark, source_dir))


def approx_best_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the (store, product) pairs that account for a significant share of all sale lines."""
    return find_best_sellers(
        **derive_tables_from_dir(spark, source_dir, "base_pos_ticketline")
    )
