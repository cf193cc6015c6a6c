"""Sales rollups, product rankings and anomaly detection."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    row_number,
    sequence,
    stddev_samp,
    struct,
    to_date,
    try_divide,
    when,
)

from cdcmart.defaults import FIRST_DAY, LAST_DAY
from cdcmart.functions.columns import (
    alias_columns,
    explode_rows,
    coalesce_zero,
    sum_columns,
    sum_columns_or_zero,
)
from cdcmart.functions.money import TOTAL_DECIMAL_TYPE
from cdcmart.functions.timestamps import date_literal
from cdcmart.operators.selections import DateRangeSelection
from cdcmart.plans.derive import derive_tables_from_dir

_MEASURES = ("units_sold", "gross_sales", "net_sales")


def roll_up_sales(ticket_sales: DataFrame) -> DataFrame:
    """Aggregate sales and distinct customers at the store-day, store, organisation and grand total levels.

    Each customer belongs to one store, so distinct counts are additive above the store level. Only the two
    lower levels are therefore aggregated from tickets; the upper two are rolled up from the store totals.
    """
    level = col("level")
    base_levels = explode_rows(
        {"level": lit("day"), "sale_date": to_date("date_close")},
        {"level": lit("store"), "sale_date": lit(None)},
    )
    base_groups = ticket_sales.select("*", base_levels).groupBy(
        "level", "org_id", "store_id", "sale_date"
    )
    count_cols = alias_columns(
        ticket_count=count("*"), customer_count=count_distinct("customer_id")
    )
    base_totals_df = base_groups.agg(*count_cols, *sum_columns(*_MEASURES))
    rollup_levels = when(level == "store", lit(["store", "org", "total"])).otherwise(
        array(level)
    )
    rollup_keys = alias_columns(
        org_id=when(level != "total", col("org_id")),
        store_id=when(level.isin("day", "store"), col("store_id")),
    )
    rollup_groups = base_totals_df.withColumn("level", explode(rollup_levels)).groupBy(
        "level", *rollup_keys, "sale_date"
    )
    totals_df = rollup_groups.agg(
        *sum_columns("ticket_count", "customer_count", *_MEASURES)
    )
    return totals_df.withColumn(
        "units_sold", col("units_sold").cast(TOTAL_DECIMAL_TYPE)
    )


def rank_products(ticketline_sales: DataFrame, top: int = 10) -> DataFrame:
    """Return each organisation's `top` products by gross sales, excluding samples."""
    sales_df = ticketline_sales.filter(isnotnull("product_id") & ~col("is_sample"))
    products_df = sales_df.groupBy("org_id", "product_id").agg(
        *sum_columns_or_zero(
            units_sold="quantity",
            gross_sales="line_total",
            line_cost=col("quantity") * col("cost"),
        ),
        count_distinct("store_id").alias("store_count"),
    )
    # Spark pushes the rank limit below the shuffle, so each task emits only its top rows per organisation.
    rank = row_number().over(
        Window.partitionBy("org_id").orderBy(desc("gross_sales"), "product_id")
    )
    return products_df.select(
        "org_id", rank.alias("sales_rank"), *products_df.columns[1:]
    ).filter(col("sales_rank") <= top)


def daily_net_sales(
    ticket_sales: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return daily `net_sales` and `ticket_count` per store with sales in the date range, zero-filling missing days."""
    tickets_df = DateRangeSelection("date_close", first_day, last_day).inside(
        ticket_sales
    )
    totals = struct(*sum_columns("net_sales"), count("*").alias("ticket_count")).alias(
        "totals"
    )
    daily_df = tickets_df.groupBy("store_id", to_date("date_close").alias("day")).agg(
        totals
    )
    # Each store's map is bounded: at most one entry per day in the date range.
    stores_df = daily_df.groupBy("store_id").agg(
        map_from_entries(collect_list(struct("day", "totals"))).alias("by_day")
    )
    date_spine_df = stores_df.withColumn(
        "sale_date", explode(sequence(date_literal(first_day), date_literal(last_day)))
    )
    day_totals = col("by_day")[col("sale_date")]
    measure_cols = (
        coalesce_zero(day_totals[measure]).alias(measure)
        for measure in ("net_sales", "ticket_count")
    )
    return date_spine_df.select("store_id", "sale_date", *measure_cols)


def find_unusual_days(
    ticket_sales: DataFrame,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    baseline_days: int = 28,
    threshold: float = 3.0,
) -> DataFrame:
    """Return store-days whose absolute net sales z-score against the previous `baseline_days` exceeds `threshold`.

    The first `baseline_days` of the range serve only as a baseline. Days with a zero-variance baseline are not flagged.
    """
    baseline_window = (
        Window.partitionBy("store_id")
        .orderBy("sale_date")
        .rowsBetween(-baseline_days, -1)
    )
    daily_df = daily_net_sales(ticket_sales, first_day, last_day).select(
        "store_id",
        "sale_date",
        "net_sales",
        (F.sum("net_sales").over(baseline_window).cast("double") / baseline_days).alias(
            "baseline_mean"
        ),
        stddev_samp("net_sales").over(baseline_window).alias("baseline_sd"),
    )
    scored_df = daily_df.withColumn(
        "z_score", try_divide(col("net_sales") - col("baseline_mean"), "baseline_sd")
    )
    has_baseline = col("sale_date") >= date_literal(
        first_day + timedelta(days=baseline_days)
    )
    return scored_df.filter(has_baseline & (F.abs("z_score") > threshold))


def sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sales and exact distinct customers at four levels; the hourly report's customer counts are not additive."""
    return roll_up_sales(**derive_tables_from_dir(spark, source_dir, "ticket_sales"))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each organisation's ten best-selling products, with units sold and cost."""
    return rank_products(
        **derive_tables_from_dir(spark, source_dir, "ticketline_sales")
    )


def sales_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag store-days whose sales are outliers relative to the store's previous four weeks."""
    return find_unusual_days(
        **derive_tables_from_dir(spark, source_dir, "ticket_sales")
    )
