"""Per-store sales forecasts, used as a baseline for validating new loads."""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, try_divide

from cdcmart.defaults import FIRST_DAY, LAST_DAY, LAST_TRAINING_DAY
from cdcmart.functions.columns import alias_columns
from cdcmart.functions.timestamps import date_literal, days_between
from cdcmart.plans.derive import derive_tables_from_dir
from cdcmart.reports.sales import daily_net_sales
from cdcmart.sinks.scratch import materialize


def forecast_sales(
    ticket_sales: DataFrame,
    first_day: date = FIRST_DAY,
    last_training_day: date = LAST_TRAINING_DAY,
    last_day: date = LAST_DAY,
    half_life: timedelta = timedelta(days=14),
) -> DataFrame:
    """Return forecast and actual net sales per store for each day after `last_training_day`.

    The forecast is the store's level times a weekday factor. Most stores have too little data to estimate
    weekly seasonality, so the factors are pooled across stores. The level is an exponentially weighted
    mean with the given `half_life`, so it adapts as stores open, grow or close.
    """
    daily_sales_df = materialize(
        daily_net_sales(ticket_sales, first_day, last_day), "daily-sales"
    )
    age_days = days_between("sale_date", date_literal(last_training_day))
    training_df = daily_sales_df.filter(age_days >= 0)

    weekday_factor = lit(_compute_weekday_factors(training_df))[F.weekday("sale_date")]
    weight = F.pow(0.5, age_days / (half_life / timedelta(days=1)))
    level = try_divide(F.sum(weight * col("net_sales")), F.sum(weight * weekday_factor))
    levels_df = training_df.groupBy("store_id").agg(
        *alias_columns(level=level, tickets=F.sum("ticket_count"))
    )

    forecast_df = daily_sales_df.filter(age_days < 0).join(
        levels_df.filter(col("tickets") > 0), "store_id"
    )
    sales_columns = alias_columns(
        actual_net_sales="net_sales", forecast_net_sales=col("level") * weekday_factor
    )
    return forecast_df.select("store_id", "sale_date", *sales_columns)


def _compute_weekday_factors(daily_sales_df: DataFrame) -> list[float]:
    """Return each weekday's mean sales relative to the weekly mean, Monday first. Negative sales are clipped to 0."""
    sales = greatest(col("net_sales").cast("double"), lit(0.0))
    weekday_means = dict(
        daily_sales_df.groupBy(F.weekday("sale_date")).agg(avg(sales)).collect()
    )
    overall_mean = fmean(weekday_means.values()) if weekday_means else 0.0
    return [
        weekday_means.get(weekday, overall_mean) / overall_mean if overall_mean else 1.0
        for weekday in range(7)
    ]


def daily_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast the last week of the reporting period from the weeks before it."""
    return forecast_sales(**derive_tables_from_dir(spark, source_dir, "ticket_sales"))
