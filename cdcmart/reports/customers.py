"""Customer retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor

from cdcmart.functions.columns import alias_columns
from cdcmart.functions.timestamps import days_between, truncate_to_week
from cdcmart.models.silver import filter_customer_visits
from cdcmart.plans.derive import derive_tables_from_dir


def weekly_retention(customer_first_tx: DataFrame) -> DataFrame:
    """Compute weekly retention per store and cohort, where a cohort is defined by the week of first purchase.

    Every customer is active in their first week, so the cohort size is the maximum weekly active customer count.
    """
    cohort_week = truncate_to_week("customer_first_ticket_timestamp")
    weeks_since = floor(days_between(cohort_week, "date_close") / 7).cast("int")
    visits_df = filter_customer_visits(customer_first_tx)
    grouped_visits = visits_df.groupBy(
        "store_id", *alias_columns(cohort_week=cohort_week, weeks_since=weeks_since)
    )
    counts_df = grouped_visits.agg(
        *alias_columns(
            ticket_count=count("*"), active_customers=count_distinct("customer_id")
        )
    )
    cohort_size = F.max("active_customers").over(
        Window.partitionBy("store_id", "cohort_week")
    )
    return counts_df.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_customers") / cohort_size}
    )


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report weekly cohort retention for each store."""
    return weekly_retention(
        **derive_tables_from_dir(spark, source_dir, "customer_first_tx")
    )
