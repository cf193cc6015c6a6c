"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from cdcmart.defaults import FIRST_DAY, LAST_DAY
from cdcmart.functions.columns import alias_columns, sum_columns_or_zero
from cdcmart.functions.timestamps import date_literal, days_between
from cdcmart.models.silver import CUSTOMER_KEY, filter_customer_visits
from cdcmart.operators.selections import DateRangeSelection
from cdcmart.plans.derive import derive_tables_from_dir
from cdcmart.sinks.scratch import materialize


def segment_customers(
    ticket_sales: DataFrame,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    segments: int = 4,
    seed: int = 7,
) -> DataFrame:
    """Assign each customer in the period to a segment using k-means on standardised RFM features."""
    tickets_df = DateRangeSelection("date_close", first_day, last_day).inside(
        filter_customer_visits(ticket_sales)
    )
    recency = days_between(F.max("date_close"), date_literal(last_day))
    rfm_metrics = (
        *alias_columns(recency_days=recency, ticket_count=count("*")),
        *sum_columns_or_zero("net_sales"),
    )
    customers_df = materialize(
        tickets_df.groupBy(CUSTOMER_KEY).agg(*rfm_metrics), "customers"
    )

    features = _standardise_features(customers_df)
    if not features:
        return customers_df.withColumn("segment", lit(0))
    features_df = customers_df.withColumn("features", array_to_vector(array(*features)))
    model = KMeans(
        k=segments, seed=seed, maxIter=50, tol=1e-2, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _standardise_features(customers_df: DataFrame) -> list[Column]:
    """Scale the RFM features to zero mean and unit variance, dropping any that are constant.

    Counts and amounts are log-transformed so that their long tails do not dominate the clustering.
    """
    spend = greatest(col("net_sales").cast("double"), lit(0.0))
    features = [col("recency_days").cast("double"), log1p("ticket_count"), log1p(spend)]
    stats = customers_df.select(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if stddev
    ]


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster the customers in the reporting period into four segments."""
    return segment_customers(
        **derive_tables_from_dir(spark, source_dir, "ticket_sales")
    )
