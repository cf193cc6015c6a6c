"""Impute missing unit costs for sale lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    to_date,
    when,
)

from cdcmart.defaults import LAST_TRAINING_DAY
from cdcmart.functions.columns import is_true, alias_columns
from cdcmart.functions.timestamps import date_literal
from cdcmart.operators.joins import aggregate_by_key
from cdcmart.plans.derive import derive_tables_from_dir
from cdcmart.sinks.scratch import materialize


def estimate_costs(
    base_pos_ticketline: DataFrame, last_training_day: date = LAST_TRAINING_DAY
) -> DataFrame:
    """Train on lines with a known cost through `last_training_day` and estimate the unit cost of all other lines.

    A product's cost varies little by where or how it is sold, so its mean cost is preferred. Unseen products
    fall back to price times the overall cost-to-price ratio, or to the global mean cost if there is no price.
    """
    is_training = is_true(
        isnotnull("cost") & (to_date("process_date") <= date_literal(last_training_day))
    )
    price = when(col("unit_price") > 0, col("unit_price").cast("double"))
    input_columns = (
        "store_id",
        "ticketline_id",
        "product_id",
        "cost",
        *alias_columns(price=price, teaches=is_training),
    )
    lines_df = materialize(base_pos_ticketline.select(*input_columns), "line-costs")

    training_df = lines_df.filter("teaches")
    cost = col("cost").cast("double")
    product_costs_df = aggregate_by_key(
        training_df, ["product_id"], avg(cost).alias("product_cost")
    )
    cost_ratio = F.sum(when(isnotnull("price"), cost)) / F.sum("price")
    global_stats = training_df.agg(
        *alias_columns(cost=avg(cost), share_of_price=cost_ratio)
    ).first()

    estimate = coalesce(
        "product_cost",
        col("price") * lit(global_stats.share_of_price),
        lit(global_stats.cost),
    )
    scoring_df = lines_df.filter(~col("teaches")).join(
        product_costs_df, "product_id", "left"
    )
    cost_columns = alias_columns(
        known_cost="cost", estimated_cost=greatest(estimate, lit(0.0))
    )
    return scoring_df.select("store_id", "ticketline_id", *cost_columns)


def missing_cost_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate missing unit costs on sale lines so that margins are not overstated."""
    return estimate_costs(
        **derive_tables_from_dir(spark, source_dir, "base_pos_ticketline")
    )
