"""Predict the probability that a new ticket is later voided (deleted)."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, isnull, lit, log1p

from cdcmart.defaults import VOIDS_SETTLED_BEFORE
from cdcmart.functions.columns import alias_columns
from cdcmart.functions.payload import AMOUNT, extract_raw_fields
from cdcmart.functions.timestamps import timestamp_literal
from cdcmart.models.bronze import TICKETS
from cdcmart.models.silver import TICKET_DIMENSIONS
from cdcmart.operators.events import (
    TABLE_RECORD_KEY_COLUMNS,
    get_first_live_and_latest_events,
)
from cdcmart.sinks.scratch import materialize, new_scratch_path
from cdcmart.sources.feed import read_staging

# Model features, all categorical and taken from the ticket's initial state.
_RAW_FEATURES = (*TICKET_DIMENSIONS, "employee_id")
_FEATURES = (*_RAW_FEATURES, "is_walk_in", "price_band")

_HASH_BUCKETS = 2**12

# L2 regularisation strength, expressed as the inverse variance of a zero-mean prior on each weight.
_PRIOR_STRENGTH = 4.0


def score_void_risk(
    pos_staging: DataFrame, settled_before: datetime = VOIDS_SETTLED_BEFORE
) -> DataFrame:
    """Return the void risk and actual outcome of each ticket first loaded at or after `settled_before`.

    The model is trained on older tickets. If they all have the same label, their smoothed void rate is used instead.
    """
    tickets_df = materialize(_extract_initial_features(pos_staging), "first-states")
    is_settled = col("first_load") < timestamp_literal(settled_before)
    training_df = tickets_df.filter(is_settled)
    scoring_df = tickets_df.filter(~is_settled)
    training_count, voided_count = training_df.agg(
        count("*"), count_if("voided")
    ).first()
    if 0 < voided_count < training_count:
        scoring_df = _fit_logistic_regression(training_df, training_count).transform(
            scoring_df
        )
        risk = vector_to_array("probability")[1]
    else:
        risk = lit((voided_count + 1) / (training_count + 2))
    return scoring_df.select("store_id", "ticket_id", "voided", risk.alias("void_risk"))


def _extract_initial_features(pos_staging: DataFrame) -> DataFrame:
    """Extract features from each ticket's first live event. Malformed payloads never cause a failure."""
    events_df = TICKETS.events(pos_staging)
    records_df = get_first_live_and_latest_events(
        events_df, TABLE_RECORD_KEY_COLUMNS, ["record_data", "load_date"], ["is_live"]
    )
    headers_df = extract_raw_fields(
        records_df,
        TICKETS.fields_of(*_RAW_FEATURES, "customer_id", "total_price"),
        "first.record_data",
    )
    price_band = floor(log1p(F.abs(col("total_price").try_cast(AMOUNT))))
    return headers_df.select(
        "store_id",
        *alias_columns(
            ticket_id="record_key",
            voided=~col("latest.is_live"),
            first_load="first.load_date",
        ),
        *_RAW_FEATURES,
        *alias_columns(
            is_walk_in=isnull("customer_id").cast("string"),
            price_band=price_band.cast("string"),
        ),
    )


def _fit_logistic_regression(
    training_df: DataFrame, training_count: int
) -> PipelineModel:
    """Fit a logistic regression, aggregating identical examples into weighted rows to speed up each iteration."""
    weighted_df = training_df.groupBy(
        *_FEATURES, col("voided").cast("double").alias("label")
    ).count()
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    reg_param = _PRIOR_STRENGTH / training_count
    regression = LogisticRegression(
        weightCol="count", regParam=reg_param, standardization=False, tol=1e-4
    )
    # Save and reload the model to drop its reference to the SparkSession, which cannot be serialised to executors.
    model_path = new_scratch_path(training_df.sparkSession, "void-model")
    Pipeline(stages=[hasher, regression]).fit(weighted_df).save(model_path)
    return PipelineModel.load(model_path)


def ticket_void_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score recent tickets to show which reported sales may still be voided."""
    return score_void_risk(read_staging(spark, source_dir))
