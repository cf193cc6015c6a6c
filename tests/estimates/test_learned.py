"""Test the ML estimates for accuracy on held-out data and for target leakage."""

from math import isfinite

import numpy as np
import pytest
from pyspark.sql.functions import col, to_date, when

from cdcmart.defaults import LAST_TRAINING_DAY
from cdcmart.estimates import costs, forecast, segments, voids
from cdcmart.models.sql import with_model_ctes
from tests.support.compare import collect_by_key, create_duckdb_connection, rows_of
from tests.support.feeds import TICKET_TABLE, february


@pytest.fixture
def large_dir(data_dir):
    return str(data_dir / "sf0.1")


def column(rows, name):
    return np.array([float(row[name]) for row in rows])


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    forecast_rows = forecast.daily_sales_forecast(spark, large_dir).collect()
    baseline_sql = with_model_ctes(
        "SELECT (store_id, date_close::DATE + 7), sum(net_sales) FROM ticket_sales GROUP BY ALL"
    )
    prior_week_sales = dict(
        create_duckdb_connection(large_dir).sql(baseline_sql).fetchall()
    )
    baseline = np.array(
        [
            float(prior_week_sales.get((row.store_id, row.sale_date)) or 0)
            for row in forecast_rows
        ]
    )
    actual = column(forecast_rows, "actual_net_sales")
    predicted = column(forecast_rows, "forecast_net_sales")
    assert np.sum((predicted - actual) ** 2) < 0.9 * np.sum((baseline - actual) ** 2)


def test_forecast_does_not_use_future_data(loaded):
    tickets = loaded.read("ticket_sales")
    training_tickets = tickets.filter(to_date("date_close") <= LAST_TRAINING_DAY)
    with_future, without_future = (
        forecast.forecast_sales(df).drop("actual_net_sales")
        for df in (tickets, training_tickets)
    )
    assert rows_of(with_future) == rows_of(without_future)


def test_cost_estimate_mae_is_less_than_half_of_mean_baseline(spark, large_dir):
    lines = costs.missing_cost_estimate(spark, large_dir).dropna().collect()
    mean_cost_sql = with_model_ctes(
        f"SELECT avg(cost) FROM base_pos_ticketline WHERE process_date <= '{LAST_TRAINING_DAY}'"
    )
    actual = column(lines, "known_cost")
    mean_cost = create_duckdb_connection(large_dir).sql(mean_cost_sql).fetchall()[0][0]
    assert np.mean(np.abs(column(lines, "estimated_cost") - actual)) < 0.5 * np.mean(
        np.abs(mean_cost - actual)
    )


def test_cost_estimates_have_no_target_leakage(loaded):
    lines = loaded.read("base_pos_ticketline")
    masked_lines = lines.withColumn(
        "cost", when(to_date("process_date") <= LAST_TRAINING_DAY, col("cost"))
    )
    with_costs, without_costs = (
        costs.estimate_costs(df).drop("known_cost") for df in (lines, masked_lines)
    )
    assert rows_of(with_costs) == rows_of(without_costs)


def test_void_risks_rank_voided_tickets_higher_and_are_calibrated(spark, large_dir):
    tickets = voids.ticket_void_risk(spark, large_dir).collect()
    risk = column(tickets, "void_risk")
    is_voided = column(tickets, "voided") == 1
    roc_auc = (
        np.mean(np.sign(np.subtract.outer(risk[is_voided], risk[~is_voided]))) + 1
    ) / 2
    assert roc_auc > 0.7
    assert 0.5 < risk.mean() / is_voided.mean() < 2


def test_void_risk_depends_only_on_first_live_event(feed, sources_of):
    for i in range(20):
        feed.event(
            TICKET_TABLE,
            str(i),
            {"ticket_type": "quote" if i % 2 else "sale"},
            february(1),
        )
        if i % 2:
            feed.delete(TICKET_TABLE, str(i), february(2))
    for key, ticket_type in (("kept", "sale"), ("changed", "sale"), ("quote", "quote")):
        feed.event(TICKET_TABLE, key, {"ticket_type": ticket_type}, february(20))
    feed.event(TICKET_TABLE, "changed", {"ticket_type": "quote"}, february(21))
    feed.delete(TICKET_TABLE, "changed", february(22))
    risks = collect_by_key(
        voids.score_void_risk(sources_of(feed).pos_staging), "ticket_id", "void_risk"
    )
    assert risks["kept"] == risks["changed"] < risks["quote"]


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(
    spark, large_dir
):
    customers = segments.customer_segments(spark, large_dir).collect()
    recency, ticket_counts, net_sales = (
        column(customers, name)
        for name in ("recency_days", "ticket_count", "net_sales")
    )
    features = np.column_stack(
        [recency, np.log1p(ticket_counts), np.log1p(np.maximum(net_sales, 0))]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = column(customers, "segment").astype(int)
    assert set(labels) == {0, 1, 2, 3}
    centroids = [features[labels == label].mean(axis=0) for label in range(4)]
    squared_distances = np.array(
        [np.sum((features - centroid) ** 2, axis=1) for centroid in centroids]
    )
    assert np.mean(squared_distances.argmin(axis=0) == labels) > 0.95
    assert labels.choose(squared_distances).sum() < 0.45 * np.sum(features**2)


ESTIMATE_COLUMNS = {
    forecast.daily_sales_forecast: "forecast_net_sales",
    costs.missing_cost_estimate: "estimated_cost",
    voids.ticket_void_risk: "void_risk",
    segments.customer_segments: "segment",
}


@pytest.mark.parametrize("job", ESTIMATE_COLUMNS)
def test_estimates_are_finite_for_edge_case_and_minimal_input(
    spark, mixed_dir, feed, tmp_path, job
):
    feed.sale("only", february(20), 5, "C1")
    for source_dir in (mixed_dir, feed.write(tmp_path)):
        estimates = [
            row[ESTIMATE_COLUMNS[job]] for row in job(spark, source_dir).collect()
        ]
        assert estimates and all(map(isfinite, estimates))


@pytest.mark.parametrize("job", ESTIMATE_COLUMNS)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
