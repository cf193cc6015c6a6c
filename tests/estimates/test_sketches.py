from math import ceil, floor

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from cdcmart.estimates import sketches
from cdcmart.functions.timestamps import from_epoch_millis
from cdcmart.models.sql import with_model_ctes
from tests.support.compare import assert_matches_sql, create_duckdb_connection

DAY_MILLIS = 86_400_000


def test_small_customer_counts_are_exact(spark, mixed_dir):
    expected_sql = with_model_ctes("""
        SELECT store_id, period,
               CASE WHEN period <> 'all' THEN date_trunc(period, date_close)::DATE END AS period_start,
               count(*) AS ticket_count, count(DISTINCT customer_id) AS customer_estimate
        FROM (SELECT *, unnest(['week', 'month', 'all']) AS period FROM base_pos_ticket)
        WHERE customer_id IS NOT NULL AND date_close IS NOT NULL GROUP BY ALL""")
    assert_matches_sql(
        sketches.approx_unique_customers(spark, mixed_dir), expected_sql, mixed_dir
    )


def test_large_customer_counts_have_bounded_error_and_sketch_size(spark):
    num_customers, row_id = 100_000, col("id")
    tickets = spark.range(3 * num_customers).select(
        lit("S1").alias("store_id"),
        (row_id % num_customers).cast("string").alias("customer_id"),
        from_epoch_millis(row_id % 7 * DAY_MILLIS).alias("date_close"),
    )
    daily_sketches = sketches.sketch_daily_customers(tickets)
    assert daily_sketches.agg(F.max(length("customers"))).first()[0] < 17_000
    all_time = (
        sketches.estimate_customers(daily_sketches).filter("period = 'all'").first()
    )
    assert abs(all_time.customer_estimate - num_customers) < 0.03 * num_customers


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    sorted_lags = create_duckdb_connection(source_dir).sql("""
        SELECT (store_id, table_name), list_sort(list((epoch_us(load_date) - epoch_us(sync_date)) / 1e6))
        FROM pos_staging WHERE sync_date IS NOT NULL GROUP BY ALL""")
    expected = dict(sorted_lags.fetchall())
    for row in sketches.approx_load_lag_quantiles(spark, source_dir).collect():
        lags = expected.pop((row.store_id, row.table_name))
        assert row.event_count == len(lags)
        for quantile, estimate in (
            (0.5, row.p50_seconds),
            (0.95, row.p95_seconds),
            (0.99, row.p99_seconds),
        ):
            lags_in_tolerance = lags[
                max(floor((quantile - 0.005) * len(lags)) - 1, 0) : ceil(
                    (quantile + 0.005) * len(lags)
                )
                + 1
            ]
            assert (
                lags_in_tolerance[0] - 1e-6 <= estimate <= lags_in_tolerance[-1] + 1e-6
            )
    assert not expected


def test_best_sellers_match_exact_heavy_hitters(spark, data_dir):
    expected_sql = with_model_ctes("""
        SELECT store_id, product_id, count(*) AS line_estimate, (sum(count(*)) OVER ())::BIGINT AS total_lines
        FROM base_pos_ticketline WHERE product_id IS NOT NULL GROUP BY store_id, product_id
        QUALIFY line_estimate >= total_lines / 1000""")
    source_dir = str(data_dir / "sf0.01")
    assert_matches_sql(
        sketches.approx_best_sellers(spark, source_dir), expected_sql, source_dir
    )
