from datetime import date

import pytest

from cdcmart.reports import customers, finance, sales, sql
from tests.support.compare import assert_matches_sql, collect_by_key
from tests.support.feeds import february

REFERENCE_SQL = {
    sales.sales_rollup: sql.SALES_ROLLUP_SQL,
    sales.top_products: sql.TOP_PRODUCTS_SQL,
    sales.sales_anomalies: sql.SALES_ANOMALIES_SQL,
    finance.store_margin: sql.STORE_MARGIN_SQL,
    finance.tax_liability: sql.TAX_LIABILITY_SQL,
    customers.customer_cohorts: sql.CUSTOMER_COHORTS_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, mixed_dir, job):
    assert_matches_sql(job(spark, mixed_dir), REFERENCE_SQL[job], mixed_dir)


def test_margin_change_compares_only_consecutive_weeks(feed, build):
    for day, price in ((5, 10), (18, 13), (26, 20)):
        feed.sale(str(day), february(day), price)
    changes = collect_by_key(
        finance.weekly_margins(build("hourly_sales")), "week_start", "margin_change"
    )
    assert changes == {
        date(2024, 2, 5): None,
        date(2024, 2, 12): 3,
        date(2024, 2, 26): None,
    }


def test_zero_variance_baseline_flags_no_anomaly(feed, build):
    for day, price in enumerate((0.1, 0.1, 0.1, 5, 500), start=1):
        feed.sale(str(day), february(day), price)
    anomalies_df = sales.find_unusual_days(
        build("ticket_sales"), date(2024, 2, 1), date(2024, 2, 5), baseline_days=3
    )
    assert collect_by_key(anomalies_df, "sale_date", "net_sales") == {
        date(2024, 2, 5): 500
    }
