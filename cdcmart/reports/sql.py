"""DuckDB reference queries for the reports, used by the tests to verify the Spark jobs."""

from cdcmart.models.sql import with_model_ctes

SALES_ROLLUP_SQL = with_model_ctes("""
    SELECT CASE grouping(org_id, store_id, sale_date) WHEN 0 THEN 'day' WHEN 1 THEN 'store' WHEN 3 THEN 'org'
                ELSE 'total' END AS level,
           org_id, store_id, sale_date, count(*) AS ticket_count,
           count(DISTINCT (store_id, customer_id)) FILTER (customer_id IS NOT NULL) AS customer_count,
           sum(units_sold)::DECIMAL(28,4) AS units_sold, sum(gross_sales) AS gross_sales, sum(net_sales) AS net_sales
    FROM (SELECT *, date_close::DATE AS sale_date FROM ticket_sales)
    GROUP BY ROLLUP (org_id, store_id, sale_date) HAVING count(*) > 0""")

TOP_PRODUCTS_SQL = with_model_ctes("""
    SELECT org_id, (rank() OVER (PARTITION BY org_id ORDER BY gross_sales DESC, product_id))::INTEGER AS sales_rank,
           * EXCLUDE (org_id)
    FROM (SELECT org_id, product_id, ifnull(sum(quantity), 0)::DECIMAL(28,4) AS units_sold,
                 ifnull(sum(line_total), 0) AS gross_sales, ifnull(sum(quantity::DECIMAL(19,4) * cost), 0) AS line_cost,
                 count(DISTINCT store_id) AS store_count
          FROM ticketline_sales WHERE product_id IS NOT NULL AND NOT is_sample GROUP BY ALL)
    QUALIFY sales_rank <= 10""")

SALES_ANOMALIES_SQL = with_model_ctes(
    """
    SELECT today.store_id, today.sale_date, today.net_sales, avg(past.net_sales) AS baseline_mean,
           stddev_samp(past.net_sales) AS baseline_sd, (today.net_sales - baseline_mean) / baseline_sd AS z_score
    FROM calendar today
    JOIN calendar past ON past.store_id = today.store_id AND today.sale_date - past.sale_date BETWEEN 1 AND 28
    WHERE today.sale_date >= '2024-01-29'
    GROUP BY 1, 2, 3 HAVING min(past.net_sales) < max(past.net_sales) AND abs(z_score) > 3""",
    calendar="""
        SELECT store_id, sale_date, ifnull(sum(net_sales) FILTER (date_close::DATE = sale_date), 0) AS net_sales
        FROM (SELECT *, DATE '2024-01-01' + unnest(range(60))::INTEGER AS sale_date FROM ticket_sales) GROUP BY ALL""",
)

STORE_MARGIN_SQL = with_model_ctes(
    """
    SELECT this.*, this.margin::DOUBLE / nullif(this.net_sales, 0)::DOUBLE AS margin_rate,
           this.margin - before.margin AS margin_change
    FROM weeks this LEFT JOIN weeks before ON before.store_id = this.store_id
        AND before.week_start = this.week_start - 7""",
    weeks="""
        SELECT *, net_sales - cost_with_excise AS margin
        FROM (SELECT store_id, date_trunc('week', hour_close)::DATE AS week_start,
                     ifnull(sum(net_sales), 0) AS net_sales,
                     ifnull(sum(cost_with_excise), 0)::DECIMAL(28,4) AS cost_with_excise,
                     ifnull(sum(sample_cost_with_excise), 0)::DECIMAL(28,4) AS sample_cost_with_excise,
                     ifnull(sum(promo_cost_with_excise), 0)::DECIMAL(28,4) AS promo_cost_with_excise
              FROM hourly_sales WHERE hour_close IS NOT NULL GROUP BY ALL)""",
)

TAX_LIABILITY_SQL = with_model_ctes("""
    SELECT store_id, date_trunc('month', date_close)::DATE AS tax_month, tax_name, tax_rate, is_excise,
           count(*) AS entry_count, count(DISTINCT ticket_id) AS ticket_count,
           ifnull(sum(tax_amount) FILTER (tax_amount > 0), 0)::DECIMAL(28,4) AS collected,
           ifnull(sum(tax_amount) FILTER (tax_amount < 0), 0)::DECIMAL(28,4) AS refunded,
           (collected + refunded)::DECIMAL(28,4) AS net_tax
    FROM (SELECT DISTINCT ON (store_id, tax_log_id) * FROM ticketline_taxes WHERE date_close IS NOT NULL
          ORDER BY store_id, tax_log_id, date_close)
    GROUP BY 1, 2, 3, 4, 5""")

CUSTOMER_COHORTS_SQL = with_model_ctes(
    """
    SELECT store_id, cohort_week, weeks_since, count(*) AS ticket_count,
           count(DISTINCT customer_id) AS active_customers,
           cohort_size, count(DISTINCT customer_id) / cohort_size AS retention
    FROM (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY store_id, cohort_week) AS cohort_size FROM visits)
    GROUP BY store_id, cohort_week, weeks_since, cohort_size""",
    visits="""
        SELECT store_id, customer_id, date_trunc('week', customer_first_ticket_timestamp)::DATE AS cohort_week,
               ((date_trunc('week', date_close)::DATE - cohort_week) // 7)::INTEGER AS weeks_since
        FROM customer_first_tx WHERE customer_id IS NOT NULL AND date_close IS NOT NULL""",
)
