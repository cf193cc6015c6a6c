"""DuckDB reference queries for the data quality checks, used by the tests to verify the Spark jobs."""

from cdcmart.jobs.sql import (
    BACKFILL_WINDOW,
    INCREMENTAL_CTES,
    MERGE_KEYS,
    MODELLED_TABLES_FILTER,
    REPORT_KEY_SQL,
    build_merge_sql,
)
from cdcmart.models.sql import (
    BASE_TABLE_SOURCES,
    IS_LIVE_SQL,
    NEWEST_FIRST,
    model_sql,
    with_model_ctes,
)

_REQUIRED_COLUMNS = """synth_key org_id store_id analytics_id hour_close ticket_type revenue_source customer_type is_sample
                 is_promo customer_count ticket_count gross_sales net_sales""".split()
_INVALID_VISIT_TYPE_SQL = "customer_visit_type NOT IN ('new', 'returning', 'walk_in')"


def _key_columns(table: str) -> list[str]:
    return MERGE_KEYS[table].replace(",", " ").split()


def _failure_counts_sql(
    tests: list[tuple[str, str, str]], select_template: str, query_suffix: str = ""
) -> str:
    """Union one query per (table, column, rule) test. In `select_template`, `{fails}` is the failing row count."""
    queries = []
    for table, column, rule in tests:
        failure_predicates = {
            "not_null": f"{column} IS NULL",
            "non_negative": f"{column} < 0",
            "accepted_values": _INVALID_VISIT_TYPE_SQL,
        }
        select_list = select_template.format(
            rule=rule, fails=f"count(*) FILTER ({failure_predicates[rule]})"
        )
        queries.append(
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, {select_list} FROM {table} {query_suffix}"
        )
    return with_model_ctes(" UNION ALL ".join(queries))


HOURLY_READ_BACK_VALIDATION_SQL = with_model_ctes(f"""
    SELECT {REPORT_KEY_SQL}, array_to_string(list_sort(list_distinct([
               {", ".join(f"if({column} IS NULL, '{column}', NULL)" for column in _REQUIRED_COLUMNS)},
               if(customer_visit_type IS NULL, 'customer_visit_type', NULL),
               if({_INVALID_VISIT_TYPE_SQL}, 'customer_visit_type', NULL),
               if(customer_count < 0, 'customer_count', NULL), if(ticket_count < 0, 'ticket_count', NULL)
           ])), ',') AS failed_columns
    FROM hourly_sales WHERE failed_columns <> ''""")

_KEY_TESTS = [
    (table, column, "not_null")
    for table in MERGE_KEYS
    if table != "hourly_sales"
    for column in _key_columns(table)
]
_VISIT_TESTS = [
    (table, "customer_visit_type", "accepted_values")
    for table in ("customer_first_tx", "hourly_sales")
]
_COUNT_TESTS = [
    ("hourly_sales", column, "non_negative")
    for column in ("customer_count", "ticket_count")
]

NOT_NULL_CHECKS_SQL = _failure_counts_sql(
    [
        *_KEY_TESTS,
        *(
            (table, "ticket_id", "not_null")
            for table in ("base_pos_ticketline", "ticketline_sales")
        ),
        *(
            (table, "date_close", "not_null")
            for table in ("base_pos_ticket", "ticketline_sales", "ticket_sales")
        ),
        ("base_pos_ticket", "ticket_type", "not_null"),
        *(
            ("tenant_stores", column, "not_null")
            for column in ("org_id", "analytics_id")
        ),
        *(
            ("hourly_sales", column, "not_null")
            for column in (*_REQUIRED_COLUMNS, "last_sync")
        ),
    ],
    "count(*) AS row_count, {fails} AS null_count, {fails} = 0 AS passed",
)

VALUE_RULE_CHECKS_SQL = _failure_counts_sql(
    [
        *_VISIT_TESTS,
        *_COUNT_TESTS,
        *(
            ("hourly_sales", column, "non_negative")
            for column in ("units_sold", "taxes", "cost_with_excise")
        ),
    ],
    "'{rule}' AS rule, store_id, count(*) AS row_count, {fails} AS failed_count",
    "GROUP BY store_id",
)

ROW_RULE_CHECKS_SQL = _failure_counts_sql(
    [
        *_KEY_TESTS,
        *_VISIT_TESTS,
        *_COUNT_TESTS,
        *(
            ("hourly_sales", column, "not_null")
            for column in (*_REQUIRED_COLUMNS, "customer_visit_type")
        ),
    ],
    "'{rule}' AS rule, count(*) AS row_count, {fails} AS failed_count",
)

UNIQUE_KEY_CHECKS_SQL = with_model_ctes(
    " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, ifnull(sum(n), 0)::BIGINT AS row_count, count(*) AS key_count,
                   count(*) FILTER (n > 1) AS repeated_keys,
                   ifnull(sum(n) FILTER ({key.replace(",", " IS NULL OR")} IS NULL), 0)::BIGINT AS null_key_rows,
                   repeated_keys + null_key_rows = 0 AS passed
            FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY ALL)"""
        for table, key in (MERGE_KEYS | {"hourly_sales": "synth_key"}).items()
    )
)

SYNTH_KEY_COLLISIONS_SQL = with_model_ctes("""
    SELECT synth_key, min(store_id) AS store_id, min(hour_close) AS hour_close, count(*) AS row_count,
           sum(ticket_count)::BIGINT AS ticket_count, sum(net_sales) AS net_sales,
           ifnull(string_agg(DISTINCT ticket_source, ',' ORDER BY ticket_source), '') AS ticket_sources
    FROM hourly_sales GROUP BY synth_key HAVING count(synth_key) > 1""")

COST_FANOUT_SQL = with_model_ctes("""
    SELECT store_id, invoice_line_cost_id, count(*) AS row_count, count(*) - count(ticketline_id) AS unsold_rows,
           count(DISTINCT ticket_id) AS ticket_count, cost_with_excise AS recorded_cost,
           sum(cost_with_excise)::DECIMAL(28,4) AS attributed_cost
    FROM invoice_line GROUP BY ALL HAVING count(*) > 1""")

CUSTOMER_COUNT_CROSSCHECK_SQL = with_model_ctes(
    """
    SELECT store_id, sale_date, ifnull(unique_customer_count, 0) AS daily_count, ifnull(most, 0) AS report_max,
           ifnull(total, 0)::BIGINT AS report_sum,
           CASE WHEN report_sum < daily_count THEN 'too_low' WHEN report_max > daily_count THEN 'too_high'
                ELSE 'ok' END AS status
    FROM daily_customer_cnt
    FULL JOIN (SELECT store_id, hour_close::DATE AS sale_date, max(customer_count) AS most, sum(customer_count) AS total
               FROM hourly_sales WHERE hour_close IS NOT NULL GROUP BY ALL) USING (store_id, sale_date)"""
)

ORPHAN_RECORDS_SQL = with_model_ctes("""
    FROM (
        SELECT 'base_pos_ticket' AS table_name, store_id, ticket_id AS record_key,
               CASE WHEN store_id NOT IN (SELECT store_id FROM tenant_stores) THEN 'no_store'
                    WHEN NOT EXISTS (FROM base_pos_ticketline b WHERE b.store_id = a.store_id AND b.ticket_id = a.id)
                    THEN 'no_lines' END AS reason
        FROM base_pos_ticket a
        UNION ALL
        SELECT 'base_pos_ticketline', store_id, ticketline_id,
               CASE WHEN store_id NOT IN (SELECT store_id FROM tenant_stores) THEN 'no_store'
                    WHEN NOT EXISTS (FROM base_pos_ticket b WHERE b.store_id = a.store_id AND b.id = a.ticket_id)
                    THEN 'no_ticket' END
        FROM base_pos_ticketline a
        UNION ALL
        SELECT 'base_pos_ticketline_tax_log', store_id, tax_log_id, 'no_line'
        FROM base_pos_ticketline_tax_log a
        ANTI JOIN ticketline_sales b ON b.store_id = a.store_id AND b.ticketline_uuid = a.ticketline_id
        UNION ALL
        SELECT 'base_invoice_line_cost', store_id, invoice_line_cost_id, 'no_inventory'
        FROM base_invoice_line_cost ANTI JOIN base_inventory USING (store_id, invoice_line_id)
    ) WHERE reason IS NOT NULL""")

HEADER_LINE_RECONCILIATION_SQL = with_model_ctes(
    "SELECT *, header_amount - detail_amount AS difference FROM compared WHERE abs(difference) > 0.05",
    compared=" UNION ALL ".join(
        f"""SELECT store_id, ticket_id, '{measure}' AS measure, {measure} AS header_amount,
                   (SELECT ifnull(sum(detail.{column}), 0) FROM {detail_table} detail
                    WHERE detail.store_id = header.store_id AND detail.ticket_id = header.id
                   )::DECIMAL(38,8) AS detail_amount
            FROM base_pos_ticket header"""
        for measure, detail_table, column in (
            ("subtotal", "base_pos_ticketline", "line_total"),
            ("discount_amount", "base_pos_ticketline", "discount_amount"),
            ("return_amount", "base_pos_ticketline", "return_amount"),
            ("tax_total", "base_pos_ticketline_tax_log", "tax_amount"),
        )
    ),
)

LAYER_TOTALS_RECONCILIATION_SQL = with_model_ctes(
    "SELECT *, bronze_total = silver_total AND bronze_total = gold_total AS balanced FROM totals",
    sellers="""SELECT store_id FROM base_pos_ticketline UNION SELECT store_id FROM base_pos_ticketline_tax_log
               UNION SELECT store_id FROM base_invoice_line_cost""",
    totals=" UNION ALL ".join(
        f"SELECT store_id, '{measure}' AS measure, "
        + ", ".join(
            f"""(SELECT ifnull(sum({column}), 0) FROM {table} WHERE {table}.store_id = sellers.store_id
                )::DECIMAL(38,8) AS {layer}_total"""
            for layer, table, column in (
                ("bronze", bronze_table, bronze_column),
                ("silver", silver_table, measure),
                ("gold", "hourly_sales", measure),
            )
        )
        + " FROM sellers"
        for measure, bronze_table, bronze_column, silver_table in (
            ("gross_sales", "base_pos_ticketline", "line_total", "ticket_sales"),
            (
                "taxes",
                "base_pos_ticketline_tax_log",
                "tax_amount",
                "ticketline_tax_totals",
            ),
            (
                "cost_with_excise",
                "base_invoice_line_cost",
                "cost_with_excise",
                "invoice_fact",
            ),
        )
    ),
)

_LATEST_EVENTS_SQL = f"""
    SELECT DISTINCT ON (table_name, store_id, record_key) *, {IS_LIVE_SQL} AS live FROM pos_staging
    WHERE {MODELLED_TABLES_FILTER} AND {{}} ORDER BY table_name, store_id, record_key, {NEWEST_FIRST}"""

DELETE_DRIFT_SQL = f"""
    SELECT table_name, store_id, record_key, was.sync_date AS stored_sync_date, now.sync_date AS deleted_sync_date,
           now.load_date AS deleted_load_date
    FROM ({_LATEST_EVENTS_SQL.format("load_date < '2024-02-28'")}) was
    JOIN ({_LATEST_EVENTS_SQL.format("true")}) now USING (table_name, store_id, record_key)
    WHERE was.live AND NOT now.live"""

HOURLY_DRIFT_SQL = with_model_ctes(
    """
    SELECT store_id, hour_close::DATE AS sale_date, count(*) FILTER (sides = 'rebuilt') AS missing_rows,
           count(*) FILTER (sides = 'stored') AS stale_rows, count(*) FILTER (variants = 2) AS changed_rows,
           sum(stored_net) AS stored_net_sales, sum(rebuilt_net) AS rebuilt_net_sales
    FROM paired GROUP BY ALL HAVING missing_rows + stale_rows + changed_rows > 0""",
    **INCREMENTAL_CTES,
    paired=f"""
        SELECT {REPORT_KEY_SQL}, string_agg(side) AS sides, count(DISTINCT whole) AS variants,
               sum(net_sales) FILTER (side = 'stored') AS stored_net,
               sum(net_sales) FILTER (side = 'rebuilt') AS rebuilt_net
        FROM (SELECT *, report AS whole, 'stored' AS side FROM after_hourly_sales report
              UNION ALL SELECT *, report, 'rebuilt' FROM hourly_sales report)
        GROUP BY ALL""",
)

MISATTRIBUTED_VISITS_SQL = with_model_ctes("""
    SELECT header.store_id, header.ticket_id, id, header.date_close, own.customer_visit_type AS own_visit_type,
           ifnull(other.customer_visit_type, 'walk_in') AS reported_visit_type
    FROM base_pos_ticket header
    JOIN customer_first_tx own USING (store_id, ticket_id)
    LEFT JOIN customer_first_tx other ON other.store_id = header.store_id AND other.ticket_id = header.id
    WHERE id IS NOT NULL AND own_visit_type <> reported_visit_type""")

_BACKFILLED_EVENTS_SQL = (
    f"(FROM pos_staging WHERE process_date::DATE {BACKFILL_WINDOW})"
)

STORE_REPAIR_QUEUE_SQL = with_model_ctes(
    f"""
    SELECT store_id, 'store:' || store_id AS scope_key, count(*) FILTER (was IS NULL) AS missing_rows,
           count(*) FILTER (now IS NULL) AS stale_rows, count(*) FILTER (was <> now) AS changed_rows, event_count
    FROM paired
    JOIN (SELECT store_id, count(*) AS event_count FROM pos_staging WHERE {MODELLED_TABLES_FILTER} GROUP BY ALL) USING (store_id)
    GROUP BY ALL HAVING missing_rows + stale_rows + changed_rows > 0""",
    **INCREMENTAL_CTES,
    **{
        f"replayed_{table}": model_sql(table, pos_staging=_BACKFILLED_EVENTS_SQL)
        for table in BASE_TABLE_SOURCES
    },
    paired=" UNION ALL ".join(
        f"""SELECT store_id, held.load_date || concat('/', held.sync_date) AS was,
                   clean.load_date || concat('/', clean.sync_date) AS now
            FROM ({build_merge_sql(table, f"after_{table}", f"replayed_{table}")}) held
            FULL JOIN {table} clean USING (store_id, {key})"""
        for table, (_, key) in BASE_TABLE_SOURCES.items()
    ),
)
