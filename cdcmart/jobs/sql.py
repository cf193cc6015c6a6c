"""DuckDB reference queries that give tests the expected results of runs, merges and staging jobs.

A run is modelled as a chain of CTEs, each defining a table's state after the run in terms of earlier states.
"""

from cdcmart.models.sql import (
    BASE_TABLE_SOURCES,
    PAYLOAD_JSON_SQL,
    IS_LIVE_SQL,
    NEWEST_FIRST,
    TEMPLATES,
    any_case,
    model_sql,
    with_model_ctes,
    sources_as_of_sql,
)

REPORT_KEY_SQL = """org_id, store_id, hour_close, ticket_type, ticket_source, revenue_source, customer_type,
                customer_visit_type, is_sample, is_promo"""

# The merge key of each table.
MERGE_KEYS = {
    name: f"store_id, {key}" for name, (_, key) in BASE_TABLE_SOURCES.items()
} | {
    "tenant_stores": "store_id",
    "ticketline_sales": "store_id, ticketline_id",
    "ticket_sales": "store_id, ticket_id",
    "ticketline_taxes": "store_id, tax_log_id",
    "ticketline_tax_totals": "store_id, ticket_id",
    "customer_first_tx_timestamp": "store_id, customer_id",
    "customer_first_tx": "store_id, ticket_id",
    "daily_customer_cnt": "store_id, sale_date",
    "invoice_line": "store_id, invoice_line_cost_id",
    "invoice_fact": "store_id, ticket_id",
    "hourly_sales": REPORT_KEY_SQL,
}

_DERIVED_TABLES = [
    name for name in TEMPLATES if name not in (*BASE_TABLE_SOURCES, "tenant_stores")
]
_SCOPE_COLUMNS = {
    "customer_first_tx_timestamp": None,
    "daily_customer_cnt": "sale_date",
    "hourly_sales": "hour_close",
}

_INCREMENTAL_WINDOW = "BETWEEN '2024-02-27' AND '2024-02-29'"
_WEEKLY_REFRESH_WINDOW = "BETWEEN '2024-01-30' AND '2024-02-29'"
BACKFILL_WINDOW = "BETWEEN '2024-02-20' AND '2024-02-26'"


def build_merge_sql(name: str, target: str, source: str) -> str:
    """Build a query for the result of upserting `source` into `target` on the table's merge key."""
    join_condition = " AND ".join(
        f"kept.{key} IS NOT DISTINCT FROM came.{key}"
        for key in MERGE_KEYS[name].replace(",", " ").split()
    )
    return f"SELECT kept.* FROM {target} kept ANTI JOIN {source} came ON {join_condition} UNION ALL FROM {source}"


def build_watermark_staging_sql(name: str, target: str, source_prefix: str = "") -> str:
    """Build a query for the rows that a scheduled run merges into a bronze table, based on the watermark of `target`."""
    current_sql = f"FROM ({model_sql(name, source_prefix)}) fresh"
    if name == "tenant_stores":
        return f"{current_sql} WHERE sync_date >= (SELECT ifnull(max(sync_date), '2000-01-01') FROM {target})"
    source_table, key = BASE_TABLE_SOURCES[name]
    return f"""
        {current_sql} SEMI JOIN (
            FROM {source_prefix}pos_staging WHERE table_name = '{source_table}'
            AND load_date >= (SELECT ifnull(max(load_date), '2000-01-01') FROM {target})
        ) news ON news.store_id = fresh.store_id AND record_key = {key}"""


def build_merge_run_ctes(
    window: str | None, backfill: bool = False, into: str = "earlier_"
) -> dict[str, str]:
    """Build the `staged_` and `after_` CTEs for a run over a date window, or for a full run if `window` is None.

    Watermarks always come from the `earlier_` tables, regardless of the target prefix `into`.
    """
    ctes = {}
    for name in TEMPLATES:
        if name in _DERIVED_TABLES:
            column = _SCOPE_COLUMNS.get(name, "process_date")
            window_filter = f"{column}::DATE {window}" if window and column else "true"
            staged_sql = f"FROM ({model_sql(name, 'after_')}) WHERE {window_filter}"
        elif backfill:
            staged_sql = model_sql(
                name,
                pos_staging=f"(FROM pos_staging WHERE process_date::DATE {window})",
            )
        else:
            staged_sql = build_watermark_staging_sql(name, f"earlier_{name}")
        ctes[f"staged_{name}"] = staged_sql
        merge_sql = build_merge_sql(name, into + name, f"staged_{name}")
        ctes[f"after_{name}"] = (
            f"FROM staged_{name}"
            if name in _DERIVED_TABLES and not window
            else merge_sql
        )
    return ctes


def _build_lookback_ctes() -> dict[str, str]:
    ctes = build_merge_run_ctes(None)
    for name in _DERIVED_TABLES:
        column = "last_sync" if name == "hourly_sales" else "process_date"
        target = f"earlier_{name}"
        if name != "customer_first_tx_timestamp":
            lookback_start = (
                f"(SELECT max({column}) - INTERVAL 1 DAY FROM earlier_{name})"
            )
            ctes[
                f"staged_{name}"
            ] += f" AND ({lookback_start} IS NULL OR {column} >= {lookback_start})"
            target = f"(FROM earlier_{name} WHERE {lookback_start} IS NOT NULL)"
        ctes[f"after_{name}"] = build_merge_sql(name, target, f"staged_{name}")
    return ctes


def _build_repair_ctes() -> dict[str, str]:
    ctes = sources_as_of_sql("2024-02-29", "seen_") | {
        f"seen_{name}": model_sql(name, "seen_") for name in TEMPLATES
    }
    repair_template = "FROM earlier_{0} WHERE store_id <> 'S0001' UNION ALL FROM seen_{0} WHERE store_id = 'S0001'"
    return ctes | {
        f"repaired_{name}": repair_template.format(name) for name in TEMPLATES
    }


def _build_replace_where_query(name: str, predicate: str) -> str:
    return with_model_ctes(
        f"FROM earlier_{name} WHERE ({predicate}) IS NOT TRUE UNION ALL FROM {name} WHERE {predicate}"
    )


def _build_merge_query(name: str, source_sql: str) -> str:
    return with_model_ctes(
        build_merge_sql(name, f"earlier_{name}", "incoming"), incoming=source_sql
    )


INCREMENTAL_CTES = build_merge_run_ctes(_INCREMENTAL_WINDOW)
WEEKLY_CTES = build_merge_run_ctes(_WEEKLY_REFRESH_WINDOW)
LOOKBACK_CTES = _build_lookback_ctes()

WAREHOUSE_FIRST_LOAD_SQL = with_model_ctes(
    " UNION ALL ".join(
        f"""SELECT '{"gold" if name == "hourly_sales" else "silver" if name in _DERIVED_TABLES else "bronze"}' AS layer,
                   '{name}' AS table_name, store_id, count(*) AS row_count FROM {name} GROUP BY store_id"""
        for name in TEMPLATES
    )
)
INCREMENTAL_RUN_SQL = with_model_ctes("FROM after_hourly_sales", **INCREMENTAL_CTES)
WEEKLY_REFRESH_RUN_SQL = with_model_ctes("FROM after_hourly_sales", **WEEKLY_CTES)
RANGE_BACKFILL_RUN_SQL = with_model_ctes(
    "FROM after_hourly_sales", **build_merge_run_ctes(BACKFILL_WINDOW, backfill=True)
)
MONTHLY_FULL_RUN_SQL = with_model_ctes(
    "FROM after_hourly_sales", **build_merge_run_ctes(None)
)
LOOKBACK_RUN_SQL = with_model_ctes("FROM after_hourly_sales", **LOOKBACK_CTES)
STORE_REPAIR_RUN_SQL = _build_replace_where_query("hourly_sales", "store_id = 'S0001'")
ORG_REPAIR_RUN_SQL = _build_replace_where_query(
    "hourly_sales",
    "store_id IN (SELECT store_id FROM earlier_tenant_stores WHERE org_id = 'O001')",
)
OVERLAPPING_RUNS_SQL = with_model_ctes(
    "FROM after_hourly_sales WHERE store_id <> 'S0001' UNION ALL FROM hourly_sales WHERE store_id = 'S0001'",
    **INCREMENTAL_CTES,
)

STRICT_INCREMENTAL_RUN_SQL = _build_replace_where_query(
    "hourly_sales", f"hour_close::DATE {_INCREMENTAL_WINDOW}"
)
REPAIR_THEN_INCREMENTAL_RUN_SQL = with_model_ctes(
    "FROM after_hourly_sales",
    **_build_repair_ctes(),
    **build_merge_run_ctes(_INCREMENTAL_WINDOW, into="repaired_"),
)
CATCH_UP_RUN_SQL = with_model_ctes(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, store_id,
                   count(*) FILTER (side = 1) AS rows_before, count(*) FILTER (side = 2) AS rows_removed,
                   count(*) FILTER (side = 3) AS rows_added, count(*) FILTER (side = 4) AS rows_after
            FROM (SELECT store_id, 1 AS side FROM after_{name}
                  UNION ALL SELECT store_id, 2 FROM (FROM after_{name} EXCEPT ALL FROM {name})
                  UNION ALL SELECT store_id, 3 FROM (FROM {name} EXCEPT ALL FROM after_{name})
                  UNION ALL SELECT store_id, 4 FROM {name}) GROUP BY store_id"""
        for name in TEMPLATES
    ),
    **INCREMENTAL_CTES,
)

# Expected output of `run_write_metrics`, excluding the `seconds` column.
RUN_WRITE_COUNTS_SQL = with_model_ctes(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, rows_before, rows_staged,
                   rows_before + rows_staged - rows_after AS rows_replaced,
                   rows_after
            FROM (SELECT (SELECT count(*) FROM earlier_{name}) AS rows_before,
                         (SELECT count(*) FROM staged_{name}) AS rows_staged,
                         (SELECT count(*) FROM after_{name}) AS rows_after)"""
        for name in TEMPLATES
    ),
    **INCREMENTAL_CTES,
)

TICKET_WATERMARK_MERGE_SQL = with_model_ctes(
    build_merge_sql("base_pos_ticket", "second_run", "third_rows"),
    first_run=model_sql(
        "base_pos_ticket",
        pos_staging="(FROM pos_staging WHERE load_date < '2024-02-01')",
    ),
    second_rows=build_watermark_staging_sql("base_pos_ticket", "first_run", "earlier_"),
    second_run=build_merge_sql("base_pos_ticket", "first_run", "second_rows"),
    third_rows=build_watermark_staging_sql("base_pos_ticket", "second_run"),
)

LINE_MERGE_WITH_DELETES_SQL = with_model_ctes(
    """
    SELECT store_id, ticketline_id,
           CASE WHEN was.load_date IS NULL THEN 'insert' WHEN now.load_date IS NULL THEN 'delete' ELSE 'update' END
               AS action,
           was.line_total AS old_line_total, now.line_total AS new_line_total,
           was.sync_date AS old_sync_date, now.sync_date AS new_sync_date
    FROM (FROM earlier_base_pos_ticketline EXCEPT FROM base_pos_ticketline) was
    FULL JOIN (FROM base_pos_ticketline EXCEPT FROM earlier_base_pos_ticketline) now USING (store_id, ticketline_id)"""
)

TENANT_STORES_MERGE_SQL = _build_merge_query(
    "tenant_stores",
    build_watermark_staging_sql("tenant_stores", "earlier_tenant_stores"),
)
INVENTORY_BACKFILL_BY_KEYS_SQL = _build_replace_where_query(
    "base_inventory",
    f"""[store_id, inventory_id] IN (
        SELECT [store_id, record_key] FROM pos_staging
        WHERE table_name = 'tz_inventory' AND process_date::DATE {BACKFILL_WINDOW})""",
)
STORE_LIST_RELOAD_SQL = _build_replace_where_query(
    "base_pos_ticketline_tax_log", "store_id IN ('S0002', 'S0005', 'S0023', 'S0999')"
)
TICKET_SALES_WINDOW_MERGE_SQL = _build_merge_query(
    "ticket_sales", f"FROM ticket_sales WHERE process_date::DATE {_INCREMENTAL_WINDOW}"
)
LINE_TAXES_LOOKBACK_MERGE_SQL = _build_merge_query(
    "ticketline_taxes",
    """FROM ticketline_taxes
       WHERE process_date >= (SELECT max(process_date) - INTERVAL 1 DAY FROM earlier_ticketline_taxes)""",
)
HOURLY_WINDOW_REPLACE_SQL = _build_replace_where_query(
    "hourly_sales", f"hour_close::DATE {_WEEKLY_REFRESH_WINDOW}"
)

HOURLY_CHANGED_HOURS_REFRESH_SQL = with_model_ctes("""
    SELECT store_id, hour_close, count(*) FILTER (was) AS rows_before, count(*) FILTER (NOT was) AS rows_after,
           sum(net_sales) FILTER (was) AS net_sales_before, sum(net_sales) FILTER (NOT was) AS net_sales_after
    FROM (SELECT *, report AS whole, true AS was FROM earlier_hourly_sales report
          UNION ALL SELECT *, report, false FROM hourly_sales report)
    GROUP BY ALL HAVING count(*) <> 2 * count(DISTINCT whole)""")

# Expected output of `clustered_rewrite`, excluding the `file_count` column.
SALE_LINES_PER_DAY_SQL = with_model_ctes("""
    SELECT store_id, date_close::DATE AS sale_date, count(*) AS line_count, sum(line_total) AS gross_sales
    FROM ticketline_sales GROUP BY ALL""")

STAGING_COMPACTION_SQL = f"""
    SELECT DISTINCT ON (table_name, store_id, record_key) *, {IS_LIVE_SQL} AS is_live
    FROM pos_staging ORDER BY table_name, store_id, record_key, {NEWEST_FIRST}"""

PRUNED_CHANGE_READS_SQL = f"""
    SELECT DISTINCT ON (scope, table_name, store_id, record_key)
           scope, table_name, store_id, record_key, sync_date, process_date, load_date, record_data, {IS_LIVE_SQL} AS is_live
    FROM (SELECT 'incr' AS scope, * FROM pos_staging
          QUALIFY max(load_date) OVER (PARTITION BY table_name, store_id, record_key) >= '2024-02-28'
          UNION ALL SELECT 'range', * FROM pos_staging WHERE process_date::DATE {BACKFILL_WINDOW}
          UNION ALL SELECT 'store', * FROM pos_staging WHERE store_id = 'S0001')
    ORDER BY scope, table_name, store_id, record_key, {NEWEST_FIRST}"""


def _build_cast_checks(
    source_table: str, data_type: str, field_names: str = "", **any_case_fields: str
) -> list[str]:
    field_exprs = {name: f"(doc ->> '{name}')" for name in field_names.split()}
    field_exprs |= {column: any_case(name) for column, name in any_case_fields.items()}
    is_boolean = data_type == "BOOLEAN"
    failure_template = (
        "lower({0}) NOT IN ('true', 'false')"
        if is_boolean
        else f"try_cast({{0}} AS {data_type}) IS NULL"
    )
    return [
        f"CASE WHEN table_name = '{source_table}' AND {expr} IS NOT NULL AND {failure_template.format(expr)} THEN '{column}' END"
        for column, expr in field_exprs.items()
    ]


_MONEY_TYPE = "DECIMAL(18,4)"
_CAST_CHECKS = [
    *_build_cast_checks(
        "posper_ticket", "BIGINT", date_close="dateclose", date_open="dateopen"
    ),
    *_build_cast_checks(
        "posper_ticket",
        _MONEY_TYPE,
        "subtotal total_price discount_amount return_amount",
    ),
    *_build_cast_checks(
        "posper_ticket", _MONEY_TYPE, "tier_discount_amount tax_total gross_receipts"
    ),
    *_build_cast_checks(
        "posper_ticketline",
        _MONEY_TYPE,
        quantity="amount",
        unit_price="pricesell",
        cost="cost_per_unit",
    ),
    *_build_cast_checks(
        "posper_ticketline", _MONEY_TYPE, "discount_amount return_amount"
    ),
    *_build_cast_checks("crm_area_tax_ticketline_log", "DECIMAL(10,6)", "tax_rate"),
    *_build_cast_checks("crm_area_tax_ticketline_log", _MONEY_TYPE, "tax_amount"),
    *_build_cast_checks("crm_area_tax_ticketline_log", "BOOLEAN", "is_excise"),
    *_build_cast_checks(
        "tz_inventory",
        _MONEY_TYPE,
        "cost_with_excise cost_without_excise quantity_on_hand",
    ),
    *_build_cast_checks(
        "tz_invoice_line_cost",
        _MONEY_TYPE,
        "cost_with_excise cost_without_excise true_cost_without_excise",
    ),
    *_build_cast_checks("tz_invoice_line_cost", _MONEY_TYPE, "base_cost quantity"),
]

MODELLED_TABLES_FILTER = f"table_name IN {tuple(source_table for source_table, _ in BASE_TABLE_SOURCES.values())}"

PAYLOAD_QUARANTINE_SQL = f"""
    SELECT table_name, store_id, record_key, filename, file_row_number, load_date, column_name,
           CASE WHEN column_name <> 'record_data' THEN 'bad_value' WHEN record_data IS NULL THEN 'no_payload'
                ELSE 'bad_json' END AS reason
    FROM (SELECT *, unnest([CASE WHEN doc IS NULL AND (record_data IS NOT NULL OR {IS_LIVE_SQL}) THEN 'record_data' END,
                            {", ".join(_CAST_CHECKS)}]) AS column_name
          FROM (SELECT DISTINCT *, {PAYLOAD_JSON_SQL} AS doc FROM pos_staging WHERE {MODELLED_TABLES_FILTER}))
    WHERE column_name IS NOT NULL"""
