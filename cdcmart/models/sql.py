"""Reference DuckDB SQL for the sixteen tables, used by the tests to validate the Spark models.

The queries are deliberately straightforward and share no logic with the models. In a template,
`{name}` is a placeholder for the relation holding the table or source of that name.
"""

import re

_SOURCES = (
    "pos_staging",
    "platform_organization_entity",
    "platform_organization_organization",
)

OLDEST_FIRST = (
    "sync_date NULLS LAST, load_date, file_last_modified, file_row_number, filename"
)
NEWEST_FIRST = """sync_date DESC NULLS FIRST, load_date DESC, file_last_modified DESC, file_row_number DESC,
                  filename DESC"""
IS_LIVE_SQL = "(deleted IS NOT TRUE AND debezium_op IS NOT NULL AND debezium_op <> 'd')"
PAYLOAD_JSON_SQL = "CASE WHEN json_valid(record_data) AND regexp_matches(record_data, '^\\s*\\x7b') THEN record_data::JSON END"


def any_case(name: str) -> str:
    """Return SQL that extracts a `doc` field as text, by lower-case name or else the first case-insensitive match."""
    first_matching_key = (
        f"list_filter(json_keys(doc), lambda key: lower(key) = '{name}')[1]"
    )
    return f"(doc ->> CASE WHEN list_contains(json_keys(doc), '{name}') THEN '{name}' ELSE {first_matching_key} END)"


def _text_fields_sql(names: str) -> str:
    return ", ".join(f"doc ->> '{name}' AS {name}" for name in names.split())


def _amount_fields_sql(names: str) -> str:
    return ", ".join(
        f"(doc ->> '{name}')::DECIMAL(18,4) AS {name}" for name in names.split()
    )


def _sums_sql(names: str) -> str:
    return ", ".join(f"sum({name})::DECIMAL(28,4) AS {name}" for name in names.split())


# The source table and key column of each base table.
BASE_TABLE_SOURCES = {
    "base_pos_ticket": ("posper_ticket", "ticket_id"),
    "base_pos_ticketline": ("posper_ticketline", "ticketline_id"),
    "base_pos_ticketline_tax_log": ("crm_area_tax_ticketline_log", "tax_log_id"),
    "base_inventory": ("tz_inventory", "inventory_id"),
    "base_invoice_line_cost": ("tz_invoice_line_cost", "invoice_line_cost_id"),
}

_COST_COLUMNS = (
    "cost_with_excise cost_without_excise true_cost_without_excise base_cost"
)
_ALL_COST_COLUMNS = f"{_COST_COLUMNS} sample_cost_with_excise promo_cost_with_excise"

PAYLOAD_COLUMNS = {
    "base_pos_ticket": f"""
        doc ->> 'id' AS id, epoch_ms({any_case("dateclose")}::BIGINT) AS date_close,
        epoch_ms({any_case("dateopen")}::BIGINT) AS date_open,
        {_text_fields_sql("ticket_type revenue_source ticket_source customer_type")},
        doc ->> 'hints_customer_id' AS customer_id, {_text_fields_sql("employee_id")},
        {_amount_fields_sql("subtotal total_price discount_amount return_amount")},
        {_amount_fields_sql("tier_discount_amount tax_total gross_receipts")}""",
    "base_pos_ticketline": f"""
        doc ->> 'id' AS id, doc ->> 'ticket_ticketline' AS ticket_id,
        {_text_fields_sql("product_id batch_id description unit_id")},
        {any_case("amount")}::DECIMAL(18,4) AS quantity, {any_case("pricesell")}::DECIMAL(18,4) AS unit_price,
        (quantity::DECIMAL(19,4) * unit_price)::DECIMAL(37,8) AS line_total,
        {_amount_fields_sql("discount_amount return_amount")},
        {any_case("cost_per_unit")}::DECIMAL(18,4) AS cost""",
    "base_pos_ticketline_tax_log": f"""
        {_text_fields_sql("ticket_id ticketline_id tax_name")}, (doc ->> 'tax_rate')::DECIMAL(10,6) AS tax_rate,
        {_amount_fields_sql("tax_amount")}, (doc ->> 'is_excise')::BOOLEAN AS is_excise""",
    "base_inventory": f"""
        {_text_fields_sql("product_id batch_id invoice_line_id")},
        {_amount_fields_sql("cost_with_excise cost_without_excise quantity_on_hand")}""",
    "base_invoice_line_cost": f"""{_text_fields_sql("invoice_line_id batch_id product_id")}, {_amount_fields_sql(f"{_COST_COLUMNS} quantity")}""",
}

TEMPLATES = (
    {name: f"""
        SELECT store_id, record_key AS {key}, {PAYLOAD_COLUMNS[name]}, sync_date, process_date, load_date
        FROM (SELECT DISTINCT ON (store_id, record_key) *, {PAYLOAD_JSON_SQL} AS doc, {IS_LIVE_SQL} AS live
              FROM {{pos_staging}} WHERE table_name = '{source_table}' ORDER BY store_id, record_key, {NEWEST_FIRST})
        WHERE live""" for name, (source_table, key) in BASE_TABLE_SOURCES.items()}
    | {
        "tenant_stores": """
        SELECT shop.id AS store_id, organization_id AS org_id, owner.name AS org_name, shop.name AS store_name,
               analyticsid AS analytics_id, epoch_ms(shop.__source_ts_ms) AS sync_date,
               list_max([e ->> 'sourceId' FOR e IN entries IF (e ->> 'source') = 'storeUrl']) AS store_url,
               list_max([e ->> 'sourceId' FOR e IN entries IF (e ->> 'source') = 'datalakeStoreId'])
                   AS external_store_id
        FROM (SELECT DISTINCT ON (id) *, json_extract(try_cast(internal_ids AS JSON), '$[*]') AS entries
              FROM {platform_organization_entity}
              ORDER BY id, __source_ts_ms DESC, organization_id DESC, name DESC, analyticsid DESC, internal_ids DESC,
                       __deleted DESC) shop
        LEFT JOIN (SELECT DISTINCT ON (id) id, name FROM {platform_organization_organization}
                   ORDER BY id, __source_ts_ms DESC, name DESC) owner ON owner.id = organization_id
        WHERE __deleted IS NOT TRUE""",
        "ticketline_sales": """
        SELECT line.store_id, ticketline_id, line.id AS ticketline_uuid, line.ticket_id, org_id, org_name, store_name,
               store_url, external_store_id, analytics_id, date_close, date_open, ticket_type, revenue_source,
               ticket_source, customer_type, customer_id, product_id, unit_id, batch_id, description, quantity,
               unit_price, line_total, line.discount_amount, line.return_amount, cost,
               coalesce(description ILIKE '%sample%', false) AS is_sample,
               coalesce(description ILIKE '%promo%', false) AS is_promo, line.process_date
        FROM {base_pos_ticketline} line
        JOIN {tenant_stores} USING (store_id)
        JOIN {base_pos_ticket} header ON header.store_id = line.store_id AND header.id = line.ticket_id""",
        "ticket_sales": """
        SELECT store_id, ticket_id, org_id, org_name, store_name, store_url, external_store_id, analytics_id,
               date_close, date_open, ticket_type, revenue_source, ticket_source, customer_type, customer_id,
               max(is_sample) AS is_sample, max(is_promo) AS is_promo, sum(quantity)::DECIMAL(28,4) AS units_sold,
               sum(line_total) AS gross_sales, sum(discount_amount)::DECIMAL(28,4) AS discounts,
               sum(return_amount)::DECIMAL(28,4) AS "returns", gross_sales - discounts - "returns" AS net_sales,
               max(process_date) AS process_date
        FROM {ticketline_sales} GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15""",
        "ticketline_taxes": """
        SELECT entry.store_id, tax_log_id, entry.ticket_id, entry.ticketline_id, date_close, tax_name, tax_rate,
               tax_amount, is_excise, entry.process_date
        FROM {base_pos_ticketline_tax_log} entry
        JOIN {ticketline_sales} line ON line.store_id = entry.store_id AND ticketline_uuid = entry.ticketline_id""",
        "ticketline_tax_totals": """
        SELECT store_id, ticket_id, date_close, sum(tax_amount)::DECIMAL(28,4) AS taxes,
               sum(if(is_excise IS TRUE, tax_amount, 0))::DECIMAL(28,4) AS excise_taxes,
               sum(if(is_excise IS FALSE, tax_amount, 0))::DECIMAL(28,4) AS sales_taxes,
               max(process_date) AS process_date
        FROM {ticketline_taxes} GROUP BY ALL""",
        "customer_first_tx_timestamp": """
        SELECT store_id, customer_id, min(date_close) AS customer_first_ticket_timestamp
        FROM {base_pos_ticket} WHERE customer_id IS NOT NULL GROUP BY ALL HAVING count(date_close) > 0""",
        "customer_first_tx": """
        SELECT store_id, ticket_id, customer_id, date_close, customer_first_ticket_timestamp,
               CASE WHEN date_close = customer_first_ticket_timestamp THEN 'new'
                    WHEN customer_id IS NOT NULL THEN 'returning' ELSE 'walk_in' END AS customer_visit_type,
               process_date
        FROM {base_pos_ticket} LEFT JOIN {customer_first_tx_timestamp} USING (store_id, customer_id)""",
        "daily_customer_cnt": """
        SELECT store_id, date_close::DATE AS sale_date, count(DISTINCT customer_id) AS unique_customer_count,
               max(process_date) AS process_date
        FROM {base_pos_ticket} WHERE date_close IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL""",
        "invoice_line": """
        SELECT paid.store_id, invoice_line_cost_id, invoice_line_id, paid.batch_id, paid.product_id, ticketline_id,
               ticket_id, date_close, is_sample, is_promo, paid.cost_with_excise, paid.cost_without_excise,
               true_cost_without_excise, base_cost, paid.quantity, paid.process_date
        FROM {base_invoice_line_cost} paid
        JOIN {base_inventory} USING (store_id, invoice_line_id)
        LEFT JOIN {ticketline_sales} line ON line.store_id = paid.store_id AND unit_id = inventory_id""",
        "invoice_fact": f"""
        SELECT store_id, ticket_id, date_close, {_sums_sql(_COST_COLUMNS)},
               sum(if(is_sample IS TRUE, cost_with_excise, 0))::DECIMAL(28,4) AS sample_cost_with_excise,
               sum(if(is_promo IS TRUE, cost_with_excise, 0))::DECIMAL(28,4) AS promo_cost_with_excise,
               max(process_date) AS process_date
        FROM {{invoice_line}} GROUP BY ALL""",
        "hourly_sales": f"""
        SELECT md5(org_id || '|' || store_id || '|' || revenue_source
                   || '|' || strftime(hour_close, '%Y-%m-%d %H:00:00.000')
                   || '|' || ticket_type || '|' || is_sample || '|' || customer_visit_type || '|' || customer_type
                   || '|' || is_promo) AS synth_key,
               org_id, store_id, analytics_id, org_name, store_name, store_url, external_store_id, hour_close,
               ticket_type, ticket_source, revenue_source, customer_type, customer_visit_type, is_sample, is_promo,
               count(DISTINCT customer_id) AS customer_count, count(DISTINCT ticket_id) AS ticket_count,
               {_sums_sql("units_sold")}, sum(gross_sales) AS gross_sales, sum(net_sales) AS net_sales,
               {_sums_sql('discounts "returns" tier_discounts')}, sum(net_sales + taxes) AS gross_receipts,
               {_sums_sql(f"taxes {_ALL_COST_COLUMNS}")}, max(process_date) AS last_sync
        FROM (SELECT sale.* EXCLUDE (org_id, org_name, store_name, store_url, external_store_id, analytics_id),
                     shop.* EXCLUDE (store_id), date_trunc('hour', sale.date_close) AS hour_close,
                     ifnull(customer_visit_type, 'walk_in') AS customer_visit_type,
                     ifnull(discounts, 0) - ifnull("returns", 0) AS tier_discounts,
                     {", ".join(f"ifnull({name}, 0) AS {name}" for name in f"taxes {_ALL_COST_COLUMNS}".split())}
              FROM {{ticket_sales}} sale
              JOIN {{tenant_stores}} shop USING (store_id)
              LEFT JOIN {{customer_first_tx}} USING (store_id, ticket_id)
              LEFT JOIN {{ticketline_tax_totals}} USING (store_id, ticket_id)
              LEFT JOIN {{invoice_fact}} USING (store_id, ticket_id))
        GROUP BY ALL""",
    }
)


def model_sql(name: str, prefix: str = "", **relations: str) -> str:
    """Render a table's SQL, resolving each input from `relations` and defaulting to `prefix` plus its name."""
    return TEMPLATES[name].format(
        **{input_name: prefix + input_name for input_name in (*_SOURCES, *TEMPLATES)}
        | relations
    )


def sources_as_of_sql(cutoff: str, prefix: str) -> dict[str, str]:
    """Return a query for each source's rows before `cutoff`, keyed by `prefix` plus the source name."""
    timestamp_exprs = dict.fromkeys(_SOURCES, "epoch_ms(__source_ts_ms)") | {
        "pos_staging": "load_date"
    }
    return {
        prefix + name: f"FROM {name} WHERE {expr} < TIMESTAMP '{cutoff}'"
        for name, expr in timestamp_exprs.items()
    }


_RELATIONS = {
    **{name: model_sql(name) for name in TEMPLATES},
    **sources_as_of_sql("2024-02-28", "earlier_"),
    **{f"earlier_{name}": model_sql(name, "earlier_") for name in TEMPLATES},
}


def with_model_ctes(query: str, **extra_ctes: str) -> str:
    """Prepend the CTEs a query needs from `extra_ctes`, the sixteen tables and their `earlier_` cutoff snapshots."""
    ctes, sql_to_scan = [], query
    for name, statement in reversed((_RELATIONS | extra_ctes).items()):
        if re.search(rf"\b{name}\b", sql_to_scan):
            ctes.append(f"{name} AS MATERIALIZED ({statement})")
            sql_to_scan += f" {statement}"
    return "WITH " + ",\n".join(reversed(ctes)) + f"\n{query}"


BASE_POS_TICKET_SQL = with_model_ctes("SELECT * FROM base_pos_ticket")
BASE_POS_TICKETLINE_SQL = with_model_ctes("SELECT * FROM base_pos_ticketline")
BASE_POS_TICKETLINE_TAX_LOG_SQL = with_model_ctes(
    "SELECT * FROM base_pos_ticketline_tax_log"
)
BASE_INVENTORY_SQL = with_model_ctes("SELECT * FROM base_inventory")
BASE_INVOICE_LINE_COST_SQL = with_model_ctes("SELECT * FROM base_invoice_line_cost")
TENANT_STORES_SQL = with_model_ctes("SELECT * FROM tenant_stores")
TICKETLINE_SALES_SQL = with_model_ctes("SELECT * FROM ticketline_sales")
TICKET_SALES_SQL = with_model_ctes("SELECT * FROM ticket_sales")
TICKETLINE_TAXES_SQL = with_model_ctes("SELECT * FROM ticketline_taxes")
TICKETLINE_TAX_TOTALS_SQL = with_model_ctes("SELECT * FROM ticketline_tax_totals")
CUSTOMER_FIRST_TX_TIMESTAMP_SQL = with_model_ctes(
    "SELECT * FROM customer_first_tx_timestamp"
)
CUSTOMER_FIRST_TX_SQL = with_model_ctes("SELECT * FROM customer_first_tx")
DAILY_CUSTOMER_CNT_SQL = with_model_ctes("SELECT * FROM daily_customer_cnt")
INVOICE_LINE_SQL = with_model_ctes("SELECT * FROM invoice_line")
INVOICE_FACT_SQL = with_model_ctes("SELECT * FROM invoice_fact")
HOURLY_SALES_SQL = with_model_ctes("SELECT * FROM hourly_sales")
