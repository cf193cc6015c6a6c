"""DuckDB SQL reference implementations of the history jobs, used in tests to verify the Spark output."""

from cdcmart.models.sql import (
    PAYLOAD_JSON_SQL,
    IS_LIVE_SQL,
    NEWEST_FIRST,
    OLDEST_FIRST,
    PAYLOAD_COLUMNS,
    with_model_ctes,
)

STORE_HISTORY_SQL = """
    SELECT *, lead(valid_from) OVER (PARTITION BY store_id ORDER BY valid_from) AS valid_to
    FROM (SELECT *
          FROM (SELECT DISTINCT ON (id, __source_ts_ms) id AS store_id, organization_id AS org_id, name AS store_name,
                       analyticsid AS analytics_id, __deleted IS TRUE AS is_deleted,
                       epoch_ms(__source_ts_ms) AS valid_from
                FROM platform_organization_entity
                ORDER BY id, __source_ts_ms, organization_id DESC, name DESC, analyticsid DESC, internal_ids DESC,
                         __deleted DESC)
          QUALIFY (org_id, store_name, analytics_id, is_deleted) IS DISTINCT FROM
                  lag((org_id, store_name, analytics_id, is_deleted))
                      OVER (PARTITION BY store_id ORDER BY valid_from))"""

SALES_BY_ORG_AT_SALE_TIME_SQL = with_model_ctes(
    """
    SELECT sale.store_id, versions.org_id AS org_id_at_sale, sale.org_id AS current_org_id, count(*) AS ticket_count,
           sum(net_sales) AS net_sales
    FROM ticket_sales sale
    LEFT JOIN versions ON versions.store_id = sale.store_id AND valid_from <= date_close
                      AND (valid_to IS NULL OR valid_to > date_close)
    GROUP BY ALL""",
    versions=STORE_HISTORY_SQL,
)

TICKET_HISTORY_SQL = with_model_ctes(
    f"""
    SELECT store_id, record_key AS ticket_id, sync_date AS valid_from, valid_to, ended_by_delete, date_close,
           ticket_type, revenue_source, customer_id, total_price
    FROM (SELECT *, {PAYLOAD_COLUMNS["base_pos_ticket"]} FROM spans WHERE live)""",
    spans=f"""
        SELECT *, lead(sync_date) OVER events AS valid_to, (lead(live) OVER events) IS FALSE AS ended_by_delete
        FROM (SELECT DISTINCT ON (store_id, record_key, sync_date) *, {PAYLOAD_JSON_SQL} AS doc, {IS_LIVE_SQL} AS live
              FROM pos_staging WHERE table_name = 'posper_ticket' AND sync_date IS NOT NULL
              ORDER BY store_id, record_key, {NEWEST_FIRST})
        WINDOW events AS (PARTITION BY store_id, record_key ORDER BY sync_date)""",
)

LINE_PRICE_CORRECTIONS_SQL = with_model_ctes(
    """
    SELECT store_id, ticketline_id,
           (was.line_total - ifnull(was.discount_amount, 0) - ifnull(was.return_amount, 0))::DECIMAL(38,8) AS old_net,
           (now.line_total - ifnull(now.discount_amount, 0) - ifnull(now.return_amount, 0))::DECIMAL(38,8) AS new_net,
           (now.sync_date::DATE - was.sync_date::DATE)::INTEGER AS days_later
    FROM base_pos_ticketline now JOIN first_states was USING (store_id, ticketline_id)
    WHERE (was.quantity, was.unit_price, was.discount_amount, was.return_amount)
          IS DISTINCT FROM (now.quantity, now.unit_price, now.discount_amount, now.return_amount)""",
    first_states=f"""
        SELECT store_id, record_key AS ticketline_id, sync_date, {PAYLOAD_COLUMNS["base_pos_ticketline"]}
        FROM (SELECT DISTINCT ON (store_id, record_key) *, {PAYLOAD_JSON_SQL} AS doc
              FROM pos_staging WHERE table_name = 'posper_ticketline' AND {IS_LIVE_SQL}
              ORDER BY store_id, record_key, {OLDEST_FIRST})""",
)

INVENTORY_DAILY_VALUE_SQL = with_model_ctes(
    f"""
    SELECT store_id, stock_date, count(*) AS unit_count,
           ifnull(sum(quantity_on_hand), 0)::DECIMAL(28,4) AS quantity_on_hand,
           ifnull(sum(quantity_on_hand::DECIMAL(19,4) * cost_with_excise), 0) AS stock_value
    FROM (SELECT store_id, stock_date, {PAYLOAD_COLUMNS["base_inventory"]}
          FROM (SELECT *, {PAYLOAD_JSON_SQL} AS doc FROM day_ends WHERE {IS_LIVE_SQL}))
    GROUP BY ALL""",
    day_ends=f"""
        SELECT DISTINCT ON (stock_date, store_id, record_key) stock_date, store_id, record_data, deleted, debezium_op
        FROM pos_staging
        JOIN (SELECT DATE '2024-01-01' + range::INTEGER AS stock_date FROM range(60)) ON sync_date::DATE <= stock_date
        WHERE table_name = 'tz_inventory' ORDER BY stock_date, store_id, record_key, {NEWEST_FIRST}""",
)

COST_LOT_GROUPS_SQL = with_model_ctes(
    """
    SELECT store_id, inventory_id, lot_id, count(*) OVER lot AS lot_units,
           (sum(quantity_on_hand) OVER lot)::DECIMAL(28,4) AS lot_quantity
    FROM base_inventory JOIN least_reached USING (store_id, inventory_id)
    WINDOW lot AS (PARTITION BY store_id, lot_id)""",
    links=" UNION ".join(
        f"""SELECT store_id, a.inventory_id AS unit, b.inventory_id AS other
            FROM base_inventory a JOIN base_inventory b USING (store_id, {join_key})"""
        for join_key in ("batch_id", "invoice_line_id")
    ),
    least_reached="""
        WITH RECURSIVE reached AS (
            SELECT store_id, inventory_id, inventory_id AS unit FROM base_inventory
            UNION SELECT store_id, inventory_id, other FROM reached JOIN links USING (store_id, unit))
        SELECT store_id, inventory_id, min(unit) AS lot_id FROM reached GROUP BY ALL""",
)

VISIT_TYPE_CHANGES_SQL = with_model_ctes("""
    SELECT store_id, ticket_id, now.customer_id, now.date_close, was.customer_visit_type AS old_visit_type,
           now.customer_visit_type AS new_visit_type,
           was.customer_id IS DISTINCT FROM now.customer_id OR was.date_close IS DISTINCT FROM now.date_close
               AS own_change
    FROM customer_first_tx now JOIN earlier_customer_first_tx was USING (store_id, ticket_id)
    WHERE old_visit_type <> new_visit_type""")
