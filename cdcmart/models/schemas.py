"""DDL schemas for the sixteen warehouse tables."""

SCHEMAS = {
    "base_pos_ticket": """
        store_id string, ticket_id string, id string, date_close timestamp_ntz, date_open timestamp_ntz,
        ticket_type string, revenue_source string, ticket_source string, customer_type string, customer_id string,
        employee_id string, subtotal decimal(18,4), total_price decimal(18,4), discount_amount decimal(18,4),
        return_amount decimal(18,4), tier_discount_amount decimal(18,4), tax_total decimal(18,4),
        gross_receipts decimal(18,4), sync_date timestamp_ntz, process_date timestamp_ntz, load_date timestamp_ntz
    """,
    "base_pos_ticketline": """
        store_id string, ticketline_id string, id string, ticket_id string, product_id string, batch_id string,
        description string, unit_id string, quantity decimal(18,4), unit_price decimal(18,4),
        line_total decimal(37,8), discount_amount decimal(18,4), return_amount decimal(18,4), cost decimal(18,4),
        sync_date timestamp_ntz, process_date timestamp_ntz, load_date timestamp_ntz
    """,
    "base_pos_ticketline_tax_log": """
        store_id string, tax_log_id string, ticket_id string, ticketline_id string, tax_name string,
        tax_rate decimal(10,6), tax_amount decimal(18,4), is_excise boolean, sync_date timestamp_ntz,
        process_date timestamp_ntz, load_date timestamp_ntz
    """,
    "base_inventory": """
        store_id string, inventory_id string, product_id string, batch_id string, invoice_line_id string,
        cost_with_excise decimal(18,4), cost_without_excise decimal(18,4), quantity_on_hand decimal(18,4),
        sync_date timestamp_ntz, process_date timestamp_ntz, load_date timestamp_ntz
    """,
    "base_invoice_line_cost": """
        store_id string, invoice_line_cost_id string, invoice_line_id string, batch_id string, product_id string,
        cost_with_excise decimal(18,4), cost_without_excise decimal(18,4), true_cost_without_excise decimal(18,4),
        base_cost decimal(18,4), quantity decimal(18,4), sync_date timestamp_ntz, process_date timestamp_ntz,
        load_date timestamp_ntz
    """,
    "tenant_stores": """
        store_id string, org_id string, org_name string, store_name string, analytics_id string,
        sync_date timestamp_ntz, store_url string, external_store_id string
    """,
    "ticketline_sales": """
        store_id string, ticketline_id string, ticketline_uuid string, ticket_id string, org_id string,
        org_name string, store_name string, store_url string, external_store_id string, analytics_id string,
        date_close timestamp_ntz, date_open timestamp_ntz, ticket_type string, revenue_source string,
        ticket_source string, customer_type string, customer_id string, product_id string, unit_id string,
        batch_id string, description string, quantity decimal(18,4), unit_price decimal(18,4),
        line_total decimal(37,8), discount_amount decimal(18,4), return_amount decimal(18,4), cost decimal(18,4),
        is_sample boolean, is_promo boolean, process_date timestamp_ntz
    """,
    "ticket_sales": """
        store_id string, ticket_id string, org_id string, org_name string, store_name string, store_url string,
        external_store_id string, analytics_id string, date_close timestamp_ntz, date_open timestamp_ntz,
        ticket_type string, revenue_source string, ticket_source string, customer_type string, customer_id string,
        is_sample boolean, is_promo boolean, units_sold decimal(28,4), gross_sales decimal(38,8),
        discounts decimal(28,4), returns decimal(28,4), net_sales decimal(38,8), process_date timestamp_ntz
    """,
    "ticketline_taxes": """
        store_id string, tax_log_id string, ticket_id string, ticketline_id string, date_close timestamp_ntz,
        tax_name string, tax_rate decimal(10,6), tax_amount decimal(18,4), is_excise boolean,
        process_date timestamp_ntz
    """,
    "ticketline_tax_totals": """
        store_id string, ticket_id string, date_close timestamp_ntz, taxes decimal(28,4),
        excise_taxes decimal(28,4), sales_taxes decimal(28,4), process_date timestamp_ntz
    """,
    "customer_first_tx_timestamp": """
        store_id string, customer_id string, customer_first_ticket_timestamp timestamp_ntz
    """,
    "customer_first_tx": """
        store_id string, ticket_id string, customer_id string, date_close timestamp_ntz,
        customer_first_ticket_timestamp timestamp_ntz, customer_visit_type string, process_date timestamp_ntz
    """,
    "daily_customer_cnt": """
        store_id string, sale_date date, unique_customer_count bigint, process_date timestamp_ntz
    """,
    "invoice_line": """
        store_id string, invoice_line_cost_id string, invoice_line_id string, batch_id string, product_id string,
        ticketline_id string, ticket_id string, date_close timestamp_ntz, is_sample boolean, is_promo boolean,
        cost_with_excise decimal(18,4), cost_without_excise decimal(18,4), true_cost_without_excise decimal(18,4),
        base_cost decimal(18,4), quantity decimal(18,4), process_date timestamp_ntz
    """,
    "invoice_fact": """
        store_id string, ticket_id string, date_close timestamp_ntz, cost_with_excise decimal(28,4),
        cost_without_excise decimal(28,4), true_cost_without_excise decimal(28,4), base_cost decimal(28,4),
        sample_cost_with_excise decimal(28,4), promo_cost_with_excise decimal(28,4), process_date timestamp_ntz
    """,
    "hourly_sales": """
        synth_key string, org_id string, store_id string, analytics_id string, org_name string, store_name string,
        store_url string, external_store_id string, hour_close timestamp_ntz, ticket_type string,
        ticket_source string, revenue_source string, customer_type string, customer_visit_type string,
        is_sample boolean, is_promo boolean, customer_count bigint, ticket_count bigint, units_sold decimal(28,4),
        gross_sales decimal(38,8), net_sales decimal(38,8), discounts decimal(28,4), returns decimal(28,4),
        tier_discounts decimal(28,4), gross_receipts decimal(38,8), taxes decimal(28,4),
        cost_with_excise decimal(28,4), cost_without_excise decimal(28,4), true_cost_without_excise decimal(28,4),
        base_cost decimal(28,4), sample_cost_with_excise decimal(28,4), promo_cost_with_excise decimal(28,4),
        last_sync timestamp_ntz
    """,
}
