"""Registry of the checks, monitors, reports and estimates that can be run on a stored warehouse."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cdcmart.estimates import costs, forecast, segments, sketches, voids
from cdcmart.history import stock, stores, tickets
from cdcmart.jobs import staging
from cdcmart.models.catalog import MODELS
from cdcmart.monitoring import delivery, payloads
from cdcmart.plans import requests
from cdcmart.plans.warehouse import Warehouse
from cdcmart.quality import declared, drift, reconciliation, row_rules
from cdcmart.reports import customers, finance, sales
from cdcmart.sources.feed import SCHEMAS, read_source

# Inputs are injected by matching parameter names to tables and sources; `**tables` receives all sixteen tables.
ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "not_null_checks": declared.check_not_null,
    "unique_key_checks": declared.check_unique_keys,
    "value_rule_checks": declared.check_values,
    "row_rule_checks": row_rules.check_row_rules,
    "synth_key_collisions": declared.find_key_collisions,
    "cost_fanout": declared.find_cost_fanout,
    "customer_count_crosscheck": reconciliation.crosscheck_customers,
    "orphan_records": reconciliation.find_orphans,
    "misattributed_visits": reconciliation.find_misattributed_visits,
    "header_line_reconciliation": reconciliation.reconcile_headers,
    "layer_totals_reconciliation": reconciliation.reconcile_layers,
    "store_repair_queue": drift.find_drifted_stores,
    "staging_totals": staging.summarise_staging,
    "staging_compaction": staging.compact_log,
    "payload_quarantine": staging.find_faults,
    "payload_field_profile": payloads.profile_fields,
    "stage_file_audit": delivery.audit_loads,
    "change_sequence_anomalies": delivery.find_sequence_anomalies,
    "store_freshness": delivery.measure_freshness,
    "late_arrival_coverage": delivery.measure_lateness,
    "run_request_scopes": requests.size_requests,
    "scheduled_run_keys": requests.audit_schedule,
    "store_history": stores.store_versions,
    "sales_by_org_at_sale_time": stores.credit_past_owners,
    "ticket_history": tickets.ticket_versions,
    "line_price_corrections": tickets.find_price_corrections,
    "inventory_daily_value": stock.daily_stock,
    "cost_lot_groups": stock.group_lots,
    "sales_rollup": sales.roll_up_sales,
    "top_products": sales.rank_products,
    "sales_anomalies": sales.find_unusual_days,
    "store_margin": finance.weekly_margins,
    "tax_liability": finance.monthly_taxes,
    "customer_cohorts": customers.weekly_retention,
    "approx_load_lag_quantiles": sketches.estimate_lag_quantiles,
    "approx_best_sellers": sketches.find_best_sellers,
    "daily_sales_forecast": forecast.forecast_sales,
    "missing_cost_estimate": costs.estimate_costs,
    "ticket_void_risk": voids.score_void_risk,
    "customer_segments": segments.segment_customers,
}


def run_analysis(
    name: str, warehouse: Warehouse, source_dir: str, **settings: object
) -> DataFrame:
    """Run the named analysis on the warehouse tables and sources, passing only the `settings` it accepts."""
    analysis = ANALYSES[name]
    parameters = inspect.signature(analysis).parameters
    table_dfs = {
        table: warehouse.read(table)
        for table in MODELS
        if table in parameters or "tables" in parameters
    }
    source_dfs = {
        source: read_source(warehouse.spark, source_dir, source)
        for source in SCHEMAS
        if source in parameters
    }
    accepted_settings = {
        setting: value for setting, value in settings.items() if setting in parameters
    }
    return analysis(**table_dfs, **source_dfs, **accepted_settings)
