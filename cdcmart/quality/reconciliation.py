"""Cross-table reconciliation checks that find rows dropped or duplicated by joins."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    to_date,
    when,
)

from cdcmart.functions.columns import (
    alias_columns,
    explode_rows,
    coalesce_zero,
    sum_columns,
    sum_columns_or_zero,
)
from cdcmart.functions.money import EXACT_DECIMAL_TYPE, subtract_amounts
from cdcmart.models.catalog import BASE_TABLES, LAYERS, MODELS
from cdcmart.models.silver import TICKET_KEY
from cdcmart.operators.joins import aggregate_by_key
from cdcmart.operators.rows import union_all
from cdcmart.plans.derive import derive_tables_from_dir

_HEADER_TOTALS = ("subtotal", "discount_amount", "return_amount", "tax_total")
_MEASURES = ("gross_sales", "taxes", "cost_with_excise")

# The column that holds each measure in each table of its lineage.
_MEASURE_COLUMNS_BY_TABLE = {
    "base_pos_ticketline": {"gross_sales": "line_total"},
    "base_pos_ticketline_tax_log": {"taxes": "tax_amount"},
    "base_invoice_line_cost": {"cost_with_excise": "cost_with_excise"},
    "ticket_sales": {"gross_sales": "gross_sales"},
    "ticketline_tax_totals": {"taxes": "taxes"},
    "invoice_fact": {"cost_with_excise": "cost_with_excise"},
    "hourly_sales": {measure: measure for measure in _MEASURES},
}


def crosscheck_customers(
    daily_customer_cnt: DataFrame, hourly_sales: DataFrame
) -> DataFrame:
    """Check that each daily distinct customer count is between the maximum and the sum of the report's counts."""
    report_df = hourly_sales.filter(isnotnull("hour_close")).withColumn(
        "sale_date", to_date("hour_close")
    )
    grouped_by_day = union_all([daily_customer_cnt, report_df]).groupBy(
        "store_id", "sale_date"
    )
    daily_count = coalesce_zero(F.sum("unique_customer_count"))
    report_max = coalesce_zero(F.max("customer_count"))
    report_sum = coalesce_zero(F.sum("customer_count"))
    status = (
        when(report_sum < daily_count, "too_low")
        .when(report_max > daily_count, "too_high")
        .otherwise("ok")
    )
    return grouped_by_day.agg(
        *alias_columns(
            daily_count=daily_count,
            report_max=report_max,
            report_sum=report_sum,
            status=status,
        )
    )


def find_orphans(
    base_pos_ticket: DataFrame,
    base_pos_ticketline: DataFrame,
    base_pos_ticketline_tax_log: DataFrame,
    base_inventory: DataFrame,
    base_invoice_line_cost: DataFrame,
    tenant_stores: DataFrame,
    ticketline_sales: DataFrame,
) -> DataFrame:
    """Find live bronze rows that the silver joins drop as unmatched, each with the first applicable reason."""
    headers = _flag_orphans(base_pos_ticket, tenant_stores, "no_store")
    lines = _flag_orphans(base_pos_ticketline, tenant_stores, "no_store")
    taxes = base_pos_ticketline_tax_log
    costs = base_invoice_line_cost
    flagged_tables = {
        "base_pos_ticket": _flag_orphans(
            headers, base_pos_ticketline, "no_lines", id="ticket_id"
        ),
        "base_pos_ticketline": _flag_orphans(
            lines, base_pos_ticket, "no_ticket", ticket_id="id"
        ),
        "base_pos_ticketline_tax_log": _flag_orphans(
            taxes, ticketline_sales, "no_line", ticketline_id="ticketline_uuid"
        ),
        "base_invoice_line_cost": _flag_orphans(
            costs, base_inventory, "no_inventory", invoice_line_id="invoice_line_id"
        ),
    }
    flagged_records = union_all(
        df.select(
            *alias_columns(
                table_name=lit(name),
                store_id="store_id",
                record_key=BASE_TABLES[name].key,
            ),
            "reason",
        )
        for name, df in flagged_tables.items()
    )
    return flagged_records.filter(isnotnull("reason"))


def _flag_orphans(
    df: DataFrame, reference_df: DataFrame, reason: str, **key_mapping: str
) -> DataFrame:
    """Set `reason` on rows with no match in `reference_df` for the same store, keeping any existing reason.

    `key_mapping` maps each additional join key in `df` to the corresponding column in `reference_df`.
    """
    join_keys = ["store_id", *key_mapping]
    reference_keys = aggregate_by_key(
        reference_df.select("store_id", *alias_columns(**key_mapping)), join_keys
    ).withColumn("_found", lit(True))
    existing_reason = col("reason") if "reason" in df.columns else lit(None)
    orphan_reason = coalesce(existing_reason, when(isnull("_found"), reason))
    return (
        df.join(reference_keys, join_keys, "left")
        .withColumn("reason", orphan_reason)
        .drop("_found")
    )


def find_misattributed_visits(
    base_pos_ticket: DataFrame, customer_first_tx: DataFrame
) -> DataFrame:
    """Find tickets whose sales the hourly report attributes to the wrong visit type.

    Sales are keyed by the ticket header's `id`, while visit types use its record key. When the two differ,
    the report uses the type of the ticket whose record key equals that `id`, falling back to 'walk_in'.
    """
    id_mismatches = base_pos_ticket.filter(col("id") != col("ticket_id")).select(
        *TICKET_KEY, "id", "date_close"
    )
    actual_types = customer_first_tx.select(
        *TICKET_KEY, *alias_columns(own_visit_type="customer_visit_type")
    )
    reported_types = customer_first_tx.select(
        "store_id",
        *alias_columns(id="ticket_id", reported_visit_type="customer_visit_type"),
    )
    joined_df = (
        id_mismatches.join(actual_types, TICKET_KEY)
        .join(reported_types, ["store_id", "id"], "left")
        .fillna({"reported_visit_type": "walk_in"})
    )
    misattributed_df = joined_df.filter(
        col("own_visit_type") != col("reported_visit_type")
    )
    return misattributed_df.select(
        *id_mismatches.columns, "own_visit_type", "reported_visit_type"
    )


def reconcile_headers(
    base_pos_ticket: DataFrame,
    base_pos_ticketline: DataFrame,
    base_pos_ticketline_tax_log: DataFrame,
    tolerance: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Find header totals that differ from the sum of their lines or tax entries by more than `tolerance`."""
    lines = base_pos_ticketline.select(
        *TICKET_KEY,
        "discount_amount",
        "return_amount",
        *alias_columns(subtotal="line_total"),
    )
    taxes = base_pos_ticketline_tax_log.select(
        *TICKET_KEY, *alias_columns(tax_total="tax_amount")
    )
    detail_totals = aggregate_by_key(
        union_all([lines, taxes]), TICKET_KEY, *sum_columns(*_HEADER_TOTALS)
    )
    headers = base_pos_ticket.select(
        "store_id",
        *alias_columns(ticket_id="id", header=struct("ticket_id", *_HEADER_TOTALS)),
    )
    amount_pairs = (
        {
            "measure": lit(measure),
            "header_amount": f"header.{measure}",
            "detail_amount": coalesce_zero(measure).cast(EXACT_DECIMAL_TYPE),
        }
        for measure in _HEADER_TOTALS
    )
    comparison = headers.join(detail_totals, TICKET_KEY, "left").select(
        "store_id", "header.ticket_id", explode_rows(*amount_pairs)
    )
    differences = comparison.withColumn(
        "difference", subtract_amounts("header_amount", "detail_amount")
    )
    return differences.filter(F.abs("difference") > tolerance)


def reconcile_layers(**tables: DataFrame) -> DataFrame:
    """Compare each store's sales, tax and cost totals across the bronze, silver and gold layers."""
    table_totals = union_all(
        tables[name]
        .groupBy("store_id", lit(MODELS[name].layer).alias("layer"))
        .agg(
            *(
                F.sum(column).cast(EXACT_DECIMAL_TYPE).alias(measure)
                for measure, column in columns.items()
            )
        )
        for name, columns in _MEASURE_COLUMNS_BY_TABLE.items()
    )
    amounts = table_totals.unpivot(
        ["store_id", "layer"], list(_MEASURES), "measure", "amount"
    )
    layer_amounts = {
        f"{layer}_total": when(col("layer") == layer, col("amount")) for layer in LAYERS
    }
    totals = amounts.groupBy("store_id", "measure").agg(
        *sum_columns_or_zero(**layer_amounts)
    )
    return totals.withColumn(
        "balanced", least(*layer_amounts) == greatest(*layer_amounts)
    )


def customer_count_crosscheck(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-check the hourly report's customer counts against the daily distinct counts."""
    return crosscheck_customers(
        **derive_tables_from_dir(
            spark, source_dir, "daily_customer_cnt", "hourly_sales"
        )
    )


def orphan_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """List live records absent from silver, so that the missing related records can be requested from their stores."""
    table_names = (*BASE_TABLES, "tenant_stores", "ticketline_sales")
    return find_orphans(**derive_tables_from_dir(spark, source_dir, *table_names))


def misattributed_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the tickets that distort the report's breakdown of new, returning and walk-in visits."""
    table_names = ("base_pos_ticket", "customer_first_tx")
    return find_misattributed_visits(
        **derive_tables_from_dir(spark, source_dir, *table_names, reused=table_names)
    )


def header_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the tickets whose header totals do not match their lines or tax entries."""
    table_names = (
        "base_pos_ticket",
        "base_pos_ticketline",
        "base_pos_ticketline_tax_log",
    )
    return reconcile_headers(**derive_tables_from_dir(spark, source_dir, *table_names))


def layer_totals_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each store's totals from bronze to gold, to find where amounts are dropped or double-counted."""
    return reconcile_layers(
        **derive_tables_from_dir(spark, source_dir, *_MEASURE_COLUMNS_BY_TABLE)
    )
