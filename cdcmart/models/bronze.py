"""Bronze layer: the current state of each source table, with typed columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, struct, transform, variant_get

from cdcmart.functions.columns import is_true, alias_columns
from cdcmart.functions.payload import (
    AMOUNT,
    EPOCH_MILLIS_TYPE,
    FLAG_TYPE,
    RATE_TYPE,
    TEXT_TYPE,
    PayloadField,
    extract_typed_fields,
    parse_json_column,
)
from cdcmart.functions.timestamps import from_epoch_millis
from cdcmart.operators.events import (
    TABLE_RECORD_KEY_COLUMNS,
    get_latest_events,
    get_latest_for_affected_keys,
    with_is_live,
)
from cdcmart.operators.joins import aggregate_by_key

EVENT_TIMESTAMP_COLUMNS = ("sync_date", "process_date", "load_date")

# Columns that a base table needs from each record's latest event.
STATE_COLUMNS = ("record_data", *EVENT_TIMESTAMP_COLUMNS, "is_live")


@dataclass(frozen=True)
class BaseTable:
    """Maps the CDC events of one point-of-sale table to typed rows.

    `key` is the output column name for the record key. `computed` holds SQL expressions derived from `fields`.
    """

    source_table: str
    key: str
    fields: tuple[PayloadField, ...]
    computed: tuple[str, ...] = ()

    @property
    def typed_fields(self) -> list[PayloadField]:
        """The non-text fields, whose values can fail to cast."""
        return [field for field in self.fields if field.data_type != TEXT_TYPE]

    def fields_of(self, *columns: str) -> list[PayloadField]:
        """Return the payload fields for the given output columns."""
        fields_by_column = {field.column: field for field in self.fields}
        return [fields_by_column[column] for column in columns]

    def events(self, pos_staging: DataFrame) -> DataFrame:
        """Filter the change log to this table's events and add `is_live`."""
        return with_is_live(pos_staging.filter(col("table_name") == self.source_table))

    def states(
        self, pos_staging: DataFrame, touches: Column | None = None
    ) -> DataFrame:
        """Return the latest event per record, optionally limited to records with any event matching `touches`."""
        if touches is None:
            return get_latest_events(
                self.events(pos_staging), TABLE_RECORD_KEY_COLUMNS, STATE_COLUMNS
            )
        return get_latest_for_affected_keys(
            self.events(pos_staging), TABLE_RECORD_KEY_COLUMNS, STATE_COLUMNS, touches
        )

    def keys(self, states_df: DataFrame) -> DataFrame:
        """Select the table's key columns for every record, including those that are not live."""
        return states_df.select("store_id", col("record_key").alias(self.key))

    def rows(self, states_df: DataFrame, skip_unconvertible: bool = False) -> DataFrame:
        """Parse live records into typed rows. Other payloads are never parsed, so they cannot fail the job."""
        typed_df = extract_typed_fields(
            states_df.filter("is_live"),
            self.fields,
            skip_unconvertible=skip_unconvertible,
        )
        return typed_df.withColumnRenamed("record_key", self.key).selectExpr(
            "*", *self.computed
        )

    def build(self, pos_staging: DataFrame) -> DataFrame:
        """Build the table's current snapshot from the full change log."""
        return self.rows(self.states(pos_staging))


def _text_fields(*columns: str) -> list[PayloadField]:
    return [PayloadField(column) for column in columns]


def _amount_fields(*columns: str) -> list[PayloadField]:
    return [PayloadField(column, AMOUNT) for column in columns]


TICKETS = BaseTable(
    source_table="posper_ticket",
    key="ticket_id",
    fields=(
        PayloadField("id"),
        PayloadField("date_close", EPOCH_MILLIS_TYPE, "dateclose", any_case=True),
        PayloadField("date_open", EPOCH_MILLIS_TYPE, "dateopen", any_case=True),
        *_text_fields(
            "ticket_type", "revenue_source", "ticket_source", "customer_type"
        ),
        PayloadField("customer_id", source="hints_customer_id"),
        PayloadField("employee_id"),
        *_amount_fields("subtotal", "total_price", "discount_amount", "return_amount"),
        *_amount_fields("tier_discount_amount", "tax_total", "gross_receipts"),
    ),
)

TICKET_LINES = BaseTable(
    source_table="posper_ticketline",
    key="ticketline_id",
    fields=(
        PayloadField("id"),
        PayloadField("ticket_id", source="ticket_ticketline"),
        *_text_fields("product_id", "batch_id", "description", "unit_id"),
        PayloadField("quantity", AMOUNT, "amount", any_case=True),
        PayloadField("unit_price", AMOUNT, "pricesell", any_case=True),
        *_amount_fields("discount_amount", "return_amount"),
        PayloadField("cost", AMOUNT, "cost_per_unit", any_case=True),
    ),
    computed=("quantity * unit_price AS line_total",),
)

TAX_LOG = BaseTable(
    source_table="crm_area_tax_ticketline_log",
    key="tax_log_id",
    fields=(
        *_text_fields("ticket_id", "ticketline_id", "tax_name"),
        PayloadField("tax_rate", RATE_TYPE),
        PayloadField("tax_amount", AMOUNT),
        PayloadField("is_excise", FLAG_TYPE),
    ),
)

INVENTORY = BaseTable(
    source_table="tz_inventory",
    key="inventory_id",
    fields=(
        *_text_fields("product_id", "batch_id", "invoice_line_id"),
        *_amount_fields("cost_with_excise", "cost_without_excise", "quantity_on_hand"),
    ),
)

INVOICE_LINE_COSTS = BaseTable(
    source_table="tz_invoice_line_cost",
    key="invoice_line_cost_id",
    fields=(
        *_text_fields("invoice_line_id", "batch_id", "product_id"),
        *_amount_fields(
            "cost_with_excise",
            "cost_without_excise",
            "true_cost_without_excise",
            "base_cost",
            "quantity",
        ),
    ),
)

# Store CDC columns, in tie-break order for changes with the same timestamp.
STORE_CHANGE_COLUMNS = (
    "organization_id",
    "name",
    "analyticsid",
    "internal_ids",
    "__deleted",
)

# Maps store dimension columns to their `source` value in `internal_ids`.
_INTERNAL_ID_SOURCES = {"store_url": "storeUrl", "external_store_id": "datalakeStoreId"}


def build_tenant_stores(
    platform_organization_entity: DataFrame,
    platform_organization_organization: DataFrame,
) -> DataFrame:
    """Build the store dimension: one row per active store, with its organization name and external ids."""
    active_stores_df = _get_latest_changes(
        platform_organization_entity, *STORE_CHANGE_COLUMNS
    ).filter(~is_true("__deleted"))
    store_attributes_df = parse_json_column(
        active_stores_df, "entries", "internal_ids", "array<variant>"
    ).select(
        *alias_columns(
            store_id="id",
            org_id="organization_id",
            store_name="name",
            analytics_id="analyticsid",
        ),
        from_epoch_millis("__source_ts_ms").alias("sync_date"),
        *(
            _max_source_id(source).alias(column)
            for column, source in _INTERNAL_ID_SOURCES.items()
        ),
    )
    org_names_df = _get_latest_changes(
        platform_organization_organization, "name"
    ).select(*alias_columns(org_id="id", org_name="name"))
    return store_attributes_df.join(org_names_df, "org_id", "left")


def _get_latest_changes(changes_df: DataFrame, *columns: str) -> DataFrame:
    latest_change = F.max(struct("__source_ts_ms", *columns)).alias("change")
    return aggregate_by_key(changes_df, ["id"], latest_change).select("id", "change.*")


def _max_source_id(source: str) -> Column:
    matching_entries = F.filter(
        "entries", lambda entry: variant_get(entry, "$.source", "string") == source
    )
    return array_max(
        transform(
            matching_entries, lambda entry: variant_get(entry, "$.sourceId", "string")
        )
    )
