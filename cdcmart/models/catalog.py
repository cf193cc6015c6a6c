"""Catalog of the sixteen tables, with the build function, keys, date scope and clustering of each."""

import inspect
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cdcmart.models import bronze, gold, silver
from cdcmart.models.schemas import SCHEMAS
from cdcmart.operators.events import with_is_live
from cdcmart.operators.rows import conform_to_schema

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Model:
    """Definition of a warehouse table.

    keys: merge keys that identify the rows to replace.
    scope_column: column filtered by the window of a date-scoped run. If None, all rows are in scope.
    cluster_time: time column for clustering. Files are clustered by store and by this column's date.
    freshness_column: time of a row's latest source change. Its maximum is the watermark for runs without a date.
    """

    name: str
    layer: str
    build: Callable[..., DataFrame]
    keys: tuple[str, ...]
    scope_column: str | None = "process_date"
    cluster_time: str | None = "process_date"
    freshness_column: str = "process_date"

    @property
    def schema(self) -> str:
        return SCHEMAS[self.name]

    @property
    def inputs(self) -> tuple[str, ...]:
        """The input table names, derived from the parameter names of `build` so the two stay in sync."""
        return tuple(inspect.signature(self.build).parameters)

    def compute(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Build the table and conform it to its declared schema. `tables` must include all of its inputs."""
        return conform_to_schema(
            self.build(*(tables[name] for name in self.inputs)), self.schema
        )


BASE_TABLES = {
    "base_pos_ticket": bronze.TICKETS,
    "base_pos_ticketline": bronze.TICKET_LINES,
    "base_pos_ticketline_tax_log": bronze.TAX_LOG,
    "base_inventory": bronze.INVENTORY,
    "base_invoice_line_cost": bronze.INVOICE_LINE_COSTS,
}


def _make_silver_model(
    build: Callable[..., DataFrame], key: str, **column_options: str | None
) -> Model:
    return Model(
        build.__name__.removeprefix("build_"),
        "silver",
        build,
        ("store_id", key),
        **column_options
    )


# Listed in topological order: every table follows its inputs.
MODELS = {
    model.name: model
    for model in (
        *(
            Model(
                name,
                "bronze",
                base_table.build,
                ("store_id", base_table.key),
                freshness_column="load_date",
            )
            for name, base_table in BASE_TABLES.items()
        ),
        Model(
            "tenant_stores",
            "bronze",
            bronze.build_tenant_stores,
            ("store_id",),
            scope_column=None,
            cluster_time=None,
            freshness_column="sync_date",
        ),
        _make_silver_model(
            silver.build_ticketline_sales, "ticketline_id", cluster_time="date_close"
        ),
        _make_silver_model(
            silver.build_ticket_sales, "ticket_id", cluster_time="date_close"
        ),
        _make_silver_model(silver.build_ticketline_taxes, "tax_log_id"),
        _make_silver_model(
            silver.build_ticketline_tax_totals, "ticket_id", cluster_time="date_close"
        ),
        _make_silver_model(
            silver.build_customer_first_tx_timestamp,
            "customer_id",
            scope_column=None,
            cluster_time=None,
        ),
        _make_silver_model(
            silver.build_customer_first_tx, "ticket_id", cluster_time="date_close"
        ),
        _make_silver_model(
            silver.build_daily_customer_cnt,
            "sale_date",
            scope_column="sale_date",
            cluster_time="sale_date",
        ),
        _make_silver_model(silver.build_invoice_line, "invoice_line_cost_id"),
        _make_silver_model(
            silver.build_invoice_fact, "ticket_id", cluster_time="date_close"
        ),
        Model(
            "hourly_sales",
            "gold",
            gold.build_hourly_sales,
            ("org_id", *gold.GRAIN),
            scope_column="hour_close",
            cluster_time="hour_close",
            freshness_column="last_sync",
        ),
    )
}


def get_base_table_events(
    pos_staging: DataFrame, table_names: Iterable[str] = tuple(BASE_TABLES)
) -> DataFrame:
    """Return the CDC events for the given base tables (all five by default), with `is_live` added."""
    source_tables = [BASE_TABLES[name].source_table for name in table_names]
    return with_is_live(pos_staging.filter(col("table_name").isin(source_tables)))


def with_upstream(table_names: Iterable[str]) -> list[str]:
    """Return the given tables and all their upstream models, in dependency order."""
    required_tables = {MODELS[name].name for name in table_names}
    for model in reversed(MODELS.values()):
        if model.name in required_tables:
            required_tables.update(model.inputs)
    return [name for name in MODELS if name in required_tables]
