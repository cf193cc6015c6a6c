"""Row-level lineage for the silver and gold tables.

Scoped runs use it to prune input rows, and incremental refreshes use it to find the rows affected by a
change. It must be kept in sync with the joins and grouping keys of the models.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_date

from cdcmart.functions.timestamps import hour_of
from cdcmart.models.gold import TICKET_COST_COLUMNS
from cdcmart.models.silver import HEADER_ATTRIBUTES, UNIT_SALE_COLUMNS, STORE_ATTRIBUTES


@dataclass(frozen=True)
class Join:
    """A table that a model joins to a parent table within each store.

    reads: columns that the model reads from this table.
    on: join keys other than `store_id`, mapped to the corresponding parent columns.
    joins: nested joins that have this table as their parent.
    """

    table: str
    reads: tuple[str, ...]
    on: dict[str, str] = field(default_factory=dict)
    joins: tuple["Join", ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return ("store_id", *self.on)

    @property
    def parent_columns(self) -> tuple[str, ...]:
        return ("store_id", *self.on.values())


@dataclass(frozen=True)
class Lineage:
    """Maps a model's rows to the `source` rows with the same store and `key`, plus the rows matched by `joins`.

    is_total: whether the model aggregates source rows rather than passing them through.
    key_from_closing: derives the key from `date_close` when the source has no such key column.
    """

    source: str
    key: str
    joins: tuple[Join, ...] = ()
    is_total: bool = False
    key_from_closing: Callable[[str], Column] | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return ("store_id", self.key)

    def with_key(self, source_df: DataFrame) -> DataFrame:
        """Return the source rows, deriving the key column if needed."""
        return (
            source_df.withColumn(self.key, self.key_from_closing("date_close"))
            if self.key_from_closing
            else source_df
        )


_TICKET_JOIN_KEYS = {"ticket_id": "ticket_id"}

_STORES_JOIN = Join("tenant_stores", STORE_ATTRIBUTES)
_HEADERS_JOIN = Join("base_pos_ticket", HEADER_ATTRIBUTES, {"id": "ticket_id"})
_TAXED_LINES_JOIN = Join(
    "ticketline_sales", ("date_close",), {"ticketline_uuid": "ticketline_id"}
)
_FIRST_VISITS_JOIN = Join(
    "customer_first_tx_timestamp",
    ("customer_first_ticket_timestamp",),
    {"customer_id": "customer_id"},
)
_SOLD_LINES_JOIN = Join(
    "ticketline_sales", UNIT_SALE_COLUMNS, {"unit_id": "inventory_id"}
)
_INVENTORY_JOIN = Join(
    "base_inventory",
    ("inventory_id",),
    {"invoice_line_id": "invoice_line_id"},
    joins=(_SOLD_LINES_JOIN,),
)
_VISITS_JOIN = Join("customer_first_tx", ("customer_visit_type",), _TICKET_JOIN_KEYS)
_TAXES_JOIN = Join("ticketline_tax_totals", ("taxes",), _TICKET_JOIN_KEYS)
_COSTS_JOIN = Join("invoice_fact", TICKET_COST_COLUMNS, _TICKET_JOIN_KEYS)

LINEAGES = {
    "ticketline_sales": Lineage(
        "base_pos_ticketline", "ticket_id", (_HEADERS_JOIN, _STORES_JOIN)
    ),
    "ticket_sales": Lineage("ticketline_sales", "ticket_id", is_total=True),
    "ticketline_taxes": Lineage(
        "base_pos_ticketline_tax_log", "ticketline_id", (_TAXED_LINES_JOIN,)
    ),
    "ticketline_tax_totals": Lineage("ticketline_taxes", "ticket_id", is_total=True),
    "customer_first_tx_timestamp": Lineage(
        "base_pos_ticket", "customer_id", is_total=True
    ),
    "customer_first_tx": Lineage("base_pos_ticket", "ticket_id", (_FIRST_VISITS_JOIN,)),
    "daily_customer_cnt": Lineage(
        "base_pos_ticket", "sale_date", is_total=True, key_from_closing=to_date
    ),
    "invoice_line": Lineage(
        "base_invoice_line_cost", "invoice_line_id", (_INVENTORY_JOIN,)
    ),
    "invoice_fact": Lineage("invoice_line", "ticket_id", is_total=True),
    "hourly_sales": Lineage(
        "ticket_sales",
        "hour_close",
        (_VISITS_JOIN, _TAXES_JOIN, _COSTS_JOIN, _STORES_JOIN),
        is_total=True,
        key_from_closing=hour_of,
    ),
}
