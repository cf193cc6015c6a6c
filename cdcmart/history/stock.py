"""Daily inventory snapshots and purchase lot grouping."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    sequence,
    to_date,
)

from cdcmart.defaults import FIRST_DAY, LAST_DAY
from cdcmart.functions.columns import (
    alias_columns,
    explode_rows,
    coalesce_zero,
    sum_columns,
)
from cdcmart.functions.money import TOTAL_DECIMAL_TYPE
from cdcmart.functions.payload import extract_typed_fields
from cdcmart.functions.timestamps import date_literal
from cdcmart.models.bronze import INVENTORY
from cdcmart.operators.components import MAX_TASK_EDGES, connected_components
from cdcmart.operators.events import TABLE_RECORD_KEY_COLUMNS, get_latest_events
from cdcmart.operators.joins import aggregate_by_key
from cdcmart.plans.derive import derive_tables_from_dir
from cdcmart.sinks.scratch import materialize
from cdcmart.sources.feed import read_staging


def daily_stock(
    pos_staging: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Return each store's end-of-day unit count, quantity and value for every day it has stock.

    To avoid exploding each unit to one row per day, every state emits a positive delta on its first day
    and a negative delta when the next state begins. Stock levels are the running totals of these deltas.
    Each window partition holds at most one row per day.
    """
    deltas = _get_end_of_day_states(pos_staging, first_day, last_day).select(
        "store_id",
        "cost_with_excise",
        explode_rows(
            {"day": "day", "units": lit(1), "quantity": "quantity_on_hand"},
            {"day": "next_day", "units": lit(-1), "quantity": -col("quantity_on_hand")},
        ),
    )
    deltas_by_day = deltas.filter(isnotnull("day")).groupBy("store_id", "day")
    store_window = Window.partitionBy("store_id").orderBy("day")
    last_unchanged_day = coalesce(
        lead("day").over(store_window) - 1, date_literal(last_day)
    )
    stock_levels = deltas_by_day.agg(
        *sum_columns(
            "units", "quantity", value=col("quantity") * col("cost_with_excise")
        )
    ).select(
        "store_id",
        *alias_columns(
            stock_date=sequence("day", last_unchanged_day),
            unit_count=F.sum("units").over(store_window),
            quantity_on_hand=coalesce_zero(F.sum("quantity").over(store_window)).cast(
                TOTAL_DECIMAL_TYPE
            ),
            stock_value=coalesce_zero(F.sum("value").over(store_window)),
        ),
    )
    return stock_levels.filter(col("unit_count") > 0).withColumn(
        "stock_date", explode("stock_date")
    )


def _get_end_of_day_states(
    pos_staging: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each unit's live end-of-day states, valid from `day` until its next event on `next_day`."""
    event_date = to_date("sync_date")
    events = INVENTORY.events(pos_staging).filter(event_date <= date_literal(last_day))
    dated_events = events.withColumn(
        "day", greatest(event_date, date_literal(first_day))
    )
    states = get_latest_events(
        dated_events, [*TABLE_RECORD_KEY_COLUMNS, "day"], ["record_data", "is_live"]
    )
    intervals = states.withColumn(
        "next_day",
        lead("day").over(Window.partitionBy(*TABLE_RECORD_KEY_COLUMNS).orderBy("day")),
    )
    return extract_typed_fields(
        intervals.filter("is_live"),
        INVENTORY.fields_of("quantity_on_hand", "cost_with_excise"),
    )


def group_lots(
    base_inventory: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Group stock units into lots: connected components linked by shared batches and invoice lines.

    Batches and invoice lines are the nodes, and each unit is an edge between its batch and invoice line.
    This avoids a self-join on units: a batch of any size adds only one distinct edge per invoice line.
    """
    batch_node, invoice_line_node, unit_node = (
        concat(lit(prefix), column)
        for prefix, column in (
            ("b", "batch_id"),
            ("i", "invoice_line_id"),
            ("u", "inventory_id"),
        )
    )
    edges = base_inventory.select(
        *alias_columns(graph="store_id", a=batch_node, b=invoice_line_node)
    ).dropna()
    components = connected_components(edges, max_task_edges).withColumnRenamed(
        "graph", "store_id"
    )
    units_with_node = base_inventory.withColumn(
        "node", coalesce(batch_node, invoice_line_node, unit_node)
    )
    units_with_lot = units_with_node.join(
        components, ["store_id", "node"], "left"
    ).withColumn("lot", coalesce("component", "node"))
    members = materialize(
        units_with_lot.select("store_id", "inventory_id", "quantity_on_hand", "lot"),
        "lot-members",
    )
    aggregations = alias_columns(
        lot_id=F.min("inventory_id"),
        lot_units=count("*"),
        lot_quantity=F.sum("quantity_on_hand"),
    )
    lots = aggregate_by_key(members, ["store_id", "lot"], *aggregations)
    return members.join(lots, ["store_id", "lot"]).drop("lot", "quantity_on_hand")


def inventory_daily_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild each store's end-of-day stock and its value from the change log."""
    return daily_stock(read_staging(spark, source_dir))


def cost_lot_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the current stock units into lots, to scope a cost correction or a recall."""
    return group_lots(
        **derive_tables_from_dir(
            spark, source_dir, "base_inventory", reused=["base_inventory"]
        )
    )
