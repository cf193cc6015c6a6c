"""Catch-up refreshes that match a full rebuild while processing only changed data."""

from collections.abc import Iterable

from cdcmart.models.catalog import MODELS, with_upstream
from cdcmart.models.lineage import LINEAGES
from cdcmart.plans.changes import refresh_incrementally
from cdcmart.plans.ordering import run_in_dependency_order
from cdcmart.plans.runner import run
from cdcmart.plans.strategies import RunOptions
from cdcmart.plans.warehouse import Warehouse
from cdcmart.sinks.upkeep import compact_if_due
from cdcmart.sources.feed import Sources


def catch_up(
    warehouse: Warehouse, sources: Sources, tables: Iterable[str] = tuple(MODELS)
) -> None:
    """Apply all new changes, and any that earlier runs skipped, to `tables` and their upstream tables."""
    required_tables = set(with_upstream(tables))
    run(
        warehouse,
        sources,
        "full",
        required_tables - set(LINEAGES),
        RunOptions(apply_deletes=True),
    )
    run_in_dependency_order(
        warehouse.spark,
        required_tables & set(LINEAGES),
        lambda name: refresh(warehouse, name),
    )


def refresh(warehouse: Warehouse, name: str) -> None:
    """Refresh a silver or gold table to match a full rebuild from its stored inputs, then compact it if due."""
    compact_if_due(
        refresh_incrementally(
            warehouse.table(name), MODELS[name], warehouse.inputs_of(name)
        ).after
    )
