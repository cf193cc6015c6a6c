"""Compute warehouse tables directly from the sources, for jobs that do not need a persisted warehouse."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cdcmart.models import totals
from cdcmart.models.catalog import MODELS, Model
from cdcmart.plans.ordering import run_in_dependency_order
from cdcmart.sinks.scratch import materialize
from cdcmart.sources.feed import Sources

# Tables with one row per (line, header) pair.
_LINE_GRAIN_TABLES = {"ticketline_sales", "ticketline_taxes", "invoice_line"}


def derive_tables(
    sources: Sources, *names: str, reused: Iterable[str] = (), **precomputed: DataFrame
) -> dict[str, DataFrame]:
    """Compute the named tables, with the same results as a full build.

    A table with one consumer is inlined into that consumer's plan, so Catalyst prunes its columns and reuses
    its partitioning. A table with multiple consumers, or listed in `reused`, is materialized once.
    Tables passed in `precomputed` are used as is.
    """
    models = _resolve_models(names)
    consumer_counts = Counter(
        [*names, *reused, *(name for model in models.values() for name in model.inputs)]
    )
    for model in models.values():
        if "base_inventory" in model.inputs:
            # The sale lines are scanned twice: once for sold stock units and once for unsold ones.
            consumer_counts.update(
                {
                    "ticketline_sales",
                    "base_pos_ticketline",
                    "base_pos_ticket",
                }.intersection(model.inputs)
            )
    tables = sources.by_name()

    def build_table(name: str) -> None:
        df = precomputed[name] if name in precomputed else models[name].compute(tables)
        tables[name] = materialize(df, name) if consumer_counts[name] > 1 else df

    run_in_dependency_order(sources.spark, models, build_table)
    return {name: tables[name] for name in names}


def _resolve_models(names: Sequence[str]) -> dict[str, Model]:
    """Return the models needed for the named tables. Aggregates bypass line-grain tables that were not requested."""
    if _LINE_GRAIN_TABLES.isdisjoint(names):
        direct_builders = (
            totals.ticket_sales,
            totals.ticketline_tax_totals,
            totals.invoice_fact,
        )
        build_overrides = {builder.__name__: builder for builder in direct_builders}
    else:
        build_overrides = (
            {}
            if "invoice_line" in names
            else {"invoice_fact": totals.invoice_fact_of_sales}
        )
    models = {}
    required_tables = {MODELS[name].name for name in names}
    for name, model in reversed(MODELS.items()):
        if name in required_tables:
            models[name] = replace(model, build=build_overrides.get(name, model.build))
            required_tables.update(models[name].inputs)
    return models


def derive_table(sources: Sources, name: str, **precomputed: DataFrame) -> DataFrame:
    """Compute a single table with `derive_tables`."""
    return derive_tables(sources, name, **precomputed)[name]


def derive_tables_from_dir(
    spark: SparkSession, source_dir: str, *names: str, reused: Iterable[str] = ()
) -> dict[str, DataFrame]:
    """Run `derive_tables` on the sources in `source_dir`."""
    return derive_tables(Sources.open(spark, source_dir), *names, reused=reused)
