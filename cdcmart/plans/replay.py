"""Build new warehouses from the sources for replaying runs."""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from datetime import datetime

from pyspark.sql.functions import col, lit

from cdcmart.functions.timestamps import timestamp_literal
from cdcmart.models.catalog import MODELS
from cdcmart.plans.derive import derive_table
from cdcmart.plans.runner import run
from cdcmart.plans.warehouse import Warehouse
from cdcmart.sinks.layout import Layout
from cdcmart.sinks.scratch import new_scratch_path
from cdcmart.sinks.table import Table
from cdcmart.sinks.writes import replace_all
from cdcmart.sources.feed import LOG_COMPRESSION, Sources, StoredChangeLog
from cdcmart.sources.landing import load_deliveries


def run_initial_load(
    sources: Sources, tables: Iterable[str] = tuple(MODELS), layout: Layout = Layout()
) -> Warehouse:
    """Create a new warehouse and run a full load."""
    warehouse = replace(Warehouse.fresh(sources.spark), layout=layout)
    run(warehouse, sources, "full", tables)
    return warehouse


def build_warehouse_as_of(
    sources: Sources, cutoff: datetime, tables: Iterable[str] = tuple(MODELS)
) -> Warehouse:
    """Create a new warehouse and run a full load of the source data available before `cutoff`."""
    return run_initial_load(sources.before(cutoff), tables)


def replay_through_loader(
    sources: Sources, *cutoffs: datetime, layout: Layout = Layout()
) -> Iterator[Sources]:
    """Load events in one batch per cutoff plus a final batch for the rest, yielding the sources after each load."""
    spark = sources.spark
    pending_events = sources.pos_staging
    landing_dir = new_scratch_path(spark, "landing")
    source_dir = new_scratch_path(spark, "loaded")
    for batch_index, cutoff in enumerate([*cutoffs, None]):
        in_batch = col("load_date") < timestamp_literal(cutoff) if cutoff else lit(True)
        pending_events.filter(in_batch).write.parquet(
            f"{landing_dir}/{batch_index}", compression=LOG_COMPRESSION
        )
        pending_events = pending_events.filter(~in_batch)
        staging_df = load_deliveries(
            spark,
            landing_dir,
            source_dir,
            file_format="parquet",
            rows_per_file=layout.rows_per_file,
        )
        snapshot = sources.before(cutoff) if cutoff else sources
        yield replace(
            snapshot,
            pos_staging=staging_df,
            log=StoredChangeLog.open(spark, source_dir),
        )


def write_standalone_table(sources: Sources, name: str) -> Table:
    """Write a single table to a new warehouse without its upstream tables."""
    return replace_all(
        Warehouse.fresh(sources.spark).table(name), derive_table(sources, name)
    ).after
