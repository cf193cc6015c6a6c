"""Run the warehouse pipeline for a single scope.

All writes are idempotent, so an interrupted run can be completed by rerunning it.
"""

import logging
import time
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from cdcmart.functions.columns import alias_columns
from cdcmart.models.catalog import MODELS, Model, with_upstream
from cdcmart.operators.rows import repeated_keys, union_all
from cdcmart.operators.selections import StoreSelection, Selection, get_store_selection
from cdcmart.plans.ordering import run_in_dependency_order
from cdcmart.plans.scope import Scope, resolve_scope_key
from cdcmart.plans.strategies import RunOptions, ScopedWriter
from cdcmart.plans.warehouse import Warehouse
from cdcmart.sinks.table import WriteConflictError
from cdcmart.sinks.upkeep import compact_if_due
from cdcmart.sinks.versions import FileSet, Version
from cdcmart.sinks.writes import WriteResult
from cdcmart.sources.feed import Sources

log = logging.getLogger(__name__)

# Maximum number of retries when a table write conflicts with a concurrent run's commit.
MAX_RETRIES = 8


@dataclass(frozen=True)
class RunResult:
    """Result of a completed run: its ID in the run log and the write result for each table."""

    run_id: str
    writes: dict[str, WriteResult]


def run(
    warehouse: Warehouse,
    sources: Sources,
    scope: str | Scope,
    tables: Iterable[str] = tuple(MODELS),
    options: RunOptions = RunOptions(),
    time_zone: str | None = None,
    resume: bool = False,
) -> RunResult:
    """Update `tables` for a scope key and log the run. An invalid key fails before any write.

    If `time_zone` is set, `incr` or `daily` without a date resolves to the current date in that zone.

    If `resume` is set, tables already committed by an interrupted run are skipped and only the rest are written.
    Changes that have since arrived for the skipped tables are deferred to the next run.

    An organisation's stores are read from the stored dimension when the run starts. If an organisation run is
    interrupted after moving a store out of the organisation, that store needs a separate repair run.
    """
    scope = (
        scope
        if isinstance(scope, Scope)
        else Scope.of(resolve_scope_key(scope, time_zone, datetime.now(UTC)))
    )
    writer = ScopedWriter(
        warehouse, sources, scope, _resolve_store_selection(scope, warehouse), options
    )
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    tables, log_entries = tuple(tables), {}
    committed_writes = (
        _get_resumable_writes(warehouse, scope, options) if resume else {}
    )

    def write_and_log(writer: ScopedWriter, name: str) -> WriteResult:
        start = time.monotonic()
        write = committed_writes.get(name) or _write_with_retries(writer, MODELS[name])
        log_entries[name] = _build_log_entry(
            scope, options, MODELS[name], write, time.monotonic() - start
        )
        log.info("%s: %s", name, log_entries[name])
        return write

    try:
        with writer.sharing_log(
            set(tables) - committed_writes.keys()
        ) as shared_log_writer:
            writes = run_in_dependency_order(
                warehouse.spark, tables, partial(write_and_log, shared_log_writer)
            )
    except Exception:
        warehouse.log_run(run_id, log_entries.values(), finished=False)
        raise
    for name, count in _count_duplicate_keys(writes).items():
        log.warning(
            "%s: %d merge keys came more than once; all their rows were kept",
            name,
            count,
        )
        log_entries[name]["repeated_keys"] = count
    warehouse.log_run(run_id, log_entries.values(), finished=True)
    run_in_dependency_order(
        warehouse.spark, writes, lambda name: compact_if_due(writes[name].after)
    )
    return RunResult(run_id, writes)


def _resolve_store_selection(scope: Scope, warehouse: Warehouse) -> Selection | None:
    if scope.kind == "store":
        return StoreSelection(scope.store_ids)
    if scope.kind == "org":
        return get_store_selection(
            warehouse.read("tenant_stores").filter(col("org_id") == scope.org_id)
        )
    return None


def _get_resumable_writes(
    warehouse: Warehouse, scope: Scope, options: RunOptions
) -> dict[str, WriteResult]:
    """Return the writes of the last logged run if it did not finish and had the same scope and options.

    A write is reusable only if neither its table nor any upstream table has been written since.
    """
    writes = {}
    for entry in warehouse.last_run():
        if (
            entry["run_finished"]
            or entry["scope_key"] != scope.key
            or entry.get("options") != asdict(options)
        ):
            return {}
        name, (version_before, version_after) = entry["table_name"], entry["versions"]
        table = warehouse.table(name)
        if table.number == version_after:
            table_before = (
                table.at(version_before)
                if version_before
                else replace(table, number=0, version=Version())
            )
            staged_files = (
                table.version.added if version_after > version_before else FileSet()
            )
            writes[name] = WriteResult(
                entry["strategy"],
                table_before,
                table,
                staged_files,
                entry["rows_staged"] - staged_files.rows,
            )
    return {
        name: write
        for name, write in writes.items()
        if set(with_upstream([name])) <= writes.keys()
    }


def _write_with_retries(writer: ScopedWriter, model: Model) -> WriteResult:
    for _ in range(MAX_RETRIES):
        try:
            return writer.write(model)
        except WriteConflictError as conflict:
            log.info("starting over: %s", conflict)
    return writer.write(model)


def _count_duplicate_keys(writes: dict[str, WriteResult]) -> dict[str, int]:
    """Count duplicate merge keys in each table's incoming rows. Only silver-layer joins can produce duplicates."""

    def select_incoming_keys(name: str) -> DataFrame:
        merge_key = array(*(col(column).cast("string") for column in MODELS[name].keys))
        return (
            writes[name]
            .incoming()
            .select(*alias_columns(name=lit(name), key=merge_key))
        )

    merged_tables = [
        name
        for name, write in writes.items()
        if MODELS[name].layer == "silver" and write.strategy == "merge"
    ]
    if not merged_tables:
        return {}
    duplicates_df = repeated_keys(
        union_all(map(select_incoming_keys, merged_tables)), ["name", "key"]
    )
    return dict(duplicates_df.groupBy("name").count().collect())


def _build_log_entry(
    scope: Scope,
    options: RunOptions,
    model: Model,
    write: WriteResult,
    elapsed_seconds: float,
) -> dict:
    return {
        "scope_key": scope.key,
        "layer": model.layer,
        "table_name": model.name,
        "strategy": write.strategy,
        "rows_before": write.before.row_count,
        "rows_staged": write.rows_staged,
        "rows_removed": write.rows_removed,
        "rows_after": write.after.row_count,
        "repeated_keys": 0 if write.strategy == "merge" else None,
        "seconds": elapsed_seconds,
        "options": asdict(options),
        "versions": [write.before.number, write.after.number],
    }
