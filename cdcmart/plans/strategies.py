"""Table write strategies by scope and layer.

    scope         bronze                                      silver and gold
    incr, daily   merge records changed since the watermark   merge the rows in the window
    range         merge the events in the window              merge the rows in the window
    store, org    replace the stores' rows                    replace the stores' rows
    full          merge records changed since the watermark   replace all rows
    lookback      merge records changed since the watermark   merge the rows changed in the table's lookback window

A bronze write that may skip a change records `exact_before`, the load time before which no change was skipped.
A run that applies deletes starts from that time instead of from the watermark.
"""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, to_date

from cdcmart.functions.columns import look_up
from cdcmart.functions.timestamps import timestamp_literal
from cdcmart.models.bronze import STATE_COLUMNS
from cdcmart.models.catalog import BASE_TABLES, Model, get_base_table_events
from cdcmart.operators.events import (
    RECORD_KEY_COLUMNS,
    TABLE_RECORD_KEY_COLUMNS,
    get_latest_events,
    get_latest_events_sorted,
    get_latest_for_affected_keys,
)
from cdcmart.operators.joins import MIN_LOG_WORDS
from cdcmart.operators.rows import compare_by_key, conform_to_schema
from cdcmart.operators.selections import DateRangeSelection, Selection, KeySelection
from cdcmart.plans.changes import (
    refresh_incrementally,
    get_scoped_write_metadata,
    rebuild,
)
from cdcmart.plans.inputs import read_inputs_for_days, read_full_inputs
from cdcmart.plans.scope import Scope
from cdcmart.plans.warehouse import Warehouse
from cdcmart.sinks.scratch import materialized
from cdcmart.sinks.table import Table
from cdcmart.sinks.writes import WriteResult, merge, replace_all, replace_where
from cdcmart.sources.feed import Sources

# Default watermark for an empty table.
INITIAL_WATERMARK = datetime(2000, 1, 1)

# Size of the Bloom filter that holds the changed record keys of all base tables.
_SHARED_LOG_WORDS = MIN_LOG_WORDS + 2


@dataclass(frozen=True)
class RunOptions:
    """Options for stricter consistency. By default, merges never delete and a range replays only its own events.

    apply_deletes: bronze merges also remove deleted records and stores, including deletes that earlier runs
        skipped, and organisation renames propagate to all their stores.
    backfill_by_record: a range only selects the records; each gets its latest state, even from outside the range.
    replace_window: silver applies every bronze change regardless of date, and gold overwrites the whole
        window. With `apply_deletes`, the window then matches a full rebuild.
    hold_watermark: repairs and backfills do not advance the bronze watermarks. Otherwise the newer rows
        they write make the next scheduled run skip other stores' changes up to that time.
    """

    apply_deletes: bool = False
    backfill_by_record: bool = False
    replace_window: bool = False
    hold_watermark: bool = False


@dataclass(frozen=True)
class ScopedWriter:
    """Writes tables for a single scope. `stores` is set for store and organisation scopes.

    `found` caches materialized latest events, keyed by base table name and incremental start time.
    """

    warehouse: Warehouse
    sources: Sources
    scope: Scope
    stores: Selection | None
    options: RunOptions
    found: Mapping[tuple[str, datetime | None], DataFrame] = field(default_factory=dict)

    @contextmanager
    def sharing_log(self, table_names: Collection[str]) -> Iterator[Self]:
        """Yield a writer that shares one query of the raw change log across the base tables in `table_names`.

        A table falls back to its own query if a concurrent run moves its watermark.
        """
        start_times = (
            {}
            if self.sources.log
            else self._starts([name for name in BASE_TABLES if name in table_names])
        )
        if len(start_times) < 2:
            yield self
            return
        with materialized(self._states_of(start_times), "states") as latest_events:
            events_by_table = {
                name: latest_events.filter(
                    col("table_name") == BASE_TABLES[name].source_table
                )
                for name in start_times
            }
            yield replace(
                self,
                found={
                    (name, since): events_by_table[name]
                    for name, since in start_times.items()
                },
            )

    def write(self, model: Model) -> WriteResult:
        """Write one model's table.

        The target is opened before its inputs, so a committed write has read inputs at least as recent
        as the previous writer's and cannot restore stale rows.
        """
        table = self.warehouse.table(model.name)
        return (
            self._write_bronze(model, table)
            if model.layer == "bronze"
            else self._write_derived(model, table)
        )

    def _starts(self, table_names: Collection[str]) -> dict[str, datetime | None]:
        """Return the incremental start time of each base table that needs only a subset of its records."""
        if self.stores:
            return dict.fromkeys(table_names)
        if not self.scope.follows_watermark:
            return {}
        tables = {name: self.warehouse.table(name) for name in table_names}
        return {
            name: self._start(table, get_watermark(table))
            for name, table in tables.items()
            if table.row_count
        }

    def _start(self, table: Table, watermark: datetime) -> datetime:
        exact_before = (
            table.version.notes.get("exact_before")
            if self.options.apply_deletes
            else None
        )
        return datetime.fromisoformat(exact_before) if exact_before else watermark

    def _states_of(self, start_times: Mapping[str, datetime | None]) -> DataFrame:
        events = get_base_table_events(self.sources.pos_staging, start_times)
        if self.stores:
            return get_latest_events(
                self.stores.inside(events), RECORD_KEY_COLUMNS, STATE_COLUMNS
            )
        start_by_source_table = {
            BASE_TABLES[name].source_table: timestamp_literal(since)
            for name, since in start_times.items()
        }
        is_new = col("load_date") >= look_up("table_name", start_by_source_table)
        return get_latest_for_affected_keys(
            events, RECORD_KEY_COLUMNS, STATE_COLUMNS, is_new, _SHARED_LOG_WORDS
        )

    def _write_bronze(self, model: Model, table: Table) -> WriteResult:
        if self.scope.kind == "full" and not table.exists:
            return replace_all(table, self._current_rows(model))
        merge_changes = (
            self._merge_records if model.name in BASE_TABLES else self._merge_stores
        )
        watermark = get_watermark(table)
        metadata = {
            "exact_before": table.version.notes.get(
                "exact_before", watermark.isoformat()
            )
        }
        if self.scope.follows_watermark and self.options.apply_deletes:
            return merge_changes(
                model, table, since=self._start(table, watermark), metadata={}
            )
        if self.scope.follows_watermark:
            return merge_changes(model, table, since=watermark, metadata=metadata)

        if self.options.hold_watermark:
            metadata["watermark"] = watermark.isoformat()
        if self.stores is None:
            return merge_changes(model, table, since=None, metadata=metadata)
        return replace_where(
            table, self.stores.inside(self._current_rows(model)), self.stores, metadata
        )

    def _current_rows(self, model: Model) -> DataFrame:
        """Compute a bronze table's current rows for at least the stores in scope.

        When reading from the loader's log, events are already deduplicated to the latest per record.
        """
        if (model.name, None) in self.found:
            return conform_to_schema(
                BASE_TABLES[model.name].rows(self.found[model.name, None]), model.schema
            )
        feeds = self.sources.current(self.stores)
        if model.name not in BASE_TABLES:
            return model.compute(feeds)
        base_table = BASE_TABLES[model.name]
        events = base_table.events(feeds["pos_staging"])
        latest_events = (
            events
            if self.sources.log
            else get_latest_events_sorted(
                events, TABLE_RECORD_KEY_COLUMNS, STATE_COLUMNS
            )
        )
        return conform_to_schema(base_table.rows(latest_events), model.schema)

    def _merge_records(
        self, model: Model, table: Table, since: datetime | None, metadata: dict
    ) -> WriteResult:
        base_table = BASE_TABLES[model.name]
        staging = self.sources.pos_staging
        change_log = self.sources.log
        is_cached = (model.name, since) in self.found
        if is_cached:
            latest_events = self.found[model.name, since]
        elif since and change_log:
            latest_events = base_table.events(change_log.changed_since(since))
        elif since:
            latest_events = base_table.states(
                staging, touches=col("load_date") >= timestamp_literal(since)
            )
        elif self.options.backfill_by_record:
            latest_events = base_table.states(
                staging,
                touches=self.scope.window("process_date").holds(
                    to_date("process_date")
                ),
            )
        else:
            latest_events = base_table.states(
                self.sources.events_on(self.scope.window("process_date"))
            )
            # Replayed events can revert a record to an older state, regardless of their load time.
            metadata = metadata | {"exact_before": datetime.min.isoformat()}

        if not self.options.apply_deletes:
            return merge(
                table,
                conform_to_schema(base_table.rows(latest_events), model.schema),
                model.keys,
                metadata,
            )
        with (
            nullcontext(latest_events)
            if is_cached
            else materialized(latest_events, model.name)
        ) as latest_events:
            return replace_where(
                table,
                conform_to_schema(base_table.rows(latest_events), model.schema),
                KeySelection(base_table.keys(latest_events)),
                metadata,
            )

    def _merge_stores(
        self, model: Model, table: Table, since: datetime | None, metadata: dict
    ) -> WriteResult:
        stores = model.compute(self.sources.by_name())
        if self.options.apply_deletes:
            return replace_all(table, stores)
        changed_stores = (
            stores.filter(col("sync_date") >= timestamp_literal(since))
            if since
            else stores
        )
        return merge(table, changed_stores, model.keys, metadata)

    def _write_derived(self, model: Model, table: Table) -> WriteResult:
        input_tables = self.warehouse.inputs_of(model.name)
        if self.scope.kind == "full" or (
            self.scope.kind == "lookback" and not table.exists
        ):
            return rebuild(table, model, input_tables)
        if self.stores:
            df = model.compute(
                {
                    name: input_table.read_part(self.stores)
                    for name, input_table in input_tables.items()
                }
            )
            return replace_where(
                table, df, self.stores, get_scoped_write_metadata(table)
            )
        if self.options.replace_window and model.layer == "silver":
            return refresh_incrementally(table, model, input_tables)
        if model.scope_column is None:
            return merge_changed_rows(
                table, model, model.compute(read_full_inputs(input_tables))
            )
        if self.scope.kind == "lookback":
            return _merge_with_lookback(table, model, input_tables, self.scope.lookback)
        window = self.scope.window(model.scope_column)
        df = model.compute(read_inputs_for_days(model.name, input_tables, window))
        return write_window(table, model, df, window, self.options.replace_window)


def write_window(
    table: Table,
    model: Model,
    df: DataFrame,
    window: DateRangeSelection,
    replace_window: bool = False,
) -> WriteResult:
    """Write the rows of `df` that fall within `window` on the model's scope column."""
    metadata = get_scoped_write_metadata(table)
    if window.time not in model.keys:
        return merge(table, window.inside(df), model.keys, metadata)
    if replace_window:
        return replace_where(table, window.inside(df), window, metadata)
    return merge(table, window.inside(df), model.keys, metadata, within=window)


def merge_changed_rows(table: Table, model: Model, df: DataFrame) -> WriteResult:
    """Upsert a model's full output, writing only new or changed rows. The model's keys must be unique."""
    metadata = get_scoped_write_metadata(table)
    if table.version.columns != dict(df.dtypes):
        return merge(table, df, model.keys, metadata)
    with materialized(
        compare_by_key(table.read(), df, model.keys).dropna(subset="action"), model.name
    ) as changes:
        stale_count = changes.filter(isnull("new")).count()
        upserts = (
            changes.filter(isnotnull("new"))
            .select(*model.keys, "new.*")
            .select(df.columns)
        )
        result = merge(table, upserts, model.keys, metadata)
    return replace(
        result, unchanged=table.row_count - result.rows_removed - stale_count
    )


def merge_rows_since(
    table: Table, model: Model, df: DataFrame, start_time: datetime
) -> WriteResult:
    """Upsert the rows of `df` that changed at or after `start_time`."""
    recent_df = df.filter(col(model.freshness_column) >= timestamp_literal(start_time))
    return merge(table, recent_df, model.keys, get_scoped_write_metadata(table))


def get_lookback_start(table: Table, lookback: timedelta) -> datetime | None:
    """Return the table's latest freshness timestamp minus `lookback`, or None if it has no such timestamp."""
    latest_timestamp = table.newest_mark()
    return latest_timestamp - lookback if latest_timestamp else None


def get_watermark(table: Table) -> datetime:
    """Return a bronze table's watermark: its latest row's timestamp, unless pinned by a repair or backfill."""
    if "watermark" in table.version.notes:
        return datetime.fromisoformat(table.version.notes["watermark"])
    return table.newest_mark() or INITIAL_WATERMARK


def _merge_with_lookback(
    table: Table, model: Model, input_tables: dict[str, Table], lookback: timedelta
) -> WriteResult:
    start_time = get_lookback_start(table, lookback)
    if start_time is None:
        return rebuild(table, model, input_tables)
    inputs = read_inputs_for_days(
        model.name,
        input_tables,
        DateRangeSelection(model.freshness_column, start_time.date()),
    )
    return merge_rows_since(table, model, model.compute(inputs), start_time)
