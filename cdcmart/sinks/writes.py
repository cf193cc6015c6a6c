"""Table write strategies: merge, selective overwrite, full overwrite and append.

Incoming rows are computed and written once, and the staged files are committed as is. Replaced rows get
tombstones, so a few corrections to historical dates do not force a rewrite of all data for those dates.
Every write creates the table if it is missing and evolves its schema to the incoming columns, matched by name.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cdcmart.operators.joins import aggregate_by_key
from cdcmart.operators.selections import DateRangeSelection, Selection, KeySelection
from cdcmart.sinks.table import Table, get_row_positions
from cdcmart.sinks.versions import FileSet, Version


@dataclass(frozen=True)
class WriteResult:
    """The outcome of a write. `after` is `before` if the write was a no-op.

    `unchanged` counts incoming rows skipped as identical to existing ones. They count as both staged and removed.
    """

    strategy: str
    before: Table
    after: Table
    staged: FileSet
    unchanged: int = 0

    @property
    def rows_staged(self) -> int:
        return self.staged.rows + self.unchanged

    @property
    def rows_removed(self) -> int:
        return self.before.row_count + self.rows_staged - self.after.row_count

    def incoming(self) -> DataFrame:
        """Read the rows added by this write from its staged files."""
        return self.after.read_paths(self.staged.paths)


def merge(
    table: Table,
    df: DataFrame,
    key_columns: Sequence[str],
    notes: dict | None = None,
    within: DateRangeSelection | None = None,
) -> WriteResult:
    """Upsert `df`, replacing all existing rows for each incoming key with all its new rows. Null keys match.

    If a key column is a date or timestamp, `within` can give a date range covering all incoming rows, and only
    that range is scanned for matches. Empty input is a no-op if the table exists and its schema is unchanged.
    """
    if not key_columns:
        raise ValueError(f"a merge into {table.folder.path} needs key columns")
    draft = _stage_draft(table, df, notes)
    if (
        table.exists
        and not draft.row_count
        and draft.version.columns == table.version.columns
    ):
        return WriteResult("merge", table, table, FileSet())
    keys_df = draft.read_paths(draft.version.added.paths).select(*key_columns)
    key_selection = KeySelection(
        keys_df if draft.is_small else aggregate_by_key(keys_df, key_columns)
    )
    return _publish(
        "merge", table, _with_retained_rows(draft, table, key_selection, within)
    )


def replace_where(
    table: Table, df: DataFrame, selection: Selection, notes: dict | None = None
) -> WriteResult:
    """Overwrite the rows in `selection` with `df`, whose rows must fall within it. Empty input only deletes."""
    return _publish(
        "delete_insert",
        table,
        _with_retained_rows(_stage_draft(table, df, notes), table, selection),
    )


def replace_all(table: Table, df: DataFrame, notes: dict | None = None) -> WriteResult:
    """Overwrite the whole table with `df`."""
    return _publish(
        "truncate_insert",
        table,
        _stage_draft(table, df, notes).draft(replaced_all=True),
    )


def append(table: Table, df: DataFrame, notes: dict | None = None) -> WriteResult:
    """Append `df`, keeping all existing rows."""
    return _publish(
        "append", table, _with_retained_rows(_stage_draft(table, df, notes), table)
    )


def _stage_draft(table: Table, df: DataFrame, notes: dict | None) -> Table:
    """Stage `df` and return a draft of the table containing only its rows."""
    columns = {name.lower(): data_type for name, data_type in df.dtypes}
    staged_files = table.stage(df.toDF(*columns))
    return replace(
        table,
        version=Version(
            columns, content=staged_files, added=staged_files, notes=notes or {}
        ),
    )


def _publish(strategy: str, before: Table, draft: Table) -> WriteResult:
    return WriteResult(strategy, before, draft.publish(), draft.version.added)


def _with_retained_rows(
    draft: Table,
    existing: Table,
    to_delete: Selection | None = None,
    within: DateRangeSelection | None = None,
) -> Table:
    """Return `draft` combined with the rows of `existing` that do not match `to_delete`."""
    if not existing.row_count:
        return draft
    evolved = _evolve_schema(existing, draft.version.columns)
    new_tombstones = (
        evolved.stage_tombstones(
            get_row_positions(evolved.read_part(to_delete, within))
        )
        if to_delete
        else FileSet()
    )
    return draft.draft(
        content=evolved.version.content + draft.version.content,
        tombstones=evolved.version.tombstones + new_tombstones,
        removed=new_tombstones,
        replaced_all=existing.version.columns != draft.version.columns,
        retired_columns=evolved.version.retired_columns,
    )


def _evolve_schema(table: Table, columns: dict[str, str]) -> Table:
    """Evolve the schema to `columns`, rewriting files only if a type changes or a dropped column is re-added."""
    version = table.version
    types_match = all(
        version.columns.get(name, data_type) == data_type
        for name, data_type in columns.items()
    )
    if types_match and columns.keys().isdisjoint(version.retired_columns):
        dropped_columns = sorted(
            {*version.retired_columns, *version.columns} - columns.keys()
        )
        return table.draft(columns=columns, retired_columns=dropped_columns)
    column_exprs = {
        name: col(name) if name in version.columns else lit(None) for name in columns
    }
    cast_df = table.read().select(
        *(expr.cast(columns[name]).alias(name) for name, expr in column_exprs.items())
    )
    return replace(table, version=Version(columns, table.stage(cast_df)))
