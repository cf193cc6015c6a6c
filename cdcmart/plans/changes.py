"""Exact incremental refreshes that apply every input change to silver and gold, however old the affected rows.

Each table records the input versions it was built from. A refresh reads the rows added to and removed from
those inputs since then, traces them through the model's joins to the affected keys, and recomputes only
those keys. The metadata is committed with the data, so a refresh can be safely restarted at any point.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from cdcmart.functions.columns import any_of
from cdcmart.models.catalog import Model
from cdcmart.models.lineage import LINEAGES, Join, Lineage
from cdcmart.operators.joins import aggregate_by_key
from cdcmart.operators.rows import find_differing_rows, union_all
from cdcmart.operators.selections import KeySelection
from cdcmart.plans.inputs import read_inputs_for_keys, read_full_inputs
from cdcmart.sinks.scratch import materialized
from cdcmart.sinks.table import Table
from cdcmart.sinks.versions import FileSet
from cdcmart.sinks.writes import WriteResult, replace_all, replace_where

# Maximum number of table versions to process incrementally. Beyond this, a full rebuild is cheaper.
MAX_VERSIONS_BEHIND = 32


def rebuild(
    table: Table, model: Model, input_tables: Mapping[str, Table]
) -> WriteResult:
    """Recompute a silver or gold table from `input_tables` and overwrite it."""
    return replace_all(
        table,
        model.compute(read_full_inputs(input_tables)),
        _get_input_version_metadata(input_tables),
    )


def refresh_incrementally(
    table: Table, model: Model, input_tables: Mapping[str, Table]
) -> WriteResult:
    """Incrementally update a silver or gold table to match a full rebuild from `input_tables`.

    Keys written by scoped runs since the last exact refresh are also recomputed. Falls back to a rebuild if there
    was no exact refresh, if it is too many versions behind, or if the schema of the table or an input has changed.
    """
    if table.version.notes == _get_input_version_metadata(input_tables):
        return WriteResult("delete_insert", table, table, FileSet())
    baseline = table.at(table.version.notes.get("exact_at", table.number))
    baseline_versions = baseline.version.notes.get("built_from", {})
    changes = _ChangeSet(
        {**input_tables, model.name: table},
        baseline_versions | {model.name: baseline.number},
    )
    if not changes.can_be_followed():
        return rebuild(table, model, input_tables)
    with materialized(
        changes.affected_keys(model.name, LINEAGES[model.name]), model.name
    ) as keys_df:
        recomputed_df = model.compute(
            read_inputs_for_keys(model.name, input_tables, KeySelection(keys_df))
        )
        return replace_where(
            table,
            recomputed_df,
            KeySelection(keys_df),
            _get_input_version_metadata(input_tables),
        )


def get_scoped_write_metadata(table: Table) -> dict:
    """Return commit metadata that points a later refresh to the last exactly refreshed version."""
    return (
        {"exact_at": table.version.notes.get("exact_at", table.number)}
        if table.exists
        else {}
    )


def _get_input_version_metadata(input_tables: Mapping[str, Table]) -> dict:
    return {"built_from": {name: table.number for name, table in input_tables.items()}}


@dataclass(frozen=True)
class _ChangeSet:
    """Changes to a model's table and inputs (`stored`) relative to their baseline versions (`since`)."""

    stored: Mapping[str, Table]
    since: Mapping[str, int]

    def can_be_followed(self) -> bool:
        """Return whether every table has a known, recent baseline version with the same schema."""
        return self.since.keys() == self.stored.keys() and all(
            table.number - self.since[name] <= MAX_VERSIONS_BEHIND
            and table.version.columns == table.at(self.since[name]).version.columns
            for name, table in self.stored.items()
        )

    def affected_keys(self, name: str, lineage: Lineage) -> DataFrame:
        """Return the keys whose rows in table `name` may be stale because of these changes."""
        affected_dfs = [
            self._changed(lineage.source, "*"),
            *self._reached(lineage.source, lineage.joins, lineage.columns),
        ]
        key_dfs = [lineage.with_key(df) for df in affected_dfs]
        if self.stored[name].number != self.since[name]:
            key_dfs.append(self._changed(name, "*"))
        return union_all(df.select(*lineage.columns) for df in key_dfs).distinct()

    def _changed(self, name: str, *columns: str) -> DataFrame:
        """Return the old and new values of `columns` wherever they changed."""
        removed_df, added_df = self.stored[name].read_changes(self.since[name])
        return find_differing_rows(
            removed_df.select(*columns), added_df.select(*columns)
        )

    def _reached(
        self, parent_name: str, joins: Iterable[Join], required_columns: Sequence[str]
    ) -> list[DataFrame]:
        """Return parent rows that join directly or transitively to a changed row, with at least `required_columns`."""
        key_dfs_by_columns = defaultdict(list)
        for join in joins:
            changed_df = self._changed(join.table, *join.columns, *join.reads)
            for df in (
                changed_df,
                *self._reached(join.table, join.joins, join.columns),
            ):
                key_dfs_by_columns[join.parent_columns].append(
                    df.select(*join.columns).toDF(*join.parent_columns)
                )
        return [
            (
                union_all(key_dfs)
                if columns == required_columns
                else self._rows_with(parent_name, union_all(key_dfs))
            )
            for columns, key_dfs in key_dfs_by_columns.items()
        ]

    def _rows_with(self, name: str, keys_df: DataFrame) -> DataFrame:
        # Null keys never match. Dropping them lets the prefilter and the join share one subplan, which runs once.
        keys_df = keys_df.filter(~any_of(map(isnull, keys_df.columns)))
        return (
            self.stored[name]
            .read_around(keys_df)
            .join(
                aggregate_by_key(keys_df, keys_df.columns), keys_df.columns, "left_semi"
            )
        )
