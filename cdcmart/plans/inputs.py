"""Pruned reads of a model's input tables, for recomputing a subset of its output."""

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from cdcmart.models.lineage import LINEAGES, Join, Lineage
from cdcmart.operators.selections import DateRangeSelection, KeySelection
from cdcmart.sinks.table import Table


def read_full_inputs(input_tables: Mapping[str, Table]) -> dict[str, DataFrame]:
    """Read every input table in full."""
    return {name: table.read() for name, table in input_tables.items()}


def read_inputs_for_days(
    name: str, input_tables: Mapping[str, Table], date_range: DateRangeSelection
) -> dict[str, DataFrame]:
    """Read the inputs needed to compute table `name` for `date_range`. Callers must drop output outside the range.

    An aggregate takes the latest `process_date` of its source rows. It can only fall in the range if one of those
    rows does, but computing it then requires all of them, regardless of age.
    """
    lineage = LINEAGES[name]
    source_table = input_tables[lineage.source]
    by_close_date = date_range.time == lineage.key
    source_df = source_table.read(
        replace(date_range, time="date_close" if by_close_date else "process_date")
    )
    if lineage.is_total and not by_close_date:
        source_df = _prefilter_source(
            lineage, source_table, lineage.with_key(source_df).select(*lineage.columns)
        )
    return {
        lineage.source: source_df,
        **_read_join_inputs(source_df, lineage.joins, input_tables),
    }


def read_inputs_for_keys(
    name: str, input_tables: Mapping[str, Table], selection: KeySelection
) -> dict[str, DataFrame]:
    """Read the inputs that produce exactly the rows of table `name` with the selected lineage keys."""
    lineage = LINEAGES[name]
    source_df = selection.inside(
        _prefilter_source(lineage, input_tables[lineage.source], selection.keys)
    )
    # If the keys include every join column, use them to filter the joined tables and avoid a second source scan.
    keys_cover_joins = all(
        set(join.parent_columns) <= set(selection.keys.columns)
        for join in lineage.joins
    )
    return {
        lineage.source: source_df,
        **_read_join_inputs(
            selection.keys if keys_cover_joins else source_df,
            lineage.joins,
            input_tables,
        ),
    }


def _prefilter_source(
    lineage: Lineage, source_table: Table, keys_df: DataFrame
) -> DataFrame:
    """Return a superset of the source rows with the given lineage keys. Any extra key includes all of its rows."""
    return source_table.around(lineage.with_key(source_table.read()), keys_df)


def _read_join_inputs(
    parent_df: DataFrame, joins: Iterable[Join], input_tables: Mapping[str, Table]
) -> dict[str, DataFrame]:
    """Recursively read each joined table, prefiltered to a superset of the rows that join to `parent_df`."""
    join_inputs = {}
    for join in joins:
        df = input_tables[join.table].read_around(
            parent_df.select(*join.parent_columns).toDF(*join.columns)
        )
        join_inputs |= {
            join.table: df,
            **_read_join_inputs(df, join.joins, input_tables),
        }
    return join_inputs
