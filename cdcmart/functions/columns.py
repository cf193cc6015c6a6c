"""Helpers for building column expressions and column lists."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(**expressions: ColumnOrName) -> list[Column]:
    """Alias each expression to its keyword name."""
    return [as_column(value).alias(name) for name, value in expressions.items()]


def coalesce_zero(value: ColumnOrName) -> Column:
    """Return `value`, replacing null with 0."""
    return coalesce(value, lit(0))


def is_true(condition: ColumnOrName) -> Column:
    """Return `condition`, treating null as false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[ColumnOrName]) -> Column:
    """Combine `conditions` with logical OR."""
    return reduce(or_, map(as_column, conditions))


def look_up(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up `key` in a small mapping, returning null if there is no match."""
    key = as_column(key)
    return coalesce(
        *(when(key == map_key, value) for map_key, value in mapping.items())
    )


def explode_rows(*rows: Mapping[str, ColumnOrName]) -> Column:
    """Return a generator column that explodes each input row into `rows`, which must share the same schema."""
    return inline(array(*(struct(*alias_columns(**row)) for row in rows)))


def sum_columns(*columns: str, **expressions: ColumnOrName) -> list[Column]:
    """Sum each column, keeping its name, and each expression, aliased to its keyword name."""
    return [
        F.sum(value).alias(name)
        for name, value in ({name: name for name in columns} | expressions).items()
    ]


def sum_columns_or_zero(*columns: str, **expressions: ColumnOrName) -> list[Column]:
    """Like `sum_columns`, but return 0 for groups with no non-null values."""
    return [
        coalesce_zero(F.sum(value)).alias(name)
        for name, value in ({name: name for name in columns} | expressions).items()
    ]
