"""Data quality rules that consumers can rely on for every row of a stored table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    isnull,
    sort_array,
    when,
)

from cdcmart.functions.columns import any_of
from cdcmart.models.catalog import MODELS
from cdcmart.operators.rows import parse_schema, repeated_keys

# Maximum number of invalid rows shown in an error message.
MAX_ERROR_ROWS = 5

VISIT_TYPES = ("new", "returning", "walk_in")


class TableValidationError(ValueError):
    """Raised when a table violates its declared schema, key constraint or row-level rules."""


@dataclass(frozen=True)
class Rule:
    """A named constraint on one column. The `rejects` predicate is true for values that violate it."""

    column: str
    name: str
    rejects: Callable[[Column], Column]

    def is_broken(self) -> Column:
        return self.rejects(col(self.column))


def not_null(*columns: str) -> list[Rule]:
    return [Rule(column, "not_null", isnull) for column in columns]


def non_negative(*columns: str) -> list[Rule]:
    return [Rule(column, "non_negative", lambda value: value < 0) for column in columns]


VISIT_TYPE_RULE = Rule(
    "customer_visit_type", "accepted_values", lambda value: ~value.isin(*VISIT_TYPES)
)

# Hourly report columns that downstream consumers depend on.
REQUIRED_REPORT_COLUMNS = (
    *("synth_key", "org_id", "store_id", "analytics_id", "hour_close"),
    *("ticket_type", "revenue_source", "customer_type", "is_sample", "is_promo"),
    *("customer_count", "ticket_count", "gross_sales", "net_sales"),
)

# By default, a table's key columns must be non-null. The entries below override that default.
ROW_RULES = {name: not_null(*model.keys) for name, model in MODELS.items()} | {
    "customer_first_tx": [*not_null("store_id", "ticket_id"), VISIT_TYPE_RULE],
    "hourly_sales": [
        *not_null(*REQUIRED_REPORT_COLUMNS, "customer_visit_type"),
        VISIT_TYPE_RULE,
        *non_negative("customer_count", "ticket_count"),
    ],
}


def validate_schema(name: str, rows: DataFrame) -> None:
    """Raise unless the column names and types of `rows` exactly match the table's declared schema."""
    expected = {
        (field.name, field.dataType.simpleString())
        for field in parse_schema(MODELS[name].schema)
    }
    actual = set(rows.dtypes)
    if actual != expected:
        raise TableValidationError(
            f"{name} lacks {sorted(expected - actual)} and has undeclared {sorted(actual - expected)}"
        )


def validate(name: str, rows: DataFrame, strict: bool = False) -> DataFrame:
    """Return the key and `failed_columns` of each row that violates the table's rules.

    Column names are lowercased first. A schema mismatch always raises; with `strict`, so does any invalid row.
    """
    rows = rows.toDF(*(column.lower() for column in rows.columns))
    validate_schema(name, rows)
    rules = ROW_RULES[name]
    failed_column_names = array(
        *(when(rule.is_broken(), rule.column) for rule in rules)
    )
    failed_columns = array_join(
        sort_array(array_distinct(failed_column_names)), ","
    ).alias("failed_columns")
    violations_df = rows.filter(any_of(rule.is_broken() for rule in rules)).select(
        *MODELS[name].keys, failed_columns
    )
    if strict:
        _raise_on_violations(violations_df, f"{name} has rows that break its rules")
    return violations_df


def require_valid_rows(name: str, rows: DataFrame) -> None:
    """Raise if any row is invalid. Use as a `Warehouse` audit to block publishing the table."""
    validate(name, rows, strict=True)


def validate_unique_keys(name: str, rows: DataFrame) -> None:
    """Raise on duplicate merge keys. Use as a `Warehouse` audit to block publishing the table."""
    _raise_on_violations(
        repeated_keys(rows, MODELS[name].keys), f"{name} has repeated keys"
    )


def _raise_on_violations(violations_df: DataFrame, message: str) -> None:
    sample = violations_df.take(MAX_ERROR_ROWS + 1)
    if sample:
        lines = [str(row.asDict()) for row in sample[:MAX_ERROR_ROWS]] + [
            "and more"
        ] * (len(sample) - MAX_ERROR_ROWS)
        raise TableValidationError("\n  ".join([f"{message}:", *lines]))
