"""Validate stored tables against their declared schemas and row-level rules."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from cdcmart.functions.columns import alias_columns, explode_rows
from cdcmart.models.catalog import MODELS
from cdcmart.models.rules import (
    ROW_RULES,
    TableValidationError,
    Rule,
    validate_schema,
    validate,
)
from cdcmart.operators.rows import union_all
from cdcmart.plans.ordering import concurrently
from cdcmart.plans.replay import run_initial_load, write_standalone_table
from cdcmart.plans.warehouse import Warehouse
from cdcmart.sources.feed import Sources


def count_failures(
    name: str, df: DataFrame, rules: Sequence[Rule], *group_cols: str
) -> DataFrame:
    """Count total and failing rows per rule, grouped by `group_cols`. All rules are evaluated in a single pass."""
    rule_results = explode_rows(
        *(
            {
                "column_name": lit(rule.column),
                "rule": lit(rule.name),
                "failed_count": count_if(rule.is_broken()),
            }
            for rule in rules
        )
    )
    counts_df = df.groupBy(*group_cols).agg(count("*").alias("row_count"), rule_results)
    return counts_df.select(
        lit(name).alias("table_name"),
        "column_name",
        "rule",
        *group_cols,
        "row_count",
        "failed_count"
    )


def check_row_rules(**tables: DataFrame) -> DataFrame:
    """Count the rows that violate each rule in the given tables. Raise on a schema mismatch."""
    for name, df in tables.items():
        validate_schema(name, df)
    return union_all(
        count_failures(name, df, ROW_RULES[name]) for name, df in tables.items()
    )


def row_rule_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all sixteen tables and validate the stored data against their schemas and row-level rules."""
    warehouse = run_initial_load(Sources.open(spark, source_dir))
    return check_row_rules(**{name: warehouse.read(name) for name in MODELS})


def validated_reads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all sixteen tables and report the result of reading each with validation enabled."""
    warehouse = run_initial_load(Sources.open(spark, source_dir))
    return union_all(
        concurrently(
            spark,
            *(partial(_get_validation_result, warehouse, name) for name in MODELS)
        )
    )


def _get_validation_result(warehouse: Warehouse, name: str) -> DataFrame:
    zero = lit(0).cast("bigint")
    row_count = count("*")
    try:
        df = warehouse.read(name, validate=True)
        result_cols = alias_columns(
            accepted=lit(True), bad_rows=zero, rows_delivered=row_count
        )
    except TableValidationError:
        df = validate(name, warehouse.read(name))
        result_cols = alias_columns(
            accepted=lit(False), bad_rows=row_count, rows_delivered=zero
        )
    return df.agg(lit(name).alias("table_name"), *result_cols)


def hourly_read_back_validation(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Write the hourly report, read it back, and return the rows that fail validation."""
    return validate(
        "hourly_sales",
        write_standalone_table(Sources.open(spark, source_dir), "hourly_sales").read(),
        strict,
    )
