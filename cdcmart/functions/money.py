"""Exact arithmetic on monetary amounts with up to eight decimal places.

When a result's precision could exceed 38 digits, Spark reduces its scale and rounds. These functions cast
their operands to a lower precision instead, so they either return an exact decimal(38,8) or fail the job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, pmod, when

from cdcmart.functions.columns import ColumnOrName, as_column

TOTAL_DECIMAL_TYPE = "decimal(28,4)"
EXACT_DECIMAL_TYPE = "decimal(38,8)"


def add_amounts(left: ColumnOrName, right: ColumnOrName) -> Column:
    return _cast_with_headroom(left) + _cast_with_headroom(right)


def subtract_amounts(left: ColumnOrName, right: ColumnOrName) -> Column:
    return _cast_with_headroom(left) - _cast_with_headroom(right)


def multiply_amount(amount: ColumnOrName, count: Column) -> Column:
    """Multiply `amount` by `count`, splitting it into integer and fractional parts to avoid precision loss."""
    amount = _cast_with_headroom(amount)
    multiplier = count.cast("decimal(19,0)")
    product = add_amounts(floor(amount) * multiplier, pmod(amount, lit(1)) * multiplier)
    return when(count == 1, amount.cast(EXACT_DECIMAL_TYPE)).otherwise(product)


def _cast_with_headroom(amount: ColumnOrName) -> Column:
    return as_column(amount).cast("decimal(37,8)")
