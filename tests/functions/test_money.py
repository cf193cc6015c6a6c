from decimal import Decimal

from pyspark.sql.functions import col, lit

from cdcmart.functions.money import (
    EXACT_DECIMAL_TYPE,
    subtract_amounts,
    add_amounts,
    multiply_amount,
)


def test_arithmetic_at_max_precision_preserves_scale(spark):
    amounts = spark.createDataFrame(
        [(Decimal("1.00000001"), Decimal("0.00000002"))],
        f"a {EXACT_DECIMAL_TYPE}, b {EXACT_DECIMAL_TYPE}",
    )
    results = amounts.select(
        add_amounts("a", "b"),
        subtract_amounts("a", "b"),
        multiply_amount("a", lit(3)),
        multiply_amount("a", lit(1)),
    )
    assert [data_type for _, data_type in results.dtypes] == [EXACT_DECIMAL_TYPE] * 4
    assert list(map(str, results.first())) == [
        "1.00000003",
        "0.99999999",
        "3.00000003",
        "1.00000001",
    ]


def test_multiplication_is_exact_within_decimal_range(spark):
    cases = [
        (Decimal("2e16"), 1),
        (Decimal("2e16"), 2),
        (Decimal("-1.00000001"), 10**18),
        (None, 2),
    ]
    products = spark.createDataFrame(cases, f"a {EXACT_DECIMAL_TYPE}, n bigint").select(
        multiply_amount("a", col("n"))
    )
    assert [row[0] for row in products.collect()] == [
        amount and amount * count for amount, count in cases
    ]
