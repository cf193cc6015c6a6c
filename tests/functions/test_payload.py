"""Test payload parsing. All payloads are synthetic, and many are intentionally malformed."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, year

from cdcmart.functions.payload import (
    AMOUNT,
    EPOCH_MILLIS_TYPE,
    FLAG_TYPE,
    TEXT_TYPE,
    PayloadField,
    extract_typed_fields,
    extract_raw_fields,
)


def events(spark, payloads):
    rows = [("S1", str(i), payload) for i, payload in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "store_id string, record_key string, record_data string"
    )


def read(spark, field, payloads):
    return [
        row[field.column]
        for row in extract_typed_fields(events(spark, payloads), [field]).collect()
    ]


def make_payloads(values):
    return [f'{{"x": {value}}}' for value in values]


VALID_VALUES = {
    TEXT_TYPE: {
        '" a\\n\\u00e9 "': " a\né ",
        '""': "",
        "12345678901234567890123": "12345678901234567890123",
        "true": "true",
        "7.0": "7.0",
        "0.0001": "0.0001",
        '"quoted \\": 1.5"': 'quoted ": 1.5',
        '"{ not: 1.5"': "{ not: 1.5",
        '{"b": 1.5, "a": 2}': '{"b":1.5,"a":2}',
        '{"b": [1, 2]}': '{"b":[1,2]}',
        "null": None,
    },
    AMOUNT: {
        "3": Decimal("3"),
        '"1.25"': Decimal("1.25"),
        "1.00005": Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"),
        "0.00005": Decimal("0.0001"),
        "2.5e2": Decimal("250"),
        "123456789012345678e-4": Decimal("12345678901234.5678"),
        "1.000049999999999999999": Decimal("1.0000"),
        "99999999999999.9999": Decimal("99999999999999.9999"),
        "null": None,
    },
    FLAG_TYPE: {
        "true": True,
        "false": False,
        '"TRUE"': True,
        '"False"': False,
        "null": None,
    },
    EPOCH_MILLIS_TYPE: {
        "1709240989645": datetime(2024, 2, 29, 21, 9, 49, 645000),
        '"1710037800000"': datetime(2024, 3, 10, 2, 30),
        "-1": datetime(1969, 12, 31, 23, 59, 59, 999000),
    },
}

INVALID_VALUES = {
    AMOUNT: [
        '"unavailable"',
        '""',
        '"1,5"',
        "true",
        "[1]",
        "1e14",
        "99999999999999.99995",
    ],
    FLAG_TYPE: ["1", '"yes"', '"t"'],
    EPOCH_MILLIS_TYPE: [
        '"yesterday"',
        "1e30",
        "{}",
        "9223372036854776",
        "-9223372036854776",
    ],
}


@pytest.mark.parametrize("data_type", VALID_VALUES)
def test_valid_values_are_cast_exactly(spark, data_type):
    cases = VALID_VALUES[data_type]
    assert read(spark, PayloadField("x", data_type), make_payloads(cases)) == list(
        cases.values()
    )


@pytest.mark.parametrize("data_type", INVALID_VALUES)
def test_invalid_values_are_rejected(spark, data_type):
    field = PayloadField("x", data_type)
    invalid_payloads = make_payloads(INVALID_VALUES[data_type])
    valid_payloads = make_payloads(VALID_VALUES[data_type])
    rejected = extract_raw_fields(
        events(spark, [*invalid_payloads, *valid_payloads]), [field]
    ).filter(field.rejects(col("x")))
    assert [row.record_data for row in rejected.collect()] == invalid_payloads


def test_cast_failure_raises_error_identifying_record(spark):
    with pytest.raises(PySparkException, match="cannot read x of record 1 of store S1"):
        read(spark, PayloadField("x", AMOUNT), make_payloads(["1", '"unavailable"']))


def test_malformed_or_non_object_json_parses_as_null(spark):
    payloads = [
        None,
        "",
        "{}",
        "7",
        '[{"x": 1}]',
        '{"x": 1',
        '{"x": 1} x',
        '{"x": 1}{"x": 2}',
        "{'x': 1}",
    ]
    payloads += ['{"x": 1},{"x": 2}', '{"x": 1, "y": NaN}', '{"x": 1, "y": 0.123456789']
    payloads += [
        '{"x": 1},null] junk',
        '{"x": 1},{}]',
        '{"x": 1}]',
        '{"x": 01.5}',
        '{"x": 1.}',
        '{"x": 1, 1.5: 2}',
    ]
    assert read(spark, PayloadField("x"), payloads) == [None] * len(payloads)


def test_case_insensitive_lookup_prefers_lowercase_then_first_match(spark):
    payloads = [
        '{"Ab": 1, "ab": 2}',
        '{"aB": 1, "AB": 2}',
        '{"AB": 1, "ab": null}',
        '{"abc": 1}',
    ]
    payloads += ['{"aB": 1, "AB": 2, "long": 0.123456789}']
    assert read(spark, PayloadField("x", source="ab", any_case=True), payloads) == [
        "2",
        "1",
        None,
        None,
        "1",
    ]


def test_default_lookup_is_case_sensitive_and_ignores_nested_keys(spark):
    assert read(spark, PayloadField("x"), ['{"X": 1}', '{"inner": {"x": 1}}']) == [
        None,
        None,
    ]


def test_epoch_millis_cast_supports_full_timestamp_range(spark):
    payloads = make_payloads(
        ["1000000000000000", "9223372036854775", "-9223372036854775"]
    )
    years = extract_typed_fields(
        events(spark, payloads), [PayloadField("x", EPOCH_MILLIS_TYPE)]
    ).select(year("x"))
    assert [row[0] for row in years.collect()] == [33658, 294247, -290308]


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('":\\1.e {'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text('x":', max_size=2), children, max_size=3),
    max_leaves=5,
)


@given(st.lists(JSON_VALUES, min_size=20, max_size=30))
@settings(max_examples=5, deadline=None)
def test_unrelated_fields_do_not_affect_extracted_values(spark, unrelated_values):
    unrelated_values = [
        *map(json.dumps, [*unrelated_values, "ref 20240229.pdf", '"' * 50_000]),
        "123456789.123456789",
    ]
    for data_type in (TEXT_TYPE, AMOUNT):
        cases = VALID_VALUES[data_type]
        payloads = [
            f'{{"a": {unrelated}, "x": {value}, "z": {unrelated}}}'
            for unrelated in unrelated_values
            for value in cases
        ]
        assert read(spark, PayloadField("x", data_type), payloads) == list(
            cases.values()
        ) * len(unrelated_values)


@pytest.mark.parametrize("name", ["x", 'x"', "é", "x ", "x,", "x:", "x[", "x{", "x\\"])
def test_decimals_and_strings_are_preserved_when_key_ends_in_special_character(
    spark, name
):
    texts = [": 1.5", " :1.5,", 'x":1.5', "x\\", '{"x":1.5}']
    decimal_entry = (
        f"{json.dumps(name, ensure_ascii=False)}\n:\t1.000049999999999999999"
    )
    payloads = [
        f'{{"list":[{text},{text}, {text}],"text":{text},{decimal_entry}}}'
        for text in map(json.dumps, texts)
    ]
    parsed = extract_typed_fields(
        events(spark, payloads),
        [PayloadField("text"), PayloadField("amount", AMOUNT, name)],
    )
    assert [(row.text, row.amount) for row in parsed.collect()] == [
        (text, Decimal("1.0000")) for text in texts
    ]
