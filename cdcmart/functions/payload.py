"""Extract typed columns from the JSON payload of a change event.

Each payload is parsed once into a map of strings, preserving field order and the original number formatting.
Missing fields, JSON nulls and payloads that are not exactly one valid JSON object all yield null.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    from_json,
    get,
    lit,
    lower,
    map_contains_key,
    map_keys,
    raise_error,
    regexp_replace,
    size,
    substring,
    when,
)

from cdcmart.functions.columns import ColumnOrName, any_of, look_up
from cdcmart.functions.timestamps import from_epoch_millis

TEXT_TYPE = "string"
AMOUNT = "decimal(18,4)"
RATE_TYPE = "decimal(10,6)"
FLAG_TYPE = "boolean"
EPOCH_MILLIS_TYPE = "timestamp_ntz"

# Spark stores timestamps as 64-bit microsecond counts.
_MAX_MILLIS = 2**63 // 1000

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Patterns for a JSON string, a JSON float (fraction or exponent), and all text through the next float-valued field.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_NEXT_FLOAT_PATTERN = rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+{_FLOAT_PATTERN}))*+:\s*+)({_FLOAT_PATTERN})'

# Only these characters can precede an opening or escaped quote. A quote after any other character closes a string,
# so float fields whose names do not end in one of these can be matched without tokenising the JSON from the start.
_BEFORE_OPEN_QUOTE_PATTERN = r"[\s{\[,:\\]"
_FLOAT_FIELD_PATTERN = rf'("(?=\s*+:\s*+[-0-9])(?<!{_BEFORE_OPEN_QUOTE_PATTERN}")\s*+:\s*+)({_FLOAT_PATTERN})'

# Appended to the JSON before parsing. Randomly generated so that no payload can spoof it.
_END_SENTINEL = uuid.uuid4().hex[-12:]


@dataclass(frozen=True)
class PayloadField:
    """A mapping from a payload field to a typed column.

    `source` is the field name when it differs from the column name. With `any_case`, the name must be given
    in lowercase; an exact match is preferred, falling back to the first case-insensitive match in the payload.
    """

    column: str
    data_type: str = TEXT_TYPE
    source: str | None = None
    any_case: bool = False

    @property
    def name(self) -> str:
        return self.source or self.column

    def name_in(self, payload: Column) -> Column:
        """Return the field's key as it appears in the payload."""
        name = self.name
        if not self.any_case:
            return lit(name)
        first_match = get(
            F.filter(map_keys(payload), lambda key: lower(key) == name), 0
        )
        return when(map_contains_key(payload, name), name).otherwise(first_match)

    def text_in(self, payload: Column) -> Column:
        """Return the field's raw string value from a map produced by `parse_payload`."""
        return payload[self.name_in(payload)]

    def converted(self, raw_value: Column) -> Column:
        """Cast `raw_value` to the field's type, returning null if the cast fails."""
        if self.data_type == FLAG_TYPE:
            return look_up(lower(raw_value), {"true": True, "false": False})
        if self.data_type == EPOCH_MILLIS_TYPE:
            millis = raw_value.try_cast("decimal(18,0)").cast("bigint")
            return from_epoch_millis(when(F.abs(millis) <= _MAX_MILLIS, millis))
        return raw_value.try_cast(self.data_type)

    def rejects(self, raw_value: Column) -> Column:
        """Return whether `raw_value` is non-null and cannot be cast to the field's type."""
        return raw_value.isNotNull() & self.converted(raw_value).isNull()


def parse_json_column(
    df: DataFrame, name: str, json_column: ColumnOrName, data_type: str
) -> DataFrame:
    """Parse `json_column` into column `name`, yielding null unless it is exactly one map or array of `data_type`.

    Spark ignores anything after the first JSON value. To detect trailing content, the input is wrapped in an
    array with a sentinel, and is valid only if the sentinel is the second and last element.
    """
    sentinel = (
        f'["{_END_SENTINEL}"]'
        if data_type.startswith("array")
        else f'{{"{_END_SENTINEL}":null}}'
    )
    parsed_array = from_json(
        concat(lit("["), json_column, lit(f",{sentinel}]")),
        f"array<{data_type}>",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = (size(name) == 2) & get(name, 1).cast("string").contains(_END_SENTINEL)
    # The explode blocks predicate pushdown, so downstream filters do not make Spark parse the JSON again.
    return df.withColumn(name, parsed_array).withColumn(
        name, explode(array(when(is_valid, get(name, 0))))
    )


def parse_payload(
    events_df: DataFrame,
    json_column: ColumnOrName = "record_data",
    fields: Sequence[PayloadField] = (),
) -> DataFrame:
    """Add a `payload` column that maps top-level JSON fields to their string values.

    Floats are quoted before parsing because Spark would otherwise round-trip them through a double.
    Passing the complete list of `fields` that will be read enables a faster regex.
    """
    has_plain_names = fields and not any(
        re.match(_BEFORE_OPEN_QUOTE_PATTERN, field.name[-1:]) for field in fields
    )
    float_pattern = _FLOAT_FIELD_PATTERN if has_plain_names else _NEXT_FLOAT_PATTERN
    return parse_json_column(
        events_df,
        "payload",
        regexp_replace(json_column, float_pattern, '$1"$2"'),
        "map<string,string>",
    )


def extract_raw_fields(
    events_df: DataFrame,
    fields: Sequence[PayloadField],
    json_column: ColumnOrName = "record_data",
) -> DataFrame:
    """Add `payload` and a string column per field: strings and numbers verbatim, other values as compact JSON."""
    payload = col("payload")

    def get_raw_value(field: PayloadField) -> Column:
        value = field.text_in(payload)
        if field.data_type != TEXT_TYPE:
            return value
        # Read nested objects and arrays from the original JSON to avoid the quotes added around floats.
        original_value = call_function(
            "get_json_object", json_column, concat(lit("$."), field.name_in(payload))
        )
        return when(substring(value, 1, 1).isin("{", "["), original_value).otherwise(
            value
        )

    return parse_payload(events_df, json_column, fields).withColumns(
        {field.column: get_raw_value(field) for field in fields}
    )


def extract_typed_fields(
    events_df: DataFrame,
    fields: Sequence[PayloadField],
    json_column: ColumnOrName = "record_data",
    skip_unconvertible: bool = False,
) -> DataFrame:
    """Add a typed column for each field.

    A failed cast raises an error identifying the record. With `skip_unconvertible`, the event is dropped instead.
    """
    raw_df = extract_raw_fields(events_df, fields, json_column).drop("payload")
    columns_to_cast = {
        field: col(field.column) for field in fields if field.data_type != TEXT_TYPE
    }
    if skip_unconvertible:
        valid_df = raw_df.filter(
            ~any_of(field.rejects(value) for field, value in columns_to_cast.items())
        )
        return valid_df.withColumns(
            {
                field.column: field.converted(value)
                for field, value in columns_to_cast.items()
            }
        )
    return raw_df.withColumns(
        {
            field.column: _cast_or_raise(field, value)
            for field, value in columns_to_cast.items()
        }
    )


def find_cast_failures(
    events_df: DataFrame, fields: Sequence[PayloadField]
) -> DataFrame:
    """Return the events that `extract_typed_fields` would skip, listing the invalid columns in `failed_columns`."""
    failed_columns = (
        when(field.rejects(field.text_in(col("payload"))), field.column)
        for field in fields
    )
    checked_df = parse_payload(events_df).withColumn(
        "failed_columns", concat_ws(",", *failed_columns)
    )
    return checked_df.filter(col("failed_columns") != "").drop("payload")


def _cast_or_raise(field: PayloadField, raw_value: Column) -> Column:
    message = format_string(
        f"cannot read {field.column} of record %s of store %s", "record_key", "store_id"
    )
    return coalesce(
        field.converted(raw_value), when(raw_value.isNotNull(), raise_error(message))
    )
