"""Column expressions for parsing JSON payloads without losing values or type information.

A typed `from_json` nulls out a field when a producer sends `"3"` instead of 3, and an all-string
schema cannot distinguish the two. This module provides both the text and the type:

* `parse_text_fields` returns each field as text, for decoders that coerce types.
* `mark_strings` prefixes every string with a marker, so a field's JSON type can be inferred from
  its text. `cast_marked_value` and `json_type` take this marked text as input.

In both cases, text after the leading object is ignored and duplicate keys resolve to the last value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    forall,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from topictables.functions.columns import bind
from topictables.functions.times import parse_iso_timestamp

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}

# No JSON value starts with the marker. The closing quote is optional so that a truncated string is
# matched in one pass instead of being rescanned at every escaped quote.
_STRING_MARKER = "~"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'

# Each `strip_values` match keeps everything through the first character of the next string value or number,
# and drops the rest of that value. Matching stops at a malformed value, so invalid JSON stays invalid.
_UP_TO_VALUE = r'(?:[^"\d]++|"(?:[^"\\]++|\\.)*+"\s*+:)*+["\d]'
_REST_OF_STRING = r'(?<=")(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_REST_OF_NUMBER = r"(?:(?<=0)|(?<=[1-9])\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?![\d.eE])"
_NEXT_VALUE = rf'\G({_UP_TO_VALUE})(?:{_REST_OF_STRING}(")|{_REST_OF_NUMBER})'

# `parse_verbatim_fields` quotes each number and wraps it in this sentinel, which no producer is expected to send.
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'
_NUMBER_MARKER = "~number:5f0c27d1~"


def to_json_payload(*fields: Column | str) -> Column:
    """Serialize fields to a JSON object with explicit nulls, UTC timestamps and non-finite numbers as strings."""
    return to_json(struct(*fields), _WRITE_OPTIONS)


def parse_text_fields(payload: Column | str, field_names: list[str]) -> Column:
    """Parse the named fields into a struct, with strings unchanged and other values as compact JSON text."""
    schema = StructType(
        [
            StructField(name, StringType())
            for name in [*field_names, _CORRUPT_RECORD_COLUMN]
        ]
    )
    return from_json(payload, schema, _STRICT_READ_OPTIONS)


def may_have_lost_precision(text: Column) -> Column:
    """Check whether a `parse_text_fields` value may contain a number that lost precision when parsed as a double."""
    return (text.contains(".") | text.contains("Infinity")) & text.rlike(
        r'\A(?:[\[{"]|-?\d+\.\d+(?:E-?\d+)?\z)'
    )


def parse_verbatim_fields(payload: Column | str, field_names: list[str]) -> Column:
    """Like `parse_text_fields`, but preserve each number's original text. Slower, and requires a valid payload."""
    quoted_payload = regexp_replace(
        payload, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    marker_pattern = f'"?{_NUMBER_MARKER}([^~]*+){_NUMBER_MARKER}"?'

    def strip_markers(fields: Column) -> Column:
        return struct(
            *(
                regexp_replace(fields[name], marker_pattern, "$1").alias(name)
                for name in [*field_names, _CORRUPT_RECORD_COLUMN]
            )
        )

    return bind(parse_text_fields(quoted_payload, field_names), strip_markers)


def is_object(fields: Column) -> Column:
    """Check whether the input to `parse_text_fields` or `parse_marked_fields` began with a valid JSON object."""
    return fields.isNotNull() & fields[_CORRUPT_RECORD_COLUMN].isNull()


def unquote_number(number_text: Column) -> Column:
    """Remove the quotes that the parser adds around a number that overflows a double."""
    return replace(number_text, lit('"'))


def mark_strings(payload: Column | str) -> Column:
    """Prefix every string in the payload, including field names, with the string marker."""
    return regexp_replace(payload, _STRING_LITERAL, f'"{_STRING_MARKER}$1')


def parse_marked_fields(marked_payload: Column, field_names: list[str]) -> Column:
    """Apply `parse_text_fields` to a marked payload. Use `cast_marked_fields` to convert the result."""
    return parse_text_fields(
        marked_payload, [_STRING_MARKER + name for name in field_names]
    )


def get_marked_field(fields: Column, name: str) -> Column:
    """Return a field's marked text from a `parse_marked_fields` struct, or null if it is missing or null."""
    return fields[_STRING_MARKER + name]


def cast_marked_fields(fields: Column, schema: StructType) -> list[Column]:
    """Extract each field in `schema` from a `parse_marked_fields` struct and cast it to its declared type."""
    return [
        cast_marked_value(get_marked_field(fields, field.name), field.dataType).alias(
            field.name
        )
        for field in schema
    ]


def cast_marked_value(marked_value: Column, data_type: DataType) -> Column:
    """Cast a marked value to `data_type`. A value of a different JSON type becomes null rather than being coerced."""
    match data_type:
        case StringType():
            return when(
                marked_value.startswith(_STRING_MARKER), substr(marked_value, lit(2))
            )
        case BooleanType():
            return when(marked_value == "true", True).when(
                marked_value == "false", False
            )
        case NumericType():
            return unquote_number(marked_value).try_cast(data_type)
        case TimestampType():
            return parse_iso_timestamp(cast_marked_value(marked_value, StringType()))
        case ArrayType(elementType=item_type):
            items = from_json(marked_value, "array<string>")
            return when(
                marked_value.startswith("["),
                bind(items, lambda bound: _cast_marked_array(bound, item_type)),
            )
        case StructType():
            fields = parse_marked_fields(marked_value, data_type.fieldNames())
            nested_struct = bind(
                fields, lambda bound: struct(*cast_marked_fields(bound, data_type))
            )
            return when(marked_value.startswith("{"), nested_struct)
    raise TypeError(f"JSON has no counterpart of {data_type.simpleString()}")


def _cast_marked_array(items: Column, item_type: DataType) -> Column:
    all_castable = forall(
        items,
        lambda item: item.isNull() | cast_marked_value(item, item_type).isNotNull(),
    )
    return when(
        all_castable, transform(items, lambda item: cast_marked_value(item, item_type))
    )


def json_type(marked_value: Column) -> Column:
    """Return the JSON type name of a marked value."""
    return (
        when(marked_value.isNull(), "null")
        .when(marked_value.startswith(_STRING_MARKER), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def is_json_string(payload: Column | str, name: str, text: Column) -> Column:
    """Check whether the field that `parse_text_fields` returned as `text` was a JSON string.

    The payload is reparsed only when the text could also represent another JSON type.
    """
    marked_value = get_marked_field(
        parse_marked_fields(mark_strings(payload), [name]), name
    )
    is_ambiguous = text.rlike(r'\A(?:[\[{"]|(?:true|false|-?\d[\d.eE+-]*+)\z)')
    return when(is_ambiguous, marked_value.startswith(_STRING_MARKER)).otherwise(
        text.isNotNull()
    )


def strip_values(payload: Column | str) -> Column:
    """Empty string values and truncate numbers to one digit, preserving field names, JSON types and validity."""
    return regexp_replace(payload, _NEXT_VALUE, "$1$2")


def infer_field_types(payload: Column | str) -> Column:
    """Return an array with the `field_name` and `json_type` of each top-level field in a JSON object."""

    def deduplicate_keys(fields: Column) -> Column:
        reversed_keys = reverse(map_keys(fields))
        reversed_entries = reverse(map_entries(fields))
        distinct_keys = array_distinct(reversed_keys)
        last_entries = transform(
            distinct_keys,
            lambda key: get(
                reversed_entries, (array_position(reversed_keys, key) - 1).cast("int")
            ),
        )
        return when(size(distinct_keys) < size(fields), last_entries).otherwise(
            map_entries(fields)
        )

    return transform(
        bind(from_json(mark_strings(payload), "map<string, string>"), deduplicate_keys),
        lambda entry: struct(
            cast_marked_value(entry["key"], StringType()).alias("field_name"),
            json_type(entry["value"]).alias("json_type"),
        ),
    )
