"""Payload decoding with custom schemas, and schema drift detection."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, inline, isnull, when
from pyspark.sql.types import StructType

from topictables.functions.bitmaps import bit_mask, word_index
from topictables.functions.columns import bind, evaluate_once, first_matching_name
from topictables.functions.json_text import (
    infer_field_types,
    is_object,
    mark_strings,
    parse_marked_fields,
    strip_values,
    parse_text_fields,
    cast_marked_fields,
)
from topictables.plans.copies import deduplicate_records
from topictables.schemas import ORDER_COLUMNS, PARTITION_KEY, POSITION_KEY


def decode_with_schema(records: DataFrame, schema: StructType | str) -> DataFrame:
    """Deduplicate records containing a JSON object and decode each into a `payload` struct of type `schema`.

    Missing fields and fields with a mismatched JSON type become null without affecting the others.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = col("_fields")
    valid_records = deduplicate_records(
        _with_marked_fields(records, schema).filter(is_object(fields)),
        *POSITION_KEY,
        fields,
    )
    return valid_records.select(
        *POSITION_KEY, F.struct(*cast_marked_fields(fields, schema)).alias("payload")
    )


def decode_fields(records: DataFrame, schema: StructType) -> DataFrame:
    """Add the fields of `schema`, cast as in `decode_with_schema`, and a failure `reason` for non-object payloads."""
    fields = col("_fields")
    reason = first_matching_name(
        null_value=isnull("record_value"), corrupt_json=~is_object(fields)
    ).alias("reason")
    return _with_marked_fields(records, schema).select(
        *records.columns, *cast_marked_fields(fields, schema), reason
    )


def _with_marked_fields(records: DataFrame, schema: StructType) -> DataFrame:
    return records.withColumn(
        "_fields",
        evaluate_once(parse_marked_fields(mark_strings("record_value"), schema.names)),
    )


def flatten_struct(
    struct: Column, schema: StructType, prefix: str = ""
) -> Iterator[Column]:
    """Yield the leaf fields of a struct as columns, each named by its underscore-separated path."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from flatten_struct(
                struct[field.name], field.dataType, f"{prefix}{field.name}_"
            )
        else:
            yield struct[field.name].alias(prefix + field.name)


def summarize_schema_drift(
    records: DataFrame, known_fields: list[str] = ORDER_COLUMNS
) -> DataFrame:
    """Return the record count and first and last seen timestamps per topic, top-level field and JSON type."""
    agg_exprs = [
        F.sum("n_records").alias("n_records"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    # Payload shapes have low cardinality, so aggregate by shape first and parse only the distinct shapes.
    field_types = when(
        bind(parse_text_fields("shape", []), is_object), infer_field_types("shape")
    )
    return (
        records.groupBy(
            *PARTITION_KEY, word_index(), strip_values("record_value").alias("shape")
        )
        .agg(
            bit_count(bit_or(bit_mask())).alias("n_records"),
            F.min("record_ts").alias("first_seen"),
            F.max("record_ts").alias("last_seen"),
        )
        .groupBy("topic", "shape")
        .agg(*agg_exprs)
        .select("*", inline(field_types))
        .groupBy("topic", "field_name", "json_type")
        .agg(*agg_exprs)
        .withColumn("is_known", col("field_name").isin(known_fields))
    )
