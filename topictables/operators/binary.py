"""Avro binary serialization of orders, framed with a zero magic byte and a four-byte schema ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    octet_length,
    substr,
    substring,
)

from topictables.functions import avro
from topictables.functions.columns import (
    evaluate_once,
    first_matching_name,
    null_safe_isin,
)
from topictables.schemas import ORDER_COLUMNS, ORDER_STATUSES

SCHEMA_ID = 1
HEADER = b"\x00" + SCHEMA_ID.to_bytes(4, "big")

# Fields of the Avro order schema, in serialization order.
ORDER_AVRO_FIELDS = {
    "order_id": avro.STRING,
    "customer_id": avro.STRING,
    "product_id": avro.STRING,
    "quantity": avro.INT,
    "price": avro.DOUBLE,
    "status": avro.enum(ORDER_STATUSES),
    "event_time": avro.TIMESTAMP_MILLIS,
}


def decode_binary_orders(records: DataFrame) -> DataFrame:
    """Add the seven order fields and `reason`. Undecodable records get a rejection reason and null fields."""
    data = col("record_value")
    reason = first_matching_name(
        null_value=data.isNull(),
        bad_header=(octet_length(data) < len(HEADER))
        | (substring(data, 1, 1) != lit(HEADER[:1])),
        unknown_schema=substring(data, 1, len(HEADER)) != lit(HEADER),
        bad_body=expr(
            " OR ".join(f"body.{name} IS NULL" for name in ORDER_AVRO_FIELDS)
        ),
    )
    body = avro.from_avro(substr(data, lit(len(HEADER) + 1)), ORDER_AVRO_FIELDS)
    fields = [
        f"if(reason IS NULL, body.{name}, NULL) AS {name}" for name in ORDER_AVRO_FIELDS
    ]
    decoded = records.withColumn("body", evaluate_once(body)).withColumn(
        "reason", reason
    )
    return decoded.selectExpr(*records.columns, *fields, "reason")


def schema_mismatch_reason() -> Column:
    """Return the reason an order violates the Avro schema, or null if it conforms. All fields are required."""
    null_checks = {f"null_{name}": col(name).isNull() for name in ORDER_COLUMNS}
    return first_matching_name(
        **null_checks, unknown_status=~null_safe_isin("status", ORDER_STATUSES)
    )


def encode_avro_order() -> Column:
    """Serialize the row's order as framed Avro bytes, or return null if it violates the schema."""
    return concat(lit(HEADER), avro.to_avro(ORDER_AVRO_FIELDS))
