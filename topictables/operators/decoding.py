"""Decode JSON payloads into typed order rows, tagging invalid records with a rejection reason.

Records are decoded before deduplication to avoid shuffling raw payloads.
"""

from collections.abc import Callable
from enum import Enum
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    assert_true,
    bit_or,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    format_string,
    inline,
    isnotnull,
    json_object_keys,
    lit,
    regexp_replace,
    struct,
    timestamp_millis,
    when,
)

from topictables.functions.bitmaps import bit_mask, mask_from, word_index
from topictables.functions.columns import (
    evaluate_once,
    first_matching_name,
    null_safe_isin,
)
from topictables.functions.json_text import (
    is_object,
    may_have_lost_precision,
    parse_text_fields,
    parse_verbatim_fields,
    is_json_string,
)
from topictables.functions.times import (
    MAX_EPOCH_MILLIS,
    parse_iso_timestamp,
    parse_wall_time,
    parse_utc_offset_seconds,
)
from topictables.plans.copies import deduplicate_records
from topictables.plans.joins import join_lookup
from topictables.plans.workspace import checkpoint_dataframe
from topictables.schemas import (
    ORDER_COLUMNS,
    PARTITION_KEY,
    POSITION_KEY,
    RECORDS_SCHEMA,
)

# Reasons that indicate malformed data. A null value is a tombstone, and an order without an ID still parses.
FATAL_REASONS = ["empty_value", "corrupt_json", "bad_quantity", "bad_price"]

_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_QUANTITY_PATTERN = rf"\A{_DECIMAL_PATTERN}\z"
_PRICE_PATTERN = rf"\A(?:{_DECIMAL_PATTERN}|NaN|-?Infinity)\z"


class Mode(Enum):
    """How the decoder handles incomplete and malformed payloads.

    STRICT leaves missing text fields null, parses empty numbers as 0 and rejects orders without an ID.
    LENIENT defaults missing text fields to the empty string and does not require an ID, but rejects empty numbers.
    FAIL_FAST parses like STRICT and does not require an ID, but fails the job on a malformed payload.
    """

    STRICT = "strict"
    LENIENT = "lenient"
    FAIL_FAST = "fail_fast"


def decode_orders(
    records: DataFrame, mode: Mode = Mode.STRICT, extra_fields: tuple[str, ...] = ()
) -> DataFrame:
    """Add the seven order fields and `reason`, which is null for an accepted record.

    No rows are dropped, so this works on both batch and streaming DataFrames. The `payload` struct
    holds the raw text of each field, including any `extra_fields`.
    """
    parsed = records.select("*", _parse_payload(extra_fields)).withColumn(
        "payload", _reparse_preserving_numbers(extra_fields)
    )
    parsed = parsed.select("*", _parse_numeric_fields(mode))
    decoded = parsed.select(
        "*", *_parse_text_and_time_fields(mode), _rejection_reason(mode).alias("reason")
    )
    return decoded.filter(_assert_not_fatal()) if mode is Mode.FAIL_FAST else decoded


@cache
def _parse_payload(extra_fields: tuple[str, ...]) -> Column:
    return evaluate_once(
        parse_text_fields("record_value", [*ORDER_COLUMNS, *extra_fields])
    ).alias("payload")


@cache
def _reparse_preserving_numbers(extra_fields: tuple[str, ...]) -> Column:
    """Reparse `payload` verbatim in the rare case that parsing may have altered a numeric literal.

    `price` skips the precision check because it is cast to double anyway.
    """
    payload = col("payload")
    precision_checks = [
        may_have_lost_precision(payload[name])
        for name in ORDER_COLUMNS
        if name not in ("price", "event_time")
    ]
    needs_reparse = reduce(
        or_, precision_checks, payload["price"].startswith('"')
    ) & is_object(payload)
    verbatim = parse_verbatim_fields("record_value", [*ORDER_COLUMNS, *extra_fields])
    return when(needs_reparse, verbatim).otherwise(payload)


@cache
def _parse_numeric_fields(mode: Mode) -> Column:
    """Parse `quantity` and `price`, evaluating each only once. Unparseable values become null."""

    def parse_number(
        name: str, pattern: str, convert: Callable[[Column], Column]
    ) -> Column:
        raw = col("payload")[name]
        is_missing = (
            raw.isNull() if mode is Mode.LENIENT else raw.isNull() | (raw == "")
        )
        return when(is_missing, 0).when(raw.rlike(pattern), convert(raw)).alias(name)

    price = parse_number("price", _PRICE_PATTERN, lambda raw: raw.try_cast("double"))
    return inline(
        array(
            struct(parse_number("quantity", _QUANTITY_PATTERN, _truncate_to_int), price)
        )
    )


def _truncate_to_int(decimal: Column) -> Column:
    """Truncate a decimal string toward zero, returning null on 32-bit overflow.

    Uses a decimal cast because a double would round the value before truncation.
    """
    magnitude = F.abs(decimal.try_cast("double"))
    exact = regexp_replace(decimal, r"(\.0*+\d{17})\d++", "$1").try_cast(
        "decimal(38, 27)"
    )
    truncated = when(exact < 0, ceil(exact)).otherwise(floor(exact)).try_cast("int")
    return coalesce(
        decimal.try_cast("int"),
        when(magnitude < 0.5, 0).when(magnitude < 2**32, truncated),
    )


@cache
def _parse_text_and_time_fields(mode: Mode) -> tuple[Column, ...]:
    def parse_text(name: str) -> Column:
        raw = col("payload")[name]
        if mode is not Mode.LENIENT:
            return raw
        return coalesce(
            raw, when(~array_contains(json_object_keys("record_value"), name), "")
        )

    text_columns = (
        parse_text(name).alias(name)
        for name in ("order_id", "customer_id", "product_id", "status")
    )
    return *text_columns, parse_iso_timestamp(col("payload.event_time")).alias(
        "event_time"
    )


@cache
def _rejection_reason(mode: Mode) -> Column:
    value = col("record_value")
    parse_failed = ~is_object(col("payload"))
    return first_matching_name(
        null_value=value.isNull(),
        empty_value=parse_failed & value.rlike(r"\A[ \t\r\n]*\z"),
        corrupt_json=parse_failed,
        bad_quantity=col("quantity").isNull(),
        bad_price=col("price").isNull(),
        null_order_id=col("order_id").isNull() & lit(mode is Mode.STRICT),
    )


def _assert_not_fatal() -> Column:
    """Return a predicate that raises on a fatal reason and is true otherwise.

    Used as a filter, it is evaluated even when the caller does not select `reason`.
    """
    message = format_string(
        "%s in topic %s, partition %d, offset %d", "reason", *POSITION_KEY
    )
    return assert_true(~null_safe_isin("reason", FATAL_REASONS), message).isNull()


def get_accepted_records(decoded: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated accepted records with their Kafka position and `columns` (default: the order fields)."""
    return deduplicate_records(
        decoded.filter("reason IS NULL"), *POSITION_KEY, *(columns or ORDER_COLUMNS)
    )


def get_parseable_records(decoded: DataFrame) -> DataFrame:
    """Return records that parse as orders, including those rejected for a missing order ID."""
    return decoded.filter("coalesce(reason, 'null_order_id') = 'null_order_id'")


def get_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return deduplicated rejected records with their original columns and `reason`."""
    return deduplicate_records(
        decoded.filter(is_rejected()), *RECORDS_SCHEMA.names, "reason"
    )


def is_rejected() -> Column:
    """Return whether the decoder rejected the record."""
    return isnotnull("reason")


def select_with_rejected_payloads(
    decoded: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select each delivery's position, timestamp, `columns` and `reason` for a table and its quarantine.

    The raw key and value are populated only for rejected records.
    """
    raw_columns = [
        when(is_rejected(), col(name)).alias(name)
        for name in ("record_key", "record_value")
    ]
    return decoded.select(*POSITION_KEY, "record_ts", *columns, *raw_columns, "reason")


def drop_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Drop `payload` and null out the raw value of accepted records, so the result is small enough to cache."""
    return decoded.drop("payload").withColumn(
        "record_value", when(is_rejected(), col("record_value"))
    )


def classify_event_time_formats(records: DataFrame) -> DataFrame:
    """Classify each accepted record's event time format, and parse the time with and without its UTC offset."""
    text = col("payload.event_time")
    parsed = col("event_time")
    millis = when(
        text.rlike(r"\A\d+\z") & ~is_json_string("record_value", "event_time", text),
        text.try_cast("long"),
    )
    epoch_ts = timestamp_millis(when(millis <= MAX_EPOCH_MILLIS, millis))
    time_format = first_matching_name(
        missing=text.isNull(),
        zoned=parsed.isNotNull() & parse_utc_offset_seconds(text).isNotNull(),
        local=parsed.isNotNull(),
        epoch_millis=epoch_ts.isNotNull(),
        invalid=lit(True),
    )
    return get_accepted_records(
        decode_orders(records),
        time_format.alias("time_form"),
        coalesce(parsed, epoch_ts).alias("event_time"),
        coalesce(parse_wall_time(text), epoch_ts).alias("wall_time"),
    )


def find_first_fatal_records(records: DataFrame) -> DataFrame:
    """Find the first record in each Kafka partition that would fail under `Mode.FAIL_FAST`.

    Also count the decoded records and tombstones before it, and the records blocked from that offset onward.
    """
    reason = col("reason")
    bit = bit_mask()
    failure = when(
        null_safe_isin(reason, FATAL_REASONS),
        struct(col("kafka_offset").alias("failed_offset"), reason),
    )
    bitmaps = checkpoint_dataframe(
        decode_orders(records)
        .groupBy(*PARTITION_KEY, word_index().alias("word"))
        .agg(
            bit_or(bit).alias("records"),
            bit_or(when(reason == "null_value", bit).otherwise(0)).alias("tombstones"),
            F.min(failure).alias("failure"),
        )
    )
    failures = (
        bitmaps.groupBy(*PARTITION_KEY)
        .agg(F.min("failure").alias("first"))
        .select(*PARTITION_KEY, "first.*")
    )
    word = col("word")
    failed_word = word_index("failed_offset")
    blocked_mask = (
        when(word > failed_word, -1)
        .when(word == failed_word, mask_from("failed_offset"))
        .otherwise(0)
    )
    return (
        join_lookup(bitmaps, failures, PARTITION_KEY)
        .withColumn("blocked", blocked_mask)
        .groupBy(*PARTITION_KEY, "failed_offset", "reason")
        .agg(
            expr("sum(bit_count(records & ~tombstones & ~blocked)) AS n_decoded"),
            expr("sum(bit_count(tombstones & ~blocked)) AS n_tombstones"),
            expr("sum(bit_count(records & blocked)) AS n_blocked"),
        )
    )
