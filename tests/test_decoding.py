"""Test decoding and encoding against a pure Python reference. Malformed payloads are synthetic."""

import math
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests import plain
from tests.awkward import EDGE_CASE_PAYLOADS, generate_mutated_payloads
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    make_order_json,
    record,
    collect_rows,
    run_sql,
    stored_rows,
)
from topictables.jobs.decoding import decode_avro_orders, encode_avro_orders
from topictables.jobs.ingestion import materialize_avro_topics
from topictables.jobs.sql import with_shared_views
from topictables.operators.decoding import (
    Mode,
    get_accepted_records,
    decode_orders,
    get_rejected_records,
)
from topictables.operators.payloads import decode_with_schema, summarize_schema_drift
from topictables.schemas import (
    ORDER_STATUSES,
    POSITION_KEY,
    RECORDS_SCHEMA,
    TABLE_POSITION_KEY,
)
from topictables.tables.table import Table


def create_records_df(spark, *payloads):
    return create_df(
        spark,
        [record(offset, payload) for offset, payload in enumerate(payloads)],
        RECORDS_SCHEMA,
    )


def select_fields(row, field_names):
    return {name: row[name] for name in field_names}


@pytest.mark.parametrize("mode", [Mode.STRICT, Mode.LENIENT])
def test_edge_case_decoding_matches_python_reference(spark, mode):
    payloads = EDGE_CASE_PAYLOADS + generate_mutated_payloads(20_000)
    decoded_df = decode_orders(create_records_df(spark, *payloads), mode)
    expected = [
        (offset, plain.decode_json(text, mode is Mode.LENIENT))
        for offset, text in enumerate(payloads)
    ]

    assert_same_rows(
        collect_rows(get_accepted_records(decoded_df).drop("topic", "kafka_partition")),
        [
            order | {"kafka_offset": offset}
            for offset, order in expected
            if isinstance(order, dict)
        ],
    )
    assert_same_rows(
        collect_rows(get_rejected_records(decoded_df).select("kafka_offset", "reason")),
        [
            {"kafka_offset": offset, "reason": reason}
            for offset, reason in expected
            if isinstance(reason, str)
        ],
    )


def test_schema_drift_counts_match_python_reference(spark):
    payloads = generate_mutated_payloads(20_000)
    json_types = {
        str: "string",
        int: "number",
        plain.RawNumber: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    objects = filter(None, map(plain.leading_object, payloads))
    expected = Counter(
        (name, json_types.get(type(value), "null"))
        for obj in objects
        for name, value in obj.items()
    )

    drift_rows = summarize_schema_drift(create_records_df(spark, *payloads)).collect()
    assert {
        (row.field_name, row.json_type): row.n_records for row in drift_rows
    } == expected


def test_double_overflow_yields_infinite_price_and_rejects_quantity(spark):
    payloads = ['{"order_id":"a","price":-1e400}', '{"order_id":"a","quantity":1e400}']
    first, second = (
        decode_orders(create_records_df(spark, *payloads))
        .orderBy("kafka_offset")
        .collect()
    )
    assert (first.price, first.reason, second.reason) == (
        -math.inf,
        None,
        "bad_quantity",
    )


def test_payload_preserves_raw_event_time(spark):
    [row] = collect_rows(
        decode_orders(
            create_records_df(
                spark, make_order_json(event_time="2025-03-10T17:30:00+05:30")
            )
        )
    )
    assert (row["payload"]["event_time"], row["event_time"]) == (
        "2025-03-10T17:30:00+05:30",
        timestamp_at(0),
    )


def test_fail_fast_reports_position_of_malformed_record(spark):
    decoded_df = decode_orders(
        create_records_df(spark, make_order_json(), make_order_json(price="free")),
        Mode.FAIL_FAST,
    )
    with pytest.raises(
        PySparkException, match="bad_price in topic orders, partition 0, offset 1"
    ):
        decoded_df.select("order_id").collect()


def test_fail_fast_allows_tombstones_and_missing_order_ids(spark):
    decoded_df = decode_orders(
        create_records_df(spark, None, make_order_json(None)), Mode.FAIL_FAST
    )
    assert [row.reason for row in decoded_df.orderBy("kafka_offset").collect()] == [
        "null_value",
        None,
    ]


def test_custom_schema_decodes_nested_arrays_and_structs(spark):
    schema = "n bigint, seen timestamp, `odd.name` string, lines array<struct<sku: string, sizes: array<int>>>"
    payloads = [
        '{"n":9007199254740993,"seen":"2025-03-10T12:00:00Z","odd.name":"~x",'
        '"lines":[{"sku":"a","sizes":[1,null]},null]}',
        '{"n":1.5,"seen":5,"odd.name":1,"lines":[{"sku":2,"sizes":["1"]}]}',
        '{"n":"1","lines":[1]}',
    ]
    decoded_df = decode_with_schema(
        create_records_df(spark, *payloads), schema
    ).orderBy("kafka_offset")
    null_fields = dict.fromkeys(["n", "seen", "odd.name", "lines"])
    assert [row["payload"] for row in collect_rows(decoded_df)] == [
        {
            "n": 2**53 + 1,
            "seen": timestamp_at(0),
            "odd.name": "~x",
            "lines": [{"sku": "a", "sizes": [1, None]}, None],
        },
        null_fields | {"lines": [{"sku": None, "sizes": None}]},
        null_fields,
    ]


def test_custom_schema_rejects_non_json_types(spark):
    with pytest.raises(TypeError, match="binary"):
        decode_with_schema(create_records_df(spark, "{}"), "blob binary")


def decode_expected_avro_orders(data_dir):
    deduplicated = {
        tuple(row[name] for name in POSITION_KEY): row
        for row in stored_rows(data_dir, "avro_records")
    }
    return [
        select_fields(row, POSITION_KEY) | plain.decode_avro(row["record_value"])
        for row in deduplicated.values()
    ]


def test_avro_decoding_matches_python_reference(spark, data_dir):
    assert_same_rows(
        collect_rows(decode_avro_orders(spark, data_dir)),
        decode_expected_avro_orders(data_dir),
    )


def test_avro_ingestion_writes_valid_records_and_quarantines_invalid(
    spark, awkward_dir, tmp_path
):
    table_df = materialize_avro_topics(spark, awkward_dir, str(tmp_path)).withColumn(
        "reason", lit(None).cast("string")
    )
    expected = decode_expected_avro_orders(awkward_dir)
    assert_same_rows(
        collect_rows(table_df), [order for order in expected if not order["reason"]]
    )
    assert Table(spark, f"{tmp_path}/quarantine").row_count() == sum(
        bool(order["reason"]) for order in expected
    )


def test_avro_encoding_matches_python_reference(spark, data_dir, tmp_path):
    orders = run_sql(data_dir, with_shared_views("FROM first_copies")).to_pylist()
    valid_orders = [
        order
        for order in orders
        if None not in order.values() and order["status"] in ORDER_STATUSES
    ]

    assert_same_rows(
        collect_rows(encode_avro_orders(spark, data_dir, str(tmp_path))),
        [
            select_fields(order, TABLE_POSITION_KEY)
            | {
                "record_key": order["customer_id"],
                "value_hex": plain.encode_avro(order).hex().upper(),
            }
            for order in valid_orders
        ],
    )
    assert Table(spark, f"{tmp_path}/quarantine").row_count() == len(orders) - len(
        valid_orders
    )


def test_numbers_preserve_raw_text_and_truncate_without_rounding(spark):
    cases = [
        ("product_id", "12345678.5", "12345678.5"),
        ("product_id", "1e400", "1e400"),
        ("product_id", "0.12345678901234567890123", "0.12345678901234567890123"),
        ("product_id", '[1.50, "2.50", {"a": -1E2}]', '[1.50,"2.50",{"a":-1E2}]'),
        ("price", "1e400", math.inf),
        ("price", r'"\"Infinity\""', None),
        ("quantity", "0.99999999999999999999", 0),
        ("quantity", '"2147483647.99999999"', 2147483647),
        ("quantity", "-2147483648.99999999", -2147483648),
        ("quantity", "2.99999999999999999999999999999999e1", 29),
        ("quantity", "1e-999999999", 0),
        ("quantity", "2147483648.0", None),
    ]
    decoded_df = decode_orders(
        create_records_df(
            spark, *(f'{{"order_id":"o","{name}":{raw}}}' for name, raw, _ in cases)
        )
    )
    rows = collect_rows(decoded_df.orderBy("kafka_offset"))
    assert [
        (name, raw, row[name]) for (name, raw, _), row in zip(cases, rows, strict=True)
    ] == cases
