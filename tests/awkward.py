"""Small edge-case tables covering ties, duplicates, nulls and boundary values.

All rows and payloads, including the corrupted ones, are synthetic test data.
"""

import json
import math
from datetime import timedelta
from random import Random

from tests.plain import EPOCH, encode_avro, encode_varint
from tests.support import timestamp_at, make_order_json, record
from topictables.schemas import ORDER_STATUSES, REGISTRY_STATUSES, TABLE_POSITION_KEY

TOPIC_NAMES = ["orders", "orders", "orders", "Orders", "a.b", "a-b", ""]
TABLE_NAMES = ["orders", "orders", "Orders", "a_b", ""]
TABLE_IDS = [f"{i:08x}" for i in range(14)]
PRODUCT_IDS = [
    "p1",
    "p1",
    "p1",
    "p1",
    "p2",
    "P1",
    "p1 ",
    "",
    'q"\\',
    "é",
    "e\u0301",
    "\uff5e",
    "📦",
    None,
]
ORDER_STATUS_VALUES = [
    *ORDER_STATUSES,
    "PLACED",
    "PLACED",
    "CONFIRMED",
    "placed",
    "PLACED ",
    "",
    None,
]
REGISTRY_STATUS_VALUES = [
    *REGISTRY_STATUSES,
    "running",
    "stopping",
    "error",
    "Running",
    "running ",
]
ERROR_MESSAGES = [None, None, "", "broker gone\n  at line 1"]
SECONDS_PER_DAY = 86400

EDGE_CASE_PAYLOADS = [
    *[
        None,
        "",
        " \t\r\n",
        "\x0c",
        "null",
        "true",
        "12",
        '"order"',
        "[]",
        f"[{make_order_json()}]",
        "ping",
    ],
    *[
        "{",
        '{"order_id"',
        '{"order_id":"a',
        '{"order_id":"a",',
        "{'order_id':'a'}",
        '{order_id:"a"}',
    ],
    *[
        '{"order_id":"a",}',
        '{"order_id":"a","x":[1,]}',
        '{"order_id":"a","x":NaN}',
        '{"order_id":"a","x":01}',
    ],
    *[
        '{"order_id":"a\tb"}',
        '{"order_id":"a","x":"\\q"}',
        '\ufeff{"order_id":"a"}',
        '{"order_id":"a"/**/}',
    ],
    *[
        "{}",
        '{"order_id":null}',
        '{"Order_id":"a"}',
        '{"order_id":""}',
        '{"order_id":null,"status":null}',
    ],
    *[
        '\n {"order_id":"a"}} junk "',
        '{"order_id":"a"}{"order_id":"b"}',
        '{"order\\u005fid":"\\u00e9\\n\\"}"}',
    ],
    *[
        '{"order_id":"a","order_id":null}',
        '{"price":"x","order_id":null,"order_id":"a","price":2,"product_id":"p1"}',
    ],
    '{"order_id": 7, "customer_id": {"z": 1, "a": [true, null, "é"]}, "product_id": 1.5, "status": false, "price": 1}',
    '{"shipping":{"order_id":"inner","price":4},"note":"\\"order_id\\":\\"quoted\\""}',
    '{"order_id":"a","kafka_offset":-1,"kafka_partition":9,"topic":"other","_unparsed":"x","":0,"a.b":1}',
    *(
        make_order_json(quantity=value)
        for value in [
            "3",
            "3.9",
            -2.5,
            "",
            None,
            2**31 - 1,
            2**31,
            -(2**31),
            "1e2",
            1e30,
        ]
    ),
    *(
        make_order_json(quantity=value)
        for value in [True, [1], "3 pcs", " 3", "3\n", "0x10", "3d", "NaN", "٣"]
    ),
    *(
        make_order_json(price=value)
        for value in [
            "9.5",
            "",
            None,
            0,
            -1,
            "NaN",
            "Infinity",
            "-Infinity",
            1e-9,
            12345678.9,
        ]
    ),
    *(
        make_order_json(price=value)
        for value in [
            "nan",
            "inf",
            "$5",
            "1,5",
            "1f",
            {"usd": 4},
            False,
            math.nan,
            math.inf,
        ]
    ),
    make_order_json(None, quantity="x", price="x"),
    make_order_json(None, price=""),
    *(
        make_order_json(event_time=value)
        for value in [
            *[
                "2025-03-10T12:00:00",
                "2025-03-10 12:00:00.5",
                "2025-03-09T02:30:00",
                "2025-03-10T12:00:00.123456999Z",
            ],
            *[
                "2025-03-10T00:10:00+05:30",
                "2025-03-10T23:00:00-00:45",
                "1969-12-31T23:59:59.9Z",
            ],
            "2024-02-29T00:00:00Z",
            *[
                "2025-02-29T00:00:00Z",
                "2025-03-10T25:00:00Z",
                "2025-03-10T12:00:60Z",
                "2025-03-10",
                "2025-03-10T12:00",
            ],
            *[
                "2025-03-10T12:00:00+0530",
                "2025-03-10T12:00:00.Z",
                "2025-03-10T12:00:00Z\n",
                "0000-01-01T00:00:00Z",
            ],
            *[
                "",
                "now",
                None,
                True,
                0,
                1741608000123,
                "1741608000123",
                253402300799999,
                253402300800000,
                -1,
                1.5e12,
            ],
        ]
    ),
    *(
        make_order_json(channel=value)
        for value in ["web", "", "7", 7, "true", True, '{"a":1}', {"a": 1}, "~", None]
    ),
    *(make_order_json(gift=value) for value in [True, False, "true", 1]),
    *(
        make_order_json(tags=value)
        for value in [[], ["a", None, ""], ["a", 1], [["a"]], '["a"]', {}]
    ),
    *(
        make_order_json(shipping=value)
        for value in [
            {"town": "x", "price": 4},
            {"town": 1, "price": "4"},
            '{"town":"x"}',
            [],
        ]
    ),
    '{"order_id":"a","shipping":{"town":"x","town":"y","price":1,"price":null}}',
    make_order_json(note='long "\\ text' * 8000, channel="after the note"),
    make_order_json(note='cut "\\ text' * 8000)[:-9],
]


def generate_mutated_payloads(count: int, seed: int = 1) -> list[str]:
    """Generate fuzzed JSON payloads by deleting characters or inserting or substituting JSON syntax characters."""
    rng, payloads = Random(seed), []
    extra_fields = {
        "tags": ['a"b', -0.5, None],
        "shipping": {"town": "é:\n", "price": 1e-7},
        "gift": True,
    }
    for _ in range(count):
        payload = make_order_json(
            quantity=rng.choice([10, "2"]),
            event_time="2025-03-10T12:00:00.5+01:00",
            **extra_fields,
        )
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(payload))
            inserted = rng.choice(["", *'"\\{}[]:,.-+ \t019Eu'])
            payload = payload[:pos] + inserted + payload[pos + rng.randrange(2) :]
        payloads.append(payload)
    return payloads


def make_edge_case_avro_payloads() -> list[bytes | None]:
    order = {
        "order_id": "o1",
        "customer_id": "",
        "product_id": "商品-📦",
        "status": "CANCELLED",
        "event_time": timestamp_at(0),
    }
    valid = encode_avro(order | {"quantity": 3, "price": 9.99})
    header = valid[:5]
    empty_strings = b"\0\0\0"
    price = bytes(8)
    large_pre_epoch_order = {
        "order_id": "x" * 20000,
        "quantity": 1,
        "price": 1,
        "event_time": EPOCH - timedelta(days=9),
    }
    extremes = [
        (-(2**31), -0.0),
        (2**31 - 1, math.inf),
        (0, math.nan),
        (64, 5e-324),
        (-65, 1.7976931348623157e308),
    ]
    return [
        *[
            None,
            b"{}",
            valid,
            valid + b"more",
            b"\1" + valid[1:],
            b"\0\0\0\1\1" + valid[5:],
            b"\0\0\0\0\2",
        ],
        *(valid[:length] for length in range(len(valid))),
        *(
            encode_avro(order | {"quantity": quantity, "price": amount})
            for quantity, amount in extremes
        ),
        encode_avro(order | large_pre_epoch_order),
        *(header + encode_varint(length) + valid[6:] for length in (-1, 2**31, 2**62)),
        *(
            header + encode_varint(len(text)) + text + valid[8:]
            for text in (b"\xff", b"\xc3", b"\xed\xa0\x80", b"\xc0\x80")
        ),
        *(
            header + empty_strings + quantity + price + b"\0\0"
            for quantity in (encode_varint(2**31), b"\x80" * 11, b"\x82\0")
        ),
        *(
            header + empty_strings + b"\2" + price + encode_varint(index) + b"\0"
            for index in (-1, 4, 5)
        ),
        *(
            header + empty_strings + b"\2" + price + b"\0" + encode_varint(millis)
            for millis in (2**63 - 1, -(2**63), -1)
        ),
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    records = _generate_records(rng)
    snapshots = _generate_snapshots(rng)
    avro_records = [
        record(offset, value)
        for offset, value in enumerate(make_edge_case_avro_payloads())
    ]
    return {
        "topic_records": _add_duplicates(rng, records),
        "avro_records": _add_duplicates(rng, avro_records),
        "order_rows": _generate_order_rows(rng, records, snapshots),
        "table_snapshots": snapshots,
        "offset_commits": [
            _commit(rng, commit_id, rng.choice(records))
            for commit_id in rng.sample(range(999), 150)
        ],
        "table_registry": _generate_registry(rng),
        "registry_changes": _add_duplicates(
            rng, [_generate_registry_change(rng, change_id) for change_id in range(90)]
        ),
        "register_requests": _generate_register_requests(rng),
        "live_workers": [
            _generate_worker(rng, table_id) for table_id in rng.sample(TABLE_IDS, 8)
        ],
        "worker_reports": _add_duplicates(rng, _generate_worker_reports(rng)),
        "product_prices": [
            {"product_id": product_id, "unit_price": 2.5}
            for product_id in ("p1", "p2", "", "é")
        ],
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[3]] * 30
    return rng.sample(rows, len(rows))


def _generate_order(rng: Random) -> dict:
    return {
        "order_id": rng.choice(
            ["", "hot", "hot", *(f"o{rng.randrange(60)}" for _ in range(6))]
        ),
        "customer_id": rng.choice(["c1", "c1", "c2", "c3", "", None]),
        "product_id": rng.choice(PRODUCT_IDS),
        "quantity": rng.choice([1, 2, 2, 0, -1, 2**31 - 1]),
        "price": rng.choice(
            [2.5, 5.0, 5.0, 5.004, 0.125, 1.005, 0.1, 0.2, 0.015, 400.0, 0.0, -2.5]
        ),
        "status": rng.choice(ORDER_STATUS_VALUES),
    }


def _generate_records(rng: Random) -> list[dict]:
    payloads = EDGE_CASE_PAYLOADS + [
        json.dumps(
            _generate_order(rng) | {"event_time": _generate_timestamp_string(rng)}
        )
        for _ in range(600)
    ]
    offsets, clocks, records = {}, {}, []
    for value in rng.sample(payloads, len(payloads)) + rng.choices(payloads, k=60):
        topic, partition = topic_partition = rng.choice(TOPIC_NAMES), rng.choice(
            [0, 0, 1, 2]
        )
        offsets[topic_partition] = offsets.get(
            topic_partition, rng.choice([-1, 60, 2**33 - 9])
        ) + rng.choice([1, 1, 1, 1, 2, 70])
        clocks[topic_partition] = clocks.get(
            topic_partition, rng.choice([-3600, -3600, -22000, 21000])
        )
        clocks[topic_partition] += rng.choice([0, 0, 0, 5, 25, 30, 60, 60, 300, 300])
        timestamp = clocks[topic_partition] + rng.choice(
            [0] * 9 + [-1e-6, -10, -60, -900, -1800, -3660]
        )
        key = rng.choice(["c1", "c1", "c2", "", None])
        records.append(
            record(
                offsets[topic_partition],
                value,
                timestamp,
                topic=topic,
                kafka_partition=partition,
                record_key=key,
            )
        )
    # Order response times and gaps between events exactly at, and just past, their thresholds.
    boundary_cases = [
        ("e1", "PLACED", 0),
        ("e1", "CONFIRMED", 900),
        ("e1", "CANCELLED", 900),
        ("e2", "PLACED", 1800),
    ]
    boundary_cases += [
        ("e2", "CONFIRMED", 2700.000001),
        ("e3", "PLACED", 3600.000001),
        ("e3", "CONFIRMED", 3600),
    ]
    boundary_cases += [
        ("e4", "PLACED", SECONDS_PER_DAY - 900),
        ("e5", "PLACED", SECONDS_PER_DAY - 900.000001),
        (None, None, SECONDS_PER_DAY),
    ]
    return records + [
        record(
            offset,
            make_order_json(order_id, customer_id="edge", status=status),
            seconds,
            kafka_partition=7,
        )
        for offset, (order_id, status, seconds) in enumerate(boundary_cases)
    ]


def _generate_timestamp_string(rng: Random) -> str | None:
    return rng.choice(
        [
            None,
            *(timestamp_at(60 * rng.randrange(-70, 10)).isoformat() for _ in range(4)),
        ]
    )


def _generate_snapshots(rng: Random) -> list[dict]:
    ids = sorted(rng.sample(range(-50, 2**40), 120))
    snapshots = []
    heads = {}
    for i, snapshot_id in enumerate(ids):
        table = rng.choice(TABLE_NAMES)
        recent_ids = [s["snapshot_id"] for s in snapshots if s["table_name"] == table][
            -6:
        ] or [None]
        parent_candidates = (
            [heads.get(table)] * 24
            + rng.choices(recent_ids, k=6)
            + [None, snapshot_id, rng.choice(ids), 3]
        )
        heads[table] = snapshot_id
        snapshots.append(
            {
                "snapshot_id": snapshot_id,
                "table_name": table,
                "parent_id": rng.choice(parent_candidates),
                "committed_at": timestamp_at(
                    (i // 6 + rng.choice([0, 0, 0, -3, 2]) - 18) * SECONDS_PER_DAY / 4
                ),
                "table_id": rng.choice(TABLE_IDS[:3]),
                "added_records": rng.randrange(7),
                "file_bytes": rng.randrange(9999),
                "flush_seconds": rng.choice(
                    [
                        0.0,
                        0.05,
                        0.1,
                        0.3,
                        2.5,
                        10.0,
                        44.0,
                        -1.0,
                        None,
                        math.nan,
                        math.inf,
                    ]
                ),
            }
        )
    return snapshots


def _generate_order_rows(
    rng: Random, records: list[dict], snapshots: list[dict]
) -> list[dict]:
    snapshot_keys = [(s["table_name"], s["snapshot_id"]) for s in snapshots]
    snapshot_keys += [
        ("orders", 5),
        ("unlisted", snapshot_keys[0][1]),
        ("Orders", snapshot_keys[-1][1]),
    ] * 3
    sources = rng.sample([r for r in records if r["topic"] in ("orders", "a.b")], 170)
    rows = {}
    for _ in range(600):
        (table, snapshot_id), source = rng.choice(snapshot_keys), rng.choice(sources)
        if source["record_value"] in EDGE_CASE_PAYLOADS or rng.random() < 0.6:
            event_times = [
                None,
                EPOCH - timedelta(microseconds=1),
                *(
                    timestamp_at(-SECONDS_PER_DAY / 4 * rng.randrange(20))
                    for _ in range(9)
                ),
            ]
            order = _generate_order(rng) | {"event_time": rng.choice(event_times)}
            order["price"] = rng.choice(
                [order["price"]] * 9 + [math.nan, math.inf, -math.inf]
            )
        else:
            order = json.loads(source["record_value"])
            order |= {"order_id": order["order_id"] or "", "event_time": None}
        partition_offset = source["kafka_partition"], source[
            "kafka_offset"
        ] + rng.choice([0] * 8 + [1, -200])
        position = dict(
            zip(TABLE_POSITION_KEY, (table, *partition_offset), strict=True)
        ) | {"snapshot_id": snapshot_id}
        rows[table, snapshot_id, partition_offset] = order | position
    return list(rows.values())


def _generate_worker(rng: Random, table_id: str) -> dict:
    return {
        "table_id": table_id,
        "topic": rng.choice([*TOPIC_NAMES, "silent", "É.b", "é_b"]),
        "table_name": rng.choice(TABLE_NAMES[2:] + ["never_written"]),
        "status": rng.choice(REGISTRY_STATUS_VALUES),
        "records_written": rng.choice([0, 5, 5, 90, 2**40]),
        "error_text": rng.choice(ERROR_MESSAGES),
    }


def _generate_registry(rng: Random) -> list[dict]:
    rows = [
        _generate_worker(rng, table_id) | {"created_at": timestamp_at(rng.randrange(3))}
        for table_id in TABLE_IDS[:12]
    ]
    for row, status in zip(rows, ["running", "starting", "stopping"], strict=False):
        row |= {"topic": "orders", "table_name": "orders", "status": status}
    return rows


def _commit(rng: Random, commit_id: int, source: dict) -> dict:
    return {
        "commit_id": commit_id,
        "table_id": rng.choice(TABLE_IDS),
        "topic": source["topic"],
        "kafka_partition": source["kafka_partition"],
        "next_offset": source["kafka_offset"] + rng.choice([0, 1, 1, 1, -5000, 5000]),
        "committed_at": timestamp_at(rng.randrange(9)),
    }


def _generate_registry_change(rng: Random, change_id: int) -> dict:
    values = _generate_worker(rng, rng.choice(TABLE_IDS[2:]))
    null_fields = {
        name: None
        for name in ("topic", "table_name", "status", "records_written")
        if rng.random() < 0.08
    }
    op = rng.choice(["upsert"] * 4 + ["update"] * 3 + ["delete"] * 2 + ["DELETE"])
    return (
        values
        | null_fields
        | {
            "change_id": change_id,
            "changed_at": timestamp_at(rng.randrange(5)),
            "op": op,
        }
    )


def _generate_register_requests(rng: Random) -> list[dict]:
    topics = [
        "orders",
        "a.b",
        "new.one-1",
        "new.one-1",
        "New",
        " ",
        "12",
        12,
        "",
        None,
        ["x"],
        *map(str, range(9)),
    ]
    table_name_fields = [
        {},
        {},
        *({"table_name": name} for name in (None, "", "chosen", "7", 7, False, {})),
    ]
    bodies = [
        json.dumps({"topic": rng.choice(topics)} | rng.choice(table_name_fields))
        for _ in range(70)
    ]
    bodies += [
        None,
        "",
        "[]",
        "{}",
        '{"topic": "cut',
        '{"Topic": "x"}',
        '{"topic": 1, "topic": "last"}',
    ]
    ids = rng.sample(range(999), len(bodies))
    return [
        {
            "request_id": ids.pop(),
            "received_at": timestamp_at(rng.randrange(3)),
            "request_body": body,
        }
        for body in bodies
    ]


def _generate_worker_reports(rng: Random) -> list[dict]:
    polls = sorted(
        {
            (rng.choice(TABLE_IDS[:1] * 5 + TABLE_IDS[:4]), rng.randrange(99))
            for _ in range(220)
        }
    )
    polls.append((TABLE_IDS[9], 0))
    return [
        _generate_worker(rng, table_id) | {"polled_at": timestamp_at(20 * poll)}
        for table_id, poll in polls
    ]
