"""Tests for decoding, timestamping and routing, using Python's JSON parser as the reference.

All payloads are synthetic, and many are intentionally malformed.
"""

import json
import random

from pyspark.sql import functions as F

from tests.support import (
    make_dataframe,
    local,
    message,
    to_epoch_millis,
    collect_sorted_rows,
)
from tillstream.operators.changes import flatten_changes, route_changes
from tillstream.operators.keyed import latest
from tillstream.operators.logs import profile_log_fields, add_receive_timestamps
from tillstream.operators.records import decode, select_rejects, redact_personal_data
from tillstream.schemas import CHANGE_ENTRY, MESSAGE, LOG_POST, TOPIC_SCHEMAS
from tillstream.sources.topics import open_topics

RECEIVED_AT = "2021-04-23 23:59:59.999"
BODIES = [
    "{}",
    " {\r\n} ",
    '{"ts":null}',
    '{"t\\u0073":1,"type":"st\\u0061rtup"}',
    '{"mid":"a","mid":null,"ts":1,"ts":"2"}',
    '{"type":"event","type":"startup","mid":41,"big":12345678901234567890123456789012345678901234567890}',
    '{"ext":{"type":"startup","ts":1,"k":1,"k":[true,null,2.5,"}"]},"ts":-5,"mid":"line\\nbreak \\"\\\\"}',
    '{\n  "type": "Startup",\n  "mid": "设备",\n  "_damage": "none"\n}\n',
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "17",
    "[]",
    "[{}]",
    "{}{}",
    "{},{}",
    "{}]",
    "{},0]",
    "{} x",
    "{}\f",
    "{'a':1}",
]
MALFORMED_BODIES += [
    '{"a":NaN}',
    '{"a":01}',
    '{"a":1,}',
    '{"mid":"x\\q}',
    '{"mid":"x\n}',
    '{"a":"\t"}',
    "{a:1}",
    "{}/**/",
]


def parsed(text):
    """Parse text as a JSON object, returning None if it is invalid or not an object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def generate_mutated_bodies(count):
    rng = random.Random(1)
    for _ in range(count):
        text = rng.choice(BODIES)
        pos = rng.randrange(len(text) + 1)
        yield text[:pos] + rng.choice(["", *'{}[]",:\\ \n0x']) + text[
            pos + rng.randrange(3) :
        ]


def posts(spark, bodies):
    rows = [
        {"post_id": i, "received_at": local(f"{RECEIVED_AT}999"), "body": body}
        for i, body in enumerate(bodies)
    ]
    return make_dataframe(spark, LOG_POST, rows)


def test_timestamping_accepts_only_json_objects_and_changes_only_ts(spark):
    bodies = [*BODIES, *MALFORMED_BODIES, *generate_mutated_bodies(5000)]
    timestamped_rows = add_receive_timestamps(posts(spark, bodies)).collect()
    assert len(timestamped_rows) == len(bodies)
    for row in timestamped_rows:
        body = bodies[row.msg_offset]
        fields = parsed(body)
        if fields is None:
            assert (row.reason, row.payload) == ("unreadable", body)
            continue
        assert (row.reason, row.log_date) == (None, "2021-04-23"), body
        assert parsed(row.payload) == fields | {
            "ts": to_epoch_millis(RECEIVED_AT)
        }, body
        assert [
            name for name, _ in json.loads(row.payload, object_pairs_hook=list)
        ].count("ts") == 1, body
        assert row.topic == ("startup" if fields.get("type") == "startup" else "event")
        assert "\n" not in row.payload and "\r" not in row.payload


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    field_profile = profile_log_fields(
        posts(spark, [BODIES[4], BODIES[6], '{"\\u0063h":[],"n":1e400,"":false}'])
    )
    assert collect_sorted_rows(field_profile, "field", "json_type", "declared") == [
        ("", "boolean", False),
        ("ch", "array", False),
        ("ext", "object", False),
        ("mid", "null", True),
        ("mid", "string", True),
        ("n", "number", False),
        ("ts", "number", True),
        ("ts", "string", True),
    ]


def test_decode_requires_int64_ts_and_reads_other_fields_as_strings(spark):
    values = [2**63 - 1, -7, 2**63, 1.0, "1", True, [1, "a"], {"k": None}, None]
    messages = make_dataframe(
        spark,
        MESSAGE,
        [
            message("startup", offset, mid=value, ts=value)
            for offset, value in enumerate(values)
        ],
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            decode(messages, "startup"), "msg_offset", "mid", "ts", "reason"
        )
    ] == [
        (str(2**63 - 1), 2**63 - 1, None),
        ("-7", -7, None),
        *[
            (text, None, "bad_time")
            for text in (str(2**63), "1.0", "1", "true", '[1,"a"]', '{"k":null}')
        ],
        (None, None, "no_key"),
    ]


def test_decode_preserves_numbers_in_strings_and_nested_values(spark):
    payload = r'{"area":"x\":1.50","uid":"#1.50","os":{"a":[2.5]},"ch":-0,"vs":1.0E+2,"mid":"m","t\u0073":"7"}'
    (row,) = decode(
        make_dataframe(spark, MESSAGE, [message("startup", 1) | {"payload": payload}]),
        "startup",
    ).collect()
    assert (row.area, row.uid, row.os, row.ch, row.vs, row.ts) == (
        'x":1.50',
        "#1.50",
        '{"a":[2.5]}',
        "-0",
        "1.0E+2",
        None,
    )


def test_redacts_passwords_and_phone_numbers_from_rejects(spark):
    truncated = message("order", 3) | {
        "payload": '{"id":"1","consignee_tel" : "139000011'
    }
    rows = [
        message("user", 1, passwd="made-up"),
        message("order", 2, consignee_tel='139"00001111', x=1),
        truncated,
    ]
    rejects = redact_personal_data(
        select_rejects(decode(make_dataframe(spark, MESSAGE, rows), *TOPIC_SCHEMAS))
    )
    assert collect_sorted_rows(rejects, "msg_offset", "reason", "payload") == [
        (1, "no_key", None),
        (2, "no_key", '{"consignee_tel": null, "x": 1}'),
        (3, "unreadable", '{"id":"1","consignee_tel" : null'),
    ]


def test_cdc_routing_filters_tables_by_subscription_pattern(spark):
    insert = {
        "entry_type": "ROWDATA",
        "event_type": "INSERT",
        "row_images": [None, [("id", "1"), ("note", None)]],
    }
    tables = [
        ("shop", "order_info"),
        ("staging", "order_info"),
        ("staging", "user_info"),
        ("staging", "cart_info"),
    ]
    rows = [
        insert | {"seq": seq, "db_name": db, "table_name": table}
        for seq, (db, table) in enumerate(tables)
    ]
    messages = flatten_changes(
        route_changes(
            make_dataframe(spark, CHANGE_ENTRY, rows), r"staging\.(order|cart)_.*"
        )
    )
    assert collect_sorted_rows(
        messages, "msg_offset", "row_pos", "topic", "payload"
    ) == [(1, 1, "order", '{"id":"1"}')]


def test_messages_round_trip_through_kafka_records(spark):
    kafka = open_topics("kafka://broker.invalid:9092?user=accounts")
    assert kafka.servers == "broker.invalid:9092"
    extra_fields = {"row_pos": 3, "key": "设备"}
    messages = make_dataframe(
        spark,
        MESSAGE,
        [
            message(topic, 2**40, f"{RECEIVED_AT}999", id="设备") | extra_fields
            for topic in ("user", "order")
        ],
    )
    broker_metadata = {"offset": F.lit(9), "partition": F.lit(1), "timestamp": F.now()}
    records = kafka.to_records(messages).withColumns(
        broker_metadata
        | {name: F.col(name).cast("binary") for name in ("key", "value")}
    )
    assert collect_sorted_rows(records, "topic") == [("accounts",), ("order",)]
    assert collect_sorted_rows(
        kafka.from_records(records), *MESSAGE
    ) == collect_sorted_rows(messages, *MESSAGE)


def test_selects_latest_record_across_kafka_partitions_without_headers(spark):
    rows = [
        ("old", 0, 9000, "10:00:00"),
        ("new", 1, 4, "10:00:01"),
        ("newest", 1, 5, "10:00:01"),
    ]
    records = spark.createDataFrame(
        [
            (
                "user",
                b"7",
                value.encode(),
                partition,
                offset,
                local(f"2021-04-23 {time}"),
                None,
            )
            for value, partition, offset, time in rows
        ],
        "topic string, key binary, value binary, partition int, offset bigint, timestamp timestamp,"
        " headers array<struct<key: string, value: binary>>",
    )
    messages = open_topics("kafka://broker.invalid:9092").from_records(records)
    assert collect_sorted_rows(latest(messages, ["key"]), "payload") == [("newest",)]
