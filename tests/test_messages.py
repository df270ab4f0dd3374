"""Tests for JSON message serialization and request cache keys. All payloads are synthetic."""

import json
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.made_up import BASE_TIME, epoch
from tests.support import make_input_df, read_input_rows, messages, records, values
from zonemetrics.functions.numbers import compact_text, format_plain_decimal
from zonemetrics.operators.events import parse_posts, normalize_events, validate_events
from zonemetrics.operators.requests import (
    parse_request_messages,
    with_request_key,
    route_requests,
    to_work_items,
)
from zonemetrics.plans.lifecycle import queries
from zonemetrics.sources import wire
from zonemetrics.sources.topics import from_kafka_records, open_topic

# Intentionally malformed. A lenient parser accepts most of them.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    '[{"tipo":"hit"}]',
    '{"tipo":"hit"',
    '{"tipo":"hit"} x',
    '{"tipo":"hit"}}',
    '{"tipo":"hit"}]}',
    '{"tipo":"hit"},{"tipo":"hit"}',
    '{"tipo":"hit",}',
    '{"tipo":"hit","timestamp":5}],"x":[1',
    '{"tipo":"hit","timestamp":5}],"closed":true} junk',
    '{"tipo":"hit"},{"_seal":"x"}]} junk',
    '{}],"body":[{},{"tipo":"hit"}',
    "{'tipo':'hit'}",
    '{"tipo":"hit","latencia":NaN}',
    '{"tipo":"hit","clave":[1,x]}',
    '{"tipo":"hit","clave":"\\x,"latencia":1}',
]


def parsed_object(payload: str | None) -> dict | None:
    try:
        value = json.loads(payload or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_number_formatting_matches_python(spark):
    rng = random.Random(1)
    numbers = [n / 10**4 for n in range(-50, 10_050)]
    numbers += [rng.random() * 10.0 ** rng.randint(-30, 14) for _ in range(5000)]
    df = spark.createDataFrame([(number,) for number in numbers], "x DOUBLE")
    for number, plain, compact in values(
        df.select("x", format_plain_decimal(df.x), compact_text(df.x))
    ):
        assert (plain, compact) == (
            np.format_float_positional(number, trim="0"),
            repr(number),
        )


def test_extreme_numbers_use_shortest_representation(spark):
    numbers = [
        2e23,
        1e23,
        -(2.0**-44),
        5e-324,
        1.7976931348623157e308,
        *(2.0**power for power in range(-20, 60)),
    ]
    df = spark.createDataFrame([(number,) for number in numbers], "x DOUBLE")
    for number, plain in values(df.select("x", format_plain_decimal(df.x))):
        assert plain == np.format_float_positional(number, trim="0")
    requests_df = wire.decode_requests(
        messages(
            spark, '{"operacion":"Q5","bins":1e40}', '{"operacion":"Q5","bins":-0.5}'
        )
    )
    assert values(with_request_key(requests_df), "cache_key") == [
        ("dist:None:bins=0",),
        (f"dist:None:bins={10**40}",),
    ]


def test_fuzzed_payload_validation_matches_strict_parser(spark):
    rng = random.Random(0)
    fragments = [
        *'{}[],:"\\ 1-.e\n',
        '"x":',
        "null",
        '],"body":[',
        '"body":',
        "{}",
        "]}",
        "[1",
        '"tipo"',
    ]
    texts = []
    for _ in range(20_000):
        text = '{"tipo":"hit","latencia":[1,{"a":"b"}],"clave":{"c":[]},"timestamp":5}'
        for _ in range(rng.randint(1, 4)):
            position = rng.choice([0, len(text), rng.randrange(len(text))])
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.randrange(2) :]
            )
        texts.append(text)
    posts_df = messages(spark, *texts)
    expected = {(text, parsed_object(text) is not None) for text in texts}
    assert set(values(wire.decode_events(posts_df), "payload", "readable")) == expected
    published = values(
        normalize_events(validate_events(parse_posts(posts_df))[0]), "payload"
    )
    assert len(published) == sum(map(bool, map(parsed_object, texts)))
    assert all(parsed_object(payload) for (payload,) in published)


def test_nested_request_preserves_numeric_precision(spark):
    requests = [
        '{"a":12345678901234567890.5,"b":[-1e400,0.10000000000000000000001],"c":"7 \\" 8"}',
        "1.50",
        '"2"',
    ]
    messages_df = messages(
        spark, *[f'{{"inicio":1,"request":{request}}}' for request in requests]
    )
    assert values(
        wire.decode_work_items(messages_df), "record_id", "request_json"
    ) == list(enumerate(requests))


def test_request_cache_keys_and_routing(spark):
    cases = [
        (dict(op="Q1", zone_id="Z1"), "count:Z1:conf=0.5", "count:Z1:conf=0.0"),
        (
            dict(op="Q2", zone_id="Z2", confidence_min=1.0),
            "area:Z2:conf=1.0",
            "area:Z2:conf=1.0",
        ),
        (
            dict(op="Q3", confidence_min=5e-4),
            "density:None:conf=0.0005",
            "density:None:conf=0.0005",
        ),
        (
            dict(op="Q4", zone_a="Z1", confidence_min=0.3),
            None,
            "compare:Z1:None:conf=0.3",
        ),
        (
            dict(op="Q5", zone_id="Z1", confidence_min=0.7),
            "dist:Z1:bins=5",
            "dist:Z1:bins=5:conf=0.7",
        ),
        (dict(op="Q5", zone_id="Z1", bins=-3), "dist:Z1:bins=-3", None),
        (dict(op="q1", zone_id="Z1"), None, None),
    ]
    keyed_df = with_request_key(
        with_request_key(make_input_df(spark, "requests", [case[0] for case in cases])),
        "complete",
        "complete_key",
    )
    assert values(keyed_df, "record_id", "cache_key", "complete_key") == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]
    valid_df, invalid_df = route_requests(keyed_df)
    assert valid_df.count() == 5 and values(invalid_df, "op") == [("Q4",), ("q1",)]
    with pytest.raises(ValueError):
        with_request_key(keyed_df, "other")


def test_payload_must_be_single_well_formed_object(spark):
    decoded_df = wire.decode_events(messages(spark, *INVALID_JSON_OBJECTS))
    assert set(values(decoded_df, "readable", "kind")) == {(False, None)}
    assert validate_events(parse_posts(messages(spark, "{}", *INVALID_JSON_OBJECTS)))[
        0
    ].isEmpty()


def test_type_mismatch_does_not_affect_other_fields(spark):
    payload = '{"latencia":{"tipo":"in"},"retry_count":1.0,"timestamp":"5","clave":[1, 2],"tipo":"hit","Service":"x"}'
    decoded_df = wire.decode_events(messages(spark, payload))
    assert values(decoded_df, *[field.column for field in wire.EVENT_FIELDS]) == [
        (None, "hit", "[1,2]", None, None, None)
    ]


def test_requests_accept_numeric_strings(spark):
    fragments = [
        '" 0.7 ","bins":"7.9"',
        '"5e-1","bins":null',
        'null,"bins":-0.9',
        '"0,5","bins":3e9',
        "true",
    ]
    payloads = [f'{{"operacion":"Q5","confidence_min":{text}}}' for text in fragments]
    parsed_df = parse_request_messages(messages(spark, *payloads))
    assert values(parsed_df, "record_id", "threshold", "bins", "valid") == [
        (0, 0.7, 7, True),
        (1, 0.5, 5, True),
        (2, 0.0, 0, False),
        (3, None, None, False),
        (4, None, 5, False),
    ]


def test_defaults_apply_only_to_missing_fields(spark):
    post = ' {\n"latencia": null, "retry_count": 1.0, "origin": {"tipo": "edge"}}'
    normalized_df = normalize_events(parse_posts(messages(spark, post)))
    [(text,)] = values(normalized_df, "payload")
    assert "\n" not in text and '"retry_count": 1.0' in text
    assert json.loads(text) == {
        **json.loads(post),
        "timestamp": epoch(0),
        "tipo": "unknown",
        "service": "cache",
    }
    assert values(normalize_events(parse_posts(normalized_df)), "payload") == [(text,)]


def test_work_item_preserves_original_request(spark):
    raw = '{"operacion": "Q1",\n "zona_id": "Z1", "confidence_min": "0.30", "client": {"app": "atlas"}}'
    encoded_df = wire.encode_work_items(
        to_work_items(with_request_key(wire.decode_requests(messages(spark, raw))))
    )
    expected = {
        "key": "count:Z1:conf=0.3",
        "request": json.loads(raw),
        "retry_count": 0,
        "inicio": epoch(0),
    }
    assert json.loads(encoded_df.first().payload) == expected

    typed_df = to_work_items(
        with_request_key(make_input_df(spark, "requests", [dict(op="Q5", bins=3)]))
    )
    assert values(
        typed_df, "cache_key", "request.bins", "retry_count", "started_at"
    ) == [("dist:None:bins=3", 3, 0, BASE_TIME)]


def test_work_item_encoding_preserves_fields(spark, data_dir):
    encoded = {
        row["record_id"]: row
        for row in records(queries.encode_work_items(spark, data_dir))
    }
    work_items = read_input_rows(data_dir, "work_items")
    assert len(encoded) == len(work_items)
    for item in work_items:
        row = encoded[item["record_id"]]
        payload = row.pop("payload")
        assert row.items() <= {**item, **item["request"]}.items()
        assert json.loads(payload) == {
            "key": item["cache_key"],
            "request": {
                field.wire: item["request"][field.column]
                for field in wire.REQUEST_FIELDS
            },
            "retry_count": item["retry_count"],
            "inicio": item["started_at"].timestamp(),
        }


def test_dead_letter_report_includes_every_message(spark, data_dir):
    report = {
        row["record_id"]: row
        for row in records(queries.stream_dead_letter_report(spark, data_dir))
    }
    dead_letters = read_input_rows(data_dir, "dead_letter_messages")
    assert len(report) == len(dead_letters)
    for message in dead_letters:
        row, body = report[message["record_id"]], parsed_object(message["payload"])
        assert row["readable"] == (body is not None)
        body = body or {}
        retries = body.get("retry_count")
        request = body.get("request")
        assert row["retry_count"] == (
            retries if type(retries) is int and abs(retries) < 2**31 else None
        )
        assert json.loads(row["request_json"] or "null") == request
        fields = request if isinstance(request, dict) else {}
        expected_values = [
            body.get("key"),
            fields.get("request_id"),
            fields.get("operacion"),
            fields.get("zona_id"),
        ]
        for column, expected in zip(
            ["cache_key", "request_id", "op", "zone_id"], expected_values
        ):
            assert expected == (
                row[column]
                if isinstance(expected, str | None)
                else json.loads(row[column])
            )


def test_kafka_url_parsing_and_record_conversion(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/metrics")
    assert topic.read_options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "metrics",
        "startingOffsets": "earliest",
    }
    assert topic.write_options["topic"] == "metrics"
    kafka_df = spark.createDataFrame(
        [(0, 7, '{"a":"ñ"}'.encode()), (1, 7, None)],
        "partition INT, offset BIGINT, value BINARY",
    ).withColumn("timestamp", lit(BASE_TIME))
    assert values(from_kafka_records(kafka_df)) == [
        (7, BASE_TIME, '{"a":"ñ"}'),
        (2**48 + 7, BASE_TIME, None),
    ]
