"""Synthetic test data, including deliberately malformed messages."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BASE_TIME = datetime(2025, 3, 11, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RECORD_FIELDS = {"record_id": pa.int64(), "ts": _TIMESTAMP_TYPE}
_REQUEST_FIELDS = {
    "request_id": pa.string(),
    "op": pa.string(),
    "zone_id": pa.string(),
    "confidence_min": pa.float64(),
    "zone_a": pa.string(),
    "zone_b": pa.string(),
    "bins": pa.int32(),
}
_ITEM_FIELDS = {"cache_key": pa.string(), "retry_count": pa.int32()}
_MESSAGE_FIELDS = {**_RECORD_FIELDS, "payload": pa.string()}
COLUMNS = {
    "zones": {"zone_id": pa.string(), "zone_area": pa.float64()},
    "features": {
        "feature_id": pa.int64(),
        "zone_id": pa.string(),
        "area": pa.float64(),
        "confidence": pa.float64(),
    },
    "requests": {**_RECORD_FIELDS, **_REQUEST_FIELDS},
    "work_items": {
        **_RECORD_FIELDS,
        **_ITEM_FIELDS,
        "request": pa.struct(_REQUEST_FIELDS),
        "started_at": _TIMESTAMP_TYPE,
    },
    "responses": {
        **_RECORD_FIELDS,
        **_ITEM_FIELDS,
        "result_json": pa.string(),
        "started_at": _TIMESTAMP_TYPE,
    },
    "metric_events": {
        **_RECORD_FIELDS,
        **_ITEM_FIELDS,
        "epoch_s": pa.float64(),
        "kind": pa.string(),
        "latency": pa.float64(),
        "service": pa.string(),
    },
    "request_messages": _MESSAGE_FIELDS,
    "dead_letter_messages": _MESSAGE_FIELDS,
    "metric_posts": _MESSAGE_FIELDS,
    "metric_messages": _MESSAGE_FIELDS,
}

_ZONES = ["AV-01"] * 12 + [
    "av-01",
    "AV-01 ",
    "a:b",
    'say "so"',
    "Ñ-1",
    "Ñ-1",
    "😀",
    "￮",
    "None",
    "",
    None,
]
_THRESHOLDS = [0.5] * 8 + [
    None,
    None,
    0.0,
    0.25,
    0.3,
    0.7,
    1.0,
    1.5,
    -0.2,
    0.0005,
    0.00002,
]
_OPS = ["Q1"] * 4 + ["Q2", "Q3", "Q4", "Q5", "Q5", "q1", "Q9", "", None]
_KINDS = ["hit", "miss", "response"] * 4 + [
    "eviction",
    "eviction",
    "retry",
    "retry",
    "dlq",
    "bad",
    "HIT",
    None,
]
_KEYS = ["count:AV-01:conf=0.5"] * 8 + [
    "dist:AV-01:bins=5",
    "dist:AV-01:bins=5",
    "area:a:b:conf=0.5",
    "density:None:conf=0.5",
    "count::conf=0.5",
    "count:😀:conf=0.5",
    "count:￮:conf=0.5",
    "compare:AV-01:a:conf=0.5",
    "count:",
    "",
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "{}",
    "{ }",
    "null",
    "17",
    '"text"',
    "[]",
    '[{"tipo":"hit"}]',
    "{'tipo':1}",
    '{"tipo":"hit"} x',
]
_MISTYPED_VALUES = [
    None,
    "1",
    " 0.5 ",
    "5e-1",
    "0,5",
    "high",
    "",
    7.9,
    2,
    3.0,
    -1,
    10**11,
    True,
    [1],
    {"tipo": "x"},
]


def at(seconds: float) -> datetime:
    """Return :data:`BASE_TIME` plus ``seconds`` as a datetime."""
    return BASE_TIME + timedelta(seconds=seconds)


def epoch(seconds: float) -> float:
    """Return :data:`BASE_TIME` plus ``seconds`` as a Unix timestamp."""
    return BASE_TIME.timestamp() + seconds


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, pa.schema(COLUMNS[name]))


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random rows from coarse-grained values so that ties and exact boundary cases are common."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_offset_s() -> float:
        return (
            choice([-300, -300, -300, 10_500])
            + 2.5 * rng.randrange(240)
            + choice([0] * 8 + [1e-6, -1e-6])
        )

    def add_record_fields(rows: list[dict]) -> list[dict]:
        ids = rng.sample(range(10**6), len(rows))
        return [
            {"ts": at(random_offset_s()), **row, "record_id": record_id}
            for row, record_id in zip(rows, ids)
        ]

    def make_request() -> dict:
        return {
            "request_id": choice([None] + [f"r{rng.randrange(300)}"] * 9),
            "op": choice(_OPS),
            "zone_id": choice([*_ZONES, "flat", "zero", "bare"]),
            "confidence_min": choice(_THRESHOLDS),
            "zone_a": choice([*_ZONES[10:], *"pqrstuvw"]),
            "zone_b": choice([*_ZONES[10:], *"pqrstuvw"]),
            "bins": choice([None, 5, 5, 1, 2, 4, 10, 0, -3]),
        }

    def make_event() -> dict:
        event_time_s = random_offset_s()
        return {
            "ts": at(event_time_s + choice([0, 0, 0, 2.5, -5, 120, 122.5, 150, 400])),
            "epoch_s": choice([None] + [epoch(event_time_s)] * 20),
            "kind": choice(_KINDS),
            "cache_key": choice([*_KEYS, None, f"count:z{rng.randrange(40)}:conf=0.5"]),
            "retry_count": choice([0, 0, 1, 3, None]),
            "latency": choice([0.0, 0.25, 0.2501, 5.0, -1.5, 40.0, None, rng.random()]),
            "service": choice(["cache", "cache", "cache-02", "", None]),
        }

    def make_request_payload() -> dict:
        names = [
            "request_id",
            "operacion",
            "zona_id",
            "confidence_min",
            "zona_id_a",
            "zona_id_b",
            "bins",
        ]
        return dict(zip(names, make_request().values()))

    def make_event_payload() -> dict:
        names = ["timestamp", "tipo", "clave", "retry_count", "latencia", "service"]
        return dict(zip(names, list(make_event().values())[1:]))

    def make_dead_letter_payload() -> dict:
        return {
            "key": choice(_KEYS),
            "request": make_request_payload(),
            "retry_count": 3,
            "inicio": epoch(rng.randrange(9) / 2),
        }

    def make_fuzzed_message(fields: dict) -> dict:
        for name in list(fields):
            if rng.random() < 0.08:
                del fields[name]
            elif rng.random() < 0.08:
                fields[name] = choice(
                    [None, "1741651200", True]
                    if name in ("timestamp", "inicio")
                    else _MISTYPED_VALUES
                )
        if rng.random() < 0.1:
            fields[choice(["Tipo", "extra", ""])] = choice(_MISTYPED_VALUES)
        text = json.dumps(
            fields, indent=choice([None, None, 1]), ensure_ascii=choice([True, False])
        )
        return {
            "payload": choice(
                [text] * 10
                + [
                    f" {text}\n",
                    text[: rng.randrange(len(text))],
                    choice(_MALFORMED_PAYLOADS),
                ]
            )
        }

    work_items, responses = [], []
    for _ in range(300):
        start = random_offset_s()
        item = {
            "cache_key": choice(_KEYS),
            "request": make_request(),
            "started_at": at(start),
        }
        for attempt in choice([[0], [0], [None], [0, 0], [0, 1], [0, 1, 2], [1]]):
            work_items.append(
                {
                    **item,
                    "retry_count": attempt,
                    "ts": at(start + 5 * (attempt or 0) + choice([0, 0, 20])),
                }
            )
            if rng.random() < 0.4:
                item_fields = {
                    **item,
                    "retry_count": attempt,
                    choice(["", "", "", "", "", "cache_key", "started_at"]): None,
                }
                response_fields = {
                    "ts": at(start + choice([0, 2.5, 5, 10, 15, 60, -5])),
                    "result_json": choice([*"112", None]),
                }
                responses += [{**item_fields, **response_fields}] * choice([1, 1, 1, 2])

    confidences = [
        None,
        0.0,
        1.0,
        0.29,
        0.57,
        0.58,
        0.0001,
        *(step / 20 for step in range(20)),
    ]
    features = [
        (
            choice(_ZONES),
            choice([None, 0.0, 2.5, 1e6, rng.random()]),
            choice(confidences),
        )
        for _ in range(400)
    ]
    features += [("flat", 1.0, 0.5), ("flat", None, 0.5), ("flat", 1.0, 0.4999)]
    features += [("zero", None, 0.0), ("void", 1.0, None)]
    zones = {"AV-01": 0.625, "a:b": 2.0, "bare": 2.0, "": 1.5}
    events = add_record_fields([make_event() for _ in range(900)])
    return {
        "zones": [{"zone_id": zone, "zone_area": area} for zone, area in zones.items()],
        "features": [
            dict(zip(COLUMNS["features"], (n, *row))) for n, row in enumerate(features)
        ],
        "requests": add_record_fields([make_request() for _ in range(500)]),
        "work_items": add_record_fields(work_items),
        "responses": add_record_fields(responses),
        "metric_events": events + rng.choices(events, k=100) + events[:1] * 30,
        "request_messages": add_record_fields(
            [make_fuzzed_message(make_request_payload()) for _ in range(500)]
        ),
        "dead_letter_messages": add_record_fields(
            [make_fuzzed_message(make_dead_letter_payload()) for _ in range(300)]
        ),
        "metric_posts": add_record_fields(
            [make_fuzzed_message(make_event_payload()) for _ in range(500)]
        ),
        "metric_messages": add_record_fields(
            [make_fuzzed_message(make_event_payload()) for _ in range(500)]
        ),
    }
