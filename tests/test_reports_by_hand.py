"""Boundary-case tests for reports, using small inputs with hand-computed expected results."""

import heapq
import json
import re
from collections import defaultdict

import pytest

from tests import made_up
from tests.made_up import at, epoch
from tests.support import (
    generate_hot_key_events,
    make_input_df,
    read_input_rows,
    get_physical_plan,
    stage_widths,
    values,
)
from zonemetrics.operators.slices import SLICE_ROWS_SETTING
from zonemetrics.plans.catalog import get_named_queries
from zonemetrics.reports import freshness
from zonemetrics.reports.freshness import eviction_lifetimes
from zonemetrics.session import TASK_ROWS_SETTING, materialize, overridden

KEY = "dist:Z:bins=5"


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on the given rows. IDs default to the row index in each table."""

    def run(name: str, **tables: list[dict]) -> list[tuple]:
        tables_with_ids = {
            table: [
                {"record_id": n, "feature_id": n, "ts": at(0), **row}
                for n, row in enumerate(rows)
            ]
            for table, rows in tables.items()
        }
        return values(
            get_named_queries()[name](
                spark, made_up.write_tables(tmp_path, tables_with_ids)
            )
        )

    return run


def event(kind: str, second: float, **fields) -> dict:
    return {"kind": kind, "epoch_s": epoch(second), "cache_key": KEY, **fields}


def test_eviction_is_premature_only_if_miss_occurs_within_ttl(report):
    log = [
        ("eviction", -1),
        ("response", 0),
        ("hit", 0),
        ("hit", 10),
        ("eviction", 10),
        ("eviction", 5),
        ("miss", 60),
    ]
    actual = report(
        "eviction_lifetimes", metric_events=[event(*entry) for entry in log]
    )
    assert actual == [
        (0, KEY, None, None, None),
        (4, KEY, 10, 2, False),
        (5, KEY, 5, 1, True),
    ]


def test_eviction_lifetimes_splits_large_input_across_tasks(spark):
    with overridden(
        spark, {SLICE_ROWS_SETTING: "100", TASK_ROWS_SETTING: "500"}
    ), stage_widths(spark) as task_counts:
        actual = values(eviction_lifetimes(generate_hot_key_events(spark, 16_000)))
    assert actual == [(n, f"key-{n // 4 % 2}", 2, 1, True) for n in range(2, 16_000, 4)]
    assert max(task_counts) >= 16_000 // 500


def test_eviction_lifetimes_shuffles_events_once_and_materializes_only_evictions(
    spark, monkeypatch
):
    captured_dfs = []

    def materialize_spy(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(freshness, "materialize", materialize_spy)
    assert eviction_lifetimes(generate_hot_key_events(spark, 400)).count() == 100
    assert {df.count() for df in captured_dfs} == {100}
    assert (
        len(
            re.findall(
                r"hashpartitioning\(.*cache_key",
                get_physical_plan(captured_dfs[0].select("*")),
            )
        )
        == 1
    )


def test_eviction_lifetimes_deduplicates_and_ignores_events_without_key_kind_or_time(
    spark, either_path
):
    log = (
        [("response", 0)] * 12
        + [("hit", 0)] * 20
        + [("eviction", 1)] * 2
        + [("miss", 1)] * 12
    )
    log += (
        [("hit", 60)] * 5
        + [("response", 70)] * 12
        + [("hit", 71)] * 3
        + [("eviction", 72), ("miss", 129)]
    )
    events = [event(*entry, record_id=n) for n, entry in enumerate(log)]
    edge_cases = [
        event("hit", 0.5, record_id=12),
        event("eviction", -1, record_id=None),
        event(None, 2),
    ]
    for kind in ("response", "hit", "eviction"):
        edge_cases += [
            event(kind, 1, cache_key=None),
            event(kind, 1, cache_key=""),
            event(kind, 1, epoch_s=None),
        ]
    actual = values(
        eviction_lifetimes(
            make_input_df(
                spark,
                "metric_events",
                events * 2 + [events[12], events[32]] * 40 + edge_cases,
            )
        )
    )
    assert actual[0] == (None, KEY, None, None, None)
    assert actual[1:] == [
        (32, KEY, 1, 21, False),
        (33, KEY, 1, 21, False),
        (66, KEY, 2, 3, True),
    ]


def test_simultaneous_expiry_and_insert_does_not_increase_peak_occupancy(report):
    responses = [
        dict(cache_key=key, ts=at(second))
        for key, second in [("a", 15), ("a", 30), ("b", 90), ("", 20)]
    ]
    assert report("store_occupancy", responses=responses) == [
        (at(0), 1, 0.75),
        (at(60), 1, 1),
        (at(120), 1, 0.5),
    ]


def test_anomaly_requires_five_prior_minutes_and_latency_above_3x_median(report):
    events = [
        event("response", 60 * minute, latency=value)
        for minute, value in enumerate([1, 1, 1, 1, 9, 3, 3.5])
    ]
    actual = [row[3:] for row in report("latency_anomalies", metric_events=events)]
    assert actual == [(None, False)] * 5 + [(1, False), (1, True)]


def test_hourly_burn_rate_excludes_failures_after_exactly_one_hour(report):
    latencies = [(0, 5.0), (3300, 4.999), (3600, 0.1), (3600, None)]
    events = [
        event("dlq", 299.9),
        *(event("response", second, latency=value) for second, value in latencies),
    ]
    actual = [row[2:] for row in report("latency_budget_burn", metric_events=events)]
    expected = [(2, 2, 100, 100, 100), (1, 0, 0, 200 / 3, 200 / 3), (1, 0, 0, 0, 50)]
    assert actual == [pytest.approx(row) for row in expected]


def test_wrong_hit_audit_flags_threshold_mismatch(report):
    request_params = [(1, 0.7), (60.9, None), (61, 0.7), (2, 0.3)]
    actual = report(
        "wrong_hit_audit",
        requests=[
            dict(op="Q5", zone_id="Z", ts=at(second), confidence_min=value)
            for second, value in request_params
        ],
        work_items=[
            dict(cache_key=KEY, started_at=at(0), request=dict(confidence_min=0.3))
        ],
        responses=[dict(cache_key=KEY, started_at=at(0), ts=at(1))],
    )
    assert actual == [(0, KEY, 0, 0.7, 0.3), (1, KEY, 0, 0, 0.3)]


def test_forwarding_audit_ignores_retries_and_flags_forwarded_hits(report):
    arrivals = [("hit", 59), ("lost", 60), ("fine", 60)]
    attempts = [("hit", None), ("lost", 1), ("fine", 0)]
    actual = report(
        "forwarding_audit",
        requests=[
            dict(op="Q5", zone_id="Z", request_id=name, ts=at(second))
            for name, second in arrivals
        ],
        work_items=[
            dict(request=dict(request_id=name), retry_count=retries)
            for name, retries in attempts
        ],
        responses=[dict(cache_key=KEY)],
    )
    assert actual == [("hit", 1, 0, 1, "needless"), ("lost", 1, 1, 0, "not_forwarded")]


def test_rejection_uses_first_matching_reason(report):
    messages = [
        [],
        {},
        {"operacion": "Q4"},
        {"operacion": "Q5", "bins": "x"},
        {"operacion": "Q1", "confidence_min": "x"},
    ]
    messages += [{"operacion": "Q5", "confidence_min": "x"}, {"operacion": "q1"}]
    actual = report(
        "rejection_reasons",
        request_messages=[dict(payload=json.dumps(message)) for message in messages],
    )
    expected = [
        ("bad_bins", 1, 3),
        ("bad_threshold", 1, 4),
        ("comparison", 1, 2),
        ("unknown_operation", 2, 1),
    ]
    assert [row[1:] for row in actual] == [*expected, ("unreadable", 1, 0)]


def test_raw_request_results_use_complete_cache_keys(report):
    messages = [
        {"operacion": "Q2", "zona_id": "Z", "confidence_min": " 0.5"},
        {"operacion": "Q4", "zona_id_a": "Z", "zona_id_b": "Y"},
        {"operacion": "Q5", "zona_id": "Z", "bins": 0},
    ]
    actual = report(
        "answer_request_messages",
        request_messages=[dict(payload=json.dumps(message)) for message in messages],
        features=[
            dict(zone_id="Z", confidence=value, area=10 * value)
            for value in (0.25, 0.5, 1.0)
        ],
        zones=[dict(zone_id="Z", zone_area=2.0)],
    )
    assert [
        (status, key, json.loads(result or "null"))
        for _, status, key, result, _ in actual
    ] == [
        ("answered", "area:Z:conf=0.5", {"promedio_area": 7.5, "total_area": 15}),
        (
            "answered",
            "compare:Z:Y:conf=0.0",
            {"zona_a": 1.5, "zona_b": 0, "ganador": "Z"},
        ),
        ("bad", None, None),
    ]


def test_results_are_unpacked_only_if_schema_matches_key(report):
    def make_histogram(entries):
        return {"bins": 1, "histograma": entries}

    cases = [
        ("count:Z", {"conteo": 3, "densidad": 1}, ("count", "ok", 3)),
        ("area:", {"promedio_area": 1, "total_area": 2.5}, ("area", "ok", 1, 2.5)),
        (
            "compare:A:B",
            {"zona_a": 1, "zona_b": 2, "ganador": None},
            ("compare", "ok", 1, 2),
        ),
        (KEY, make_histogram([]), ("dist", "ok", 1, [])),
        (
            KEY,
            make_histogram([{"intervalo": "x", "frecuencia": 2}]),
            ("dist", "ok", 1, [{"label": "x", "frequency": 2}]),
        ),
        (None, {"conteo": 3}, ("no_key",)),
        ("count", {"conteo": 3}, ("unknown_operation",)),
        ("density:Z", [{"densidad": 1}], ("density", "unreadable")),
        ("density:Z", {"densidad": "1"}, ("density", "wrong_shape")),
        ("count:Z", {"conteo": 3.0}, ("count", "wrong_shape")),
        ("count:Z", {"conteo": 2**63}, ("count", "wrong_shape")),
        ("compare:A:B", {"zona_a": 1, "zona_b": 2}, ("compare", "wrong_shape")),
        (
            "compare:A:B",
            {"zona_a": 1, "zona_b": 2, "ganador": 7},
            ("compare", "wrong_shape"),
        ),
        *[
            (KEY, make_histogram(entries), ("dist", "wrong_shape"))
            for entries in [
                [5, []],
                [None],
                {"intervalo": "x", "frecuencia": 2},
                [{"intervalo": 1, "frecuencia": 2}],
            ]
        ],
    ]
    actual = report(
        "unpack_responses",
        responses=[dict(cache_key=k, result_json=json.dumps(r)) for k, r, _ in cases],
    )
    assert [
        tuple(value for value in row[1:] if value is not None) for row in actual
    ] == [case[2] for case in cases]


def test_pool_sizing_matches_sequential_queue_simulation(
    spark, awkward_dir, either_path
):
    expected = []
    for pool_size in (1, 2, 4, 8, 16):
        free_at = [at(-(10**6))] * pool_size
        waits_by_hour = defaultdict(list)
        for arrival in sorted(
            row["ts"] for row in read_input_rows(awkward_dir, "work_items")
        ):
            start = max(arrival, free_at[0])
            heapq.heapreplace(free_at, start + (at(0.5) - at(0)))
            waits_by_hour[arrival.replace(minute=0, second=0, microsecond=0)].append(
                (start - arrival).total_seconds()
            )
        for hour, waits in waits_by_hour.items():
            mean = pytest.approx(sum(waits) / len(waits))
            expected.append(
                (
                    pool_size,
                    hour,
                    len(waits),
                    mean,
                    max(waits),
                    sum(wait >= 4.5 for wait in waits),
                )
            )
    assert (
        values(get_named_queries()["responder_pool_sizing"](spark, awkward_dir))
        == expected
    )
