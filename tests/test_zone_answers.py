"""Tests for the five operations on a small feature table, and for histogram parity with ``pandas.cut``."""

import json
import random
import re

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    FileStreamSource,
    assert_same_rows,
    make_input_df,
    read_input_rows,
    get_physical_plan,
    records,
    values,
)
from zonemetrics.jobs.feature_tables import publish_features
from zonemetrics.operators.answers import answer_requests
from zonemetrics.operators.histograms import labelled_histograms
from zonemetrics.operators.requests import request_params
from zonemetrics.operators.zones import filter_features, with_matches
from zonemetrics.plans.zones import queries
from zonemetrics.sources.results import ResultTable
from zonemetrics.sources.tables import read_tables, read_features, table_path
from zonemetrics.sources.topics import FolderTopic
from zonemetrics.sources.wire import decode_answers
from zonemetrics.streaming.responder import start_responder
from zonemetrics.streaming.sinks import wait_for_all

FEATURES = [
    ("Z1", 100.0, 0.0),
    ("Z1", 200.0, 0.25),
    ("Z1", 50.0, 0.5),
    ("Z1", 150.0, 0.75),
    ("Z1", 400.0, 1.0),
    ("Z2", 10.0, 0.5),
    ("Z2", 30.0, 0.5),
    ("Z3", 500.0, 0.0),
    ("Z9", 20.0, 0.9),
]
ZONES = {"Z1": 0.625, "Z2": 0.5, "Z3": 2.0, "Z4": 1.5}


def histogram(*bins: tuple[str, int]) -> dict:
    return {
        "bins": len(bins),
        "histograma": [{"intervalo": label, "frecuencia": n} for label, n in bins],
    }


CASES = {
    "the threshold is inclusive": (
        dict(op="Q1", zone_id="Z1", confidence_min=0.5),
        {"conteo": 3},
    ),
    "the default threshold is 0": (dict(op="Q1", zone_id="Z1"), {"conteo": 5}),
    "no zone matches nothing": (dict(op="Q1"), {"conteo": 0}),
    "area": (
        dict(op="Q2", zone_id="Z1", confidence_min=0.5),
        {"promedio_area": 200, "total_area": 600},
    ),
    "no area is zero": (
        dict(op="Q2", zone_id="Z4"),
        {"promedio_area": 0, "total_area": 0},
    ),
    "density": (dict(op="Q3", zone_id="Z1", confidence_min=0.5), {"densidad": 4.8}),
    "an unlisted zone has a surface of 1": (
        dict(op="Q3", zone_id="Z9"),
        {"densidad": 1},
    ),
    "comparison": (
        dict(op="Q4", zone_a="Z1", zone_b="Z2"),
        {"zona_a": 8, "zona_b": 4, "ganador": "Z1"},
    ),
    "a tie goes to the second zone": (
        dict(op="Q4", zone_a="Z4"),
        {"zona_a": 0, "zona_b": 0, "ganador": None},
    ),
    "a value on an edge falls low": (
        dict(op="Q5", zone_id="Z1", bins=2),
        histogram(("(-0.001, 0.5]", 3), ("(0.5, 1.0]", 2)),
    ),
    "equal values widen the range": (
        dict(op="Q5", zone_id="Z2", bins=3),
        histogram(
            ("(0.4995, 0.4998]", 0), ("(0.4998, 0.5002]", 2), ("(0.5002, 0.5005]", 0)
        ),
    ),
    "zeros widen the range": (
        dict(op="Q5", zone_id="Z3", bins=2),
        histogram(("(-0.001, 0.0]", 1), ("(0.0, 0.001]", 0)),
    ),
    "no matches give no bins": (
        dict(op="Q5", zone_id="Z4"),
        {"bins": 5, "histograma": []},
    ),
    "no bins cannot be answered": (dict(op="Q5", zone_id="Z1", bins=0), None),
    "an unknown operation has the empty result": (dict(op="Q99", zone_id="Z1"), {}),
}


def make_features_df(spark, rows):
    return make_input_df(
        spark,
        "features",
        [dict(zone_id=zone, area=area, confidence=value) for zone, area, value in rows],
    )


def cut_with_pandas(confidences: list[float], bins: int) -> list[dict]:
    counts = (
        pd.cut(pd.Series(confidences), bins).value_counts(sort=False)
        if confidences
        else {}
    )
    return [{"label": str(interval), "frequency": n} for interval, n in counts.items()]


@pytest.fixture(scope="module")
def results(spark):
    zones = make_input_df(
        spark,
        "zones",
        [dict(zone_id=zone, zone_area=area) for zone, area in ZONES.items()],
    )
    requests = make_input_df(
        spark,
        "requests",
        [{"request_id": name, **request} for name, (request, _) in CASES.items()],
    )
    return dict(
        values(
            answer_requests(requests, make_features_df(spark, FEATURES), zones),
            "request_id",
            "result_json",
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_answer(results, case):
    assert json.loads(results[case] or "null") == CASES[case][1]


def test_bin_count_is_unbounded(spark, tmp_path):
    features = make_features_df(spark, [("Z", 1.0, value) for value in (0.0, 0.0, 1.0)])
    zones = make_input_df(spark, "zones", [])
    requests = make_input_df(
        spark, "requests", [dict(op="Q5", zone_id="Z", bins=1_000_000)]
    )
    assert values(answer_requests(requests, features, zones), "frequencies") == [
        ([2, *[0] * 999_998, 1],)
    ]

    source = FileStreamSource(spark, tmp_path, "work_items")
    topic = FolderTopic(spark, f"{tmp_path}/responses")
    source.deliver(
        [dict(cache_key="k", request=dict(op="Q5", zone_id="Z", bins=100_001))]
    )
    wait_for_all(
        start_responder(source.stream(), features, zones, topic, f"{tmp_path}/progress")
    )
    assert values(decode_answers(topic.read()), "frequencies") == [
        ([2, *[0] * 99_999, 1],)
    ]


def test_single_zone_query_prunes_to_one_partition(spark, tmp_path):
    publish_features(make_features_df(spark, FEATURES), str(tmp_path))
    params = spark.createDataFrame([("Z1", 0.5)], ["zone_id", "threshold"])
    result_df = with_matches(params, ResultTable(spark, str(tmp_path)).read())
    assert re.search(
        r"PartitionFilters: .*\(zone_bucket#\d+ = \d+\)", get_physical_plan(result_df)
    )
    assert (
        "GreaterThanOrEqual(zone_id,Z1), LessThanOrEqual(zone_id,Z1)"
        in get_physical_plan(result_df)
    )
    assert values(result_df, "n") == [(3,)]


def test_requested_histograms_match_pandas(spark, data_dir):
    confidences = pd.DataFrame(
        read_input_rows(data_dir, "features"), columns=["zone_id", "confidence"]
    ).dropna()
    by_zone = confidences.groupby("zone_id")["confidence"].agg(list).to_dict()
    requested_params = {
        (
            row["zone_id"],
            row["confidence_min"] or 0.0,
            5 if row["bins"] is None else row["bins"],
        )
        for row in read_input_rows(data_dir, "requests")
        if row["op"] == "Q5"
    }
    actual = {
        tuple(key): bins
        for *key, bins in values(queries.labelled_histograms(spark, data_dir))
    }
    assert actual == {
        (zone, threshold, bins): cut_with_pandas(
            [value for value in by_zone.get(zone, []) if value >= threshold], bins
        )
        for zone, threshold, bins in requested_params
        if bins >= 1
    }


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(seed=st.integers())
def test_random_histograms_match_pandas(spark, seed):
    rng = random.Random(seed)
    zones = {}
    for index in range(300):
        low, width, steps = (
            rng.choice([0, 0.5, rng.random()]),
            10 ** -rng.randrange(7),
            rng.choice([2, 20, 10**6]),
        )
        confidences = [
            low + width * rng.randrange(steps + 1) / steps
            for _ in range(rng.choice([1, 2, 30]))
        ]
        zones[f"z{index}"] = (confidences, rng.choice([1, 2, 5, 10, 60]))
    features = make_features_df(
        spark,
        [
            (zone, 1.0, value)
            for zone, (samples, _) in zones.items()
            for value in samples
        ],
    )
    params = request_params(
        make_input_df(
            spark,
            "requests",
            [dict(zone_id=z, bins=bins) for z, (_, bins) in zones.items()],
        )
    )
    for row in records(labelled_histograms(features, params)):
        assert row["histogram"] == cut_with_pandas(*zones[row["zone_id"]])


@pytest.mark.parametrize("strictly", [False, True])
def test_non_broadcast_fallback_matches_broadcast_result(
    spark, awkward_dir, either_path, strictly
):
    requests, features = read_tables(spark, awkward_dir, "requests", "features")
    params = request_params(requests).select("zone_id", "threshold").distinct()
    fallback_df = with_matches(params, features, strictly, max_broadcast=3)
    broadcast_df = with_matches(params, features, strictly)
    assert "threshold_list" not in get_physical_plan(fallback_df)
    assert_same_rows(fallback_df, broadcast_df)


def test_feature_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(
        filter_features(
            read_features(spark, table_path(sample_dir, "features")), "Z1", 0.5
        )
    )
    assert (
        "EqualTo(zone_id,Z1)" in plan and "GreaterThanOrEqual(confidence,0.5)" in plan
    )


def test_zone_count_prunes_area_column(spark, sample_dir):
    assert "ReadSchema: struct<zone_id:string,confidence:double>" in get_physical_plan(
        queries.zone_count(spark, sample_dir)
    )
