"""Compare models with baselines on a time-based holdout set and check features for data leakage."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, mode

from tests.made_up import at, epoch, write_tables
from tests.support import (
    assert_same_rows,
    generate_hot_key_events,
    make_input_df,
    read_input_rows,
    stage_widths,
    values,
)
from zonemetrics.models import key_reuse, timeout_risk, traffic_forecast
from zonemetrics.models.zone_clusters import BAND_EDGES, cluster_zones
from zonemetrics.operators.slices import SLICE_ROWS_SETTING
from zonemetrics.plans.learning import queries
from zonemetrics.plans.learning.queries import TRAINING_CUT
from zonemetrics.session import TASK_ROWS_SETTING, overridden
from zonemetrics.sources.results import ResultTable
from zonemetrics.sources.tables import read_table, read_tables

MINUTE = timedelta(minutes=1)


def roc_auc(labels: list[bool], scores: list[float]) -> float:
    positives = sum(labels)
    rank_sum = pd.Series(scores).rank()[list(labels)].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def assert_scores(
    scored: list[tuple], labels: dict[int, bool], baseline: dict[int, float], slack=0.0
) -> None:
    assert [row[:2] for row in scored] == sorted(labels.items())
    assert all(0 <= score <= 1 for _, _, score in scored)
    if min(sum(labels.values()), len(labels) - sum(labels.values())) >= 100:
        ids, y_true, scores = zip(*scored)
        assert (
            roc_auc(y_true, scores)
            >= roc_auc(y_true, [baseline[record_id] for record_id in ids]) - slack
        )


def compute_timeout_labels_and_rates(
    data_dir: str,
) -> tuple[dict[int, bool], dict[int, float]]:
    on_time_keys = {
        (row["cache_key"], row["started_at"])
        for row in read_input_rows(data_dir, "responses")
        if row["started_at"] and row["ts"] < row["started_at"] + timedelta(seconds=5)
    }
    first_attempts = [
        row for row in read_input_rows(data_dir, "work_items") if not row["retry_count"]
    ]
    start_times = np.array([row["started_at"].timestamp() for row in first_attempts])
    timed_out = np.array(
        [
            (row["cache_key"], row["started_at"]) not in on_time_keys
            for row in first_attempts
        ]
    )
    labels, recent_rates = {}, {}
    for row, start, label in zip(first_attempts, start_times, timed_out):
        if row["started_at"] >= TRAINING_CUT:
            recent = timed_out[
                (start_times >= start - 125) & (start_times <= start - 5)
            ]
            labels[row["record_id"]], recent_rates[row["record_id"]] = (
                label,
                recent.sum() / max(len(recent), 1),
            )
    return labels, recent_rates


def test_timeout_risk_beats_recent_timeout_rate_baseline(spark, data_dir):
    assert_scores(
        values(queries.timeout_risk_model(spark, data_dir)),
        *compute_timeout_labels_and_rates(data_dir),
    )


@pytest.mark.parametrize("minutes", [-90, 30, 100])
def test_timeout_risk_is_robust_to_start_time_skew(
    spark, sample_dir, tmp_path, minutes
):
    logs = {
        name: read_input_rows(sample_dir, name) for name in ("work_items", "responses")
    }
    burst_time = TRAINING_CUT + minutes * MINUTE
    for row in [*logs["work_items"], *logs["responses"]]:
        if row["started_at"] and row["started_at"].second % 3 == 0:
            row.update(
                started_at=burst_time, ts=row["ts"] + (burst_time - row["started_at"])
            )
    skewed_dir = write_tables(tmp_path, logs)
    scored = values(queries.timeout_risk_model(spark, skewed_dir))
    assert_scores(scored, *compute_timeout_labels_and_rates(skewed_dir), slack=0.02)


def test_timeout_and_forecast_models_train_on_all_rows_before_cutoff(
    spark, tmp_path, monkeypatch
):
    row_counts, fit = [], Estimator.fit
    monkeypatch.setattr(
        Estimator,
        "fit",
        lambda estimator, df: row_counts.append(df.count()) or fit(estimator, df),
    )
    work_items_df = make_input_df(
        spark,
        "work_items",
        [dict(cache_key="k", request=dict(op="Q1"), started_at=at(0))] * 3,
    )
    timeout_risk.score_timeout_risk(
        work_items_df, make_input_df(spark, "responses", []), at(60), f"{tmp_path}/risk"
    )
    requests_df = make_input_df(
        spark,
        "requests",
        [dict(ts=at(second)) for second in [-3 * 86_400, *[-60] * 5000, 0]],
    )
    traffic_forecast.forecast_traffic(requests_df, at(0), f"{tmp_path}/forecast")
    # Each model adds prior examples: two for timeout risk (one per label) and one for the forecast.
    assert row_counts == [3 + 2, 6 * 3 * 24 * 60 + 1]


def test_reuse_score_beats_key_popularity_baseline(spark, data_dir):
    events = {
        e["record_id"]: e
        for e in read_input_rows(data_dir, "metric_events")
        if e["cache_key"] and e["epoch_s"]
    }
    lookup_times = defaultdict(list)
    for event in events.values():
        if event["kind"] in ("hit", "miss"):
            lookup_times[event["cache_key"]].append(event["epoch_s"])
    labels = {}
    popularity = {}
    cutoff = TRAINING_CUT.timestamp()
    for record_id, event in events.items():
        if event["kind"] == "response" and event["epoch_s"] >= cutoff:
            times = np.array(lookup_times[event["cache_key"]])
            labels[record_id] = (
                (times > event["epoch_s"]) & (times < event["epoch_s"] + 60)
            ).any()
            popularity[record_id] = (times < cutoff).sum()
    assert_scores(values(queries.key_reuse_model(spark, data_dir)), labels, popularity)


def test_forecast_beats_naive_baseline(spark, data_dir):
    classes = ["Q1", "Q2", "Q3", "Q4", "Q5", "junk"]
    counts = Counter(
        (
            row["ts"].replace(second=0, microsecond=0),
            row["op"] if row["op"] in classes else "junk",
        )
        for row in read_input_rows(data_dir, "requests")
    )
    n_minutes = (max(counts)[0] - TRAINING_CUT) // MINUTE + 1 if counts else 0
    expected_keys = [
        (TRAINING_CUT + n * MINUTE, name) for n in range(n_minutes) for name in classes
    ]
    rows = values(queries.traffic_forecast(spark, data_dir))
    assert [row[:3] for row in rows] == [(*key, counts[key]) for key in expected_keys]
    assert all(forecast >= 0 for *_, forecast in rows)
    naive_error = sum(
        (actual - counts[minute - MINUTE, name]) ** 2
        for minute, name, actual, _ in rows
    )
    assert (
        sum((actual - forecast) ** 2 for _, _, actual, forecast in rows) <= naive_error
    )


def test_forecast_is_robust_to_historical_traffic_spike(spark, sample_dir, tmp_path):
    requests_df = read_table(spark, sample_dir, "requests").select("ts", "op")
    spike_df = spark.range(100_000).select(
        lit(at(0)).alias("ts"), lit("Q1").alias("op")
    )
    mse = avg(F.pow(col("actual") - col("forecast"), 2))
    baseline_mse, spike_mse = (
        traffic_forecast.forecast_traffic(df, TRAINING_CUT, f"{tmp_path}/{name}")
        .agg(mse)
        .first()[0]
        for name, df in [
            ("usual", requests_df),
            ("flooded", requests_df.union(spike_df)),
        ]
    )
    assert spike_mse == pytest.approx(baseline_mse, rel=0.05)


def test_clustering_converges(spark, data_dir):
    bands = defaultdict(lambda: np.zeros(5))
    for feature in read_input_rows(data_dir, "features"):
        if None not in (feature["zone_id"], feature["confidence"]):
            bands[feature["zone_id"]][
                sum(feature["confidence"] > edge for edge in BAND_EDGES)
            ] += 1
    profiles = {zone: counts / counts.sum() for zone, counts in bands.items()}
    rows = values(queries.zone_profile_clusters(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (zone, bands[zone].sum()) for zone in sorted(bands)
    ]
    cluster_ids = list(dict.fromkeys(cluster for _, _, cluster, _ in rows))
    assert cluster_ids == list(range(4 if rows else 0))
    centroids = [
        np.mean([profiles[zone] for zone, _, label, _ in rows if label == i], axis=0)
        for i in cluster_ids
    ]
    for zone, _, cluster, distance in rows:
        distances = np.linalg.norm(centroids - profiles[zone], axis=1)
        assert (
            distance == pytest.approx(distances[cluster])
            and distance <= distances.min() + 1e-6
        )


def test_one_cluster_per_profile_when_fewer_than_k_profiles(spark, tmp_path):
    rows = [
        dict(zone_id=zone, confidence=value)
        for zone, value in [("a", 0.9), ("b", 0.2), ("c", 0.1), ("d", None)]
    ]
    clustered_df = cluster_zones(make_input_df(spark, "features", rows), str(tmp_path))
    assert values(clustered_df) == [("a", 1, 0, 0), ("b", 1, 1, 0), ("c", 1, 1, 0)]
    centroids = values(ResultTable(spark, str(tmp_path)).read(), "cluster_id", "centre")
    assert centroids == [(0, [0, 0, 0, 0, 1]), (1, [1, 0, 0, 0, 0])]


@pytest.mark.parametrize(
    "query", [queries.timeout_risk_model, queries.zone_profile_clusters]
)
def test_models_are_deterministic(spark, sample_dir, query):
    assert_same_rows(query(spark, sample_dir), query(spark, sample_dir))


def test_timeout_features_do_not_leak_future_data(spark, awkward_dir):
    work_items_df, responses_df = read_tables(
        spark, awkward_dir, "work_items", "responses"
    )
    [(cutoff,)] = values(
        work_items_df.where(col("started_at") <= at(100)).agg(mode("started_at"))
    )
    is_current = col("started_at") == cutoff
    is_past = col("ts") < cutoff
    full_df = timeout_risk.build_timeout_examples(work_items_df, responses_df)
    as_of_df = timeout_risk.build_timeout_examples(
        work_items_df.where(is_current | is_past), responses_df.where(is_past)
    )
    feature_rows = [
        values(df.where(is_current), *timeout_risk.FEATURES)
        for df in (full_df, as_of_df)
    ]
    assert feature_rows[0] and feature_rows[0] == feature_rows[1]


def test_reuse_features_do_not_leak_future_data(spark, awkward_dir):
    events_df = read_table(spark, awkward_dir, "metric_events")
    full_df = key_reuse.build_reuse_examples(events_df)
    cutoff, record_id = values(
        full_df.where(col("epoch_s") >= epoch(0)), "epoch_s", "record_id"
    )[0]
    is_current = col("record_id") == record_id
    as_of_df = key_reuse.build_reuse_examples(
        events_df.where(is_current | (col("epoch_s") < cutoff))
    )
    assert values(full_df.where(is_current), *key_reuse.FEATURES) == values(
        as_of_df.where(is_current), *key_reuse.FEATURES
    )


def test_forecast_lag_features_span_midnight(spark):
    requests_df = make_input_df(
        spark,
        "requests",
        [dict(op="Q1", ts=at(second)) for second in [-170] * 9 + [-1] * 3 + [0] * 50],
    )
    midnight_df = traffic_forecast.build_minute_examples(requests_df, at(0)).where(
        col("minute_start") == at(0)
    )
    assert values(
        midnight_df.where("op_class = 'Q1'"), "actual", "last", "pull_3m"
    ) == [(50, 3, (9 + 0 + 3) / 3 - 3)]


def test_reuse_scores_are_unchanged_at_higher_parallelism(spark, tmp_path):
    generate_hot_key_events(spark, 16_000).write.parquet(f"{tmp_path}/events")
    events_df = spark.read.parquet(f"{tmp_path}/events")
    cutoff = datetime.fromtimestamp(8000, UTC)
    expected = key_reuse.score_key_reuse(
        events_df, cutoff, f"{tmp_path}/plain"
    ).toArrow()
    # The large slice size keeps the running sums from being split, so only upstream stages can add tasks.
    parallel_conf = {
        TASK_ROWS_SETTING: "500",
        SLICE_ROWS_SETTING: str(10**9),
        "spark.sql.files.openCostInBytes": "1",
    }
    with overridden(spark, parallel_conf), stage_widths(spark) as task_counts:
        assert_same_rows(
            key_reuse.score_key_reuse(events_df, cutoff, f"{tmp_path}/spread"), expected
        )
    assert max(task_counts) >= 16_000 // 500
