"""Check batch sliding-window metrics against a brute-force computation of each window."""

import random
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import unix_seconds

from tests.support import records
from zonemetrics.operators.windows import exact_sliding_metrics, sliding_metrics


def compute_expected_stats(events):
    latencies = sorted(latency for _, _, latency, _ in events if latency is not None)
    retry_counts = [count for *_, count in events if count is not None]

    def percentile(percent):
        return latencies[-(-len(latencies) * percent // 100) - 1] if latencies else None

    return {
        "throughput": len(events),
        "hits": sum(kind == "hit" for _, kind, _, _ in events),
        "avg_latency": mean(latencies) if latencies else None,
        "p50_latency": percentile(50),
        "p95_latency": percentile(95),
        "max_latency": percentile(100),
        "avg_retry": mean(retry_counts) if retry_counts else None,
        "max_retry": max(retry_counts, default=None),
    }


@pytest.mark.parametrize(("size_s", "slide_s"), [(60, 30), (50, 20), (45, 45)])
def test_pane_aggregation_matches_brute_force_windows(spark, size_s, slide_s):
    rng = random.Random(size_s)
    rows = [(5000.0, None, None, None), (None, "hit", 1.0, 1)]
    for _ in range(600):
        latency = rng.choice([None, 0.0, rng.uniform(-1, 9), 2 + rng.random() / 1000])
        kind = rng.choice(["hit", "miss", None])
        retry_count = rng.choice([None, 0, 3])
        rows.append((rng.randrange(2000, 2400) / 2, kind, latency, retry_count))
    windows = defaultdict(list)
    for start in range(0, 6000, slide_s):
        for row in rows:
            if row[0] is not None and start <= row[0] < start + size_s:
                windows[start].append(row)

    events_df = spark.createDataFrame(
        rows, "epoch_s DOUBLE, kind STRING, latency DOUBLE, retry_count INT"
    )
    metrics_df = exact_sliding_metrics(events_df, size_s, slide_s)
    assert metrics_df.dtypes == sliding_metrics(events_df, size_s, slide_s).dtypes
    actual = records(metrics_df.withColumn("start", unix_seconds("window_start")))
    assert sorted(row["start"] for row in actual) == sorted(windows)
    for row in actual:
        expected = compute_expected_stats(windows[row["start"]])
        assert {name: row[name] for name in expected} == pytest.approx(expected)
