"""Check that approximate queries match brute-force results within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from tests.support import assert_same_rows, read_input_rows, records, values
from zonemetrics.operators.windows import working_set
from zonemetrics.plans.cache import queries as cache
from zonemetrics.plans.telemetry import queries as telemetry
from zonemetrics.plans.zones import queries as zones
from zonemetrics.reports.latency import latency_summaries, roll_up_summaries
from zonemetrics.reports.popularity import find_heavy_hitters
from zonemetrics.reports.zones import sample_features
from zonemetrics.sources.tables import read_table


def lookups(data_dir: str, timed: bool = False) -> list[dict]:
    events = read_input_rows(data_dir, "metric_events")
    lookup_events = [
        event
        for event in events
        if event["kind"] in ("hit", "miss") and event["cache_key"]
    ]
    return [
        event for event in lookup_events if not timed or event["epoch_s"] is not None
    ]


def assert_between_ranks(
    estimate: float, group: list[float], min_rank: float, max_rank: float
) -> None:
    ordered = sorted(group)
    assert (
        ordered[max(math.ceil(min_rank), 1) - 1]
        <= estimate
        <= ordered[min(math.floor(max_rank), len(group)) - 1]
    )


def test_heavy_hitters(spark, data_dir):
    counts = Counter(event["cache_key"] for event in lookups(data_dir))
    total = counts.total()
    actual = values(cache.approx_heavy_keys(spark, data_dir))
    assert {key for key, n in counts.items() if n >= 0.005 * total} <= {
        key for key, _, _ in actual
    }
    for key, estimate, actual_total in actual:
        assert (
            counts[key] >= 0.003 * total
            and abs(estimate - counts[key]) <= 0.001 * total
            and actual_total == total
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 200 = 0 THEN 'just enough' WHEN id % 400 = 1 THEN 'too few' ELSE string(id) END"
    [(key, estimate, _)] = values(
        find_heavy_hitters(
            spark.range(10**6).selectExpr("'hit' AS kind", f"{key_expr} AS cache_key")
        )
    )
    assert key == "just enough" and abs(estimate - 5_000) <= 1_000


def test_working_set(spark, data_dir):
    windows = defaultdict(list)
    for event in lookups(data_dir, timed=True):
        for offset_s in (0, 30):
            windows[event["epoch_s"] // 30 * 30 - offset_s].append(event["cache_key"])
    actual = values(cache.approx_working_set(spark, data_dir))
    assert len(actual) == len(windows)
    for start, n, estimate in actual:
        keys = windows[start.timestamp()]
        assert n == len(keys) and abs(estimate - len(set(keys))) <= max(
            0.05 * len(set(keys)), 3
        )


def test_working_set_with_high_cardinality(spark):
    events_df = spark.range(400_000).selectExpr(
        "'hit' AS kind", "string(id) AS cache_key", "1e9 AS epoch_s"
    )
    assert [
        estimate for _, _, estimate in values(working_set(events_df))
    ] == pytest.approx([400_000] * 2, rel=0.05)


def test_latency_rollup(spark, data_dir):
    periods = defaultdict(list)
    for event in read_input_rows(data_dir, "metric_events"):
        if event["kind"] == "response" and None not in (
            event["epoch_s"],
            event["latency"],
        ):
            for grain, seconds in (("hour", 3_600), ("day", 86_400)):
                periods[grain, event["epoch_s"] // seconds * seconds].append(
                    event["latency"]
                )
    actual = values(telemetry.latency_summary_rollup(spark, data_dir))
    assert len(actual) == len(periods)
    for grain, start, n, *estimates, max_latency in actual:
        group = periods[grain, start.timestamp()]
        assert (n, max_latency) == (len(group), max(group))
        for p, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert_between_ranks(
                estimate, group, (p - 0.005) * n, math.ceil((p + 0.005) * n)
            )


def test_latency_summaries_stay_small_and_accurate_at_high_event_rates(spark):
    events_df = spark.range(10**6).selectExpr(
        "'response' AS kind", "id % 180 + 0e0 AS epoch_s", "id / 1e6 AS latency"
    )
    summaries_df = latency_summaries(events_df)
    assert max(len(row["sketch"]) for row in records(summaries_df)) < 60_000
    [(_, _, _, *estimates, _)] = values(roll_up_summaries(summaries_df, ("day",)))
    assert estimates == pytest.approx([0.5, 0.95, 0.99], abs=0.005)


def test_area_quantiles(spark, data_dir):
    areas = defaultdict(list)
    for feature in read_input_rows(data_dir, "features"):
        if None not in (feature["zone_id"], feature["area"]):
            areas[feature["zone_id"]].append(feature["area"])
    actual = values(zones.zone_area_quantiles(spark, data_dir))
    assert len(actual) == len(areas)
    for zone, n, *estimates, max_area in actual:
        assert (n, max_area) == (len(areas[zone]), max(areas[zone]))
        for p, estimate in zip((0.25, 0.5, 0.75, 0.99), estimates):
            assert_between_ranks(
                estimate,
                areas[zone],
                math.ceil(p * n) - n / 1000,
                math.ceil(p * n) + n / 1000,
            )


def test_sampled_estimates(spark, data_dir):
    areas = defaultdict(list)
    for feature in read_input_rows(data_dir, "features"):
        if (feature["confidence"] or 0) >= 0.5:
            areas[feature["zone_id"]].append(feature["area"] or 0.0)
    actual = values(zones.sampled_zone_estimates(spark, data_dir))
    assert len(actual) == len(read_input_rows(data_dir, "zones"))
    for zone, zone_area, n_sampled, n, total_area, density in actual:
        assert (n, density) == (10 * n_sampled, n / zone_area)
        assert abs(n - len(areas[zone])) <= 20 * math.sqrt(len(areas[zone]))
        assert abs(total_area - sum(areas[zone])) <= 20 * math.hypot(*areas[zone])


def test_sample_is_independent_of_partitioning(spark, sample_dir):
    features_df = read_table(spark, sample_dir, "features")
    assert_same_rows(
        sample_features(features_df, 10),
        sample_features(features_df.repartition(7), 10),
    )
    assert sample_features(features_df, 10).count() == pytest.approx(
        features_df.count() / 10, rel=0.1
    )


def test_occupancy_at_estimated_residence_time_equals_cache_capacity(spark, data_dir):
    counts = Counter(event["cache_key"] for event in lookups(data_dir))
    shares = [n / counts.total() for n in counts.values()]
    actual = values(cache.cache_size_estimate(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (capacity, len(counts)) for capacity in (5, 20, 100, 500, 5000)
    ]
    for capacity, n_keys, residence_time, hit_rate in actual:
        if capacity >= n_keys:
            assert (residence_time, hit_rate) == (None, 1.0)
        else:
            hit_probabilities = [
                1 - math.exp(-share * residence_time) for share in shares
            ]
            assert sum(hit_probabilities) == pytest.approx(capacity, rel=1e-11)
            assert hit_rate == pytest.approx(
                sum(p * h for p, h in zip(shares, hit_probabilities)), rel=1e-11
            )


def test_reuse_distance_matches_lru_simulation(spark, data_dir):
    accesses = sorted(
        {
            (e["epoch_s"], e["record_id"], e["cache_key"])
            for e in lookups(data_dir, timed=True)
        }
    )
    lru_stack, distances = [], []
    for _, _, key in accesses:
        if key in lru_stack:
            distances.append(lru_stack.index(key))
            lru_stack.remove(key)
        lru_stack.insert(0, key)
    hit_counts = {
        capacity: sum(distance < capacity for distance in distances)
        for capacity in (5, 20, 100, 500)
    }
    expected = [
        (capacity, len(accesses), n, n / max(len(accesses), 1))
        for capacity, n in hit_counts.items()
    ]
    assert values(cache.key_reuse_distance(spark, data_dir)) == expected
