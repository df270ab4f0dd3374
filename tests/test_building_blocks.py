"""Check the generic operators against brute force, with and without splitting groups into slices."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, sha2, spark_partition_id

from tests.made_up import at
from tests.support import get_physical_plan, values
from zonemetrics.operators import slices
from zonemetrics.operators.asof import asof_join, with_recent_event, with_silent_steps
from zonemetrics.operators.components import find_component_roots
from zonemetrics.operators.cover import find_interval_starts, with_interval_start
from zonemetrics.operators.events import deduplicate_hot_records
from zonemetrics.operators.lookup import lookup_join
from zonemetrics.operators.percentiles import exact_percentiles
from zonemetrics.operators.reuse import compute_reuse_distances
from zonemetrics.operators.running import RunningAggregate, with_running_aggregates
from zonemetrics.operators.slices import (
    SLICE_ROWS_SETTING,
    SliceBoundaries,
    with_bisect_index,
)
from zonemetrics.session import TASK_ROWS_SETTING, materialize, overridden, small_tasks

KEYS = ["hot"] * 6 + ["a", "b", "", None]
LOG_SCHEMA = "record_id BIGINT, key STRING, ts TIMESTAMP"


def generate_random_log(seed: int, n_rows: int, duration_s: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, rng.choice(KEYS), at(rng.randrange(duration_s) + rng.choice([0, 0, 1e-6])))
        for n in range(n_rows)
    ]


def test_bisect_index_counts_elements_at_or_below_value(spark):
    cases = [
        (list(range(0, 2 * size, 2)), value)
        for size in range(10)
        for value in range(-1, 20)
    ]
    indexed_df = with_bisect_index(
        spark.createDataFrame(cases, "cuts ARRAY<INT>, value INT"),
        "cuts",
        col("value"),
        9,
        "place",
    )
    assert all(
        index == sum(bound <= value for bound in bounds)
        for bounds, value, index in values(indexed_df)
    )


def test_filter_does_not_duplicate_bisect_expressions_in_plan(spark):
    df = spark.range(5).withColumn("cuts", array("id"))
    indexed_df = with_bisect_index(df, "cuts", col("id"), 2**20, "place")
    assert len(get_physical_plan(indexed_df.filter("place > 0"))) < 2 * len(
        get_physical_plan(indexed_df)
    )


@pytest.mark.parametrize("instants", [1, 1_000_000])
def test_hot_key_is_split_into_balanced_slices(spark, instants):
    df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) AS key", f"id % {instants} AS time"
    )
    with overridden(spark, {SLICE_ROWS_SETTING: "2000"}):
        sliced_df = SliceBoundaries(df, ["key"], ["time", "id"]).assign(df)
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 3 * 2000
    )


def test_slice_count_is_capped(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr(slices, "MAX_SAMPLES", 1_024)
    assert SliceBoundaries(spark.range(100_000), [], ["id"]).count == 1_024 // 8 + 1


@pytest.mark.parametrize("n_keys", [1, 20_000])
def test_running_aggregates_scale_task_count_with_row_count(spark, n_keys):
    df = spark.range(60_000).selectExpr("id", f"id % {n_keys} AS key")
    with overridden(spark, {SLICE_ROWS_SETTING: "400", TASK_ROWS_SETTING: "2000"}):
        result_df = with_running_aggregates(
            df, ["key"], ["id"], place=RunningAggregate(F.sum, lit(1))
        )
        actual = values(
            result_df.withColumn("task", spark_partition_id()), "id", "place", "task"
        )
    assert [row[:2] for row in actual] == [(n, n // n_keys + 1) for n in range(60_000)]
    assert max(Counter(task for _, _, task in actual).values()) < 2 * 2000


def test_small_tasks_increases_shuffle_partitions_and_restores_config(spark):
    df = spark.range(60_000).select(sha2(col("id").cast("string"), 256))
    with overridden(
        spark,
        {
            TASK_ROWS_SETTING: "2000",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        },
    ):
        original_conf = spark.conf.getAll
        with small_tasks(df):
            distinct_df = materialize(df.distinct())
        assert spark.conf.getAll == original_conf
    assert (
        distinct_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2 * 2000
    )


def test_only_hot_records_are_deduplicated_early(spark):
    df = spark.range(20_000).selectExpr(
        "if(id < 6, nullif(id % 3, 0), -1) AS record_id"
    )
    with overridden(spark, {SLICE_ROWS_SETTING: "400"}):
        assert values(deduplicate_hot_records(df)) == [
            (None,),
            (None,),
            (-1,),
            (1,),
            (1,),
            (2,),
            (2,),
        ]


def test_lookup_join_supports_aqe_skew_handling(spark):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "id", "nullif(if(id % 3 = 0, -1, id), 1) AS key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with overridden(spark, skew_join_conf):
        total_df = lookup_join(df, df.groupBy("key").count(), ["key"]).agg(
            F.sum("count"), F.max("id")
        )
        assert total_df.collect()[0][0] == 100_000**2 + 200_000
    assert "skew=true" in get_physical_plan(total_df)


def test_running_aggregates(spark, either_path):
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), n, rng.choice([None, None, rng.randrange(-9, 99)]))
        for n in range(400)
    ]
    result_df = with_running_aggregates(
        spark.createDataFrame(rows, "key STRING, place INT, value INT"),
        ["key"],
        ["place"],
        total=RunningAggregate(F.sum, "value"),
        least_ahead=RunningAggregate(F.min, "value", descending=True, strict=True),
    )
    actual = values(result_df)
    assert len(actual) == len(rows)
    for key, position, _, total, min_following in actual:
        group = [(n, value) for k, n, value in rows if k == key and value is not None]
        prefix = [value for n, value in group if n <= position]
        assert total == (sum(prefix) if prefix else None)
        assert min_following == min(
            (value for n, value in group if n > position), default=None
        )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("n_events", [4, 200])
def test_asof_join(spark, either_path, forward, n_events):
    rows = [*generate_random_log(2, 300, 60), (300, "hot", None)]
    events = generate_random_log(3, n_events, 60)
    dfs = (spark.createDataFrame(log, LOG_SCHEMA) for log in (rows, events))
    joined_df = asof_join(
        *dfs, ["key"], "ts", "ts", forward=forward, carry=("record_id",)
    )

    def find_nearest_event_id(key, ts):
        same_key = [(t, n) for n, k, t in events if k == key and None not in (key, ts)]
        candidates = [(t, n) for t, n in same_key if (t >= ts if forward else t <= ts)]
        return (min if forward else max)(candidates, default=(None, None))[1]

    assert values(joined_df, "record_id", col("match.record_id").alias("found")) == [
        (n, find_nearest_event_id(key, ts)) for n, key, ts in rows
    ]


def test_recent_event_and_silent_steps_match_brute_force(spark):
    rows = generate_random_log(4, 500, 300)
    events = generate_random_log(5, 40, 300)
    log_df = spark.createDataFrame(rows, LOG_SCHEMA)
    events_df = spark.createDataFrame(events, LOG_SCHEMA)
    result_df = with_recent_event(log_df, events_df, "key", "ts", "ts", 7, "recent")
    result_df = with_silent_steps(
        result_df, events_df, "key", "ts", "ts", 4, 3, "silent"
    )
    expected = []
    for n, key, ts in rows:
        offsets = [
            (t - ts).total_seconds()
            for _, k, t in events
            if k == key and key is not None
        ]
        silent_steps = max(
            steps
            for steps in range(4)
            if not any(0 <= offset < 4 * steps for offset in offsets)
        )
        expected.append((n, any(-7 < offset <= 0 for offset in offsets), silent_steps))
    assert values(result_df, "record_id", "recent", "silent") == expected


def test_interval_cover_is_greedy(spark, either_path):
    rows = generate_random_log(6, 3000, 700)
    start_by_record, start_by_key = {}, {}
    for n, key, ts in sorted(rows, key=lambda row: row[2]):
        if key not in start_by_key or (ts - start_by_key[key]).total_seconds() >= 10:
            start_by_key[key] = ts
        start_by_record[n] = start_by_key[key]
    result_df = with_interval_start(
        spark.createDataFrame(rows, LOG_SCHEMA), ["key"], "ts", 10, "start"
    )
    assert values(result_df, "record_id", "start") == sorted(start_by_record.items())


def test_interval_cover_with_evenly_spaced_timestamps(spark, either_path):
    times_df = spark.range(1000).selectExpr("'hot' AS key", "id / 4e0 AS time")
    assert values(find_interval_starts(times_df, ["key"], "time", 15), "time") == [
        (15.0 * n,) for n in range(17)
    ]


def test_interval_cover_is_greedy_and_distributed_when_key_exceeds_slice_size(spark):
    times_df = spark.range(60_000).selectExpr(
        "'hot' AS key", "id * id % 1000003 AS time"
    )
    expected = []
    for time in sorted(n * n % 1_000_003 for n in range(60_000)):
        if not expected or time >= expected[-1][0] + 50_000:
            expected.append((time,))
    starts_df = find_interval_starts(times_df, ["key"], "time", 50_000)
    assert values(starts_df, "time") == expected and any(
        "/passes-" in file for file in starts_df.inputFiles()
    )


def test_interval_cover_with_many_iterations(spark):
    times_df = spark.range(70_000).selectExpr("'hot' AS key", "id AS time")
    assert values(find_interval_starts(times_df, ["key"], "time", 2), "time") == [
        (n,) for n in range(0, 70_000, 2)
    ]


def test_connected_components_with_many_iterations(spark):
    roots_df = find_component_roots(
        spark.range(20_000).selectExpr("id AS a", "id + 1 AS b"), "a", "b"
    )
    assert values(roots_df.groupBy("root").count()) == [(0, 20_000)]


def test_exact_percentiles(spark):
    rng = random.Random(7)
    edge_cases = [None, 0.0, 0.0, -1e300, 1e308, 5e-324, -0.5]
    rows = [
        (rng.choice(KEYS), rng.choice([*edge_cases, *[1 + rng.random() / 500] * 9]))
        for _ in range(2000)
    ] + [("one", 3.0)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    percents = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    result_df = exact_percentiles(
        spark.createDataFrame(rows, "key STRING, value DOUBLE"),
        ["key"],
        "value",
        percents,
    )
    assert {key: percentiles for key, *percentiles in values(result_df)} == {
        key: [
            sorted(group)[math.ceil(p * len(group) / 100) - 1]
            for p in percents.values()
        ]
        for key, group in groups.items()
    }


def test_connected_components_of_long_chain_star_and_cycles(spark):
    chain = random.Random(8).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    roots = dict(
        values(
            find_component_roots(spark.createDataFrame(edges, "a INT, b INT"), "a", "b")
        )
    )
    assert roots == {
        **dict.fromkeys(range(1, 300), 0),
        **dict.fromkeys([*range(501, 600), 999], 500),
        801: 800,
    }


@pytest.mark.parametrize("depth", [3, 25])
def test_reuse_distances(spark, either_path, depth):
    rng = random.Random(9)
    keys = [f"k{rng.randrange(rng.choice([3, 40]))}" for _ in range(400)]
    keys[150:150] = ["only"] * 300
    expected = Counter()
    for position, key in enumerate(keys):
        previous_keys = keys[:position][::-1]
        distance = (
            len(set(previous_keys[: previous_keys.index(key)]))
            if key in previous_keys
            else depth
        )
        expected[distance if distance < depth else None] += 1
    df = spark.createDataFrame(list(enumerate(keys)), "place INT, key STRING")
    assert (
        dict(values(compute_reuse_distances(df, "key", ["place"], depth))) == expected
    )
