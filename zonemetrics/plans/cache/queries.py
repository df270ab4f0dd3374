"""Queries on cache contents, key popularity, and TTL and capacity tuning."""

from pyspark.sql import DataFrame, SparkSession

from zonemetrics.operators.lifecycle import result_snapshots
from zonemetrics.reports import capacity, freshness, popularity
from zonemetrics.session import new_run_dir
from zonemetrics.sources.results import ResultTable
from zonemetrics.sources.tables import read_table, stream_table
from zonemetrics.streaming.metrics import (
    read_bursts,
    start_key_bursts,
    start_working_set,
)
from zonemetrics.streaming.responder import start_result_store
from zonemetrics.streaming.sinks import wait_for_all


def latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest unexpired result for each key at five-minute intervals."""
    snapshots = result_snapshots(read_table(spark, data_dir, "responses"), every_s=300)
    return snapshots.select(
        "as_of", "cache_key", "record_id", "result_json", "expires_at"
    )


def store_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak and mean number of unexpired results per minute."""
    return freshness.store_occupancy(read_table(spark, data_dir, "responses"))


def result_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often a refresh changed the result for each key."""
    return freshness.result_change_rate(read_table(spark, data_dir, "responses"))


def ttl_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of lookups with a fresh result, and the age of those results, for six TTL values."""
    return freshness.ttl_sweep(read_table(spark, data_dir, "metric_events"))


def miss_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly cache misses by cause: never stored, evicted, expired or unexplained."""
    return freshness.miss_causes(read_table(spark, data_dir, "metric_events"))


def eviction_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each evicted entry's lifetime, hit count, and whether it was requested again within its TTL."""
    return freshness.eviction_lifetimes(read_table(spark, data_dir, "metric_events"))


def minimum_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of computations needed to serve each key's lookups."""
    return freshness.minimum_refreshes(read_table(spark, data_dir, "metric_events"))


def recent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently used keys, based on hits and responses."""
    return popularity.recent_keys(read_table(spark, data_dir, "metric_events"))


def key_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's hit rate, popularity rank and cumulative share of lookups."""
    return popularity.key_hit_rates(read_table(spark, data_dir, "metric_events"))


def hot_keys_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five keys by lookup count in each sliding window."""
    return popularity.hot_keys_per_window(read_table(spark, data_dir, "metric_events"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters (keys with at least 0.5% of all lookups) with approximate counts."""
    return popularity.find_heavy_hitters(read_table(spark, data_dir, "metric_events"))


def popularity_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each hour's key popularity."""
    return popularity.popularity_law_fit(read_table(spark, data_dir, "metric_events"))


def key_reuse_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lookups that would hit an LRU cache at each of four capacities."""
    return capacity.key_reuse(read_table(spark, data_dir, "metric_events"))


def cache_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hit rate at five cache capacities from key popularity alone."""
    return capacity.estimate_hit_rates(read_table(spark, data_dir, "metric_events"))


def stream_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into the result store and return the latest result per key."""
    run_dir = new_run_dir(spark, "result-store")
    responses = stream_table(spark, data_dir, "responses")
    wait_for_all(
        start_result_store(responses, f"{run_dir}/results", f"{run_dir}/checkpoint")
    )
    return ResultTable(spark, f"{run_dir}/results").read()


def stream_key_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and return each key's lookup bursts, both closed and open."""
    run_dir = new_run_dir(spark, "key-bursts")
    output_dir = f"{run_dir}/bursts"
    checkpoint_dir = f"{run_dir}/checkpoint"
    wait_for_all(
        start_key_bursts(
            stream_table(spark, data_dir, "metric_events"), output_dir, checkpoint_dir
        )
    )
    return read_bursts(spark, output_dir, checkpoint_dir)


def approx_working_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and return the approximate distinct key count per sliding window."""
    run_dir = new_run_dir(spark, "working-set")
    events = stream_table(spark, data_dir, "metric_events")
    wait_for_all(
        start_working_set(events, f"{run_dir}/windows", f"{run_dir}/checkpoint")
    )
    return ResultTable(spark, f"{run_dir}/windows").read()
