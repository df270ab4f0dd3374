"""Capacity planning reports for a least recently used (LRU) cache."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, explode, expm1, lit, when

from zonemetrics.functions.numbers import null_to_zero, ratio
from zonemetrics.operators.events import (
    deduplicate_events,
    lookups,
    filter_timed_events,
)
from zonemetrics.operators.reuse import compute_reuse_distances
from zonemetrics.operators.shaping import aggregate_per_setting
from zonemetrics.session import materialize

_TRIALS_PER_DOUBLING = 8
_TOLERANCE = 1e-7


def key_reuse(
    events: DataFrame, capacities: tuple[int, ...] = (5, 20, 100, 500)
) -> DataFrame:
    """Count the lookups whose reuse distance (distinct keys since the key's last lookup) is below each capacity."""
    lookup_events = deduplicate_events(
        lookups(filter_timed_events(events)), "cache_key", "epoch_s"
    )
    distances = compute_reuse_distances(
        lookup_events, "cache_key", ["epoch_s", "record_id"], max(capacities)
    )

    def build_aggregates(capacity: int) -> list[Column]:
        reused = F.sum(when(col("distance") < capacity, col("n")))
        rate = ratio(reused, F.sum("n"))
        return [
            null_to_zero(F.sum("n")).alias("lookups"),
            null_to_zero(reused).alias("reused"),
            rate.alias("reuse_rate"),
        ]

    return aggregate_per_setting(distances, "capacity", capacities, build_aggregates)


def estimate_hit_rates(
    events: DataFrame, capacities: tuple[int, ...] = (5, 20, 100, 500, 5000)
) -> DataFrame:
    """Estimate the hit rate at each capacity from key popularity alone (Che, Tung and Wang, 2002).

    A key with a share p of all lookups is cached with probability 1 - exp(-p * T). The ``residence`` time T is
    the value at which these probabilities sum to the capacity. It is null if the cache can hold every key.
    """
    per_key = lookups(events).groupBy("cache_key").agg(count("*").alias("lookups"))
    histogram = materialize(per_key.groupBy("lookups").agg(count("*").alias("keys")))
    n_keys, n_lookups = histogram.agg(
        null_to_zero(F.sum("keys")), F.sum(col("keys") * col("lookups"))
    ).first()
    limited_capacities = [capacity for capacity in capacities if capacity < n_keys]
    residence_times = (
        _solve_residence_times(histogram, limited_capacities, n_keys, n_lookups)
        if limited_capacities
        else {}
    )

    def build_aggregates(capacity: int) -> list[Column]:
        residence = lit(residence_times.get(capacity)).cast("double")
        _, miss_rate = _expected_size_and_miss_rate(residence, n_lookups)
        hit_rate = (1 - null_to_zero(miss_rate)).alias("hit_rate")
        return [
            null_to_zero(F.sum("keys")).alias("n_keys"),
            residence.alias("residence"),
            hit_rate,
        ]

    return aggregate_per_setting(histogram, "capacity", capacities, build_aggregates)


def _expected_size_and_miss_rate(
    residence: Column, n_lookups: int
) -> tuple[Column, Column]:
    """Return aggregate expressions for the expected number of cached keys and the miss rate."""
    share = col("lookups") / n_lookups
    return F.sum(-col("keys") * expm1(-share * residence)), F.sum(
        col("keys") * share * exp(-share * residence)
    )


def _solve_residence_times(
    histogram: DataFrame, capacities: list[int], n_keys: int, n_lookups: int
) -> dict[int, float]:
    """Solve for the residence time at each capacity.

    Each pass over the histogram covers all capacities and collects one row per candidate. The first pass
    evaluates a geometric grid. The expected cache size is concave in the residence time, so Newton's method
    converges to each root in a few passes, starting from the largest grid point below it.
    """

    def evaluate(residence_times: list[float]) -> dict[float, tuple[float, float]]:
        candidates = histogram.withColumn(
            "residence", explode(lit(np.unique(residence_times)))
        )
        rows = (
            candidates.groupBy("residence")
            .agg(*_expected_size_and_miss_rate(col("residence"), n_lookups))
            .collect()
        )
        return {residence: (size, miss_rate) for residence, size, miss_rate in rows}

    # Upper bound: at most one key is expected to be uncached, even if every key was looked up only once.
    max_residence = n_lookups * math.log(n_keys)
    results = evaluate(
        list(2 ** np.arange(-1, math.log2(max_residence) + 1, 1 / _TRIALS_PER_DOUBLING))
    )
    estimates = {
        c: max(residence for residence, (size, _) in results.items() if size <= c)
        for c in capacities
    }
    while True:
        # The miss rate is also the derivative of the expected cache size with respect to the residence time.
        steps = {
            c: (c - results[estimate][0]) / results[estimate][1]
            for c, estimate in estimates.items()
        }
        estimates = {c: estimates[c] + steps[c] for c in capacities}
        if all(abs(steps[c]) <= _TOLERANCE * estimates[c] for c in capacities):
            return estimates
        results = evaluate(list(estimates.values()))
