"""Metrics over sliding event-time windows, for both batch and streaming DataFrames."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    try_divide,
)

from zonemetrics.functions.measures import (
    KIND_COUNTS,
    REPORTED_KINDS,
    hit_rate,
    kind_counts,
    response_latency,
    totals,
)
from zonemetrics.functions.numbers import ratio
from zonemetrics.functions.times import event_time, period_start, sliding_window
from zonemetrics.operators.events import (
    flag_events,
    lookups,
    filter_timed_events,
    with_event_time,
)
from zonemetrics.operators.percentiles import band, exact_percentiles
from zonemetrics.session import materialize
from zonemetrics.settings import LATENESS_S, SLIDE_S, WINDOW_S

WINDOW_KEY = ("window_start",)

# The HyperLogLog sketch has 2**14 registers: at most 16 kB, with a standard error of 0.8%.
KEY_SKETCH_BITS = 14


def with_event_watermark(events: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    """Return timestamped events watermarked on ``event_time``. Streaming windows close ``lateness_s`` after ending."""
    return with_event_time(filter_timed_events(events)).withWatermark(
        "event_time", f"{lateness_s} seconds"
    )


def aggregate_by_window(
    events: DataFrame,
    agg_exprs: list[Column],
    size_s: int = WINDOW_S,
    slide_s: int = SLIDE_S,
) -> DataFrame:
    """Compute ``agg_exprs`` for each non-empty ``event_time`` window ``[window_start, window_end)``."""
    windows = events.groupBy(sliding_window("event_time", size_s, slide_s)).agg(
        *agg_exprs
    )
    bounds = col("window.start").alias("window_start"), col("window.end").alias(
        "window_end"
    )
    return windows.select(*bounds, "*").drop("window")


def window_counts(kinds: tuple[str, ...] = REPORTED_KINDS) -> list[Column]:
    """Return aggregate expressions for flagged events: ``throughput`` across all kinds, and one count per kind."""
    return [
        count("*").alias("throughput"),
        *[F.sum(f"is_{kind}").alias(KIND_COUNTS[kind]) for kind in kinds],
    ]


def window_latency(percentiles: bool = True) -> list[Column]:
    """Return aggregate expressions for latency: mean, optional approximate percentiles, and maximum."""
    percentile_exprs = window_percentiles() if percentiles else []
    return [
        avg("latency").alias("avg_latency"),
        *percentile_exprs,
        F.max("latency").alias("max_latency"),
    ]


def window_percentiles() -> list[Column]:
    """Return aggregate expressions for approximate p50 and p95 latency, computed from a single sketch."""
    percentiles = percentile_approx("latency", [0.5, 0.95])
    return [percentiles[0].alias("p50_latency"), percentiles[1].alias("p95_latency")]


def window_retries() -> list[Column]:
    """Return aggregate expressions for the mean and maximum retry count."""
    return [
        avg("retry_count").alias("avg_retry"),
        F.max("retry_count").alias("max_retry"),
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    """Add hit and miss rates as fractions of lookups, and retry and dead-letter rates as fractions of all events."""
    return counts.withColumns(
        {
            "hit_rate": hit_rate(),
            "miss_rate": ratio("misses", col("hits") + col("misses")),
            "retry_rate": ratio("retries", "throughput"),
            "dlq_rate": ratio("dlq", "throughput"),
        }
    )


def sliding_metrics(
    events: DataFrame,
    size_s: int = WINDOW_S,
    slide_s: int = SLIDE_S,
    lateness_s: int = LATENESS_S,
    *,
    kinds: tuple[str, ...] = REPORTED_KINDS,
    percentiles: bool = True,
    responses_only: bool = False,
) -> DataFrame:
    """Compute counts, latency, retries and rates per window. Equal size and slide produce tumbling windows.

    Unless ``responses_only`` is set, latency covers all event kinds, including zero-latency hits and misses.
    """
    flagged = flag_events(with_event_watermark(events, lateness_s), kinds)
    if responses_only:
        flagged = flagged.withColumn("latency", response_latency())
    agg_exprs = [*window_counts(kinds), *window_latency(percentiles), *window_retries()]
    return with_rates(aggregate_by_window(flagged, agg_exprs, size_s, slide_s))


def exact_sliding_metrics(
    events: DataFrame, size_s: int = WINDOW_S, slide_s: int = SLIDE_S
) -> DataFrame:
    """Compute :func:`sliding_metrics` with exact percentiles for a batch DataFrame.

    This is also faster with many windows, where a task cannot hold one sketch per window and would fall back to
    sort-based aggregation. Events are read twice. The first pass pre-aggregates by latency band and pane (an
    interval of gcd(size, slide) seconds). The second fetches latencies only for bands that contain a percentile.
    """
    panes = materialize(_aggregate_panes(events, math.gcd(size_s, slide_s)))
    count_cols = ["throughput", *[KIND_COUNTS[kind] for kind in REPORTED_KINDS]]
    agg_exprs = [
        *totals(*count_cols),
        try_divide(F.sum("total_latency"), F.sum("n_latencies")).alias("avg_latency"),
        F.max("max_latency").alias("max_latency"),
        try_divide(F.sum("total_retry"), F.sum("n_retry_counts")).alias("avg_retry"),
        F.max("max_retry").alias("max_retry"),
    ]
    window_start = sliding_window("event_time", size_s, slide_s)["start"].alias(
        "window_start"
    )
    latencies = with_event_time(filter_timed_events(events)).select(
        window_start, "latency"
    )
    band_counts = panes.filter("n_latencies > 0").select(
        window_start, "band", col("n_latencies").alias("n_values")
    )
    target_percentiles = {"p50_latency": 50, "p95_latency": 95}
    percentiles = exact_percentiles(
        latencies, ["window_start"], "latency", target_percentiles, band_counts
    )
    report = aggregate_by_window(panes, agg_exprs, size_s, slide_s).join(
        percentiles, "window_start", "left"
    )
    stat_cols = [
        "avg_latency",
        *target_percentiles,
        "max_latency",
        "avg_retry",
        "max_retry",
    ]
    return with_rates(
        report.select("window_start", "window_end", *count_cols, *stat_cols)
    )


def working_set(
    events: DataFrame,
    size_s: int = WINDOW_S,
    slide_s: int = SLIDE_S,
    lateness_s: int = LATENESS_S,
) -> DataFrame:
    """Count ``lookups`` and approximate distinct keys per window, using a fixed-size HyperLogLog sketch."""
    approx_keys = hll_sketch_estimate(hll_sketch_agg("cache_key", KEY_SKETCH_BITS))
    agg_exprs = [count("*").alias("lookups"), approx_keys.alias("approx_keys")]
    return aggregate_by_window(
        with_event_watermark(lookups(events), lateness_s), agg_exprs, size_s, slide_s
    ).drop("window_end")


def event_totals(events: DataFrame) -> DataFrame:
    """Return a single row with total counts of events, hits, misses, retries and dead letters."""
    return events.agg(
        count("*").alias("events"), *kind_counts("hit", "miss", "retry", "dlq")
    )


def _aggregate_panes(events: DataFrame, pane_s: int) -> DataFrame:
    """Pre-aggregate counts, sums and maxima by pane and latency ``band``, using the pane start as ``event_time``."""
    group_cols = period_start(event_time(), pane_s).alias("event_time"), band(
        col("latency")
    ).alias("band")
    grouped = flag_events(filter_timed_events(events)).groupBy(*group_cols)
    return grouped.agg(
        *window_counts(),
        count("latency").alias("n_latencies"),
        F.sum("latency").alias("total_latency"),
        F.max("latency").alias("max_latency"),
        count("retry_count").alias("n_retry_counts"),
        F.sum("retry_count").alias("total_retry"),
        F.max("retry_count").alias("max_retry"),
    )
