"""Reports on response latency, excluding the zero latencies logged by other event kinds."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    unix_seconds,
    when,
)

from zonemetrics.functions.measures import is_kind, response_latency, totals
from zonemetrics.functions.times import (
    HOUR_S,
    MINUTE_S,
    event_time,
    period_start,
    explode_periods,
    plus_seconds,
    sliding_window,
)
from zonemetrics.operators.events import (
    filter_responses_with_latency,
    filter_timed_events,
)
from zonemetrics.operators.percentiles import exact_percentiles
from zonemetrics.operators.windows import window_latency, window_retries
from zonemetrics.settings import SLIDE_S, TIMEOUT_S, WINDOW_S

# A KLL quantile sketch retains about three times this many values (50 kB), with a rank error below 0.15%.
SKETCH_SIZE = 2_048


def window_response_latency(
    events: DataFrame, size_s: int = WINDOW_S, slide_s: int = SLIDE_S
) -> DataFrame:
    """Compute exact latency percentiles and retry statistics for the responses in each sliding window."""
    window_start = sliding_window(event_time(), size_s, slide_s)["start"].alias(
        "window_start"
    )
    responses = filter_responses_with_latency(events).select(
        window_start, "latency", "retry_count"
    )
    percentiles = {"p50_latency": 50, "p95_latency": 95, "p99_latency": 99}
    stats = responses.groupBy("window_start").agg(
        count("*").alias("responses"),
        *window_latency(percentiles=False),
        *window_retries(),
    )
    return stats.join(
        exact_percentiles(responses, ["window_start"], "latency", percentiles),
        "window_start",
    ).select(
        "window_start",
        "responses",
        "avg_latency",
        *percentiles,
        "max_latency",
        "avg_retry",
        "max_retry",
    )


def latency_anomalies(
    events: DataFrame,
    factor: float = 3.0,
    baseline_minutes: int = 60,
    min_minutes: int = 5,
) -> DataFrame:
    """Compute the median latency per minute and flag it if it exceeds ``factor`` times a rolling baseline.

    The baseline is the median of the per-minute medians over the preceding ``baseline_minutes``. It is null
    unless at least ``min_minutes`` of those minutes have responses.
    """
    responses = _select_latency_by_minute(events)
    counts = responses.groupBy("minute_start").agg(count("*").alias("responses"))
    per_minute = counts.join(
        exact_percentiles(responses, ["minute_start"], "latency", {"median": 50}),
        "minute_start",
    )
    is_current_minute = col("ahead") == 0
    prior_medians = col("earlier")
    n = size("earlier")
    baseline = when(n >= min_minutes, get(prior_medians, shiftright(n - 1, 1)))
    return (
        per_minute.withColumn("ahead", explode(sequence(lit(0), lit(baseline_minutes))))
        .groupBy(
            plus_seconds("minute_start", col("ahead") * MINUTE_S).alias("minute_start")
        )
        .agg(
            F.max(when(is_current_minute, col("responses"))).alias("responses"),
            F.max(when(is_current_minute, col("median"))).alias("median_latency"),
            sort_array(collect_list(when(~is_current_minute, col("median")))).alias(
                "earlier"
            ),
        )
        .filter(col("responses").isNotNull())
        .withColumn("baseline", baseline)
        .withColumn(
            "anomalous", coalesce(col("median_latency") > factor * baseline, lit(False))
        )
        .drop("earlier")
    )


def budget_burn(
    events: DataFrame,
    budget: float = 0.01,
    slow_s: float = TIMEOUT_S,
    period_s: int = 300,
) -> DataFrame:
    """Compute each service's error budget burn rate per period, over the trailing hour and cumulatively.

    A failure is a dead letter or a response that took ``slow_s`` or more. A rate of 1 exactly meets the budget.
    """
    outcomes = filter_timed_events(events).filter(
        is_kind("dlq") | response_latency().isNotNull()
    )
    per_period = outcomes.groupBy(
        "service", period_start(event_time(), period_s).alias("period_start")
    ).agg(
        count("*").alias("outcomes"),
        count_if(is_kind("dlq") | (col("latency") >= slow_s)).alias("failures"),
    )

    def compute_burn_rate(window: WindowSpec) -> Column:
        return F.sum("failures").over(window) / F.sum("outcomes").over(window) / budget

    running_window = Window.partitionBy("service").orderBy(unix_seconds("period_start"))
    return per_period.withColumns(
        {
            "burn_rate": col("failures") / col("outcomes") / budget,
            "hour_burn_rate": compute_burn_rate(
                running_window.rangeBetween(period_s - HOUR_S, 0)
            ),
            "total_burn_rate": compute_burn_rate(running_window),
        }
    )


def latency_summaries(events: DataFrame) -> DataFrame:
    """Compute the response count, maximum latency and a mergeable latency ``sketch`` for each minute."""
    return (
        _select_latency_by_minute(events)
        .groupBy("minute_start")
        .agg(
            count("*").alias("responses"),
            F.max("latency").alias("max_latency"),
            kll_sketch_agg_double("latency", SKETCH_SIZE).alias("sketch"),
        )
    )


def roll_up_summaries(
    summaries: DataFrame, grains: tuple[str, ...] = ("hour", "day")
) -> DataFrame:
    """Roll up the output of :func:`latency_summaries` into approximate latency percentiles at coarser grains."""
    merged_sketch = kll_merge_agg_double("sketch", SKETCH_SIZE)
    percentiles = [
        kll_sketch_get_quantile_double(merged_sketch, lit(percent / 100)).alias(
            f"p{percent}_latency"
        )
        for percent in (50, 95, 99)
    ]
    return (
        summaries.select("*", explode_periods("minute_start", *grains))
        .groupBy("grain", "period_start")
        .agg(
            *totals("responses"),
            *percentiles,
            F.max("max_latency").alias("max_latency"),
        )
    )


def _select_latency_by_minute(events: DataFrame) -> DataFrame:
    return filter_responses_with_latency(events).select(
        period_start(event_time(), MINUTE_S).alias("minute_start"), "latency"
    )
