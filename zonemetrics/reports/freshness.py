"""Reports on the lifecycle of cached results: expiry, eviction, refresh and cache occupancy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from zonemetrics.functions.keys import has_key
from zonemetrics.functions.measures import LOOKUP_KINDS, is_kind, kind_counts
from zonemetrics.functions.numbers import null_to_zero, ratio
from zonemetrics.functions.times import (
    HOUR_S,
    MICROS,
    MINUTE_S,
    event_time,
    floor_to,
    period_start,
)
from zonemetrics.operators.asof import asof_counts, asof_join
from zonemetrics.operators.cover import find_interval_starts
from zonemetrics.operators.events import (
    deduplicate_events,
    deduplicate_hot_records,
    filter_keyed_events,
    lookups,
    filter_timed_events,
)
from zonemetrics.operators.running import RunningAggregate, with_running_aggregates
from zonemetrics.operators.shaping import aggregate_per_setting
from zonemetrics.operators.slices import SliceBoundaries
from zonemetrics.session import materialize, small_tasks
from zonemetrics.settings import RESULT_TTL_S

# Tie-break order for events with the same timestamp: a result is stored, then looked up, then evicted.
_PHASES = ("response", *LOOKUP_KINDS, "eviction")
_EVENT_ORDER = ["epoch_s", "phase", "record_id"]


def ttl_sweep(
    events: DataFrame, ttls_s: tuple[int, ...] = (15, 30, 60, 120, 300, 900)
) -> DataFrame:
    """For each TTL, compute the share of lookups that would find a fresh result and the mean age of those results."""
    events = filter_timed_events(events)
    matched = asof_counts(
        lookups(events),
        filter_keyed_events(events, "response"),
        ["cache_key"],
        "epoch_s",
        "epoch_s",
    )
    n = col("n")
    age = col("epoch_s") - col("match")

    def build_aggregates(ttl_s: int) -> list[Column]:
        n_fresh = F.sum(when(age < ttl_s, n))
        return [
            null_to_zero(F.sum(n)).alias("lookups"),
            null_to_zero(n_fresh).alias("fresh"),
            ratio(n_fresh, F.sum(n)).alias("fresh_rate"),
            (F.sum(when(age < ttl_s, n * age)) / n_fresh).alias("avg_age_s"),
        ]

    return aggregate_per_setting(matched, "ttl_s", ttls_s, build_aggregates)


def miss_causes(events: DataFrame, ttl_s: int = RESULT_TTL_S) -> DataFrame:
    """Count hourly misses by their key's latest state: ``cold``, ``evicted``, ``expired`` or ``unexplained``."""
    events = filter_timed_events(events)
    changes = filter_keyed_events(events, "response", "eviction").withColumn(
        "evicted", is_kind("eviction")
    )
    misses = asof_counts(
        filter_keyed_events(events, "miss"),
        changes,
        ["cache_key"],
        "epoch_s",
        "epoch_s",
        carry=("evicted",),
    )
    cause = (
        when(col("match").isNull(), "cold")
        .when(col("match.evicted"), "evicted")
        .when(col("epoch_s") - col("match.epoch_s") >= ttl_s, "expired")
        .otherwise("unexplained")
    )
    hour_start = period_start(event_time(), HOUR_S).alias("hour_start")
    counts = misses.groupBy(hour_start, cause.alias("cause")).agg(
        F.sum("n").alias("misses")
    )
    return counts.withColumn(
        "miss_share",
        col("misses") / F.sum("misses").over(Window.partitionBy("hour_start")),
    )


def eviction_lifetimes(events: DataFrame, ttl_s: int = RESULT_TTL_S) -> DataFrame:
    """Return each evicted entry's lifetime, its hit count, and whether it was looked up again within its TTL."""
    markers = materialize(
        _get_evictions_and_boundary_records(
            filter_keyed_events(
                filter_timed_events(deduplicate_hot_records(events)), *_PHASES
            )
        )
    )
    cumulative = with_running_aggregates(
        markers,
        ["cache_key"],
        _EVENT_ORDER,
        hits=RunningAggregate(F.sum, "hits"),
        next_lookup=RunningAggregate(F.min, "next_lookup", descending=True),
    )
    with small_tasks(markers):
        changes = materialize(cumulative)
    evictions = changes.filter(_is_phase("eviction")).select(
        "record_id", "cache_key", "epoch_s", "hits", "next_lookup"
    )
    hits_before_write = (col("hits") - col("hits_since_stored")).alias("hits")
    writes = changes.select(
        "cache_key", col("stored_s").alias("epoch_s"), "record_id", hits_before_write
    )
    matched = asof_join(
        evictions,
        writes,
        ["cache_key"],
        "epoch_s",
        "epoch_s",
        carry=("hits",),
        name="stored",
    )
    has_lookup_within_ttl = coalesce(
        col("next_lookup") < col("stored.epoch_s") + ttl_s, lit(False)
    )
    return matched.select(
        "record_id",
        "cache_key",
        (col("epoch_s") - col("stored.epoch_s")).alias("lifetime_s"),
        (col("hits") - col("stored.hits")).alias("hits_served"),
        when(col("stored").isNotNull(), has_lookup_within_ttl).alias("regretted"),
    )


def store_occupancy(responses: DataFrame, ttl_s: int = RESULT_TTL_S) -> DataFrame:
    """Compute the peak and mean number of fresh keys per minute, showing the capacity needed to avoid evictions."""
    minute_micros = MINUTE_S * MICROS
    begin = col("begin")
    end = col("end")
    minute_start = col("minute")
    minutes = sequence(
        floor_to(begin, minute_micros), end - 1, lit(minute_micros).cast("long")
    )
    start_delta = struct(
        greatest(begin, minute_start).alias("at"), lit(1).alias("change")
    )
    end_delta = struct(
        least(end, minute_start + minute_micros).alias("at"), lit(-1).alias("change")
    )
    deltas = materialize(
        _compute_fresh_intervals(responses, ttl_s)
        .withColumn("minute", explode(minutes))
        .select("minute", inline(array(start_delta, end_delta)))
        .groupBy("minute", "at")
        .agg(F.sum("change").alias("change"))
    )
    occupancy = with_running_aggregates(
        deltas, ["minute"], ["at"], live=RunningAggregate(F.sum, "change")
    )
    key_micros = F.sum(
        col("change").cast("decimal(19,0)") * (minute_start + minute_micros - col("at"))
    )
    return occupancy.groupBy(timestamp_micros("minute").alias("minute_start")).agg(
        F.max("live").alias("peak_keys"),
        (key_micros.cast("double") / minute_micros).alias("avg_keys"),
    )


def result_change_rate(responses: DataFrame) -> DataFrame:
    """Compute how often a refresh changed the result, for each key refreshed at least once."""
    results = responses.filter(has_key() & col("result_json").isNotNull())
    previous = RunningAggregate(
        F.max, struct("ts", "record_id", "result_json"), strict=True
    )
    is_changed = col("result_json") != col("previous.result_json")
    return (
        with_running_aggregates(
            results, ["cache_key"], ["ts", "record_id"], previous=previous
        )
        .filter(col("previous").isNotNull())
        .groupBy("cache_key")
        .agg(
            count("*").alias("refreshes"),
            count_if(is_changed).alias("changes"),
            (count_if(is_changed) / count("*")).alias("change_rate"),
            F.max(when(is_changed, col("ts"))).alias("last_changed_at"),
        )
    )


def minimum_refreshes(events: DataFrame, ttl_s: int = RESULT_TTL_S) -> DataFrame:
    """Compute the minimum refreshes needed to serve all lookups of each key, alongside its logged misses."""
    lookup_events = lookups(filter_timed_events(events))
    refreshes = find_interval_starts(
        lookup_events, ["cache_key"], "epoch_s", ttl_s
    ).select("cache_key")
    return (
        deduplicate_events(lookup_events, "cache_key", "kind")
        .unionByName(refreshes, allowMissingColumns=True)
        .groupBy("cache_key")
        .agg(
            count("kind").alias("lookups"),
            *kind_counts("miss"),
            count_if(col("kind").isNull()).alias("min_refreshes"),
        )
        .withColumn("best_hit_rate", 1 - col("min_refreshes") / col("lookups"))
    )


def _is_phase(*kinds: str) -> Column:
    return col("phase").isin([_PHASES.index(kind) for kind in kinds])


def _get_evictions_and_boundary_records(events: DataFrame) -> DataFrame:
    """Return evictions and the records on either side of each slice boundary, deduplicating in the same shuffle.

    Each row carries values computed within its slice: the ``hits`` since the previous returned row, the time of
    the ``next_lookup``, the time of the latest response (``stored_s``) and the ``hits_since_stored``.
    """
    epoch_s, hits = col("epoch_s"), col("hits")
    is_response = _is_phase("response")
    is_hit = _is_phase("hit")
    is_eviction = _is_phase("eviction")
    phase = coalesce(
        *[when(is_kind(kind), index) for index, kind in enumerate(_PHASES)]
    )
    phased_events = events.withColumn("phase", phase)
    boundaries = SliceBoundaries(phased_events, ["cache_key"], _EVENT_ORDER)
    # Only the timestamp matters for misses and responses, so null out their ids to reduce shuffle size.
    sliced = boundaries.assign(phased_events).withColumn(
        "record_id", when(is_hit | is_eviction, col("record_id"))
    )
    slice_window = Window.partitionBy("cache_key", "_slice").orderBy(*_EVENT_ORDER)
    deduplicated = deduplicate_events(
        boundaries.deal(sliced),
        "cache_key",
        "_slice",
        "epoch_s",
        "phase",
        along=slice_window,
    )

    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_boundary = (
        lag("phase").over(slice_window).isNull()
        | lead("phase").over(slice_window).isNull()
    )
    slice_columns = {
        "hits": count_if(is_hit).over(running_window),
        "stored_s": F.max(when(is_response, epoch_s)).over(running_window),
        "next_lookup": coalesce(
            "lookup_s", expr("lead(lookup_s) IGNORE NULLS").over(slice_window)
        ),
        "landmark": is_eviction | (col("_slice").isNotNull() & is_boundary),
    }
    return (
        deduplicated.withColumn("lookup_s", when(_is_phase(*LOOKUP_KINDS), epoch_s))
        .withColumns(slice_columns)
        .filter(col("landmark") | is_response)
        .withColumn(
            "hits_since_stored",
            hits - F.max(when(is_response, hits)).over(running_window),
        )
        .filter("landmark")
        .withColumn("hits", hits - lag(hits, default=0).over(slice_window))
        .select(
            "cache_key",
            *_EVENT_ORDER,
            "hits",
            "next_lookup",
            "stored_s",
            "hits_since_stored",
        )
    )


def _compute_fresh_intervals(responses: DataFrame, ttl_s: int) -> DataFrame:
    """Return the non-overlapping ``[begin, end)`` intervals, in microseconds, during which each key is fresh.

    Time is bucketed into periods of one TTL. Within a period, a key is fresh from its first response to the end
    of the period, and from the start of the period until the previous period's last response expires.
    """
    ttl = ttl_s * MICROS
    stored_at = unix_micros("ts")
    period = col("period")
    response_period = floor_to(stored_at, ttl)
    bounds = (
        responses.filter(has_key())
        .withColumn("period", explode(array(response_period, response_period + ttl)))
        .groupBy("cache_key", period)
        .agg(
            F.min(when(stored_at >= period, stored_at).otherwise(period + ttl)).alias(
                "renewed"
            ),
            F.max(when(stored_at < period, stored_at + ttl).otherwise(period)).alias(
                "lasts_until"
            ),
        )
    )
    carried_over = struct(
        period.alias("begin"), least("lasts_until", "renewed").alias("end")
    )
    renewed = struct(col("renewed").alias("begin"), (period + ttl).alias("end"))
    return bounds.select(inline(array(carried_over, renewed))).filter(
        col("begin") < col("end")
    )
