"""Reports on cache key popularity and skew."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    log,
    pmod,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from zonemetrics.functions.measures import LOOKUP_KINDS, hit_rate, kind_counts
from zonemetrics.functions.times import HOUR_S, event_time, period_start, sliding_window
from zonemetrics.operators.events import (
    filter_keyed_events,
    lookups,
    filter_timed_events,
)
from zonemetrics.operators.running import RunningAggregate, with_running_aggregates
from zonemetrics.operators.shaping import top_n
from zonemetrics.session import materialize, get_shuffle_partitions
from zonemetrics.settings import SLIDE_S, WINDOW_S

# A frequent-items sketch of this size has a count error below 0.03% of all lookups.
MAX_TRACKED_KEYS = 10_000
_SKETCH_MERGE_GROUPS = 256
_RANKS_PER_ROW = 10_000


def recent_keys(events: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` keys with the most recent hit or response, which an LRU cache of that size would retain."""
    accesses = filter_keyed_events(filter_timed_events(events), "hit", "response")
    latest = accesses.groupBy("cache_key").agg(F.max("epoch_s").alias("last_epoch_s"))
    return top_n(latest, n, desc("last_epoch_s"), "cache_key")


def key_hit_rates(events: DataFrame) -> DataFrame:
    """Compute each key's hit rate, its rank by lookup count (``place``) and the cumulative share of lookups."""
    n_lookups = col("hits") + col("misses")
    per_key = materialize(
        lookups(events).groupBy("cache_key").agg(*kind_counts(*LOOKUP_KINDS))
    )
    aggregates = {
        "place": RunningAggregate(F.sum, lit(1)),
        "covered": RunningAggregate(F.sum, n_lookups),
    }
    ranked = with_running_aggregates(
        per_key.withColumn("rarity", -n_lookups),
        [],
        ["rarity", "cache_key"],
        **aggregates,
    )
    share = col("covered") / per_key.agg(F.sum(n_lookups)).scalar()
    return ranked.select(
        "cache_key",
        "hits",
        "misses",
        hit_rate().alias("hit_rate"),
        "place",
        share.alias("cumulative_share"),
    )


def hot_keys_per_window(
    events: DataFrame, n: int = 5, size_s: int = WINDOW_S, slide_s: int = SLIDE_S
) -> DataFrame:
    """Return the top ``n`` keys by lookup count in each sliding window, with their share of its lookups.

    Spark applies the limit on ``place`` before the shuffle, so no task receives all the keys of a window.
    """
    windowed = lookups(filter_timed_events(events)).select(
        sliding_window(event_time(), size_s, slide_s)["start"].alias("window_start"),
        "cache_key",
        "kind",
    )
    per_key = windowed.groupBy("window_start", "cache_key").agg(
        count("*").alias("lookups"), *kind_counts("miss")
    )
    per_window = windowed.groupBy("window_start").agg(count("*").alias("all_lookups"))
    rank_window = Window.partitionBy("window_start").orderBy(
        desc("lookups"), "cache_key"
    )
    top_keys = per_key.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= n
    )
    share = col("lookups") / col("all_lookups")
    return top_keys.join(per_window, "window_start").select(
        "window_start",
        "place",
        "cache_key",
        "lookups",
        "misses",
        share.alias("lookup_share"),
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the keys with at least ``min_share`` of all lookups and estimate their counts in a single pass.

    Only sketches of bounded size are shuffled, and they are merged in two stages. The cutoff is slightly
    below ``min_share`` so that an underestimated count cannot exclude a qualifying key.
    """
    cutoff = 0.8 * min_share
    max_tracked = lit(max(MAX_TRACKED_KEYS, math.ceil(50 / min_share)))
    partial_sketches = (
        lookups(events)
        .groupBy(pmod(spark_partition_id(), lit(_SKETCH_MERGE_GROUPS)))
        .agg(
            call_function("approx_top_k_accumulate", "cache_key", max_tracked).alias(
                "sketch"
            ),
            count("*").alias("lookups"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of merging zero sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
        F.sum("lookups").alias("total_lookups"),
    )
    candidates = call_function(
        "approx_top_k_estimate", "sketch", lit(math.ceil(2 / min_share))
    )
    estimates = merged.select(
        inline(candidates).alias("cache_key", "approx_lookups"), "total_lookups"
    )
    return estimates.filter(col("approx_lookups") >= cutoff * col("total_lookups"))


def popularity_law_fit(events: DataFrame) -> DataFrame:
    """Fit Zipf's law, ln(lookups) = intercept - exponent * ln(rank), to each hour's keys by least squares.

    Keys are never sorted. Keys with equal counts occupy a contiguous rank range, and N lookups have fewer than
    sqrt(2N) distinct counts, so only the ranges are sorted. They are then chunked, repartitioned and exploded.
    """
    hour_start = period_start(event_time(), HOUR_S).alias("hour_start")
    per_key = (
        lookups(filter_timed_events(events))
        .groupBy(hour_start, "cache_key")
        .agg(count("*").alias("lookups"))
    )
    last_rank = F.sum("keys").over(
        Window.partitionBy("hour_start").orderBy(desc("lookups"))
    )
    rank_ranges = (
        per_key.groupBy("hour_start", "lookups")
        .agg(count("*").alias("keys"))
        .withColumn("last", last_rank)
    )
    first, last = col("first"), col("last")
    ranks = (
        rank_ranges.withColumn(
            "first",
            explode(sequence(last - col("keys") + 1, last, lit(_RANKS_PER_ROW))),
        )
        .repartition(get_shuffle_partitions(events), "hour_start", "first")
        .withColumn(
            "rank", explode(sequence(first, least(first + _RANKS_PER_ROW - 1, last)))
        )
    )
    y, x = log("lookups"), log("rank")
    has_variance = F.min("lookups") < F.max("lookups")
    fits = ranks.groupBy("hour_start").agg(
        count("*").alias("n_keys"),
        when(has_variance, -regr_slope(y, x)).otherwise(0.0).alias("exponent"),
        when(has_variance, regr_intercept(y, x)).otherwise(F.max(y)).alias("intercept"),
        when(has_variance, regr_r2(y, x)).alias("r_squared"),
    )
    return fits.filter(col("n_keys") > 1)
