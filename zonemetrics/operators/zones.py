"""Feature counts, areas and densities per zone, at or above a confidence threshold.

Each operator evaluates a whole parameter table in one pass over the features. Instead of joining each parameter
row to its features, it unions the two and computes running aggregates per zone in descending confidence order.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    octet_length,
    posexplode,
    sort_array,
    when,
)

from zonemetrics.functions.keys import zone_bucket
from zonemetrics.functions.numbers import null_to_zero, ratio
from zonemetrics.operators.lookup import lookup_join
from zonemetrics.operators.running import RunningAggregate, with_running_aggregates
from zonemetrics.operators.slices import get_target_slice_rows, with_bisect_index
from zonemetrics.session import materialize
from zonemetrics.settings import DEFAULT_THRESHOLD, UNLISTED_ZONE_AREA

# Maximum size in bytes of the per-zone threshold lists to broadcast.
MAX_SCALE_BYTES = 96 * 1024 * 1024

_ZONE_THRESHOLD_KEY = ("zone_id", "threshold")


def filter_features(
    features: DataFrame, zone: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the features in ``zone`` whose confidence is at least ``threshold``."""
    return features.filter((col("zone_id") == zone) & (col("confidence") >= threshold))


def with_zone_area(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone_area`` by looking up ``zone_id``, defaulting to 1 for unlisted zones."""
    joined = lookup_join(df, zones.select("zone_id", "zone_area"), ["zone_id"])
    return joined.withColumn(
        "zone_area", coalesce("zone_area", lit(UNLISTED_ZONE_AREA))
    )


def with_density(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone_area`` and ``density``, the feature count ``n`` divided by the zone area."""
    return with_zone_area(df, zones).withColumn("density", col("n") / col("zone_area"))


def with_matches(
    params: DataFrame,
    features: DataFrame,
    strictly: bool = False,
    max_broadcast: int = MAX_SCALE_BYTES,
) -> DataFrame:
    """Add statistics for the features that match each row's ``zone_id`` and ``threshold``.

    A feature matches if its confidence is at least the threshold, or greater than it if ``strictly`` is set.
    ``n`` is the match count. ``avg_area`` and ``total_area`` cover non-null areas and are 0 if there are none.
    ``lo`` and ``hi`` are the minimum and maximum confidence. All are null if the threshold is null.

    If the thresholds fit in ``max_broadcast`` bytes, they are broadcast and each feature's confidence is rounded
    down to the nearest threshold for its zone, so features are pre-aggregated before any shuffle. Otherwise,
    features are grouped by their own confidence. In both cases the requested zones are used to prune the scan.
    """
    buckets = _collect_bucket_stats(params)
    candidates = _filter_by_bucket_ranges(
        features.dropna(subset="confidence"),
        [bucket for bucket in buckets if bucket.least is not None],
    )
    can_broadcast = sum(bucket.scale_bytes for bucket in buckets) <= max_broadcast
    max_bucket_rows = max((bucket.questions for bucket in buckets), default=0)
    binned = (
        _with_highest_threshold(candidates, params, max_bucket_rows)
        if can_broadcast
        else candidates.withColumn("threshold", col("confidence"))
    )
    # Tie-breaker at equal thresholds: non-matching features (-1) < parameter rows (0) < matching features (1).
    tie_breaker = when(
        lit(strictly) & (col("confidence") == col("threshold")), -1
    ).otherwise(1)
    partial_aggs = binned.groupBy(
        "zone_id", "threshold", tie_breaker.alias("_side")
    ).agg(
        count("*").alias("n"),
        count("area").alias("n_areas"),
        F.sum("area").alias("total_area"),
        F.min("confidence").alias("lo"),
        F.max("confidence").alias("hi"),
    )
    combined = partial_aggs.unionByName(
        params.withColumn("_side", lit(0)), allowMissingColumns=True
    )

    partition_cols = ["zone_id"]
    order_cols = ["threshold", "_side"]
    agg_funcs = {
        "n": F.sum,
        "n_areas": F.sum,
        "total_area": F.sum,
        "lo": F.min,
        "hi": F.max,
    }
    running_aggs = {
        name: RunningAggregate(agg_func, name, descending=True)
        for name, agg_func in agg_funcs.items()
    }
    if can_broadcast and max_bucket_rows <= get_target_slice_rows(params):
        cumulative = combined.withColumns(
            {
                name: agg.over(partition_cols, order_cols)
                for name, agg in running_aggs.items()
            }
        )
    else:
        cumulative = with_running_aggregates(
            materialize(combined), partition_cols, order_cols, **running_aggs
        )
    measures = {
        "n": null_to_zero("n"),
        "avg_area": ratio("total_area", "n_areas"),
        "total_area": null_to_zero("total_area"),
        "lo": col("lo"),
        "hi": col("hi"),
    }
    measure_cols = [
        when(col("threshold").isNotNull(), value).alias(name)
        for name, value in measures.items()
    ]
    return cumulative.filter(col("_side") == 0).select(*params.columns, *measure_cols)


def zone_count(features: DataFrame, params: DataFrame) -> DataFrame:
    """Count the matching features for each distinct ``zone_id`` and ``threshold``."""
    return with_matches(
        params.select(*_ZONE_THRESHOLD_KEY).distinct(), features
    ).select(*_ZONE_THRESHOLD_KEY, "n")


def zone_area_stats(features: DataFrame, params: DataFrame) -> DataFrame:
    """Return the mean and total area of matching features for each distinct ``zone_id`` and ``threshold``."""
    return with_matches(
        params.select(*_ZONE_THRESHOLD_KEY).distinct(), features
    ).select(*_ZONE_THRESHOLD_KEY, "avg_area", "total_area")


def zone_density(features: DataFrame, zones: DataFrame, params: DataFrame) -> DataFrame:
    """Return the match count per unit of zone area for each distinct ``zone_id`` and ``threshold``."""
    return with_density(zone_count(features, params), zones)


def compare_density(
    pairs: DataFrame, features: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return both densities and the denser zone for each distinct ``zone_a``, ``zone_b`` and ``threshold``."""
    distinct_pairs = pairs.select("zone_a", "zone_b", "threshold").distinct()
    pair_stats = with_pair_matches(distinct_pairs, features, zones)
    return pair_stats.select(
        *distinct_pairs.columns, "density_a", "density_b", denser_zone().alias("winner")
    )


def with_pair_matches(
    pairs: DataFrame, features: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add the :func:`with_matches` statistics for ``zone_a`` and both zones' densities. Rows must be distinct."""
    exploded = pairs.select(
        "*", posexplode(array("zone_a", "zone_b")).alias("side", "zone_id")
    )

    def get_side_value(side: int, name: str) -> Column:
        return F.max(when(col("side") == side, col(name)))

    zone_a_stats = [
        get_side_value(0, name).alias(name)
        for name in ("n", "avg_area", "total_area", "lo", "hi")
    ]
    densities = get_side_value(0, "density").alias("density_a"), get_side_value(
        1, "density"
    ).alias("density_b")
    return (
        with_density(with_matches(exploded, features), zones)
        .groupBy(*pairs.columns)
        .agg(*zone_a_stats, *densities)
    )


def denser_zone() -> Column:
    """Return ``zone_a`` if ``density_a`` is strictly greater, or ``zone_b`` if it is lower or tied."""
    is_a_denser = col("density_a") > col("density_b")
    return when(is_a_denser, col("zone_a")).when(~is_a_denser, col("zone_b"))


def _collect_bucket_stats(params: DataFrame) -> list[Row]:
    """Collect each zone bucket's ``zone_id`` range, row count and upper bound on broadcast size.

    There are few buckets, so the result is safe to collect to the driver.
    """
    bucket_stats = params.groupBy(zone_bucket(col("zone_id")).alias("number")).agg(
        F.min("zone_id").alias("least"),
        F.max("zone_id").alias("greatest"),
        count("*").alias("questions"),
        null_to_zero(F.sum(octet_length("zone_id") + 16)).alias("scale_bytes"),
    )
    return bucket_stats.collect()


def _filter_by_bucket_ranges(features: DataFrame, buckets: list[Row]) -> DataFrame:
    """Filter features to ``buckets`` and their overall ``zone_id`` range, using predicates that can be pushed down."""
    if not buckets:
        return features.limit(0)
    if "zone_bucket" in features.columns:
        features = features.filter(
            col("zone_bucket").isin([bucket.number for bucket in buckets])
        )
    min_zone_id = min(bucket.least for bucket in buckets)
    max_zone_id = max(bucket.greatest for bucket in buckets)
    return features.filter(col("zone_id").between(min_zone_id, max_zone_id))


def _with_highest_threshold(
    features: DataFrame, params: DataFrame, max_thresholds: int
) -> DataFrame:
    """Return the features in the requested zones, each with the highest ``threshold`` it meets, or null if none."""
    zone_thresholds = params.groupBy("zone_id").agg(
        sort_array(collect_set("threshold")).alias("threshold_list")
    )
    joined = features.join(broadcast(zone_thresholds), "zone_id")
    indexed = with_bisect_index(
        joined, "threshold_list", col("confidence"), max_thresholds, "place"
    )
    return indexed.withColumn("threshold", get("threshold_list", col("place") - 1))
