"""Reports on zones and their features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    rank,
    rint,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from zonemetrics.functions.measures import totals
from zonemetrics.functions.numbers import null_to_zero, ratio
from zonemetrics.operators.components import find_component_roots
from zonemetrics.operators.lookup import lookup_join
from zonemetrics.operators.requests import filter_by_operations
from zonemetrics.operators.shaping import top_n
from zonemetrics.operators.zones import with_density, with_matches
from zonemetrics.session import materialize
from zonemetrics.settings import AREA, COMPARE, COUNT, DENSITY, OPERATIONS

DEFAULT_THRESHOLDS = (0.3, 0.5, 0.7)


def describe_zones(features: DataFrame) -> DataFrame:
    """Profile each ``zone_id``, including null: feature count, null counts, total area and confidence range."""
    return features.groupBy("zone_id").agg(
        count("*").alias("n_features"),
        count_if(col("area").isNull()).alias("no_area"),
        count_if(col("confidence").isNull()).alias("no_confidence"),
        null_to_zero(F.sum("area")).alias("total_area"),
        F.min("confidence").alias("min_confidence"),
        F.max("confidence").alias("max_confidence"),
    )


def threshold_curve(
    features: DataFrame, zones: DataFrame, steps: int = 100
) -> DataFrame:
    """Compute count, area and density for every zone, listed or not, at the thresholds 0, 1/steps, ..., 1.

    Each feature is bucketed once, at the highest threshold it meets. The buckets are then summed cumulatively
    in descending order.
    """
    confidence = col("confidence")
    nearest_step = rint(least(greatest(confidence, lit(0.0)), lit(1.0)) * steps).cast(
        "int"
    )
    floor_step = when(nearest_step / steps <= confidence, nearest_step).otherwise(
        nearest_step - 1
    )
    per_step = (
        features.unionByName(zones.select("zone_id"), allowMissingColumns=True)
        .filter(col("zone_id").isNotNull())
        .groupBy("zone_id", floor_step.alias("step"))
        .agg(
            count("*").alias("n"),
            count("area").alias("n_areas"),
            F.sum("area").alias("total_area"),
        )
    )
    measures = ("n", "n_areas", "total_area")
    per_zone = per_step.groupBy("zone_id").agg(
        map_from_entries(collect_list(struct("step", struct(*measures)))).alias("steps")
    )
    grid = per_zone.withColumn("step", explode(sequence(lit(0), lit(steps))))
    bucket = try_element_at("steps", col("step"))
    running_window = Window.partitionBy("zone_id").orderBy(desc("step"))
    cumulative = grid.withColumns(
        {
            name: F.sum(null_to_zero(bucket[name])).over(running_window)
            for name in measures
        }
    )
    return with_density(cumulative, zones).select(
        "zone_id",
        (col("step") / steps).alias("threshold"),
        "n",
        ratio("total_area", "n_areas").alias("avg_area"),
        "total_area",
        "density",
    )


def density_ranking(
    features: DataFrame,
    zones: DataFrame,
    requests: DataFrame,
    thresholds: tuple[float, ...] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Rank the listed zones by density at each threshold, and by request count.

    Both large tables are pre-aggregated to one row per zone, so the ranking runs only over the zone list.
    """
    counts = array(
        *[count_if(col("confidence") >= threshold) for threshold in thresholds]
    )
    feature_counts = features.groupBy("zone_id").agg(counts.alias("counts"))
    request_counts = (
        filter_by_operations(requests, *OPERATIONS)
        .groupBy("zone_id")
        .agg(count("*").alias("n_requests"))
    )
    zone_stats = (
        zones.join(feature_counts, "zone_id", "left")
        .join(request_counts, "zone_id", "left")
        .select("*", posexplode(lit(list(thresholds))).alias("place", "threshold"))
        .withColumn(
            "density", null_to_zero(get("counts", col("place"))) / col("zone_area")
        )
        .withColumn("n_requests", null_to_zero("n_requests"))
    )
    threshold_window = Window.partitionBy("threshold")
    return zone_stats.select(
        "zone_id",
        "threshold",
        "density",
        rank().over(threshold_window.orderBy(desc("density"))).alias("density_rank"),
        "n_requests",
        rank().over(threshold_window.orderBy(desc("n_requests"))).alias("demand_rank"),
    )


def warm_set(
    requests: DataFrame, features: DataFrame, zones: DataFrame, size: int = 100
) -> DataFrame:
    """Return the ``size`` most frequent count, area and density requests, with their precomputed results."""
    query_key = ["op", "zone_id", "threshold"]
    zone_requests = filter_by_operations(requests, COUNT, AREA, DENSITY).filter(
        col("zone_id").isNotNull()
    )
    request_counts = zone_requests.groupBy(*query_key).agg(
        count("*").alias("n_requests")
    )
    top_queries = materialize(
        top_n(request_counts, size, desc("n_requests"), *query_key)
    )
    results = with_density(with_matches(top_queries, features), zones)
    op_by_column = {
        "n": COUNT,
        "avg_area": AREA,
        "total_area": AREA,
        "density": DENSITY,
    }
    result_cols = [
        when(col("op") == op, col(name)).alias(name)
        for name, op in op_by_column.items()
    ]
    return results.select("place", *query_key, "n_requests", *result_cols)


def area_quantiles(
    features: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate quantiles of each zone's feature areas, as a summary that is robust to outliers."""
    valid_features = features.filter(
        col("zone_id").isNotNull() & col("area").isNotNull()
    )
    quantiles = percentile_approx("area", [percent / 100 for percent in percentiles])
    return valid_features.groupBy("zone_id").agg(
        count("*").alias("n"),
        *[
            quantiles[index].alias(f"p{percent}_area")
            for index, percent in enumerate(percentiles)
        ],
        F.max("area").alias("max_area"),
    )


def sample_features(features: DataFrame, sampling_factor: int) -> DataFrame:
    """Sample features with probability ``1 / sampling_factor``, hashing the id so that partitioning has no effect."""
    uniform = xxhash64("feature_id") / 2.0**64 + 0.5
    return features.filter(uniform < 1 / sampling_factor)


def estimate_zones(
    sample: DataFrame, zones: DataFrame, sampling_factor: int, threshold: float
) -> DataFrame:
    """Estimate each listed zone's count, area and density from a ``1 / sampling_factor`` sample of the features."""
    matches = sample.filter(col("confidence") >= threshold)
    sample_totals = matches.groupBy("zone_id").agg(
        count("*").alias("sampled"), F.sum("area").alias("area")
    )
    approx_n = null_to_zero("sampled") * sampling_factor
    return zones.join(sample_totals, "zone_id", "left").select(
        "zone_id",
        "zone_area",
        null_to_zero("sampled").alias("sampled"),
        approx_n.alias("approx_n"),
        (null_to_zero("area") * sampling_factor).alias("approx_total_area"),
        (approx_n / col("zone_area")).alias("approx_density"),
    )


def comparison_groups(requests: DataFrame) -> DataFrame:
    """Find the connected components of the zone comparison graph, each identified by its smallest zone id."""
    edges = materialize(
        filter_by_operations(requests, COMPARE)
        .filter(col("zone_a").isNotNull() & col("zone_b").isNotNull())
        .groupBy("zone_a", "zone_b")
        .agg(count("*").alias("group_requests"))
    )
    # Attribute each edge's requests to its source zone only, to avoid double counting within the group.
    src_nodes = edges.select(col("zone_a").alias("node"), "group_requests")
    dst_nodes = edges.select(
        col("zone_b").alias("node"), lit(0).alias("group_requests")
    )
    members = (
        src_nodes.unionByName(dst_nodes)
        .groupBy("node")
        .agg(F.sum("group_requests").alias("group_requests"))
        .join(find_component_roots(edges, "zone_a", "zone_b"), "node", "left")
        .select(
            col("node").alias("zone_id"),
            coalesce("root", "node").alias("group_zone"),
            "group_requests",
        )
    )
    groups = members.groupBy("group_zone").agg(
        count("*").alias("group_size"), *totals("group_requests")
    )
    return lookup_join(members.drop("group_requests"), groups, ["group_zone"])
