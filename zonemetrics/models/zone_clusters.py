"""Cluster zones with similar confidence distributions so that they can share a threshold."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    row_number,
    sqrt,
    zip_with,
)

from zonemetrics.session import materialize
from zonemetrics.sources.results import ResultTable

BAND_EDGES = (0.2, 0.4, 0.6, 0.8)

_PROFILES_PER_PARTITION = 500_000
_MAX_ITERATIONS = 1_000
_SEEDS = range(20)


def build_zone_profiles(features: DataFrame) -> DataFrame:
    """Return each zone's feature count ``n`` and ``profile``: the fraction in each right-closed confidence band."""
    confidence = col("confidence")
    band = sum((confidence > edge).cast("int") for edge in BAND_EDGES)
    fractions = [
        count_if(col("band") == index) / count("*")
        for index in range(len(BAND_EDGES) + 1)
    ]
    valid_features = features.filter(
        col("zone_id").isNotNull() & confidence.isNotNull()
    ).withColumn("band", band)
    return valid_features.groupBy("zone_id").agg(
        count("*").alias("n"), array(*fractions).alias("profile")
    )


def cluster_zones(
    features: DataFrame, centroids_path: str, n_clusters: int = 4
) -> DataFrame:
    """Return each zone's ``cluster_id`` and Euclidean ``distance`` to its centroid, and save the centroids.

    Clusters are numbered by their minimum ``zone_id``. Their count is capped by the number of distinct profiles.
    """
    clustered = _assign_clusters(materialize(build_zone_profiles(features)), n_clusters)
    centroid = array(
        *[avg(col("profile")[index]) for index in range(len(BAND_EDGES) + 1)]
    )
    clusters = clustered.groupBy("group").agg(
        F.min("zone_id").alias("least_zone"),
        count("*").alias("zones"),
        centroid.alias("centre"),
    )
    # There are at most ``n_clusters`` rows, so the unpartitioned window and the broadcast are safe.
    centroids = materialize(
        clusters.withColumn(
            "cluster_id", row_number().over(Window.orderBy("least_zone")) - 1
        )
    )
    ResultTable(features.sparkSession, centroids_path).replace(centroids.drop("group"))

    squared_diffs = zip_with(
        "profile", "centre", lambda fraction, mean: F.pow(fraction - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(broadcast(centroids), "group").select(
        "zone_id", "n", "cluster_id", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Run k-means to convergence. Fixed partitioning, sort order and seeds make the result deterministic."""
    distinct = profiles.groupBy("profile").agg(count("*").alias("zones"))
    n_distinct = distinct.count()
    if n_distinct <= n_clusters:
        return profiles.withColumn("group", col("profile"))
    ordered = distinct.repartition(
        n_distinct // _PROFILES_PER_PARTITION + 1, "profile"
    ).sortWithinPartitions("profile")
    points = materialize(ordered).withColumn("features", array_to_vector("profile"))
    estimator = KMeans(
        k=n_clusters,
        tol=1e-9,
        maxIter=_MAX_ITERATIONS,
        weightCol="zones",
        predictionCol="group",
    )
    for seed in _SEEDS:
        model = estimator.setSeed(seed).fit(points)
        if model.summary.numIter < _MAX_ITERATIONS and all(model.summary.clusterSizes):
            return model.transform(
                profiles.withColumn("features", array_to_vector("profile"))
            ).drop("features")
    raise RuntimeError(
        f"No seed led k-means to {n_clusters} settled, non-empty clusters."
    )
