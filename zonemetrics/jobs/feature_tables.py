"""Jobs that write the feature table and the tables precomputed from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from zonemetrics.functions.keys import zone_bucket
from zonemetrics.reports.zones import (
    estimate_zones,
    sample_features,
    threshold_curve,
    warm_set,
)
from zonemetrics.sources.results import ResultTable


def publish_features(features: DataFrame, table: str) -> DataFrame:
    """Overwrite the feature table with a layout optimized for single-zone reads by :func:`read_zone`.

    The table is partitioned by a hash of the zone, since labels can be null, empty, very long or differ only in
    case. Rows are sorted by zone so that Parquet statistics enable data skipping within a partition.
    A zone too large for one task is split across several.
    """
    partitioned = (
        features.withColumn("zone_bucket", zone_bucket(col("zone_id")))
        .repartitionByRange("zone_bucket", "zone_id", "feature_id")
        .sortWithinPartitions("zone_bucket", "zone_id")
    )
    result_table = ResultTable(features.sparkSession, table).replace(
        partitioned, partition_by=("zone_bucket",)
    )
    return result_table.read().drop("zone_bucket")


def read_zone(spark: SparkSession, table: str, zone_id: str | None) -> DataFrame:
    """Read one zone's features from a table written by :func:`publish_features`."""
    zone_literal = lit(zone_id).cast("string")
    in_zone = (col("zone_bucket") == zone_bucket(zone_literal)) & col(
        "zone_id"
    ).eqNullSafe(zone_literal)
    return ResultTable(spark, table).read().filter(in_zone).drop("zone_bucket")


def publish_threshold_curve(
    features: DataFrame, zones: DataFrame, table: str, steps: int = 100
) -> DataFrame:
    """Overwrite the table of precomputed count, area and density results for each threshold step."""
    return (
        ResultTable(features.sparkSession, table)
        .replace(threshold_curve(features, zones, steps))
        .read()
    )


def publish_warm_set(
    requests: DataFrame,
    features: DataFrame,
    zones: DataFrame,
    table: str,
    size: int = 100,
) -> DataFrame:
    """Overwrite the table of answers used for cache warming."""
    return (
        ResultTable(features.sparkSession, table)
        .replace(warm_set(requests, features, zones, size))
        .read()
    )


def publish_sample(
    features: DataFrame,
    zones: DataFrame,
    table: str,
    one_in: int = 10,
    threshold: float = 0.5,
) -> DataFrame:
    """Overwrite the feature sample table and return zone estimates computed from the sample alone."""
    sample = (
        ResultTable(features.sparkSession, table)
        .replace(sample_features(features, one_in))
        .read()
    )
    return estimate_zones(sample, zones, one_in, threshold)
