"""Queries that run the five zone operations on logged requests and build feature tables and reports."""

from pyspark.sql import DataFrame, SparkSession

from zonemetrics.jobs import feature_tables
from zonemetrics.operators import answers, histograms
from zonemetrics.operators import zones as operators
from zonemetrics.operators.requests import filter_by_operations
from zonemetrics.reports import zones as reports
from zonemetrics.session import new_run_dir
from zonemetrics.settings import AREA, COMPARE, COUNT, DENSITY, HISTOGRAM
from zonemetrics.sources.tables import (
    read_table,
    read_tables,
    read_features,
    table_path,
)


def filter_features(
    spark: SparkSession, data_dir: str, zone: str = "AV-01", threshold: float = 0.5
) -> DataFrame:
    """Return the features in ``zone`` whose confidence is at least ``threshold``."""
    return operators.filter_features(
        read_features(spark, table_path(data_dir, "features")), zone, threshold
    )


def zone_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature count for each zone and threshold in the count requests."""
    features, requests = read_tables(spark, data_dir, "features", "requests")
    return operators.zone_count(features, filter_by_operations(requests, COUNT))


def zone_area_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and total feature area for each zone and threshold in the area requests."""
    features, requests = read_tables(spark, data_dir, "features", "requests")
    return operators.zone_area_stats(features, filter_by_operations(requests, AREA))


def zone_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature count per unit area for each zone and threshold in the density requests."""
    features, zones, requests = read_tables(
        spark, data_dir, "features", "zones", "requests"
    )
    return operators.zone_density(
        features, zones, filter_by_operations(requests, DENSITY)
    )


def compare_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both densities and the denser zone for each zone pair and threshold in the comparison requests."""
    features, zones, requests = read_tables(
        spark, data_dir, "features", "zones", "requests"
    )
    return operators.compare_density(
        filter_by_operations(requests, COMPARE), features, zones
    )


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upper edge and frequency of each bin in every requested histogram."""
    features, requests = read_tables(spark, data_dir, "features", "requests")
    return histograms.confidence_histogram(
        features, filter_by_operations(requests, HISTOGRAM)
    )


def labelled_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested histogram in the client-facing format: a list of labels and frequencies."""
    features, requests = read_tables(spark, data_dir, "features", "requests")
    return histograms.labelled_histograms(
        features, filter_by_operations(requests, HISTOGRAM)
    )


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the result of every logged request, across all operations."""
    results = answers.answer_requests(
        *read_tables(spark, data_dir, "requests", "features", "zones")
    )
    return results.select("record_id", "op", *answers.RESULT_COLUMNS)


def publish_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features to a table optimized for reads by zone and return a per-zone summary of it."""
    features = read_table(spark, data_dir, "features")
    return reports.describe_zones(
        feature_tables.publish_features(features, new_run_dir(spark, "features"))
    )


def zone_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each zone's count, area and density at threshold steps of 0.01."""
    features, zones = read_tables(spark, data_dir, "features", "zones")
    return feature_tables.publish_threshold_curve(
        features, zones, new_run_dir(spark, "threshold-curve")
    )


def cache_warm_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the results of the 100 most frequent count, area and density requests."""
    tables = read_tables(spark, data_dir, "requests", "features", "zones")
    return feature_tables.publish_warm_set(*tables, new_run_dir(spark, "warm-set"))


def sampled_zone_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of the features and use it to estimate each zone's count, area and density."""
    features, zones = read_tables(spark, data_dir, "features", "zones")
    return feature_tables.publish_sample(
        features, zones, new_run_dir(spark, "feature-sample")
    )


def zone_density_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's density rank at the standard thresholds, along with its demand rank."""
    return reports.density_ranking(
        *read_tables(spark, data_dir, "features", "zones", "requests")
    )


def zone_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate quartiles and 99th percentile of feature area per zone."""
    return reports.area_quantiles(read_table(spark, data_dir, "features"))


def zone_comparison_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the zone comparison graph. Each should be colocated on one responder."""
    groups = reports.comparison_groups(read_table(spark, data_dir, "requests"))
    return groups.select("zone_id", "group_zone", "group_size", "group_requests")
