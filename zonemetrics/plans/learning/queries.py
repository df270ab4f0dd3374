"""Queries that train models on the logs before a cutoff time and score the remaining records."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from zonemetrics.models.key_reuse import score_key_reuse
from zonemetrics.models.timeout_risk import score_timeout_risk
from zonemetrics.models.traffic_forecast import forecast_traffic
from zonemetrics.models.zone_clusters import cluster_zones
from zonemetrics.session import new_run_dir
from zonemetrics.sources.tables import read_table, read_tables

TRAINING_CUT = datetime(2025, 3, 11, 3, tzinfo=UTC)


def timeout_risk_model(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUT
) -> DataFrame:
    """Return the predicted timeout risk and actual outcome for each initial send at or after ``cut``."""
    work_items, responses = read_tables(spark, data_dir, "work_items", "responses")
    return score_timeout_risk(
        work_items, responses, cut, new_run_dir(spark, "timeout-model")
    )


def key_reuse_model(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUT
) -> DataFrame:
    """Return the predicted reuse probability and actual outcome for each result stored at or after ``cut``."""
    return score_key_reuse(
        read_table(spark, data_dir, "metric_events"),
        cut,
        new_run_dir(spark, "reuse-model"),
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUT
) -> DataFrame:
    """Return actual and forecast request counts per operation and minute, starting at ``cut``."""
    return forecast_traffic(
        read_table(spark, data_dir, "requests"),
        cut,
        new_run_dir(spark, "traffic-model"),
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each zone to one of four clusters based on its confidence distribution."""
    return cluster_zones(
        read_table(spark, data_dir, "features"), new_run_dir(spark, "cluster-centres")
    )
