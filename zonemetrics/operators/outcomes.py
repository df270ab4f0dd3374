"""Derive a cache's full telemetry from its request and response logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from zonemetrics.operators.events import to_metric_events
from zonemetrics.operators.lifecycle import (
    clean_responses,
    response_retries,
    retry_events,
    with_latency,
    with_status,
)
from zonemetrics.operators.requests import with_request_key
from zonemetrics.operators.timers import to_outgoing_records, to_timeout_events
from zonemetrics.session import materialize
from zonemetrics.settings import MAX_RETRIES, RESULT_TTL_S, TIMEOUT_S


def build_response_outcomes(
    responses: DataFrame,
    sends: DataFrame,
    timeout_s: int = TIMEOUT_S,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Return each response that has a key, with its ``latency`` and the ``retry_count`` of the send it answers."""
    return with_latency(
        response_retries(clean_responses(responses), sends, timeout_s, max_retries)
    )


def build_outcome_events(
    requests: DataFrame,
    responses: DataFrame,
    ttl_s: int = RESULT_TTL_S,
    timeout_s: int = TIMEOUT_S,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Build a metric event for each request, each response, and each timeout or dead letter of a cache miss."""
    classified = with_status(
        with_request_key(requests).select("record_id", "ts", "cache_key"),
        responses,
        ttl_s,
    )
    lookups = materialize(classified.withColumnRenamed("status", "kind"))
    misses = lookups.filter(col("kind") == "miss").withColumn("started_at", col("ts"))
    outcomes = build_response_outcomes(
        responses, misses, timeout_s, max_retries
    ).withColumn("kind", lit("response"))
    timeouts = to_outgoing_records(
        retry_events(misses, responses, timeout_s, max_retries)
    )
    return to_metric_events(lookups, outcomes).unionByName(to_timeout_events(timeouts))
