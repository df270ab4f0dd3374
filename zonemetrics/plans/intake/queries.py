"""Queries on request parsing, cache keys, cache status and responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from zonemetrics import schemas
from zonemetrics.jobs.work_topics import answer_messages
from zonemetrics.operators import lifecycle
from zonemetrics.operators.requests import parse_request_messages, with_request_key
from zonemetrics.reports import traffic
from zonemetrics.session import new_run_dir
from zonemetrics.sources.folders import Folder
from zonemetrics.sources.tables import read_table, read_tables, stream_table
from zonemetrics.sources.topics import open_folder_topics
from zonemetrics.sources.wire import decode_responses
from zonemetrics.streaming.intake import (
    DECISIONS_SCHEMA,
    start_deduplication,
    start_intake,
)
from zonemetrics.streaming.service import Service
from zonemetrics.streaming.sinks import wait_for_all
from zonemetrics.streaming.waiting import HitMissCountJob


def request_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw request into typed parameters and a validity flag."""
    parsed = parse_request_messages(read_table(spark, data_dir, "request_messages"))
    return parsed.select(
        "record_id",
        "request_id",
        "op",
        "zone_id",
        "zone_a",
        "zone_b",
        "threshold",
        "bins",
        "valid",
    )


def request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two keys per request: one compatible with deployed caches and one that includes all parameters."""
    keyed_requests = with_request_key(
        read_table(spark, data_dir, "requests"), "compat", "compat_key"
    )
    return with_request_key(keyed_requests, "complete", "complete_key").select(
        "record_id", "compat_key", "complete_key"
    )


def classify_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request as ``hit``, ``miss`` or ``bad``, with the age of the latest result for its key."""
    requests, responses = read_tables(spark, data_dir, "requests", "responses")
    classified = lifecycle.classify_freshness(with_request_key(requests), responses)
    return classified.select("record_id", "cache_key", "status", "stored_at", "age_s")


def request_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly requests by operation, along with rejected requests and requests for unknown zones."""
    return traffic.request_mix(*read_tables(spark, data_dir, "requests", "zones"))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected raw requests by hour and reason, with a sample record for each group."""
    return traffic.rejection_reasons(read_table(spark, data_dir, "request_messages"))


def forwarding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request IDs whose forward count differs from their cache miss count."""
    return traffic.forwarding_audit(
        *read_tables(spark, data_dir, "requests", "responses", "work_items")
    )


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cache keys shared by requests with different thresholds."""
    return traffic.find_key_collisions(read_table(spark, data_dir, "requests"))


def wrong_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cache hits that returned a result computed for a different threshold."""
    return traffic.find_false_hits(
        *read_tables(spark, data_dir, "requests", "responses", "work_items")
    )


def route_request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intake job on raw requests and return each request's cache key and status."""
    run_dir = new_run_dir(spark, "intake")
    messages = stream_table(spark, data_dir, "request_messages")
    responses = read_table(spark, data_dir, "responses")
    topics = open_folder_topics(spark, run_dir, "work_items", "metric_posts")
    wait_for_all(
        start_intake(
            messages,
            responses,
            *topics,
            f"{run_dir}/decisions",
            f"{run_dir}/checkpoint",
        )
    )
    return (
        Folder(spark, f"{run_dir}/decisions")
        .read(DECISIONS_SCHEMA)
        .select("record_id", "request_id", "cache_key", "status")
    )


def answer_request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw requests and return the published response or rejected payload for each."""
    response_topic, rejected_topic = open_folder_topics(
        spark, new_run_dir(spark, "answers"), "responses", "rejected"
    )
    tables = read_tables(spark, data_dir, "request_messages", "features", "zones")
    answer_messages(*tables, response_topic, rejected_topic, label="backlog")
    responses = decode_responses(response_topic.read()).withColumn(
        "status", lit("answered")
    )
    outcomes = responses.unionByName(
        rejected_topic.read().withColumn("status", lit("bad")), allowMissingColumns=True
    )
    return outcomes.select("record_id", "status", "cache_key", "result_json", "payload")


def stream_dedup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the request stream, keeping the earliest record per request ID and all records without an ID."""
    run_dir = new_run_dir(spark, "deduplication")
    requests = stream_table(spark, data_dir, "requests")
    wait_for_all(
        start_deduplication(requests, f"{run_dir}/requests", f"{run_dir}/checkpoint")
    )
    deduplicated = Folder(spark, f"{run_dir}/requests").read(schemas.REQUESTS_SCHEMA)
    return deduplicated.select("record_id", "ts", "request_id", "op", "zone_id")


def stream_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests and responses, and return hit and miss counts per key."""
    run_dir = new_run_dir(spark, "freshness")
    requests, responses = (
        stream_table(spark, data_dir, name) for name in ("requests", "responses")
    )
    job = HitMissCountJob(
        requests, responses, f"{run_dir}/tallies", f"{run_dir}/checkpoint"
    )
    job.finish()
    return job.tallies()


def run_whole_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw requests through the service end to end and return its window metrics."""
    messages = stream_table(spark, data_dir, "request_messages")
    service = Service(
        messages,
        *read_tables(spark, data_dir, "features", "zones"),
        new_run_dir(spark, "service"),
    )
    service.replay(complete=True)
    return service.windows.read()
