"""Streaming jobs that classify, route and deduplicate requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from zonemetrics.functions.times import MICROS
from zonemetrics.operators.cover import with_interval_start
from zonemetrics.operators.events import to_metric_events
from zonemetrics.operators.lifecycle import with_status
from zonemetrics.operators.lookup import lookup_join
from zonemetrics.operators.requests import KeyMode, with_request_key, to_work_items
from zonemetrics.session import materialize
from zonemetrics.settings import RESULT_TTL_S
from zonemetrics.sources.folders import Folder
from zonemetrics.sources.topics import Topic
from zonemetrics.sources.wire import decode_requests, encode_events, encode_work_items
from zonemetrics.streaming.sinks import for_each_batch

DECISIONS_SCHEMA = "record_id BIGINT, ts TIMESTAMP, request_id STRING, cache_key STRING, status STRING, payload STRING"


def start_intake(
    messages: DataFrame,
    responses: DataFrame | Callable[[], DataFrame],
    misses: Topic,
    metrics: Topic,
    decisions: str,
    checkpoint: str,
    ttl_s: int = RESULT_TTL_S,
    key_mode: KeyMode = "compat",
    share_misses: bool = False,
    every_s: float | None = None,
) -> StreamingQuery:
    """Classify raw requests as bad, hit or miss, forward the misses, and publish a metric event per request.

    ``responses`` records when each key was cached. If it changes while the job runs, pass a callable that
    reloads it. Each batch's decisions are published from a write-ahead log in the ``decisions`` directory,
    so a replayed batch produces the same statuses. For ``share_misses``, see :func:`coalesce_misses`.
    """
    decision_log = Folder(messages.sparkSession, decisions)
    is_miss = col("status") == "miss"

    def process_batch(batch_df: DataFrame, label: str) -> None:
        candidates = _filter_candidate_responses(
            responses() if callable(responses) else responses, batch_df, ttl_s
        )
        requests = with_request_key(decode_requests(batch_df), key_mode)
        classified = with_status(
            requests.select("record_id", "ts", "request_id", "cache_key", "payload"),
            candidates,
            ttl_s,
        )
        if share_misses:
            classified = coalesce_misses(materialize(classified), ttl_s)
        decision_log.append(
            classified.withColumn(
                "payload", when(col("status") != "hit", col("payload"))
            ),
            label,
        )
        logged_decisions = decision_log.read_batch(label, DECISIONS_SCHEMA)
        misses.publish(
            encode_work_items(to_work_items(logged_decisions.filter(is_miss))), label
        )
        metrics.publish(
            encode_events(
                to_metric_events(logged_decisions.withColumnRenamed("status", "kind"))
            ),
            label,
        )

    return for_each_batch(messages, process_batch, checkpoint, every_s)


def coalesce_misses(classified: DataFrame, ttl_s: int) -> DataFrame:
    """Reclassify a miss as a hit if an earlier miss in the same batch would have cached a result for it.

    A batch is classified before any of its misses are answered, so a large backlog would otherwise be all
    misses. The resulting statuses match sequential processing with each miss answered immediately.
    """
    is_miss = col("status") == "miss"
    forwarded = (
        with_interval_start(
            classified.filter(is_miss), ["cache_key"], "ts", ttl_s, "stored_at"
        )
        .filter(col("ts") == col("stored_at"))
        .groupBy("cache_key", "ts")
        .agg(F.min("record_id").alias("forwarded_id"))
    )
    is_coalesced = is_miss & ~col("record_id").eqNullSafe(col("forwarded_id"))
    status = when(is_coalesced, "hit").otherwise(col("status"))
    return (
        lookup_join(classified, forwarded, ["cache_key", "ts"])
        .withColumn("status", status)
        .drop("forwarded_id")
    )


def start_deduplication(
    requests: DataFrame, output: str, checkpoint: str, every_s: float | None = None
) -> StreamingQuery:
    """Append the earliest record per request ID to ``output``, along with all records that have a null ID.

    Spark's built-in deduplication keeps an arbitrary record and shuffles all duplicates to one task. Aggregating
    selects the earliest and reduces duplicates before the shuffle. An ID is emitted in every batch containing it,
    so only the first batch's update is kept. State never expires, since a duplicate can arrive at any time.
    """
    has_id = col("request_id").isNotNull()
    earliest = min_by(struct(*requests.columns), struct("ts", "record_id"))
    first_records = (
        requests.filter(has_id)
        .withColumn("batch_time", current_timestamp())
        .groupBy("request_id")
        .agg(
            earliest.alias("record"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("record.*")
    )
    deduplicated = first_records.unionByName(requests.filter(~has_id))
    output_folder = Folder(requests.sparkSession, output)
    return for_each_batch(
        deduplicated,
        output_folder.append,
        checkpoint,
        every_s,
        "update",
        output_folder.has_label,
    )


def _filter_candidate_responses(
    responses: DataFrame, requests: DataFrame, ttl_s: int
) -> DataFrame:
    """Filter to responses that could be within the TTL for a request, using literal bounds for predicate pushdown."""
    min_ts, max_ts = requests.agg(
        F.min(unix_micros("ts")), F.max(unix_micros("ts"))
    ).first()
    if min_ts is None:
        return responses.limit(0)
    bounds = (
        timestamp_micros(lit(micros)) for micros in (min_ts - ttl_s * MICROS, max_ts)
    )
    return responses.filter(col("ts").between(*bounds))
