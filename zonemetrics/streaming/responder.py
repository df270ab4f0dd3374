"""Streaming jobs that process work items, responses and dead letters without timers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from zonemetrics.functions.numbers import null_to_zero
from zonemetrics.functions.times import plus_seconds, seconds_between
from zonemetrics.operators.answers import answer_work_items, to_responses
from zonemetrics.operators.events import to_metric_events
from zonemetrics.operators.lifecycle import (
    clean_responses,
    dead_letter_report,
    deadline_s,
    get_latest_stored_results,
    with_latency,
)
from zonemetrics.settings import LATENESS_S, MAX_RETRIES, RESULT_TTL_S, TIMEOUT_S
from zonemetrics.sources.topics import Topic
from zonemetrics.sources.wire import encode_events, encode_responses
from zonemetrics.streaming.sinks import append_sink, for_each_batch, update_sink


def start_responder(
    work_items: DataFrame,
    features: DataFrame,
    zones: DataFrame,
    answers: Topic,
    checkpoint: str,
    publish_failures: bool = True,
    every_s: float | None = None,
) -> StreamingQuery:
    """Compute and publish a response from each work item's request, including retries and duplicates.

    An item with invalid parameters gets a null result. If ``publish_failures`` is false, no response is
    published for it, so it times out and is dead-lettered.
    """

    def publish_responses(batch: DataFrame, label: str) -> None:
        responses = to_responses(answer_work_items(batch, features, zones))
        if not publish_failures:
            responses = responses.filter(col("result_json").isNotNull())
        answers.publish(encode_responses(responses), label)

    return for_each_batch(work_items, publish_responses, checkpoint, every_s)


def start_result_store(
    responses: DataFrame,
    table: str,
    checkpoint: str,
    ttl_s: int = RESULT_TTL_S,
    every_s: float | None = None,
) -> StreamingQuery:
    """Upsert the latest result and its expiry for each key. An older response never overwrites a newer one."""
    return update_sink(
        get_latest_stored_results(responses, ttl_s),
        table,
        ("cache_key",),
        checkpoint,
        every_s,
    )


def start_response_events(
    responses: DataFrame, metrics: Topic, checkpoint: str, every_s: float | None = None
) -> StreamingQuery:
    """Publish a metric event with the latency and echoed retry count of each incoming response."""
    latency_df = with_latency(clean_responses(responses))
    events = to_metric_events(
        latency_df.withColumns(
            {"kind": lit("response"), "retry_count": null_to_zero("retry_count")}
        )
    )
    return for_each_batch(encode_events(events), metrics.publish, checkpoint, every_s)


def start_dead_letter_report(
    messages: DataFrame, output: str, checkpoint: str, every_s: float | None = None
) -> StreamingQuery:
    """Append each dead letter's key, retry count and request to a report. Dead letters are not reprocessed."""
    return append_sink(dead_letter_report(messages), output, checkpoint, every_s)


def start_round_trips(
    work_items: DataFrame,
    responses: DataFrame,
    output: str,
    checkpoint: str,
    timeout_s: int = TIMEOUT_S,
    max_retries: int = MAX_RETRIES,
    lateness_s: int = LATENESS_S,
    every_s: float | None = None,
) -> StreamingQuery:
    """Join sends to matching responses received before the deadline, and append each pair's round-trip time.

    Including the deadline in the join key spreads a hot cache key across tasks, and lets Spark evict the
    state of both sides once the watermark passes the deadline.
    """
    deadline = plus_seconds("started_at", deadline_s(timeout_s, max_retries))

    def prepare_join_side(stream: DataFrame, prefix: str) -> DataFrame:
        return stream.select(
            "cache_key",
            deadline.alias("deadline"),
            null_to_zero("retry_count").alias("attempt"),
            col("record_id").alias(f"{prefix}_record_id"),
            col("ts").alias(f"{prefix}_ts"),
        ).withWatermark("deadline", f"{lateness_s} seconds")

    on_time_responses = responses.filter(
        (col("ts") >= col("started_at")) & (col("ts") < deadline)
    )
    joined = prepare_join_side(work_items, "send").join(
        prepare_join_side(on_time_responses, "response"),
        ["cache_key", "deadline", "attempt"],
    )
    round_trips = joined.select(
        "send_record_id",
        "response_record_id",
        "cache_key",
        "attempt",
        seconds_between("send_ts", "response_ts").alias("round_trip_s"),
    )
    return append_sink(round_trips, output, checkpoint, every_s)
