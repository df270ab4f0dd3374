"""Queries that track work items from the initial send to a response or dead letter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from zonemetrics.jobs import answer_tables, work_topics
from zonemetrics.operators import lifecycle
from zonemetrics.operators.answers import RESULT_COLUMNS
from zonemetrics.operators.outcomes import build_response_outcomes
from zonemetrics.reports import delivery, queueing
from zonemetrics.session import new_run_dir
from zonemetrics.sources import wire
from zonemetrics.sources.tables import read_table, read_tables, stream_table
from zonemetrics.sources.topics import FolderTopic, open_folder_topics
from zonemetrics.streaming import responder
from zonemetrics.streaming.sinks import wait_for_all
from zonemetrics.streaming.waiting import DeadLetterJob, TimeoutJob

_LOG_TABLES = ("work_items", "responses")
_DEAD_LETTER_COLUMNS = (
    "record_id",
    "cache_key",
    "request_id",
    "started_at",
    "dead_at",
    "retry_count",
)


def match_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each work item to the first response for its key and compute the wait time."""
    matched = lifecycle.match_responses(*read_tables(spark, data_dir, *_LOG_TABLES))
    return matched.select(
        "record_id", "cache_key", "response_record_id", "answered_at", "wait_s"
    )


def first_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest send and the send count for each group of initial sends awaiting the same response."""
    return lifecycle.first_pending(
        lifecycle.with_answered_at(*_read_sends_and_responses(spark, data_dir))
    )


def response_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's latency and the retry count of the pending send it completes."""
    sends, responses = _read_sends_and_responses(spark, data_dir)
    return build_response_outcomes(responses, sends).select(
        "record_id", "cache_key", "ts", "latency", "retry_count"
    )


def retry_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every timeout for each initial send and whether it triggered a retry."""
    timeouts = lifecycle.retry_events(*_read_sends_and_responses(spark, data_dir))
    return timeouts.select("record_id", "attempt", "cache_key", "due_at", "resent")


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return initial sends with no response by their deadline, with the time of any late response."""
    expired_sends = lifecycle.dead_letters_with_late_answers(
        *_read_sends_and_responses(spark, data_dir)
    )
    return wire.with_request_columns(expired_sends).select(
        *_DEAD_LETTER_COLUMNS, "late_answer_at"
    )


def pending_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch timeout job on the complete logs and return its timers."""
    topics = open_folder_topics(
        spark, new_run_dir(spark, "timeouts"), "resends", "dead_letters", "metric_posts"
    )
    return work_topics.run_timeouts(
        *read_tables(spark, data_dir, *_LOG_TABLES), *topics, label="backlog"
    )


def request_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request ID with its sends, its own responses and its end-to-end latency."""
    return delivery.request_trace(
        *read_tables(spark, data_dir, "requests", *_LOG_TABLES)
    )


def send_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the work item and response logs to find lost, orphaned or duplicated sends."""
    return delivery.send_reconciliation(*read_tables(spark, data_dir, *_LOG_TABLES))


def retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of work items answered in time, by retry count."""
    return delivery.retry_recovery(*read_tables(spark, data_dir, *_LOG_TABLES))


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of pending sends and the age of the oldest at five-second intervals."""
    return delivery.pending_backlog(*read_tables(spark, data_dir, *_LOG_TABLES))


def timeout_policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate retries and dead letters under sixteen timeout policies using the logged wait times."""
    return delivery.timeout_policy_sweep(*read_tables(spark, data_dir, *_LOG_TABLES))


def responder_pool_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate hourly wait times and timeouts for the logged sends with 1 to 16 serial responders."""
    return queueing.pool_sizing(read_table(spark, data_dir, "work_items"))


def unpack_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logged results as typed answers and return each response with its answer or rejection reason."""
    run_dir = new_run_dir(spark, "answers")
    return answer_tables.publish_answers(
        read_table(spark, data_dir, "responses"),
        f"{run_dir}/answers",
        f"{run_dir}/rejects",
    )


def encode_work_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the logged work items as JSON and return each message with its decoded fields."""
    topic = FolderTopic(spark, new_run_dir(spark, "work-items"))
    work_topics.export_work_items(
        read_table(spark, data_dir, "work_items"), topic, label="backlog"
    )
    decoded = wire.with_request_columns(wire.decode_work_items(topic.read()))
    confidence_min = col("confidence_min").cast("double")
    return decoded.select(
        "record_id",
        "payload",
        "cache_key",
        "request_id",
        "zone_id",
        confidence_min,
        "retry_count",
        "started_at",
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the failed work items in the dead-letter backlog and return each message's outcome."""
    run_dir = new_run_dir(spark, "replay")
    topics = open_folder_topics(spark, run_dir, "work_items", "unusable")
    dlq_messages = read_table(spark, data_dir, "dead_letter_messages")
    return work_topics.replay_dead_letters(dlq_messages, *topics, f"{run_dir}/ledger")


def stream_answer_work_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the responder on the work items and return the answers decoded from its responses."""
    run_dir = new_run_dir(spark, "responder")
    topic = FolderTopic(spark, f"{run_dir}/responses")
    work_items = stream_table(spark, data_dir, "work_items")
    features, zones = read_tables(spark, data_dir, "features", "zones")
    wait_for_all(
        responder.start_responder(
            work_items, features, zones, topic, f"{run_dir}/checkpoint"
        )
    )
    answers = wire.decode_answers(topic.read())
    return answers.select(
        "record_id", "cache_key", "started_at", "retry_count", *RESULT_COLUMNS
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all work items and responses, and return the published dead letters."""
    run_dir = new_run_dir(spark, "dead-letters")
    topic = FolderTopic(spark, f"{run_dir}/dead_letters")
    DeadLetterJob(
        *_read_log_streams(spark, data_dir), topic, f"{run_dir}/checkpoint"
    ).finish()
    dlq_messages = wire.with_request_columns(wire.decode_work_items(topic.read()))
    return dlq_messages.withColumnRenamed("ts", "dead_at").select(*_DEAD_LETTER_COLUMNS)


def stream_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming timeout job to the end of the logs and return the published retries and dead letters."""
    run_dir = new_run_dir(spark, "live-timeouts")
    retry_topic, dlq_topic, metrics_topic = open_folder_topics(
        spark, run_dir, "resends", "dead_letters", "metric_posts"
    )
    TimeoutJob(
        *_read_log_streams(spark, data_dir),
        retry_topic,
        dlq_topic,
        metrics_topic,
        f"{run_dir}/checkpoint",
    ).finish()
    published = (
        retry_topic.read()
        .withColumn("resent", lit(True))
        .unionByName(dlq_topic.read().withColumn("resent", lit(False)))
    )
    due_at = col("ts").alias("due_at")
    return wire.decode_work_items(published).select(
        "cache_key", "started_at", "retry_count", due_at, "resent"
    )


def stream_dead_letter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dead-letter topic and return each message's key, retry count and request."""
    run_dir = new_run_dir(spark, "dead-letter-report")
    dlq_messages = stream_table(spark, data_dir, "dead_letter_messages")
    wait_for_all(
        responder.start_dead_letter_report(
            dlq_messages, f"{run_dir}/report", f"{run_dir}/checkpoint"
        )
    )
    return spark.read.parquet(f"{run_dir}/report")


def stream_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream work items and responses, and return the round-trip time from each send to its own response."""
    run_dir = new_run_dir(spark, "round-trips")
    wait_for_all(
        responder.start_round_trips(
            *_read_log_streams(spark, data_dir),
            f"{run_dir}/pairs",
            f"{run_dir}/checkpoint",
        )
    )
    return spark.read.parquet(f"{run_dir}/pairs")


def _read_sends_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    work_items, responses = read_tables(spark, data_dir, *_LOG_TABLES)
    return lifecycle.first_sends(work_items), responses


def _read_log_streams(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [stream_table(spark, data_dir, name) for name in _LOG_TABLES]
