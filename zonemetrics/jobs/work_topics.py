"""Batch jobs that publish work items, responses and dead letters."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    min_by,
    struct,
    when,
)

from zonemetrics.functions.keys import has_key
from zonemetrics.operators.answers import answer_requests, to_responses
from zonemetrics.operators.lifecycle import first_sends
from zonemetrics.operators.lookup import lookup_join
from zonemetrics.operators.requests import with_request_key, route_requests
from zonemetrics.operators.timers import (
    expand_timers,
    pending_timers,
    to_timeout_events,
)
from zonemetrics.session import materialize
from zonemetrics.settings import MAX_RETRIES, TIMEOUT_S
from zonemetrics.sources.folders import Folder
from zonemetrics.sources.topics import Topic
from zonemetrics.sources.wire import (
    decode_requests,
    decode_work_items,
    encode_events,
    encode_responses,
    encode_work_items,
)

_FAILED_ITEM_KEY = ["cache_key", "started_epoch_s"]


def export_work_items(work_items: DataFrame, target: Topic, label: str) -> None:
    """Publish logged work items in wire format. ``label`` is the export's idempotency key."""
    target.publish(encode_work_items(work_items), label)


def answer_messages(
    messages: DataFrame,
    features: DataFrame,
    zones: DataFrame,
    answers: Topic,
    rejects: Topic,
    label: str,
) -> None:
    """Answer raw requests for all five operations using complete keys. Route those without a key to ``rejects``."""
    valid, invalid = route_requests(
        materialize(with_request_key(decode_requests(messages), "complete"))
    )
    rejects.publish(invalid, label)
    work_items = valid.withColumns({"started_at": col("ts"), "retry_count": lit(0)})
    answers.publish(
        encode_responses(to_responses(answer_requests(work_items, features, zones))),
        label,
    )


def run_timeouts(
    work_items: DataFrame,
    responses: DataFrame,
    resends: Topic,
    dead_letters: Topic,
    metrics: Topic,
    label: str,
    timeout_s: int = TIMEOUT_S,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Compute timers from complete logs, publish the resulting timeout messages, and return the timers."""
    timers = materialize(
        pending_timers(first_sends(work_items), responses, timeout_s, max_retries)
    )
    publish_timeouts(
        expand_timers(timers, timeout_s, max_retries),
        resends,
        dead_letters,
        metrics,
        label,
    )
    opened_at = col("started_at").alias("opened_at")
    return timers.select(
        "record_id",
        "cache_key",
        opened_at,
        "closed_at",
        "outcome",
        "waiting",
        "retries",
    )


def publish_timeouts(
    timeouts: DataFrame, resends: Topic, dead_letters: Topic, metrics: Topic, label: str
) -> None:
    """Publish each timeout as a resend or a dead letter, and as metric events."""
    resends.publish(encode_work_items(timeouts.filter("resent")), f"{label}-resends")
    dead_letters.publish(
        encode_work_items(timeouts.filter(~col("resent"))), f"{label}-dead"
    )
    metrics.publish(encode_events(to_timeout_events(timeouts)), f"{label}-timeouts")


def replay_decisions(messages: DataFrame) -> DataFrame:
    """Add a ``decision`` to dead letters: ``replayed`` for the earliest per failed item, ``duplicate`` for the rest.

    Items are identified by cache key and start time. A message missing either, or a request object, is ``unusable``.
    """
    is_usable = (
        has_key()
        & col("started_epoch_s").isNotNull()
        & col("request_json").startswith("{")
    )
    dead_letters = materialize(
        decode_work_items(messages).withColumn(
            "usable", coalesce(is_usable, lit(False))
        )
    )
    earliest_id = min_by("record_id", struct("ts", "record_id")).alias(
        "replayed_record_id"
    )
    failed_items = (
        dead_letters.filter("usable")
        .groupBy(*_FAILED_ITEM_KEY, "usable")
        .agg(earliest_id)
    )
    decision = (
        when(~col("usable"), "unusable")
        .when(col("record_id") == col("replayed_record_id"), "replayed")
        .otherwise("duplicate")
    )
    return lookup_join(
        dead_letters, failed_items, [*_FAILED_ITEM_KEY, "usable"]
    ).withColumn("decision", decision)


def replay_dead_letters(
    messages: DataFrame, target: Topic, rejects: Topic, ledger: str
) -> DataFrame:
    """Republish each failed item as a first attempt starting now, and route unusable messages to ``rejects``.

    The ``ledger`` directory is a write-ahead log: each run records its messages there before publishing them.
    Later runs skip messages that are already recorded and finish publishing any interrupted batch.
    """
    decisions = replay_decisions(messages)
    is_usable = col("usable")
    entries = decisions.filter(col("decision") != "duplicate").select(
        "record_id",
        "ts",
        *_FAILED_ITEM_KEY,
        is_usable,
        when(~is_usable, col("record_id")).alias("unusable_id"),
        when(~is_usable, col("payload")).alias("payload"),
        "request_json",
        current_timestamp().alias("started_at"),
    )
    wal = Folder(messages.sparkSession, ledger)
    join_keys = [*_FAILED_ITEM_KEY, "unusable_id"]
    wal.append(
        lookup_join(
            entries, wal.read(entries.schema).select(*join_keys), join_keys, "anti"
        ),
        uuid.uuid4().hex,
    )
    for label in wal.labels():
        commit_marker = Folder(wal.spark, f"{wal.path}/_published/{label}")
        if not commit_marker.exists():
            batch = wal.read_batch(label, entries.schema)
            work_items = batch.filter(is_usable).withColumns(
                {"ts": col("started_at"), "retry_count": lit(0)}
            )
            target.publish(encode_work_items(work_items), f"replay-{label}")
            rejects.publish(batch.filter(~is_usable), f"replay-{label}")
            commit_marker.create()
    return decisions.select("record_id", "cache_key", "decision", "replayed_record_id")
