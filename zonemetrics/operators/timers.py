"""Retry timers: a cache keeps one active timer per key, and later sends for that key are coalesced into it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from zonemetrics.functions.times import plus_seconds, seconds_between
from zonemetrics.operators.cover import with_interval_start
from zonemetrics.operators.events import to_metric_events
from zonemetrics.operators.lifecycle import (
    deadline_s,
    expand_timeouts,
    with_answered_at,
)
from zonemetrics.session import materialize
from zonemetrics.settings import MAX_RETRIES, TIMEOUT_S


def pending_timers(
    sends: DataFrame,
    responses: DataFrame,
    timeout_s: int = TIMEOUT_S,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Return the sends that start a timer, with its ``closed_at``, ``outcome``, ``retries`` and ``waiting`` count.

    A timer closes as ``answered`` on its key's next response, or as ``dead`` at the deadline. The next send at
    or after that time starts a new timer. A response always resets the key's state, so each group of sends
    awaiting the same response can be processed independently.
    """
    deadline = deadline_s(timeout_s, max_retries)
    started_at = col("started_at")
    answered_at = col("answered_at")
    matched = materialize(with_answered_at(sends, responses))
    with_intervals = with_interval_start(
        matched, ["cache_key", "answered_at"], "started_at", deadline, "_opened_at"
    )

    # A send answered at its start time closes its timer immediately, so it gets a separate timer.
    zero_wait_id = when(started_at == answered_at, col("record_id"))
    earliest_send = min_by(struct(*sends.columns), struct("started_at", "record_id"))
    timers = (
        with_intervals.groupBy("cache_key", "answered_at", "_opened_at", zero_wait_id)
        .agg(earliest_send.alias("opener"), count("*").alias("waiting"))
        .select("opener.*", "answered_at", "waiting")
    )
    dead_at = plus_seconds(started_at, deadline)
    closed_at = least(answered_at, dead_at)
    return timers.withColumns(
        {
            "closed_at": closed_at,
            "outcome": when(answered_at < dead_at, "answered").otherwise("dead"),
            "retries": floor(seconds_between(started_at, closed_at) / timeout_s).cast(
                "int"
            ),
        }
    ).drop("answered_at")


def expand_timers(
    timers: DataFrame, timeout_s: int = TIMEOUT_S, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Expand each timer into one outgoing work item per timeout. See :func:`to_outgoing_records`."""
    return to_outgoing_records(expand_timeouts(timers, timeout_s, max_retries))


def to_outgoing_records(timeouts: DataFrame) -> DataFrame:
    """Convert each timeout to a new record: a resend if ``resent`` is true, otherwise a dead letter."""
    return timeouts.withColumns(
        {
            "record_id": xxhash64("record_id", "attempt"),
            "ts": col("due_at"),
            "retry_count": col("attempt"),
        }
    )


def to_timeout_events(outgoing_records: DataFrame) -> DataFrame:
    """Emit a ``retry`` metric event for every timeout, plus a ``dlq`` event when retries are exhausted."""
    kinds = when(col("resent"), lit(["retry"])).otherwise(lit(["retry", "dlq"]))
    return to_metric_events(outgoing_records.withColumn("kind", explode(kinds)))
