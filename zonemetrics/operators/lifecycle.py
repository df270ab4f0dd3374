"""Derive the lifecycle of requests and work items from their logs and the response log.

Responses are matched by cache key only, as in a real cache. Timestamp ties are resolved as follows: a response
serves a request or send with the same timestamp, and a timeout due at the same time as a response still fires.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from zonemetrics.functions.keys import has_key
from zonemetrics.functions.times import MICROS, floor_to, plus_seconds, seconds_between
from zonemetrics.operators.asof import asof_join, with_recent_event, with_silent_steps
from zonemetrics.settings import MAX_RETRIES, RESULT_TTL_S, TIMEOUT_S
from zonemetrics.sources.wire import decode_requests, decode_work_items


def deadline_s(timeout_s: int = TIMEOUT_S, max_retries: int = MAX_RETRIES) -> int:
    """Return the seconds from an unanswered item's start until it is dead-lettered: one timeout per attempt."""
    return timeout_s * (max_retries + 1)


def first_sends(work_items: DataFrame) -> DataFrame:
    """Return the work items that are first attempts, excluding retries."""
    return work_items.filter(col("retry_count").isNull() | (col("retry_count") == 0))


def clean_responses(responses: DataFrame) -> DataFrame:
    """Drop responses without a cache key and default a null ``started_at`` to the arrival time."""
    return responses.filter(has_key()).withColumn(
        "started_at", coalesce("started_at", "ts")
    )


def with_latency(responses: DataFrame) -> DataFrame:
    """Add ``latency``: seconds from a response's ``started_at`` to its arrival, including retries."""
    return responses.withColumn("latency", seconds_between("started_at", "ts"))


def classify_freshness(
    keyed: DataFrame, responses: DataFrame, ttl_s: int = RESULT_TTL_S
) -> DataFrame:
    """Add each keyed request's lookup ``status``, plus the ``stored_at`` and ``age_s`` of its key's last write.

    Cache hits do not extend the TTL, and eviction is not modeled.
    """
    joined = asof_join(keyed, responses, ["cache_key"], "ts", "ts", name="stored_at")
    with_age = joined.withColumn("age_s", seconds_between("stored_at", "ts"))
    return with_age.withColumn("status", _lookup_status(col("age_s") < ttl_s))


def with_status(
    keyed: DataFrame, responses: DataFrame, ttl_s: int = RESULT_TTL_S
) -> DataFrame:
    """Add only the ``status`` column of :func:`classify_freshness`, which avoids a sort."""
    flagged = with_recent_event(
        keyed, responses, "cache_key", "ts", "ts", ttl_s, "_fresh"
    )
    return flagged.withColumn("status", _lookup_status(col("_fresh"))).drop("_fresh")


def match_responses(work_items: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each item to the first response at or after its start, adding its id, ``answered_at`` and ``wait_s``."""
    matched = asof_join(
        work_items,
        responses,
        ["cache_key"],
        "started_at",
        "ts",
        forward=True,
        carry=("record_id",),
    )
    return matched.withColumns(
        {
            "response_record_id": col("match.record_id"),
            "answered_at": col("match.ts"),
            "wait_s": seconds_between("started_at", "match.ts"),
        }
    ).drop("match")


def with_answered_at(work_items: DataFrame, responses: DataFrame) -> DataFrame:
    """Add only the ``answered_at`` column of :func:`match_responses`."""
    return asof_join(
        work_items,
        responses,
        ["cache_key"],
        "started_at",
        "ts",
        forward=True,
        name="answered_at",
    )


def first_pending(matched_items: DataFrame) -> DataFrame:
    """Return the earliest item and the ``waiting`` count for each group of items awaiting the same response."""
    groups = matched_items.groupBy("cache_key", "answered_at").agg(
        F.min(struct("started_at", "record_id")).alias("first"),
        count("*").alias("waiting"),
    )
    return groups.select(
        "first.record_id", "cache_key", "first.started_at", "answered_at", "waiting"
    )


def response_retries(
    responses: DataFrame,
    sends: DataFrame,
    timeout_s: int = TIMEOUT_S,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Set each response's ``retry_count`` to the number of timeouts of the earliest send it answers.

    The count is 0 if the response matches no send or arrives after that send's deadline.
    """
    matched = asof_join(
        sends,
        responses,
        ["cache_key"],
        "started_at",
        "ts",
        forward=True,
        carry=("record_id",),
    )
    max_wait_s = F.max(seconds_between("started_at", "match.ts"))
    timeouts = matched.groupBy("match.record_id").agg(
        floor(max_wait_s / timeout_s).alias("_timeouts")
    )
    retry_count = (
        when(col("_timeouts") <= max_retries, col("_timeouts")).otherwise(0).cast("int")
    )
    return (
        responses.join(timeouts, "record_id", "left")
        .withColumn("retry_count", retry_count)
        .drop("_timeouts")
    )


def retry_events(
    sends: DataFrame,
    responses: DataFrame,
    timeout_s: int = TIMEOUT_S,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Return one row per timeout, treating each send independently. See :func:`expand_timeouts`."""
    with_retries = with_silent_steps(
        sends,
        responses,
        "cache_key",
        "started_at",
        "ts",
        timeout_s,
        max_retries + 1,
        "retries",
    )
    return expand_timeouts(with_retries, timeout_s, max_retries)


def expand_timeouts(
    work_items: DataFrame, timeout_s: int, max_retries: int
) -> DataFrame:
    """Explode each item's ``retries`` into one row per retry, with ``attempt``, ``due_at`` and a ``resent`` flag.

    The final timeout also counts as a retry, but produces a dead letter instead of a resend.
    """
    attempt = col("attempt")
    return (
        work_items.filter(col("retries") > 0)
        .withColumn("attempt", explode(sequence(lit(1), "retries")))
        .withColumns(
            {
                "due_at": plus_seconds("started_at", attempt * timeout_s),
                "resent": attempt <= max_retries,
            }
        )
    )


def dead_letters(
    sends: DataFrame,
    responses: DataFrame,
    timeout_s: int = TIMEOUT_S,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Return the sends with no response before their deadline, with ``dead_at`` and the final retry count."""
    deadline = deadline_s(timeout_s, max_retries)
    flagged = with_silent_steps(
        sends, responses, "cache_key", "started_at", "ts", deadline, 1, "_silent"
    )
    return _with_dead_letter_columns(
        flagged.filter(col("_silent") == 1).drop("_silent"), timeout_s, max_retries
    )


def dead_letters_with_late_answers(
    sends: DataFrame,
    responses: DataFrame,
    timeout_s: int = TIMEOUT_S,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Return :func:`dead_letters` plus ``late_answer_at``, the time of the first late response, if any."""
    matched = _with_dead_letter_columns(
        with_answered_at(sends, responses), timeout_s, max_retries
    )
    missed_deadline = col("answered_at").isNull() | (
        col("answered_at") >= col("dead_at")
    )
    return matched.filter(missed_deadline).withColumnRenamed(
        "answered_at", "late_answer_at"
    )


def dead_letter_report(messages: DataFrame) -> DataFrame:
    """Decode the key, retry count and original request of each dead-letter message (batch or streaming)."""
    work_items = decode_work_items(messages).withColumnRenamed("readable", "is_object")
    return decode_requests(work_items, "request_json").select(
        "record_id",
        col("is_object").alias("readable"),
        "cache_key",
        "retry_count",
        "request_id",
        "op",
        "zone_id",
        "request_json",
    )


def get_latest_stored_results(
    responses: DataFrame, ttl_s: int = RESULT_TTL_S, by: tuple[str, ...] = ()
) -> DataFrame:
    """Return the latest result per key, with ``stored_at``, ``expires_at`` and the number of ``writes``.

    Supports batch and streaming input, including out-of-order data. The highest record id breaks timestamp ties.
    """
    latest = (
        responses.filter(has_key())
        .groupBy(*by, "cache_key")
        .agg(
            F.max(struct("ts", "record_id", "result_json")).alias("latest"),
            count("*").alias("writes"),
        )
    )
    return latest.select(
        *by,
        "cache_key",
        "latest.record_id",
        "latest.result_json",
        col("latest.ts").alias("stored_at"),
        plus_seconds("latest.ts", ttl_s).alias("expires_at"),
        "writes",
    )


def latest_results(
    responses: DataFrame, as_of: Column, ttl_s: int = RESULT_TTL_S
) -> DataFrame:
    """Return the latest unexpired result per key at time ``as_of``."""
    is_fresh = (col("ts") <= col("as_of")) & (col("ts") > plus_seconds("as_of", -ttl_s))
    return get_latest_stored_results(
        responses.withColumn("as_of", as_of).filter(is_fresh), ttl_s, by=("as_of",)
    )


def result_snapshots(
    responses: DataFrame, every_s: int, ttl_s: int = RESULT_TTL_S
) -> DataFrame:
    """Return a snapshot of :func:`latest_results` at every multiple of ``every_s`` seconds."""
    stored_at_us = unix_micros("ts")
    step_us = every_s * MICROS
    times_us = sequence(
        floor_to(stored_at_us, step_us),
        stored_at_us + ttl_s * MICROS,
        lit(step_us).cast("long"),
    )
    return latest_results(
        responses.withColumn("_mark", explode(times_us)),
        timestamp_micros("_mark"),
        ttl_s,
    )


def _lookup_status(is_fresh: Column) -> Column:
    return (
        when(col("cache_key").isNull(), "bad").when(is_fresh, "hit").otherwise("miss")
    )


def _with_dead_letter_columns(
    sends: DataFrame, timeout_s: int, max_retries: int
) -> DataFrame:
    dead_at = plus_seconds("started_at", deadline_s(timeout_s, max_retries))
    return sends.withColumns({"dead_at": dead_at, "retry_count": lit(max_retries + 1)})
