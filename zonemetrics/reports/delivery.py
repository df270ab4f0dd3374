"""Reports on work item delivery: responses, retries, timeouts and backlog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    inline_outer,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from zonemetrics.functions.measures import totals
from zonemetrics.functions.numbers import null_to_zero, ratio
from zonemetrics.functions.times import MICROS, floor_to, plus_seconds, seconds_between
from zonemetrics.operators.lifecycle import deadline_s, first_sends, with_answered_at
from zonemetrics.operators.lookup import lookup_join
from zonemetrics.settings import MAX_RETRIES, TIMEOUT_S

# Join key between work items and responses: a response copies these columns from its work item.
ITEM_KEY = ["cache_key", "started_at"]


def request_trace(
    requests: DataFrame, work_items: DataFrame, responses: DataFrame
) -> DataFrame:
    """Trace each request id through its sends to the matching responses."""
    received = (
        requests.filter(col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(count("*").alias("copies"), F.min("ts").alias("received_at"))
    )
    items = work_items.groupBy("request.request_id", *ITEM_KEY).agg(
        count("*").alias("sends")
    )
    forwarded = (
        lookup_join(items, _aggregate_responses_by_item(responses), ITEM_KEY)
        .groupBy("request_id")
        .agg(*totals("sends", "answers"), F.min("answered_at").alias("answered_at"))
    )
    outcome = (
        when(col("sends").isNull(), "not_forwarded")
        .when(col("answers").isNull(), "unanswered")
        .otherwise("answered")
    )
    return received.join(forwarded, "request_id", "left").select(
        "request_id",
        "copies",
        "received_at",
        null_to_zero("sends").alias("sends"),
        null_to_zero("answers").alias("answers"),
        "answered_at",
        seconds_between("received_at", "answered_at").alias("total_s"),
        outcome.alias("outcome"),
    )


def send_reconciliation(work_items: DataFrame, responses: DataFrame) -> DataFrame:
    """Return attempts without exactly one send and one response, as ``lost``, ``orphan`` or ``duplicated``."""

    def select_attempt_keys(df: DataFrame, is_send: bool) -> DataFrame:
        attempt = null_to_zero("retry_count").alias("attempt")
        return df.dropna(subset=ITEM_KEY).select(
            *ITEM_KEY, attempt, lit(is_send).alias("is_send")
        )

    n_sent = col("n_sent")
    n_answered = col("n_answered")
    return (
        select_attempt_keys(work_items, True)
        .unionByName(select_attempt_keys(responses, False))
        .groupBy(*ITEM_KEY, "attempt")
        .agg(
            count_if("is_send").alias("n_sent"),
            count_if(~col("is_send")).alias("n_answered"),
        )
        .filter((n_sent != 1) | (n_answered != 1))
        .withColumn(
            "problem",
            when(n_answered == 0, "lost")
            .when(n_sent == 0, "orphan")
            .otherwise("duplicated"),
        )
    )


def retry_recovery(
    work_items: DataFrame,
    responses: DataFrame,
    timeout_s: int = TIMEOUT_S,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Compute the share of work items whose own response arrived before the deadline, by number of retries."""
    items = work_items.groupBy(*ITEM_KEY).agg(
        F.max(null_to_zero("retry_count")).alias("resends")
    )
    wait_s = seconds_between("started_at", "answered_at")
    within_deadline = wait_s < deadline_s(timeout_s, max_retries)
    return (
        items.join(_aggregate_responses_by_item(responses), ITEM_KEY, "left")
        .groupBy("resends")
        .agg(
            count("*").alias("n_items"),
            count_if(within_deadline).alias("in_time"),
            count_if(~within_deadline).alias("too_late"),
            count_if(wait_s.isNull()).alias("unanswered"),
            (count_if(within_deadline) / count("*")).alias("recovery_rate"),
            avg(when(within_deadline, wait_s)).alias("avg_wait_s"),
        )
    )


def pending_backlog(
    work_items: DataFrame,
    responses: DataFrame,
    interval_s: int = 5,
    timeout_s: int = TIMEOUT_S,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Count the unanswered first sends still within their deadline at each ``tick``, with the age of the oldest."""
    step = interval_s * MICROS
    ended_at = least(
        "answered_at", plus_seconds("started_at", deadline_s(timeout_s, max_retries))
    )
    ticks = sequence(
        floor_to(unix_micros("started_at"), step),
        unix_micros(ended_at),
        lit(step).cast("long"),
    )
    return (
        with_answered_at(first_sends(work_items), responses)
        .withColumn("tick", explode(ticks))
        .withColumn("tick", timestamp_micros("tick"))
        .filter((col("tick") >= col("started_at")) & (col("tick") < ended_at))
        .groupBy("tick")
        .agg(
            count("*").alias("pending_items"),
            count_distinct("cache_key").alias("pending_keys"),
            F.max(seconds_between("started_at", "tick")).alias("oldest_age_s"),
        )
    )


def timeout_policy_sweep(
    work_items: DataFrame,
    responses: DataFrame,
    timeouts_s: tuple[int, ...] = (1, 2, 5, 10),
    retry_limits: tuple[int, ...] = (0, 1, 2, 3),
) -> DataFrame:
    """Count the retries and dead letters each (timeout, retry limit) pair would produce on the logged wait times.

    Wait times are pre-aggregated into one-second buckets, capped at the longest deadline, so extra policies
    add negligible cost.
    """
    max_deadline_s = deadline_s(max(timeouts_s), max(retry_limits))
    wait_bucket = least(
        floor(seconds_between("started_at", "answered_at")), lit(max_deadline_s)
    )
    wait_histogram = (
        with_answered_at(first_sends(work_items), responses)
        .groupBy(
            wait_bucket.alias("wait_s"),
            col("answered_at").isNotNull().alias("answered"),
        )
        .agg(count("*").alias("n"))
        .agg(collect_list(struct("wait_s", "answered", "n")).alias("waits"))
    )
    policies = (
        wait_histogram.withColumn("timeout_s", explode(lit(list(timeouts_s))))
        .withColumn("max_retries", explode(lit(list(retry_limits))))
        .select("timeout_s", "max_retries", inline_outer("waits"))
    )
    n = null_to_zero("n")
    n_timeouts = floor(col("wait_s") / col("timeout_s"))
    is_dead_letter = n_timeouts > col("max_retries")
    return (
        policies.groupBy("timeout_s", "max_retries")
        .agg(
            F.sum(n).alias("n_items"),
            F.sum(n * least(n_timeouts, "max_retries")).alias("resends"),
            F.sum(when(is_dead_letter, n).otherwise(0)).alias("dead"),
            F.sum(when(is_dead_letter & col("answered"), n).otherwise(0)).alias(
                "dead_but_answered"
            ),
        )
        .withColumn("dead_rate", ratio("dead", "n_items"))
    )


def _aggregate_responses_by_item(responses: DataFrame) -> DataFrame:
    keyed_responses = responses.dropna(subset=ITEM_KEY)
    return keyed_responses.groupBy(*ITEM_KEY).agg(
        count("*").alias("answers"), F.min("ts").alias("answered_at")
    )
