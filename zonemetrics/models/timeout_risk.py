"""Predict which work items will time out on their first attempt.

Timeouts occur in bursts, so the recent timeout rate is the strongest predictor. The operation type is also
a feature, since some operations take longer to compute.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from zonemetrics.functions.numbers import ratio
from zonemetrics.functions.times import MICROS, plus_seconds
from zonemetrics.models.training import train_classifier, with_probability
from zonemetrics.operators.lifecycle import first_sends
from zonemetrics.operators.lookup import lookup_join
from zonemetrics.operators.running import RunningAggregate, with_running_aggregates
from zonemetrics.session import materialize
from zonemetrics.settings import OPERATIONS, TIMEOUT_S

LOOKBACK_S = 120
FEATURES = ["recent_share", *(f"is_{op}" for op in OPERATIONS)]


def build_timeout_examples(
    work_items: DataFrame, responses: DataFrame, timeout_s: int = TIMEOUT_S
) -> DataFrame:
    """Return each first send with its ``timed_out`` label and :data:`FEATURES`, which use no data logged later."""
    join_keys = ["cache_key", "started_at"]
    first_responses = responses.groupBy(*join_keys).agg(
        F.min("ts").alias("answered_at")
    )
    timed_out = coalesce(
        col("answered_at") >= plus_seconds("started_at", timeout_s), lit(True)
    )
    op_flags = [col("request.op").eqNullSafe(op).alias(f"is_{op}") for op in OPERATIONS]
    joined = lookup_join(first_sends(work_items), first_responses, join_keys)
    sends = materialize(
        joined.select(
            "record_id", "ts", "started_at", timed_out.alias("timed_out"), *op_flags
        )
    )
    return lookup_join(
        sends, _compute_recent_timeout_rates(sends, timeout_s), ["started_at"]
    ).drop("ts")


def score_timeout_risk(
    work_items: DataFrame,
    responses: DataFrame,
    cutoff: datetime,
    model_path: str,
    timeout_s: int = TIMEOUT_S,
) -> DataFrame:
    """Train on all sends due by ``cutoff``, including repeats, save the model, and score later sends' ``risk``."""
    examples = materialize(build_timeout_examples(work_items, responses, timeout_s))
    train_classifier(
        examples.filter(plus_seconds("started_at", timeout_s) <= cutoff),
        FEATURES,
        "timed_out",
        model_path,
    )
    holdout = examples.filter(col("started_at") >= cutoff)
    return with_probability(holdout, FEATURES, model_path, "risk").select(
        "record_id", "timed_out", "risk"
    )


def _compute_recent_timeout_rates(sends: DataFrame, timeout_s: int) -> DataFrame:
    """For each ``started_at``, compute the timeout rate of logged sends with a deadline in the lookback window.

    A send enters the window once it is logged and its deadline is reached, and exits ``LOOKBACK_S`` after the deadline.
    """
    start_us = unix_micros("started_at")
    exit_us = start_us + (timeout_s + LOOKBACK_S) * MICROS + 1
    entry_us = least(
        greatest(start_us + timeout_s * MICROS, unix_micros("ts") + 1), exit_us
    )

    def delta(time_us: Column, sign: int) -> Column:
        return struct(time_us.alias("at"), lit(sign).alias("sign"))

    deltas = sends.select(
        "timed_out",
        inline(array(delta(start_us, 0), delta(entry_us, 1), delta(exit_us, -1))),
    )
    per_timestamp = deltas.groupBy("at").agg(
        F.sum("sign").alias("decided"),
        F.sum(col("sign") * col("timed_out").cast("int")).alias("failed"),
        F.max(col("sign") == 0).alias("is_start"),
    )
    running_sums = {
        name: RunningAggregate(F.sum, name) for name in ("decided", "failed")
    }
    starts = with_running_aggregates(
        materialize(per_timestamp), [], ["at"], **running_sums
    ).filter("is_start")
    return starts.select(
        timestamp_micros("at").alias("started_at"),
        ratio("failed", "decided").alias("recent_share"),
    )
