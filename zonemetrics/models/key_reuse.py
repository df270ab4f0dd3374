"""Predict which stored results will be looked up again within their TTL and are therefore worth caching."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expm1, least, lit, log1p, when

from zonemetrics.functions.measures import LOOKUP_KINDS, is_kind, kind_counts
from zonemetrics.functions.numbers import null_to_zero
from zonemetrics.functions.times import HOUR_S
from zonemetrics.models.training import train_classifier, with_probability
from zonemetrics.operators.events import (
    deduplicate_events,
    filter_keyed_events,
    filter_timed_events,
)
from zonemetrics.operators.lookup import lookup_join
from zonemetrics.operators.running import RunningAggregate, with_running_aggregates
from zonemetrics.session import materialize, small_tasks
from zonemetrics.settings import RESULT_TTL_S

FEATURES = [
    "lookups",
    "expected_lookups",
    "chance",
    "hit_rate",
    "since_lookup",
    "since_hit",
    "since_store",
]

# Smoothing term added to a key's age, so that a new key's first few lookups do not inflate its lookup rate.
_WARM_UP_S = 600


def build_reuse_examples(events: DataFrame, ttl_s: int = RESULT_TTL_S) -> DataFrame:
    """Return each response with its ``reused`` label and :data:`FEATURES`, which use only its key's earlier events."""
    group_keys = ["cache_key", "epoch_s"]
    deduplicated = deduplicate_events(
        filter_keyed_events(filter_timed_events(events), *LOOKUP_KINDS, "response"),
        *group_keys,
        "kind",
    )
    event_time = col("epoch_s")
    lookup_count = col("hits") + col("misses")
    history = with_running_aggregates(
        deduplicated.groupBy(*group_keys).agg(*kind_counts(*LOOKUP_KINDS, "response")),
        ["cache_key"],
        ["epoch_s"],
        past_lookups=RunningAggregate(F.sum, lookup_count, strict=True),
        past_hits=RunningAggregate(F.sum, "hits", strict=True),
        first_lookup=RunningAggregate(
            F.min, when(lookup_count > 0, event_time), strict=True
        ),
        last_lookup=RunningAggregate(
            F.max, when(lookup_count > 0, event_time), strict=True
        ),
        last_hit=RunningAggregate(
            F.max, when(col("hits") > 0, event_time), strict=True
        ),
        last_store=RunningAggregate(
            F.max, when(col("responses") > 0, event_time), strict=True
        ),
        next_lookup=RunningAggregate(
            F.min, when(lookup_count > 0, event_time), descending=True, strict=True
        ),
    )

    def log_seconds_since(column: str) -> Column:
        return log1p(least(event_time - col(column), lit(HOUR_S)))

    past_lookups = null_to_zero("past_lookups")
    expected_lookups = null_to_zero(
        past_lookups * ttl_s / (event_time - col("first_lookup") + _WARM_UP_S)
    )
    features_df = history.filter(col("responses") > 0).select(
        *group_keys,
        coalesce(col("next_lookup") < event_time + ttl_s, lit(False)).alias("reused"),
        log1p(past_lookups).alias("lookups"),
        log1p(expected_lookups).alias("expected_lookups"),
        (-expm1(-expected_lookups)).alias("chance"),
        ((null_to_zero("past_hits") + 1) / (past_lookups + 2)).alias("hit_rate"),
        log_seconds_since("last_lookup").alias("since_lookup"),
        log_seconds_since("last_hit").alias("since_hit"),
        log_seconds_since("last_store").alias("since_store"),
    )
    return lookup_join(
        deduplicated.filter(is_kind("response")).drop("kind"), features_df, group_keys
    )


def score_key_reuse(
    events: DataFrame, cutoff: datetime, model_path: str, ttl_s: int = RESULT_TTL_S
) -> DataFrame:
    """Train on results that expired by ``cutoff``, save the model, and score results stored at or after ``cutoff``."""
    with small_tasks(events):
        examples = materialize(build_reuse_examples(events, ttl_s).drop("cache_key"))
    train_classifier(
        examples.filter(col("epoch_s") <= cutoff.timestamp() - ttl_s),
        FEATURES,
        "reused",
        model_path,
    )
    test_df = examples.filter(col("epoch_s") >= cutoff.timestamp())
    return with_probability(test_df, FEATURES, model_path, "score").select(
        "record_id", "reused", "score"
    )
