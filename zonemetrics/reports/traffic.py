"""Reports on client request traffic and cache key collisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from zonemetrics.functions.keys import CACHED_OPERATIONS
from zonemetrics.functions.measures import totals
from zonemetrics.functions.times import HOUR_S, period_start, seconds_between
from zonemetrics.operators.asof import asof_join
from zonemetrics.operators.lifecycle import first_sends, with_status
from zonemetrics.operators.lookup import lookup_join
from zonemetrics.operators.requests import (
    op_class,
    with_request_key,
    filter_by_operations,
    route_requests,
)
from zonemetrics.settings import COMPARE, DEFAULT_THRESHOLD, HISTOGRAM, RESULT_TTL_S
from zonemetrics.sources.wire import decode_requests


def request_mix(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Count hourly requests by operation, including how many have no listed zone or no threshold."""
    hour_start = period_start("ts", HOUR_S).alias("hour_start")
    per_zone = requests.groupBy(
        hour_start, op_class().alias("op_class"), "zone_id"
    ).agg(
        count("*").alias("n_requests"),
        count_if(col("confidence_min").isNull()).alias("no_threshold"),
    )
    n_unlisted = when(col("zone_area").isNull(), col("n_requests")).otherwise(0)
    per_operation = (
        lookup_join(per_zone, zones, ["zone_id"])
        .groupBy("hour_start", "op_class")
        .agg(
            *totals("n_requests", "no_threshold"),
            count("zone_id").alias("distinct_zones"),
            F.sum(n_unlisted).alias("unlisted"),
        )
    )
    return per_operation.select(
        "hour_start",
        "op_class",
        (~col("op_class").isin(*CACHED_OPERATIONS)).alias("rejected"),
        "n_requests",
        (
            col("n_requests")
            / F.sum("n_requests").over(Window.partitionBy("hour_start"))
        ).alias("hour_share"),
        "distinct_zones",
        "unlisted",
        "no_threshold",
    )


def rejection_reasons(messages: DataFrame) -> DataFrame:
    """Count the raw requests that the cache rejects, by hour and first matching reason."""
    _, rejected = route_requests(with_request_key(decode_requests(messages)))
    op = col("op")
    reason = (
        when(~col("readable"), "unreadable")
        .when(op == COMPARE, "comparison")
        .when(op == HISTOGRAM, "bad_bins")
        .when(op.isin(*CACHED_OPERATIONS), "bad_threshold")
        .otherwise("unknown_operation")
    )
    return rejected.groupBy(
        period_start("ts", HOUR_S).alias("hour_start"), reason.alias("reason")
    ).agg(count("*").alias("n_requests"), F.min("record_id").alias("example_record_id"))


def forwarding_audit(
    requests: DataFrame,
    responses: DataFrame,
    work_items: DataFrame,
    ttl_s: int = RESULT_TTL_S,
) -> DataFrame:
    """Return the request ids with fewer first sends than misses (``not_forwarded``) or more (``needless``)."""
    classified = with_status(with_request_key(requests), responses, ttl_s).select(
        "request_id", "status"
    )
    sends = first_sends(work_items).select("request.request_id")
    n_misses = col("misses")
    n_sent = col("first_sends")
    return (
        classified.unionByName(sends, allowMissingColumns=True)
        .filter(col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            count("status").alias("copies"),
            count_if(col("status") == "miss").alias("misses"),
            count_if(col("status").isNull()).alias("first_sends"),
        )
        .filter(n_misses != n_sent)
        .withColumn(
            "problem", when(n_sent < n_misses, "not_forwarded").otherwise("needless")
        )
    )


def find_key_collisions(requests: DataFrame) -> DataFrame:
    """Find cache keys shared by different thresholds and count the requests ``at_risk`` of a wrong result."""
    keyed_requests = with_request_key(
        filter_by_operations(requests, *CACHED_OPERATIONS)
    )
    per_threshold = keyed_requests.groupBy("cache_key", "threshold").agg(
        count("*").alias("n")
    )
    return (
        per_threshold.groupBy("cache_key")
        .agg(
            F.sum("n").alias("n_requests"),
            count("*").alias("n_thresholds"),
            min_by("threshold", struct(-col("n"), "threshold")).alias("main_threshold"),
            (F.sum("n") - F.max("n")).alias("at_risk"),
        )
        .filter(col("n_thresholds") > 1)
    )


def find_false_hits(
    requests: DataFrame,
    responses: DataFrame,
    work_items: DataFrame,
    ttl_s: int = RESULT_TTL_S,
) -> DataFrame:
    """Find cache hits whose result was computed with a different threshold than the one requested."""
    keyed_requests = with_request_key(
        filter_by_operations(requests, *CACHED_OPERATIONS)
    ).select("record_id", "ts", "cache_key", col("threshold").alias("asked_threshold"))
    hits = (
        asof_join(
            keyed_requests,
            responses,
            ["cache_key"],
            "ts",
            "ts",
            carry=("record_id", "started_at"),
        )
        .filter(seconds_between("match.ts", "ts") < ttl_s)
        .withColumns(
            {
                "response_record_id": col("match.record_id"),
                "started_at": col("match.started_at"),
            }
        )
    )
    effective_threshold = coalesce("request.confidence_min", lit(DEFAULT_THRESHOLD))
    served_thresholds = work_items.groupBy("cache_key", "started_at").agg(
        min_by(effective_threshold, "record_id").alias("served_threshold")
    )
    return (
        lookup_join(hits, served_thresholds, ["cache_key", "started_at"], "inner")
        .filter(col("asked_threshold") != col("served_threshold"))
        .select(
            "record_id",
            "cache_key",
            "response_record_id",
            "asked_threshold",
            "served_threshold",
        )
    )
