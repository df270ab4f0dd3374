"""Compute answers for requests of mixed operation types and convert them to responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    greatest,
    lit,
    octet_length,
    when,
)

from zonemetrics.functions.numbers import null_to_zero
from zonemetrics.operators.histograms import collect_histogram, with_bin_labels
from zonemetrics.operators.lookup import fits_broadcast, lookup_join
from zonemetrics.operators.requests import request_params
from zonemetrics.operators.zones import denser_zone, with_pair_matches
from zonemetrics.session import materialize
from zonemetrics.settings import AREA, COMPARE, COUNT, DENSITY, HISTOGRAM, OPERATIONS
from zonemetrics.sources.wire import result_json, with_request_columns

RESULT_COLUMNS = [
    "n",
    "avg_area",
    "total_area",
    "density",
    "density_a",
    "density_b",
    "winner",
    "frequencies",
]


def answer_requests(
    requests: DataFrame, features: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return each request with its parameters, the :data:`RESULT_COLUMNS`, ``histogram`` and ``result_json``.

    Result columns for other operations are null, and all are null if the request cannot be answered.
    Queries are deduplicated, so each distinct query is computed only once.
    """
    op = col("op")
    query_cols = {
        "op": when(op.isin(*OPERATIONS), op),
        "zone_a": when(op == COMPARE, col("zone_a")).when(
            op.isin(*OPERATIONS), col("zone_id")
        ),
        "zone_b": _when_operation(COMPARE, "zone_b"),
        "threshold": when(op.isin(*OPERATIONS), col("threshold")),
        "bins": _when_operation(HISTOGRAM, "bins"),
    }
    join_keys = {name: f"_asked_{name}" for name in query_cols}
    keyed_requests = request_params(requests).withColumns(
        {join_keys[name]: expr for name, expr in query_cols.items()}
    )
    queries = materialize(
        keyed_requests.select(*join_keys.values()).toDF(*join_keys).distinct()
    )
    answers = _compute_answers(queries, features, zones).withColumnsRenamed(join_keys)
    if fits_broadcast(queries, _estimate_answer_bytes()):
        answers = broadcast(answers)
    return lookup_join(keyed_requests, answers, list(join_keys.values())).drop(
        *join_keys.values()
    )


def answer_work_items(
    work_items: DataFrame, features: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return each work item with the answer to its request. A null retry count defaults to 0."""
    requests = with_request_columns(work_items).withColumn(
        "retry_count", null_to_zero("retry_count")
    )
    return answer_requests(requests, features, zones)


def to_responses(answered_items: DataFrame) -> DataFrame:
    """Convert answered work items to responses, preserving their cache key, start time and retry count."""
    return answered_items.select(
        "record_id", "ts", "cache_key", "result_json", "started_at", "retry_count"
    )


def _compute_answers(
    queries: DataFrame, features: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute the answers to distinct queries, each of which has its zone in ``zone_a``."""
    match_stats = materialize(with_pair_matches(queries, features, zones)).withColumn(
        "zone_id", col("zone_a")
    )
    result_cols = {
        "n": _when_operation(COUNT, "n"),
        "avg_area": _when_operation(AREA, "avg_area"),
        "total_area": _when_operation(AREA, "total_area"),
        "density": _when_operation(DENSITY, "density_a"),
        "density_a": _when_operation(COMPARE, "density_a"),
        "density_b": _when_operation(COMPARE, "density_b"),
    }
    return (
        with_bin_labels(collect_histogram(match_stats, features))
        .withColumns(result_cols)
        .withColumn("winner", denser_zone())
        .select(
            *queries.columns,
            *RESULT_COLUMNS,
            "histogram",
            result_json().alias("result_json"),
        )
    )


def _estimate_answer_bytes() -> Column:
    """Conservatively estimate an answer's size in bytes, allowing for repeated zone IDs and an entry per bin."""
    bins = greatest("bins", lit(0)).cast("long")
    return 400 + 8 * octet_length(concat_ws("", "zone_a", "zone_b")) + 200 * bins


def _when_operation(operation: str, column: str) -> Column:
    return when(col("op") == operation, col(column))
