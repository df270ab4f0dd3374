"""Request ingestion: parameter parsing, cache keys, validation and routing.

The operators accept both typed requests and decoded messages, whose numeric fields are still strings.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StringType

from zonemetrics.functions import with_pushdown_barrier
from zonemetrics.functions.json_text import remove_line_breaks
from zonemetrics.functions.keys import COMPAT_KEY_THRESHOLD, compat_key, complete_key
from zonemetrics.functions.numbers import parse_number, format_whole_number
from zonemetrics.settings import DEFAULT_BINS, DEFAULT_THRESHOLD, HISTOGRAM, OPERATIONS
from zonemetrics.sources.wire import REQUEST_FIELDS, decode_requests

KeyMode = Literal["compat", "complete"]

JUNK = "junk"


def request_params(requests: DataFrame) -> DataFrame:
    """Resolve the parameters used to compute the response: add ``threshold`` and cast ``bins`` to an integer.

    Missing values use their defaults. Non-numeric values become null.
    """
    threshold = _parse_numeric_param(requests, "confidence_min", DEFAULT_THRESHOLD)
    return requests.withColumns({"threshold": threshold, "bins": _bins(requests)})


def filter_by_operations(requests: DataFrame, *operations: str) -> DataFrame:
    """Filter requests to the given operations and resolve their parameters."""
    return request_params(requests.filter(col("op").isin(*operations)))


def parse_request_messages(messages: DataFrame) -> DataFrame:
    """Parse raw messages into typed parameters, with a ``valid`` flag for requests that can be served."""
    op, is_readable = col("op"), col("readable")
    is_valid = (
        op.isin(*OPERATIONS)
        & col("threshold").isNotNull()
        & ((op != HISTOGRAM) | (col("bins") >= 1))
    )
    return request_params(decode_requests(messages)).withColumns(
        {
            "threshold": when(is_readable, col("threshold")),
            "bins": when(is_readable, col("bins")),
            "valid": coalesce(is_valid, lit(False)),
        }
    )


def with_request_key(
    requests: DataFrame, mode: KeyMode = "compat", output_col: str = "cache_key"
) -> DataFrame:
    """Add each request's cache key, or null if the request is rejected.

    ``compat`` keys match those of deployed caches and can collide for different requests. ``complete``
    keys also cover comparison requests, and are equal only if the results are equal.
    """
    if mode == "compat":
        bins = (
            format_whole_number(col("_bins"))
            if _is_string_column(requests, "bins")
            else col("_bins")
        )
        default_threshold = COMPAT_KEY_THRESHOLD
        key = compat_key(col("_threshold"), bins)
    elif mode == "complete":
        default_threshold = DEFAULT_THRESHOLD
        key = complete_key(col("_threshold"), col("_bins").try_cast("int"))
    else:
        raise ValueError(f"Unknown key mode {mode!r}; use 'compat' or 'complete'.")
    param_cols = {
        "_threshold": _parse_numeric_param(
            requests, "confidence_min", default_threshold
        ),
        "_bins": _whole(_parse_numeric_param(requests, "bins", DEFAULT_BINS)),
    }
    return (
        requests.withColumns(param_cols)
        .withColumn(output_col, with_pushdown_barrier(key))
        .drop(*param_cols)
    )


def route_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split keyed requests into accepted and rejected DataFrames. Rejected requests have a null cache key."""
    return requests.filter(col("cache_key").isNotNull()), requests.filter(
        col("cache_key").isNull()
    )


def to_work_items(misses: DataFrame) -> DataFrame:
    """Convert keyed requests to first-attempt work items that start on arrival. Raw payloads are not re-serialized."""
    if "payload" in misses.columns:
        request = remove_line_breaks("payload").alias("request_json")
    else:
        request = struct(*[field.column for field in REQUEST_FIELDS]).alias("request")
    return misses.select(
        "record_id",
        "ts",
        "cache_key",
        request,
        lit(0).alias("retry_count"),
        col("ts").alias("started_at"),
    )


def op_class() -> Column:
    """Return ``op`` if it exactly matches one of the five supported operations, otherwise ``junk``."""
    return when(col("op").isin(*OPERATIONS), col("op")).otherwise(JUNK)


def _is_string_column(requests: DataFrame, col_name: str) -> bool:
    return isinstance(requests.schema[col_name].dataType, StringType)


def _parse_numeric_param(requests: DataFrame, col_name: str, default: float) -> Column:
    raw = col(col_name)
    return when(raw.isNull(), default).otherwise(
        parse_number(raw) if _is_string_column(requests, col_name) else raw
    )


def _whole(number: Column) -> Column:
    return number - number % 1


def _bins(requests: DataFrame) -> Column:
    return _whole(_parse_numeric_param(requests, "bins", DEFAULT_BINS)).try_cast("int")
