"""Metric event kinds, and the count and rate expressions used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from zonemetrics.functions.numbers import ratio

# Maps each counted event kind to its count column name.
KIND_COUNTS = {
    "hit": "hits",
    "miss": "misses",
    "retry": "retries",
    "dlq": "dlq",
    "response": "responses",
    "eviction": "evictions",
    "bad": "bad",
    "unknown": "unknowns",
}
REPORTED_KINDS = ("hit", "miss", "retry", "dlq", "response", "eviction")
LOOKUP_KINDS = ("hit", "miss")


def is_kind(*kinds: str) -> Column:
    """Return a predicate matching rows whose ``kind`` equals one of ``kinds``."""
    return col("kind").isin(*kinds)


def kind_counts(*kinds: str) -> list[Column]:
    """Return a count aggregate for each event kind."""
    return [count_if(col("kind") == kind).alias(KIND_COUNTS[kind]) for kind in kinds]


def totals(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in col_names]


def hit_rate() -> Column:
    """Return ``hits / (hits + misses)``, or 0 if there are no lookups."""
    return ratio("hits", col("hits") + col("misses"))


def response_latency() -> Column:
    """Return the latency of response events, and null for other events, which report a placeholder 0."""
    return when(is_kind("response"), col("latency"))
