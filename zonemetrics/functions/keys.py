"""Build cache keys from request columns and parse their segments."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    get,
    lit,
    pmod,
    regexp_extract_all,
    substring_index,
    try_element_at,
    when,
)

from zonemetrics.functions.numbers import format_plain_decimal
from zonemetrics.settings import AREA, COMPARE, COUNT, DENSITY, HISTOGRAM

# Key format shared with deployed caches: the prefix for each operation, the placeholder for a missing zone,
# and the default threshold used in a compatible key when the request omits it.
KEY_PREFIXES = {
    COUNT: "count",
    AREA: "area",
    DENSITY: "density",
    COMPARE: "compare",
    HISTOGRAM: "dist",
}
MISSING_ZONE = "None"
COMPAT_KEY_THRESHOLD = 0.5

THRESHOLD_OPERATIONS = (COUNT, AREA, DENSITY)
CACHED_OPERATIONS = (*THRESHOLD_OPERATIONS, HISTOGRAM)

ZONE_BUCKETS = 16


def compat_key(threshold: Column, bins: Column) -> Column:
    """Build the key used by deployed caches from ``op`` and ``zone_id``; null if they would reject the request.

    Deployed caches have no key for comparisons, and their histogram keys omit the threshold.
    """
    op = col("op")
    suffix = when(op.isin(*THRESHOLD_OPERATIONS), _confidence_segment(threshold)).when(
        op == HISTOGRAM, _bins(bins)
    )
    return concat(_key_prefix(op), _zone_segment("zone_id"), suffix)


def complete_key(threshold: Column, bins: Column) -> Column:
    """Build a key from every parameter that affects the result; null for an invalid request."""
    op = col("op")
    segments = (
        when(op.isin(*THRESHOLD_OPERATIONS), _zone_segment("zone_id"))
        .when(op == COMPARE, concat(_zone_segment("zone_a"), _zone_segment("zone_b")))
        .when(
            (op == HISTOGRAM) & (bins >= 1),
            concat(_zone_segment("zone_id"), _bins(bins)),
        )
    )
    return concat(_key_prefix(op), segments, _confidence_segment(threshold))


def has_key() -> Column:
    """Return a predicate matching rows whose ``cache_key`` is neither null nor empty."""
    return col("cache_key") != ""


def key_operation() -> Column:
    """Extract the operation prefix before the first colon of ``cache_key``."""
    return substring_index("cache_key", ":", 1)


def key_zone() -> Column:
    """Extract the zone between the first and last colons of ``cache_key``; null with fewer than two colons."""
    return get(regexp_extract_all("cache_key", lit(r"(?s):(.*):"), 1), 0)


def _key_prefix(op: Column) -> Column:
    prefixes = create_map(
        *[lit(text) for pair in KEY_PREFIXES.items() for text in pair]
    )
    return try_element_at(prefixes, op)


def zone_bucket(zone: Column) -> Column:
    """Return the zone's hash bucket, used to partition the published feature table."""
    return pmod(F.hash(zone), lit(ZONE_BUCKETS))


def _zone_segment(col_name: str) -> Column:
    return concat(lit(":"), coalesce(col_name, lit(MISSING_ZONE)))


def _confidence_segment(threshold: Column) -> Column:
    return concat(lit(":conf="), format_plain_decimal(threshold))


def _bins(bins: Column) -> Column:
    return concat(lit(":bins="), bins.cast("string"))
