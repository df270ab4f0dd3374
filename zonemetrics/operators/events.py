"""Derive metric events from outcomes, validate posted events, and filter events for reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    lit,
    map_contains_key,
    rank,
    regexp_replace,
    row_number,
    size,
    when,
    xxhash64,
)

from zonemetrics.functions.json_text import remove_line_breaks
from zonemetrics.functions.keys import has_key
from zonemetrics.functions.measures import LOOKUP_KINDS, REPORTED_KINDS, is_kind
from zonemetrics.functions.times import event_time, to_epoch, to_exact_epoch
from zonemetrics.operators.slices import get_target_slice_rows
from zonemetrics.settings import DEFAULT_SERVICE
from zonemetrics.sources.wire import with_parsed_json

# JSON-encoded defaults the collector writes for fields missing from a post. The timestamp defaults to ingestion time.
POST_DEFAULTS = {
    "tipo": '"unknown"',
    "latencia": "0.0",
    "retry_count": "0",
    "service": f'"{DEFAULT_SERVICE}"',
}

_SAMPLES_PER_SLICE = 16
# Any record ranked beyond this limit accounts for less than 0.1% of the rows.
_MAX_HOT_RECORDS = 1000


def to_metric_events(*outcomes: DataFrame) -> DataFrame:
    """Union outcome DataFrames into one metric event log, using each outcome's ``ts`` as the event time.

    Each input must have ``record_id``, ``ts``, ``kind`` and ``cache_key``. A missing ``retry_count``
    or ``latency`` column defaults to 0.
    """

    def project(outcome: DataFrame) -> DataFrame:
        def col_or_default(name: str, default: float) -> Column:
            return (col(name) if name in outcome.columns else lit(default)).alias(name)

        return outcome.select(
            xxhash64("kind", "record_id").alias("record_id"),
            "ts",
            to_epoch("ts").alias("epoch_s"),
            "kind",
            "cache_key",
            col_or_default("retry_count", 0),
            col_or_default("latency", 0.0),
            lit(DEFAULT_SERVICE).alias("service"),
        )

    return reduce(DataFrame.unionByName, map(project, outcomes))


def parse_posts(posts: DataFrame) -> DataFrame:
    """Parse each payload into a top-level ``fields`` map, and set ``accepted`` if it is a non-empty JSON object."""
    parsed = with_parsed_json(posts, "payload", "MAP<STRING, STRING>", "fields")
    return parsed.withColumn("accepted", coalesce(size("fields") > 0, lit(False)))


def validate_events(parsed_posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`parse_posts` into accepted and rejected posts."""
    return parsed_posts.filter("accepted"), parsed_posts.filter(~col("accepted"))


def normalize_events(accepted: DataFrame, ingest_time_col: str = "ts") -> DataFrame:
    """Convert accepted posts to messages, filling in defaults for missing fields.

    Defaults are prepended to the raw JSON fields, so explicit nulls, mistyped values and unknown fields
    pass through unchanged. The operation is idempotent.
    """
    defaults = {
        "timestamp": to_exact_epoch(ingest_time_col).cast("string"),
        **{name: lit(text) for name, text in POST_DEFAULTS.items()},
    }
    missing_fields = [
        when(
            ~map_contains_key("fields", name),
            concat(lit(f'"{name}":'), value, lit(",")),
        )
        for name, value in defaults.items()
    ]
    raw_fields = regexp_replace(remove_line_breaks("payload"), r"\A\s*\{", "")
    return accepted.select(
        "record_id",
        "ts",
        concat_ws("", lit("{"), *missing_fields, raw_fields).alias("payload"),
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``: ``epoch_s`` as a timestamp, truncated to whole seconds."""
    return events.withColumn("event_time", event_time())


def flag_events(
    events: DataFrame, kinds: tuple[str, ...] = REPORTED_KINDS
) -> DataFrame:
    """Add a 0/1 column ``is_<kind>`` per kind. All flags are 0 for events with a null or unlisted kind."""
    return events.withColumns(
        {f"is_{kind}": col("kind").eqNullSafe(kind).cast("int") for kind in kinds}
    )


def filter_timed_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``epoch_s``."""
    return events.filter(col("epoch_s").isNotNull())


def filter_keyed_events(events: DataFrame, *kinds: str) -> DataFrame:
    """Return events of the given kinds that have a cache key."""
    return events.filter(is_kind(*kinds) & has_key())


def lookups(events: DataFrame) -> DataFrame:
    """Return hit and miss events that have a cache key."""
    return filter_keyed_events(events, *LOOKUP_KINDS)


def filter_responses_with_latency(events: DataFrame) -> DataFrame:
    """Return response events with a non-null ``epoch_s`` and ``latency``."""
    return filter_timed_events(events).filter(
        is_kind("response") & col("latency").isNotNull()
    )


def deduplicate_events(
    events: DataFrame, *columns: str, along: WindowSpec | None = None
) -> DataFrame:
    """Select ``record_id`` and the given columns, deduplicated. Assumes rows of one record are exact duplicates.

    If a window over only these columns is applied next, pass it as ``along`` to reuse its shuffle and sort.
    """
    projected = events.select("record_id", *columns)
    if along is None:
        return projected.distinct()
    is_first_occurrence = row_number().over(along) == rank().over(along)
    return (
        projected.withColumn("_first_copy", is_first_occurrence)
        .filter("_first_copy")
        .drop("_first_copy")
    )


def deduplicate_hot_records(events: DataFrame) -> DataFrame:
    """Deduplicate only the records with enough duplicates to fill a slice. Other duplicates are kept.

    A shuffle before deduplication would send all duplicates of a hot record to one task. Hot records are
    detected by sampling, which affects only the stage at which their duplicates are dropped.
    """
    sample = (
        events.select("record_id")
        .dropna()
        .sample(min(_SAMPLES_PER_SLICE / get_target_slice_rows(events), 1.0), seed=0)
    )
    hot_counts = (
        sample.groupBy("record_id").count().filter(col("count") > _SAMPLES_PER_SLICE)
    )
    hot_ids = [
        row.record_id
        for row in hot_counts.orderBy(desc("count")).take(_MAX_HOT_RECORDS)
    ]
    if not hot_ids:
        return events
    is_hot = coalesce(col("record_id").isin(hot_ids), lit(False))
    return events.filter(~is_hot).unionByName(events.filter(is_hot).distinct())
