"""Streaming jobs that aggregate and archive metric events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window
from pyspark.sql.streaming import StreamingQuery

from zonemetrics.functions.measures import kind_counts
from zonemetrics.operators.events import lookups, with_event_time
from zonemetrics.operators.windows import (
    WINDOW_KEY,
    event_totals,
    sliding_metrics,
    with_event_watermark,
    working_set,
)
from zonemetrics.session import overridden
from zonemetrics.settings import LATENESS_S, RESULT_TTL_S, SLIDE_S, WINDOW_S
from zonemetrics.sources.results import ResultTable
from zonemetrics.sources.tables import read_parquet
from zonemetrics.sources.wire import decode_events
from zonemetrics.streaming.sinks import (
    append_sink,
    for_each_batch,
    update_sink,
    wait_for_all,
    wait_for_first,
)

_BURST_SCHEMA = "first_at TIMESTAMP, last_at TIMESTAMP, lookups BIGINT, misses BIGINT"
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
# By default, tasks fall back to sort-based aggregation above 128 sketches. Key sketches are small: 4096 fit in 64 MB.
_IN_MEMORY_SKETCH_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def start_event_archive(
    messages: DataFrame, archive: str, checkpoint: str, every_s: float | None = None
) -> StreamingQuery:
    """Decode every message on the metrics topic and append it to the archive without filtering."""
    events = with_event_time(decode_events(messages)).select(
        "record_id",
        "ts",
        "epoch_s",
        "event_time",
        "kind",
        "cache_key",
        "retry_count",
        "latency",
        "service",
    )
    return append_sink(events, archive, checkpoint, every_s)


def start_window_metrics(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    size_s: int = WINDOW_S,
    slide_s: int = SLIDE_S,
    lateness_s: int = LATENESS_S,
    every_s: float | None = None,
) -> StreamingQuery:
    """Upsert sliding-window aggregates of the metrics topic into ``table``, one row per window."""
    window_metrics = sliding_metrics(
        decode_events(messages), size_s, slide_s, lateness_s
    )
    return update_sink(window_metrics, table, WINDOW_KEY, checkpoint, every_s)


def run_metrics_job(
    messages: DataFrame,
    table: str,
    archive: str,
    checkpoint: str,
    size_s: int = WINDOW_S,
    slide_s: int = SLIDE_S,
    lateness_s: int = LATENESS_S,
    every_s: float | None = None,
) -> None:
    """Run the window metrics and archive queries until both finish or, with ``every_s`` set, either stops."""
    window_query = start_window_metrics(
        messages, table, f"{checkpoint}/windows", size_s, slide_s, lateness_s, every_s
    )
    try:
        archive_query = start_event_archive(
            messages, archive, f"{checkpoint}/archive", every_s
        )
        await_termination = wait_for_all if every_s is None else wait_for_first
        await_termination(window_query, archive_query)
    finally:
        window_query.stop()


def start_event_totals(
    events: DataFrame, table: str, checkpoint: str, every_s: float | None = None
) -> StreamingQuery:
    """Maintain the health report's running totals in a single-row table."""
    totals_table = ResultTable(events.sparkSession, table)
    return for_each_batch(
        event_totals(events), totals_table.replace, checkpoint, every_s, "complete"
    )


def start_working_set(
    events: DataFrame,
    table: str,
    checkpoint: str,
    size_s: int = WINDOW_S,
    slide_s: int = SLIDE_S,
    lateness_s: int = LATENESS_S,
    every_s: float | None = None,
) -> StreamingQuery:
    """Maintain an approximate distinct count of the cache keys looked up in each sliding window."""
    with overridden(events.sparkSession, _IN_MEMORY_SKETCH_CONF):
        return update_sink(
            working_set(events, size_s, slide_s, lateness_s),
            table,
            WINDOW_KEY,
            checkpoint,
            every_s,
        )


def start_key_bursts(
    events: DataFrame,
    output: str,
    checkpoint: str,
    gap_s: int = RESULT_TTL_S,
    lateness_s: int = LATENESS_S,
    every_s: float | None = None,
) -> StreamingQuery:
    """Sessionize lookups by cache key and append each closed burst. A gap longer than ``gap_s`` ends a burst.

    Sessions are merged within each input partition first, so hot keys send few rows to the state store.
    """
    bursts = (
        with_event_watermark(lookups(events), lateness_s)
        .groupBy("cache_key", session_window("event_time", f"{gap_s} seconds"))
        .agg(
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
            count("*").alias("lookups"),
            *kind_counts("miss"),
        )
    )
    with overridden(events.sparkSession, _LOCAL_SESSION_MERGE_CONF):
        return append_sink(bursts.drop("session_window"), output, checkpoint, every_s)


def read_bursts(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """Read a stopped job's closed bursts and the open bursts in its state store, without modifying the state."""
    state = spark.read.format("statestore").load(checkpoint)
    state_schema = f"STRUCT<cache_key STRING, session STRUCT<start TIMESTAMP, `end` TIMESTAMP>, {_BURST_SCHEMA}>"
    open_bursts = (
        state.select(col("value").cast(state_schema).alias("burst"))
        .select("burst.*")
        .drop("session")
    )
    return read_parquet(
        spark, output, f"cache_key STRING, {_BURST_SCHEMA}"
    ).unionByName(open_bursts)
