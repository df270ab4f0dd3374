"""Jobs that maintain the event archive and its derived tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    concat,
    count,
    floor,
    lit,
    row_number,
    size,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
)

from zonemetrics.functions.measures import hit_rate, kind_counts, response_latency
from zonemetrics.functions.numbers import null_to_zero
from zonemetrics.functions.times import (
    HOUR_S,
    MINUTE_S,
    event_time,
    floor_to,
    period_start,
)
from zonemetrics.operators.events import deduplicate_hot_records, filter_timed_events
from zonemetrics.operators.lookup import broadcast_if_small, lookup_join
from zonemetrics.operators.outcomes import build_outcome_events
from zonemetrics.operators.windows import WINDOW_KEY, exact_sliding_metrics
from zonemetrics.reports.latency import latency_summaries, roll_up_summaries
from zonemetrics.session import materialize, estimate_required_partitions
from zonemetrics.settings import MAX_RETRIES, RESULT_TTL_S, SLIDE_S, TIMEOUT_S, WINDOW_S
from zonemetrics.sources.results import ResultTable

MINUTE_KEY = ("minute_start", "service")


def backfill_windows(
    events: DataFrame, table: str, size_s: int = WINDOW_S, slide_s: int = SLIDE_S
) -> DataFrame:
    """Recompute window metrics from archived events, including all late arrivals, and upsert them into the table.

    Other stored windows are unchanged. ``events`` must contain all events for every affected window.
    """
    result_table = ResultTable(events.sparkSession, table)
    return result_table.upsert(
        exact_sliding_metrics(events, size_s, slide_s), WINDOW_KEY
    ).read()


def load_minute_metrics(
    events: DataFrame,
    table: str,
    load_s: int = 3 * HOUR_S,
    until: datetime | None = None,
) -> DataFrame:
    """Incrementally update and return the per-minute table, running one load per arrival-time interval.

    Loads run in order and the table records the latest one. A rerun starts by repeating that load, since its
    interval may have new events. This is idempotent: each row stores one partial aggregate per load, and a
    repeated load replaces its own. Intervals that end after ``until`` are deferred.
    """
    target = ResultTable(events.sparkSession, table).create(
        _with_totals(_aggregate_minute_partials(events, 0)).schema
    )
    pending = filter_timed_events(events)
    if last_load := target.last_label():
        pending = pending.filter(_arrived_since(int(last_load.partition("@")[0])))
    interval_counts = (
        pending.groupBy(floor_to(unix_seconds("ts"), load_s)).count().collect()
    )
    for start, n_events in sorted(interval_counts):
        end = start + load_s
        if until is None or end <= until.timestamp():
            partials = _aggregate_minute_partials(
                pending.filter(_arrived_since(start) & ~_arrived_since(end)), start
            )
            _merge_load(partials, target, label=f"{start}@{n_events}")
    return target.read().select(
        *MINUTE_KEY,
        "events",
        "hits",
        "misses",
        "responses",
        hit_rate().alias("hit_rate"),
        try_divide("latency_sum", "latencies").alias("avg_latency"),
        "max_latency",
        "loads",
    )


def compact_archive(events: DataFrame, table: str) -> DataFrame:
    """Deduplicate the archive, rewrite it partitioned by event hour, and return per-hour row counts.

    ``event_hour`` is the start of the hour in epoch seconds; rows without an event time go to the null partition.
    """
    hourly = events.withColumn("event_hour", floor_to(floor("epoch_s"), HOUR_S))
    per_hour = hourly.groupBy("event_hour")
    input_stats = materialize(
        per_hour.agg(count("*").alias("rows_read"), F.max("ts").alias("last_arrival"))
    )
    deduplicated = _deduplicate_by_hour(
        hourly, n_rows=input_stats.agg(null_to_zero(F.sum("rows_read"))).first()[0]
    )
    compacted = (
        ResultTable(events.sparkSession, table)
        .replace(deduplicated, partition_by=("event_hour",))
        .read()
    )
    output_stats = compacted.groupBy("event_hour").agg(count("*").alias("rows_kept"))
    return lookup_join(input_stats, output_stats, ["event_hour"]).select(
        timestamp_seconds("event_hour").alias("hour_start"),
        "rows_read",
        "rows_kept",
        (col("rows_read") - col("rows_kept")).alias("rows_dropped"),
        "last_arrival",
    )


def rebuild_telemetry(
    requests: DataFrame,
    responses: DataFrame,
    table: str,
    ttl_s: int = RESULT_TTL_S,
    timeout_s: int = TIMEOUT_S,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Overwrite the table with metric events derived from the request and response logs, and return them."""
    events = build_outcome_events(requests, responses, ttl_s, timeout_s, max_retries)
    return ResultTable(requests.sparkSession, table).replace(events).read()


def summarize_latency(events: DataFrame, table: str) -> DataFrame:
    """Upsert per-minute latency summaries and return hourly and daily percentiles for the whole table."""
    result_table = ResultTable(events.sparkSession, table)
    return roll_up_summaries(
        result_table.upsert(latency_summaries(events), ("minute_start",)).read()
    )


def _deduplicate_by_hour(events: DataFrame, n_rows: int) -> DataFrame:
    """Return distinct rows ordered by event hour.

    A single shuffle co-locates duplicates, clusters rows by hour and splits skewed hours across partitions.
    """
    range_cols = ["event_hour", "ts", "record_id"]
    n_partitions = estimate_required_partitions(events.sparkSession, n_rows)
    shuffled = deduplicate_hot_records(events).repartitionByRange(
        *([n_partitions] if n_partitions else []), *range_cols
    )
    # The window shares the sort required by the partitioned write. distinct() would buffer the rows twice more.
    window = Window.partitionBy(*range_cols, *events.drop(*range_cols).columns).orderBy(
        "record_id"
    )
    return (
        shuffled.withColumn("_copy", row_number().over(window))
        .filter(col("_copy") == 1)
        .drop("_copy")
    )


def _arrived_since(epoch_s: int) -> Column:
    return col("ts") >= timestamp_seconds(lit(epoch_s))


def _aggregate_minute_partials(events: DataFrame, load_id: int) -> DataFrame:
    """Compute one load's partial aggregates: sums, counts and maxima, which unlike rates and means are mergeable."""
    partial = struct(
        lit(load_id).cast("long").alias("load"),
        count("*").alias("events"),
        *kind_counts("hit", "miss", "response"),
        null_to_zero(F.sum(response_latency())).alias("latency_sum"),
        count(response_latency()).alias("latencies"),
        F.max(response_latency()).alias("max_latency"),
    )
    per_minute = events.groupBy(
        period_start(event_time(), MINUTE_S).alias("minute_start"), "service"
    )
    return per_minute.agg(array(partial).alias("parts"))


def _with_totals(partials: DataFrame) -> DataFrame:
    def sum_field(name: str) -> Column:
        values = col("parts")[name]
        return aggregate(values, values[0] * 0, lambda acc, x: acc + x)

    sums = {
        name: sum_field(name)
        for name in (
            "events",
            "hits",
            "misses",
            "responses",
            "latency_sum",
            "latencies",
        )
    }
    return partials.withColumns(
        {**sums, "max_latency": array_max("parts.max_latency"), "loads": size("parts")}
    )


def _merge_load(partials: DataFrame, target: ResultTable, label: str) -> None:
    """Upsert a load's partial aggregates, shuffling only the affected minutes and writing only the affected rows."""
    if target.has_label(label):
        return
    partials = materialize(partials)
    existing = target.read().join(
        broadcast_if_small(partials.select("minute_start")), "minute_start", "semi"
    )
    joined = lookup_join(
        partials,
        existing.select(*MINUTE_KEY, col("parts").alias("earlier")),
        list(MINUTE_KEY),
    )
    other_loads = F.filter(
        "earlier", lambda partial: partial["load"] != col("parts")[0]["load"]
    )
    merged = joined.select(
        *MINUTE_KEY, coalesce(concat(other_loads, "parts"), "parts").alias("parts")
    )
    target.upsert(_with_totals(merged), MINUTE_KEY, label)
