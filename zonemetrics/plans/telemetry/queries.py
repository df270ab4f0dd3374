"""Queries for metric event ingestion, windowed aggregation, archiving and dashboards."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from zonemetrics.functions.measures import hit_rate
from zonemetrics.jobs import metric_tables
from zonemetrics.operators import windows
from zonemetrics.operators.events import flag_events, with_event_time
from zonemetrics.operators.outcomes import build_outcome_events
from zonemetrics.reports import latency
from zonemetrics.session import new_run_dir
from zonemetrics.sources.results import ResultTable
from zonemetrics.sources.tables import read_table, read_tables, stream_table
from zonemetrics.sources.topics import (
    FolderTopic,
    open_folder_topics,
    read_topic,
    write_topic,
)
from zonemetrics.sources.wire import EVENT_FIELDS, decode_events
from zonemetrics.streaming import collector, metrics
from zonemetrics.streaming.sinks import wait_for_all

RESTART_AT = datetime(2025, 3, 11, tzinfo=UTC)


def stream_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming metrics job on the metrics topic and return its sliding-window report."""
    run_dir = new_run_dir(spark, "window-metrics")
    messages = stream_table(spark, data_dir, "metric_messages")
    metrics.run_metrics_job(
        messages, f"{run_dir}/windows", f"{run_dir}/events", f"{run_dir}/checkpoint"
    )
    return ResultTable(spark, f"{run_dir}/windows").read()


def stream_metrics_restart(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Return the window report of a streaming job that stops at ``restart_at`` and resumes from its checkpoint."""
    run_dir = new_run_dir(spark, "metrics-restart")
    messages = read_table(spark, data_dir, "metric_messages")
    topic = f"{run_dir}/metrics"
    is_before_restart = col("ts") < restart_at
    for label, condition in (
        ("before", is_before_restart),
        ("after", ~is_before_restart),
    ):
        write_topic(messages.filter(condition), topic, label)
        wait_for_all(
            metrics.start_window_metrics(
                read_topic(spark, topic), f"{run_dir}/windows", f"{run_dir}/checkpoint"
            )
        )
    report = ResultTable(spark, f"{run_dir}/windows").read()
    return report.select(
        "window_start", "throughput", "hits", "misses", "hit_rate", "max_latency"
    )


def stream_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metrics topic into the event archive and return the archived events."""
    run_dir = new_run_dir(spark, "event-archive")
    messages = stream_table(spark, data_dir, "metric_messages")
    wait_for_all(
        metrics.start_event_archive(
            messages, f"{run_dir}/events", f"{run_dir}/checkpoint"
        )
    )
    return spark.read.parquet(f"{run_dir}/events").drop("ts")


def stream_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and return the running totals for the health report."""
    run_dir = new_run_dir(spark, "event-totals")
    events = stream_table(spark, data_dir, "metric_events")
    wait_for_all(
        metrics.start_event_totals(events, f"{run_dir}/totals", f"{run_dir}/checkpoint")
    )
    return ResultTable(spark, f"{run_dir}/totals").read()


def collect_metric_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector on metric posts and return the published event or rejection for each."""
    run_dir = new_run_dir(spark, "collector")
    metrics_topic, rejected_topic = open_folder_topics(
        spark, run_dir, "metrics", "rejected"
    )
    posts = stream_table(spark, data_dir, "metric_posts")
    wait_for_all(
        collector.start_collector(
            posts,
            metrics_topic,
            rejected_topic,
            f"{run_dir}/health",
            f"{run_dir}/checkpoint",
        )
    )
    accepted = decode_events(metrics_topic.read()).withColumn("accepted", lit(True))
    outcomes = accepted.unionByName(
        rejected_topic.read().withColumn("accepted", lit(False)),
        allowMissingColumns=True,
    )
    return outcomes.select(
        "record_id", "accepted", *[field.column for field in EVENT_FIELDS]
    )


def posts_to_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream metric posts, validate them, apply defaults and return the sliding-window report."""
    run_dir = new_run_dir(spark, "posted-metrics")
    posts = stream_table(spark, data_dir, "metric_posts")
    rejected_topic = FolderTopic(spark, f"{run_dir}/rejected")
    wait_for_all(
        *collector.start_posted_metrics(
            posts, f"{run_dir}/windows", rejected_topic, f"{run_dir}/checkpoint"
        )
    )
    return ResultTable(spark, f"{run_dir}/windows").read().drop("window_end")


def requests_to_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events derived from the request and response logs, and count them per sliding window."""
    logs = read_tables(spark, data_dir, "requests", "responses")
    events = metric_tables.rebuild_telemetry(
        *logs, new_run_dir(spark, "rebuilt-events")
    )
    event_types = ("bad", "hit", "miss", "retry", "dlq", "response")
    report = windows.aggregate_by_window(
        flag_events(with_event_time(events), event_types),
        windows.window_counts(event_types),
    )
    return report.drop("window_end").withColumn("hit_rate", hit_rate())


def to_metric_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive metric events, with retry count and latency, from the request and response logs."""
    events = build_outcome_events(
        *read_tables(spark, data_dir, "requests", "responses")
    )
    return events.select(*[field.column for field in EVENT_FIELDS])


def sliding_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's window report, using only response latencies so that the median is meaningful."""
    return windows.sliding_metrics(
        read_table(spark, data_dir, "metric_events"), responses_only=True
    )


def backfill_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the sliding-window report for the full archive, including late events."""
    return metric_tables.backfill_windows(
        read_table(spark, data_dir, "metric_events"), new_run_dir(spark, "backfill")
    )


def merge_late_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into a per-minute table in three-hour batches by arrival time, and return the table."""
    events = read_table(spark, data_dir, "metric_events")
    return metric_tables.load_minute_metrics(
        events, new_run_dir(spark, "minute-metrics")
    )


def compact_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, rewrite it partitioned by event hour and return hourly row counts."""
    return metric_tables.compact_archive(
        read_table(spark, data_dir, "metric_events"), new_run_dir(spark, "archive")
    )


def latency_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-minute latency summaries and roll them up into hourly and daily percentiles."""
    events = read_table(spark, data_dir, "metric_events")
    return metric_tables.summarize_latency(
        events, new_run_dir(spark, "latency-summaries")
    )


def window_response_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact response latency percentiles per sliding window."""
    return latency.window_response_latency(read_table(spark, data_dir, "metric_events"))


def latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median latency per minute, flagged if it exceeds three times that of the preceding hour."""
    return latency.latency_anomalies(read_table(spark, data_dir, "metric_events"))


def latency_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's burn rate for a 1% error budget, counting slow responses and dead letters."""
    return latency.budget_burn(read_table(spark, data_dir, "metric_events"))
