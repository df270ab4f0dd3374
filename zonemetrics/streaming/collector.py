"""Streaming ingestion and validation of posted metric events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from zonemetrics.functions.measures import REPORTED_KINDS, totals
from zonemetrics.operators.events import parse_posts, normalize_events, validate_events
from zonemetrics.operators.windows import WINDOW_KEY, sliding_metrics
from zonemetrics.settings import LATENESS_S, SLIDE_S, WINDOW_S
from zonemetrics.sources.folders import Folder
from zonemetrics.sources.results import ResultTable
from zonemetrics.sources.topics import Topic
from zonemetrics.sources.wire import decode_events
from zonemetrics.streaming.sinks import for_each_batch, update_sink


def start_collector(
    posts: DataFrame,
    metrics: Topic,
    rejects: Topic,
    health: str,
    checkpoint: str,
    every_s: float | None = None,
) -> StreamingQuery:
    """Publish valid posts to ``metrics`` with defaults applied, and route invalid posts to ``rejects``.

    The ``health`` table holds a single row with the cumulative ``accepted`` and ``rejected`` counts.
    """
    health_table = ResultTable(posts.sparkSession, health)
    # Each batch is read three times. Stage it on disk, as parsed posts take many times their stored size in memory.
    staging_folder = Folder(posts.sparkSession, f"{checkpoint}/inspected")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if health_table.last_label() == label:
            return
        with staging_folder.holding(parse_posts(batch_df)) as parsed_posts:
            accepted, rejected = validate_events(parsed_posts)
            metrics.publish(normalize_events(accepted), label)
            rejects.publish(rejected, label)
            counts = parsed_posts.agg(
                count_if("accepted").alias("accepted"),
                count_if(~col("accepted")).alias("rejected"),
            )
            if health_table.exists():
                counts = counts.unionByName(health_table.read()).agg(
                    *totals("accepted", "rejected")
                )
            health_table.replace(counts, label)

    return for_each_batch(posts, process_batch, checkpoint, every_s)


def start_posted_metrics(
    posts: DataFrame,
    table: str,
    rejects: Topic,
    checkpoint: str,
    size_s: int = WINDOW_S,
    slide_s: int = SLIDE_S,
    lateness_s: int = LATENESS_S,
    every_s: float | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Compute window metrics from posts without an intermediate topic, also counting events of unknown kind."""
    accepted, rejected = validate_events(parse_posts(posts))
    events = decode_events(normalize_events(accepted))
    kinds = (*REPORTED_KINDS, "unknown")
    window_metrics = sliding_metrics(
        events, size_s, slide_s, lateness_s, kinds=kinds, percentiles=False
    )
    return (
        update_sink(
            window_metrics, table, WINDOW_KEY, f"{checkpoint}/windows", every_s
        ),
        for_each_batch(
            rejected.select(*posts.columns),
            rejects.publish,
            f"{checkpoint}/rejects",
            every_s,
        ),
    )
