"""Streaming jobs that join pending requests or sends to responses by cache key.

A naive stream-stream join would compare every row of a hot key with all its responses. Instead, responses are
pre-aggregated, before any shuffle, to the two relevant timestamps per key and window. Each pending row then
matches at most one aggregate row in a left outer join on key and window.

Spark manages the state. Each stream has its own watermark and the minimum applies, so either stream may lag by
any amount. A row can be dropped as late only if it is more than ``lateness_s`` behind the latest in its own stream.
"""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from zonemetrics.functions import with_pushdown_barrier
from zonemetrics.functions.keys import has_key
from zonemetrics.functions.measures import hit_rate, totals
from zonemetrics.functions.times import MICROS, plus_seconds
from zonemetrics.jobs.work_topics import publish_timeouts
from zonemetrics.operators.lifecycle import deadline_s, expand_timeouts, first_sends
from zonemetrics.operators.requests import with_request_key
from zonemetrics.operators.timers import to_outgoing_records
from zonemetrics.session import cached
from zonemetrics.settings import (
    LATENESS_S,
    MAX_RETRIES,
    RESULT_TTL_S,
    SETTLE_S,
    TIMEOUT_S,
)
from zonemetrics.sources.folders import Folder
from zonemetrics.sources.results import ResultTable
from zonemetrics.sources.tables import stream_parquet
from zonemetrics.sources.topics import Topic
from zonemetrics.sources.wire import encode_work_items, with_request_json
from zonemetrics.streaming.sinks import for_each_batch, wait_for_all, wait_for_first

# Sentinel timestamp for the end-of-input heartbeat, later than any real event time.
_MAX_TIMESTAMP = datetime(2200, 1, 1, tzinfo=UTC)

# One row per elapsed timeout of a send, with timestamps in epoch microseconds.
_ELAPSED_TIMEOUTS_SCHEMA = (
    "cache_key STRING, record_id BIGINT, request_json STRING, attempt INT, resent BOOLEAN,"
    " started_at BIGINT, due_at BIGINT, last_before BIGINT"
)
_TIME_COLUMNS = ("started_at", "due_at", "last_before")

_LOG = logging.getLogger(__name__)


class TimingConfig(NamedTuple):
    """Window duration, number of lookback windows, and maximum delay between a row's event time and its due time."""

    period_s: int
    lookback: int
    lead_s: int


class ResponseJoinJob(ABC):
    """Base class for jobs that join each ``pending`` row to responses for its ``cache_key`` near its ``due_at``.

    The join adds ``first_here``, the earliest response time in the window containing ``due_at``, and
    ``last_before``, the latest response time in the lookback windows.
    """

    def __init__(
        self,
        pending: DataFrame,
        responses: DataFrame,
        checkpoint: str,
        lateness_s: int,
        timing: TimingConfig,
    ):
        self.spark = pending.sparkSession
        self._waiting = pending
        self._responses = responses.dropna(subset=["cache_key", "ts"])
        self._checkpoint = checkpoint
        self._lateness_s = lateness_s
        self._timing = timing
        self._last_heartbeat = Folder(self.spark, f"{checkpoint}/heartbeats").create()

    def run(self, every_s: float | None = None, complete: bool = False) -> None:
        """Process the backlog, then call :meth:`finish` if ``complete`` is true. With ``every_s``, run live instead.

        A live run adds wall-clock heartbeats to both streams, so an idle responder does not stall the watermark.
        Do not share a checkpoint between live and backlog runs.
        """
        if complete and every_s is not None:
            raise ValueError("A live run has no end.")
        if not self._last_heartbeat.labels():
            self._run_stages(every_s)
        elif not complete:
            raise RuntimeError(
                f"The logs of {self._checkpoint} were declared complete; use a new checkpoint."
            )
        if complete:
            self.finish()

    def finish(self) -> None:
        """Process the backlog as the final batch of both streams and flush all pending rows. No input may follow."""
        final_heartbeat = (
            self.spark.range(1, numPartitions=1)
            .select(lit(_MAX_TIMESTAMP), "id")
            .toDF("timestamp", "value")
        )
        # Append a heartbeat on every call, since an interrupted run needs another batch to flush its state.
        self._last_heartbeat.append(final_heartbeat, uuid.uuid4().hex)
        self._run_stages(None)

    def stages(self) -> list[Callable[[float | None], StreamingQuery]]:
        """Return the functions that start the job's queries, in pipeline order. Each takes ``every_s``."""
        return [self._start_join]

    def _run_stages(self, every_s: float | None) -> None:
        if every_s is None:
            for start_query in self.stages():
                _await_and_log_late_rows(start_query(None))
        else:
            wait_for_first(*[start_query(every_s) for start_query in self.stages()])

    @abstractmethod
    def _verdicts(self, joined: DataFrame) -> DataFrame:
        """Build the output stream from the pending rows joined to their response times."""

    @abstractmethod
    def _write(self, batch: DataFrame, label: str) -> None:
        """Write one output micro-batch, using ``label`` as the idempotency key."""

    def _start_join(self, every_s: float | None) -> StreamingQuery:
        if every_s is None:
            ticks = stream_parquet(
                self.spark,
                self._last_heartbeat.path,
                "timestamp TIMESTAMP, value BIGINT",
            )
        else:
            ticks = (
                self.spark.readStream.format("rate").option("numPartitions", 1).load()
            )
        # Heartbeats need a dummy key, or the join would filter them out before they advance the watermark.
        heartbeats = ticks.select(
            col("timestamp").alias("due_at"),
            col("value").cast("string").alias("cache_key"),
        )
        return _write_nonempty_batches(
            self._verdicts(self._met(heartbeats)),
            self._write,
            f"{self._checkpoint}/stream",
            every_s,
        )

    def _met(self, heartbeats: DataFrame) -> DataFrame:
        def with_watermark(stream: DataFrame, lead_s: int) -> DataFrame:
            """Add heartbeats and a watermark. ``lead_s`` is the maximum offset of ``due_at`` from a row's event time."""
            combined = stream.unionByName(
                heartbeats.withColumn("due_at", plus_seconds("due_at", lead_s)), True
            )
            return combined.withWatermark(
                "due_at", f"{self._lateness_s + lead_s} seconds"
            )

        period_s, lookback, lead_s = self._timing
        window = F.window("due_at", f"{period_s} seconds").alias("period")
        window_offset = col("ahead")
        exploded = self._responses.select(
            "cache_key", "ts", explode(lit([*range(lookback + 1)])).alias("ahead")
        )
        shifted = exploded.withColumn(
            "due_at", plus_seconds("ts", window_offset * period_s)
        )
        response_times = (
            with_watermark(shifted, lookback * period_s)
            .groupBy("cache_key", window)
            .agg(
                F.min(when(window_offset == 0, col("ts"))).alias("first_here"),
                F.max(when(window_offset > 0, col("ts"))).alias("last_before"),
            )
        )
        watermarked = with_watermark(
            self._waiting.select("cache_key", "due_at", struct("*").alias("row")),
            lead_s,
        )
        # The generator blocks predicate pushdown, so heartbeats advance the watermark before they are filtered out.
        pending = watermarked.withColumn(
            "row", with_pushdown_barrier(col("row"))
        ).where(col("row").isNotNull())
        joined = pending.select("cache_key", window, "row").join(
            response_times, ["cache_key", "period"], "left"
        )
        return joined.select("row.*", "first_here", "last_before")


class DeadLetterJob(ResponseJoinJob):
    """Publishes a dead letter for each initial send that receives no response before its deadline."""

    def __init__(
        self,
        work_items: DataFrame,
        responses: DataFrame,
        dead: Topic,
        checkpoint: str,
        timeout_s: int = TIMEOUT_S,
        max_retries: int = MAX_RETRIES,
        lateness_s: int = LATENESS_S,
    ):
        deadline = deadline_s(timeout_s, max_retries)
        sends = _select_timed_sends(work_items).withColumn(
            "due_at", plus_seconds("started_at", deadline)
        )
        super().__init__(
            sends,
            responses,
            checkpoint,
            lateness_s,
            TimingConfig(deadline, 1, deadline),
        )
        self._dead = dead.create()
        self._max_retries = max_retries

    def _verdicts(self, joined):
        dead_letter_columns = {
            "ts": col("due_at"),
            "retry_count": lit(self._max_retries + 1),
        }
        return encode_work_items(
            joined.where(_is_unanswered()).withColumns(dead_letter_columns)
        )

    def _write(self, batch, label):
        self._dead.publish(batch, label)


class HitMissCountJob(ResponseJoinJob):
    """Maintains a table of cache hit and miss counts per requested key.

    A request is counted once both watermarks pass it, so results depend on event time rather than arrival order.
    """

    def __init__(
        self,
        requests: DataFrame,
        responses: DataFrame,
        table: str,
        checkpoint: str,
        ttl_s: int = RESULT_TTL_S,
        lateness_s: int = LATENESS_S,
    ):
        lookups = (
            with_request_key(requests)
            .where(has_key())
            .select("cache_key", col("ts").alias("due_at"))
        )
        super().__init__(
            lookups, responses, checkpoint, lateness_s, TimingConfig(ttl_s, 1, 0)
        )
        self._ttl_s = ttl_s
        self._table = ResultTable(self.spark, table).create(
            "cache_key STRING, hits BIGINT, misses BIGINT, hit_rate DOUBLE, last_miss_at TIMESTAMP"
        )

    def tallies(self) -> DataFrame:
        """Return the current hit and miss counts per key."""
        return self._table.read()

    def _verdicts(self, joined):
        requested_at = col("due_at")
        is_fresh = (col("first_here") <= requested_at) | (
            plus_seconds("last_before", self._ttl_s) > requested_at
        )
        is_hit = coalesce(is_fresh, lit(False))
        count_columns = [
            is_hit.cast("long").alias("hits"),
            (~is_hit).cast("long").alias("misses"),
        ]
        return joined.select(
            "cache_key",
            *count_columns,
            when(~is_hit, requested_at).alias("last_miss_at"),
        )

    def _write(self, batch, label):
        existing_counts = self._table.read().join(
            batch.select("cache_key").distinct(), "cache_key", "semi"
        )
        combined = batch.unionByName(existing_counts.drop("hit_rate"))
        merged = combined.groupBy("cache_key").agg(
            *totals("hits", "misses"), F.max("last_miss_at").alias("last_miss_at")
        )
        updated_counts = merged.select(
            "cache_key", "hits", "misses", hit_rate().alias("hit_rate"), "last_miss_at"
        )
        self._table.upsert(updated_counts, ("cache_key",), label)


class TimeoutJob(ResponseJoinJob):
    """Tracks one timer per pending key and publishes retries, dead letters and their metric events on timeout.

    The join query finds the elapsed timeouts of each send independently and logs them in window order. The
    second query reads only those timeouts, and its state per key is the send that owns the timer. Keep
    ``lateness_s`` well below that of the window metrics job, or the events arrive too late for their windows.
    """

    def __init__(
        self,
        work_items: DataFrame,
        responses: DataFrame,
        retry_topic: Topic,
        dead: Topic,
        metrics_topic: Topic,
        checkpoint: str,
        timeout_s: int = TIMEOUT_S,
        max_retries: int = MAX_RETRIES,
        lateness_s: int = SETTLE_S,
    ):
        sends = _select_timed_sends(work_items).withColumn(
            "retries", lit(max_retries + 1)
        )
        timeouts = expand_timeouts(sends, timeout_s, max_retries).drop("retries")
        deadline = deadline_s(timeout_s, max_retries)
        super().__init__(
            timeouts,
            responses,
            checkpoint,
            lateness_s,
            TimingConfig(timeout_s, max_retries + 2, deadline),
        )
        self._topics = retry_topic.create(), dead.create(), metrics_topic.create()
        self._outlived = Folder(self.spark, f"{checkpoint}/outlived").create()
        self._keep_timer = _make_timer_state_func(timeout_s * MICROS, deadline * MICROS)

    def stages(self):
        return [self._start_join, self._start_timers]

    def _verdicts(self, joined):
        return (
            joined.where(_is_unanswered())
            .drop("first_here")
            .withColumns({name: unix_micros(name) for name in _TIME_COLUMNS})
        )

    def _write(self, batch, label):
        self._outlived.append(batch, label)

    def _start_timers(self, every_s: float | None) -> StreamingQuery:
        def publish_batch(batch: DataFrame, label: str) -> None:
            timeouts = batch.withColumns(
                {name: timestamp_micros(name) for name in _TIME_COLUMNS}
            )
            publish_timeouts(to_outgoing_records(timeouts), *self._topics, label)

        elapsed_timeouts = stream_parquet(
            self.spark, self._outlived.path, _ELAPSED_TIMEOUTS_SCHEMA
        ).withColumn("clock", timestamp_micros("due_at"))
        grouped = elapsed_timeouts.withWatermark(
            "clock", f"{self._timing.period_s} seconds"
        ).groupBy("cache_key")
        state_schema = "started_at BIGINT, record_id BIGINT"
        timers = grouped.applyInPandasWithState(
            self._keep_timer,
            _ELAPSED_TIMEOUTS_SCHEMA,
            state_schema,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        return _write_nonempty_batches(
            timers, publish_batch, f"{self._checkpoint}/timers", every_s
        )


def _make_timer_state_func(timeout_us: int, deadline_us: int):
    """Build the state function for :class:`TimeoutJob` as a closure, so executors do not need this package."""

    def update_timer_state(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        # Deduplicate sends with the same start time: only the lowest record ID can own the timer.
        send_key = ["started_at", "record_id"]
        dedup_key = ["started_at", "attempt"]
        timeouts = pd.concat(
            pdf.sort_values(send_key).drop_duplicates(dedup_key).drop(columns="clock")
            for pdf in pdf_iter
        )
        first_attempts = timeouts[timeouts["attempt"] == 1].sort_values(send_key)
        start_times = first_attempts["started_at"].to_numpy()
        record_ids = first_attempts["record_id"].to_numpy()
        latest_response_times = np.maximum.accumulate(
            first_attempts["last_before"].to_numpy(float, na_value=-np.inf)
        )

        def find_next_owner_index(started_at: int) -> int:
            return min(
                start_times.searchsorted(started_at + deadline_us),
                latest_response_times.searchsorted(started_at),
            )

        owners = [state.get] if state.exists else []
        while (index := find_next_owner_index(owners[-1][0]) if owners else 0) < len(
            start_times
        ):
            owners.append((int(start_times[index]), int(record_ids[index])))
        if owners:
            state.update(owners[-1])
            state_expiry_ms = (owners[-1][0] + deadline_us + 2 * timeout_us) // 1000
            state.setTimeoutTimestamp(
                max(state_expiry_ms, state.getCurrentWatermarkMs()) + 1
            )
            yield timeouts[pd.MultiIndex.from_frame(timeouts[send_key]).isin(owners)]

    return update_timer_state


def _is_unanswered() -> Column:
    """Return whether no response arrived between ``started_at`` (inclusive) and ``due_at`` (exclusive)."""
    has_response = (col("first_here") < col("due_at")) | (
        col("last_before") >= col("started_at")
    )
    return ~coalesce(has_response, lit(False))


def _select_timed_sends(work_items: DataFrame) -> DataFrame:
    sends = with_request_json(first_sends(work_items)).dropna(
        subset=["cache_key", "started_at"]
    )
    return sends.select("record_id", "cache_key", "request_json", "started_at")


def _write_nonempty_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    every_s: float | None,
) -> StreamingQuery:
    def write_if_nonempty(batch: DataFrame, label: str) -> None:
        # count() materializes the batch, which commits the state even if the sinks skip a replayed batch.
        with cached(batch):
            if batch.count():
                write_batch(batch, label)

    return for_each_batch(stream, write_if_nonempty, checkpoint, every_s)


def _await_and_log_late_rows(query: StreamingQuery) -> None:
    wait_for_all(query)
    late_row_count = sum(
        op.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for op in progress.stateOperators
    )
    if late_row_count:
        _LOG.warning(
            "%d rows were too far behind their own stream to be judged; raise lateness_s.",
            late_row_count,
        )
