"""Orchestration of all streaming jobs, connected through topics.

requests -> intake -> work_items -> responder -> responses -> result store -> (intake)
work_items + responses -> timeouts -> work_items (retries), dead_letters -> dead-letter report
intake, responses, timeouts -> metric_posts -> collector -> metrics -> window metrics, totals, event archive
"""

import logging
import threading
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from zonemetrics import settings
from zonemetrics.operators.requests import KeyMode
from zonemetrics.sources.folders import empty_dataframe
from zonemetrics.sources.results import ResultTable
from zonemetrics.sources.topics import open_topic
from zonemetrics.sources.wire import decode_events, decode_responses, decode_work_items
from zonemetrics.streaming.collector import start_collector
from zonemetrics.streaming.intake import start_intake
from zonemetrics.streaming.metrics import (
    start_event_archive,
    start_event_totals,
    start_window_metrics,
)
from zonemetrics.streaming.responder import (
    start_dead_letter_report,
    start_responder,
    start_response_events,
    start_result_store,
)
from zonemetrics.streaming.sinks import wait_for_all
from zonemetrics.streaming.waiting import TimeoutJob

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class ServiceConfig:
    """The service's settings.

    ``settle_s`` is the grace period that the timeout job allows for in-flight responses.
    In a live run it must exceed the responder's micro-batch duration.
    """

    ttl_s: int = settings.RESULT_TTL_S
    timeout_s: int = settings.TIMEOUT_S
    max_retries: int = settings.MAX_RETRIES
    settle_s: int = settings.SETTLE_S
    size_s: int = settings.WINDOW_S
    slide_s: int = settings.SLIDE_S
    lateness_s: int = settings.LATENESS_S
    key_mode: KeyMode = "compat"


@dataclass(frozen=True)
class TopicNames:
    """Deployment-specific names of the topics that connect the jobs."""

    work_items_topic: str = "work_items"
    responses_topic: str = "responses"
    dead_letters_topic: str = "dead_letters"
    metric_posts_topic: str = "metric_posts"
    rejected_posts_topic: str = "rejected_posts"
    metrics_topic: str = "metrics"


class Service:
    """Runs all jobs on one stream of raw requests, storing tables and checkpoints under the ``home`` directory.

    Topics are also directories under ``home``, unless ``topics`` gives another location such as ``kafka://host:9092``.
    A service recreated with the same ``home`` resumes from its checkpoints. Do not share a ``home`` between
    :meth:`replay` and :meth:`serve`: the former uses recorded event time and the latter wall-clock time.
    """

    def __init__(
        self,
        messages: DataFrame,
        features: DataFrame,
        zones: DataFrame,
        home: str,
        policy: ServiceConfig = ServiceConfig(),
        topics: str | None = None,
        names: TopicNames = TopicNames(),
    ):
        self.spark = messages.sparkSession
        self.home = home
        self.policy = policy
        self.topics = {
            field_name.removesuffix("_topic"): open_topic(
                self.spark, f"{topics or home + '/topics'}/{name}"
            ).create()
            for field_name, name in asdict(names).items()
        }
        self.results = ResultTable(self.spark, f"{home}/results")
        self.windows = ResultTable(self.spark, f"{home}/windows")
        self.totals = ResultTable(self.spark, f"{home}/totals")
        self._messages = messages
        self._features = features
        self._zones = zones

    def run(self, every_s: float | None = None, complete: bool = False) -> None:
        """Call :meth:`serve` if ``every_s`` is given, otherwise :meth:`replay`."""
        if every_s is None:
            self.replay(complete)
        else:
            self.serve(every_s)

    def replay(self, complete: bool = False) -> None:
        """Process the request backlog using recorded event times, responding to each cache miss immediately.

        If ``complete`` is true, no further requests are expected and all pending timers expire.
        """
        wait_for_all(self._intake())
        wait_for_all(self._responder())
        wait_for_all(self._result_store(), self._response_events())
        if complete:
            self._timeout_watch().finish()
        else:
            self._timeout_watch().run()
        retry_query = self._responder()
        try:
            wait_for_all(self._dead_letter_report(), self._collector())
            wait_for_all(
                self._window_metrics(),
                self._event_totals(),
                self._event_archive(),
                retry_query,
            )
        finally:
            retry_query.stop()

    def serve(
        self,
        every_s: float = 1.0,
        stop_event: threading.Event | None = None,
        max_failures: int = 3,
    ) -> None:
        """Run all jobs concurrently on wall-clock time until ``stop_event`` is set. See :func:`supervise`."""
        start_timeouts, start_timers = self._timeout_watch().stages()
        jobs = {
            "intake": self._intake,
            "responder": self._responder,
            "result store": self._result_store,
            "response events": self._response_events,
            "timeouts": start_timeouts,
            "timers": start_timers,
            "dead-letter report": self._dead_letter_report,
            "collector": self._collector,
            "window metrics": self._window_metrics,
            "event totals": self._event_totals,
            "event archive": self._event_archive,
        }
        query_factories = {name: partial(job, every_s) for name, job in jobs.items()}
        supervise(query_factories, stop_event or threading.Event(), max_failures)

    def _intake(self, every_s: float | None = None) -> StreamingQuery:
        return start_intake(
            _with_ingest_time(self._messages, every_s),
            self._stored_keys,
            self.topics["work_items"],
            self.topics["metric_posts"],
            f"{self.home}/decisions",
            self._checkpoint("intake"),
            self.policy.ttl_s,
            self.policy.key_mode,
            share_misses=every_s is None,
            every_s=every_s,
        )

    def _responder(self, every_s: float | None = None) -> StreamingQuery:
        return start_responder(
            decode_work_items(
                _with_ingest_time(self.topics["work_items"].stream(), every_s)
            ),
            self._features,
            self._zones,
            self.topics["responses"],
            self._checkpoint("responder"),
            publish_failures=False,
            every_s=every_s,
        )

    def _result_store(self, every_s: float | None = None) -> StreamingQuery:
        responses = decode_responses(self.topics["responses"].stream())
        return start_result_store(
            responses,
            self.results.path,
            self._checkpoint("results"),
            self.policy.ttl_s,
            every_s,
        )

    def _response_events(self, every_s: float | None = None) -> StreamingQuery:
        responses = decode_responses(self.topics["responses"].stream())
        posts_topic = self.topics["metric_posts"]
        return start_response_events(
            responses, posts_topic, self._checkpoint("response_events"), every_s
        )

    def _timeout_watch(self) -> TimeoutJob:
        return TimeoutJob(
            decode_work_items(self.topics["work_items"].stream()),
            decode_responses(self.topics["responses"].stream()),
            self.topics["work_items"],
            self.topics["dead_letters"],
            self.topics["metric_posts"],
            self._checkpoint("timeouts"),
            self.policy.timeout_s,
            self.policy.max_retries,
            self.policy.settle_s,
        )

    def _dead_letter_report(self, every_s: float | None = None) -> StreamingQuery:
        dead_letters = self.topics["dead_letters"].stream()
        report_path = f"{self.home}/dead_letter_report"
        return start_dead_letter_report(
            dead_letters, report_path, self._checkpoint("dead_letters"), every_s
        )

    def _collector(self, every_s: float | None = None) -> StreamingQuery:
        return start_collector(
            self.topics["metric_posts"].stream(),
            self.topics["metrics"],
            self.topics["rejected_posts"],
            f"{self.home}/health",
            self._checkpoint("collector"),
            every_s,
        )

    def _window_metrics(self, every_s: float | None = None) -> StreamingQuery:
        return start_window_metrics(
            self.topics["metrics"].stream(),
            self.windows.path,
            self._checkpoint("windows"),
            self.policy.size_s,
            self.policy.slide_s,
            self.policy.lateness_s,
            every_s,
        )

    def _event_totals(self, every_s: float | None = None) -> StreamingQuery:
        events = decode_events(self.topics["metrics"].stream())
        return start_event_totals(
            events, self.totals.path, self._checkpoint("totals"), every_s
        )

    def _event_archive(self, every_s: float | None = None) -> StreamingQuery:
        messages = self.topics["metrics"].stream()
        return start_event_archive(
            messages, f"{self.home}/events", self._checkpoint("events"), every_s
        )

    def _stored_keys(self) -> DataFrame:
        if not self.results.exists():
            return empty_dataframe(self.spark, "cache_key STRING, ts TIMESTAMP")
        return self.results.read().select("cache_key", col("stored_at").alias("ts"))

    def _checkpoint(self, job_name: str) -> str:
        return f"{self.home}/checkpoints/{job_name}"


def supervise(
    query_factories: dict[str, Callable[[], StreamingQuery]],
    stop_event: threading.Event,
    max_failures: int,
) -> None:
    """Run queries until ``stop_event`` is set, restarting terminated queries from their checkpoints.

    If a query fails more than ``max_failures`` times without completing a batch, stop all queries and raise its error.
    """
    queries: dict[str, StreamingQuery] = {}
    failure_counts = dict.fromkeys(query_factories, 0)
    try:
        while not stop_event.is_set():
            for name, start_query in query_factories.items():
                query = queries.get(name)
                if query and query.isActive:
                    continue
                if query and (error := query.exception()):
                    failure_counts[name] = (
                        1 if query.lastProgress else failure_counts[name] + 1
                    )
                    if failure_counts[name] > max_failures:
                        raise error
                    _LOG.warning("Restarting the %s job after: %s", name, error)
                queries[name] = start_query()
            stop_event.wait(1)
    finally:
        for query in queries.values():
            query.stop()


def _with_ingest_time(messages: DataFrame, every_s: float | None) -> DataFrame:
    """Replace ``ts`` with the ingestion time in a live run; otherwise keep the recorded event time."""
    return (
        messages if every_s is None else messages.withColumn("ts", current_timestamp())
    )
