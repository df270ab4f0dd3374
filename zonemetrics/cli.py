"""Command-line interface for running jobs and predefined queries.

Job options are derived from the job's function signature. A topic is a directory or kafka://host:port/name.
Other inputs default to a Parquet file or directory; use topic:LOCATION to decode a topic of JSON messages, or
table:PATH to read a result table maintained by another job.
"""

import argparse
import inspect
from collections.abc import Callable
from dataclasses import is_dataclass
from datetime import UTC, datetime
from typing import Literal, NamedTuple, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zonemetrics import schemas
from zonemetrics.jobs import answer_tables, feature_tables, metric_tables, work_topics
from zonemetrics.plans.catalog import get_named_queries
from zonemetrics.session import build_session
from zonemetrics.sources import wire
from zonemetrics.sources.results import ResultTable
from zonemetrics.sources.tables import stream_parquet, read_parquet
from zonemetrics.sources.topics import Topic, open_topic
from zonemetrics.streaming import collector, intake, metrics, responder, waiting
from zonemetrics.streaming.service import Service
from zonemetrics.streaming.sinks import wait_for_all


class Job(NamedTuple):
    """A job's entry point (a function or a class with a ``run`` method) and the names of its streaming inputs."""

    target: Callable
    streams: tuple[str, ...] = ()


JOBS = {
    "service": Job(Service, ("messages",)),
    "intake": Job(intake.start_intake, ("messages",)),
    "deduplicate": Job(intake.start_deduplication, ("requests",)),
    "freshness": Job(waiting.HitMissCountJob, ("requests", "responses")),
    "responder": Job(responder.start_responder, ("work_items",)),
    "result-store": Job(responder.start_result_store, ("responses",)),
    "response-events": Job(responder.start_response_events, ("responses",)),
    "round-trips": Job(responder.start_round_trips, ("work_items", "responses")),
    "timeouts": Job(waiting.TimeoutJob, ("work_items", "responses")),
    "dead-letters": Job(waiting.DeadLetterJob, ("work_items", "responses")),
    "dead-letter-report": Job(responder.start_dead_letter_report, ("messages",)),
    "collector": Job(collector.start_collector, ("posts",)),
    "posted-metrics": Job(collector.start_posted_metrics, ("posts",)),
    "window-metrics": Job(metrics.run_metrics_job, ("messages",)),
    "event-archive": Job(metrics.start_event_archive, ("messages",)),
    "event-totals": Job(metrics.start_event_totals, ("events",)),
    "working-set": Job(metrics.start_working_set, ("events",)),
    "key-bursts": Job(metrics.start_key_bursts, ("events",)),
    "answer-backlog": Job(work_topics.answer_messages),
    "timeouts-backlog": Job(work_topics.run_timeouts),
    "export-work-items": Job(work_topics.export_work_items),
    "replay-dead-letters": Job(work_topics.replay_dead_letters),
    "unpack-responses": Job(answer_tables.publish_answers),
    "publish-features": Job(feature_tables.publish_features),
    "threshold-curve": Job(feature_tables.publish_threshold_curve),
    "warm-set": Job(feature_tables.publish_warm_set),
    "feature-sample": Job(feature_tables.publish_sample),
    "backfill": Job(metric_tables.backfill_windows),
    "load-minutes": Job(metric_tables.load_minute_metrics),
    "compact-archive": Job(metric_tables.compact_archive),
    "rebuild-telemetry": Job(metric_tables.rebuild_telemetry),
    "latency-summaries": Job(metric_tables.summarize_latency),
}

# Maps each input parameter name to its table schema and topic decoder.
_INPUTS = {
    "features": (schemas.FEATURES_SCHEMA, None),
    "zones": (schemas.ZONES_SCHEMA, None),
    "requests": (schemas.REQUESTS_SCHEMA, wire.decode_requests),
    "work_items": (schemas.WORK_ITEMS_SCHEMA, wire.decode_work_items),
    "responses": (schemas.RESPONSES_SCHEMA, wire.decode_responses),
    "events": (schemas.METRIC_EVENTS_SCHEMA, wire.decode_events),
}


def main(argv: list[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    if options["command"] == "list":
        for name, query in get_named_queries().items():
            print(f"{name:28}{_get_doc_summary(query)}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    if options["command"] != "query":
        _run_job(spark, JOBS[options["command"]], options)
        return
    result_df = get_named_queries()[options["name"]](spark, options["data"])
    if options["output"]:
        result_df.write.parquet(options["output"])
    else:
        result_df.show(truncate=60)


def _run_job(spark: SparkSession, job: Job, options: dict) -> None:
    def call_with_options(target: Callable):
        return target(
            **{
                parameter.name: resolve_argument(parameter)
                for parameter in _get_parameters(target)
            }
        )

    def resolve_argument(parameter: inspect.Parameter):
        if is_dataclass(parameter.annotation):
            return call_with_options(parameter.annotation)
        value = options[parameter.name]
        if parameter.annotation == Topic:
            return open_topic(spark, value)
        if DataFrame in _get_annotation_types(parameter):
            return _open_input(
                spark,
                parameter.name,
                value,
                parameter.name in job.streams,
                options.get("batch_limit"),
            )
        return value

    result = call_with_options(job.target)
    if inspect.isclass(job.target):
        call_with_options(result.run)
    elif isinstance(result, StreamingQuery):
        wait_for_all(result)
    elif isinstance(result, tuple):
        wait_for_all(*result)


def _open_input(
    spark: SparkSession,
    name: str,
    location: str,
    as_stream: bool,
    batch_limit: int | None,
) -> DataFrame:
    schema, decode = _INPUTS.get(name, (None, lambda messages: messages))
    if schema is None or (decode and location.startswith("topic:")):
        topic = open_topic(spark, location.removeprefix("topic:"))
        return decode(topic.stream(batch_limit) if as_stream else topic.read())
    if location.startswith("table:") and not as_stream:
        return ResultTable(spark, location.removeprefix("table:")).read()
    return (
        stream_parquet(spark, location, schema, batch_limit)
        if as_stream
        else read_parquet(spark, location, schema)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("zonemetrics", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of input tables."
    )
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the rows; without it the first few are shown"
    )
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name,
            help=_get_doc_summary(job.target),
            description=inspect.getdoc(job.target),
        )
        _add_options(job_parser, job.target)
        if inspect.isclass(job.target):
            _add_options(job_parser, job.target.run)
        if job.streams:
            job_parser.add_argument(
                "--batch-limit",
                type=int,
                help="the most files, or Kafka messages, in a batch",
            )
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_parameters(target):
        if is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
            continue
        if parameter.default is parameter.empty:
            kwargs = {"required": True}
        else:
            kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            **kwargs,
            **_get_argument_kwargs(parameter),
        )


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    parameter_type = _get_annotation_types(parameter)[0]
    if get_origin(parameter.annotation) is Literal:
        return {"choices": _get_annotation_types(parameter)}
    if parameter_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": {int: int, float: float, datetime: _parse_timestamp}.get(
            parameter_type, str
        )
    }


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(target).parameters.values()
        if parameter.name != "self"
    ]


def _get_annotation_types(parameter: inspect.Parameter) -> tuple:
    return get_args(parameter.annotation) or (parameter.annotation,)


def _get_doc_summary(target: Callable) -> str:
    return inspect.getdoc(target).splitlines()[0]
