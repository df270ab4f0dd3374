"""End-to-end tests for the service (replay and live modes) and the CLI."""

import json
import threading
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.made_up import at
from tests.support import (
    FileStreamSource,
    assert_same_rows,
    make_input_df,
    read_input_rows,
    read_payloads,
    run_sql,
    values,
)
from zonemetrics import cli
from zonemetrics.plans.catalog import load_sql_statements
from zonemetrics.plans.intake.queries import run_whole_service
from zonemetrics.sources.tables import table_path
from zonemetrics.streaming.service import ServiceConfig, Service, TopicNames, supervise

pytestmark = pytest.mark.usefixtures("few_partitions")

COUNT_REQUEST = {"operacion": "Q1", "zona_id": "Z1", "confidence_min": 0.5}
INVALID_REQUEST = {
    "request_id": "no bins",
    "operacion": "Q5",
    "zona_id": "Z1",
    "bins": 0,
}


def requests(*arrivals: tuple[float, dict]) -> list[dict]:
    return [
        dict(ts=at(second), payload=json.dumps(request)) for second, request in arrivals
    ]


def make_service(
    spark, source: FileStreamSource, config: ServiceConfig = ServiceConfig()
) -> Service:
    features_df = make_input_df(
        spark,
        "features",
        [dict(zone_id="Z1", confidence=value) for value in (0.2, 0.6, 0.9)],
    )
    base_dir = str(source.folder.parent / "home")
    names = TopicNames(work_items_topic="misses", metrics_topic="telemetry")
    return Service(
        source.stream(),
        features_df,
        make_input_df(spark, "zones", []),
        base_dir,
        config,
        names=names,
    )


def test_restart_preserves_results_timers_and_windows(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "request_messages")
    source.deliver(
        requests(
            (0, COUNT_REQUEST),
            (1, COUNT_REQUEST),
            (2, {"operacion": "Q4"}),
            (3, INVALID_REQUEST),
        )
    )
    make_service(spark, source).replay()
    source.deliver(requests((59, COUNT_REQUEST), (60, COUNT_REQUEST)))
    service = make_service(spark, source)
    service.replay(complete=True)

    events = values(spark.read.parquet(f"{service.home}/events"), "event_time", "kind")
    timeline = {
        0: "miss response",
        1: "hit",
        2: "bad",
        3: "miss",
        8: "retry",
        13: "retry",
        18: "dlq retry",
    }
    timeline |= {59: "hit", 60: "miss response"}
    assert events == [
        (at(second), kind)
        for second, kinds in timeline.items()
        for kind in kinds.split()
    ]
    assert values(service.results.read(), "result_json", "expires_at", "writes") == [
        ('{"conteo":2}', at(120), 2)
    ]
    report_df = spark.read.parquet(f"{service.home}/dead_letter_report")
    assert values(report_df, "request_id", "retry_count") == [("no bins", 3)]
    windows = values(service.windows.read(), "window_start", "throughput")
    assert windows == [(at(-30), 9), (at(0), 10), (at(30), 3), (at(60), 2)]
    assert values(
        service.totals.read(), "events", "hits", "misses", "retries", "dlq"
    ) == [(12, 2, 3, 3, 1)]
    assert {"misses", "telemetry"} <= {
        topic.name for topic in (tmp_path / "home" / "topics").iterdir()
    }


def test_backlog_replay_matches_sequential_processing(spark, data_dir):
    routed = run_sql(
        load_sql_statements()["route_request_messages"], data_dir
    ).to_pylist()
    keys = {row["record_id"]: row["cache_key"] for row in routed}
    cached_at, statuses = {}, Counter()
    for message in sorted(
        read_input_rows(data_dir, "request_messages"), key=lambda row: row["ts"]
    ):
        key = keys[message["record_id"]]
        now = message["ts"]
        if key in cached_at and (now - cached_at[key]).total_seconds() < 60:
            statuses["hits"] += 1
        elif key is not None:
            statuses["misses"] += 1
            cached_at[key] = now
    hits, misses = (
        run_whole_service(spark, data_dir).agg(F.sum("hits"), F.sum("misses")).first()
    )
    assert (hits or 0, misses or 0) == (2 * statuses["hits"], 2 * statuses["misses"])


def test_live_service_responds_caches_and_dead_letters_in_processing_time(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "request_messages")
    stop_event = threading.Event()
    service = make_service(spark, source, ServiceConfig(ttl_s=3_600, timeout_s=1))

    def wait_until(condition) -> None:
        deadline = time.monotonic() + 300
        while not condition():
            assert not service_future.done(), service_future.exception()
            assert time.monotonic() < deadline
            time.sleep(2)

    with ThreadPoolExecutor(1) as pool:
        service_future = pool.submit(service.serve, 1, stop_event)
        try:
            source.deliver(requests((0, COUNT_REQUEST)))
            wait_until(lambda: service.results.last_label())
            source.deliver(requests((0, COUNT_REQUEST), (0, INVALID_REQUEST)))
            expected = {
                ("hit", "count:Z1:conf=0.5"),
                ("response", "count:Z1:conf=0.5"),
                ("dlq", "dist:Z1:bins=0"),
            }
            wait_until(
                lambda: expected
                <= {
                    (e["tipo"], e["clave"])
                    for e in read_payloads(service.topics["metrics"])
                }
            )
        finally:
            stop_event.set()
    service_future.result()
    assert not spark.streams.active


def test_supervisor_restarts_jobs_until_max_failures_exceeded():
    started, stopped = [], []

    def start(name: str, is_active: bool):
        started.append(name)
        failure = None if is_active else OSError("made-up failure")
        return SimpleNamespace(
            isActive=is_active,
            lastProgress=None,
            exception=lambda: failure,
            stop=lambda: stopped.append(name),
        )

    query_factories = {
        "sound": lambda: start("sound", True),
        "broken": lambda: start("broken", False),
    }
    with pytest.raises(OSError):
        supervise(query_factories, threading.Event(), max_failures=2)
    assert started == ["sound", "broken", "broken", "broken"] and "sound" in stopped


@pytest.mark.parametrize("job", cli.JOBS)
def test_cli_prints_help_for_every_job(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert (
        exc_info.value.code == 0
        and f"usage: zonemetrics {job}" in capsys.readouterr().out
    )


def test_cli_jobs_can_be_chained(spark, awkward_dir, tmp_path):
    work_items_path, responses_path = (
        table_path(awkward_dir, name) for name in ("work_items", "responses")
    )
    cli.main(
        f"export-work-items --work-items {work_items_path} --target {tmp_path}/sent --label all".split()
    )
    cli.main(
        f"dead-letters --work-items topic:{tmp_path}/sent --responses {responses_path} --dead {tmp_path}/dead "
        f"--checkpoint {tmp_path}/watch --complete".split()
    )
    cli.main(
        f"dead-letter-report --messages {tmp_path}/dead --output {tmp_path}/out --checkpoint {tmp_path}/c".split()
    )
    columns = ["record_id", "cache_key", "request_id"]
    expected = run_sql(load_sql_statements()["dead_letters"], awkward_dir).select(
        columns
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out").select(*columns), expected)


def test_cli_runs_named_query(spark, awkward_dir, tmp_path):
    cli.main(
        ["query", "recent_keys", "--data", awkward_dir, "--output", f"{tmp_path}/rows"]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rows"),
        run_sql(load_sql_statements()["recent_keys"], awkward_dir),
    )
