"""Tests that streaming jobs produce the same output after restarts and crashes as in an uninterrupted run."""

import itertools
import json
import os
import subprocess
import sys
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.made_up import at, epoch
from tests.support import (
    FileStreamSource,
    assert_same_rows,
    read_input_rows,
    messages,
    read_payloads,
    get_physical_plan,
    run_sql,
    values,
)
from zonemetrics import schemas
from zonemetrics.jobs.work_topics import run_timeouts
from zonemetrics.plans.catalog import load_sql_statements
from zonemetrics.sources.folders import Folder
from zonemetrics.sources.results import ResultTable
from zonemetrics.sources.tables import read_table, read_tables
from zonemetrics.sources.topics import (
    FolderTopic,
    open_folder_topics,
    read_topic,
    write_topic,
)
from zonemetrics.streaming import collector, intake, metrics, responder
from zonemetrics.streaming.sinks import (
    CONSOLE,
    append_sink,
    wait_for_all,
    wait_for_first,
)
from zonemetrics.streaming.waiting import DeadLetterJob, HitMissCountJob, TimeoutJob

pytestmark = pytest.mark.usefixtures("few_partitions")

CUTOFF_TIMES = [at(-(10**6)), at(-97.5), at(105), at(10**6)]


class CrashingTopic(FolderTopic):
    """Topic that raises after publishing its second batch, before the job can commit that batch."""

    published = 0

    def publish(self, batch, label):
        super().publish(batch, label)
        self.published += 1
        if self.published == 2:
            raise OSError("made-up crash")


def crash_after_second_call(monkeypatch, target_class: type, method_name: str) -> None:
    """Patch a method to fail like :class:`CrashingTopic`, for sinks that the job creates internally."""
    original = getattr(target_class, method_name)
    call_counter = itertools.count(1)

    def crashing_method(*args):
        original(*args)
        if next(call_counter) == 2:
            raise OSError("made-up crash")

    monkeypatch.setattr(target_class, method_name, crashing_method)


@pytest.fixture
def home(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def expected(awkward_dir) -> Callable:
    return lambda name: run_sql(load_sql_statements()[name], awkward_dir)


@pytest.fixture
def in_three_runs(spark, tmp_path, awkward_dir) -> Callable:
    """Deliver the edge-case tables in three increments, running the job after each and restarting it on a crash."""

    def run_incrementally(
        job: Callable, *tables: str, arrival_time: Callable = lambda row: row["ts"]
    ) -> None:
        sources = {table: FileStreamSource(spark, tmp_path, table) for table in tables}

        def run() -> None:
            if query := job(*[source.stream() for source in sources.values()]):
                wait_for_all(query)

        for start, end in zip(CUTOFF_TIMES, CUTOFF_TIMES[1:]):
            for table, source in sources.items():
                source.deliver(
                    [
                        row
                        for row in read_input_rows(awkward_dir, table)
                        if start <= arrival_time(row) < end
                    ]
                )
            try:
                run()
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)
                run()

    return run_incrementally


def test_intake(spark, home, awkward_dir, in_three_runs, expected):
    misses = CrashingTopic(spark, f"{home}/misses")
    events = FolderTopic(spark, f"{home}/events")
    responses = read_table(spark, awkward_dir, "responses")
    in_three_runs(
        lambda stream: intake.start_intake(
            stream, responses, misses, events, f"{home}/decisions", f"{home}/progress"
        ),
        "request_messages",
    )
    decisions_df = Folder(spark, f"{home}/decisions").read(intake.DECISIONS_SCHEMA)
    assert_same_rows(
        decisions_df.drop("ts", "payload"), expected("route_request_messages")
    )
    assert values(misses.read(), "record_id") == values(
        decisions_df.filter("status = 'miss'"), "record_id"
    )
    assert sorted((event["tipo"],) for event in read_payloads(events)) == values(
        decisions_df, "status"
    )


def test_responder(spark, home, awkward_dir, in_three_runs):
    answers = CrashingTopic(spark, f"{home}/answers")
    tables = read_tables(spark, awkward_dir, "features", "zones")
    in_three_runs(
        lambda stream: responder.start_responder(
            stream, *tables, answers, f"{home}/progress"
        ),
        "work_items",
    )
    assert values(answers.read(), "record_id") == values(
        read_table(spark, awkward_dir, "work_items"), "record_id"
    )
    assert all(
        response.keys() == {"key", "resultado", "inicio", "retry_count"}
        for response in read_payloads(answers)
    )


def test_collector(spark, home, in_three_runs, expected):
    published = CrashingTopic(spark, f"{home}/metrics")
    rejects = FolderTopic(spark, f"{home}/rejects")
    in_three_runs(
        lambda stream: collector.start_collector(
            stream, published, rejects, f"{home}/health", f"{home}/progress"
        ),
        "metric_posts",
    )
    accepted = expected("collect_metric_posts")["accepted"].to_pylist()
    counts = (accepted.count(True), accepted.count(False))
    assert (published.read().count(), rejects.read().count()) == counts
    assert values(ResultTable(spark, f"{home}/health").read()) == [counts]


def test_collector_does_not_cache_batches_or_leave_staging_files(
    spark, tmp_path, monkeypatch
):
    plans, original_publish = [], FolderTopic.publish

    def publish_spy(topic, batch, label):
        plans.append(get_physical_plan(batch))
        original_publish(topic, batch, label)

    monkeypatch.setattr(FolderTopic, "publish", publish_spy)
    posts = FileStreamSource(spark, tmp_path, "metric_posts")
    topics = open_folder_topics(spark, str(tmp_path), "metrics", "rejects")
    # The second payload is intentionally malformed.
    posts.deliver([{"payload": '{"tipo": "hit"}'}, {"payload": "{"}])
    wait_for_all(
        collector.start_collector(
            posts.stream(), *topics, f"{tmp_path}/health", f"{tmp_path}/progress"
        )
    )
    assert [values(topic.read(), "record_id") for topic in topics] == [[(0,)], [(1,)]]
    assert ["InMemoryTableScan" in plan for plan in plans] == [False, False]
    assert not list((tmp_path / "progress").rglob("*.parquet"))


def test_result_store_handles_out_of_order_input(
    spark, home, in_three_runs, expected, monkeypatch
):
    crash_after_second_call(monkeypatch, ResultTable, "upsert")
    in_three_runs(
        lambda stream: responder.start_result_store(
            stream, f"{home}/store", f"{home}/progress"
        ),
        "responses",
        arrival_time=lambda row: CUTOFF_TIMES[row["record_id"] % 3],
    )
    assert_same_rows(
        ResultTable(spark, f"{home}/store").read(), expected("stream_result_store")
    )


def test_event_totals(spark, home, in_three_runs, expected):
    table = f"{home}/totals"
    in_three_runs(
        lambda stream: metrics.start_event_totals(stream, table, f"{home}/progress"),
        "metric_events",
    )
    assert_same_rows(ResultTable(spark, table).read(), expected("stream_event_totals"))


def test_event_archive(spark, home, in_three_runs, expected):
    archive = f"{home}/archive"
    in_three_runs(
        lambda stream: metrics.start_event_archive(stream, archive, f"{home}/progress"),
        "metric_messages",
    )
    assert_same_rows(
        spark.read.parquet(archive).drop("ts"), expected("stream_event_archive")
    )


def test_key_bursts(spark, home, in_three_runs, expected):
    in_three_runs(
        lambda stream: metrics.start_key_bursts(
            stream, f"{home}/bursts", f"{home}/progress"
        ),
        "metric_events",
        arrival_time=lambda row: at((row["epoch_s"] or epoch(0)) - epoch(0)),
    )
    assert_same_rows(
        metrics.read_bursts(spark, f"{home}/bursts", f"{home}/progress"),
        expected("stream_key_bursts"),
    )


def test_round_trips_are_joined_and_state_is_evicted(
    spark, home, in_three_runs, expected
):
    in_three_runs(
        lambda *streams: responder.start_round_trips(
            *streams, f"{home}/pairs", f"{home}/progress"
        ),
        "work_items",
        "responses",
    )
    assert_same_rows(
        spark.read.parquet(f"{home}/pairs"), expected("stream_round_trips")
    )
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(f"{home}/progress")
    )
    assert state_df.filter(col("value.deadline") < at(10_000)).isEmpty()


def test_freshness(spark, home, in_three_runs, expected):
    jobs = []

    def run_job(*streams):
        jobs.append(HitMissCountJob(*streams, f"{home}/tallies", f"{home}/progress"))
        jobs[-1].run()

    in_three_runs(run_job, "requests", "responses")
    jobs[-1].finish()
    assert_same_rows(jobs[-1].tallies(), expected("stream_freshness"))


def test_streaming_timeouts_match_batch_output(spark, home, awkward_dir, in_three_runs):
    stream_topics = [
        CrashingTopic(spark, f"{home}/resends"),
        *open_folder_topics(spark, home, "dead", "events"),
    ]
    jobs = []

    def run_job(*streams):
        jobs.append(TimeoutJob(*streams, *stream_topics, f"{home}/progress"))
        jobs[-1].run()

    in_three_runs(run_job, "work_items", "responses")
    jobs[-1].finish()
    work_items, responses = read_tables(spark, awkward_dir, "work_items", "responses")
    batch_topics = open_folder_topics(
        spark, f"{home}/batch", "resends", "dead", "events"
    )
    run_timeouts(work_items, responses, *batch_topics, "all")
    for stream_topic, batch_topic in zip(stream_topics, batch_topics):
        assert_same_rows(stream_topic.read(), batch_topic.read())


def test_each_response_emits_latency_event(spark, home, awkward_dir, in_three_runs):
    posts = CrashingTopic(spark, f"{home}/posts")
    in_three_runs(
        lambda stream: responder.start_response_events(
            stream, posts, f"{home}/progress"
        ),
        "responses",
    )
    keyed_rows = [
        row for row in read_input_rows(awkward_dir, "responses") if row["cache_key"]
    ]
    latencies = [
        ("response", (row["ts"] - (row["started_at"] or row["ts"])).total_seconds())
        for row in keyed_rows
    ]
    assert sorted(
        (event["tipo"], event["latencia"]) for event in read_payloads(posts)
    ) == sorted(latencies)


@pytest.mark.parametrize("job", [DeadLetterJob, TimeoutJob])
def test_tolerates_lag_in_either_stream_across_restarts(spark, tmp_path, home, job):
    work_items = FileStreamSource(spark, tmp_path, "work_items")
    responses = FileStreamSource(spark, tmp_path, "responses")
    topics = open_folder_topics(spark, home, "resends", "dead", "events")
    stream_job = job(
        work_items.stream(),
        responses.stream(),
        *topics if job is TimeoutJob else topics[1:2],
        f"{home}/progress",
    )
    for start_times, response_times, dead_letter_count in [
        ([0], [300], 0),
        ([20, 40, 400, 900], [301], 3),
        ([], [414.9], 3),
    ]:
        work_items.deliver(
            [
                dict(cache_key="k", request={}, started_at=at(second), ts=at(second))
                for second in start_times
            ]
        )
        responses.deliver(
            [dict(cache_key="k", ts=at(second)) for second in response_times]
        )
        stream_job.run()
        assert topics[1].read().count() == dead_letter_count
    stream_job.run(complete=True)
    assert values(topics[1].read(), "ts") == [
        (at(second + 15),) for second in (0, 20, 40, 900)
    ]
    with pytest.raises(RuntimeError, match="complete"):
        stream_job.run()


def test_request_counts_as_hit_with_late_arriving_response(spark, tmp_path, home):
    requests = FileStreamSource(spark, tmp_path, "requests")
    responses = FileStreamSource(spark, tmp_path, "responses")
    job = HitMissCountJob(
        requests.stream(), responses.stream(), f"{home}/tallies", f"{home}/progress"
    )
    requests.deliver(
        [dict(op="Q5", zone_id="Z1", ts=at(second)) for second in (0, 59, 900)]
    )
    job.run()
    responses.deliver(
        [dict(cache_key="dist:Z1:bins=5", ts=at(second)) for second in (-1, 900)]
    )
    requests.deliver([dict(op="Q5", zone_id="Z1", ts=at(1))])
    job.run(complete=True)
    assert values(job.tallies()) == [("dist:Z1:bins=5", 3, 1, 0.75, at(59))]


def test_dead_letter_report(spark, home, in_three_runs, awkward_dir):
    in_three_runs(
        lambda stream: responder.start_dead_letter_report(
            stream, f"{home}/report", f"{home}/progress"
        ),
        "dead_letter_messages",
    )
    dead_letters_df = read_table(spark, awkward_dir, "dead_letter_messages")
    assert values(spark.read.parquet(f"{home}/report"), "record_id") == values(
        dead_letters_df, "record_id"
    )


def test_posted_metrics_and_working_set_apply_two_minute_watermark(
    spark, tmp_path, home
):
    posts = FileStreamSource(spark, tmp_path, "metric_posts")
    events = FileStreamSource(spark, tmp_path, "metric_events")
    rejects = FolderTopic(spark, f"{home}/rejects")
    for seconds in [(10, 180), (25, 45, 181)]:
        posts.deliver(
            [dict(payload=json.dumps({"timestamp": epoch(s)})) for s in seconds]
            + [dict(payload="{}")]
        )
        events.deliver(
            [dict(kind="hit", cache_key=f"k{s}", epoch_s=epoch(s)) for s in seconds]
        )
        wait_for_all(
            *collector.start_posted_metrics(
                posts.stream(), f"{home}/posted", rejects, f"{home}/posted_progress"
            ),
            metrics.start_working_set(
                events.stream(), f"{home}/keys", f"{home}/keys_progress"
            ),
        )
    counts = [(at(-30), 1), (at(0), 1), (at(30), 1), (at(150), 2), (at(180), 2)]
    assert (
        values(
            ResultTable(spark, f"{home}/posted").read(), "window_start", "throughput"
        )
        == counts
    )
    assert (
        values(ResultTable(spark, f"{home}/keys").read(), "window_start", "approx_keys")
        == counts
    )
    assert values(rejects.read(), "payload") == [("{}",)] * 2


def test_deduplication(spark, home, in_three_runs, expected, monkeypatch):
    crash_after_second_call(monkeypatch, Folder, "append")
    in_three_runs(
        lambda stream: intake.start_deduplication(
            stream, f"{home}/kept", f"{home}/progress"
        ),
        "requests",
    )
    expected_table = expected("stream_dedup_requests")
    assert_same_rows(
        Folder(spark, f"{home}/kept")
        .read(schemas.REQUESTS_SCHEMA)
        .select(*expected_table.column_names),
        expected_table,
    )


def test_removes_duplicates_across_restarts(spark, tmp_path, home):
    source = FileStreamSource(spark, tmp_path, "requests")
    for batch in (
        [("a", 9), ("a", 5), ("a", 5), (None, 1)],
        [("a", 1), ("b", 10**6), (None, 1)],
        [("b", 0)],
    ):
        source.deliver(
            [
                dict(request_id=request_id, ts=at(second), bins=7)
                for request_id, second in batch
            ]
        )
        wait_for_all(
            intake.start_deduplication(
                source.stream(), f"{home}/kept", f"{home}/progress"
            )
        )
    deduplicated_df = Folder(spark, f"{home}/kept").read(schemas.REQUESTS_SCHEMA)
    assert values(deduplicated_df, "record_id", "request_id", "bins") == [
        (1, "a", 7),
        (3, None, 7),
        (5, "b", 7),
        (6, None, 7),
    ]


def test_late_events_update_only_open_windows_after_restart(spark, home):
    topic = f"{home}/metrics"
    for run, seconds in enumerate([(10, 180), (25, 45, 181), ()]):
        write_topic(
            messages(spark, *[json.dumps({"timestamp": epoch(s)}) for s in seconds]),
            topic,
            str(run),
        )
        metrics.run_metrics_job(
            read_topic(spark, topic),
            f"{home}/windows",
            f"{home}/events",
            f"{home}/progress",
        )
    counts = values(
        ResultTable(spark, f"{home}/windows").read(), "window_start", "throughput"
    )
    assert counts == [(at(-30), 1), (at(0), 1), (at(30), 1), (at(150), 2), (at(180), 2)]
    assert spark.read.parquet(f"{home}/events").count() == 5


def test_metrics_job_supports_console_sink(spark, home):
    event = {"timestamp": epoch(0), "clave": "a key that is too long to be shown cut"}
    write_topic(messages(spark, json.dumps(event)), f"{home}/metrics", "only")
    options = f"--messages {home}/metrics --table {CONSOLE} --archive {CONSOLE} --checkpoint {home}/progress"
    extra_env = {
        "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.sql.shuffle.partitions=2 pyspark-shell"
    }
    command = [sys.executable, "-m", "zonemetrics", "window-metrics", *options.split()]
    stdout = subprocess.check_output(
        command, text=True, env=os.environ | extra_env, cwd=Path(__file__).parents[1]
    )
    assert (
        "|throughput|" in stdout
        and "|a key that is too long to be shown cut|" in stdout
    )


def test_wait_for_first_stops_remaining_query(spark, tmp_path, home):
    stream = FileStreamSource(spark, tmp_path, "requests").stream()
    first, second = (
        append_sink(stream, f"{home}/{name}", f"{home}/{name}_progress", every_s=1)
        for name in "ab"
    )
    first.stop()
    wait_for_first(first, second)
    assert not second.isActive
