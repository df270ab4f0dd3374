"""Tests for output folders, result tables and the batch jobs that write them."""

import json
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from tests.made_up import at, epoch
from tests.support import (
    assert_same_rows,
    make_input_df,
    messages,
    read_payloads,
    get_physical_plan,
    records,
    run_sql,
    values,
)
from zonemetrics.jobs import feature_tables, metric_tables, work_topics
from zonemetrics.operators.answers import answer_requests
from zonemetrics.plans.catalog import load_sql_statements
from zonemetrics.plans.intake import queries as intake
from zonemetrics.session import (
    SHARED_DIR_SETTING,
    TASK_ROWS_SETTING,
    materialize,
    overridden,
    new_run_dir,
    get_shared_dir,
)
from zonemetrics.sources import results
from zonemetrics.sources.folders import Folder
from zonemetrics.sources.results import ResultTable
from zonemetrics.sources.tables import read_table, read_tables
from zonemetrics.sources.topics import open_folder_topics

KEY_VALUE_SCHEMA = "key STRING, value INT"


def test_append_skips_duplicate_labels_and_empty_batches(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for label, size in [("a", 2), ("a", 5), ("b", 0), ("c", 1)]:
        folder.append(spark.range(size), label)
    assert values(folder.read("id BIGINT")) == [(0,), (0,), (1,)]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["batch=a", "batch=c"]


def test_upserts_replace_by_key_across_snapshots_and_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(results, "UPDATES_PER_SNAPSHOT", 2)
    ResultTable(spark, str(tmp_path)).replace(
        spark.createDataFrame([("old", 0)], KEY_VALUE_SCHEMA)
    )
    [initial_snapshot] = tmp_path.iterdir()
    table = ResultTable(spark, str(tmp_path))
    expected = {"old": 0}
    for step in range(8):
        updates = {None: step, f"k{step % 3}": step}
        table.upsert(
            spark.createDataFrame(list(updates.items()), KEY_VALUE_SCHEMA),
            ("key",),
            f"step{step}",
        )
        table.upsert(
            spark.createDataFrame([("repeat", -1)], KEY_VALUE_SCHEMA),
            ("key",),
            f"step{step}",
        )
        expected |= updates
        assert sorted(values(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(list(tmp_path.iterdir())) < 9
    assert initial_snapshot.exists() and str(initial_snapshot) in table.superseded()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path)).replace(spark.range(2))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(9).select(
                when(col("id") < 8, 1).otherwise(raise_error("disk on fire"))
            )
        )
    assert values(table.read()) == [(0,), (1,)]


def test_intermediate_results_use_shared_dir(spark):
    assert new_run_dir(spark, "job").startswith(
        spark.conf.get(SHARED_DIR_SETTING, None) or get_shared_dir(spark)
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_read_zone_returns_matching_rows_with_partition_pruning(
    spark, awkward_dir, tmp_path
):
    features_df = read_table(spark, awkward_dir, "features")
    for _ in range(2):
        assert_same_rows(
            feature_tables.publish_features(features_df, str(tmp_path)), features_df
        )
    for zone in ("AV-01", "av-01", "", None):
        zone_df = feature_tables.read_zone(spark, str(tmp_path), zone)
        assert_same_rows(zone_df, features_df.filter(col("zone_id").eqNullSafe(zone)))
        assert "PartitionFilters: [isnotnull(zone_bucket" in get_physical_plan(zone_df)


def test_backfill_overwrites_only_affected_windows(spark, tmp_path):
    def backfill(*seconds):
        events_df = make_input_df(
            spark, "metric_events", [dict(epoch_s=epoch(second)) for second in seconds]
        )
        return values(
            metric_tables.backfill_windows(events_df, str(tmp_path), 60, 60),
            "window_start",
            "throughput",
        )

    assert backfill(0, 60) == backfill(0, 60) == [(at(0), 1), (at(60), 1)]
    assert backfill(60, 61, 120) == [(at(0), 1), (at(60), 2), (at(120), 1)]


def test_incremental_load_resumes_and_is_idempotent(spark, awkward_dir, tmp_path):
    events_df = read_table(spark, awkward_dir, "metric_events")
    partial_df = metric_tables.load_minute_metrics(
        events_df, str(tmp_path), until=at(60)
    )
    assert (
        partial_df.agg(F.sum("events")).first()[0]
        == events_df.filter(col("ts") < at(0)).dropna(subset="epoch_s").count()
    )
    for _ in range(2):
        loaded_df = metric_tables.load_minute_metrics(events_df, str(tmp_path))
        assert_same_rows(
            loaded_df, run_sql(load_sql_statements()["merge_late_metrics"], awkward_dir)
        )


def test_incremental_load_reprocesses_block_with_new_rows(spark, tmp_path):
    archive = [
        dict(ts=at(arrival), epoch_s=epoch(0), kind="hit")
        for arrival in (1, 2, 3, 3 * 3600)
    ]
    for size, loads in [(2, 1), (3, 1), (3, 1), (4, 2)]:
        loaded_df = metric_tables.load_minute_metrics(
            make_input_df(spark, "metric_events", archive[:size]), str(tmp_path)
        )
        assert values(loaded_df, "events", "hits", "loads") == [(size, size, loads)]


def test_compaction_deduplicates_and_partitions_by_hour(spark, awkward_dir, tmp_path):
    events_df = read_table(spark, awkward_dir, "metric_events")
    metric_tables.compact_archive(events_df, str(tmp_path))
    table = ResultTable(spark, str(tmp_path))
    rerun_report_df = metric_tables.compact_archive(
        table.read().drop("event_hour"), str(tmp_path)
    )
    assert set(values(rerun_report_df, "rows_dropped")) == {(0,)}
    assert_same_rows(table.read().drop("event_hour"), events_df.distinct())
    assert f"event_hour={epoch(0):.0f}" in {
        Path(file).parent.name for file in table.read().inputFiles()
    }


def test_compaction_shuffles_events_once(spark, awkward_dir, tmp_path, monkeypatch):
    plans, write_part = [], Folder.write_part

    def write_part_spy(folder, df, *args):
        plans.append(get_physical_plan(df))
        write_part(folder, df, *args)

    monkeypatch.setattr(Folder, "write_part", write_part_spy)
    metric_tables.compact_archive(
        read_table(spark, awkward_dir, "metric_events"), str(tmp_path)
    )
    assert [len(re.findall(r"\(\d+\) Exchange", plan)) for plan in plans] == [1]


def test_compaction_drops_only_exact_duplicates_and_keeps_null_event_times(
    spark, either_path, tmp_path
):
    hit = dict(record_id=1, epoch_s=epoch(5), kind="hit")
    null_time_row = dict(record_id=3, ts=at(9))
    distinct_rows = [
        hit,
        {**hit, "record_id": 2},
        {**hit, "record_id": None},
        {**hit, "kind": None},
        null_time_row,
    ]
    report_df = metric_tables.compact_archive(
        make_input_df(spark, "metric_events", distinct_rows * 2 + [hit] * 40),
        str(tmp_path),
    )
    assert values(report_df) == [(None, 2, 1, 1, at(9)), (at(0), 48, 4, 44, at(0))]
    written_df = ResultTable(spark, str(tmp_path)).read().drop("event_hour")
    assert_same_rows(written_df, make_input_df(spark, "metric_events", distinct_rows))


def test_compaction_splits_skewed_hour_across_tasks(spark, tmp_path):
    events_df = spark.range(40_000).selectExpr(
        "id DIV 2 AS record_id", "timestamp_seconds(7) AS ts", "7D AS epoch_s"
    )
    with overridden(spark, {TASK_ROWS_SETTING: "2000"}):
        report_df = metric_tables.compact_archive(materialize(events_df), str(tmp_path))
    assert values(report_df, "rows_read", "rows_kept") == [(40_000, 20_000)]
    rows_per_file_df = (
        ResultTable(spark, str(tmp_path)).read().groupBy("_metadata.file_path").count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 2000


def test_timeout_job_publishes_retries_dead_letter_and_events(spark, tmp_path):
    item = dict(cache_key="k", request=dict(request_id="first"), started_at=at(0))
    work_items_df = make_input_df(
        spark,
        "work_items",
        [item, {**item, "request": dict(request_id="second"), "started_at": at(1)}],
    )
    retries, dlq, metrics = topics = open_folder_topics(
        spark, str(tmp_path), "resends", "dead", "metrics"
    )
    for _ in range(2):
        work_topics.run_timeouts(
            work_items_df, make_input_df(spark, "responses", []), *topics, "night"
        )
    published = [
        [
            (m["request"]["request_id"], m["retry_count"], m["inicio"])
            for m in read_payloads(t)
        ]
        for t in (retries, dlq)
    ]
    assert published == [
        [("first", 1, epoch(0)), ("first", 2, epoch(0))],
        [("first", 3, epoch(0))],
    ]
    events = sorted(
        (event["timestamp"], event["tipo"], event["retry_count"])
        for event in read_payloads(metrics)
    )
    assert events == [
        (epoch(5), "retry", 1),
        (epoch(10), "retry", 2),
        (epoch(15), "dlq", 3),
        (epoch(15), "retry", 3),
    ]


def test_dead_letter_replay_publishes_each_item_once_after_failure(spark, tmp_path):
    def make_dead_letter(key: str) -> str:
        request = {"confidence_min": 1.0, "note": [key]}
        return json.dumps(
            {"key": key, "request": request, "retry_count": 3, "inicio": 5}
        )

    def fail(*_):
        raise OSError("broker away")

    target, rejects = open_folder_topics(spark, str(tmp_path), "work", "rejects")
    # The third message is intentionally truncated.
    backlog = [
        make_dead_letter("a"),
        make_dead_letter("a"),
        make_dead_letter("c")[:-9],
        make_dead_letter("b"),
    ]
    ledger_path = str(tmp_path / "ledger")
    with pytest.raises(OSError):
        work_topics.replay_dead_letters(
            messages(spark, *backlog[:3]),
            SimpleNamespace(publish=fail),
            rejects,
            ledger_path,
        )
    for _ in range(2):
        work_topics.replay_dead_letters(
            messages(spark, *backlog), target, rejects, ledger_path
        )
    items = sorted(read_payloads(target), key=lambda item: item["key"])
    assert [(item["request"], item["retry_count"]) for item in items] == [
        (json.loads(make_dead_letter(key))["request"], 0) for key in "ab"
    ]
    assert values(rejects.read(), "record_id", "payload") == [(2, backlog[2])]


def test_raw_and_parsed_requests_return_same_results(spark, data_dir):
    params_df = intake.request_params(spark, data_dir)
    valid_df = params_df.filter("valid").withColumnRenamed(
        "threshold", "confidence_min"
    )
    answered_df = answer_requests(
        valid_df, *read_tables(spark, data_dir, "features", "zones")
    )
    answers = dict(values(answered_df, "record_id", "result_json"))
    outcomes = records(intake.answer_request_messages(spark, data_dir))
    assert len(outcomes) == params_df.count()
    for outcome in outcomes:
        assert outcome["status"] == (
            "answered" if outcome["record_id"] in answers else "bad"
        )
        if outcome["status"] == "answered":
            assert json.loads(outcome["payload"])["resultado"] == json.loads(
                answers[outcome["record_id"]]
            )
