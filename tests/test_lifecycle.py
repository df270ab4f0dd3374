"""Test cache freshness, timeouts and window metrics on logs small enough to verify by hand."""

import pytest
from pyspark.sql.functions import lit

from tests.made_up import at, epoch
from tests.support import make_input_df, records, values
from zonemetrics.operators import lifecycle
from zonemetrics.operators.timers import pending_timers
from zonemetrics.operators.windows import sliding_metrics


def sends(spark, *starts: tuple[str, float]):
    return make_input_df(
        spark,
        "work_items",
        [dict(cache_key=key, started_at=at(offset_s)) for key, offset_s in starts],
    )


def responses(spark, *arrivals: tuple[str, float]):
    return make_input_df(
        spark,
        "responses",
        [dict(cache_key=key, ts=at(offset_s)) for key, offset_s in arrivals],
    )


@pytest.fixture(scope="module")
def logs(spark):
    return (
        sends(spark, ("a", 0), ("b", 0), ("b", 3), ("c", 0), ("d", 0), ("e", 0)),
        responses(spark, ("a", 0.5), ("b", 7), ("c", 5), ("d", 20)),
    )


def test_each_send_matches_next_response_for_its_key(logs):
    wait_times = values(lifecycle.match_responses(*logs), "record_id", "wait_s")
    assert wait_times == list(enumerate([0.5, 7, 4, 5, 20, None]))


def test_timeout_takes_precedence_on_tie_and_final_timeout_does_not_resend(logs):
    attempts = values(lifecycle.retry_events(*logs), "cache_key", "attempt", "resent")
    assert attempts == [
        ("b", 1, True),
        ("c", 1, True),
        *((key, n, n < 3) for key in "de" for n in (1, 2, 3)),
    ]


def test_dead_letters_follow_retry_policy(logs):
    dead_letters = values(
        lifecycle.dead_letters(*logs), "cache_key", "dead_at", "retry_count"
    )
    assert dead_letters == [("d", at(15), 3), ("e", at(15), 3)]
    no_retries_df = lifecycle.dead_letters(*logs, timeout_s=5, max_retries=0)
    assert values(no_retries_df, "cache_key", "retry_count") == [
        (key, 1) for key in "bcde"
    ]


def test_response_after_dead_letter_reports_no_retries(logs):
    retries_df = lifecycle.response_retries(*reversed(logs))
    assert values(retries_df, "cache_key", "retry_count") == [
        ("a", 0),
        ("b", 1),
        ("c", 1),
        ("d", 0),
    ]


def test_cache_hit_does_not_extend_ttl(spark):
    requests_df = responses(
        spark, *[("a", offset_s) for offset_s in (0.2, 0.5, 30, 60.4, 60.5)], (None, 1)
    )
    responses_df = responses(spark, ("a", 0.5), (None, 0))
    for classify in (lifecycle.classify_freshness, lifecycle.with_status):
        statuses = values(classify(requests_df, responses_df), "record_id", "status")
        assert statuses == list(enumerate(["miss", "hit", "hit", "hit", "miss", "bad"]))


def test_cache_holds_latest_unexpired_result(spark):
    responses_df = responses(spark, ("a", 10), ("a", 20), ("a", 61), ("b", 0), ("", 30))
    latest_df = lifecycle.latest_results(responses_df, lit(at(60)))
    assert values(latest_df, "cache_key", "record_id", "expires_at") == [
        ("a", 1, at(80))
    ]
    snapshots_df = lifecycle.result_snapshots(
        responses_df.filter("cache_key = 'b'"), every_s=20
    )
    assert values(snapshots_df, "as_of") == [(at(0),), (at(20),), (at(40),)]


def test_timer_restarts_after_dead_letter_or_response(spark):
    sends_df = sends(
        spark, *[("a", offset_s) for offset_s in (0, 14.9, 15, 16, 21, 21, 22)]
    )
    timers_df = pending_timers(sends_df, responses(spark, ("a", 21)))
    assert values(
        timers_df, "record_id", "closed_at", "outcome", "waiting", "retries"
    ) == [
        (0, at(15), "dead", 2, 3),
        (2, at(21), "answered", 2, 1),
        (4, at(21), "answered", 1, 0),
        (5, at(21), "answered", 1, 0),
        (6, at(37), "dead", 1, 3),
    ]


def test_sliding_and_tumbling_window_metrics(spark):
    log = [
        (0, "miss", 0, 0),
        (1, "response", 0.5, 0),
        (10, "hit", 0, 0),
        (29.9, "hit", 0, 0),
        (30, "retry", 0, 3),
        (31, "dlq", 0, 3),
        (45, "bad", 0, 0),
        (59, "eviction", 0, 0),
        (60, "response", 2.0, 0),
    ]
    rows = [
        dict(epoch_s=epoch(offset_s), kind=kind, latency=latency, retry_count=n)
        for offset_s, kind, latency, n in log
    ]
    events_df = make_input_df(spark, "metric_events", [*rows, dict(kind="hit")])
    assert values(sliding_metrics(events_df)) == [
        (
            at(-30),
            at(30),
            4,
            2,
            1,
            0,
            0,
            1,
            0,
            0.125,
            0,
            0.5,
            0.5,
            0,
            0,
            2 / 3,
            1 / 3,
            0,
            0,
        ),
        (
            at(0),
            at(60),
            8,
            2,
            1,
            1,
            1,
            1,
            1,
            0.0625,
            0,
            0.5,
            0.5,
            0.75,
            3,
            2 / 3,
            1 / 3,
            0.125,
            0.125,
        ),
        (at(30), at(90), 5, 0, 0, 1, 1, 1, 1, 0.4, 0, 2, 2, 1.2, 3, 0, 0, 0.2, 0.2),
        (at(60), at(120), 1, 0, 0, 0, 0, 1, 0, 2, 2, 2, 2, 0, 0, 0, 0, 0, 0),
    ]
    [tumbling] = records(
        sliding_metrics(events_df, size_s=300, slide_s=300, responses_only=True)
    )
    assert (
        tumbling["throughput"],
        tumbling["avg_latency"],
        tumbling["p50_latency"],
    ) == (9, 1.25, 0.5)
