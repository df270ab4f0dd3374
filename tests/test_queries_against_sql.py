"""Check that queries return the same rows as their reference SQL statements."""

import pytest

from tests.support import assert_same_rows, run_sql
from zonemetrics.operators import lookup
from zonemetrics.plans.catalog import get_named_queries, load_sql_statements
from zonemetrics.session import overridden

QUERIES = get_named_queries()
STATEMENTS = load_sql_statements()

SPLITTING_QUERIES = [
    "answer_requests",
    "classify_freshness",
    "eviction_lifetimes",
    "key_hit_rates",
    "match_responses",
    "minimum_refreshes",
    "miss_causes",
    "pending_timers",
    "result_change_rate",
    "store_occupancy",
    "wrong_hit_audit",
]


@pytest.mark.parametrize("name", SPLITTING_QUERIES)
def test_query_matches_sql_when_large_groups_are_split(
    spark, name, awkward_dir, tiny_slices
):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql(STATEMENTS[name], awkward_dir)
    )


@pytest.mark.parametrize("name", ["answer_requests", "window_response_latency"])
def test_query_matches_sql_when_broadcast_is_disabled(
    spark, name, awkward_dir, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            QUERIES[name](spark, awkward_dir), run_sql(STATEMENTS[name], awkward_dir)
        )
