"""Test partitioning a corpus into shards."""

from collections import Counter

import pytest

from tests.llm.corpora import assert_rows_equal, documents, generate_overlapping_docs
from zonemetrics.llm import shards
from zonemetrics.llm.shards import MESSAGE_SCHEMA, ShardedCorpus


def read_shard_rows(spark, corpus):
    def select_columns(shard, messages):
        return shard.rows.select(["doc_id", "text", "copies"])

    return corpus.deliver(
        spark.createDataFrame([], MESSAGE_SCHEMA),
        select_columns,
        "doc_id BIGINT, text STRING, copies BIGINT",
    )


def count_copies(rows):
    return [(*row, copies) for row, copies in Counter(rows).items()]


@pytest.mark.parametrize("hot_row", [(5, "the same row again"), (None, None)])
def test_hot_row_is_aggregated_before_sharding(spark, monkeypatch, hot_row):
    row_counts = []
    original_deal = ShardedCorpus._deal

    def deal_spy(corpus, df):
        row_counts.append(df.count())
        return original_deal(corpus, df)

    monkeypatch.setattr(ShardedCorpus, "_deal", deal_spy)
    other_rows = generate_overlapping_docs(0, 40, 20)
    rows = other_rows + [hot_row] * 5000
    corpus = ShardedCorpus(documents(spark, rows), shard_bytes=50_000)
    assert row_counts[0] <= len(other_rows) + 1
    assert_rows_equal(read_shard_rows(spark, corpus), count_copies(rows))


def test_task_can_process_multiple_shards(spark, monkeypatch):
    monkeypatch.setattr(shards, "_MOST_TASKS", 3)
    rows = generate_overlapping_docs(1, 40, 20)
    result_df = read_shard_rows(
        spark, ShardedCorpus(documents(spark, rows), shard_bytes=1000)
    )
    assert_rows_equal(result_df, count_copies(rows))
    assert result_df.rdd.getNumPartitions() == 3
