"""Check substring deduplication against a brute-force index of all token windows."""

import math
import random

import pytest

from tests.llm.corpora import (
    assert_rows_equal,
    run_reference_sql,
    documents,
    generate_overlapping_docs,
    prose,
    runs,
    split,
)
from tests.support import assert_same_rows, get_physical_plan, records
from zonemetrics.llm import queries
from zonemetrics.llm.columns import words
from zonemetrics.llm.substring_dedup import remove_repeated_passages


def brute_force(rows, window):
    docs = [
        (math.inf if doc_id is None else doc_id, doc_id, split(text))
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, _, tokens in sorted(docs, key=lambda row: row[0]):
        for start in range(len(tokens) - window + 1):
            first_seen.setdefault(tuple(tokens[start : start + window]), sort_key)
    for sort_key, doc_id, tokens in docs:
        mask = [False] * len(tokens)
        for start in range(len(tokens) - window + 1):
            if first_seen[tuple(tokens[start : start + window])] < sort_key:
                mask[start : start + window] = [True] * window
        yield doc_id, [
            word for word, is_duplicate in zip(tokens, mask) if not is_duplicate
        ], len(tokens), sum(mask), runs(mask)


@pytest.mark.parametrize("window", [1, 7, 50])
def test_matches_brute_force(spark, window):
    rows = generate_overlapping_docs(window, 150, 2 * window + 5)
    deduped_df = remove_repeated_passages(
        documents(spark, rows), window, shard_bytes=20_000
    )
    assert_rows_equal(
        deduped_df.withColumn("text", words(deduped_df["text"])),
        list(brute_force(rows, window)),
    )


def test_removes_50_word_but_not_49_word_matches_at_any_alignment_in_long_text(spark):
    original = prose(random.Random(0), 200_000)
    quotes = [
        " ".join(original[3001 * n : 3001 * n + 49 + n % 2]) for n in range(1, 61)
    ]
    rows = [
        (0, " ".join(original)),
        *((n, f"A{n}\n{quote}\nB{n}\tC") for n, quote in enumerate(quotes, 1)),
    ]
    expected = [(n, f"A{n}\nB{n}\tC" if n % 2 else text) for n, text in rows]
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_query_matches_reference_sql_and_scans_input_once(spark, sample_dir):
    result_df = queries.substring_dedup(spark, sample_dir)
    assert_same_rows(result_df, run_reference_sql("substring_dedup", sample_dir))
    assert (
        records(result_df)
        and get_physical_plan(result_df)
        .split("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )
