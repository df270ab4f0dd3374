"""Test prefix doubling against a naive sort, and line deduplication against a comparison of all suffix pairs."""

import os
import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    prose,
    runs,
    split,
)
from tests.support import values
from zonemetrics.llm import queries
from zonemetrics.llm.line_dedup import keep_first_line_runs, remove_repeated_lines
from zonemetrics.llm.prefix_doubling import build_suffix_array
from zonemetrics.llm.scratch import Scratch
from zonemetrics.session import overridden
from zonemetrics.sources.tables import table_path


@pytest.mark.parametrize("first_depth", [1, 8])
def test_suffix_array_and_lcp_match_naive_sort_across_partitions(spark, first_depth):
    rng = random.Random(0)
    arrays = [
        tuple(rng.choices([-7, 0, 3], k=rng.randint(1, 12))) for _ in range(30)
    ] + [(3,) * 11, (3,) * 14]
    sequences_df = spark.createDataFrame(
        list(enumerate(map(list, arrays))), "sequence BIGINT, symbols ARRAY<BIGINT>"
    )
    with overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), Scratch(spark, "test") as scratch:
        result = build_suffix_array(scratch, sequences_df, first_depth)
        actual = {
            (rank, arrays[n][offset:])
            for rank, n, offset in values(result.suffixes, "rank", "sequence", "offset")
        }
        lcp_array = [lcp for _, lcp in values(result.ranks)]
    expected = sorted(
        {array[offset:] for array in arrays for offset in range(len(array))}
    )
    assert [suffix for _, suffix in sorted(actual)] == expected
    assert lcp_array == [
        len(os.path.commonprefix([prev, curr]))
        for prev, curr in zip([(), *expected], expected)
    ]


def brute_force(rows, min_lines):
    unique_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    lines = {row: row[1].split("\n") if row[1] else [] for row in unique_rows}
    nonblank_indices = {
        row: [n for n, line in enumerate(lines[row]) if split(line)]
        for row in unique_rows
    }
    suffixes = [
        (row, start, [lines[row][n] for n in nonblank_indices[row][start:]])
        for row in unique_rows
        for start in range(len(nonblank_indices[row]))
    ]
    removed = {row: [False] * len(nonblank_indices[row]) for row in unique_rows}
    max_lcp = dict.fromkeys(unique_rows, 0)
    for i, (row, start, suffix) in enumerate(suffixes):
        for j, (_, _, other_suffix) in enumerate(suffixes):
            if (
                i != j
                and (lcp := len(os.path.commonprefix([suffix, other_suffix])))
                >= min_lines
            ):
                max_lcp[row] = max(max_lcp[row], lcp)
                if j < i:
                    removed[row][start : start + lcp] = [True] * lcp
    for row in rows:
        indices = nonblank_indices[row]
        spans = [
            {"start": indices[run["start"]], "end": indices[run["end"] - 1] + 1}
            for run in runs(removed[row])
        ]
        retained = [
            line
            for n, line in enumerate(lines[row])
            if not any(run["start"] <= n < run["end"] for run in spans)
        ]
        yield row[0], row[1] and "\n".join(retained), len(lines[row]), len(
            lines[row]
        ) - len(retained), spans, max_lcp[row]


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_matches_brute_force(spark, min_lines, assert_native):
    rng = random.Random(min_lines)
    texts = [
        "\n".join(
            rng.choice(["a", "b b", "c", "a ", "A", "", " \r", f"{n}.{i}"])
            for i in range(rng.randint(1, 14))
        )
        for n in range(50)
    ]
    rows = [
        *enumerate(texts + texts[:4] + ["x\n" * 19]),
        (3, texts[3]),
        (None, texts[9]),
        *EDGE_CASE_ROWS[1:],
    ]
    result_df = remove_repeated_lines(documents(spark, rows), min_lines)
    assert_rows_equal(result_df, list(brute_force(rows, min_lines)))
    assert_native(result_df)


def test_dedup_removes_lines_drops_emptied_documents_and_breaks_id_ties(spark):
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    rows = [
        (1, long_text, "en", "web", 0),
        (2, "line 7\nline 8\n", "en", "web", 14),
        (3, "é\nline 49998\n\nline 49999\nline 5", None, None, 31),
        (4, "", "en", "web", 0),
        (5, "p\nq\n", "en", "web", 4),
        (5, "\np\nq", "en", "web", 4),
    ]
    docs = documents(spark, rows)
    deduped_df = keep_first_line_runs(docs)
    assert deduped_df.dtypes == docs.dtypes
    *unique_id_rows, tied_id_row = values(
        deduped_df, "doc_id", "text", "lang", "source", "n_chars"
    )
    assert (
        unique_id_rows == [rows[0], (3, "é", None, None, 1), rows[3]]
        and tied_id_row in rows[4:]
    )


def test_query_and_stage_remove_isolated_duplicate_lines(spark, tmp_path):
    # The passage and the license line are synthetic.
    passage = " ".join(prose(random.Random(0), 60))
    license_line = "Free to share."
    first_text = f"one\n{passage}\ntwo\n{license_line}"
    rows = [
        (1, first_text),
        (2, f"three\n{passage}\nfour"),
        (3, f"five\n{license_line}\nsix"),
        (4, passage),
    ]
    docs = documents(spark, rows)
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    expected = [(1, first_text), (2, "three\nfour"), (3, "five\nsix")]
    assert values(queries.line_dedup(spark, str(tmp_path)), "doc_id", "text") == [
        *expected,
        (4, ""),
    ]
    assert (
        values(
            corpus_pipeline.deduplicate_lines(spark, docs, str(tmp_path)),
            "doc_id",
            "text",
        )
        == expected
    )
