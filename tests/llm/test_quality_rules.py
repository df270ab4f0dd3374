"""Test quality metrics against a pure-Python reference, and check the adaptive per-group thresholds."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    assert_rows_equal,
    documents,
    generate_overlapping_docs,
    prose,
    split,
)
from tests.support import read_input_rows, records, values
from zonemetrics.llm import quantile_sketch, queries
from zonemetrics.llm.quality_rules import evaluate_quality, filter_by_quality_rules


def compute_expected_metrics(doc_id, text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_metrics_match_reference(spark, assert_native):
    words = prose(random.Random(0), 100_000)
    texts = [
        words[:19],
        words[:20],
        words[:51] + words[:9],
        words[:50] + words[:9],
        words + words[:8],
        ["#*$%&|<>@"],
    ]
    rows = generate_overlapping_docs(1, 60, 12) + [
        (n, " ".join(text)) for n, text in enumerate(texts)
    ]
    rows += [(1, "a\n\n \na\na\r\n\n \na")]
    quality_df = evaluate_quality(documents(spark, rows))
    assert_rows_equal(
        quality_df.drop("kept", "broken_rules"),
        [compute_expected_metrics(*row) for row in rows],
    )
    assert quality_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()
    assert_native(quality_df)


def test_thresholds_are_per_source_and_small_groups_fall_back_to_language(spark):
    rng = random.Random(0)

    def make_text(has_symbols):
        return " ".join(word + "*" * has_symbols for word in prose(rng, 60))

    baseline_rows = [
        (0, make_text(lang == "code"), lang, source)
        for lang, source in [("en", None), ("code", "git")] * 60
    ]
    cases = [
        (1, "en", None),
        (2, "code", "git"),
        (3, "en", "tiny"),
        (4, "code", "tiny"),
    ]
    docs = documents(
        spark,
        baseline_rows
        + [(n, make_text(True), lang, source) for n, lang, source in cases],
    )
    filtered_df = filter_by_quality_rules(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert values(filtered_df, "doc_id") == [(0,)] * 120 + [(2,), (4,)]


def test_group_thresholds_reject_mild_corruption_and_tolerate_random_variation(spark):
    rng = random.Random(0)

    def make_text(n_words, n_corrupted=0, corrupt_fn=None):
        return " ".join(
            corrupt_fn(word) if n < n_corrupted else word
            for n, word in enumerate(prose(rng, n_words))
        )

    # The corrupted texts are synthetic.
    cases = [
        (make_text(400, 36, lambda word: word + "#"), "even", ["symbols"]),
        (make_text(400, 60, str.upper), "even", ["capitals"]),
        (make_text(400, 40, lambda word: f"{word} {word}"), "even", ["stutter"]),
        (make_text(400, 400, lambda word: word + "xy"), "even", ["word_length"]),
        (
            make_text(400, 60, lambda word: word + "\nmore\n"),
            "even",
            ["duplicate_lines"],
        ),
        (make_text(400, 60, str.upper), "varied", []),
        (make_text(25, 2, str.upper), "even", []),
        (make_text(5000, 20, lambda word: word + "%"), "even", []),
    ]
    baseline_rows = [(0, make_text(400), "en", "even") for _ in range(60)]
    baseline_rows += [
        (0, make_text(400, n // 2, str.upper), "en", "varied") for n in range(60)
    ]
    docs = documents(
        spark,
        baseline_rows
        + [(n, text, "en", source) for n, (text, source, _) in enumerate(cases, 1)],
    )
    quality_df = evaluate_quality(docs).select("doc_id", "broken_rules")
    assert_rows_equal(
        quality_df,
        [(0, [])] * 120
        + [(n, violations) for n, (*_, violations) in enumerate(cases, 1)],
    )


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    samples = np.append(np.zeros(600), np.random.default_rng(0).lognormal(0, 3, 2400))
    df = spark.createDataFrame(
        [("all", n % 7, float(x)) for n, x in enumerate(samples)],
        ["whole", "part", "x"],
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(df, ["whole", "part"], col("x")), ["whole"]
    )
    [(_, n, *actual)] = values(
        quantile_sketch.quantiles(merged_df, ["whole"], low=0.1, middle=0.5, high=0.99)
    )
    expected = np.quantile(samples, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert n == 3000 and actual == pytest.approx(
        expected, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_query_rejects_low_quality_and_keeps_clean_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(sample_dir, "labels")
    }
    results = records(
        queries.quality_rules(spark, sample_dir).filter("NOT base_failed")
    )
    assert (
        np.mean(
            [
                row["kept"] == labels[row["doc_id"]]
                for row in results
                if row["doc_id"] in labels
            ]
        )
        >= 0.99
    )
