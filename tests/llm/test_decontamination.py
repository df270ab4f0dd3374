"""Test phrase search against a brute-force scan of every document for every benchmark n-gram."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    assert_rows_equal,
    run_reference_sql,
    documents,
    lower,
    generate_overlapping_docs,
    prose,
)
from tests.support import assert_same_rows, get_physical_plan, values
from zonemetrics.llm import queries
from zonemetrics.llm.decontamination import find_contamination, keep_uncontaminated
from zonemetrics.llm.inverted_index import (
    build_postings,
    extract_terms,
    build_vocabulary,
)
from zonemetrics.operators import lookup
from zonemetrics.session import materialize


def make_benchmark_df(spark, items):
    return spark.createDataFrame(
        [(*item, "extra") for item in items],
        "item_id BIGINT, text STRING, terms STRING",
    )


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force(rows, items, ngram_size):
    phrases = [
        (item, item_terms[i : i + ngram_size])
        for item, text in items
        if (item_terms := terms(text))
        for i in range(max(len(item_terms) - ngram_size + 1, 1))
    ]
    for doc_id, text in rows:
        tokens = terms(text)
        matches = [
            (item, i, len(p))
            for item, p in phrases
            for i in range(len(tokens))
            if tokens[i : i + len(p)] == p
        ]
        hits = {
            position
            for _, start, length in matches
            for position in range(start, start + length)
        }
        yield doc_id, len(tokens), len(hits), sorted(
            {str(item) for item, *_ in matches if item is not None}
        ), bool(hits)


@pytest.mark.parametrize("broadcast_bytes", [lookup.MAX_BROADCAST_BYTES, 0])
def test_matches_brute_force(spark, monkeypatch, assert_native, broadcast_bytes):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = generate_overlapping_docs(3, 60, 25)
    excerpts = [
        (n, "-".join(terms(rows[n][1])[2 : 2 + length]).title())
        for n, length in [(9, 14), (10, 10), (11, 3)]
    ]
    edge_cases = [
        (12, "la " * 12),
        (12, "b a"),
        (None, "ONE!"),
        (13, None),
        (14, "..."),
        (15, "Ünï École"),
        (16, "ünï"),
    ]
    result_df = find_contamination(
        documents(spark, rows),
        make_benchmark_df(spark, excerpts + edge_cases + excerpts[:1]),
    )
    assert_rows_equal(
        result_df.drop("near_items"), list(brute_force(rows, excerpts + edge_cases, 10))
    )
    assert_native(result_df)


def test_near_matches_are_reported_but_not_dropped(spark):
    item = "w0 w1 w2 w3 w4 w5 w6 w7 w8 w9"
    long_text = " ".join(prose(random.Random(0), 100_000))
    texts = [
        f"{long_text} {item.upper()}",
        item.replace("w4 ", "w4 two more "),
        item.replace("w4 w5", "w5 w4"),
        item.replace("w4 ", "w4 three whole words "),
        item.replace(" w9", ""),
    ]
    docs = documents(spark, list(enumerate(texts)))
    benchmark_df = make_benchmark_df(spark, [(1, item)])
    result_df = find_contamination(docs, benchmark_df).select(
        "doc_id", "n_hit", "near_items"
    )
    assert_rows_equal(
        result_df, [(0, 10, []), (1, 0, ["1"]), (2, 0, ["1"]), (3, 0, []), (4, 0, [])]
    )
    clean_df = keep_uncontaminated(docs, benchmark_df)
    assert clean_df.dtypes == docs.dtypes and values(clean_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_terms_split_only_on_ascii_controls_spaces_and_punctuation(spark):
    # Synthetic texts: each code point between two letters, plus rows with no terms.
    code_points = [*range(0x180), 0x2003, 0x2028, 0x212A, 0x3000, 0xFFFD, 0x1F600]
    rows = [
        *((code, f"A{chr(code)}b") for code in code_points),
        (-1, None),
        (-2, ""),
        (-3, " .\n"),
        (-3, " .\n"),
    ]
    terms_df = documents(spark, rows).select(
        "doc_id", extract_terms(col("text")).alias("terms")
    )
    assert_rows_equal(
        terms_df,
        [(doc_id, None if text is None else terms(text)) for doc_id, text in rows],
    )


def test_tokenization_regexes_avoid_character_ranges(spark):
    docs = documents(spark, [(1, "some words")]).repartition(2)
    for df in (
        build_postings(docs),
        find_contamination(docs, make_benchmark_df(spark, [(1, "words")])),
    ):
        char_classes = re.findall(r"\[\^(.*?)\]", get_physical_plan(df))
        assert char_classes and not any(
            "-" in char_class for char_class in char_classes
        )


def test_postings_encode_vocabulary_terms_as_ids(spark):
    vocabulary_df = materialize(
        build_vocabulary(
            spark.createDataFrame([(["a", "b", "a"],)], "terms ARRAY<STRING>")
        )
    )
    term_ids = dict(values(vocabulary_df, "term", "number"))
    postings_df = build_postings(
        documents(spark, [(1, "B x a b"), (None, None), (2, "")]), vocabulary_df
    )
    assert term_ids["a"] != term_ids["b"]
    assert values(postings_df, "position", "term") == [
        (0, term_ids["b"]),
        (2, term_ids["a"]),
        (3, term_ids["b"]),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        documents(spark, [(1, "some words")]), make_benchmark_df(spark, [])
    )
    assert_rows_equal(result_df, [(1, 2, 0, [], False, [])])


def test_query_matches_reference_sql(spark, sample_dir):
    exact_matches_df = queries.decontamination(spark, sample_dir).drop("n_near_items")
    assert_same_rows(exact_matches_df, run_reference_sql("decontamination", sample_dir))
