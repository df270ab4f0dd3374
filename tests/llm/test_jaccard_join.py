"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_rows_equal,
    run_reference_sql,
    documents,
    lower,
    generate_overlapping_docs,
    prose,
    split,
)
from tests.support import assert_same_rows, values
from zonemetrics.llm import jaccard_join, queries
from zonemetrics.llm.clans import LARGE_GROUP_SIZE
from zonemetrics.llm.jaccard_join import (
    find_similar_documents,
    deduplicate_similar_documents,
)
from zonemetrics.llm.set_filters import SetTable, JaccardThreshold


def is_similar(left, right, threshold):
    return bool(left) and Fraction(len(left & right), len(left | right)) >= Fraction(
        str(threshold)
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.sampled_from([0.3, 0.75, 1]),
)
def test_set_filters_return_each_similar_pair_exactly_once(sets, threshold):
    sets.sort(key=len)
    sizes = np.array([len(tokens) for tokens in sets])
    table = SetTable(
        sizes,
        sizes,
        np.concatenate([sorted(tokens) for tokens in sets]),
        JaccardThreshold(threshold),
    )
    pairs = [
        (probe, match)
        for probe, matches in table.links(np.arange(len(sets)))
        for match in matches
    ]
    assert pairs == [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if is_similar(sets[i], sets[j], threshold)
    ]


def brute_force(rows, threshold, width):
    texts = [split(lower(text)) for _, text in rows]
    sets = [
        {
            tuple(text[i : i + width])
            for i in range(max(len(text) - width + 1, bool(text)))
        }
        for text in texts
    ]
    neighbors = [
        [j for j, b in enumerate(sets) if i != j and is_similar(a, b, threshold)]
        for i, a in enumerate(sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        component = [i]
        for node in component:
            component += set(neighbors[node]).difference(component)
        min_id = min(
            (rows[node][0] for node in component if rows[node][0] is not None),
            default=None,
        )
        yield doc_id, len(sets[i]), min_id, len(neighbors[i])


@pytest.mark.parametrize(
    ("similarity", "width", "shard_bytes"), [(0.75, 5, 4000), (0.5, 2, 10**6)]
)
def test_matches_brute_force_with_single_and_multiple_tiles(
    spark, similarity, width, shard_bytes
):
    rng = random.Random(0)
    base_words = prose(rng, 60)
    near_duplicates = [
        (2000 + n, " ".join([*base_words[:n], "Edit", *base_words[n + 1 :]]))
        for n in range(60)
    ]
    rows = (
        generate_overlapping_docs(width, 150, 20)
        + near_duplicates
        + [(3000, "One"), (3001, "one two"), (3002, "ÜNÏ")]
    )
    result_df = find_similar_documents(
        documents(spark, rows), similarity, width, shard_bytes
    )
    assert_rows_equal(result_df, list(brute_force(rows, similarity, width)))


def test_dedup_keeps_lowest_id_per_cluster_and_one_row_per_duplicate(spark):
    words = prose(random.Random(1), 100_000)

    def make_text(start, n_shingles):
        return " ".join(words[start : start + n_shingles + 4])

    transitive_matches = [
        (3, make_text(0, 7)),
        (2, make_text(1, 7)),
        (1, make_text(2, 7)),
    ]
    below_threshold = [(4, make_text(100, 100)), (5, make_text(100, 74))]
    long_rows = [(7, make_text(1000, 90_000)), (None, make_text(1500, 90_000))]
    duplicates = [
        (8, "same row", "de"),
        (8, "same row", "en"),
        (9, None),
        (9, None),
        (10, ""),
    ]
    docs = documents(
        spark, transitive_matches + below_threshold + long_rows + duplicates
    )
    deduped_df = deduplicate_similar_documents(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert values(deduped_df, "doc_id") == [
        (1,),
        (4,),
        (5,),
        (7,),
        (8,),
        (9,),
        (9,),
        (10,),
    ]


def apply_random_edits(rng, words, n_edits):
    edited_words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        edited_words[position] = f"edit{rng.getrandbits(40)}"
    return edited_words


@pytest.mark.parametrize("shard_bytes", [20_000, 10**6])
def test_dedup_matches_brute_force_with_large_clusters(spark, shard_bytes):
    """Cover two large clusters bridged by one text, a third without its original, excerpts, and a chain of edits."""
    rng = random.Random(shard_bytes)
    words = prose(rng, 130)
    omitted_original = prose(rng, 100)
    texts = [words[:100], words[10:110], words[20:120], words[:60], words[30:90]]
    for original in (texts[0], texts[2], omitted_original):
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 4))
            for _ in range(3 * LARGE_GROUP_SIZE)
        ]
    for _ in range(20):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    deduped_df = deduplicate_similar_documents(
        documents(spark, rows), shard_bytes=shard_bytes
    )
    assert values(deduped_df, "doc_id") == sorted(
        {(min_id,) for _, _, min_id, _ in brute_force(rows, 0.75, 5)}
    )


def test_dedup_limits_replication_of_near_duplicates_across_tiles(spark, monkeypatch):
    rng = random.Random(2)
    row_counts = []
    original_verified = jaccard_join._verified

    def verified_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_verified(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verified_spy)
    original = prose(rng, 100)
    texts = [apply_random_edits(rng, original, 1) for _ in range(2000)] + [
        original[:50],
        original[50:],
    ]
    deduped_df = deduplicate_similar_documents(
        documents(spark, list(enumerate(map(" ".join, texts)))), shard_bytes=50_000
    )
    assert values(deduped_df, "doc_id") == [(0,), (2000,), (2001,)]
    assert 0 < sum(row_counts) <= len(texts) + 100


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.jaccard_join(spark, sample_dir),
        run_reference_sql("jaccard_join", sample_dir),
    )
