"""Check induced sorting against a naive sort, and byte-level deduplication against brute force."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_rows_equal,
    documents,
    generate_overlapping_docs,
    prose,
    runs,
)
from zonemetrics.llm.induced_sorting import permuted_lcp, suffix_array
from zonemetrics.llm.suffix_dedup import remove_repeated_bytes


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 5))
def test_suffix_array_and_lcp_match_brute_force(pattern, repeats):
    text = [*pattern * repeats, 0]
    suffixes = suffix_array(np.array(text, np.uint16))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    if pattern:
        predecessors, lcp = permuted_lcp(np.array(text, np.uint16), suffixes)
        assert predecessors[suffixes[1:]].tolist() == suffixes[:-1].tolist()
        assert lcp.tolist() == [
            len(os.path.commonprefix([text[i:], text[j:]]))
            for i, j in enumerate(predecessors)
        ]


def brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = [False] * len(text)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                mask[start : start + window] = [True] * window
        yield doc_id, bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        ), len(text), sum(mask), runs(mask)


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(400, 50_000), (40, 1500), (1, 50_000)]
)
def test_matches_brute_force_including_when_hot_anchors_are_split(
    spark, window, shard_bytes
):
    rng = random.Random(1)
    shared_text = " ".join(prose(rng, 12))
    skewed_rows = [
        (
            1000 + n,
            "".join(rng.choices("xy", k=9))
            + shared_text
            + "".join(rng.choices("xy", k=9)),
        )
        for n in range(80)
    ]
    rows = generate_overlapping_docs(window, 40, window // 4 + 2) + skewed_rows
    deduped_df = remove_repeated_bytes(documents(spark, rows), window, shard_bytes)
    assert_rows_equal(deduped_df.drop("text"), list(brute_force(rows, window)))


def test_handles_boundaries_overlaps_split_utf8_characters_and_long_text(spark):
    rng = random.Random(2)
    long_text, split_text, shared_prefix = (
        rng.randbytes(size).hex() for size in (300_000, 200, 200)
    )
    cases = [
        (long_text, long_text[:65_300] + long_text[65_700:]),
        (f"<{long_text[65_300:65_700]}>", "<>"),
        (f"<{long_text[9000:9399]}>", f"<{long_text[9000:9399]}>"),
        ("z" * 401, ""),
        ("y" * 400, "y" * 400),
        (split_text[:200], split_text[:200]),
        (split_text[200:], split_text[200:]),
        (split_text, split_text),
        (shared_prefix + "é", "\N{REPLACEMENT CHARACTER}"),
        (shared_prefix + "è", "\N{REPLACEMENT CHARACTER}"),
    ]
    texts, expected = zip(*cases)
    deduped_df = remove_repeated_bytes(documents(spark, list(enumerate(texts))))
    assert_rows_equal(deduped_df.select("doc_id", "text"), list(enumerate(expected)))
