"""Test source targets against an iterative budget redistribution, and check the resulting copy counts."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows_equal, documents, split
from tests.support import records, values
from zonemetrics.llm.mixing import MixtureConfig, mix_sources, plan_mixture
from zonemetrics.session import overridden


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if budget_per_weight * weight > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_targets_match_reference_and_sampled_sizes_are_within_tolerance(
    spark, assert_native
):
    rng = random.Random(0)
    source_weights = {
        "B": 1,
        "a": 8,
        "src10": 2,
        "src2": 1,
        "": 3,
        "￮": 1,
        "😀": 2,
        None: 4,
    }
    sources = rng.choices(list(source_weights), list(source_weights.values()), k=12_000)
    rows = [
        (n, "w " * rng.randint(1, 20), "en", source) for n, source in enumerate(sources)
    ]
    rows += [(*row, None, None) for row in EDGE_CASE_ROWS] + [
        (1, None, "en", "no words"),
        (2, "w " * 20_000, "en", ""),
    ]
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split(text))
    targets = compute_expected_targets(sizes)

    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan_df = plan_mixture(documents(spark, rows))
    plan_rows = records(plan_df)
    assert len(plan_rows) == len(rows)
    for row in plan_rows:
        assert row["source_size"] == sizes[row["source"]] and row[
            "target"
        ] == pytest.approx(targets[row["source"]])
        assert row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]
        assert abs(row["copies"] - row["target"] / max(row["source_size"], 1)) < 1
        sampled_sizes[row["source"]] += row["taken"]
    assert sampled_sizes == pytest.approx(targets, rel=0.08)
    assert_native(plan_df)


def test_mix_matches_plan_after_repartition_and_depends_on_seed(spark):
    docs = documents(spark, [(n, "some words", "en", "only") for n in range(200)])
    copies = values(plan_mixture(docs), "doc_id", "copies")
    mixed_df = mix_sources(docs.repartition(7))
    assert mixed_df.columns == docs.columns
    assert_rows_equal(
        mixed_df.select("doc_id", "copy"),
        [(doc_id, n) for doc_id, count in copies for n in range(count)],
    )
    assert (
        values(plan_mixture(docs, MixtureConfig(seed=1)), "doc_id", "copies") != copies
    )


def test_every_source_is_capped_when_budget_exceeds_all_caps(spark):
    docs = documents(spark, [(1, "a b c", "en", "x"), (2, "d", "en", "y")])
    assert values(
        plan_mixture(docs, MixtureConfig(budget=9)), "doc_id", "target", "copies"
    ) == [(1, 6.0, 2), (2, 2.0, 2)]
