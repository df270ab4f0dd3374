"""Test the quality classifier and language model: gradient checks, exact counts and held-out accuracy."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    lower,
    generate_overlapping_docs,
    prose,
    split,
)
from tests.support import read_input_rows, records, values
from zonemetrics.llm import byte_network, queries, recurrent_network
from zonemetrics.llm.language_model import fit_language_model, score_with_language_model
from zonemetrics.llm.quality_classifier import fit_classifier, score_documents
from zonemetrics.llm.recurrent_network import CLASS_SIZE, START, UNITS


def perturb_weights(weights, rng):
    return {
        name: value + 0.2 * rng.standard_normal(value.shape)
        for name, value in weights.items()
    }


def assert_gradients(weights, gradients, loss_fn, rng):
    for name, value in weights.items():
        delta = 1e-7 * rng.standard_normal(value.shape)
        loss_diff = loss_fn({**weights, name: value + delta}) - loss_fn(
            {**weights, name: value - delta}
        )
        assert loss_diff / 2 == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-4
        ), name


def test_convolution_gradients():
    rng = np.random.default_rng(0)
    weights = perturb_weights(byte_network.init_weights(rng), rng)
    texts = [b"", rng.bytes(100), rng.bytes(5000), b"ab " * 200]
    labels = np.array([1, 0, 1, 0])

    def compute_loss(perturbed_weights):
        return -np.log(
            np.abs(1 - labels - byte_network.predict_proba(perturbed_weights, texts))
        ).mean()

    assert_gradients(
        weights,
        byte_network.compute_gradients(weights, texts, labels),
        compute_loss,
        rng,
    )


@pytest.mark.parametrize("size", [6, 255, 256, 257, 496, 497, 5000])
def test_chunks_cover_every_convolution_window(size):
    text = random.Random(size).randbytes(size)
    width = byte_network.FILTER_BYTES
    chunks = [
        bytes(row.astype(np.uint8))
        for group in byte_network.Chunks([b"x", text]).groups()
        for row in group
    ]
    assert all(
        any(text[i : i + width] in chunk for chunk in chunks)
        for i in range(size - width + 1)
    )


def test_classifier_detects_trailing_noise_in_long_text_and_scores_edge_cases(spark):
    rng = random.Random(0)

    def make_text(n_words, noisy):
        return " ".join(prose(rng, n_words) + ["$$$ ###"] * 5 * noisy)

    rows = [(n, make_text(rng.randint(10, 900), noisy=n % 2)) for n in range(80)]
    edge_case_labels = [(None, 1), (0, None), (2, 1), (777, 0)]
    labels_df = spark.createDataFrame(
        [(n, 1 - n % 2) for n in range(80)] + edge_case_labels,
        "doc_id BIGINT, label INT",
    )
    weights = fit_classifier(
        documents(spark, rows + EDGE_CASE_ROWS), labels_df, steps=60
    )
    clean_text = make_text(100_000, noisy=0)
    scores = values(
        score_documents(
            documents(
                spark,
                [
                    (1, clean_text),
                    (2, f"{clean_text} {make_text(0, 1)}"),
                    *EDGE_CASE_ROWS,
                ],
            ),
            weights,
        )
    )
    score_by_id = dict(scores)
    assert len(scores) == 2 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert score_by_id[2] < 0.5 < score_by_id[1] and score_by_id[900] == pytest.approx(
        score_by_id[901]
    )


def test_classifier_returns_neutral_score_without_usable_labels(spark):
    docs = documents(spark, [(1, "longer than the bound")])
    labels_df = spark.createDataFrame([(1, 0)], ["doc_id", "label"])
    assert values(
        score_documents(docs, fit_classifier(docs, labels_df, max_bytes=5))
    ) == [(1, 0.5)]


def test_classifier_query_is_accurate_on_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(sample_dir, "labels")
    }
    scored = records(queries.quality_classifier(spark, sample_dir).filter("held_out"))
    assert (
        np.mean(
            [
                row["predicted"] == labels[row["doc_id"]]
                for row in scored
                if row["doc_id"] in labels
            ]
        )
        >= 0.97
    )


@pytest.fixture
def recurrent_weights():
    rng = np.random.default_rng(0)
    return perturb_weights(
        recurrent_network.initial_weights(rng.uniform(1, 9, UNITS), 5, rng), rng
    )


def stepwise_log_likelihood(weights, units):
    state, total = np.zeros(5), 0.0
    for prev_unit, unit in zip([START, *units], units):
        input_proj = np.split(
            weights["input"] @ weights["embedding"][:, prev_unit]
            + weights["gate_bias"][:, 0],
            3,
        )
        hidden_proj = np.split(weights["recurrent"] @ state, 3)
        update_gate, reset_gate = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id, member_id = divmod(unit, CLASS_SIZE)
        class_logits = weights["classes"] @ state + weights["class_bias"][:, 0]
        member_logits = (
            weights["members"][class_id] @ state
            + weights["member_bias"][class_id, :, 0]
        )
        total += (
            class_logits[class_id]
            - np.logaddexp.reduce(class_logits)
            + member_logits[member_id]
            - np.logaddexp.reduce(member_logits)
        )
    return total


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    recurrent_weights,
):
    rng = np.random.default_rng(1)
    offsets = np.cumsum([0, 9000, *rng.integers(1, 30, 600)])
    units = rng.integers(0, UNITS, offsets[-1]).astype(np.int16)
    expected = [
        stepwise_log_likelihood(recurrent_weights, doc_units)
        for doc_units in np.split(units, offsets[1:-1])
    ]
    assert recurrent_network.log_likelihoods(
        recurrent_weights, units, offsets
    ) == pytest.approx(expected)


def test_recurrent_gradients(recurrent_weights):
    rng = np.random.default_rng(2)
    units = rng.integers(0, UNITS, 24)
    offsets = np.array([0, 5, 12, 24])
    inputs = np.where(np.isin(np.arange(24), offsets), START, np.roll(units, 1))
    batch = [sequence.reshape(2, 12).T for sequence in (inputs, units)]
    gradients, _ = recurrent_network.gradients(
        recurrent_weights, *batch, np.zeros((5, 2))
    )

    def compute_loss(perturbed_weights):
        return -recurrent_network.log_likelihoods(
            perturbed_weights, units, offsets
        ).sum()

    assert_gradients(recurrent_weights, gradients, compute_loss, rng)


@pytest.mark.parametrize("training_rows", [0, 60])
def test_counts_and_base_score_are_exact_for_listed_and_joined_tokens(
    spark, training_rows
):
    rng = random.Random(0)
    rows = [
        (800, "END end " + "x" * 99),
        *EDGE_CASE_ROWS,
        *generate_overlapping_docs(2, 80, 60),
        (801, " ".join(prose(rng, 30_000))),
    ]
    counts = Counter(
        token
        for _, text in rows[:training_rows]
        for token in [*split(lower(text)), None]
    )
    total = counts.total() + len(counts) + 1
    model = fit_language_model(
        documents(spark, rows[:training_rows]), listed_tokens=150
    )
    assert (model.total_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert (
        model.masses.min() >= 1
        and model.masses.sum() == total - 1 + UNITS - model.lexicon.own_units
    )

    def compute_expected(doc_id, text):
        freqs = [counts[token] for token in [*split(lower(text)), None]]
        return (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            round(sum(math.log10((n + 1) / total) for n in freqs), 5),
        )

    scored = values(score_with_language_model(documents(spark, rows), model))
    assert Counter((*row[:3], round(row[3], 5)) for row in scored) == Counter(
        compute_expected(*row) for row in rows
    )
    assert all(-math.inf < row[4] < 0 for row in scored)


def test_language_model_query_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    scored = records(
        queries.language_model_scores(spark, sample_dir).filter("held_out")
    )
    gain_per_token = sum(row["score"] - row["base_score"] for row in scored) / sum(
        row["n_tokens"] for row in scored
    )
    assert gain_per_token > 0.1
