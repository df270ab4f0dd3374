"""Train a byte-level convolutional quality classifier on labelled documents and score a corpus with it."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, lit, xxhash64

from zonemetrics.llm import byte_network
from zonemetrics.llm.adam import Adam, Weights
from zonemetrics.llm.arrays import bounded_batches
from zonemetrics.llm.columns import text_or_empty

_BATCH_DOCUMENTS = 32
_LEARNING_RATE = 0.02
_SCORING_BYTES = 4 * 1024 * 1024


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 48 * 1024 * 1024,
    steps: int = 400,
    seed: int = 0,
) -> Weights:
    """Train the network on the documents labelled 0 or 1 in ``labels`` (doc_id, label).

    Training draws ``steps`` mini-batches from a hash-based sample of whole texts, capped by ``max_documents``
    and ``max_bytes``. Text is the only feature. Labels that are null, have a null id or match no document are
    ignored; multiple labels for one id are averaged. With no usable labels, every text scores 0.5.
    """
    sample = _sample_training_data(
        docs, labels, max_documents, max_bytes, seed
    ).toArrow()
    texts = sample["text"].to_pylist()
    targets = sample["label"].to_numpy()
    rng = np.random.default_rng(seed)
    weights = byte_network.init_weights(rng)
    optimizer = Adam(weights)
    for step in range(steps if texts else 0):
        batch_indices = rng.choice(
            len(texts), min(_BATCH_DOCUMENTS, len(texts)), replace=False
        )
        gradients = byte_network.compute_gradients(
            weights, [texts[i] for i in batch_indices], targets[batch_indices]
        )
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / steps))
    return weights


def score_documents(docs: DataFrame, weights: Weights) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for each input row.

    Texts are processed in full, a few chunks at a time. A null text is scored as empty. Rows are scored
    independently without a shuffle, so ids may be null or duplicated. Duplicate rows get the same score, empty
    input gives empty output, and other columns are ignored.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, _SCORING_BYTES):
            scores = byte_network.predict_proba(weights, batch["text"].to_pylist())
            yield pa.record_batch([batch["doc_id"], scores], ["doc_id", "score"])

    return _as_bytes(docs).mapInArrow(score_partition, "doc_id BIGINT, score DOUBLE")


def _as_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().cast("binary").alias("text"),
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample labelled texts, selecting ids first so that only the sampled texts are shuffled."""
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    id_hash = xxhash64(lit(seed), col("doc_id").cast("long"))
    sampled_labels = (
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(id_hash)
        .limit(max_documents)
    )
    sample = (
        _as_bytes(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .orderBy(id_hash, "text")
        .limit(max_documents)
    )
    running_window = Window.orderBy(id_hash, "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_running_bytes = sample.filter(length("text") <= max_bytes).withColumn(
        "bytes", F.sum(length("text")).over(running_window)
    )
    return with_running_bytes.filter(col("bytes") <= max_bytes).select("text", "label")
