"""Train a gated recurrent language model on a corpus and score whole documents with it.

A text is tokenized into ASCII-lowercased words followed by an end token. The vocabulary is a table that grows
with the corpus. The network predicts *units*: the most frequent tokens each get a dedicated unit, and the rest
are hashed into shared units by their first two characters. Within a unit, probability is proportional to the
token count with add-one smoothing, and each shared unit reserves one pseudocount for an unseen token. So
P(token) = P(class) * P(unit | class) * P(token | unit).

Training runs for one epoch, split into a few rounds of increasing size. In each round every task trains its own
replica of the network, and the replicas' weights are averaged (McDonald, Hall and Mann, 2010).
"""

import math
import zlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    size,
    substring,
    xxhash64,
)

from zonemetrics.llm import recurrent_network
from zonemetrics.llm.adam import Adam, Weights
from zonemetrics.llm.arrays import Words, bounded_batches, lookup_indices
from zonemetrics.llm.columns import text_or_empty
from zonemetrics.llm.recurrent_network import UNITS
from zonemetrics.llm.scratch import Scratch

# Cannot collide with a word, because words are ASCII-lowercased.
END = "END"

_OWN_UNITS = UNITS // 2
_LONGEST_LISTED_BYTES = 64
_BATCH_BYTES = 12 * 1024 * 1024
# Documents are hashed into equal buckets. Each round trains on one range of buckets with its own learning rate.
_ROUND_BOUNDS = (0, 2, 6, 16)
_ROUND_RATES = (0.03, 0.015, 0.005)


class Lexicon:
    """Holds the most frequent tokens with their counts, and maps any token to its unit."""

    def __init__(self, tokens: pa.Array, counts: np.ndarray):
        self.tokens, self.counts = tokens, counts
        self.own_units = min(_OWN_UNITS, len(tokens))
        self._units = self.shared_units(tokens)
        self._units[: self.own_units] = np.arange(self.own_units)

    def shared_units(self, tokens: pa.Array) -> np.ndarray:
        """Return the shared unit that each token hashes to, used when it has no dedicated unit."""
        prefixes = pc.utf8_slice_codeunits(tokens, 0, 2).dictionary_encode()
        hashes = np.array(
            [
                zlib.crc32(text)
                for text in prefixes.dictionary.cast(pa.binary()).to_pylist()
            ],
            np.int64,
        )
        return (self.own_units + hashes % (UNITS - self.own_units)).astype(np.int16)[
            prefixes.indices.to_numpy()
        ]

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unit and its index in the lexicon (-1 if absent)."""
        indices = lookup_indices(tokens, self.tokens)
        units = np.append(self._units, np.int16(0))[indices]
        units[indices < 0] = self.shared_units(tokens.filter(indices < 0))
        return units, indices


class LanguageModel(NamedTuple):
    """A fitted model. ``counts`` has every training token's count; ``masses`` sums the add-one counts per unit."""

    counts: DataFrame
    total_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    masses: np.ndarray
    weights: Weights


def fit_language_model(
    docs: DataFrame, state_size: int = 8, listed_tokens: int = 200_000, seed: int = 0
) -> LanguageModel:
    """Count tokens and train on all of ``docs``. A larger ``state_size`` holds more context but costs more per token.

    The ``listed_tokens`` most frequent tokens and their counts are sent to every task; the rest need a join.
    A null text yields only the end token, and duplicate rows each count. Empty input makes all units equally likely.
    The counts are exact; the network's weights also depend on how the rows are partitioned.
    """
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token STRING, n BIGINT")
    counts = Scratch(docs.sparkSession, "language-model").keep(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
    )
    short_tokens = counts.filter(octet_length("token") <= _LONGEST_LISTED_BYTES)
    top_tokens = (
        short_tokens.orderBy(desc("n"), "token")
        .limit(max(listed_tokens, _OWN_UNITS))
        .toArrow()
    )
    lexicon = Lexicon(top_tokens["token"].combine_chunks(), top_tokens["n"].to_numpy())
    masses, total_tokens, distinct_tokens = _unit_masses(counts, lexicon)

    weights = recurrent_network.initial_weights(
        masses, state_size, np.random.default_rng(seed)
    )
    bucket = pmod(xxhash64(lit(seed), "doc_id", "text"), _ROUND_BOUNDS[-1])
    for (low, high), learning_rate in zip(pairwise(_ROUND_BOUNDS), _ROUND_RATES):
        round_texts = docs.filter(bucket.between(low, high - 1)).select(
            text_or_empty().alias("text")
        )
        weights = _train_round(round_texts, lexicon, weights, learning_rate)
    return LanguageModel(
        counts, total_tokens, distinct_tokens, lexicon, masses, weights
    )


def score_with_language_model(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each row's log probability over all of its tokens.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (the log10 probability
    under an add-one unigram model) and ``score``, the model's log10 probability. A null or empty text has only the
    end token. Rows are scored independently, so ids may be null or duplicated and duplicate rows get the same
    score. Long texts are not truncated, empty input gives empty output, and other columns are ignored.
    """
    lexicon = model.lexicon
    masses = model.masses
    weights = model.weights

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, _BATCH_BYTES):
            yield _score_batch(batch, lexicon, masses, weights)

    schema = "doc_id BIGINT, n_tokens BIGINT, log_counts DOUBLE, log_units DOUBLE, unlisted ARRAY<STRING>"
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    with_row_ids = texts.mapInArrow(score_partition, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    scored = Scratch(docs.sparkSession, "language-model").keep(with_row_ids)
    unlisted_counts = scored.select("row", explode("unlisted").alias("token")).join(
        model.counts, "token"
    )
    unlisted_scores = unlisted_counts.groupBy("row").agg(
        count("*").alias("n_rest"), F.sum(log10(col("n") + 1)).alias("log_rest")
    )
    partial_scores = scored.withColumn(
        "n_listed", col("n_tokens") - size("unlisted")
    ).drop("unlisted")
    log_counts = col("log_counts") + coalesce("log_rest", lit(0.0))
    log_total = math.log10(model.total_tokens + model.distinct_tokens + 1)
    return partial_scores.join(unlisted_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_listed") + coalesce("n_rest", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_units")).alias("score"),
    )


def _tokens(batch: pa.RecordBatch) -> Words:
    return Words.of(
        pc.binary_join_element_wise(pc.ascii_lower(batch["text"]), END, " ")
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, _BATCH_BYTES):
        yield pa.record_batch(
            pc.value_counts(_tokens(batch).values).flatten(), ["token", "n"]
        )


def _unit_masses(counts: DataFrame, lexicon: Lexicon) -> tuple[np.ndarray, int, int]:
    """Return the smoothed count per unit, the total token count and the distinct token count."""
    n_dedicated = lexicon.own_units
    unit = n_dedicated + crc32(substring("token", 1, 2)) % (UNITS - n_dedicated)
    unit_counts = counts.groupBy(unit).agg(F.sum("n"), count("*")).toArrow()
    units, totals, distinct = (column.to_numpy() for column in unit_counts.columns)
    masses = np.ones(UNITS)
    masses[units] += totals + distinct
    masses[:n_dedicated] = lexicon.counts[:n_dedicated] + 1
    np.subtract.at(
        masses,
        lexicon.shared_units(lexicon.tokens[:n_dedicated]),
        lexicon.counts[:n_dedicated] + 1,
    )
    return masses, int(totals.sum()), int(distinct.sum())


def _train_round(
    texts: DataFrame, lexicon: Lexicon, initial_weights: Weights, learning_rate: float
) -> Weights:
    """Train a replica of ``initial_weights`` per partition and average the replicas, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = {name: value.copy() for name, value in initial_weights.items()}
        optimizer, n_tokens = Adam(weights), 0
        for batch in bounded_batches(batches, _BATCH_BYTES):
            tokens = _tokens(batch)
            recurrent_network.train(
                weights,
                optimizer,
                lexicon.look_up(tokens.values)[0],
                tokens.bounds,
                learning_rate,
            )
            n_tokens += len(tokens.values)
        if n_tokens:
            flat_weights = np.concatenate([value.ravel() for value in weights.values()])
            yield pa.record_batch([[n_tokens], [flat_weights]], ["read", "weights"])

    replicas = texts.mapInArrow(train_partition, "read BIGINT, weights ARRAY<FLOAT>")
    exploded = replicas.select(
        col("read").cast("double"), posexplode("weights").alias("place", "weight")
    )
    means = exploded.groupBy("place").agg(
        (F.sum(col("read") * col("weight")) / F.sum("read")).alias("mean")
    )
    flat_weights = (
        means.toArrow().sort_by("place")["mean"].to_numpy().astype(np.float32)
    )
    if not len(flat_weights):
        return initial_weights
    parts = np.split(
        flat_weights, np.cumsum([value.size for value in initial_weights.values()])
    )
    return {
        name: part.reshape(value.shape)
        for (name, value), part in zip(initial_weights.items(), parts)
    }


def _score_batch(
    batch: pa.RecordBatch, lexicon: Lexicon, masses: np.ndarray, weights: Weights
) -> pa.RecordBatch:
    """Return each document's partial score and its out-of-lexicon tokens, whose counts are joined in later."""
    tokens = _tokens(batch)
    units, indices = lexicon.look_up(tokens.values)
    starts = tokens.bounds[:-1]
    log_counts = np.add.reduceat(
        np.log10(np.append(lexicon.counts, 0) + 1)[indices], starts
    )
    log_masses = np.add.reduceat(np.log10(masses)[units], starts)
    log_units = (
        recurrent_network.log_likelihoods(weights, units, tokens.bounds) / math.log(10)
        - log_masses
    )
    unlisted_idx = np.flatnonzero(indices < 0)
    unlisted_tokens = pa.ListArray.from_arrays(
        np.searchsorted(unlisted_idx, tokens.bounds), tokens.values.take(unlisted_idx)
    )
    columns = [batch["doc_id"], tokens.counts(), log_counts, log_units, unlisted_tokens]
    return pa.record_batch(
        columns, ["doc_id", "n_tokens", "log_counts", "log_units", "unlisted"]
    )
