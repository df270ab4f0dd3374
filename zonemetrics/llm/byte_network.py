"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks, which pass through a byte embedding, a convolution, max pooling and a
hidden layer. The hidden activations are mean- and max-pooled across chunks to produce one probability, so both the
overall tone and a single bad passage affect the score. The filters are too narrow to detect repetition, so each
byte value has a second embedding that is used when it ends a repeat of a recent n-gram.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from zonemetrics.llm.adam import Weights
from zonemetrics.llm.arrays import offsets, concat_ranges

CHUNK_BYTES = 256
FILTER_BYTES = 6

_OVERLAP = 16
_ECHO_BYTES, _ECHO_REACH = 4, 24
_ECHOED, _PADDING = 256, 512
_EMBEDDING, _FILTERS, _HIDDEN = 6, 24, 16
_CHUNKS_PER_BATCH = 16


class Chunks:
    """Evenly spaced chunks covering a batch of texts. Texts shorter than a chunk, including empty ones, are padded."""

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(text) for text in texts])
        excess = np.maximum(sizes - CHUNK_BYTES, 0)
        steps = -(-excess // (CHUNK_BYTES - _OVERLAP))
        self.counts = steps + 1
        self.firsts = offsets(self.counts)[:-1]
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        starts = (
            concat_ranges(np.zeros_like(steps), self.counts)
            * excess[self.owners]
            // np.maximum(steps, 1)[self.owners]
        )
        self._starts, self._sizes = (
            offsets(sizes)[self.owners] + starts,
            sizes[self.owners],
        )
        self._windows = sliding_window_view(
            np.frombuffer(b"".join(texts) + bytes(CHUNK_BYTES), np.uint8), CHUNK_BYTES
        )

    def groups(self) -> Iterator[np.ndarray]:
        """Yield batches of byte token ids, with one chunk per row."""
        for start in range(0, len(self._starts), _CHUNKS_PER_BATCH):
            batch_slice = slice(start, start + _CHUNKS_PER_BATCH)
            valid_mask = np.arange(CHUNK_BYTES) < self._sizes[batch_slice, None]
            batch = self._windows[self._starts[batch_slice]]
            yield np.where(
                valid_mask, batch + _ECHOED * _flag_local_repeats(batch), _PADDING
            )


def _flag_local_repeats(batch: np.ndarray) -> np.ndarray:
    """Flag each position whose trailing byte n-gram also occurs up to ``_ECHO_REACH`` bytes earlier."""
    n_positions = CHUNK_BYTES - _ECHO_BYTES + 1
    ngrams = np.ndarray(
        (n_positions, len(batch)), f"u{_ECHO_BYTES}", batch, strides=(1, CHUNK_BYTES)
    ).copy()
    is_repeat = np.zeros((CHUNK_BYTES, len(batch)), bool)
    for distance in range(1, _ECHO_REACH + 1):
        is_repeat[distance - n_positions :] |= ngrams[distance:] == ngrams[:-distance]
    return is_repeat.T


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize random weights with a zeroed output layer, so every text initially scores 0.5."""

    def sample_normal(*shape: int, scale: float) -> np.ndarray:
        return (scale * rng.standard_normal(shape)).astype(np.float32)

    return {
        "embedding": sample_normal(_PADDING + 1, _EMBEDDING, scale=0.5),
        "filters": sample_normal(
            _FILTERS,
            FILTER_BYTES * _EMBEDDING,
            scale=(FILTER_BYTES * _EMBEDDING) ** -0.5,
        ),
        "hidden": sample_normal(_FILTERS, _HIDDEN, scale=0.5 / _FILTERS**0.5),
        "hidden_bias": np.zeros(_HIDDEN, np.float32),
        "output": np.zeros(2 * _HIDDEN, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def predict_proba(weights: Weights, texts: list[bytes]) -> np.ndarray:
    """Return the probability of label 1 for each text."""
    chunks = Chunks(texts)
    pooled = np.concatenate(
        [_responses(weights, batch).max(axis=2).T for batch in chunks.groups()]
    )
    return _forward_head(weights, chunks, pooled)[-1]


def compute_gradients(
    weights: Weights, texts: list[bytes], labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss. Only the bytes selected by max pooling contribute."""
    chunks = Chunks(texts)
    pooled, token_ids = map(
        np.concatenate,
        zip(*(_max_pool_with_inputs(weights, batch) for batch in chunks.groups())),
    )
    hidden, text_features, probabilities = _forward_head(weights, chunks, pooled)

    grad_logits = ((probabilities - labels) / len(texts)).astype(hidden.dtype)
    grad_mean, grad_max = np.split(np.outer(grad_logits, weights["output"]), 2, axis=1)
    is_max = hidden == text_features[chunks.owners, _HIDDEN:]
    grad_max /= np.add.reduceat(is_max, chunks.firsts)
    grad_mean /= chunks.counts[:, None]
    grad_hidden = (grad_mean[chunks.owners] + is_max * grad_max[chunks.owners]) * (
        1 - hidden * hidden
    )
    grad_pooled = grad_hidden @ weights["hidden"].T

    # Accumulate the gradient by filter, position within the filter, and token id.
    indices = (
        np.arange(_FILTERS * FILTER_BYTES).reshape(_FILTERS, FILTER_BYTES)
        * (_PADDING + 1)
        + token_ids
    )
    grads = np.bincount(
        indices.ravel(),
        np.repeat(grad_pooled, FILTER_BYTES),
        _FILTERS * FILTER_BYTES * (_PADDING + 1),
    )
    grads = grads.reshape(-1, _PADDING + 1).astype(hidden.dtype)
    return {
        "embedding": grads.T @ weights["filters"].reshape(-1, _EMBEDDING),
        "filters": (grads @ weights["embedding"]).reshape(_FILTERS, -1),
        "hidden": pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": grad_logits @ text_features,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def _responses(weights: Weights, batch: np.ndarray) -> np.ndarray:
    """Return the convolution activations with shape (filters, chunks, positions)."""
    embedded = weights["embedding"].take(batch, axis=0).reshape(len(batch), -1)
    windows = sliding_window_view(embedded, FILTER_BYTES * _EMBEDDING, axis=1)[
        :, ::_EMBEDDING
    ]
    flat_windows = np.ascontiguousarray(windows).reshape(-1, FILTER_BYTES * _EMBEDDING)
    return (weights["filters"] @ flat_windows.T).reshape(_FILTERS, len(batch), -1)


def _max_pool_with_inputs(
    weights: Weights, batch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    activations = _responses(weights, batch)
    positions = activations.argmax(axis=2).T[:, :, None] + np.arange(FILTER_BYTES)
    return (
        activations.max(axis=2).T,
        batch[np.arange(len(batch))[:, None, None], positions],
    )


def _forward_head(
    weights: Weights, chunks: Chunks, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
    means = np.add.reduceat(hidden, chunks.firsts) / chunks.counts[:, None].astype(
        hidden.dtype
    )
    text_features = np.hstack([means, np.maximum.reduceat(hidden, chunks.firsts)])
    logits = (text_features @ weights["output"] + weights["output_bias"]).astype(
        np.float64
    )
    return hidden, text_features, (1 + np.tanh(logits / 2)) / 2
