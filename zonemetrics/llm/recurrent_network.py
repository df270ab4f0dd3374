"""A GRU network for next-token prediction over a fixed vocabulary.

The cell is from Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014). The output is
factored as in Goodman, "Classes for Fast Maximum Entropy Training" (2001): one softmax predicts the class of the
next token and another the token within it, so a token costs ``CLASSES + CLASS_SIZE`` logits instead of ``UNITS``.
Sequences are processed in batches, and arrays have shape (step, feature, batch).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from zonemetrics.llm.adam import Adam, Weights
from zonemetrics.llm.arrays import offsets

CLASSES, CLASS_SIZE = 16, 16
UNITS = CLASSES * CLASS_SIZE
# Start-of-document token. It resets the hidden state.
START = UNITS

_EMBEDDING = 8
_WINDOW_STEPS = 16
_LANES = 512
_MIN_UPDATES = 64


class _ForwardCache(NamedTuple):
    """Activations from a window's forward pass, cached for backpropagation."""

    embedded: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


def initial_weights(
    frequencies: np.ndarray, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize weights that predict each token in proportion to its frequency, regardless of context."""
    by_class = frequencies.reshape(CLASSES, CLASS_SIZE, 1)
    weights = {
        "embedding": 0.5 * rng.standard_normal((_EMBEDDING, UNITS + 1)),
        "input": rng.standard_normal((3 * hidden_size, _EMBEDDING)) / _EMBEDDING**0.5,
        "recurrent": 0.5
        * rng.standard_normal((3 * hidden_size, hidden_size))
        / hidden_size**0.5,
        # Bias the update gates to retain state over timescales from two to about twenty steps.
        "gate_bias": np.concatenate(
            [np.linspace(0, 3, hidden_size), np.zeros(2 * hidden_size)]
        )[:, None],
        "classes": np.zeros((CLASSES, hidden_size)),
        "class_bias": np.log(by_class.sum(axis=1) / frequencies.sum()),
        "members": np.zeros((CLASSES, CLASS_SIZE, hidden_size)),
        "member_bias": np.log(by_class / by_class.sum(axis=1, keepdims=True)),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def log_likelihoods(
    weights: Weights, tokens: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return each document's natural log-likelihood, carrying the hidden state through the whole document."""
    inputs = _build_inputs(tokens, bounds)
    lengths = np.diff(bounds)
    totals = np.zeros(len(lengths))
    longest_first = np.argsort(-lengths, kind="stable")
    for batch_start in range(0, len(lengths), _LANES):
        batch = longest_first[batch_start : batch_start + _LANES]
        offset = 0
        state = _zero_state(weights, len(batch))
        while len(batch := batch[lengths[batch] > offset]):
            steps = np.arange(
                offset,
                min(offset + _WINDOW_STEPS * _LANES // len(batch), lengths[batch[0]]),
            )[:, None]
            positions = bounds[batch] + np.minimum(steps, lengths[batch] - 1)
            states = _forward(weights, inputs[positions], state[:, : len(batch)]).after
            log_probs = _log_probabilities(
                weights, _flatten_states(states), tokens[positions].ravel()
            ).reshape(positions.shape)
            totals[batch] += log_probs.sum(
                axis=0, where=steps < lengths[batch], dtype=np.float64
            )
            state, offset = states[-1], offset + len(steps)
    return totals


def train(
    weights: Weights,
    optimizer: Adam,
    tokens: np.ndarray,
    bounds: np.ndarray,
    learning_rate: float,
) -> None:
    """Train for one epoch with truncated backpropagation through time, carrying the state across windows."""
    batch_size = int(np.clip(len(tokens) // (_WINDOW_STEPS * _MIN_UPDATES), 1, _LANES))
    # The last sequence is padded by wrapping around to the start of the stream.
    shape = (batch_size, -(-len(tokens) // batch_size))
    inputs, targets = (
        np.resize(stream, shape).T.copy()
        for stream in (_build_inputs(tokens, bounds), tokens)
    )
    state = _zero_state(weights, batch_size)
    for start in range(0, len(inputs), _WINDOW_STEPS):
        window = slice(start, start + _WINDOW_STEPS)
        grads, state = gradients(weights, inputs[window], targets[window], state)
        optimizer.step(grads, learning_rate * (batch_size / _LANES) ** 0.5)


def gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of one window's summed cross-entropy loss and its final hidden state."""
    hidden_size = len(state)
    cache = _forward(weights, inputs, state)
    grads, d_outputs = _output_gradients(
        weights, _flatten_states(cache.after), targets.ravel()
    )
    d_outputs = np.ascontiguousarray(
        d_outputs.reshape(*inputs.shape, hidden_size).transpose(0, 2, 1)
    )
    d_inputs = np.empty_like(cache.gates)
    d_recurrent = np.empty_like(cache.gates)
    d_carry = np.zeros_like(state)
    for step in reversed(range(len(inputs))):
        update, reset, candidate = cache.gates[step].reshape(3, hidden_size, -1)
        d_update, d_reset, d_candidate = d_inputs[step].reshape(3, hidden_size, -1)
        d_state = d_carry + d_outputs[step]
        d_candidate_output = d_state * (1 - update)
        np.multiply(d_candidate_output, 1 - candidate * candidate, out=d_candidate)
        np.multiply(
            d_candidate_output, (cache.before[step] - candidate) * update, out=d_update
        )
        d_recurrent_candidate = np.multiply(
            d_candidate, reset, out=d_recurrent[step, 2 * hidden_size :]
        )
        np.multiply(
            d_recurrent_candidate, cache.recalled[step] * (1 - reset), out=d_reset
        )
        d_recurrent[step, : 2 * hidden_size] = d_inputs[step, : 2 * hidden_size]
        d_carry = d_state * update + weights["recurrent"].T @ d_recurrent[step]
        d_carry[:, inputs[step] == START] = 0
    d_embedded = (
        (weights["input"].T @ d_inputs).transpose(1, 0, 2).reshape(_EMBEDDING, -1)
    )
    input_ids = inputs.ravel().astype(np.intp)
    grads["embedding"] = np.array(
        [np.bincount(input_ids, feature, UNITS + 1) for feature in d_embedded],
        state.dtype,
    )
    grads["input"] = (d_inputs @ cache.embedded.transpose(0, 2, 1)).sum(axis=0)
    grads["recurrent"] = (d_recurrent @ cache.before.transpose(0, 2, 1)).sum(axis=0)
    grads["gate_bias"] = d_inputs.sum(axis=0).sum(axis=1, keepdims=True)
    return grads, cache.after[-1]


def _zero_state(weights: Weights, batch_size: int) -> np.ndarray:
    return np.zeros(
        (weights["recurrent"].shape[1], batch_size), weights["recurrent"].dtype
    )


def _build_inputs(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    inputs = np.roll(tokens, 1)
    inputs[bounds[:-1]] = START
    return inputs


def _forward(weights: Weights, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
    embedded = np.ascontiguousarray(
        weights["embedding"].take(inputs, axis=1).transpose(1, 0, 2)
    )
    gates = weights["input"] @ embedded
    gates += weights["gate_bias"]
    hidden_size = len(state)
    carry_mask = (inputs != START).astype(state.dtype)
    prev_states, recurrent_candidates, next_states = np.empty(
        (3, len(inputs), *state.shape), state.dtype
    )
    for step, step_gates in enumerate(gates):
        state = np.multiply(state, carry_mask[step], out=prev_states[step])
        projected_state = weights["recurrent"] @ state
        recurrent_candidates[step] = projected_state[2 * hidden_size :]
        sigmoid_gates = step_gates[: 2 * hidden_size]
        candidate = step_gates[2 * hidden_size :]
        np.add(
            0.5 * np.tanh(0.5 * (sigmoid_gates + projected_state[: 2 * hidden_size])),
            0.5,
            out=sigmoid_gates,
        )
        np.tanh(
            candidate + sigmoid_gates[hidden_size:] * recurrent_candidates[step],
            out=candidate,
        )
        state = np.add(
            candidate,
            sigmoid_gates[:hidden_size] * (state - candidate),
            out=next_states[step],
        )
    return _ForwardCache(
        embedded, prev_states, gates, recurrent_candidates, next_states
    )


def _flatten_states(states: np.ndarray) -> np.ndarray:
    return states.transpose(0, 2, 1).reshape(-1, states.shape[1])


def _group_targets_by_class(
    targets: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each class in ``targets`` with the positions of its tokens and their indices within the class."""
    classes, members = np.divmod(targets, CLASS_SIZE)
    order = np.argsort(classes, kind="stable")
    class_offsets = offsets(np.bincount(classes, minlength=CLASSES))
    for class_id in np.flatnonzero(np.diff(class_offsets)):
        positions = order[class_offsets[class_id] : class_offsets[class_id + 1]]
        yield class_id, positions, members[positions]


def _softmax(matrix: np.ndarray, bias: np.ndarray, states: np.ndarray) -> np.ndarray:
    probs = matrix @ states.T
    probs += bias
    probs -= probs.max(axis=0)
    np.exp(probs, out=probs)
    probs *= 1 / probs.sum(axis=0)
    return probs


def _log_probabilities(
    weights: Weights, states: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    target_probs = _softmax(weights["classes"], weights["class_bias"], states)[
        targets // CLASS_SIZE, np.arange(len(targets))
    ]
    target_probs = target_probs.astype(np.float64)
    for class_id, positions, members in _group_targets_by_class(targets):
        probs = _softmax(
            weights["members"][class_id],
            weights["member_bias"][class_id],
            states.take(positions, axis=0),
        )
        target_probs[positions] *= probs[members, np.arange(len(positions))]
    return np.log(np.maximum(target_probs, np.finfo(np.float64).tiny))


def _output_gradients(
    weights: Weights, states: np.ndarray, targets: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients with respect to the weights of both softmax layers and to the hidden states."""
    d_logits = _softmax(weights["classes"], weights["class_bias"], states)
    d_logits[targets // CLASS_SIZE, np.arange(len(targets))] -= 1
    grads = {name: np.zeros_like(weights[name]) for name in ("members", "member_bias")}
    grads |= {
        "classes": d_logits @ states,
        "class_bias": d_logits.sum(axis=1, keepdims=True),
    }
    d_states_class = d_logits.T @ weights["classes"]
    d_states_member = np.empty_like(states)
    for class_id, positions, members in _group_targets_by_class(targets):
        class_states = states.take(positions, axis=0)
        d_logits = _softmax(
            weights["members"][class_id], weights["member_bias"][class_id], class_states
        )
        d_logits[members, np.arange(len(positions))] -= 1
        grads["members"][class_id], grads["member_bias"][class_id] = (
            d_logits @ class_states,
            d_logits.sum(axis=1, keepdims=True),
        )
        d_states_member[positions] = d_logits.T @ weights["members"][class_id]
    return grads, d_states_class + d_states_member
