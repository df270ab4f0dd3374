"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted longest common prefix (PLCP) array.

The algorithms are from Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting"
(2009), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A suffix is
*S-type* if it sorts before the next suffix in the text, and *L-type* otherwise. An S-type suffix that follows an
L-type suffix is *leftmost S-type* (LMS).
"""

import numpy as np

from zonemetrics.llm.arrays import latest, concat_ranges, run_starts


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last symbol must be 0 and all others positive."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)

    initial_order = _induced_sort(symbols, is_s_type, lms_positions)
    sorted_lms = initial_order[is_lms[initial_order]]
    lms_indices = (np.cumsum(is_lms) - 1)[sorted_lms]
    lengths = np.diff(lms_positions, append=lms_positions[-1]) + 1
    ranks = (
        np.cumsum(_differs_from_previous(symbols, sorted_lms, lengths[lms_indices])) - 1
    )
    if ranks[-1] == len(lms_positions) - 1:
        return _induced_sort(symbols, is_s_type, sorted_lms)
    reduced_symbols = np.empty(len(lms_positions), np.min_scalar_type(ranks[-1]))
    reduced_symbols[lms_indices] = ranks
    return _induced_sort(
        symbols, is_s_type, lms_positions[suffix_array(reduced_symbols)]
    )


def permuted_lcp(
    symbols: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, in text order, each suffix's predecessor in the suffix array ``order`` and their LCP length.

    If the same symbol precedes both suffixes, the LCP is one less than at the previous text position. Only the
    remaining (irreducible) values are computed by comparison, and they sum to O(n log n).
    """
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    irreducible = np.roll(symbols, 1) != symbols[predecessors - 1]
    irreducible[-1] = True
    lcp = np.zeros(len(symbols), np.int32)
    positions = np.flatnonzero(irreducible)
    pred_positions = predecessors[positions]
    length = 0
    while len(positions):
        lcp[positions - length] = length
        equal = symbols[positions] == symbols[pred_positions]
        positions = positions[equal] + 1
        pred_positions = pred_positions[equal] + 1
        length = length + 1
    last_irreducible = latest(irreducible)
    return predecessors, lcp[last_irreducible] - (
        np.arange(len(symbols)) - last_irreducible
    )


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(run_starts(symbols))
    run_is_s_type = np.append(symbols[starts[1:]] > symbols[starts[:-1]], True)
    return np.repeat(run_is_s_type, np.diff(starts, append=len(symbols)))


def _differs_from_previous(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    differs = run_starts(lengths)
    candidates = np.flatnonzero(~differs)
    mismatch = (
        symbols[concat_ranges(starts[candidates], lengths[candidates])]
        != symbols[concat_ranges(starts[candidates - 1], lengths[candidates])]
    )
    differs[np.repeat(candidates, lengths[candidates])[mismatch]] = True
    return differs


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes at their bucket ends, then induce the L-type suffixes and, from those, the S-type."""
    size = len(symbols)
    counts = np.bincount(
        2 * symbols.astype(np.int64) + is_s_type, minlength=2 * (int(symbols.max()) + 1)
    )
    is_s_slot = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
    bucket_ends = np.cumsum(counts)[1::2]
    order = np.zeros(size, np.int32)
    _append_to_buckets(order[::-1], size - bucket_ends, symbols, lms_positions[::-1])
    _induction_pass(
        order, np.append(0, bucket_ends[:-1]), symbols, ~is_s_type, ~is_s_slot
    )
    is_s_slot[0] = False
    _induction_pass(
        order[::-1], size - bucket_ends, symbols, is_s_type, is_s_slot[::-1]
    )
    return order


def _induction_pass(
    order: np.ndarray,
    heads: np.ndarray,
    symbols: np.ndarray,
    type_mask: np.ndarray,
    slot_mask: np.ndarray,
) -> None:
    """Scan left to right, filling the ``slot_mask`` slots with ``type_mask`` suffixes that precede scanned suffixes.

    All entries before the next unfilled slot are final, so that range is processed in one vectorized step.
    """
    induces = np.append(False, type_mask[:-1])
    unfilled = np.append(slot_mask, True)
    start = 0
    while start < len(order):
        stop = start + unfilled[start:].argmax()
        scanned = order[start:stop]
        unfilled[
            _append_to_buckets(
                order, heads, symbols, scanned[induces.take(scanned)] - 1
            )
        ] = False
        start = stop


def _append_to_buckets(
    order: np.ndarray, heads: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray
) -> np.ndarray:
    """Append each suffix to the bucket of its first symbol, preserving order, and return the filled slots."""
    buckets = symbols.take(suffixes)
    sort_indices = buckets.argsort(kind="stable")
    buckets = buckets.take(sort_indices).astype(np.intp)
    slots = heads.take(buckets) + np.arange(len(buckets)) - latest(run_starts(buckets))
    order[slots] = suffixes.take(sort_indices)
    heads[buckets] = slots + 1
    return slots
