"""Similarity join filters, applied to the bounded number of sets within one task.

The filters are from Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008). A set
is a list of tokens in ascending order of frequency. Tokens unique to a set sort first; they count towards its size
but are not stored.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from zonemetrics.llm.arrays import offsets, concat_ranges

_SUFFIX_PARTS = 4


class JaccardThreshold:
    """A minimum Jaccard similarity and the bounds derived from it, in exact integer arithmetic."""

    def __init__(self, similarity: float):
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must lie above 0 and not above 1.")
        self._part, self._whole = (
            Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
        )

    def least_size(self, size):
        """Return the minimum size of a set that can be similar to one of ``size``."""
        return -(-size * self._part // self._whole)

    def least_overlap(self, size, other_size):
        """Return the minimum number of tokens that sets of these sizes must share to be similar."""
        return -(-(size + other_size) * self._part // (self._part + self._whole))

    def is_reached(self, overlap, size, other_size):
        """Return whether sets of these sizes that share ``overlap`` tokens meet the threshold."""
        return overlap * (self._part + self._whole) >= (size + other_size) * self._part

    def probe_prefix(self, size):
        """Return the prefix length that guarantees a shared token with any similar set."""
        return size - self.least_size(size) + 1

    def index_prefix(self, size):
        """Return the prefix length that guarantees a shared token with any similar set of equal or larger size."""
        return size - self.least_overlap(size, size) + 1


class SetTable:
    """Prefix-indexed sets in ascending size order. Set ``i`` holds the next ``stored_counts[i]`` tokens, ascending."""

    def __init__(
        self,
        sizes: np.ndarray,
        stored_counts: np.ndarray,
        tokens: np.ndarray,
        threshold: JaccardThreshold,
    ):
        self._sizes = sizes
        self._threshold = threshold
        self._bounds = offsets(stored_counts)
        vocabulary, self._tokens = np.unique(tokens, return_inverse=True)
        self._marks = np.zeros(len(vocabulary), np.int32)
        self._owners = np.repeat(np.arange(len(sizes)), stored_counts)
        self._by_owner = self._owners * len(vocabulary) + self._tokens
        omitted_counts = sizes - stored_counts
        self._probe_ends = self._bounds[:-1] + np.maximum(
            threshold.probe_prefix(sizes) - omitted_counts, 0
        )
        indexed_pos = concat_ranges(
            self._bounds[:-1],
            np.maximum(threshold.index_prefix(sizes) - omitted_counts, 0),
        )
        index_keys = self._tokens[indexed_pos] * len(sizes) + self._owners[indexed_pos]
        order = np.argsort(index_keys)
        self._index = index_keys[order]
        self._indexed = indexed_pos[order]

    def links(self, *group_labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set with the earlier similar sets that differ from it in every array of ``group_labels``."""
        for probe in range(len(self._sizes)):
            probe_pos, candidate_pos = self._first_common_tokens(probe)
            is_cross_group = np.logical_and.reduce(
                [
                    labels[self._owners[candidate_pos]] != labels[probe]
                    for labels in group_labels
                ]
            )
            probe_pos, candidate_pos = (
                probe_pos[is_cross_group],
                candidate_pos[is_cross_group],
            )
            for overlap_bound in (
                self._positional_bound,
                self._suffix_bound,
                self._overlap,
            ):
                if len(candidate_pos):
                    min_overlap = self._threshold.least_overlap(
                        self._sizes[probe], self._sizes[self._owners[candidate_pos]]
                    )
                    may_match = (
                        overlap_bound(probe, probe_pos, candidate_pos) >= min_overlap
                    )
                    probe_pos, candidate_pos = (
                        probe_pos[may_match],
                        candidate_pos[may_match],
                    )
            if len(candidate_pos):
                yield probe, self._owners[candidate_pos]

    def _first_common_tokens(self, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Probe the prefix index and locate the first shared token of each candidate that passes the size filter."""
        first_candidate = np.searchsorted(
            self._sizes, self._threshold.least_size(self._sizes[probe])
        )
        prefix = np.arange(self._bounds[probe], self._probe_ends[probe])
        posting_keys = self._tokens[prefix] * len(self._sizes)
        starts = np.searchsorted(self._index, posting_keys + first_candidate)
        counts = np.searchsorted(self._index, posting_keys + probe) - starts
        candidate_pos = self._indexed[concat_ranges(starts, counts)]
        _, first_indices = np.unique(self._owners[candidate_pos], return_index=True)
        return np.repeat(prefix, counts)[first_indices], candidate_pos[first_indices]

    def _positional_bound(
        self, probe: int, probe_pos: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        return np.minimum(
            self._bounds[probe + 1] - probe_pos,
            self._ends(candidate_pos) - candidate_pos,
        )

    def _suffix_bound(
        self, probe: int, probe_pos: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        """Bound the overlap by splitting both suffixes at the same pivots and summing the shorter part of each pair."""
        probe_splits = (
            probe_pos
            + np.outer(
                np.arange(_SUFFIX_PARTS + 1), self._bounds[probe + 1] - probe_pos
            )
            // _SUFFIX_PARTS
        )
        pivots = (
            self._owners[candidate_pos] * len(self._marks)
            + self._tokens[probe_splits[1:-1]]
        )
        candidate_splits = np.vstack(
            [
                candidate_pos,
                np.searchsorted(self._by_owner, pivots),
                self._ends(candidate_pos),
            ]
        )
        return np.minimum(
            np.diff(probe_splits, axis=0), np.diff(candidate_splits, axis=0)
        ).sum(axis=0)

    def _overlap(
        self, probe: int, probe_pos: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        probe_tokens = self._tokens[probe_pos.min() : self._bounds[probe + 1]]
        lengths = self._ends(candidate_pos) - candidate_pos
        self._marks[probe_tokens] = 1
        overlaps = np.add.reduceat(
            self._marks.take(self._tokens.take(concat_ranges(candidate_pos, lengths))),
            offsets(lengths)[:-1],
        )
        self._marks[probe_tokens] = 0
        return overlaps

    def _ends(self, positions: np.ndarray) -> np.ndarray:
        return self._bounds[self._owners[positions] + 1]
