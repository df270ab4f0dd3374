"""NumPy and Arrow steps that several operators run inside their tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd multiplier, the golden ratio in 64 bits, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """The words of several texts, end to end. Text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split texts at ASCII white space. A null text has no words."""
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        pieces = pc.ascii_split_whitespace(texts.fill_null(""))
        filled = pc.greater(pc.binary_length(pieces.values), 0)
        blanks = np.flatnonzero(~filled.to_numpy(zero_copy_only=False))
        bounds = pieces.offsets.to_numpy()
        return cls(
            pieces.values.filter(filled), bounds - np.searchsorted(blanks, bounds)
        )

    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[
            encoded.indices.to_numpy()
        ]


class RollingHash:
    """Polynomial hashes of any stretches of a sequence of up to ``capacity`` 64-bit values."""

    def __init__(self, capacity: int):
        self._powers = np.full(capacity, _BASE, np.uint64).cumprod()
        self._inverses = np.full(capacity, _INVERSE, np.uint64).cumprod()

    def __call__(
        self, values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * self._inverses[starts]
        return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_BASE)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive integers from each ``starts[i]``, end to end."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several stretches of the given lengths starts when they lie end to end, and where all end."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def latest(flags: np.ndarray) -> np.ndarray:
    """For each place, the nearest flagged place at or before it."""
    return np.maximum.accumulate(np.arange(len(flags)) * flags)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order. Spans that touch are joined."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def lookup_indices(
    values: np.ndarray | pa.Array, known: np.ndarray | pa.Array
) -> np.ndarray:
    """The place of each value among the ``known`` ones, or -1."""
    return pc.index_in(pa.array(values), pa.array(known)).fill_null(-1).to_numpy()


def bounded_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most ``text_bytes`` of ``text`` besides their first row."""
    for batch in batches:
        parts = (
            np.cumsum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
            )
            // text_bytes
        )
        for start, end in pairwise([*np.flatnonzero(run_starts(parts)), len(batch)]):
            yield batch.slice(start, end - start)
