"""Reuse (LRU stack) distances: the number of distinct keys between consecutive accesses to the same key.

The access sequence is range-partitioned into slices that are scanned in parallel. Each scan resolves reuses
within its slice. Up to a given depth, reuses across slices depend only on each slice's first and last
distinct keys, so a second scan over that small set resolves them.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from zonemetrics.operators.slices import SliceBoundaries
from zonemetrics.session import materialize

# Number of slices that receive a slice's LRU state in each pass; a million slices would take four passes.
_FAN_OUT = 32


def compute_reuse_distances(
    df: DataFrame, key_col: str, order_cols: list[str], depth: int
) -> DataFrame:
    """Count the rows (``n``) at each reuse ``distance`` below ``depth``; all other rows get a null distance.

    ``order_cols`` must uniquely order the rows. Keys are compared by their 64-bit hash.
    """
    boundaries = SliceBoundaries(df, [], order_cols)
    sliced = (
        boundaries.assign(df)
        if boundaries.count > 1
        else df.withColumn("_slice", lit(0))
    )
    hashed = sliced.select("_slice", xxhash64(key_col).alias("_key"), *order_cols)
    ordered = hashed.repartitionById(boundaries.count, "_slice").sortWithinPartitions(
        *order_cols
    )
    scan_results = materialize(
        _scan_reuse_distances(ordered.select("_slice", "_key"), depth)
    )
    counts = scan_results.filter(col("role") == "count").select(
        col("place").alias("distance"), "n"
    )
    if boundaries.count > 1:
        counts = counts.unionByName(
            _compute_cross_slice_corrections(scan_results, depth, boundaries.count)
        )
    return counts.groupBy("distance").agg(F.sum("n").alias("n"))


def _compute_cross_slice_corrections(
    scan_results: DataFrame, depth: int, num_slices: int
) -> DataFrame:
    """Return count deltas that move each slice's first accesses from the null distance to their actual distance."""

    def get_boundary_keys(role: str) -> DataFrame:
        position = col("_slice").cast("long") * depth + col("place")
        return scan_results.filter(col("role") == role).select(
            "_slice", "key", position.alias("position")
        )

    accesses = _get_preceding_lru_state(
        get_boundary_keys("last"), depth, num_slices
    ).unionByName(get_boundary_keys("first"))
    ordered = accesses.repartition("_slice").sortWithinPartitions("_slice", "position")
    reuses = (
        _scan_reuse_distances(ordered.select("_slice", "key"), depth)
        .filter(col("role") == "count")
        .dropna(subset=["place"])
    )
    increments = reuses.select(col("place").alias("distance"), "n")
    null_decrement = struct(
        lit(None).cast("int").alias("distance"), (-col("n")).alias("n")
    )
    return increments.select(inline(array(struct("distance", "n"), null_decrement)))


def _get_preceding_lru_state(
    last_accesses: DataFrame, depth: int, num_slices: int
) -> DataFrame:
    """For each slice, return the last accesses of the ``depth`` most recently used keys in all preceding slices."""
    slice_id = col("_slice")
    recency = row_number().over(Window.partitionBy(slice_id).orderBy(desc("position")))
    lru_state = last_accesses.withColumn("_slice", slice_id + 1).filter(
        slice_id < num_slices
    )
    stride = 1
    while stride < num_slices:
        targets = sequence(
            slice_id,
            least(slice_id + stride * (_FAN_OUT - 1), lit(num_slices - 1)),
            lit(stride),
        )
        propagated = lru_state.withColumn("_slice", explode(targets))
        latest = propagated.groupBy(slice_id, "key").agg(
            F.max("position").alias("position")
        )
        lru_state = (
            latest.withColumn("recency", recency)
            .filter(col("recency") <= depth)
            .drop("recency")
        )
        stride *= _FAN_OUT
    return lru_state


def _scan_reuse_distances(accesses: DataFrame, depth: int) -> DataFrame:
    """Scan sorted (slice, key) rows in Arrow batches, keeping the last ``depth`` distinct keys between batches.

    For each slice, emit a ``count`` row per distance, plus its ``first`` and ``last`` distinct keys in
    order. The UDF is a closure, so executors do not need this package installed.
    """

    def count_preceding_smaller(values: np.ndarray) -> np.ndarray:
        """Count the smaller values that precede each value. Each pair is counted at its highest differing bit."""
        indices = np.arange(len(values))
        counts, order = np.zeros_like(indices), indices
        for bit in reversed(range(int(values.max()).bit_length())):
            prefixes = values[order] >> bit
            is_set = prefixes & 1
            zeros_before = indices - (np.cumsum(is_set) - is_set)
            group_start = np.maximum.accumulate(
                indices * (np.diff(prefixes >> 1, prepend=-1) != 0)
            )
            counts[order] += is_set * (zeros_before - zeros_before[group_start])
            order = np.concatenate([order[is_set == 0], order[is_set == 1]])
        return counts

    def compute_distances(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each access's reuse distance, capped at ``depth``, and the distinct keys ordered by last access.

        The distance is the number of intervening accesses whose own previous access, if any, precedes this key's.
        """
        sort_order = np.argsort(keys, kind="stable")
        is_reuse = keys[sort_order[1:]] == keys[sort_order[:-1]]
        gap_starts = np.zeros_like(sort_order)
        gap_starts[sort_order[1:][is_reuse]] = sort_order[:-1][is_reuse] + 1
        distances = np.where(
            gap_starts > 0, count_preceding_smaller(gap_starts) - gap_starts, depth
        )
        return np.minimum(distances, depth), np.delete(keys, sort_order[:-1][is_reuse])

    def scan_slice(batches: Iterator[np.ndarray]) -> Iterator[tuple]:
        counts = np.zeros(depth + 1, np.int64)
        first_keys = last_keys = np.empty(0, np.int64)
        for keys in batches:
            distances, keys_by_recency = compute_distances(
                np.concatenate([last_keys, keys])
            )
            counts += np.bincount(distances[len(last_keys) :], minlength=depth + 1)
            first_keys = np.concatenate(
                [first_keys, keys[distances[len(last_keys) :] == depth]]
            )[:depth]
            last_keys = keys_by_recency[-depth:]
        yield from (
            ("count", distance, None, n)
            for distance, n in zip([*range(depth), None], counts)
            if n
        )
        yield from (("first", index, key, None) for index, key in enumerate(first_keys))
        yield from (("last", index, key, None) for index, key in enumerate(last_keys))

    def split_by_slice(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            slice_ids, offsets = np.unique(
                batch.column(0).to_numpy(), return_index=True
            )
            yield from zip(
                slice_ids.tolist(), np.split(batch.column(1).to_numpy(), offsets[1:])
            )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64()
        for slice_id, chunks in groupby(split_by_slice(batches), key=itemgetter(0)):
            rows = [(slice_id, *row) for row in scan_slice(map(itemgetter(1), chunks))]
            yield pa.record_batch(
                list(map(pa.array, zip(*rows), types)),
                ["_slice", "role", "place", "key", "n"],
            )

    return accesses.mapInArrow(
        scan_partition, "_slice INT, role STRING, place INT, key BIGINT, n BIGINT"
    )
