"""Remove every long byte string that occurs more than once, using one suffix array per shard.

Per-shard suffix arrays find all repeats only if identical windows are in the same shard. Each window therefore
gets a content-defined anchor (a minimizer): the minimum hash of its fixed-length substrings. Consecutive windows
with the same anchor form a segment, and segments are partitioned by anchor.

Text is shuffled only when necessary. A segment with a unique anchor contains no repeat, and identical segments
are added to a suffix array once. If an anchor has too many distinct segments for one task, as at the boundary of
a very common passage, they are split again with longer anchors, up to the full window length.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    first,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)

from zonemetrics.llm.arrays import (
    RollingHash,
    bounded_batches,
    merge_spans,
    offsets,
    run_starts,
)
from zonemetrics.llm.columns import DOC_KEY_COLUMNS, document_key, text_or_empty
from zonemetrics.llm.induced_sorting import permuted_lcp, suffix_array
from zonemetrics.llm.scratch import Scratch
from zonemetrics.operators.lookup import lookup_join

_MAX_BATCH_BYTES = 1024 * 1024
_WINDOWS_PER_CHUNK = 64 * 1024
_MAX_SEGMENT_WINDOWS = 1024
_SLACK_REDUCTION = 7

# An excerpt is the ``text`` at byte offset ``base`` of a document. Start and end offsets are relative to the document.
_EXCERPT_KEY = [*DOC_KEY_COLUMNS, "base"]
_SEGMENTS_SCHEMA = "id BIGINT, fingerprint BIGINT, base BIGINT, start BIGINT, end BIGINT, anchor BIGINT, echoes BOOLEAN, digest BINARY"
_TEXTS_SCHEMA = "id BIGINT, fingerprint BIGINT, base BIGINT, text BINARY, anchor BIGINT, anchor_bytes BIGINT"
_SPANS_SCHEMA = "id BIGINT, fingerprint BIGINT, start BIGINT, end BIGINT"
_RESULT_SCHEMA = "doc_id BIGINT, kept BINARY, n_bytes BIGINT, n_removed BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def remove_repeated_bytes(
    docs: DataFrame, window: int = 400, shard_bytes: int = 1024 * 1024
) -> DataFrame:
    """Remove every sequence of ``window`` bytes of UTF-8 text that also occurs at any other position in the corpus.

    Returns, per input row, ``doc_id``, the remaining bytes ``kept``, ``n_bytes``, ``n_removed``, ``spans`` (the
    maximal removed runs, half-open) and ``text``, which is ``kept`` with invalid UTF-8 sequences replaced.

    All occurrences are removed, including the first, so ids do not affect the result and may be null or equal.
    Occurrences may overlap within a document but never cross document boundaries. A duplicate row counts as another
    occurrence. Null text is treated as empty, long texts are hashed in overlapping chunks, empty input gives empty
    output, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window needs at least one byte.")
    text_bytes = text_or_empty().cast("binary").alias("text")
    with Scratch(docs.sparkSession, "suffix-dedup") as scratch:
        excerpts = docs.select(
            *document_key(), lit(0).cast("long").alias("base"), text_bytes
        )
        repeats = reduce(
            DataFrame.unionByName,
            _find_repeated_spans(scratch, excerpts, window, shard_bytes),
        )
        spans = scratch.keep(
            repeats.groupBy(*DOC_KEY_COLUMNS).agg(
                collect_set(struct("start", "end")).alias("spans")
            )
        )
    keyed_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"), *document_key(), text_bytes
    )
    deduplicated = (
        keyed_docs.join(spans, DOC_KEY_COLUMNS, "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_remove_spans, _RESULT_SCHEMA)
    )
    return deduplicated.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _find_repeated_spans(
    scratch: Scratch, excerpts: DataFrame, window: int, shard_bytes: int
) -> Iterator[DataFrame]:
    """Yield spans that together cover all repeated windows. ``slack`` is the window length minus the anchor length."""
    slack = 3 * window // 4
    while True:
        segments = scratch.write(
            excerpts.mapInArrow(
                partial(_split_into_segments, window, slack), _SEGMENTS_SCHEMA
            )
        )
        shared_anchors = (
            segments.groupBy("anchor")
            .agg(_may_repeat())
            .filter("may_repeat")
            .select("anchor")
        )
        candidates = scratch.write(
            lookup_join(segments, shared_anchors, ["anchor"], "semi")
        )
        first_aggs = [
            first(name).alias(name)
            for name in [*_EXCERPT_KEY, "start", "end", "echoes"]
        ]
        distinct_segments = scratch.write(
            candidates.groupBy("anchor", "digest").agg(
                count("*").alias("copies"), *first_aggs
            )
        )
        duplicates = lookup_join(
            candidates,
            distinct_segments.filter("copies > 1").select("digest"),
            ["digest"],
            "semi",
        )
        yield duplicates.select(*DOC_KEY_COLUMNS, "start", "end")

        texts = scratch.write(_get_candidate_texts(excerpts, distinct_segments))
        needs_split = (col("anchor_bytes") > shard_bytes) & lit(slack > 0)
        bytes_to_sort, num_to_split = texts.agg(
            F.sum(when(~needs_split, length("text"))), count_if(needs_split)
        ).first()
        if bytes_to_sort:
            yield _find_repeats_sharded(
                texts.filter(~needs_split),
                window,
                math.ceil(bytes_to_sort / shard_bytes),
            )
        if not num_to_split:
            return
        excerpts = texts.filter(needs_split).select(*_EXCERPT_KEY, "text")
        slack = slack // _SLACK_REDUCTION


def _may_repeat() -> Column:
    """Build an aggregate that checks whether an anchor's segments can contain a repeated window."""
    return ((count("*") > 1) | F.max("echoes")).alias("may_repeat")


def _split_into_segments(
    window: int, slack: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rolling_hash = RollingHash(_WINDOWS_PER_CHUNK + window)
    for batch in bounded_batches(batches, _MAX_BATCH_BYTES):
        segments = [
            (
                row,
                offset + start,
                offset + end,
                anchor,
                anchor_repeats,
                xxhash.xxh3_128_digest(chunk[start:end]),
            )
            for row, text in enumerate(batch["text"].to_pylist())
            for offset, chunk in _iter_overlapping_chunks(text, window)
            for start, end, anchor, anchor_repeats in _iter_segments(
                chunk, window, slack, rolling_hash
            )
        ]
        if segments:
            rows, starts, ends, *metadata = zip(*segments)
            excerpt_keys = batch.select(_EXCERPT_KEY).take(list(rows))
            base = excerpt_keys["base"].to_numpy()
            columns = [
                *excerpt_keys.columns,
                base + starts,
                base + ends,
                *map(pa.array, metadata),
            ]
            yield pa.record_batch(
                columns, [*_EXCERPT_KEY, "start", "end", "anchor", "echoes", "digest"]
            )


def _iter_overlapping_chunks(text: bytes, window: int) -> Iterator[tuple[int, bytes]]:
    """Yield bounded, overlapping chunks with their offsets, such that every window is in exactly one chunk."""
    for offset in range(0, len(text) - window + 1, _WINDOWS_PER_CHUNK):
        yield offset, text[offset : offset + _WINDOWS_PER_CHUNK + window - 1]


def _iter_segments(
    text: bytes, window: int, slack: int, rolling_hash: RollingHash
) -> Iterator[tuple[int, int, int, bool]]:
    """Yield each segment's start, end and anchor, and whether that anchor occurs more than once in ``text``."""
    anchor_length = window - slack
    hashes = rolling_hash(
        np.frombuffer(text, np.uint8),
        slice(len(text) - anchor_length + 1),
        slice(anchor_length, None),
    ).view(np.int64)
    minimizers, lookahead = hashes, 0
    while lookahead < slack:
        step = min(lookahead + 1, slack - lookahead)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        lookahead = lookahead + step
    is_run_start = run_starts(minimizers)
    candidate_hashes = np.sort(hashes[hashes <= minimizers.max()])
    repeated_hashes = set(
        candidate_hashes[1:][candidate_hashes[1:] == candidate_hashes[:-1]].tolist()
    )
    starts = np.flatnonzero(is_run_start).tolist()
    for start, stop, anchor in zip(
        starts, [*starts[1:], len(minimizers)], minimizers[is_run_start].tolist()
    ):
        for segment_start in range(start, stop, _MAX_SEGMENT_WINDOWS):
            yield segment_start, min(
                segment_start + _MAX_SEGMENT_WINDOWS, stop
            ) + window - 1, anchor, anchor in repeated_hashes


def _get_candidate_texts(
    excerpts: DataFrame, distinct_segments: DataFrame
) -> DataFrame:
    """Return the bytes of each distinct segment that may still contain a repeat, with its anchor's total size."""
    anchor_sizes = distinct_segments.groupBy("anchor").agg(
        _may_repeat(), F.sum(col("end") - col("start")).alias("anchor_bytes")
    )
    candidates = lookup_join(
        distinct_segments, anchor_sizes.filter("may_repeat"), ["anchor"], "inner"
    )
    segment = struct("start", "end", "anchor", "anchor_bytes")
    segments_by_excerpt = candidates.groupBy(*_EXCERPT_KEY).agg(
        collect_list(segment).alias("pieces")
    )
    return excerpts.join(segments_by_excerpt, _EXCERPT_KEY).mapInArrow(
        _extract_segment_bytes, _TEXTS_SCHEMA
    )


def _extract_segment_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, _MAX_BATCH_BYTES):
        rows = np.repeat(np.arange(len(batch)), batch["pieces"].value_lengths())
        starts, ends, anchors, anchor_bytes = batch["pieces"].flatten().flatten()
        texts, base = batch["text"].to_pylist(), batch["base"].to_numpy()[rows]
        ranges = zip(
            rows.tolist(),
            (starts.to_numpy() - base).tolist(),
            (ends.to_numpy() - base).tolist(),
        )
        segments = pa.array([texts[row][start:end] for row, start, end in ranges])
        columns = [
            *batch.select(DOC_KEY_COLUMNS).take(rows).columns,
            starts,
            segments,
            anchors,
            anchor_bytes,
        ]
        yield pa.record_batch(
            columns, [*_EXCERPT_KEY, "text", "anchor", "anchor_bytes"]
        )


def _find_repeats_sharded(texts: DataFrame, window: int, num_shards: int) -> DataFrame:
    def process_shard(segments: pa.Table) -> pa.Table:
        return _find_repeats_in_shard(segments, window)

    sharded = texts.select(
        *_EXCERPT_KEY, "text", pmod(xxhash64("anchor"), num_shards).alias("shard")
    )
    return (
        sharded.repartition(num_shards, "shard")
        .distinct()
        .groupBy("shard")
        .applyInArrow(process_shard, _SPANS_SCHEMA)
    )


def _find_repeats_in_shard(segments: pa.Table, window: int) -> pa.Table:
    """Find repeated spans from adjacent suffix array entries with a common prefix of at least ``window`` bytes."""
    texts = segments["text"].to_pylist()
    bounds = offsets(np.array([len(text) + 1 for text in texts]))
    # Add two to each byte to reserve 1 as the segment separator and 0 as the end-of-shard sentinel.
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.uint16) + 2
    symbols[bounds[1:] - 1] = 1
    symbols[-1] = 0
    predecessors, lcp = permuted_lcp(symbols, suffix_array(symbols))
    remaining_bytes = np.repeat(bounds[1:] - 1, np.diff(bounds)) - np.arange(
        len(symbols)
    )
    is_repeat = np.minimum(lcp, remaining_bytes) >= window
    is_repeat[predecessors[is_repeat]] = True
    starts = np.flatnonzero(is_repeat)
    starts, ends = merge_spans(starts, starts + window)
    rows = np.searchsorted(bounds, starts, "right") - 1
    shift = segments["base"].to_numpy()[rows] - bounds[rows]
    return pa.table(
        [
            *segments.select(DOC_KEY_COLUMNS).take(rows).columns,
            starts + shift,
            ends + shift,
        ],
        [*DOC_KEY_COLUMNS, "start", "end"],
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in bounded_batches(batches, _MAX_BATCH_BYTES):
        texts = batch["text"].to_pylist()
        sizes = np.array([len(text) for text in texts])
        spans = [[] for _ in texts]
        for row in np.flatnonzero(batch["spans"].is_valid()):
            starts, ends = merge_spans(
                *map(np.asarray, batch["spans"][row].values.flatten())
            )
            texts[row] = b"".join(
                texts[row][start:end] for start, end in zip([0, *ends], [*starts, None])
            )
            spans[row] = list(zip(starts.tolist(), ends.tolist()))
        removed_counts = sizes - [len(text) for text in texts]
        columns = [
            batch["doc_id"],
            pa.array(texts, pa.binary()),
            sizes,
            removed_counts,
            pa.array(spans, span_type),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "kept", "n_bytes", "n_removed", "spans"]
        )
