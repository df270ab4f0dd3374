"""Remove long word sequences that also occur in an earlier document, using fixed-block anchors.

Every document is split into blocks of half a window, so each window contains at least one whole block. Those blocks
form the index, and every rolling block of every document probes it. Most probes miss, at a cost of four bytes.
A hit is extended word by word to the left and right, up to the window length. Extensions that match one in an
earlier document overlap and are merged into maximal duplicate spans.

Extensions are compared by a digest of their bytes rather than pairwise. The cost of a passage is therefore linear
in the number of documents containing it, and its destination receives it only once per source shard.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from zonemetrics.llm.arrays import (
    RollingHash,
    Words,
    latest,
    merge_spans,
    lookup_indices,
    concat_ranges,
    run_starts,
)
from zonemetrics.llm.shards import (
    SHARD_BYTES,
    Channel,
    Shard,
    ShardedCorpus,
    pack_routes,
    explode_copies,
)

_RESULT_SCHEMA = (
    "doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT,"
    " spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, copies BIGINT"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_DIGEST_DTYPE = np.dtype([("high", "u8"), ("low", "u4"), ("address", "u4")])
_WORD_AND_SPACE = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")

_ANCHORS = Channel("anchors", tag="u4")
_PROBES = Channel("probes", tag="u4")
_HITS = Channel("hits", tag="u4")
_EXTENSIONS = Channel("extensions", high="u8", low="u4", start="u4", id="i8")
_REPEATS = Channel("repeats", start="u4")
# An extension duplicated within a shard is removed if its first occurrence is removed or has a smaller document id.
_DUPLICATES = Channel("twins", start="u4", first="i4")
_REPEATS_FIRST = -1


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns, per input row, ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``spans``, the
    maximal removed runs as half-open word ranges. Words are compared without normalization, ignoring the
    whitespace between them. Retained words keep their trailing whitespace.

    Windows are matched against the original input, not the deduplicated text. Documents with equal ids, including
    duplicate rows, are not deduplicated against each other; null ids are equal and sort last. Null text becomes
    empty, long texts are never split across shards, empty input gives empty output, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    corpus = ShardedCorpus(docs, shard_bytes)
    block = (window + 1) // 2
    hits = corpus.answer(corpus.ask(partial(_index_and_probe, block)), _match_probes)
    repeats = corpus.answer(
        corpus.deliver(hits, partial(_extend_hits, block, window)), _compare_extensions
    )
    return explode_copies(
        corpus.deliver(repeats, partial(_remove_repeats, window), _RESULT_SCHEMA)
    )


def _rolling_blocks(
    shard: Shard, words: Words, block: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and routing key of every run of ``block`` consecutive words within a document."""
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts() - block + 1, 0))
    return starts, shard.route(
        RollingHash(len(words.values))(words.hashes(), starts, starts + block)
    )


def _index_and_probe(block: int, shard: Shard) -> pa.Table:
    words = Words.of(shard.rows["text"])
    starts, block_keys = _rolling_blocks(shard, words, block)
    anchors = np.unique(
        block_keys[(starts - words.bounds[words.owners()[starts]]) % block == 0]
    )
    distinct_keys, counts = np.unique(block_keys, return_counts=True)
    # Every anchor matches its own probe, so a hit requires two probes. Any more would be redundant.
    probes = np.repeat(distinct_keys, np.minimum(counts, 2))
    return pa.concat_tables(
        [
            _ANCHORS.send(shard.number, anchors >> 32, tag=anchors),
            _PROBES.send(shard.number, probes >> 32, tag=probes),
        ]
    )


def _match_probes(address: int, mail: pa.Table) -> pa.Table:
    anchors, _ = _ANCHORS.receive(mail)
    probes, senders = _PROBES.receive(mail)
    anchor_indices = lookup_indices(probes["tag"], anchors["tag"])
    hits = np.flatnonzero(anchor_indices >= 0)
    hits = hits[np.bincount(anchor_indices[hits])[anchor_indices[hits]] > 1]
    return _HITS.send(address, senders[hits], tag=probes["tag"][hits])


def _extend_hits(block: int, window: int, shard: Shard, mail: pa.Table) -> pa.Table:
    """Route each distinct window around a hit by its digest, along with the smallest document id containing it."""
    words = Words.of(shard.rows["text"])
    doc_indices = words.owners()
    starts, block_keys = _rolling_blocks(shard, words, block)
    tags, senders = _HITS.receive(mail)
    hits = starts[lookup_indices(block_keys, pack_routes(senders, tags["tag"])) >= 0]
    leftmost = np.maximum(hits - (window - block), words.bounds[doc_indices[hits]])
    rightmost = np.minimum(hits, words.bounds[doc_indices[hits] + 1] - window)
    in_bounds = leftmost <= rightmost
    span_starts, span_ends = merge_spans(leftmost[in_bounds], rightmost[in_bounds] + 1)
    starts = concat_ranges(span_starts, span_ends - span_starts)

    digests = _hash_windows(words, starts, window)
    ids = shard.rows["id"].to_numpy()[doc_indices[starts]]
    first_indices = _find_first_occurrences(digests, ids)
    is_first = first_indices == np.arange(len(starts))
    unique_digests = digests[is_first]
    duplicates = np.flatnonzero(~is_first)
    first_refs = np.where(
        ids[duplicates] > ids[first_indices[duplicates]],
        _REPEATS_FIRST,
        starts[first_indices[duplicates]],
    )
    extensions = {
        "high": unique_digests["high"],
        "low": unique_digests["low"],
        "start": starts[is_first],
        "id": ids[is_first],
    }
    return pa.concat_tables(
        [
            _EXTENSIONS.send(
                shard.number, unique_digests["address"] % shard.count, **extensions
            ),
            _DUPLICATES.send(
                shard.number,
                np.full(len(duplicates), shard.number),
                start=starts[duplicates],
                first=first_refs,
            ),
        ]
    )


def _hash_windows(words: Words, starts: np.ndarray, window: int) -> np.ndarray:
    delimited_words = pc.binary_join_element_wise(words.values, "", " ")
    _, byte_offsets, content = delimited_words.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int32)
    content = content.to_pybytes()
    digests = bytearray()
    for start, end in zip(
        memoryview(byte_offsets[starts]), memoryview(byte_offsets[starts + window])
    ):
        digests += xxhash.xxh3_128_digest(content[start:end])
    return np.frombuffer(digests, _DIGEST_DTYPE)


def _find_first_occurrences(digests: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return, for each extension, the index of one with the same digest and the smallest document id."""
    order = np.lexsort((ids, digests["low"], digests["high"]))
    first_indices = np.empty_like(order)
    first_indices[order] = order[
        latest(run_starts(digests["high"][order], digests["low"][order]))
    ]
    return first_indices


def _compare_extensions(address: int, mail: pa.Table) -> pa.Table:
    extensions, senders = _EXTENSIONS.receive(mail)
    is_repeat = (
        extensions["id"]
        > extensions["id"][_find_first_occurrences(extensions, extensions["id"])]
    )
    duplicates, duplicate_senders = _DUPLICATES.receive(mail)
    return pa.concat_tables(
        [
            _REPEATS.send(
                address, senders[is_repeat], start=extensions["start"][is_repeat]
            ),
            _DUPLICATES.send(
                address,
                duplicate_senders,
                start=duplicates["start"],
                first=duplicates["first"],
            ),
        ]
    )


def _remove_repeats(window: int, shard: Shard, mail: pa.Table) -> pa.Table:
    words = Words.of(shard.rows["text"])
    repeats = _REPEATS.receive(mail)[0]["start"]
    duplicates = _DUPLICATES.receive(mail)[0]
    should_remove = (duplicates["first"] == _REPEATS_FIRST) | np.isin(
        duplicates["first"], repeats
    )
    starts = np.sort(
        np.concatenate([repeats, duplicates["start"][should_remove]])
    ).astype(np.int64)
    doc_offsets = np.searchsorted(starts, words.bounds)

    texts = shard.rows["text"].fill_null("").to_pylist()
    removed_counts = np.zeros(len(texts), np.int64)
    spans = [[] for _ in texts]
    for row in np.flatnonzero(np.diff(doc_offsets)):
        local_starts = (
            starts[doc_offsets[row] : doc_offsets[row + 1]] - words.bounds[row]
        )
        span_starts, span_ends = merge_spans(local_starts, local_starts + window)
        tokens = _WORD_AND_SPACE.findall(texts[row])
        texts[row] = "".join(
            "".join(tokens[start:end])
            for start, end in zip([0, *span_ends], [*span_starts, None])
        )
        removed_counts[row], spans[row] = (span_ends - span_starts).sum(), list(
            zip(span_starts.tolist(), span_ends.tolist())
        )
    return pa.table(
        {
            "doc_id": shard.rows["doc_id"],
            "text": pa.array(texts, pa.string()),
            "n_words": words.counts(),
            "n_removed": removed_counts,
            "spans": pa.array(spans, _SPANS_TYPE),
            "copies": shard.rows["copies"],
        }
    )
