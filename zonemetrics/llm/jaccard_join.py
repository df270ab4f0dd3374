"""Exact Jaccard similarity self-join on word shingles, using rare-first prefix filtering.

1. Count shingles across the corpus and sort each document's shingles from rare to common. Similar sets must share
   a prefix shingle, so a document whose prefix has only unique shingles cannot match another.
2. Deduplicate identical sets and partition the distinct sets into blocks of bounded size, co-locating likely matches.
3. Join on prefix shingles to find the blocks each set must be compared with. Each pair of blocks is a *tile*.
4. Within each tile, apply the length, positional and suffix filters and verify the remaining candidates. A pair of
   sets belongs to only one tile, so it is verified once. A tile emits one row per set, never one per pair.
5. Merge the groups from all tiles into connected components.

Counting links requires visiting every similar pair. When only the components are needed, large groups of
near-duplicates are first connected into *clusters* (the ``clan`` column), and pairs within a cluster are skipped.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from zonemetrics.llm.arrays import (
    RollingHash,
    Words,
    offsets,
    lookup_indices,
    concat_ranges,
    run_starts,
)
from zonemetrics.llm.clans import find_clusters, prefix_tokens
from zonemetrics.llm.columns import DOC_KEY_COLUMNS, document_key, wrapped
from zonemetrics.llm.scratch import Scratch
from zonemetrics.llm.set_filters import SetTable, JaccardThreshold
from zonemetrics.llm.shards import (
    SHARD_BYTES,
    Channel,
    Shard,
    ShardedCorpus,
    pack_routes,
    explode_copies,
)
from zonemetrics.operators.components import find_component_roots
from zonemetrics.operators.lookup import broadcast_if_small, lookup_join

# A token packs a shingle's log frequency into the bits above its hash, so an ascending sort puts rare shingles first.
_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 3
_TOKEN_BYTES = 8
_SET_OVERHEAD_BYTES = 64

_MEMBERS_SCHEMA = (
    "doc_id BIGINT, id BIGINT, fingerprint BIGINT, copies BIGINT, digest BINARY, size BIGINT,"
    " n_probed BIGINT, n_indexed BIGINT, tokens ARRAY<BIGINT>"
)
_DISTINCT_SHINGLES = Channel("present", tag="u4")
_REPEATED_SHINGLES = Channel("again", tag="u4", times="u4")
_FREQUENCY_LEVELS = Channel("levels", tag="u4", level="u1")


def find_similar_documents(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns, per input row, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component,
    including its own) and ``n_links`` (the number of other rows it is directly linked to).

    ASCII letters are lowercased, and shingles are compared by a 56-bit hash. A text with fewer than ``shingle_words``
    words forms one shingle. Texts that are null or have no words are never linked. Duplicate rows count as copies of
    each other. Ids may be null or duplicated; ``component_id`` is null only if all ids in the component are null.
    Long texts are not truncated, empty input yields empty output, and other columns are ignored.
    """
    flagged_docs = _flag_first_in_group(
        docs, JaccardThreshold(similarity), shingle_words, shard_bytes, _join_sets
    )
    return explode_copies(
        flagged_docs.select("doc_id", "n_shingles", "component_id", "n_links", "copies")
    )


def deduplicate_similar_documents(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Keep one row, with all its columns, from each component found by :func:`find_similar_documents`.

    The row with the smallest id is kept. Ties are broken by a hash of the text, then by a hash of the whole row.
    Links are not counted, so the cost is linear in the number of near-duplicates of a document.
    """
    flagged_docs = _flag_first_in_group(
        docs, JaccardThreshold(similarity), shingle_words, shard_bytes, _join_clusters
    )
    non_empty_docs = flagged_docs.filter("n_shingles > 0").select(
        *DOC_KEY_COLUMNS, "is_first", "copies"
    )
    duplicates = Scratch(docs.sparkSession, "jaccard-join").keep(
        non_empty_docs.filter("NOT is_first OR copies > 1")
    )
    keyed_rows = wrapped(docs, *document_key())
    tied_rows = keyed_rows.join(
        broadcast_if_small(duplicates.filter("is_first")), DOC_KEY_COLUMNS, "semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(xxhash64(to_json("row")))
    )
    deduplicated_rows = (
        tied_rows.withColumn("turn", row_number).filter("turn = 1").select("row.*")
    )
    return (
        keyed_rows.join(
            broadcast_if_small(duplicates.select(*DOC_KEY_COLUMNS)),
            DOC_KEY_COLUMNS,
            "anti",
        )
        .select("row.*")
        .union(deduplicated_rows)
    )


def _flag_first_in_group(
    docs: DataFrame,
    threshold: JaccardThreshold,
    shingle_words: int,
    shard_bytes: int,
    join_fn: Callable[..., DataFrame],
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    corpus = ShardedCorpus(docs, shard_bytes)
    levels = corpus.answer(
        corpus.ask(partial(_report_shingles, shingle_words)), _count_shingles
    )
    with Scratch(docs.sparkSession, "jaccard-join") as scratch:
        members = scratch.write(
            corpus.deliver(
                levels, partial(_order_sets, shingle_words, threshold), _MEMBERS_SCHEMA
            )
        )
        set_columns = [
            first(name).alias(name)
            for name in ("size", "n_probed", "n_indexed", "tokens")
        ]
        distinct_sets = (
            members.filter("n_probed > 0")
            .groupBy("digest")
            .agg(F.sum("copies").alias("rows"), *set_columns)
        )
        sets = scratch.write(
            distinct_sets.withColumn("set", monotonically_increasing_id())
        )
        matches = scratch.write(join_fn(scratch, sets, threshold, shard_bytes))
        grouped_docs = scratch.keep(_with_groups(members, sets, matches))
    group_minimums = grouped_docs.groupBy("group").agg(
        F.min("doc_id").alias("component_id"),
        F.min(struct(*DOC_KEY_COLUMNS)).alias("first"),
    )
    return lookup_join(grouped_docs, group_minimums, ["group"]).withColumn(
        "is_first", struct(*DOC_KEY_COLUMNS) == col("first")
    )


def _shingle_sets(shard: Shard, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted, distinct shingle hashes in one flat array, and the count per document."""
    words = Words.of(pc.ascii_lower(shard.rows["text"]))
    counts = np.maximum(
        words.counts() - shingle_words + 1, np.minimum(words.counts(), 1)
    )
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.minimum(starts + shingle_words, np.repeat(words.bounds[1:], counts))
    hashes = RollingHash(len(words.values))(words.hashes(), starts, ends) >> np.uint64(
        64 - _HASH_BITS
    )
    for doc_hashes in np.split(hashes, np.cumsum(counts)):
        doc_hashes.sort()
    doc_indices = np.repeat(np.arange(len(counts)), counts)
    is_distinct = run_starts(doc_indices, hashes)
    return hashes[is_distinct], np.bincount(
        doc_indices[is_distinct], minlength=len(counts)
    )


def _report_shingles(shingle_words: int, shard: Shard) -> pa.Table:
    routes, counts = np.unique(
        shard.route(_shingle_sets(shard, shingle_words)[0]), return_counts=True
    )
    repeated_routes = routes[counts > 1]
    return pa.concat_tables(
        [
            _DISTINCT_SHINGLES.send(shard.number, routes >> 32, tag=routes),
            _REPEATED_SHINGLES.send(
                shard.number,
                repeated_routes >> 32,
                tag=repeated_routes,
                times=counts[counts > 1] - 1,
            ),
        ]
    )


def _count_shingles(address: int, mail: pa.Table) -> pa.Table:
    """Aggregate shingle counts and send each shard the frequency levels of its shared shingles.

    Two shingles may collide on a tag. This inflates both counts equally for all documents, so no link is missed.
    """
    (reported, senders), (repeated, _) = _DISTINCT_SHINGLES.receive(
        mail
    ), _REPEATED_SHINGLES.receive(mail)
    tags, counts = np.unique(reported["tag"], return_counts=True)
    np.add.at(counts, np.searchsorted(tags, repeated["tag"]), repeated["times"])
    levels = (_LEVELS_PER_DOUBLING * np.log2(counts[counts > 1])).astype(np.uint8)
    level_indices = lookup_indices(reported["tag"], tags[counts > 1])
    is_shared = level_indices >= 0
    return _FREQUENCY_LEVELS.send(
        address,
        senders[is_shared],
        tag=reported["tag"][is_shared],
        level=levels[level_indices[is_shared]],
    )


def _order_sets(
    shingle_words: int, threshold: JaccardThreshold, shard: Shard, mail: pa.Table
) -> pa.Table:
    """Return each document's shared tokens, rarest first, and how many fall in its probe and index prefixes."""
    hashes, sizes = _shingle_sets(shard, shingle_words)
    frequencies, addresses = _FREQUENCY_LEVELS.receive(mail)
    levels = np.append(frequencies["level"], 0)[
        lookup_indices(shard.route(hashes), pack_routes(addresses, frequencies["tag"]))
    ]
    tokens = levels.astype(np.int64) << _HASH_BITS | hashes.view(np.int64)
    bounds = offsets(sizes)
    n_unique = np.diff(offsets(levels == 0)[bounds])
    n_probed = np.minimum(threshold.probe_prefix(sizes), sizes) - n_unique
    digests = [None] * len(sizes)
    shared_tokens = [None] * len(sizes)
    for row in np.flatnonzero(n_probed > 0):
        sorted_tokens = np.sort(tokens[bounds[row] : bounds[row + 1]])
        digests[row], shared_tokens[row] = (
            xxhash.xxh3_128_digest(sorted_tokens.tobytes()),
            sorted_tokens[n_unique[row] :],
        )
    return pa.table(
        {
            **{
                name: shard.rows[name]
                for name in ("doc_id", *DOC_KEY_COLUMNS, "copies")
            },
            "digest": pa.array(digests, pa.binary()),
            "size": sizes,
            "n_probed": n_probed,
            "n_indexed": threshold.index_prefix(sizes) - n_unique,
            "tokens": pa.array(shared_tokens, pa.list_(pa.int64())),
        }
    )


def _join_clusters(
    scratch: Scratch, sets: DataFrame, threshold: JaccardThreshold, block_bytes: int
) -> DataFrame:
    """Like :func:`_join_sets`, but skip pairs within a cluster. Components are the same; ``links`` is incomplete."""
    clusters = find_clusters(scratch, sets, threshold)
    prefixes = _extract_prefixes(sets).join(
        broadcast_if_small(clusters.select("set", "clan")), "set", "left"
    )
    tiles = _assign_tiles(
        scratch, prefixes.withColumn("clan", coalesce("clan", "set")), block_bytes
    )
    return _verified(tiles, sets, threshold).unionByName(
        clusters.select("set", "root"), allowMissingColumns=True
    )


def _join_sets(
    scratch: Scratch, sets: DataFrame, threshold: JaccardThreshold, block_bytes: int
) -> DataFrame:
    """Return one row per tile and linked ``set``, with its tile-local ``root`` and linked row count (``links``)."""
    return _verified(
        _assign_tiles(
            scratch, _extract_prefixes(sets).withColumn("clan", col("set")), block_bytes
        ),
        sets,
        threshold,
    )


def _extract_prefixes(sets: DataFrame) -> DataFrame:
    estimated_bytes = (_TOKEN_BYTES * size("tokens") + _SET_OVERHEAD_BYTES).alias(
        "bytes"
    )
    return sets.select(
        "set", "n_indexed", estimated_bytes, prefix_tokens().alias("prefix")
    )


def _assign_tiles(scratch: Scratch, prefixes: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each set to the tiles where it shares a prefix token with a set from another cluster.

    A token's ``leader`` is the lowest-id cluster containing it, which is a large cluster if there is one. The
    leader's members are never joined with each other's blocks, so they only incur the cost of comparisons with
    sets outside the cluster.
    """
    exploded = prefixes.select("*", posexplode("prefix").alias("position", "token"))
    postings = exploded.select(
        "token",
        "set",
        "clan",
        "bytes",
        (col("position") < col("n_indexed")).alias("indexed"),
    )
    has_candidates = (F.min("clan") < F.max("clan")) & F.max("indexed")
    leaders = (
        postings.groupBy("token")
        .agg(F.min("clan").alias("leader"), has_candidates.alias("useful"))
        .filter("useful")
    )
    postings = scratch.write(
        lookup_join(postings, leaders.drop("useful"), ["token"], "inner")
    )

    block_postings = scratch.write(
        postings.join(_assign_blocks(scratch, postings, block_bytes), "set")
    ).withColumn("leads", _is_leader())
    token_blocks = block_postings.groupBy("token", "leads", col("block").alias("other"))
    joinable_leader_flags = when(col("leads"), lit([False])).otherwise(
        lit([False, True])
    )
    candidate_blocks = token_blocks.agg(
        F.max("indexed").alias("other_indexed")
    ).withColumn("leads", explode(joinable_leader_flags))
    block_pairs = block_postings.join(candidate_blocks, ["token", "leads"]).filter(
        col("indexed") | col("other_indexed")
    )
    tile_key = [
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
    ]
    return block_pairs.select("set", "clan", "block", *tile_key).distinct()


def _is_leader() -> Column:
    return col("clan") == col("leader")


def _assign_blocks(
    scratch: Scratch, postings: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign each set a ``block`` by hashing its lowest ``leader`` id, salting large groups to limit skew.

    Members of the leader cluster and non-members are salted in opposite directions, so few blocks contain both.
    """
    min_leaders = postings.groupBy("set", "clan", "bytes").agg(
        F.min("leader").alias("leader")
    )
    set_leaders = scratch.write(min_leaders.withColumn("leads", _is_leader()))
    n_blocks = math.ceil(
        (set_leaders.agg(F.sum("bytes")).first()[0] or 1) / block_bytes
    )
    salt_counts = set_leaders.groupBy("leader", "leads").agg(
        ceil(2 * F.sum("bytes") / block_bytes).alias("parts")
    )
    salt = pmod(xxhash64("set"), col("parts")) * when(col("leads"), -1).otherwise(1)
    block = pmod(pmod(xxhash64("leader"), n_blocks) + salt, n_blocks)
    return lookup_join(set_leaders, salt_counts, ["leader", "leads"]).select(
        "set", block.alias("block")
    )


def _verified(
    tiles: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    def join_tile(table: pa.Table) -> pa.Table:
        return _join_tile(table, threshold)

    tile_sets = tiles.join(sets.select("set", "size", "rows", "tokens"), "set")
    return tile_sets.groupBy("low", "high").applyInArrow(
        join_tile, "set BIGINT, root BIGINT, links BIGINT"
    )


def _join_tile(table: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    table = table.sort_by([("size", "ascending"), ("set", "ascending")])
    set_ids, sizes, row_counts, clusters, blocks = (
        table[name].to_numpy() for name in ("set", "size", "rows", "clan", "block")
    )
    token_counts = pc.list_value_length(table["tokens"]).to_numpy()
    tokens = pc.list_flatten(table["tokens"]).to_numpy()
    exclusion_keys = (
        [clusters] if table["low"][0] == table["high"][0] else [clusters, blocks]
    )
    parents = np.arange(len(set_ids))
    link_counts = np.zeros(len(set_ids), np.int64)
    for probe, matches in SetTable(sizes, token_counts, tokens, threshold).links(
        *exclusion_keys
    ):
        link_counts[probe] += row_counts[matches].sum()
        link_counts[matches] += row_counts[probe]
        roots = _find_roots(parents, matches)
        parents[probe] = parents[roots] = parents[matches] = roots.min()
    linked = np.flatnonzero(link_counts)
    return pa.table(
        {
            "set": set_ids[linked],
            "root": set_ids[_find_roots(parents, linked)],
            "links": link_counts[linked],
        }
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(parent_nodes := parents[nodes], nodes):
        nodes = parent_nodes
    return nodes


def _with_groups(members: DataFrame, sets: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each document with ``n_shingles``, ``n_links`` and a ``group`` key unique to its connected component."""
    roots = find_component_roots(matches, "set", "root").withColumnRenamed(
        "node", "set"
    )
    link_counts = matches.groupBy("set").agg(F.sum("links").alias("links"))
    set_components = (
        sets.select("set", "digest", "rows")
        .join(roots, "set", "left")
        .join(link_counts, "set", "left")
    )
    candidate_docs = members.filter("n_probed > 0").join(set_components, "digest")
    all_docs = candidate_docs.unionByName(
        members.filter("n_probed <= 0"), allowMissingColumns=True
    )
    group = when(col("set").isNull(), array(*DOC_KEY_COLUMNS)).otherwise(
        array(coalesce("root", "set"))
    )
    n_links = when(
        col("size") > 0, coalesce("rows", "copies") - 1 + coalesce("links", lit(0))
    ).otherwise(0)
    return all_docs.select(
        "doc_id",
        *DOC_KEY_COLUMNS,
        "copies",
        col("size").alias("n_shingles"),
        n_links.alias("n_links"),
        group.alias("group"),
    )
