"""Cluster large groups of near-duplicates in linear time before a similarity join.

The number of edges in a group of near-duplicates is quadratic in its size, but one edge per member is enough to
connect it. Each set with a high-frequency prefix token is therefore compared with two *centres* chosen from the
sets sharing such tokens with it: an arbitrary member, which likely belongs to the largest group, and the member
with the fewest unshared tokens, which is likely the original. Each resulting connected component is a cluster,
identified by the ``clan`` column. A join that only needs connected components can skip pairs within a cluster.
It still considers all other pairs, so a poorly chosen centre does not reduce recall.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    shiftleft,
    size,
)

from zonemetrics.llm.scratch import Scratch
from zonemetrics.llm.set_filters import JaccardThreshold
from zonemetrics.operators.components import find_component_roots
from zonemetrics.operators.lookup import lookup_join

# A token that appears in at most this many prefixes generates only a few candidates per set.
LARGE_GROUP_SIZE = 32

# A set id consists of a 24-bit partition id and a 33-bit row number. The six bits above them can hold a rank.
_SET_BITS = 57
_MAX_RANK = 63


def prefix_tokens() -> Column:
    """Return the entries of ``tokens`` that fall within the set's prefix."""
    return F.slice("tokens", 1, col("n_probed").cast("int"))


def find_clusters(
    scratch: Scratch, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return ``set``, ``root`` (the cluster's minimum set id) and ``clan`` (the cluster id) for each cluster member.

    Cluster ids are negative, so they never collide with set ids. A cluster twice as large has a lower id.
    """
    edges = scratch.write(
        _verified(scratch.write(_find_centres(sets)), sets, threshold)
    )
    roots = find_component_roots(edges, "set", "centre").withColumnRenamed(
        "node", "set"
    )
    cluster_id = _pack_rank_key(-floor(log2(count("*") + 1)), col("root"))
    clusters = roots.groupBy("root").agg(cluster_id.alias("clan"))
    return scratch.write(
        lookup_join(roots, clusters, ["root"]).unionByName(
            clusters.withColumn("set", col("root"))
        )
    )


def _pack_rank_key(rank: Column, set_id: Column) -> Column:
    """Pack ``(rank, set_id)`` into one order-preserving integer, so the minimum can be aggregated without a sort."""
    return shiftleft(rank, _SET_BITS) + set_id


def _find_centres(sets: DataFrame) -> DataFrame:
    """Return up to two (``set``, ``centre``) candidate pairs for each set with a high-frequency prefix token."""
    n_unshared_tokens = least(col("size") - size("tokens"), lit(_MAX_RANK))
    rank_key = _pack_rank_key(n_unshared_tokens, col("set")).alias("plainest")
    postings = sets.select("set", rank_key, prefix_tokens().alias("token")).withColumn(
        "token", explode("token")
    )
    stats = postings.groupBy("token").agg(
        count("*").alias("holders"),
        F.min("set").alias("arbitrary"),
        F.min("plainest").alias("plainest"),
    )
    frequent = lookup_join(
        postings.drop("plainest"),
        stats.filter(col("holders") > LARGE_GROUP_SIZE),
        ["token"],
        "inner",
    )
    centre_ids = array_distinct(
        array(F.min("arbitrary"), F.min("plainest") % 2**_SET_BITS)
    )
    centres = (
        frequent.groupBy("set")
        .agg(centre_ids.alias("centre"))
        .withColumn("centre", explode("centre"))
    )
    return centres.filter(col("set") != col("centre"))


def _verified(
    pairs: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the (``set``, ``centre``) pairs that meet the Jaccard similarity threshold."""
    set_tokens = sets.select("set", "size", "tokens")
    centre_ids = pairs.select("centre").distinct()
    centres = set_tokens.toDF("centre", "centre_size", "centre_tokens").join(
        centre_ids, "centre", "semi"
    )
    joined = lookup_join(pairs.join(set_tokens, "set"), centres, ["centre"], "inner")
    overlap = size(array_intersect("tokens", "centre_tokens")).cast("long")
    return joined.filter(
        threshold.is_reached(overlap, col("size"), col("centre_size"))
    ).select("set", "centre")
