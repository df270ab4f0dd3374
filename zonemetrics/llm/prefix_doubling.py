"""Build a distributed suffix array over many sequences by prefix doubling, using DataFrame functions.

Based on Manber and Myers, "Suffix Arrays: A New Method for On-Line String Searches" (1993). The first pass ranks
short prefixes by their symbols. Each later pass ranks prefixes of twice the length by the ranks of their
two halves. Only distinct prefixes are sorted, so a prefix shared by many suffixes costs one row. Iteration
stops when longer prefixes cannot break any more ties.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    get,
    lead,
    lit,
    posexplode,
    size,
    transform,
    zip_with,
)

from zonemetrics.llm.ordering import with_global_rank, with_preceding_aggregates
from zonemetrics.llm.scratch import Scratch

_SIDES = ("left", "right")


class SuffixArray(NamedTuple):
    """``suffixes`` has sequence, offset, length and rank; equal suffixes have the same rank.

    ``ranks`` has each rank with ``lcp``, the length of its longest common prefix with the previous rank.
    """

    suffixes: DataFrame
    ranks: DataFrame


def build_suffix_array(
    scratch: Scratch, sequences: DataFrame, initial_depth: int = 8
) -> SuffixArray:
    """Sort the suffixes of the ``symbols`` arrays, each identified by its ``sequence``.

    A prefix is keyed by its ``parts``: up to ``initial_depth`` symbols in the first pass, and the ranks of its
    two halves in later passes. The second half is absent at the end of a sequence.
    """
    initial_prefixes = transform(
        "symbols", lambda _, offset: F.slice("symbols", offset + 1, initial_depth)
    )
    with_size = sequences.withColumn("size", size("symbols"))
    exploded = with_size.select(
        "sequence", "size", posexplode(initial_prefixes).alias("offset", "parts")
    )
    prefixes = exploded.withColumn("length", col("size") - col("offset")).drop("size")
    depth = initial_depth
    levels = []
    while True:
        is_unresolved = (count("*") > 1) & (F.max("length") > depth)
        level = scratch.write(
            with_global_rank(
                prefixes.groupBy("parts").agg(is_unresolved.alias("undecided")), "parts"
            )
        )
        levels.append(level.drop("undecided"))
        suffixes = prefixes.join(levels[-1].hint("merge"), "parts").drop("parts")
        if level.filter("undecided").isEmpty():
            return SuffixArray(suffixes, scratch.write(_compute_lcp(levels, depth)))
        second_half = lead("rank", depth).over(
            Window.partitionBy("sequence").orderBy("offset")
        )
        doubled = suffixes.withColumn(
            "parts", array_compact(array("rank", second_half))
        ).drop("rank")
        prefixes = scratch.write(doubled)
        depth = 2 * depth


def _compute_lcp(levels: list[DataFrame], depth: int) -> DataFrame:
    """Compute the longest common prefix (LCP) of adjacent ranks by traversing the levels in reverse.

    At each level, matching leading parts add to the LCP, and the first mismatching parts are compared at the
    level below. If either side has no next part, its sequence has ended and the pair is resolved.
    """
    neighbours = with_preceding_aggregates(
        levels[-1].select("rank"), F.max, left=col("rank")
    )
    pairs = neighbours.select(
        "rank", "left", col("rank").alias("right"), lit(0).alias("lcp")
    )
    for level in reversed(levels):
        depth = 1 if level is levels[0] else depth // 2
        for side in _SIDES:
            parts = level.select(
                col("rank").alias(side), col("parts").alias(f"{side}_parts")
            ).hint("merge")
            # Give resolved pairs distinct, non-matching join keys to avoid skew on null keys.
            pairs = pairs.withColumn(side, coalesce(side, -1 - col("rank"))).join(
                parts, side, "left"
            )
        matches = zip_with(
            "left_parts", "right_parts", lambda left, right: left.eqNullSafe(right)
        )
        n_matching = coalesce(array_position(matches, False).cast("int") - 1, lit(0))
        next_parts = [
            get(f"{side}_parts", col("agreeing")).alias(side) for side in _SIDES
        ]
        lcp = col("lcp") + col("agreeing") * depth
        pairs = pairs.withColumn("agreeing", n_matching).select(
            "rank", *next_parts, lcp.alias("lcp")
        )
    return pairs.select("rank", "lcp")
