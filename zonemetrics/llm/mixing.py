"""Mix sources to target weights by upsampling and downsampling documents. Only DataFrame functions are used."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from zonemetrics.llm.columns import positions, text_or_empty, word_count, wrapped
from zonemetrics.llm.ordering import with_global_rank, with_preceding_aggregates
from zonemetrics.llm.scratch import Scratch
from zonemetrics.operators.lookup import broadcast_if_small, lookup_join

_DRAW_BITS = 53


class MixtureConfig(NamedTuple):
    """Source weights and sampling limits for a mixture.

    The positive ``weights`` are assigned round-robin to the sources, sorted by code point with nulls last. A total
    of ``budget`` times the corpus word count is allocated by weight. Each source's sampling rate is capped at
    ``max_rate``, and any shortfall is redistributed among the other sources.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    budget: float = 1.5
    max_rate: float = 2.0
    seed: int = 0


def plan_mixture(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Compute how many copies of each row the mixture contains. ``docs`` must also have a ``source`` column.

    Returns ``doc_id``, ``size`` in words, its source's ``source_size`` and ``target``, ``taken`` (words sampled),
    ``copies`` and ``source``. With ``rate = target / source_size``, a document gets ``floor(rate)`` copies,
    plus one if a hash of seed, id and text falls below the fractional part. The result is therefore deterministic
    regardless of partitioning. Duplicate rows each count and get the same number of copies.

    A null text has size 0, and a source without words has target 0 and no copies. Long texts are not truncated,
    a null id is sampled like any other, empty input gives empty output, and other columns are ignored.
    """
    planned = _with_copy_counts(docs, config).withColumn(
        "taken", col("copies") * col("size")
    )
    return planned.select(
        "row.doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def mix_sources(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Replicate rows per :func:`plan_mixture`, adding (or overwriting) a zero-based ``copy`` index column."""
    planned = _with_copy_counts(docs, config)
    copies = planned.select(
        "row", explode(positions(col("copies").cast("int"))).alias("copy")
    )
    return copies.select(col("row").withField("copy", col("copy")).alias("row")).select(
        "row.*"
    )


def _with_copy_counts(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    if min(config.weights, default=0) <= 0 or config.budget < 0 or config.max_rate < 0:
        raise ValueError(
            "Weights must be positive, and the budget and the greatest rate not negative."
        )
    doc_hash = xxhash64(lit(config.seed), col("doc_id").cast("long"), "text")
    uniform_draw = shiftrightunsigned(doc_hash, 64 - _DRAW_BITS) / 2**_DRAW_BITS
    df = wrapped(
        docs,
        "source",
        word_count(text_or_empty()).alias("size"),
        uniform_draw.alias("draw"),
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    copies = floor(rate) + (col("draw") < rate - floor(rate)).cast("long")
    return lookup_join(
        df, broadcast_if_small(_compute_source_targets(df, config)), ["source"]
    ).withColumn("copies", copies)


def _compute_source_targets(df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the word budget by water-filling, returning ``source``, ``source_size`` and ``target``.

    Sources reach their caps in order of size / weight. Capping each prefix of that order and allocating the
    remaining budget gives a candidate number of words per unit of weight. The largest candidate is the value
    that iterative redistribution would converge to.
    """
    with Scratch(df.sparkSession, "mixture") as scratch:
        sizes = df.groupBy("source").agg(F.sum("size").alias("source_size"))
        by_name = with_preceding_aggregates(
            scratch.write(with_global_rank(sizes, asc_nulls_last("source"))),
            F.sum,
            place=lit(1),
        )
        weight_index = (coalesce("place", lit(0)) % len(config.weights)).cast("int")
        weighted = by_name.withColumn(
            "weight", lit([float(weight) for weight in config.weights])[weight_index]
        )
        sources = scratch.keep(
            with_global_rank(weighted, col("source_size") / col("weight"), "source")
        )

    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    capped = with_preceding_aggregates(
        sources, F.sum, capped_size=col("source_size"), capped_weight=col("weight")
    ).fillna(0)
    remaining_budget = config.budget * lit(total_words) - config.max_rate * col(
        "capped_size"
    )
    words_per_weight = capped.agg(
        F.max(remaining_budget / (lit(total_weight) - col("capped_weight")))
    ).first()[0]
    target = least(
        col("source_size") * float(config.max_rate),
        col("weight") * lit(words_per_weight),
    )
    return sources.select("source", "source_size", target.alias("target"))
