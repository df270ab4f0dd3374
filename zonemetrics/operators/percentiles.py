"""Exact percentiles for arbitrarily large groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    lit,
    log1p,
    signum,
    when,
)

from zonemetrics.operators.lookup import broadcast_if_small, lookup_join
from zonemetrics.session import materialize

_BANDS_PER_LOG_UNIT = 256
_LINEAR_THRESHOLD = 1e-3


def exact_percentiles(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    percentiles: dict[str, int],
    band_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute one column per ``percentiles`` entry per group: the non-null value at ascending rank ceil(p * n / 100).

    Spark's exact percentile holds an entire group in memory. This instead builds a histogram of narrow bands,
    finds the band containing each target rank, and sorts only the distinct values in those bands.

    Pass a precomputed histogram as ``band_counts`` to skip the first pass. It must contain the ``keys``, a
    :func:`band` column and ``n_values``, and may have multiple rows per band.
    """
    values = df.filter(col(value_col).isNotNull()).select(
        *keys, value_col, band(col(value_col)).alias("_band")
    )
    if band_counts is None:
        band_counts = values.select(
            *keys, col("_band").alias("band"), lit(1).alias("n_values")
        )
    group_window = Window.partitionBy(*keys)
    histogram = band_counts.groupBy(*keys, col("band").alias("_band")).agg(
        F.sum("n_values").alias("_n")
    )
    cumulative_counts = histogram.withColumns(
        {
            "_total": F.sum("_n").over(group_window),
            "_before": F.sum("_n").over(group_window.orderBy("_band")) - col("_n"),
        }
    )
    ranks = {
        name: ceil(col("_total") * percentile / 100)
        for name, percentile in percentiles.items()
    }
    contains_rank = exists(
        array(*ranks.values()),
        lambda rank: (rank - col("_before")).between(1, col("_n")),
    )
    target_bands = broadcast_if_small(
        materialize(cumulative_counts.filter(contains_rank).drop("_n"))
    )

    candidates = lookup_join(values, target_bands, [*keys, "_band"], "inner")
    value_counts = candidates.groupBy(
        *keys, "_band", "_before", "_total", value_col
    ).agg(count("*").alias("_n"))
    band_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    ranked = value_counts.withColumn(
        "_rank", col("_before") + F.sum("_n").over(band_window)
    )
    agg_exprs = [
        F.min(when(col("_rank") >= rank, col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    return ranked.groupBy(*keys).agg(*agg_exprs)


def band(value: Column) -> Column:
    """Return the log-scale histogram band index, which is non-decreasing in ``value``. Bands are about 0.4% wide."""
    return floor(
        signum(value) * log1p(F.abs(value) / _LINEAR_THRESHOLD) * _BANDS_PER_LOG_UNIT
    )
