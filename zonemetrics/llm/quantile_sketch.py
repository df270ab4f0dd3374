"""Mergeable quantile sketches stored as DataFrame rows.

Implements Masson, Rim and Lee, "DDSketch" (2019): values are counted in logarithmic buckets, so every quantile
is accurate to within ``RELATIVE_ERROR``. Merging sums the counts. It is lossless and independent of row order,
so reruns and task retries give the same quantiles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, log, when

RELATIVE_ERROR = 0.01

_RATIO = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, group_cols: list[str], value: Column) -> DataFrame:
    """Sketch the non-negative ``value`` per group, as rows of ``bucket`` and ``n``. Zero maps to a null bucket."""
    bucket = when(value > 0, ceil(log(_RATIO, value)))
    return df.groupBy(*group_cols, bucket.alias("bucket")).agg(count("*").alias("n"))


def merge(sketches: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge sketches that have the same values in ``group_cols``."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame, group_cols: list[str], **probabilities: float
) -> DataFrame:
    """Return the named quantiles of each sketch, along with its value count ``n``."""
    window = Window.partitionBy(*group_cols)
    cdf = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    bucket_value = coalesce(2 * F.pow(lit(_RATIO), "bucket") / (_RATIO + 1), lit(0.0))
    quantile_cols = [
        F.min(when(col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n"), *quantile_cols)
    )
