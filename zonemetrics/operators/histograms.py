"""Per-zone confidence histograms with equal-width, right-closed bins between the minimum and maximum.

Features are scanned twice regardless of how many histograms are requested: once for the minimum and maximum,
which determine the bin edges, and once to count the values above each edge.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    collect_list,
    explode_outer,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from zonemetrics.functions.bins import bin_edge, bin_label, format_bin_edges
from zonemetrics.functions.numbers import null_to_zero
from zonemetrics.operators.zones import with_matches
from zonemetrics.session import materialize

_HISTOGRAM_KEY = ("zone_id", "threshold", "bins")


def confidence_histogram(features: DataFrame, params: DataFrame) -> DataFrame:
    """Return one row per bin, including empty bins, for each distinct ``zone_id``, ``threshold`` and ``bins``.

    Parameters with no matching features or fewer than one bin produce no rows.
    """
    histograms = collect_histogram(_with_confidence_range(features, params), features)
    per_bin = histograms.select(
        "*", posexplode("frequencies").alias("bin_index", "frequency")
    )
    return per_bin.select(
        *_HISTOGRAM_KEY,
        "bin_index",
        _edge(col("bin_index") + 1).alias("upper_edge"),
        "frequency"
    )


def labelled_histograms(features: DataFrame, params: DataFrame) -> DataFrame:
    """Return a ``histogram`` of labels and frequencies for each distinct ``zone_id``, ``threshold`` and ``bins``."""
    histograms = collect_histogram(_with_confidence_range(features, params), features)
    return with_bin_labels(histograms).select(*_HISTOGRAM_KEY, "histogram")


def collect_histogram(ranges: DataFrame, features: DataFrame) -> DataFrame:
    """Add ``frequencies``, in ascending bin order, to distinct rows of ``zone_id``, ``bins`` and match statistics.

    The array is empty if no features match. Otherwise it is null unless there is at least one bin.
    """
    n = col("n")
    bins = col("bins")
    index = col("index")
    has_histogram = (n > 0) & (bins >= 1)
    indexes = explode_outer(
        when(has_histogram & (bins > 1), sequence(lit(1), bins - 1))
    )
    inner_edges = ranges.withColumn("index", indexes).select(
        struct(*ranges.columns).alias("histogram"),
        "zone_id",
        _edge(index).alias("threshold"),
    )
    # Higher edges have fewer values above them, so sorting the counts in descending order restores the edge order.
    counts = (
        with_matches(inner_edges, features, strictly=True)
        .groupBy("histogram")
        .agg(sort_array(collect_list(n), asc=False).alias("above"))
        .select("histogram.*", "above")
    )
    # Cap counts at ``n``: edges around a single value can fall below the threshold and count non-matching features.
    capped = transform("above", lambda count: least(count, n))
    bin_counts = zip_with(
        array_prepend(capped, n),
        capped,
        lambda lower, upper: lower - null_to_zero(upper),
    )
    frequencies = when(has_histogram, bin_counts).when(
        (n == 0) & bins.isNotNull(), array()
    )
    return counts.select(*ranges.columns, frequencies.alias("frequencies"))


def with_bin_labels(histograms: DataFrame) -> DataFrame:
    """Add ``histogram``: the ``frequencies`` paired with labels such as ``(0.5, 0.6]``."""
    edge_labels = col("_shown")
    edges = transform(sequence(lit(0), "bins"), _edge)
    entries = transform(
        "frequencies",
        lambda freq, i: struct(
            bin_label(edge_labels[i], edge_labels[i + 1]).alias("label"),
            freq.alias("frequency"),
        ),
    )
    return (
        histograms.withColumn("_edges", when(size("frequencies") > 0, edges))
        .withColumn(
            "_shown", when(col("_edges").isNotNull(), format_bin_edges(col("_edges")))
        )
        .withColumn("histogram", entries)
        .drop("_edges", "_shown")
    )


def _edge(index: Column) -> Column:
    return bin_edge(col("lo"), col("hi"), col("bins"), index)


def _with_confidence_range(features: DataFrame, params: DataFrame) -> DataFrame:
    distinct_params = params.filter(col("bins") >= 1).select(*_HISTOGRAM_KEY).distinct()
    return materialize(
        with_matches(distinct_params, features).select(*_HISTOGRAM_KEY, "n", "lo", "hi")
    )
