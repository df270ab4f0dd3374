"""Edges and labels for equal-width, right-closed bins, matching ``pandas.cut``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    concat,
    floor,
    greatest,
    lit,
    log10,
    rint,
    sequence,
    size,
    transform,
    when,
)

from zonemetrics.functions.numbers import compact_text

# Fraction by which the range is extended so that the first bin includes the minimum value, and the
# minimum and maximum label precision.
MARGIN = 0.001
LABEL_DIGITS = 3
MAX_LABEL_DIGITS = 19


def bin_edge(lo: Column, hi: Column, bins: Column, index: Column) -> Column:
    """Return the bin edge at ``index`` (0 to ``bins``) for values with minimum ``lo`` and maximum ``hi``.

    The order of floating-point operations matters: it determines which bin a boundary value falls into.
    """
    padding = when(lo != hi, 0.0).when(lo == 0, MARGIN).otherwise(MARGIN * F.abs(lo))
    start, end = lo - padding, hi + padding
    return (
        when(index == bins, end)
        .when(index == 0, start - MARGIN * (hi - lo))
        .otherwise(index * ((end - start) / bins) + start)
    )


def format_bin_edges(edges: Column) -> Column:
    """Format an array of edges as strings, using the lowest label precision that keeps them distinct."""

    def find_min_precision(acc: Column, digits: Column) -> Column:
        distinct_edges = array_distinct(_round_edges(edges, digits))
        return coalesce(acc, when(size(distinct_edges) == size(edges), digits))

    precisions = sequence(lit(LABEL_DIGITS), lit(MAX_LABEL_DIGITS))
    rounded_edges = aggregate(
        precisions,
        lit(None).cast("int"),
        find_min_precision,
        lambda digits: _round_edges(edges, coalesce(digits, lit(LABEL_DIGITS))),
    )
    return transform(rounded_edges, compact_text)


def bin_label(lower: Column, upper: Column) -> Column:
    """Build the interval label ``(lower, upper]``."""
    return concat(lit("("), lower, lit(", "), upper, lit("]"))


def _round_edges(edges: Column, digits: Column) -> Column:
    """Round half-even to ``digits`` significant digits for magnitudes below 1, else to ``digits`` decimal places."""

    def round_edge(edge: Column) -> Column:
        leading_zeros = greatest(-floor(log10(F.abs(edge))) - 1, lit(0))
        scale = F.pow(10.0, digits + leading_zeros)
        return rint(edge * scale) / scale

    return transform(edges, round_edge)
