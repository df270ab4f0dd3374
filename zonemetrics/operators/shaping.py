"""Transformations shared by several reports: top-N ranking and per-setting aggregation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, inline, lit, row_number, struct

from zonemetrics.functions import ColumnOrName


def top_n(df: DataFrame, n: int, *order_cols: ColumnOrName) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank in ``place``. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_cols).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_cols)).alias("place"), "*"
    )


def aggregate_per_setting(
    df: DataFrame,
    setting_col: str,
    settings: tuple[int, ...],
    build_aggs: Callable[[int], list[Column]],
) -> DataFrame:
    """Return one row per setting with ``setting_col`` and its global aggregates, in one pass, even for empty input."""
    setting_structs = [
        struct(lit(setting).alias(setting_col), *build_aggs(setting))
        for setting in settings
    ]
    return df.agg(array(*setting_structs).alias("rows")).select(inline("rows"))
