"""Skew-resistant joins between a DataFrame and a lookup table derived from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def lookup_join(
    df: DataFrame, table: DataFrame, join_keys: list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``table``, which must have one row per join key, using null-safe equality.

    Spark broadcasts ``table`` if it is small and otherwise splits skewed partitions. Skew join optimization
    requires both sides to come directly from a shuffle, which is not true of a table aggregated by the join
    keys. Null-safe equality hashes differently from grouping, so it reintroduces that shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Estimate the size of a materialized table and add a broadcast hint if it is small enough.

    Spark would detect this at runtime, but only after shuffling the other side of the join.
    """
    return (
        broadcast(table)
        if fits_broadcast(table, octet_length(to_json(struct("*"))))
        else table
    )


def fits_broadcast(df: DataFrame, row_bytes: Column) -> bool:
    """Return whether the total size, estimated per row by ``row_bytes``, is within the broadcast limit."""
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
