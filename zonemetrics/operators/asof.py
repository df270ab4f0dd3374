"""As-of joins: find the nearest event with the same key, or check whether one exists within a time window.

These operators avoid a many-to-many join of rows and events, so their cost stays linear under key skew.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from zonemetrics.functions.times import MICROS, floor_to, period_start
from zonemetrics.operators.lookup import lookup_join
from zonemetrics.operators.running import RunningAggregate, with_running_aggregates


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: list[str],
    time_col: str,
    event_time_col: str,
    *,
    forward: bool = False,
    carry: tuple[str, ...] = (),
    name: str = "match",
    row_id: str = "record_id",
) -> DataFrame:
    """Join each row to its key's latest event at or before ``time_col``; with ``forward``, the earliest at or after.

    Column ``name`` holds the event time, or a struct of the time and the ``carry`` columns if given. Those
    columns also break ties: the greatest wins in a backward join, the least in a forward join. Nulls never match.
    A ``row_id`` column on either side lets rows with the same key and timestamp be distributed across tasks.
    """
    match_value = struct(event_time_col, *carry) if carry else col(event_time_col)
    id_cols = [row_id] if row_id in events.columns else []
    # On equal timestamps, ``_side`` puts events before rows in scan order, so exact matches are included.
    candidates = events.dropna(subset=[*keys, event_time_col]).select(
        *keys,
        *id_cols,
        col(event_time_col).alias(time_col),
        lit(forward).alias("_side"),
        match_value.alias(name),
    )
    timeline = df.withColumn("_side", lit(not forward)).unionByName(
        candidates, allowMissingColumns=True
    )
    order_cols = [
        column for column in (time_col, "_side", row_id) if column in timeline.columns
    ]
    nearest = {
        name: RunningAggregate(
            F.min if forward else F.max, name, descending=forward, sparse=True
        )
    }
    matched = with_running_aggregates(timeline, keys, order_cols, **nearest).filter(
        col("_side") != forward
    )
    return matched.select(
        *df.columns, when(col(time_col).isNotNull(), col(name)).alias(name)
    )


def asof_counts(
    df: DataFrame,
    events: DataFrame,
    keys: list[str],
    time_col: str,
    event_time_col: str,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Run :func:`asof_join` on deduplicated inputs, returning one row per key and timestamp with its count ``n``."""
    counts = df.groupBy(*keys, time_col).agg(count("*").alias("n"))
    distinct_events = events.select(*keys, event_time_col, *carry).distinct()
    return asof_join(
        counts, distinct_events, keys, time_col, event_time_col, carry=carry
    )


def with_recent_event(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    event_time_col: str,
    lookback_s: int,
    name: str,
) -> DataFrame:
    """Add boolean column ``name``: whether the row's key has an event in ``(time_col - lookback_s, time_col]``.

    Time is bucketed into periods of ``lookback_s``, so only two events matter: the first in the row's period
    and the last in the previous period. Events are pre-aggregated to these before any shuffle.
    """
    lookback_us = lookback_s * MICROS
    bounds = _group_by_offset_periods(
        events, key, event_time_col, lookback_us, range(2)
    ).agg(
        F.min(when(col("_offset") == 0, col("_at"))).alias("_first_here"),
        F.max(when(col("_offset") != 0, col("_at"))).alias("_last_before"),
    )
    time_us = unix_micros(time_col)
    has_recent_event = (col("_first_here") <= time_us) | (
        col("_last_before") > time_us - lookback_us
    )
    joined = lookup_join(
        df.withColumn("_period", floor_to(time_us, lookback_us)),
        bounds,
        [key, "_period"],
    )
    return joined.select(
        *df.columns, coalesce(has_recent_event, lit(False)).alias(name)
    )


def with_silent_steps(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    event_time_col: str,
    step_s: int,
    max_steps: int,
    name: str,
) -> DataFrame:
    """Add ``name``: the largest k <= ``max_steps`` with no event for the key in ``[time_col, time_col + k * step_s)``.

    As in :func:`with_recent_event`, only the first and last event of each period matter.
    """
    step_us = step_s * MICROS
    bounds = _group_by_offset_periods(
        events, key, event_time_col, step_us, range(-max_steps, 1)
    ).agg(
        F.max(when(col("_offset") == 0, col("_at"))).alias("_last_here"),
        F.min(when(col("_offset") != 0, col("_at"))).alias("_first_after"),
    )
    time_us = unix_micros(time_col)
    steps_until_next = least(
        floor((col("_first_after") - time_us) / step_us), lit(max_steps)
    )
    silent_steps = when(col("_last_here") >= time_us, 0).otherwise(steps_until_next)
    joined = lookup_join(
        df.withColumn("_period", floor_to(time_us, step_us)), bounds, [key, "_period"]
    )
    return joined.select(*df.columns, silent_steps.cast("int").alias(name))


def get_period_boundary_events(
    events: DataFrame, key: str, event_time_col: str, period_s: int
) -> DataFrame:
    """Return the first and last event time per key and period, the only state the two operators above need."""
    bounds = array_distinct(array(F.min(event_time_col), F.max(event_time_col)))
    per_period = events.groupBy(key, period_start(event_time_col, period_s)).agg(
        bounds.alias("_ends")
    )
    return per_period.select(explode("_ends").alias(event_time_col), key)


def _group_by_offset_periods(
    events: DataFrame, key: str, time_col: str, period_us: int, offsets: range
) -> GroupedData:
    """Replicate each event time ``_at`` per ``_offset``, then group by key and the shifted ``_period``."""
    exploded = events.filter(col(key).isNotNull()).select(
        key,
        unix_micros(time_col).alias("_at"),
        explode(lit(list(offsets))).alias("_offset"),
    )
    period = floor_to("_at", period_us) + col("_offset").cast("long") * period_us
    return exploded.groupBy(key, period.alias("_period"))
