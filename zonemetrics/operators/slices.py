"""Split ordered groups into roughly equal slices so that no single task has to hold a large group.

As in range partitioning, boundaries are sampled from the data, so a hot key is split whether its rows span
a year or share one timestamp. Sampling affects only how work is distributed, never the results.
"""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from zonemetrics.functions import with_pushdown_barrier
from zonemetrics.session import estimate_required_partitions

# Session config key and default for the target number of rows per slice.
SLICE_ROWS_SETTING = "spark.zonemetrics.sliceRows"
SLICE_ROWS = 50_000

# Caps the sample size, and therefore the broadcast boundaries. Larger inputs get larger slices instead.
MAX_SAMPLES = 2**18
_SAMPLE_BUCKETS = 512
_SAMPLES_PER_SLICE = 8
_POSITION_BITS = 39
# Each sort in a task buffers its own copy of the rows at the same time.
_SORTS_PER_TASK = 2


def get_target_slice_rows(df: DataFrame) -> int:
    """Return the configured target number of rows per slice."""
    return int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(SLICE_ROWS)))


class SliceBoundaries:
    """Slice boundaries for each ``keys`` group in ``df``. The first of ``order_cols`` must be numeric or a timestamp.

    ``count`` is the maximum number of slices in any group; 1 means that no group needs to be split.
    """

    def __init__(self, df: DataFrame, keys: list[str], order_cols: list[str]):
        self._keys = keys
        self._group = xxhash64(lit(0), *keys).alias("_group")
        self._position = struct(*order_cols).alias("_position")
        self._leading = col(order_cols[0]).cast("double").alias("_leading")
        sampled = _sample_by_hash(df, xxhash64(*keys, *order_cols))
        self._sample = sampled.select(
            self._group, self._position, self._leading
        ).toArrow()
        group_sizes = self._sample["_group"].value_counts().field("counts").to_pylist()
        self.count = max(group_sizes, default=0) // _SAMPLES_PER_SLICE + 1
        estimated_rows = len(self._sample) * max(
            get_target_slice_rows(df) // _SAMPLES_PER_SLICE, 1
        )
        self._width = estimate_required_partitions(
            df.sparkSession, _SORTS_PER_TASK * estimated_rows
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the 0-based ``_slice`` id and the group's ``_last_slice``. Both are null for unsplit groups."""
        positions = sort_array(collect_list("_position"))
        split_points = F.filter(
            positions, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
        )
        boundaries = (
            df.sparkSession.createDataFrame(self._sample)
            .groupBy("_group")
            .agg(split_points.alias("_cuts"))
        )
        split_groups = boundaries.withColumn("_last_slice", size("_cuts")).filter(
            col("_last_slice") > 0
        )
        joined = df.select("*", self._group).join(
            broadcast(split_groups), "_group", "left"
        )
        return with_bisect_index(
            joined, "_cuts", self._position, self.count - 1, "_slice"
        ).drop("_group", "_cuts")

    def gather(self, sliced: DataFrame) -> DataFrame:
        """Repartition by ``_lane``, a hash of the keys and slice id, and approximately presort each slice.

        The hash and position are packed into one integer so that Spark can use radix sort. The subsequent exact
        sort then runs on nearly sorted data, which halves the total sort time.
        """
        lower, upper = (
            bound.as_py() or 0.0
            for bound in pc.min_max(self._sample["_leading"]).values()
        )
        normalized = least(
            greatest((self._leading - lower) / (upper - lower or 1.0), lit(0.0)),
            lit(1.0),
        )
        slice_hash = shiftrightunsigned(
            xxhash64(*self._keys, "_slice"), _POSITION_BITS + 1
        )
        sort_key = shiftleft("_lane", _POSITION_BITS) + floor(
            normalized * (2**_POSITION_BITS - 1)
        )
        partition_args = [self._width] if self._width else []
        return (
            sliced.withColumn("_lane", slice_hash)
            .repartition(*partition_args, "_lane")
            .sortWithinPartitions(sort_key)
        )

    def deal(self, sliced: DataFrame) -> DataFrame:
        """Repartition by the keys and ``_slice`` so that aggregations and windows on them need no further shuffle."""
        partition_args = [self._width] if self._width else []
        return sliced.repartition(*partition_args, *self._keys, "_slice")

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition unsplit groups into more partitions than Spark's default if needed to keep sorts small."""
        return (
            df.repartition(self._width, *self._keys)
            if self._width and self._keys
            else df
        )


def with_bisect_index(
    df: DataFrame, array_col: str, value: Column, max_length: int, name: str
) -> DataFrame:
    """Add column ``name``: the number of elements <= ``value`` in an ascending array of up to ``max_length`` elements.

    Uses an unrolled binary search, which supports code generation, unlike a higher-order array function.
    """
    index = col(name)
    df = df.withColumn(name, when(col(array_col).isNotNull(), 0))
    for power in reversed(range(max_length.bit_length())):
        should_advance = get(array_col, index + (2**power - 1)) <= value
        df = df.withColumn(name, index + when(should_advance, 2**power).otherwise(0))
    return df.withColumn(name, with_pushdown_barrier(index))


def _sample_by_hash(df: DataFrame, row_hash: Column) -> DataFrame:
    """Sample the rows with the lowest hashes. The size limit is applied per bucket to avoid a single-task limit."""
    sampled = df.filter(
        row_hash / 2.0**64 + 0.5 < _SAMPLES_PER_SLICE / get_target_slice_rows(df)
    )
    window = Window.partitionBy(pmod(row_hash, lit(_SAMPLE_BUCKETS))).orderBy(row_hash)
    return sampled.withColumn("_drawn", row_number().over(window)).filter(
        col("_drawn") <= MAX_SAMPLES // _SAMPLE_BUCKETS
    )
