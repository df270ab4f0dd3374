"""SparkSession helpers and shared storage for intermediate job results."""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Config key and default for the target number of rows held in memory per task.
TASK_ROWS_SETTING = "spark.zonemetrics.taskRows"
TASK_ROWS = 250_000

# Cap the partition count to avoid tiny shuffle blocks. A higher session setting takes precedence.
_MAX_TASKS = 2**14
# Approximate size of one event row in a compressed shuffle.
_SHUFFLED_ROW_BYTES = 32

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Together, a service's jobs generate far more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming jobs checkpoint DataFrames in every micro-batch, so let Spark clean them up after use.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library does not require a specific time zone or ANSI mode."""
    builder = SparkSession.builder.appName("zonemetrics").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which must be accessible to all executors.

    Local sessions fall back to a temporary directory; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="zonemetrics-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path under the shared directory for one run of ``job_name``."""
    return f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_required_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Estimate the partition count for ``row_count`` rows, or return None if Spark already creates enough."""
    num_tasks = min(math.ceil(row_count / _get_rows_per_task(spark)), _MAX_TASKS)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        max(num_tasks, num_partitions)
        if num_tasks > min(num_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Count ``rows`` and scale scan and shuffle parallelism to that count within the context.

    Unlike a repartition, this still allows partial aggregation before a shuffle and skew join splitting.
    """
    spark = rows.sparkSession
    num_partitions = estimate_required_partitions(spark, rows.count())
    settings = {
        "spark.sql.files.minPartitionNum": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            _get_rows_per_task(spark) * _SHUFFLED_ROW_BYTES
        ),
    }
    with overridden(spark, settings if num_partitions else {}):
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started in the context keep the overrides."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
