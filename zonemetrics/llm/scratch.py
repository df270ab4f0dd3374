"""Intermediate tables materialized to shared storage, so they survive executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from zonemetrics.session import overridden, new_run_dir
from zonemetrics.sources.folders import Folder

_WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Small row groups keep the writers' buffers small and let many tasks read one file.
    "parquet.block.size": str(16 * 1024 * 1024),
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class Scratch:
    """Intermediate tables for one operator run. Temporary tables are deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, job_name: str):
        self._folder = Folder(spark, new_run_dir(spark, job_name))
        self._temporary: list[str] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        for table_name in self._temporary:
            self._folder.discard_own(table_name)

    def write(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table for use within the ``with`` block."""
        self._temporary.append(table_name := uuid.uuid4().hex)
        return self._store(df, table_name)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that remains readable after the ``with`` block exits."""
        return self._store(df, uuid.uuid4().hex)

    def _store(self, df: DataFrame, table_name: str) -> DataFrame:
        spark = self._folder.spark
        with overridden(spark, _WRITE_SETTINGS):
            self._folder.write_part(df, table_name)
        return spark.read.schema(df.schema).parquet(f"{self._folder.path}/{table_name}")
