"""Output directories that store Parquet data as named, atomically committed parts."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


class Folder:
    """A directory on the cluster's file system.

    Each part is written to a hidden staging directory and then renamed, so readers never see partial
    writes and a retried step can skip a part that is already committed. Like Spark's streaming
    checkpoints, this requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = _file_system(spark, self.path)
        self._written: set[str] = set()

    def create(self) -> "Folder":
        """Create the directory if it does not exist, so readers can start before writers."""
        self._files.mkdirs(self._at(""))
        return self

    def exists(self, part: str = "") -> bool:
        """Return whether the directory, or the given part, exists."""
        return self._files.exists(self._at(part))

    def parts(self) -> list[str]:
        """List the names of non-hidden parts in ascending order."""
        entries = self._files.listStatus(self._at("")) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read(self, schema: str | StructType) -> DataFrame:
        """Read all parts, returning an empty DataFrame if nothing has been written."""
        if not self.exists():
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def labels(self) -> list[str]:
        """List the labels of the batches written by :meth:`append`."""
        return [part.removeprefix("batch=") for part in self.parts()]

    def has_label(self, label: str) -> bool:
        """Return whether a batch was appended under ``label``."""
        return self.exists(f"batch={label}")

    def read_batch(self, label: str, schema: str | StructType) -> DataFrame:
        """Read the batch appended under ``label``."""
        return Folder(self.spark, f"{self.path}/batch={label}").read(schema)

    def write_part(
        self, df: DataFrame, part: str, partition_by: tuple[str, ...] = ()
    ) -> None:
        """Write ``df`` as a new part, even if it is empty."""
        staging_dir = self._stage(df, partition_by)
        if (
            partition_by
            and not Folder(self.spark, f"{self.path}/{staging_dir}").parts()
        ):
            # An empty partitioned write produces no data files, but readers need one to infer the schema.
            df.limit(0).write.mode("append").parquet(f"{self.path}/{staging_dir}")
        self._rename(staging_dir, part)
        self._written.remove(staging_dir)

    def write_part_if_any(self, df: DataFrame, part: str) -> bool:
        """Write ``df`` as a new part unless it is empty, and return whether it was written."""
        # Spark only creates directories for non-empty partitions, which avoids a separate count job.
        staging_dir = self._stage(df.withColumn("any_rows", lit(1)), ("any_rows",))
        if has_rows := self.exists(f"{staging_dir}/any_rows=1"):
            self._rename(f"{staging_dir}/any_rows=1", part)
        self.discard_own(staging_dir)
        return has_rows

    def append(self, df: DataFrame, label: str) -> None:
        """Commit ``df`` as the permanent part ``batch=<label>``, unless the part exists or ``df`` is empty."""
        part = f"batch={label}"
        if not self.exists(part) and self.write_part_if_any(df, part):
            self._written.remove(part)

    @contextmanager
    def holding(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize ``df`` as a part that is deleted on exit. Unlike a cache, it is compressed and splittable."""
        part = uuid.uuid4().hex
        self.write_part(df, part)
        try:
            yield self.spark.read.schema(df.schema).parquet(f"{self.path}/{part}")
        finally:
            self.discard_own(part)

    def discard_own(self, part: str) -> None:
        """Delete a part only if this instance wrote it."""
        if part in self._written:
            self._files.delete(self._at(part), True)
            self._written.remove(part)

    def _stage(self, df: DataFrame, partition_by: tuple[str, ...]) -> str:
        staging_dir = f"_staged-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{staging_dir}")
        self._written.add(staging_dir)
        return staging_dir

    def _rename(self, source: str, part: str) -> None:
        if not re.fullmatch(r"[\w.=@-]+", part):
            raise ValueError(
                f"{part!r} cannot name a folder; use letters, digits and . _ - in labels."
            )
        if self.exists(part) or not self._files.rename(
            self._at(source), self._at(part)
        ):
            raise OSError(
                f"Could not add {part} to {self.path}; is another job writing there?"
            )
        self._written.add(part)

    def _at(self, part: str):
        return _hadoop_path(self.spark, f"{self.path}/{part}")


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .limit(0)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in fields])
    )


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None if ``path`` is a directory or does not exist."""
    fs = _file_system(spark, path)
    file_path = _hadoop_path(spark, path)
    return fs.getFileStatus(file_path).getLen() if fs.isFile(file_path) else None


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
