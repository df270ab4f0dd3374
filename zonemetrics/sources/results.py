"""Versioned result tables on plain Parquet, with overwrite and upsert support."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, regexp_extract, row_number
from pyspark.sql.types import StructType

from zonemetrics.sources.folders import Folder, empty_dataframe

UPDATES_PER_SNAPSHOT = 16

# Column metadata flag that marks key columns in delta files, so readers can infer the upsert key.
_KEY_METADATA_FLAG = "zonemetrics.key"
_CREATED = "created"
_VERSION_NAME_PATTERN = r"v(\d{10})-(full|changes)-([^/]*)"


class _Version(NamedTuple):
    name: str
    number: int
    full: bool
    label: str


class ResultTable:
    """A merge-on-read table of numbered versions, each a full snapshot or a delta of changed rows.

    Writes are atomic, their cost is proportional to the rows written, and a job can read the table it is
    about to overwrite. Deltas are periodically compacted into a snapshot to limit how many a read must
    merge. Concurrent writers are not supported. A writer only deletes superseded versions that it wrote
    itself; versions from earlier runs are retained and listed by :meth:`superseded`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self._schema = None

    def exists(self) -> bool:
        """Return whether the table has any committed versions."""
        return bool(self._versions())

    def create(self, schema: str | StructType) -> "ResultTable":
        """Create an empty table if none exists, so it can be read before its first update."""
        return (
            self
            if self.exists()
            else self.replace(empty_dataframe(self.spark, schema), _CREATED)
        )

    def has_label(self, label: str) -> bool:
        """Return whether any retained version has this label."""
        return any(version.label == label for version in self._versions())

    def last_label(self) -> str | None:
        """Return the label of the latest write, which jobs use to detect completed work."""
        versions = self._versions()
        return (
            versions[-1].label if versions and versions[-1].label != _CREATED else None
        )

    def read(self) -> DataFrame:
        """Read the latest snapshot merged with any subsequent deltas."""
        active_versions = _get_active_versions(self._versions())
        if not active_versions:
            raise FileNotFoundError(f"No table at {self.path}")
        snapshot_path, *delta_paths = (
            f"{self.path}/{version.name}" for version in active_versions
        )
        snapshot = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        ).parquet(snapshot_path)
        if not delta_paths:
            return snapshot
        version_number = regexp_extract(
            "_metadata.file_path", f".*/{_VERSION_NAME_PATTERN}/", 1
        )
        deltas = self.spark.read.schema(snapshot.schema).parquet(*delta_paths)
        key_columns = [
            field.name
            for field in self.spark.read.parquet(delta_paths[-1]).schema
            if _KEY_METADATA_FLAG in field.metadata
        ]
        row_num = row_number().over(
            Window.partitionBy(*key_columns).orderBy(desc("_version"))
        )
        latest = (
            deltas.withColumn("_version", version_number)
            .withColumn("_age", row_num)
            .filter(col("_age") == 1)
        )
        join_condition = [
            snapshot[name].eqNullSafe(deltas[name]) for name in key_columns
        ]
        return snapshot.join(deltas, join_condition, "anti").unionByName(
            latest.drop("_version", "_age")
        )

    def replace(
        self, df: DataFrame, label: str = "", partition_by: tuple[str, ...] = ()
    ) -> "ResultTable":
        """Overwrite the table with ``df`` by writing a new snapshot."""
        previous_versions = self._versions()
        self._folder.write_part(
            df, _next_version_name(previous_versions, "full", label), partition_by
        )
        self._schema = df.schema
        # Retain the versions just replaced for one more cycle, since readers may still be using them.
        for version in _get_superseded_versions(previous_versions):
            self._folder.discard_own(version.name)
        return self

    def upsert(
        self, df: DataFrame, key: tuple[str, ...], label: str = ""
    ) -> "ResultTable":
        """Upsert ``df``, which must have one row per ``key``. Skip the write if ``label`` was already applied."""
        if label and self.has_label(label):
            return self
        versions = self._versions()
        if not versions or versions[-1].label == _CREATED:
            return self.replace(df, label)
        tagged_columns = [
            col(name).alias(
                name, metadata={_KEY_METADATA_FLAG: True} if name in key else {}
            )
            for name in df.columns
        ]
        has_changes = self._folder.write_part_if_any(
            df.select(*tagged_columns), _next_version_name(versions, "changes", label)
        )
        if has_changes and len(_get_active_versions(versions)) >= UPDATES_PER_SNAPSHOT:
            self.replace(self.read().hint("rebalance"), label)
        return self

    def superseded(self) -> list[str]:
        """List the paths of versions that reads no longer use, for retention cleanup."""
        return [
            f"{self.path}/{version.name}"
            for version in _get_superseded_versions(self._versions())
        ]

    def _versions(self) -> list[_Version]:
        matches = (
            re.fullmatch(_VERSION_NAME_PATTERN, part) for part in self._folder.parts()
        )
        return [_Version(m[0], int(m[1]), m[2] == "full", m[3]) for m in matches if m]


def _next_version_name(versions: list[_Version], kind: str, label: str) -> str:
    version_number = versions[-1].number + 1 if versions else 0
    return f"v{version_number:010d}-{kind}-{label}"


def _get_superseded_versions(versions: list[_Version]) -> list[_Version]:
    return versions[
        : max(
            (index for index, version in enumerate(versions) if version.full), default=0
        )
    ]


def _get_active_versions(versions: list[_Version]) -> list[_Version]:
    return versions[len(_get_superseded_versions(versions)) :]
