"""Batch and streaming readers for Parquet tables with explicit schemas."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from zonemetrics import schemas
from zonemetrics.sources.folders import file_size


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory as a batch DataFrame."""
    return spark.read.schema(schema).parquet(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the features table used by all zone queries."""
    return read_parquet(spark, path, schemas.FEATURES_SCHEMA)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory, starting from its earliest record.

    Without ``max_files_per_trigger``, all pending files form one micro-batch, so none of their rows are late.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_size(spark, path) is None:
        return reader.parquet(path)
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    parent_dir, file_name = posixpath.split(path.rstrip("/"))
    return reader.parquet(posixpath.join(parent_dir, f"{{{file_name}}}"))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``data_dir``."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables as batch DataFrames, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    return stream_parquet(
        spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name]
    )
