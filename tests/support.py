"""Test helpers for collecting and comparing results."""

import io
import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests import made_up
from zonemetrics import schemas
from zonemetrics.sources.tables import stream_parquet, table_path
from zonemetrics.sources.topics import FolderTopic


def make_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with an input table's schema. IDs default to the zero-based row index."""
    rows_with_defaults = [
        {"record_id": n, "feature_id": n, "ts": made_up.BASE_TIME, **row}
        for n, row in enumerate(rows)
    ]
    columns = StructType.fromDDL(schemas.TABLE_SCHEMAS[table]).fieldNames()
    return spark.createDataFrame(
        made_up.make_arrow_table(table, rows_with_defaults)
    ).select(*columns)


def messages(spark: SparkSession, *payloads: str | None) -> DataFrame:
    """Build a DataFrame of raw messages from the given payloads, with record IDs starting at 0."""
    return make_input_df(
        spark, "metric_messages", [{"payload": payload} for payload in payloads]
    )


def read_payloads(topic: FolderTopic) -> list:
    """Return a topic's parsed JSON payloads, ordered by timestamp and record ID."""
    return [
        json.loads(payload)
        for _, _, payload in values(topic.read(), "ts", "record_id", "payload")
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final executed plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def stage_widths(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    task_counts.extend(
        info.numTasks for info in map(tracker.getStageInfo, stages) if info
    )


def generate_hot_key_events(spark: SparkSession, n_events: int) -> DataFrame:
    """Generate one event per second, cycling through response, hit, eviction and miss for two alternating keys."""
    return spark.range(n_events, numPartitions=2).selectExpr(
        "id AS record_id",
        "double(id) AS epoch_s",
        "concat('key-', id DIV 4 % 2) AS cache_key",
        "elt(int(id % 4) + 1, 'response', 'hit', 'eviction', 'miss') AS kind",
    )


class FileStreamSource:
    """A Parquet source directory that tests append input batches to while a streaming job reads it."""

    def __init__(self, spark: SparkSession, home: Path, table: str):
        self._spark = spark
        self._table = table
        self.folder = home / f"incoming_{table}"
        self.folder.mkdir()
        self._delivered = 0

    def deliver(self, rows: list[dict]) -> None:
        rows_with_defaults = [
            {"record_id": n, "ts": made_up.BASE_TIME, **row}
            for n, row in enumerate(rows, self._delivered)
        ]
        staging_path = self.folder / "_delivery"
        pq.write_table(
            made_up.make_arrow_table(self._table, rows_with_defaults), staging_path
        )
        staging_path.rename(self.folder / f"{uuid.uuid4().hex}.parquet")
        self._delivered += len(rows)

    def stream(self) -> DataFrame:
        return stream_parquet(
            self._spark, str(self.folder), schemas.TABLE_SCHEMAS[self._table]
        )


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table's rows with PyArrow, bypassing Spark."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_sql(
    statement: str, data_dir: str, extra_tables: tuple[str, ...] = ()
) -> pa.Table:
    """Run a DuckDB statement against the input tables and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in (*schemas.TABLE_SCHEMAS, *extra_tables):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and comparing doubles with a tolerance."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names, [
        table.column_names for table in tables
    ]
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in tables
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> list:
    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.13g}")
        if isinstance(value, datetime):
            return value.timestamp()
        return repr(value) if isinstance(value, (list, dict)) else value

    return [
        (value is not None, 0 if value is None else normalize(value)) for value in row
    ]
