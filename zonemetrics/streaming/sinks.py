"""Helpers for writing streams to sinks and awaiting query termination."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zonemetrics.sources.results import ResultTable

CONSOLE = "console"

_POLL_S = 0.2


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    every_s: float | None = None,
    output_mode: str = "append",
    is_written: Callable[[str], bool] | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and a unique label that is stable across replays of that batch.

    A stateful query commits its state only when its rows are computed, so ``process_batch`` must not skip a batch.
    Pass ``is_written`` instead: a replayed batch that it reports as written is computed and sent to a no-op sink.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "Batches cannot be labelled unless PySpark pins its threads (PYSPARK_PIN_THREAD)."
            )
        label = f"{query_id}-{batch_id:010d}"
        if is_written and is_written(label):
            batch.write.format("noop").mode("append").save()
        else:
            process_batch(batch, label)

    return (
        _build_stream_writer(stream, output_mode, checkpoint, every_s)
        .foreachBatch(handle_batch)
        .start()
    )


def append_sink(
    stream: DataFrame, output: str, checkpoint: str, every_s: float | None = None
) -> StreamingQuery:
    """Append each row exactly once to a Parquet directory, or print it untruncated if ``output`` is "console"."""
    writer = _build_stream_writer(stream, "append", checkpoint, every_s)
    return (
        _start_console_sink(writer)
        if output == CONSOLE
        else writer.format("parquet").start(output)
    )


def update_sink(
    stream: DataFrame,
    table: str,
    key_columns: tuple[str, ...],
    checkpoint: str,
    every_s: float | None = None,
) -> StreamingQuery:
    """Upsert the rows that each micro-batch changes, or print them if ``table`` is "console"."""
    if table == CONSOLE:
        return _start_console_sink(
            _build_stream_writer(stream, "update", checkpoint, every_s)
        )
    target_table = ResultTable(stream.sparkSession, table).create(stream.schema)

    def upsert_batch(batch: DataFrame, label: str) -> None:
        target_table.upsert(batch, key_columns, label)

    return for_each_batch(
        stream, upsert_batch, checkpoint, every_s, "update", target_table.has_label
    )


def wait_for_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    _await_queries(queries, keep_waiting=any)


def wait_for_first(*queries: StreamingQuery) -> None:
    """Wait for any query to terminate, then stop the others. If it failed, raise its error."""
    _await_queries(queries, keep_waiting=all)


def _await_queries(
    queries: tuple[StreamingQuery, ...], keep_waiting: Callable[[list[bool]], bool]
) -> None:
    try:
        while keep_waiting([not query.awaitTermination(_POLL_S) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _build_stream_writer(
    stream: DataFrame, output_mode: str, checkpoint: str, every_s: float | None
) -> DataStreamWriter:
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    if every_s is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{every_s} seconds")


def _start_console_sink(writer: DataStreamWriter) -> StreamingQuery:
    return writer.format("console").option("truncate", False).start()
