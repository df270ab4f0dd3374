"""Partition a corpus into shards that exchange messages of packed records.

Some operators emit one small record per word. As Spark rows those would take several times the space of the
text, so all records from one shard to one destination are packed into a single binary row. The text is shuffled
once, and every later step of the plan reuses that shuffle. All steps are pure functions of their input, so Spark
can retry any of them after a failure.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from zonemetrics.llm.arrays import run_starts
from zonemetrics.llm.columns import DOC_KEY_COLUMNS, document_key
from zonemetrics.llm.scratch import Scratch
from zonemetrics.operators.lookup import broadcast_if_small

SHARD_BYTES = 4 * 1024 * 1024
MESSAGE_SCHEMA = "shard INT, sender INT, channel STRING, records BINARY"

_ROW_BYTES = 64
# Spark tracks every pair of tasks in a shuffle. Above this limit, a task processes several shards sequentially.
_MOST_TASKS = 2**16


class Shard(NamedTuple):
    """One of ``count`` shards. Its ``rows`` have doc_id, text, copies and the document key, sorted by key."""

    number: int
    count: int
    rows: pa.Table

    def route(self, hashes: np.ndarray) -> np.ndarray:
        """Convert hashes to routing keys, with the destination shard in the high 32 bits and a tag in the low 32."""
        destinations = (hashes >> np.uint64(32)) % np.uint64(self.count)
        return pack_routes(destinations, hashes.astype(np.uint32))


def pack_routes(destinations: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Pack destination shards and tags into 64-bit routing keys."""
    return destinations.astype(np.int64) << 32 | tags


class Channel:
    """A named message type, with the NumPy dtype of each record field."""

    def __init__(self, name: str, **fields: str):
        self._name = name
        self._type = np.dtype(list(fields.items()))

    def send(
        self, sender: int, destinations: np.ndarray, **fields: np.ndarray
    ) -> pa.Table:
        """Serialize records into one message per destination. A value wider than its field loses its high bits."""
        order = np.argsort(destinations, kind="stable")
        records = np.empty(len(order), self._type)
        for name, values in fields.items():
            records[name] = values[order]
        starts = np.flatnonzero(run_starts(destinations[order]))
        return pa.table(
            {
                "shard": pa.array(destinations[order[starts]], pa.int32()),
                "sender": pa.array([sender] * len(starts), pa.int32()),
                "channel": pa.array([self._name] * len(starts), pa.string()),
                "records": pa.array(
                    [chunk.tobytes() for chunk in np.split(records, starts)[1:]],
                    pa.binary(),
                ),
            }
        )

    def receive(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize this channel's records and return them with the sender of each."""
        channel_messages = messages.filter(pc.equal(messages["channel"], self._name))
        payloads = channel_messages["records"].to_pylist()
        counts = np.array(
            [len(payload) // self._type.itemsize for payload in payloads], np.int64
        )
        return np.frombuffer(b"".join(payloads), self._type), np.repeat(
            channel_messages["sender"].to_numpy(), counts
        )


class ShardedCorpus:
    """Documents hash-partitioned into shards of about ``shard_bytes``.

    The partition key includes the id, so many documents with the same text do not cause skew. Rows with the same
    id and text are collapsed into one, with their count in ``copies``. If a row's duplicates would exceed the
    shard size, they are pre-aggregated map-side before the shuffle.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        df = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
        df = df.withColumns(
            {"lot": xxhash64("doc_id", "text"), "copies": lit(1).cast("long")}
        )
        size = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
        key_sizes = df.groupBy("lot").agg(
            F.sum(size).alias("bytes"), (F.sum(size) - F.max(size)).alias("repeated")
        )
        total_bytes, max_duplicate_bytes = (
            key_sizes.agg(F.sum("bytes"), F.max("repeated")).fillna(0).first()
        )
        if max_duplicate_bytes > shard_bytes:
            df = _preaggregate_duplicates(
                df, key_sizes.filter(col("repeated") > shard_bytes).select("lot")
            )
        self._count = max(
            math.ceil(total_bytes / shard_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        partitioned = self._deal(
            df.withColumn("shard", pmod("lot", self._count).cast("int"))
        )
        self._shards = (
            _collapse_duplicates(partitioned, "shard")
            .select("*", *document_key())
            .groupBy("shard")
        )

    def ask(self, map_fn: Callable[[Shard], pa.Table]) -> DataFrame:
        """Apply ``map_fn`` to each shard and return the messages it emits."""
        count = self._count

        def map_shard(key: tuple, rows: pa.Table) -> pa.Table:
            return map_fn(_make_shard(key, count, rows))

        return self._shards.applyInArrow(map_shard, MESSAGE_SCHEMA)

    def answer(
        self, messages: DataFrame, reduce_fn: Callable[[int, pa.Table], pa.Table]
    ) -> DataFrame:
        """Group ``messages`` by destination, apply ``reduce_fn`` to each group and return the messages it emits."""

        def reduce_messages(key: tuple, received: pa.Table) -> pa.Table:
            return reduce_fn(key[0].as_py(), received)

        return (
            self._deal(messages)
            .groupBy("shard")
            .applyInArrow(reduce_messages, MESSAGE_SCHEMA)
        )

    def deliver(
        self,
        messages: DataFrame,
        process_fn: Callable[[Shard, pa.Table], pa.Table],
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Cogroup each shard with its incoming messages and apply ``process_fn``."""
        count = self._count

        def process_shard(key: tuple, rows: pa.Table, received: pa.Table) -> pa.Table:
            return process_fn(_make_shard(key, count, rows), received)

        return self._shards.cogroup(self._deal(messages).groupBy("shard")).applyInArrow(
            process_shard, schema
        )

    def _deal(self, df: DataFrame) -> DataFrame:
        return df.repartition(min(self._count, _MOST_TASKS), "shard")


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column."""
    return df.withColumn("copies", explode(sequence(lit(1), "copies"))).drop("copies")


def _collapse_duplicates(df: DataFrame, place: str) -> DataFrame:
    return df.groupBy(place, "doc_id", "text").agg(F.sum("copies").alias("copies"))


def _preaggregate_duplicates(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Collapse duplicates of ``hot_keys`` using map-side partial aggregation, leaving other rows unchanged."""
    lookup_df = broadcast_if_small(Scratch(df.sparkSession, "shards").keep(hot_keys))
    return df.join(lookup_df, "lot", "anti").unionByName(
        _collapse_duplicates(df.join(lookup_df, "lot", "semi"), "lot")
    )


def _make_shard(key: tuple, count: int, rows: pa.Table) -> Shard:
    return Shard(
        key[0].as_py(),
        count,
        rows.sort_by([(name, "ascending") for name in DOC_KEY_COLUMNS]),
    )
