"""Topics: logs of ``(record_id, ts, payload)`` messages, backed by a directory or Kafka."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from zonemetrics import schemas
from zonemetrics.sources.folders import Folder
from zonemetrics.sources.tables import stream_parquet


class FolderTopic:
    """A Parquet-backed topic that supports multiple producers and exactly-once batch publishing."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def create(self) -> "FolderTopic":
        """Create the topic directory so consumers can start before producers."""
        self._folder.create()
        return self

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        if not self._folder.exists():
            raise FileNotFoundError(f"No topic at {self._folder.path}")
        return self._folder.read(schemas.MESSAGES_SCHEMA)

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest message, with at most ``batch_limit`` files per micro-batch."""
        return stream_parquet(
            self._folder.spark, self._folder.path, schemas.MESSAGES_SCHEMA, batch_limit
        )

    def publish(self, messages: DataFrame, label: str) -> None:
        """Append a batch of messages. Publishing the same label again is a no-op."""
        self._folder.append(messages.select("record_id", "ts", "payload"), label)


class KafkaTopic:
    """A Kafka topic with unkeyed messages and at-least-once delivery. Requires Spark's Kafka connector."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str):
        self.spark = spark
        broker_options = {"kafka.bootstrap.servers": bootstrap_servers}
        self.read_options = {
            **broker_options,
            "subscribe": name,
            "startingOffsets": "earliest",
        }
        self.write_options = {**broker_options, "topic": name, "kafka.acks": "all"}

    def create(self) -> "KafkaTopic":
        """Do nothing, since Kafka topics are created on the broker."""
        return self

    def read(self) -> DataFrame:
        """Read all messages retained by the broker."""
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.read_options).load()
        )

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest offset, with at most ``batch_limit`` messages per micro-batch."""
        rate_limit = {"maxOffsetsPerTrigger": batch_limit} if batch_limit else {}
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.read_options, **rate_limit)
            .load()
        )

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish a batch of messages. Kafka cannot deduplicate by ``label``, so a replayed batch is resent."""
        values = messages.select(col("payload").alias("value"))
        values.write.format("kafka").options(**self.write_options).save()


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving ``record_id`` from the partition and offset."""
    return records.select(
        (shiftleft(col("partition").cast("long"), 48) + col("offset")).alias(
            "record_id"
        ),
        col("timestamp").alias("ts"),
        col("value").cast("string").alias("payload"),
    )


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open the Kafka topic at ``kafka://host:port[,host:port]/name``, or a folder topic at any other location."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(spark, url.netloc, url.path.strip("/"))
    return FolderTopic(spark, location)


def read_topic(spark: SparkSession, location: str) -> DataFrame:
    """Subscribe to a topic from its earliest message."""
    return open_topic(spark, location).stream()


def write_topic(messages: DataFrame, location: str, label: str) -> None:
    """Publish a batch of messages under a label that identifies the batch."""
    open_topic(messages.sparkSession, location).create().publish(messages, label)


def open_folder_topics(
    spark: SparkSession, base_dir: str, *names: str
) -> list[FolderTopic]:
    """Open or create the named topics under ``base_dir``, in the order given."""
    return [FolderTopic(spark, f"{base_dir}/{name}").create() for name in names]
