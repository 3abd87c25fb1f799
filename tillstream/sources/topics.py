"""JSON message topics backed by Kafka, directories written by the ingest jobs, or capture files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.schemas import MESSAGE, POSITION, TOPIC_SCHEMAS, text
from tillstream.sources.inputs import get_max_batch_bytes, read_files, stream_files
from tillstream.sources.store import INCREMENT_PREFIX, Store, Table

KAFKA_PREFIX = "kafka://"
# The Kafka source limits batch size by message count, not by bytes.
TYPICAL_MESSAGE_BYTES = 256
_PARTITION_BITS = 16

# Streaming readers track individual files, so this table is never compacted.
PUBLISHED_MESSAGES = Table(
    "topics", MESSAGE | text("name"), partition_by=("name",), clustered=False
)


class Topics(Protocol):
    """A backend for reading from and publishing to topics."""

    def stream(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Stream the given topics (default: all) from the earliest offset."""

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish each message to its `topic`. `label` identifies the batch."""

    def sizes(self, spark: SparkSession) -> dict[str, int] | None:
        """Return the total number of messages published to each known topic, or None if unavailable."""


@dataclass(frozen=True)
class CapturedTopics:
    """Read-only capture files containing messages from any topic."""

    path: str

    def stream(self, spark: SparkSession, *topics: str) -> DataFrame:
        messages = stream_files(spark, self.path, "topic_messages")
        return messages.filter(F.col("topic").isin(*topics)) if topics else messages

    def publish(self, messages: DataFrame, label: str) -> None:
        raise ValueError(f"{self.path} is a capture; publish to a folder or to Kafka")

    def sizes(self, spark: SparkSession) -> dict[str, int]:
        return _count_messages(read_files(spark, self.path, "topic_messages"))


@dataclass(frozen=True)
class FolderTopics:
    """Topics in a store, with one directory per topic and batch. Publishing a batch is idempotent."""

    path: str

    def stream(self, spark: SparkSession, *topics: str) -> DataFrame:
        path_glob = f"{self.path}/{PUBLISHED_MESSAGES.name}/{INCREMENT_PREFIX}*/name={{{','.join(topics or TOPIC_SCHEMAS)}}}"
        return stream_files(spark, path_glob, "topic_messages")

    def publish(self, messages: DataFrame, label: str) -> None:
        store = Store(messages.sparkSession, self.path, label)
        store.write(PUBLISHED_MESSAGES, messages.withColumn("name", F.col("topic")))

    def sizes(self, spark: SparkSession) -> dict[str, int]:
        return _count_messages(Store(spark, self.path).read(PUBLISHED_MESSAGES))


@dataclass(frozen=True)
class KafkaTopics:
    """Topics in Kafka; requires Spark's Kafka connector. Replayed batches are republished (at-least-once).

    `names` maps logical topic names to Kafka topic names where they differ.
    """

    servers: str
    names: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession, *topics: str) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(
                self.names.get(topic, topic) for topic in topics or TOPIC_SCHEMAS
            ),
            "startingOffsets": "earliest",
            "includeHeaders": True,
            "maxOffsetsPerTrigger": max(
                get_max_batch_bytes(spark) // TYPICAL_MESSAGE_BYTES, 1
            ),
            # Without this, a hot Kafka partition would be decoded by one task.
            "minPartitions": spark.sparkContext.defaultParallelism,
        }
        return self.from_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, label: str) -> None:
        self.to_records(messages).write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save()

    def sizes(self, spark: SparkSession) -> None:
        """Return None: totals are unavailable because broker retention deletes old messages."""

    def to_records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka sink records, storing the source position and arrival time in headers."""
        header_values = {name: F.col(name) for name in POSITION} | {
            "arrived_at": F.unix_micros("arrived_at")
        }
        headers = [
            F.struct(
                F.lit(name).alias("key"),
                value.cast("string").cast("binary").alias("value"),
            )
            for name, value in header_values.items()
        ]
        value = F.col("payload").alias("value")
        return messages.select(
            _map_topic_names(self.names),
            "key",
            value,
            F.array(headers).alias("headers"),
        )

    def from_records(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages.

        Offsets are not comparable across partitions, so records without headers are ordered by
        timestamp, then partition, then offset.
        """

        def get_header(name: str, data_type: str) -> Column:
            header = F.get(F.filter("headers", lambda entry: entry["key"] == name), 0)
            return header["value"].cast("string").try_cast(data_type)

        fallback_offset = F.shiftleft(
            F.unix_millis("timestamp"), _PARTITION_BITS
        ) + F.col("partition")
        return records.select(
            _map_topic_names({name: topic for topic, name in self.names.items()}),
            F.coalesce(get_header("msg_offset", "bigint"), fallback_offset).alias(
                "msg_offset"
            ),
            F.coalesce(
                get_header("row_pos", "int"),
                F.pmod("offset", F.lit(1 << 31)).cast("int"),
            ).alias("row_pos"),
            F.coalesce(
                F.timestamp_micros(get_header("arrived_at", "bigint")), "timestamp"
            ).alias("arrived_at"),
            F.col("key").cast("string"),
            F.col("value").cast("string").alias("payload"),
        )


def _count_messages(messages: DataFrame) -> dict[str, int]:
    return dict(
        messages.filter(F.col("topic").isin(*TOPIC_SCHEMAS))
        .groupBy("topic")
        .count()
        .collect()
    )


def _map_topic_names(names: Mapping[str, str]) -> Column:
    return F.coalesce(
        *[F.when(F.col("topic") == old, new) for old, new in names.items()], "topic"
    ).alias("topic")


def open_topics(location: str) -> Topics:
    """Return the topic backend for a location.

    The location is `kafka://host:port` (optionally followed by `?topic=name&...`), a capture named
    `*.parquet` or `*.json`, or the target directory of an ingest job.
    """
    location = location.rstrip("/")
    if location.startswith(KAFKA_PREFIX):
        servers, _, query_string = location.removeprefix(KAFKA_PREFIX).partition("?")
        return KafkaTopics(servers, dict(parse_qsl(query_string)))
    return (
        CapturedTopics(location)
        if location.endswith((".parquet", ".json"))
        else FolderTopics(location)
    )


def read_topics(spark: SparkSession, location: str, *topics: str) -> DataFrame:
    """Stream the given topics (default: all) from the earliest offset."""
    return open_topics(location).stream(spark, *topics)
