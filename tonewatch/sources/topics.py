"""Message topics backed by a Kafka cluster or a Parquet directory.

Both backends use :data:`tonewatch.schemas.MESSAGE_SCHEMA`, so a job runs on either unchanged.
"""

import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tonewatch.schemas import MESSAGE_SCHEMA, Schema, to_ddl
from tonewatch.sources.folders import set_mtimes_in_name_order
from tonewatch.sources.store import AppendOnlyTable, read_batches, write_batch

KAFKA_SCHEME = "kafka://"

# Limit micro-batches to 128 GiB, or a roughly equivalent message count, when processing a backlog.
MAX_BATCH_BYTES = 128 * 2**30
MAX_BATCH_MESSAGES = 200_000_000

# Topic names that are safe on any file system. Other names are hashed to get a directory name.
_SAFE_FOLDER_NAME_PATTERN = r"\A[ -~]{1,80}\z"


@dataclass(frozen=True)
class Subscription:
    """Selects topics by exact ``names``, or by ``prefix`` if no names are given."""

    prefix: str = ""
    names: Sequence[str] = ()


class Topics(Protocol):
    """A set of topics that jobs read from and publish to."""

    def read_stream(self, spark: SparkSession, wanted: Subscription) -> DataFrame:
        """Stream at least the subscribed topics, by default from the earliest message."""

    def from_latest(self, spark: SparkSession, checkpoint: str) -> "Topics":
        """Return a copy that skips messages published before this checkpoint's first run."""

    def tolerating_loss(self) -> "Topics":
        """Return a copy that does not fail when unread messages have expired."""

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that routes each message by its ``topic`` column."""

    def publish(self, messages: DataFrame, topic: str, batch: str) -> None:
        """Publish one batch of messages to ``topic``."""


def bounded_file_options(options: Mapping[str, str]) -> dict[str, str]:
    """Return file source options with a default per-trigger limit, unless one is already set."""
    explicit_limits = {"maxfilespertrigger", "maxbytespertrigger"} & set(
        map(str.lower, options)
    )
    return (
        dict(options)
        if explicit_limits
        else {"maxBytesPerTrigger": str(MAX_BATCH_BYTES), **options}
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files under ``path``, recursively."""
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "recursiveFileLookup", "true"
    )
    return reader.options(**bounded_file_options(options or {})).parquet(path)


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet files, with one ``name=<topic>`` subdirectory per topic.

    A directory supports either one stream writer or any number of batch publishers. ``options``
    are passed to Spark's file stream source. ``partitions`` repartitions each micro-batch, which
    helps when fewer files arrive per trigger than there are cores. Streams skip messages sent at
    or before ``skipped_until``, in epoch microseconds.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int | None = None
    skipped_until: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return read_batches(spark, self.path, MESSAGE_SCHEMA)

    def read_stream(self, spark: SparkSession, wanted: Subscription) -> DataFrame:
        """Stream the directory. Prefixes are not applied, so jobs can report unexpected topics."""
        messages = read_parquet_stream(spark, self.path, MESSAGE_SCHEMA, self.options)
        if wanted.names:
            messages = messages.filter(F.col("topic").isin(*wanted.names))
        if self.skipped_until is not None:
            cutoff = F.timestamp_micros(F.lit(self.skipped_until))
            messages = messages.filter(F.col("sent_at") > cutoff)
        return (
            messages.repartition(self.partitions, "message_id")
            if self.partitions
            else messages
        )

    def from_latest(self, spark: SparkSession, checkpoint: str) -> "FolderTopics":
        """Start after the maximum ``sent_at``, saved under ``checkpoint`` on the first run."""
        table_name = f"start_{zlib.crc32(self.path.encode()):08x}"
        offset_table = AppendOnlyTable(
            f"{checkpoint}/{table_name}", {"micros": "bigint"}
        )
        if offset_table.read(spark).isEmpty():
            offset_table.write(
                self.read(spark).agg(F.unix_micros(F.max("sent_at")).alias("micros")),
                "0",
            )
        return replace(self, skipped_until=offset_table.read(spark).first().micros)

    def tolerating_loss(self) -> "FolderTopics":
        """Ignore files that are deleted between listing and reading."""
        return replace(self, options={**self.options, "ignoreMissingFiles": "true"})

    def in_order_of_sending(self, spark: SparkSession, path: str) -> "FolderTopics":
        """Write a copy to ``path`` that streams in ``sent_at`` order for any batch boundaries.

        Each file covers one time range, and Spark reads files in order of modification time.
        """
        self.read(spark).repartitionByRange("sent_at", "message_id").write.parquet(path)
        set_mtimes_in_name_order(spark, path)
        return replace(self, path=path)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Write exactly once. Rebalancing gives small topics one file and splits skewed ones."""
        topic = F.col("topic")
        dir_name = F.when(topic.rlike(_SAFE_FOLDER_NAME_PATTERN), topic).otherwise(
            F.sha2(topic, 256)
        )
        rebalanced_df = messages.withColumn("name", dir_name).hint("rebalance", "name")
        return (
            rebalanced_df.writeStream.format("parquet")
            .partitionBy("name")
            .option("path", self.path)
        )

    def publish(self, messages: DataFrame, topic: str, batch: str) -> None:
        """Append one batch to ``topic``, exactly once."""
        write_batch(messages, f"{self.path}/name={topic}", batch)


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package.

    ``options``, such as credentials and rate limits, are passed to the connector. Delivery is
    at-least-once: after a crash, an alert may be resent with the same key.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, wanted: Subscription) -> dict[str, str]:
        """Build the connector options for a subscription. Patterns must match full topic names."""
        if wanted.names:
            subscribe_options = {"subscribe": ",".join(wanted.names)}
        else:
            subscribe_options = {"subscribePattern": f"{re.escape(wanted.prefix)}.*"}
        defaults = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(MAX_BATCH_MESSAGES),
        }
        return {**subscribe_options, **defaults, **self._connection}

    def read_stream(self, spark: SparkSession, wanted: Subscription) -> DataFrame:
        """Subscribe to the matching topics, including ones that are created later."""
        reader = spark.readStream.format("kafka").options(**self.reader_options(wanted))
        return from_kafka_records(reader.load())

    def from_latest(self, spark: SparkSession, checkpoint: str) -> "KafkaTopics":
        """Start at the latest offsets. Ignored when resuming a checkpoint and for new topics."""
        return replace(self, options={**self.options, "startingOffsets": "latest"})

    def tolerating_loss(self) -> "KafkaTopics":
        """On data loss, resume from the earliest offset that the broker still retains."""
        return replace(self, options={**self.options, "failOnDataLoss": "false"})

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that routes each message by its ``topic`` column."""
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**self._connection)
        )

    def publish(self, messages: DataFrame, topic: str, batch: str) -> None:
        """Publish one batch to ``topic``."""
        writer = to_kafka_records(messages).write.format("kafka")
        writer.options(topic=topic, **self._connection).mode("append").save()

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    ``message_id`` is the offset plus a base hashed from the topic and partition, so IDs order the
    versions of a post in the same way as the Kafka log.
    """
    partition_base_id = F.shiftright(F.xxhash64("topic", "partition"), 1)
    return records.select(
        (partition_base_id + F.col("offset")).alias("message_id"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("sent_at"),
        F.col("key").cast("string").alias("alert_key"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to UTF-8 encoded Kafka records. Only alerts have a key."""
    key = F.col("alert_key") if "alert_key" in messages.columns else F.lit(None)
    value = F.col("payload").cast("binary")
    return messages.select(
        "topic", key.cast("binary").alias("key"), value.alias("value")
    )


def open_topics(uri: str, options: Mapping[str, str] | None = None) -> Topics:
    """Open the topics at ``kafka://host:port[,host:port]`` or at a directory path."""
    if uri.startswith(KAFKA_SCHEME):
        return KafkaTopics(uri.removeprefix(KAFKA_SCHEME), options or {})
    return FolderTopics(uri, options or {})
