"""Message topics. Every topic is read as `message_id`, `arrived_at` and `payload`."""

import math
import posixpath
from collections.abc import Iterator, Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from tillworks.functions.times import from_instant, timestamp_literal, utc_now
from tillworks.schemas import MESSAGE_SCHEMA
from tillworks.sources import files
from tillworks.sources.frames import materialized
from tillworks.sources.tables import Table, list_partition_values

# Maximum micro-batch size when processing a backlog.
BATCH_BYTES = 32 * 2**30
BATCH_MESSAGES = 100_000_000

# The ID stride between consecutive partitions in `monotonically_increasing_id`.
_IDS_PER_PARTITION = 2**33
_MIN_TASK_MESSAGES = 10_000


class Topic(Protocol):
    """Interface for publishing messages and consuming them as a stream."""

    def publish(self, payloads: DataFrame) -> None:
        """Publish each row's `payload` as a keyless message and block until all are delivered."""

    def stream(self, bounded: bool = True) -> DataFrame:
        """Return a streaming DataFrame of all messages, starting from the earliest.

        If `bounded`, a backlog is split into micro-batches that do not preserve arrival order.
        """


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream a Parquet directory or single file in micro-batches of at most `batch_bytes`."""
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so express the file as a glob.
        directory, file_name = posixpath.split(path)
        path = posixpath.join(directory, f"{{{file_name}}}")
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


class FileTopic:
    """A topic backed by a Parquet directory, for replays and deployments without a broker."""

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES):
        self.spark = spark
        self.messages = Table(spark, path, MESSAGE_SCHEMA)
        self.batch_bytes = batch_bytes

    def publish(self, payloads: DataFrame) -> None:
        """Append the payloads with message IDs greater than any previously published."""
        first_id = self._reserve_ids(
            payloads.rdd.getNumPartitions() * _IDS_PER_PARTITION
        )
        self.messages.append(
            payloads.select(
                (monotonically_increasing_id() + first_id).alias("message_id"),
                timestamp_literal(utc_now()).alias("arrived_at"),
                "payload",
            )
        )

    def _reserve_ids(self, count: int) -> int:
        """Reserve IDs, saving the high-water mark in a hidden directory name to avoid rescans."""
        marker_dir = f"{self.messages.path}/_ids"
        last_id = max(
            map(int, list_partition_values(self.spark, marker_dir, "last")),
            default=None,
        )
        if last_id is None:
            last_id = self.messages.read().agg(F.max("message_id")).first()[0] or 0
        files.make_folder(self.spark, f"{marker_dir}/last={last_id + count}")
        return last_id + 1

    def replay(
        self,
        archive: DataFrame,
        min_batches: int = 1,
        batch_messages: int = BATCH_MESSAGES,
    ) -> Iterator[int]:
        """Append archived messages in arrival order, in batches of about `batch_messages`.

        Yields the batch index after each batch so that the caller can let consumers catch up.
        """
        num_messages = archive.count()
        num_batches = max(min_batches, math.ceil(num_messages / batch_messages))
        parallelism = self.spark.sparkContext.defaultParallelism
        num_tasks = min(
            parallelism, num_messages // num_batches // _MIN_TASK_MESSAGES + 1
        )
        ordered_df = archive.repartitionByRange(
            num_batches * num_tasks, "arrived_at", "message_id"
        )
        with materialized(
            ordered_df.withColumn("part", spark_partition_id())
        ) as staged_df:
            num_partitions = (staged_df.agg(F.max("part")).first()[0] or 0) + 1
            step = math.ceil(num_partitions / num_batches)
            for batch_index, start in enumerate(range(0, num_partitions, step)):
                batch_df = staged_df.filter(
                    col("part").between(start, start + step - 1)
                )
                self.messages.append(batch_df.drop("part"))
                yield batch_index

    def stream(self, bounded: bool = True) -> DataFrame:
        """Stream the topic's files, oldest first."""
        files.require(self.spark, self.messages.path, "topic")
        max_bytes = self.batch_bytes if bounded else None
        return stream_parquet(self.spark, self.messages.path, MESSAGE_SCHEMA, max_bytes)


class KafkaTopic:
    """A topic on a Kafka-compatible broker. Requires Spark's Kafka connector on the classpath."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def publish(self, payloads: DataFrame) -> None:
        """Publish the payloads from all tasks in parallel."""
        writer = payloads.select(col("payload").alias("value")).write.format("kafka")
        writer.options(topic=self.name, **self.options).save()

    def stream(self, bounded: bool = True) -> DataFrame:
        """Subscribe from the earliest offset."""
        rate_limit = {"maxOffsetsPerTrigger": BATCH_MESSAGES} if bounded else {}
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.name, startingOffsets="earliest", **rate_limit
        )
        return kafka_records_to_messages(reader.options(**self.options).load())


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages; the ID packs the partition above a 48-bit offset."""
    return records.select(
        (shiftleft(col("partition").cast("bigint"), 48) + col("offset")).alias(
            "message_id"
        ),
        from_instant(col("timestamp")).alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )
