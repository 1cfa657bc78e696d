"""Helpers for starting and awaiting streaming queries.

Every job resumes from its checkpoint. Spark replays an uncommitted micro-batch with the same
input and state, and every sink is idempotent, so no message is lost or double-counted.
"""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillworks.sources import files
from tillworks.sources.lakehouse import Lakehouse

# Trigger interval at which a running job refreshes its table.
REFRESH_INTERVAL = "10 seconds"
# Pass as the interval to process all available messages and then stop (availableNow trigger).
CATCH_UP = None

# For jobs whose state grows with the data: store the state off-heap in RocksDB.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# For jobs with few keys per day or hour. Every state partition writes files in every micro-batch,
# and the thousands of shuffle partitions on a large cluster would nearly all be empty.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

_query_start_lock = threading.Lock()


@contextmanager
def _query_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Queries copy them at startup, so restoring is safe."""
    with _query_start_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def get_state_partition_settings(lake: Lakehouse, job_name: str) -> dict[str, str]:
    """Return settings that match the shuffle partition count to the job's checkpointed state.

    Repartitioning to any other count causes a second shuffle before the stateful operator.
    """
    path = lake.checkpoint_path(job_name)
    if files.first_data_file(lake.spark, f"{path}/commits") is None:
        return {}
    operator = lake.spark.read.format("state-metadata").load(path).first()
    return (
        {"spark.sql.shuffle.partitions": str(operator.numPartitions)}
        if operator
        else {}
    )


def start(
    lake: Lakehouse,
    job_name: str,
    writer: DataStreamWriter,
    interval: str | None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query, applying `settings` to that query only."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", lake.checkpoint_path(job_name)
    )
    with _query_settings(lake.spark, settings or {}):
        return writer.start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to end. On the first failure or interrupt, stop them and re-raise."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
