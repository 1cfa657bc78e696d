"""Helpers for code that runs in Python workers."""

import pickle
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _SelfContainedPickle:
    """Unpickles as the wrapped value, even where this package isn't installed."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


def split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int = 1024
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_rows` rows to bound worker memory use."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)
