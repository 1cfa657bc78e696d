"""Spark session setup and helpers. The library also works with sessions created elsewhere."""

import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are grouped by day or by month and country. That exceeds the default threshold of
    # 128 groups, at which Spark falls back from hash-based to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat their plans for every run date and micro-batch. With one class loader and a
    # larger cache, the generated code is compiled only the first time.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# The driver and executor share one JVM: use a throughput GC and reserve space for generated code.
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
)


def local_settings(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return Spark settings for local mode, with one shuffle partition per core."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(_LOCAL_JVM_OPTIONS),
        "spark.sql.shuffle.partitions": str(cores),
        # Local files are cheap to open, so even small ones are worth splitting across cores.
        "spark.sql.files.openCostInBytes": "1m",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(
    app_name: str = "tillworks", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; the master and resources come from spark-submit or `settings`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a Spark size setting, such as '1024', '64m' or '10MB', in bytes."""
    value = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, steps: Sequence[Callable]) -> list:
    """Run independent steps concurrently to use idle cores, and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
