"""Skew-resistant joins and aggregations for data with hot keys."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from tillworks.functions.columns import unique_column_name
from tillworks.session import get_shuffle_partitions, get_conf_bytes
from tillworks.sources.frames import create_local_dataframe

# A key gets roughly one salt per HOT_KEY_ROWS rows. Only the MAX_HOT_KEYS most frequent keys are
# salted, so any key beyond that cap holds at most 1/10,000 of the rows.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 10_000
# Number of invoice lines a task can sort or group in a few hundred megabytes of memory.
TASK_ROWS = 1_000_000

_HITS_PER_SALT = 100
_SALTS_PER_TASK = 4
_GROUP_SALTS = 1024
_STREAM_SALTS = 32


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's uncompressed size is within the session's broadcast threshold.

    Spark's own estimate uses the compressed file size, which can be many times too low.
    """
    byte_lengths = (
        zeroifnull(octet_length(table[name].cast("string")))
        for name, dtype in table.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    )
    row_bytes = sum(byte_lengths, lit(8 * len(table.columns)))
    threshold = get_conf_bytes(
        table.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return threshold >= 0 and (table.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def num_partitions_for(rows: DataFrame, count: int | None = None) -> int:
    """Return the smallest multiple of the core count that gives at most `TASK_ROWS` rows per task.

    Spark sizes tasks by compressed bytes, which is a poor proxy for memory use. `rows` should be
    materialized, and is scanned only if `count` is not given.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    count = rows.count() if count is None else count
    return cores * max(1, -(-count // (cores * TASK_ROWS)))


def detect_hot_keys(
    rows: DataFrame, key_hash: Column, tasks: int | None = None
) -> list[tuple[int, int]]:
    """Sample the rows and return a (key hash, salt count) pair for each hot key."""
    tasks = tasks or get_shuffle_partitions(rows.sparkSession)
    sample = rows.select(key_hash.alias("key")).sample(
        _HITS_PER_SALT / HOT_KEY_ROWS, seed=0
    )
    hot_key_counts = sample.groupBy("key").count().filter(col("count") > _HITS_PER_SALT)
    return [
        (key, min(-(-count // _HITS_PER_SALT), _SALTS_PER_TASK * tasks))
        for key, count in hot_key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    return xxhash64(*(col(key).cast(dict(rows.dtypes)[key]) for key in keys))


def _join_lookup(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, where: Column | None
) -> DataFrame:
    if where is None:
        return rows.join(table, keys, how)
    key_aliases = {key: f"_their_{key}" for key in keys}
    key_conditions = [col(left) == col(right) for left, right in key_aliases.items()]
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), [*key_conditions, where], how
    )
    return joined.drop(*key_aliases.values())


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup` as a single shuffle join, salting only the hot keys (including null).

    The salt comes from the input partition ID, so even identical rows are distributed. The
    broadcast is 12 bytes per key for at most `MAX_HOT_KEYS` keys, regardless of key length.
    """
    keys = list(keys)
    key_hash = _key_hash(rows, keys)
    hot_keys = detect_hot_keys(rows if source is None else source, key_hash)
    if not hot_keys:
        return _join_lookup(rows, table.hint("merge"), keys, how, where)
    hash_col, count_col, salt_col = (
        unique_column_name(rows, name) for name in ("_hot_key", "_salts", "_salt")
    )
    hot_keys_df = broadcast(
        create_local_dataframe(
            rows.sparkSession, hot_keys, f"{hash_col} bigint, {count_col} int"
        )
    )
    num_salts = coalesce(count_col, lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(hot_keys_df, key_hash == col(hash_col), "left")
        return with_salt_counts.withColumn(salt_col, salt).drop(hash_col, count_col)

    salted_rows = add_salt(rows, spark_partition_id() % num_salts)
    replicated = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return _join_lookup(
        salted_rows, replicated.hint("merge"), [*keys, salt_col], how, where
    ).drop(salt_col)


@dataclass(frozen=True)
class JoinSizing:
    """Partition count for a `sized_join`, and a (key hash, partition count) pair per hot key."""

    tasks: int
    hot: list[tuple[int, int]]


def estimate_join_sizing(
    rows: DataFrame, keys: Sequence[str], source: DataFrame | None = None
) -> JoinSizing:
    """Size a join in one pass, using the same sample to find hot keys and estimate the row count."""
    source = rows if source is None else source
    # Emit an extra null per row to estimate the total row count. A key hash is never null.
    hashes = source.select(
        explode(array(_key_hash(rows, keys), lit(None))).alias("key")
    )
    salt_counts = dict(detect_hot_keys(hashes, col("key"), tasks=sys.maxsize))
    tasks = num_partitions_for(source, count=salt_counts.pop(None, 0) * HOT_KEY_ROWS)
    return JoinSizing(
        tasks, [(key, min(num_salts, tasks)) for key, num_salts in salt_counts.items()]
    )


def sized_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None = None,
    source: DataFrame | None = None,
    *,
    spread_by: str,
    sizing: JoinSizing | None = None,
) -> DataFrame:
    """Join like `salted_join`, with up to about `TASK_ROWS` rows per task at any input size.

    A hot key's rows are distributed across consecutive partitions by `spread_by` and the input
    partition ID, so the balance is also independent of file split size. Pass a precomputed
    `sizing` to avoid an extra scan.
    """
    sizing = sizing or estimate_join_sizing(rows, keys, source)
    tasks = sizing.tasks
    hot_keys = sizing.hot
    key_hash = _key_hash(rows, keys)
    hash_col, count_col, task_col = (
        unique_column_name(rows, name) for name in ("_hot_key", "_salts", "_task")
    )
    hot_keys_df = broadcast(
        create_local_dataframe(
            rows.sparkSession, hot_keys, f"{hash_col} bigint, {count_col} int"
        )
    )
    num_salts = coalesce(count_col, lit(1))

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(hot_keys_df, key_hash == col(hash_col), "left").withColumn(
            task_col, salt
        )
        partition_id = ((pmod(key_hash, lit(tasks)) + col(task_col)) % tasks).cast(
            "int"
        )
        return (
            salted.withColumn(task_col, partition_id)
            .drop(hash_col, count_col)
            .repartitionById(tasks, task_col)
        )

    salted_rows = repartition_with_salt(
        rows, pmod(F.hash(spread_by, spark_partition_id()), num_salts)
    )
    replicated = repartition_with_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return _join_lookup(
        salted_rows, replicated.hint("merge"), [*keys, task_col], how, where
    ).drop(task_col)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    source: DataFrame | None = None,
    spread_by: str | None = None,
    sizing: JoinSizing | None = None,
) -> DataFrame:
    """Run a many-to-one join to a lookup table on `keys` and the optional `where` condition.

    `how` is 'left', 'inner' or 'left_semi'. A small table is broadcast; otherwise this uses
    `salted_join`, or `sized_join` if `spread_by` is given. Size estimation and sampling scan the
    inputs before the join, so pass materialized DataFrames, or set `source` to the materialized
    DataFrame that the keys of `rows` come from.
    """
    if fits_broadcast(table):
        return _join_lookup(rows, broadcast(table), list(keys), how, where)
    if spread_by:
        return sized_join(
            rows, table, keys, how, where, source, spread_by=spread_by, sizing=sizing
        )
    return salted_join(rows, table, keys, how, where, source)


def _with_salt(rows: DataFrame, spread_by: str, num_salts: int) -> DataFrame:
    return rows.withColumn("_salt", pmod(F.hash(spread_by), lit(num_salts)))


def stream_lookup(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Run a left `lookup` on a stream, where hot keys cannot be detected in advance.

    If the table is too large to broadcast, every key is salted by `spread_by`, which should vary
    between rows, and the table is replicated once per salt.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), key, "left")
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(_STREAM_SALTS - 1)))
    )
    # Join with the session's shuffle partition count, even if the job uses fewer state partitions.
    tasks = get_shuffle_partitions(rows.sparkSession)
    salted_rows = _with_salt(rows, spread_by, _STREAM_SALTS).repartition(
        tasks, key, "_salt"
    )
    return salted_rows.join(replicated, [key, "_salt"], "left").drop("_salt")


def with_group_aggregate(
    rows: DataFrame,
    key: str | Sequence[str],
    *aggregates: Column,
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without sending a group to one task.

    Rows are salted by `spread_by`, which should vary within a group. A group's aggregates are
    replicated only to the salts that its rows use, so small groups add no overhead. Rows with a
    null key are dropped, as are groups that fail `having`.
    """
    keys = [key] if isinstance(key, str) else list(key)
    salted_rows = _with_salt(rows, spread_by, _GROUP_SALTS)
    groups = salted_rows.groupBy(*keys).agg(
        *aggregates, collect_set("_salt").alias("_salt")
    )
    filtered_groups = groups if having is None else groups.filter(having)
    replicated = filtered_groups.withColumn("_salt", explode("_salt"))
    return salted_rows.join(replicated, [*keys, "_salt"]).drop("_salt")
