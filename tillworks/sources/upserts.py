"""Tables that support upserts by key and can be queried by path with plain SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, to_date, xxhash64
from pyspark.sql.types import StructType

from tillworks.functions.times import EPOCH, date_literal, is_in_dates, utc_now
from tillworks.operators.merge import merge_upsert
from tillworks.sources.frames import cast_to_schema, create_empty_dataframe
from tillworks.sources.tables import Table, create_view

_NUM_BUCKETS = 4
_DAY_WRITERS = 8


class KeyedTable:
    """Base class for upsert tables. `stored` is the backing table, including internal columns."""

    def __init__(
        self, stored: Table, schema: str, keys: Sequence[str], first_partition: object
    ):
        self.spark = stored.spark
        self.stored = stored
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        self._first_partition = first_partition

    def exists(self) -> bool:
        """Return whether at least one write has completed."""
        return bool(self.stored.partition_values())

    def create_if_absent(self) -> None:
        """Create an empty table if none exists, so that SQL queries can resolve its schema."""
        if not self.exists():
            empty_df = create_empty_dataframe(self.spark, self.stored.schema)
            self.stored.empty_partition(self._first_partition, empty_df)

    def select_by_path(self) -> str:
        """Return a SQL query that reads the current rows by path, without a catalog entry."""
        return self._select_from(self.stored.sql_name)

    def create_view(self, name: str, database: str | None = None) -> DataFrame:
        """Create a SQL view over the current rows. The view reflects subsequent upserts."""
        self.create_if_absent()
        return create_view(self.spark, name, self.select_by_path(), database)

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self.spark.sql(self._select_from("{stored}"), stored=self.stored.read())

    def count(self) -> int:
        """Count the current rows."""
        return self.read().count()

    def _select_from(self, relation: str) -> str:
        return f"SELECT {', '.join(self.columns)} FROM {relation}"


class CopyOnWriteTable(KeyedTable):
    """A table that stores only its current rows. Upserts rewrite the affected partitions.

    The table is partitioned by day if its first key is a date or timestamp, and otherwise by
    a hash of the keys. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        file_format: str = "parquet",
    ):
        first_key_type = StructType.fromDDL(schema)[keys[0]].dataType.simpleString()
        self._by_day = first_key_type.startswith(("date", "timestamp"))
        column, dtype, first_partition = (
            ("day", "date", EPOCH.date()) if self._by_day else ("bucket", "int", 0)
        )
        backing_table = Table(
            spark, path, f"{schema}, {column} {dtype}", [column], file_format
        )
        super().__init__(backing_table, schema, keys, first_partition)

    def create_if_absent(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, populating it from `df` if given."""
        if df is not None and not self.exists():
            self._replace_partitions(self._placed(df))
        super().create_if_absent()

    def upsert(self, df: DataFrame) -> None:
        """Replace all existing rows for the keys in `df` and insert new keys. No key is deleted.

        Spark commits the partitions only after all are written, so a failed write changes nothing.
        """
        if not self.exists():
            self.create_if_absent(df)
            return
        updates_df = self._placed(df).persist()
        try:
            self._merge(updates_df)
        finally:
            updates_df.unpersist()

    def _merge(self, updates_df: DataFrame) -> None:
        (partition_col,) = map(col, self.stored.partition_by)
        row_count, values = updates_df.agg(
            F.count("*"), collect_set(partition_col)
        ).first()
        if row_count:
            is_affected = (
                is_in_dates(partition_col, values)
                if self._by_day
                else partition_col.isin(values)
            )
            existing_df = self.stored.read().filter(
                is_affected | partition_col.isNull()
            )
            self._replace_partitions(merge_upsert(existing_df, updates_df, self.keys))

    def _placed(self, df: DataFrame) -> DataFrame:
        (column,) = self.stored.partition_by
        bucket = pmod(xxhash64(*self.keys), lit(_NUM_BUCKETS)).cast("int")
        partition_expr = to_date(self.keys[0]) if self._by_day else bucket
        return cast_to_schema(df, self.schema).withColumn(column, partition_expr)

    def _replace_partitions(self, df: DataFrame) -> None:
        # Without repartitioning, each upsert would increase a partition's file count. Day
        # partitions are numerous and small, while a bucket may need several tasks.
        if self._by_day:
            self.stored.replace_partitions(df.repartition(_DAY_WRITERS, "day"))
        else:
            self.stored.replace_partitions(df.hint("rebalance", "bucket"))


class MergeOnReadTable(KeyedTable):
    """A table with one row per key, for streams that update widely scattered keys in every batch.

    Changed rows are appended with their `batch` ID, partitioned by write date, and never rewritten.
    Reads deduplicate to the latest row for each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        file_format: str = "parquet",
    ):
        storage_schema = f"{schema}, batch bigint, written_on date"
        backing_table = Table(spark, path, storage_schema, ["written_on"], file_format)
        super().__init__(backing_table, schema, keys, EPOCH.date())

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Append rows that supersede earlier batches for these keys. Replaying a batch is safe."""
        self.stored.append(self._stamped(df, batch))

    def restart(self, df: DataFrame, batch: int) -> None:
        """Overwrite the entire table, for a stream that starts from the beginning."""
        self.stored.replace(self._stamped(df, batch))

    def _stamped(self, df: DataFrame, batch: int) -> DataFrame:
        metadata_columns = {
            "batch": lit(batch),
            "written_on": date_literal(utc_now().date()),
        }
        return cast_to_schema(df.withColumns(metadata_columns), self.stored.schema)

    def _select_from(self, relation: str) -> str:
        row_num = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY batch DESC)"
        return super()._select_from(
            f"(SELECT *, {row_num} AS age FROM {relation}) WHERE age = 1"
        )
