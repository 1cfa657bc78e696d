"""Tables stored as plain directories that any engine can read by path."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillworks.functions.columns import quoted
from tillworks.sources import files
from tillworks.sources.frames import create_empty_dataframe


class Table:
    """A directory of data files. With a declared schema, it reads as empty until first written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.file_format = file_format

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return files.exists(self.spark, self.path)

    def require(self) -> None:
        """Raise an error if the table directory does not exist."""
        files.require(self.spark, self.path, "table")

    def read(self) -> DataFrame:
        """Read the declared columns, or all stored columns if no schema is declared."""
        if self.schema is None:
            return self.read_all_columns()
        if not self.exists():
            return create_empty_dataframe(self.spark, self.schema)
        return self.spark.read.load(self.path, self.file_format, self.schema)

    def read_all_columns(self) -> DataFrame:
        """Read with schema merging; a column is null in rows written before it was added."""
        if self.schema and not (declared_df := self.read()).inputFiles():
            return declared_df
        self.require()
        return self.spark.read.load(self.path, self.file_format, mergeSchema=True)

    def append(self, df: DataFrame) -> None:
        """Append rows, allowing new columns. The first write creates the table."""
        self._writer(df).option("mergeSchema", True).save(self.path, mode="append")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table and return the rows read back from storage."""
        writer = self._writer(df).option("partitionOverwriteMode", "static")
        writer.save(self.path, mode="overwrite")
        stored_df = self.spark.read.load(self.path, self.file_format, df.schema)
        return stored_df.select(*map(quoted, df.columns))

    def replace_partitions(
        self, df: DataFrame, covering: Iterable[date | str] = ()
    ) -> None:
        """Overwrite the partitions present in `df`.

        Partitions in `covering` that receive no rows are truncated. All others are unchanged.
        """
        old_files = {
            value: files.first_data_file(self.spark, self._folder(value))
            for value in covering
        }
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.save(self.path, mode="overwrite")
        for value, file_name in old_files.items():
            if file_name is None:
                files.make_folder(self.spark, self._folder(value))
            elif files.exists(self.spark, f"{self._folder(value)}/{file_name}"):
                # File names are unique per write, so this partition was not overwritten.
                self.empty_partition(value, df)

    def empty_partition(self, value: object, template_df: DataFrame) -> None:
        """Overwrite a partition with a single zero-row file using the schema of `template_df`."""
        empty_df = template_df.drop(*self.partition_by).limit(0)
        empty_df.write.save(self._folder(value), self.file_format, mode="overwrite")

    def partition_values(self) -> list[str]:
        """List the stored partition values as they appear in the directory names."""
        (column,) = self.partition_by
        return list_partition_values(self.spark, self.path, column)

    @property
    def sql_name(self) -> str:
        """The path-based SQL identifier, which needs no catalog entry."""
        return f"{self.file_format}.{quoted(self.path)}"

    def select_by_path(self) -> str:
        """Return a SQL query that reads the table by path, without a catalog entry."""
        return f"SELECT * FROM {self.sql_name}"

    def create_view(self, name: str, database: str | None = None) -> DataFrame:
        """Create a SQL view over the table. The view reflects subsequent writes."""
        self.require()
        return create_view(self.spark, name, self.select_by_path(), database)

    def _folder(self, value: object) -> str:
        (column,) = self.partition_by
        return f"{self.path}/{column}={value}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format)
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer


def create_view(
    spark: SparkSession, name: str, sql: str, database: str | None = None
) -> DataFrame:
    """Create or replace a view whose query is re-evaluated on every read.

    The view is persisted in the catalog if `database` is given; otherwise it is session-scoped.
    """
    view_name = f"{quoted(database)}.{quoted(name)}" if database else quoted(name)
    spark.sql(
        f"CREATE OR REPLACE {'VIEW' if database else 'TEMP VIEW'} {view_name} AS {sql}"
    )
    return spark.table(view_name)


def date_partition_path(root: str, run_date: date) -> str:
    """Return the path of a run date's `ds` partition under `root`."""
    return f"{root}/ds={run_date.isoformat()}"


def list_partition_values(spark: SparkSession, root: str, column: str) -> list[str]:
    """List the values of `column` that have a partition directory under `root`."""
    parsed_names = (name.partition("=") for name in files.list_child_names(spark, root))
    return sorted(value for key, _, value in parsed_names if key == column)


def list_partition_dates(spark: SparkSession, root: str) -> list[date]:
    """List the run dates that have a partition under `root`, oldest first."""
    return list(map(date.fromisoformat, list_partition_values(spark, root, "ds")))


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as a run or file ID."""
    return sorted(value for (value,) in df.select(column).distinct().collect())


class DatePartitionedTable(Table):
    """A table partitioned by run date (`ds`), so that any date can be safely rerun."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        super().__init__(spark, path, f"{schema}, ds date", ["ds"], file_format)

    def run_dates(self) -> list[date]:
        """List the stored run dates, oldest first."""
        return list_partition_dates(self.spark, self.path)

    def read_dates(self, run_dates: Iterable[date]) -> DataFrame:
        """Read the given run dates without listing other partitions; raise if any is missing."""
        paths = [
            date_partition_path(self.path, run_date)
            for run_date in sorted(set(run_dates))
        ]
        for path in paths:
            files.require(self.spark, path, "snapshot")
        if not paths:
            return create_empty_dataframe(self.spark, self.schema)
        return self.spark.read.load(
            paths, self.file_format, self.schema, basePath=self.path
        )
