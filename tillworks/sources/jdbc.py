"""JDBC upserts into a keyed table in an operational database."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

_COLUMN_TYPES = {
    "string": "VARCHAR(255)",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}
_SQL_SERVER_TYPES = {**_COLUMN_TYPES, "timestamp_ntz": "DATETIME2"}


class JdbcTable:
    """A table with a primary key, in any database that supports standard MERGE.

    Executors load a staging table in parallel, and the database applies it with one MERGE, so
    upserts are atomic for readers. `properties` are passed to the JDBC connection.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: str,
        keys: Sequence[str],
        properties: Mapping[str, str] | None = None,
        batch_size: int = 1000,
        connections: int = 16,
    ):
        self.spark = spark
        self.url = url
        self.name = name
        self.fields = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.connections = connections
        self._is_sql_server = url.startswith("jdbc:sqlserver:")

    def exists(self) -> bool:
        """Return whether the table can be queried."""
        with self._statement() as statement:
            try:
                statement.execute(f"SELECT 1 FROM {self.name} WHERE 1 = 0")
            except Py4JJavaError:
                return False
        return True

    def create_if_absent(self) -> None:
        """Create the table with its primary key if it does not exist."""
        if not self.exists():
            primary_key = f"PRIMARY KEY ({', '.join(self.keys)})"
            self._execute(
                f"CREATE TABLE {self.name} ({self._column_list()}, {primary_key})"
            )

    def read(self) -> DataFrame:
        """Read the whole table over one connection. For inspection only; no job depends on it."""
        reader = self.spark.read.option("preferTimestampNTZ", True)
        df = reader.jdbc(self.url, self.name, properties=self.properties)
        return df.select(*self.fields.names).toDF(*self.fields.names)

    def count(self) -> int:
        """Return the row count, computed in the database."""
        with self._statement() as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {self.name}")
            result.next()
            return result.getLong(1)

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by primary key. Nulls overwrite existing values, and no rows are deleted."""
        suffix = uuid.uuid4().hex[:8]
        load_table = f"{self.name}_load_{suffix}"
        staging_table = f"{self.name}_stage_{suffix}"
        with self._work_table(load_table), self._work_table(staging_table):
            (
                df.select(*self.fields.names)
                .repartition(self.connections, *self.keys)
                .write.option("batchsize", self.batch_size)
                .jdbc(self.url, load_table, mode="append", properties=self.properties)
            )
            # Deduplicate, because a task retried after its commit inserts its rows twice.
            self._execute(
                f"INSERT INTO {staging_table} SELECT DISTINCT * FROM {load_table}"
            )
            self._execute(self.merge_statement(staging_table))

    def merge_statement(self, source_table: str) -> str:
        """Build the MERGE statement that upserts a staging table into this table."""
        columns = self.fields.names
        merge_condition = " AND ".join(f"t.{key} = s.{key}" for key in self.keys)
        updates = ", ".join(
            f"{name} = s.{name}" for name in columns if name not in self.keys
        )
        values = ", ".join(f"s.{name}" for name in columns)
        return (
            f"MERGE INTO {self.name} t USING {source_table} s ON ({merge_condition}) "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({values})"
            + (";" if self._is_sql_server else "")
        )

    def _column_list(self) -> str:
        sql_types = _SQL_SERVER_TYPES if self._is_sql_server else _COLUMN_TYPES

        def format_column_definition(field: StructField) -> str:
            constraint = " NOT NULL" if field.name in self.keys else ""
            return (
                f"{field.name} {sql_types[field.dataType.simpleString()]}{constraint}"
            )

        return ", ".join(map(format_column_definition, self.fields))

    @contextmanager
    def _work_table(self, name: str) -> Iterator[None]:
        self._execute(f"CREATE TABLE {name} ({self._column_list()})")
        try:
            yield
        finally:
            self._execute(f"DROP TABLE {name}")

    def _execute(self, sql: str) -> None:
        with self._statement() as statement:
            statement.execute(sql)

    @contextmanager
    def _statement(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement
