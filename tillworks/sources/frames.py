"""Helpers for materializing intermediate results and creating small local DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.sources.files import create_scratch_folder

_recorded_steps: ContextVar[list["Step"] | None] = ContextVar(
    "recorded_steps", default=None
)


class Step:
    """An intermediate DataFrame materialized as Parquet in the shared folder and read back.

    This truncates its lineage, lets it survive executor loss and gives it size statistics, which
    Spark uses to decide whether to broadcast it in a join.
    """

    def __init__(self, rows: DataFrame, compression: str = "snappy"):
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark, "step")
        path = f"{self._folder.path}/rows"
        rows.write.parquet(path, compression=compression)
        self.rows = spark.read.schema(rows.schema).parquet(path)
        if (steps := _recorded_steps.get()) is not None:
            steps.append(self)

    def free(self) -> None:
        """Delete the materialized data. Call only after all dependent results are computed."""
        self._folder.remove()


def materialize(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialize a DataFrame, keeping its files until the application exits."""
    return Step(rows, compression).rows


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized DataFrame and delete its files when the block exits."""
    step = Step(rows)
    try:
        yield step.rows
    finally:
        step.free()


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> Step:
    """Materialize the result of `compute`, then free the intermediate steps it created."""
    steps: list[Step] = []
    token = _recorded_steps.set(steps)
    try:
        df = compute()
    finally:
        _recorded_steps.reset(token)
    result = Step(df)
    for step in steps:
        step.free()
    return result


def cast_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select the columns of a DDL schema by name and cast them to their declared types."""
    fields = StructType.fromDDL(schema)
    return rows.select(*(col(field.name).cast(field.dataType) for field in fields))


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    fields = StructType.fromDDL(schema)
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few Python rows, using Arrow to avoid Python workers."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row)) for row in rows]
    if not records:
        return create_empty_dataframe(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )
