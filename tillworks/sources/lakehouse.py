"""Lakehouse layout: the location of each table under a single root directory."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillworks import schemas
from tillworks.errors import JobError
from tillworks.functions.measures import line_revenue
from tillworks.functions.text import canonical_customer_id, csv_fields
from tillworks.functions.times import date_literal
from tillworks.sources.files import create_scratch_path
from tillworks.sources.frames import cast_to_schema, create_empty_dataframe, materialize
from tillworks.sources.tables import DatePartitionedTable, Table
from tillworks.sources.upserts import MergeOnReadTable, CopyOnWriteTable


class BronzeTable(DatePartitionedTable):
    """Raw landing file text by run date: eight fields, optional `more_fields`, and the `header`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.SNAPSHOT_LINE_SCHEMA)

    def headers(self, run_dates: Iterable[date]) -> dict[date, list[str]]:
        """Return the header column names of each non-empty snapshot, keyed by run date."""
        headers_df = (
            self.read_dates(run_dates).select("ds", "header").dropna().distinct()
        )
        return dict(headers_df.select("ds", csv_fields(col("header"))).collect())


def _is_undated_or_since(start_date: date) -> Column:
    invoice_date = col("invoice_date")
    return invoice_date.isNull() | (
        invoice_date >= date_literal(start_date).cast("timestamp_ntz")
    )


class Silver:
    """Conformed invoice lines, exposed as a single table.

    Each source has its own directory, so rerunning one load never affects another's rows:
    `daily` for landing files, `exports` for legacy CSV exports and `streamed` for the order
    topic. `history` is immutable data that predates this lakehouse and is read in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        history: DataFrame | None,
        file_format: str,
    ):
        self.history = history
        self._history_from: dict[date, DataFrame] = {}
        self.daily = DatePartitionedTable(
            spark, f"{path}/daily", schemas.SILVER_LINE_SCHEMA, file_format
        )
        export_schema = f"{schemas.SILVER_LINE_SCHEMA}, line_no bigint, file_id bigint"
        self.exports = Table(
            spark, f"{path}/exports", export_schema, ["file_id"], file_format
        )
        self.streamed = Table(
            spark, f"{path}/streamed", schemas.SILVER_LINE_SCHEMA, (), file_format
        )

    def read(self) -> DataFrame:
        """Return `lines` plus any columns added by daily loads, null for rows that lack them."""
        daily_df = self.daily.read_all_columns().drop("ds")
        source_dfs = self._other_loads(self.history)
        other_dfs = [df.withColumn("revenue", line_revenue()) for df in source_dfs]
        dfs = [*other_dfs, daily_df.withColumnRenamed(schemas.SOURCE_DS_COLUMN, "ds")]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def lines(self) -> DataFrame:
        """Return the standard columns of the batch-loaded lines, the source of truth for sales.

        Jobs read these so that they are unaffected by columns added upstream.
        """
        return self.lines_with_run_date().drop("ds")

    def lines_with_run_date(self) -> DataFrame:
        """Return the batch lines with the `ds` of their daily load, or null for other sources."""
        return self._batch_lines(self.history)

    def lines_since(self, start_date: date) -> DataFrame:
        """Return the `lines` whose invoice date is null, or on or after `start_date`.

        Scans cannot skip files on a `timestamp_ntz` filter, so matching history is materialized in
        the shared directory on first use. The history is rescanned only for an earlier date.
        """
        history = None if self.history is None else self._history_since(start_date)
        return (
            self._batch_lines(history)
            .filter(_is_undated_or_since(start_date))
            .drop("ds")
        )

    def lines_with_stream(self) -> DataFrame:
        """Union the batch and streamed lines, tagged by `origin`, with canonical customer IDs."""
        batch_df = self.lines().withColumn(
            "customer_id", canonical_customer_id(col("customer_id"))
        )
        return batch_df.withColumn("origin", lit("batch")).unionByName(
            self.streamed.read().withColumn("origin", lit("stream"))
        )

    def _history_since(self, start_date: date) -> DataFrame:
        """Union the cached history slices back to `start_date`. Each ends where the next starts."""
        slices = self._history_from
        if not slices or start_date < min(slices):
            is_cached = _is_undated_or_since(min(slices)) if slices else lit(False)
            history_df = cast_to_schema(self.history, schemas.LOADED_LINE_SCHEMA)
            uncached_df = history_df.filter(
                _is_undated_or_since(start_date) & ~is_cached
            )
            # Recent lines are concentrated in a few files; rebalance so all cores can read them.
            slices[start_date] = materialize(
                uncached_df.hint("rebalance", "invoice_id")
            )
        first_start = max(start for start in slices if start <= start_date)
        return reduce(
            DataFrame.union, (slices[start] for start in slices if start >= first_start)
        )

    def _batch_lines(self, history: DataFrame | None) -> DataFrame:
        schema = f"{schemas.LOADED_LINE_SCHEMA}, ds date"
        null_date = lit(None).cast("date")
        dfs = [df.withColumn("ds", null_date) for df in self._other_loads(history)]
        if self.daily.exists():
            dfs.append(cast_to_schema(self.daily.read(), schema))
        lines_df = reduce(
            DataFrame.union, dfs or [create_empty_dataframe(self.daily.spark, schema)]
        )
        return lines_df.withColumn("revenue", line_revenue())

    def _other_loads(self, history: DataFrame | None) -> list[DataFrame]:
        source_dfs = [] if history is None else [history]
        if self.exports.exists():
            source_dfs.append(self.exports.read())
        return [cast_to_schema(df, schemas.LOADED_LINE_SCHEMA) for df in source_dfs]


class Lakehouse:
    """The bronze, silver and gold tables, models and stream checkpoints under one root.

    `file_format` applies to the silver, gold and score tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: DataFrame | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = root
        self.file_format = file_format
        self.bronze = BronzeTable(spark, f"{root}/bronze/invoice_lines")
        self.silver = Silver(spark, f"{root}/silver/transactions", history, file_format)
        self.crm_scores = CopyOnWriteTable(
            spark,
            f"{root}/crm/scores",
            schemas.SCORE_SCHEMA,
            ["customer_id"],
            file_format,
        )
        self.churn_model_path = f"{root}/models/churn"
        self.calibrated_model_path = f"{root}/models/churn_calibrated"

    @classmethod
    def scratch(
        cls, spark: SparkSession, history: DataFrame | None = None
    ) -> "Lakehouse":
        """Create an empty lakehouse in the shared directory for the application's lifetime."""
        return cls(spark, create_scratch_path(spark, "lakehouse"), history)

    def beside_silver(
        self, name: str, schema: str | None = None, partition_by: Sequence[str] = ()
    ) -> Table:
        """Return a silver table other than the transactions table."""
        path = f"{self.root}/silver/{name}"
        return Table(self.spark, path, schema, partition_by, self.file_format)

    def gold(
        self, name: str, schema: str | None = None, partition_by: Sequence[str] = ()
    ) -> Table:
        """Return a gold table that is overwritten in full or by partition."""
        return Table(
            self.spark, self._gold_path(name), schema, partition_by, self.file_format
        )

    def merged_gold(
        self, name: str, schema: str, keys: Sequence[str]
    ) -> CopyOnWriteTable:
        """Return a copy-on-write gold table, where upserts rewrite the affected partitions."""
        return CopyOnWriteTable(
            self.spark, self._gold_path(name), schema, keys, self.file_format
        )

    def appended_gold(
        self, name: str, schema: str, keys: Sequence[str]
    ) -> MergeOnReadTable:
        """Return a merge-on-read gold table, where upserts append the changed rows."""
        return MergeOnReadTable(
            self.spark, self._gold_path(name), schema, keys, self.file_format
        )

    def checkpoint_path(self, job_name: str) -> str:
        """Return the path where a streaming job persists its offsets and state across restarts."""
        return f"{self.root}/checkpoints/{job_name}"

    def _gold_path(self, name: str) -> str:
        if not name.isidentifier():
            raise JobError(
                f"a table name may hold only letters, digits and underscores: {name!r}"
            )
        return f"{self.root}/gold/{name}"
