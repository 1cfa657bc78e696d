"""Invoice line CSV files with headers: the daily landing zone and legacy exports."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    col,
    concat,
    element_at,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    when,
    xxhash64,
)

from tillworks.errors import MissingInputError, DataQualityError
from tillworks.functions.text import csv_fields, decimal_number, non_empty, whole_number
from tillworks.functions.times import lookup_by_date
from tillworks.schemas import HEADER, RAW_FIELDS, RAW_LINE_SCHEMA
from tillworks.session import get_conf_bytes
from tillworks.sources import files
from tillworks.sources.frames import create_empty_dataframe, create_local_dataframe
from tillworks.sources.tables import date_partition_path, list_partition_dates

# Quotes in quoted fields are escaped by doubling; backslashes and whitespace are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # With the default (NUL), a NUL character next to a quote or line break would be dropped.
    "charToEscapeQuoteEscaping": '"',
    # Pruning an empty quoted field can shift the fields after it into the wrong columns.
    "columnPruning": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FIELD_PATTERN = r'(?:"(?:[^"\r]++|"")*+"|(?!")[^,\r]*+)'
_COMPLETE_RECORD_PATTERN = (
    rf"^(?:(?![\x00-\x20]*+\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)?\r?\z"
)
# File extensions of compression formats that are not splittable.
_UNSPLITTABLE_EXTENSIONS = (".deflate", ".gz", ".lz4", ".snappy", ".zst")

# Target lines per part file: enough to justify a task without overloading it.
_MIN_PART_LINES = 20_000
_MAX_PART_LINES = 1_000_000


def read_raw_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: str = RAW_LINE_SCHEMA,
    **options: object,
) -> DataFrame:
    """Read the eight fields as strings by position, ignoring the header names.

    Empty fields and missing trailing fields become null. Extra fields are ignored.
    """
    df = spark.read.options(**_CSV_OPTIONS, **options).csv(path, schema)
    return df.withColumns({name: non_empty(col(name)) for name in RAW_FIELDS})


def read_typed_csv(
    spark: SparkSession, path: str, schema: str = RAW_LINE_SCHEMA, **options: object
) -> DataFrame:
    """Read by position and parse quantity and price as numbers; invalid values become null."""
    return read_raw_csv(spark, path, schema, **options).withColumns(
        {
            "quantity": whole_number(col("quantity")),
            "price": decimal_number(col("price")),
        }
    )


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with schema inference, taking column names from its header."""
    return spark.read.options(**_CSV_OPTIONS).csv(path, inferSchema=True)


def is_complete_record(line: Column) -> Column:
    """Check whether a line is one record that parses the same with or without `multiLine`."""
    return line.rlike(_COMPLETE_RECORD_PATTERN)


def _has_one_record_per_line(spark: SparkSession, folder: str) -> bool:
    """Check in one parallel scan that all lines are complete records with the same line ending."""
    line = col("value")
    is_complete = is_complete_record(line)
    ends_with_cr = line.endswith("\r")
    is_splittable = bool_and(is_complete) & (
        bool_and(ends_with_cr) == bool_or(ends_with_cr)
    )
    return bool(spark.read.text(folder, lineSep="\n").agg(is_splittable).first()[0])


class LandingZone:
    """Landing zone with each run date's source file, or its part files, under `ds=YYYY-MM-DD`.

    Quoted fields may contain line breaks. A file too large for one task is scanned for them and
    split across tasks if it has none. Spark cannot split a file with multiline records, so it
    should be delivered in parts. Set `multiline=False` for a source that writes one record per
    line: its files are split without the scan, and an unclosed quote ends at the end of its line.
    Unless `line_end` is given, any carriage return or line feed then terminates a line.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        multiline: bool = True,
        line_end: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.multiline = multiline
        self.line_end = line_end

    def run_dates(self) -> list[date]:
        """Return the run dates that have a partition folder, oldest first."""
        return list_partition_dates(self.spark, self.path)

    def has_file(self, run_date: date) -> bool:
        """Return whether the run date has a data file, ignoring markers and hidden files."""
        return (
            files.first_data_file(self.spark, date_partition_path(self.path, run_date))
            is not None
        )

    def read_dates(self, run_dates: Iterable[date]) -> DataFrame:
        """Read the eight raw fields, `more_fields` and `ds`; raise if a date's file is missing."""
        folders = list(self._folders(run_dates).values())
        if not folders:
            return create_empty_dataframe(
                self.spark, f"{RAW_LINE_SCHEMA}, more_fields array<string>, ds date"
            )
        folders_by_mode: dict[bool, list[str]] = {}
        for folder in folders:
            folders_by_mode.setdefault(self._is_read_whole(folder), []).append(folder)
        return reduce(
            DataFrame.union,
            (
                self._read(paths, multiline)
                for multiline, paths in folders_by_mode.items()
            ),
        )

    def read_snapshots(self, run_dates: Sequence[date]) -> DataFrame:
        """Read all rows for the run dates, adding each file's header line as `header`."""
        header = lookup_by_date(col("ds"), self._header_lines(run_dates)).cast("string")
        return self.read_dates(run_dates).withColumn("header", header)

    def headers(self, run_dates: Iterable[date]) -> dict[date, list[str]]:
        """Return the header column names for each run date."""
        headers_by_date = self._header_lines(run_dates)
        headers_df = create_local_dataframe(
            self.spark, headers_by_date.items(), "ds date, line string"
        )
        return dict(headers_df.select("ds", csv_fields(col("line"))).collect())

    def _is_read_whole(self, folder: str) -> bool:
        if not self.multiline:
            return False
        max_partition_bytes = get_conf_bytes(
            self.spark, "spark.sql.files.maxPartitionBytes"
        )
        return (
            self.line_end is not None
            or files.mean_file_bytes(self.spark, folder) <= max_partition_bytes
            or files.first_data_file(self.spark, folder).endswith(
                _UNSPLITTABLE_EXTENSIONS
            )
            or not _has_one_record_per_line(self.spark, folder)
        )

    def _read(self, folders: Sequence[str], multiline: bool) -> DataFrame:
        # The corrupt record column holds the raw text of any record without exactly eight fields.
        df = read_raw_csv(
            self.spark,
            folders,
            f"{RAW_LINE_SCHEMA}, record string, ds date",
            basePath=self.path,
            multiLine=multiline,
            columnNameOfCorruptRecord="record",
            **({"lineSep": self.line_end} if self.line_end else {}),
        )
        extra_fields = F.slice(
            csv_fields(col("record")), len(RAW_FIELDS) + 1, octet_length("record")
        )
        return df.select(*RAW_FIELDS, extra_fields.alias("more_fields"), "ds")

    def _header_lines(self, run_dates: Iterable[date]) -> dict[date, str]:
        headers_by_date = {}
        for run_date, folder in self._folders(run_dates).items():
            for line in files.read_first_lines(self.spark, folder, self.line_end):
                if headers_by_date.setdefault(run_date, line) != line:
                    raise DataQualityError(
                        f"the parts of a landing file differ in header: {folder}"
                    )
        return headers_by_date

    def _folders(self, run_dates: Iterable[date]) -> dict[date, str]:
        folders = {
            run_date: date_partition_path(self.path, run_date)
            for run_date in sorted(run_dates)
        }
        for run_date, folder in folders.items():
            if not self.has_file(run_date):
                raise MissingInputError(f"landing file is missing: {folder}")
        return folders


def restore_landing_files(df: DataFrame, path: str) -> LandingZone:
    """Restore archived landing rows to CSV files for a backfill.

    Each task writes its own part files, so no date is bottlenecked on a single task.
    """
    fields = [col(field).alias(name) for field, name in zip(RAW_FIELDS, HEADER)]
    writer = df.select(*fields, "ds").write.partitionBy("ds")
    writer.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=_MAX_PART_LINES
    ).csv(path)
    return LandingZone(df.sparkSession, path)


def _quote_ambiguous_fields(line: Column) -> Column:
    """Add quotes where Spark's CSV reader would misparse the line, preserving the field values.

    The reader skips lines containing only control characters or spaces, and parses a final field
    truncated right after its opening quote as a literal quote.
    """
    ends_in_quote = line.endswith(',"') | (line == '"')
    is_truncated = ends_in_quote & (element_at(csv_fields(line), -1) == "")
    return when(is_truncated, concat(line, lit('"'))).otherwise(
        regexp_replace(line, r"^([\x00-\x20]*)\z", '"$1"')
    )


def restore_export_files(
    headers: DataFrame,
    data_lines: DataFrame,
    path: str,
    partition_by: Column | str = "file_id",
) -> None:
    """Restore archived text lines to CSV files, with one `partition_by` folder per export.

    Both inputs have `file_id`, `line_no`, `raw_line` and the file's `length` in lines.
    A large export is split into part files, each starting with the export's header.
    """
    parallelism = headers.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        parallelism, (headers.agg(F.sum("length")).first()[0] or 0) // _MAX_PART_LINES
    )
    num_parts = ceil(col("length") / _MIN_PART_LINES)
    task_id = pmod(
        F.hash("file_id") + pmod(xxhash64("line_no"), num_parts), lit(num_tasks)
    )
    part_lines = data_lines.select(
        "file_id", task_id.cast("int").alias("task"), "line_no", "raw_line"
    )
    part_headers = (
        part_lines.select("file_id", "task").distinct().join(headers, "file_id")
    )
    all_lines = part_lines.unionByName(part_headers.select(*part_lines.columns)).select(
        partition_by, *part_lines.columns[1:]
    )
    partition_column = all_lines.columns[0]
    (
        all_lines.repartitionById(num_tasks, "task")
        .sortWithinPartitions(partition_column, "line_no")
        .select(
            partition_column, _quote_ambiguous_fields(col("raw_line")).alias("value")
        )
        .write.partitionBy(partition_column)
        .option("maxRecordsPerFile", 0)
        .text(path)
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the exports under `file_id=N` folders by position, with the declared schema."""
    df = read_typed_csv(spark, path, f"{RAW_LINE_SCHEMA}, file_id bigint", lineSep="\n")
    return df.select("file_id", *RAW_FIELDS)
