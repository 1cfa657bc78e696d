"""Detect and handle schema drift across CSV exports, working from their raw text lines.

The input has `file_id`, `line_no` and `raw_line`. Only header metadata is aggregated per file.
The lines themselves are never collected by file, so individual files can be arbitrarily large.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    lower,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from tillworks.errors import DataQualityError
from tillworks.functions.columns import quoted, with_column_no_pushdown
from tillworks.functions.text import csv_fields, decimal_number, non_empty, whole_number
from tillworks.operators.conform import typed_columns
from tillworks.operators.skew import lookup
from tillworks.schemas import HEADER, LINE_COLUMNS, RAW_FIELDS
from tillworks.sources.frames import materialize

# Identifies the source file in tables whose other column names come from the file headers.
SOURCE_FILE_COLUMN = "_source_file_id"


class ExportFiles:
    """CSV export files, split into headers and data lines.

    Each row of `headers` has the column `names` and `lower_names`, the column count (`width`),
    the indexes of the eight standard fields (`places`, -1 if missing), the file's line count
    (`length`) and a `has_data` flag.
    """

    def __init__(self, text_lines: DataFrame):
        self._text_lines = text_lines
        last_non_blank_line_no = F.max(when(_is_non_blank_line(), col("line_no")))
        self.headers = materialize(
            text_lines.groupBy("file_id")
            .agg(
                F.min("line_no").alias("line_no"),
                min_by("raw_line", "line_no").alias("raw_line"),
                count("*").alias("length"),
                (last_non_blank_line_no > F.min("line_no")).alias("has_data"),
            )
            .withColumn("names", csv_fields(col("raw_line")))
            .withColumn("lower_names", transform("names", lambda name: lower(name)))
            .withColumn("width", size("names"))
            .withColumn("places", transform(_expected_names(), _header_index))
        )

    @cached_property
    def data_lines(self) -> DataFrame:
        """The non-blank lines after the header, joined with their file's header metadata."""
        header_line_no = col("line_no").alias("_header_no")
        header_metadata = self.headers.select(
            "file_id", header_line_no, "length", "lower_names", "width", "places"
        )
        return (
            lookup(self._text_lines, header_metadata, ["file_id"], "inner")
            .filter((col("line_no") > col("_header_no")) & _is_non_blank_line())
            .drop("_header_no")
        )

    @cached_property
    def records(self) -> DataFrame:
        """The data lines with their parsed `fields` array."""
        return with_column_no_pushdown(
            self.data_lines, "fields", csv_fields(col("raw_line"))
        )


def _is_non_blank_line() -> Column:
    return trim("raw_line") != ""


def _field(index: Column | int) -> Column:
    return non_empty(get("fields", index))


def _header_index(name: Column | str) -> Column:
    return array_position("lower_names", name).cast("int") - 1


def _expected_names() -> Column:
    return lit([name.lower() for name in HEADER])


def _unknown_names() -> Column:
    return F.filter(
        "names", lambda name: ~array_contains(_expected_names(), lower(name))
    )


def infer_column_types(exports: ExportFiles) -> DataFrame:
    """Infer the narrowest type and count non-null and null values for each column of each file."""
    value = col("value")
    cells = exports.records.withColumn("column_no", explode(sequence(lit(1), "width")))
    values = cells.select(
        "file_id", "column_no", _field(col("column_no") - 1).alias("value")
    )
    integer_bit = 1
    decimal_bit = 2
    boolean_bit = 4
    string_bit = 8
    type_bit = (
        when(value.isNull(), 0)
        .when(whole_number(value, "bigint").isNotNull(), integer_bit)
        .when(decimal_number(value).isNotNull(), decimal_bit)
        .when(value.rlike(r"^(?i:true|false)\z"), boolean_bit)
        .otherwise(string_bit)
    )
    column_stats = values.groupBy("file_id", "column_no").agg(
        bit_or(type_bit).alias("kinds"),
        count(value).alias("filled"),
        count_if(value.isNull()).alias("missing"),
    )
    inferred_type = (
        when(col("kinds") == integer_bit, "bigint")
        .when(col("kinds").isin(decimal_bit, integer_bit | decimal_bit), "double")
        .when(col("kinds") == boolean_bit, "boolean")
        .otherwise("string")
    )
    columns = exports.headers.select("file_id", posexplode("names")).select(
        "file_id", (col("pos") + 1).alias("column_no"), col("col").alias("column_name")
    )
    return columns.join(column_stats, ["file_id", "column_no"], "left").select(
        "file_id",
        "column_no",
        "column_name",
        inferred_type.alias("inferred_type"),
        zeroifnull("filled").alias("filled"),
        zeroifnull("missing").alias("missing"),
    )


def detect_schema_drift(exports: ExportFiles) -> DataFrame:
    """Report each file's added, missing or reordered columns and its number of ragged lines."""
    line_counts = exports.records.groupBy("file_id").agg(
        count("*").alias("data_lines"),
        count_if(size("fields") != col("width")).alias("ragged_lines"),
    )
    actual = col("lower_names")
    expected = _expected_names()
    missing = F.filter(
        lit(list(HEADER)), lambda name: ~array_contains(actual, lower(name))
    )
    # array_intersect preserves the order of its first argument.
    is_reordered = array_intersect(actual, expected) != array_intersect(
        expected, actual
    )
    return exports.headers.join(line_counts, "file_id", "left").select(
        "file_id",
        array_join(_unknown_names(), ",").alias("added"),
        array_join(missing, ",").alias("missing"),
        is_reordered.alias("reordered"),
        zeroifnull("data_lines").alias("data_lines"),
        zeroifnull("ragged_lines").alias("ragged_lines"),
    )


def find_unknown_columns(exports: ExportFiles) -> DataFrame:
    """Return the header names with no matching silver column, and how many files use each."""
    names = explode(array_distinct(_unknown_names())).alias("column_name")
    return (
        exports.headers.select(names)
        .groupBy("column_name")
        .agg(count("*").alias("files"))
    )


def align_to_silver(exports: ExportFiles) -> DataFrame:
    """Map each data line's fields to the silver schema by name and add a validation `status`.

    Lines with status 'accepted' have their eight typed values. Rejected lines keep only their
    raw text, and their status names the first failed check.
    """
    raw = exports.records.select(
        "file_id",
        "line_no",
        "raw_line",
        (size("fields") != col("width")).alias("ragged"),
        *(
            _field(col("places")[index]).alias(field)
            for index, field in enumerate(RAW_FIELDS)
        ),
    )
    typed = col("typed")

    def is_malformed(field: str, column: str) -> Column:
        return col(field).isNotNull() & typed[column].isNull()

    status = (
        when(col("ragged"), "field_count")
        .when(col("invoice").isNull(), "no_invoice")
        .when(is_malformed("quantity", "quantity"), "bad_quantity")
        .when(is_malformed("invoicedate", "invoice_date"), "bad_date")
        .when(is_malformed("price", "price"), "bad_price")
        .otherwise("accepted")
    )
    validated = with_column_no_pushdown(
        raw, "typed", struct(*typed_columns())
    ).withColumn("status", status)
    is_accepted = col("status") == "accepted"
    values = (when(is_accepted, typed[name]).alias(name) for name in LINE_COLUMNS)
    rejected_text = when(~is_accepted, col("raw_line")).alias("raw_line")
    return validated.select("file_id", "line_no", "status", *values, rejected_text)


def split_by_schema_version(exports: ExportFiles) -> Iterator[DataFrame]:
    """Yield one DataFrame per schema version, with string columns under lowercased header names.

    A new version starts at each file that introduces a column, and includes all columns seen so
    far. There is thus only one DataFrame per schema expansion, each covering a file ID range that
    allows data skipping. The first occurrence of a duplicate name is used, and unnamed fields
    are dropped.
    """
    first_seen = sorted(
        exports.headers.filter("has_data")
        .select("file_id", posexplode("lower_names").alias("place", "name"))
        .groupBy("name")
        .agg(F.min(struct("file_id", "place")).alias("first"))
        .select("first.*", "name")
        .collect()
    )
    if any(row.name == SOURCE_FILE_COLUMN for row in first_seen):
        raise DataQualityError(
            f"an export uses the reserved column name {SOURCE_FILE_COLUMN}"
        )
    file_id = col("file_id")
    for start, end in pairwise([*sorted({row.file_id for row in first_seen}), None]):
        in_range = file_id >= start if end is None else file_id.between(start, end - 1)
        names = [row.name for row in first_seen if row.name and row.file_id <= start]
        fields = (_field(_header_index(name)).alias(name) for name in names)
        yield exports.records.filter(in_range).select(
            file_id.alias(SOURCE_FILE_COLUMN), *fields
        )


def profile_columns(df: DataFrame) -> DataFrame:
    """Count rows, non-null values and distinct values per source file and string column."""
    names = [name for name in df.columns if name != SOURCE_FILE_COLUMN]
    cells = array(*(col(quoted(name)) for name in names)).cast("array<string>")
    counts = (
        df.select(
            col(SOURCE_FILE_COLUMN).alias("file_id"),
            posexplode(cells).alias("at", "value"),
        )
        .groupBy("file_id", "at")
        .agg(
            count("*").alias("row_count"),
            count("value").alias("filled"),
            count_distinct("value").alias("distinct_values"),
        )
    )
    name = get(lit(names).cast("array<string>"), col("at")).alias("column_name")
    return counts.select("file_id", name, "row_count", "filled", "distinct_values")
