"""Queries over legacy CSV exports with schema drift."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, concat, concat_ws, date_add, lit

from tillworks.functions.columns import quoted
from tillworks.functions.text import non_empty
from tillworks.functions.times import EPOCH, lookup_by_date, date_literal
from tillworks.operators import drift
from tillworks.plans import exports as plans
from tillworks.plans import ingest
from tillworks.queries import sql_parts as sql
from tillworks.schemas import HEADER, LINE_COLUMNS, SOURCE_DS_COLUMN
from tillworks.sources.csv_files import (
    LandingZone,
    read_export_files,
    restore_export_files,
)
from tillworks.sources.extracts import read_extract
from tillworks.sources.files import create_scratch_path
from tillworks.sources.frames import create_empty_dataframe
from tillworks.sources.lakehouse import Lakehouse
from tillworks.sources.tables import Table, collect_distinct_values

_RECORDS = f"""
split_lines AS (
    SELECT file_id, line_no, raw_line,
           line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           [
               CASE WHEN field[2] = '"'
                    THEN replace(regexp_replace(field, '^,"((?:[^"]|"")*)"?', '\\1'), '""', '"')
                    ELSE field[2:] END
               FOR field IN regexp_extract_all(',' || raw_line, ',(?:"(?:[^"]|"")*"?)?[^,]*')
           ] AS fields
    FROM export_lines
),
headers AS (
    SELECT file_id, fields AS names, [lower(name) FOR name IN fields] AS lower_names,
           {list(HEADER)} AS standard, {[name.lower() for name in HEADER]} AS expected
    FROM split_lines
    WHERE is_header
),
records AS (
    SELECT file_id, line_no, [nullif(field, '') FOR field IN fields] AS fields
    FROM split_lines
    WHERE NOT is_header AND trim(raw_line, ' ') <> ''
)"""


def _read_exports(spark: SparkSession, data_dir: str) -> drift.ExportFiles:
    return drift.ExportFiles(read_extract(spark, data_dir, "export_lines"))


def csv_positional_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports by column position, returning null for unparseable values."""
    exports = _read_exports(spark, data_dir)
    path = f"{create_scratch_path(spark, 'restored')}/exports"
    restore_export_files(exports.headers, exports.data_lines, path)
    return read_export_files(spark, path)


CSV_POSITIONAL_SCAN_SQL = f"""
WITH {_RECORDS}
SELECT file_id, fields[1] AS invoice, fields[2] AS stockcode, fields[3] AS description,
       {sql.parse_integer_sql("fields[4]")} AS quantity, fields[5] AS invoicedate,
       {sql.parse_decimal_sql("fields[6]")} AS price, fields[7] AS customer_id, fields[8] AS country
FROM records
"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from its values to detect upstream changes."""
    return drift.infer_column_types(_read_exports(spark, data_dir))


CSV_TYPE_INFERENCE_SQL = f"""
WITH {_RECORDS},
header_columns AS (
    SELECT file_id, generate_subscripts(names, 1)::INTEGER AS column_no,
           unnest(names) AS column_name
    FROM headers
),
cells AS (
    SELECT file_id, column_no, column_name, line_no, fields[column_no] AS cell
    FROM header_columns LEFT JOIN records USING (file_id)
)
SELECT file_id, column_no, column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count({sql.parse_integer_sql("cell", "BIGINT")}) THEN 'bigint'
           WHEN count({sql.parse_decimal_sql("cell")}) THEN 'double'
           WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
           ELSE 'string'
       END AS inferred_type,
       count(cell) AS filled, count(line_no) - count(cell) AS missing
FROM cells
GROUP BY file_id, column_no, column_name
"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each file's header and rows differ from the expected schema."""
    return drift.detect_schema_drift(_read_exports(spark, data_dir))


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH {_RECORDS},
layouts AS (
    SELECT *,
           [name FOR name IN names IF NOT list_contains(expected, lower(name))] AS added,
           [name FOR name IN standard IF NOT list_contains(lower_names, lower(name))] AS absent,
           [list_position(lower_names, name) FOR name IN expected
            IF list_contains(lower_names, name)] AS places
    FROM headers
)
SELECT file_id, coalesce(array_to_string(added, ','), '') AS added,
       coalesce(array_to_string(absent, ','), '') AS missing,
       places <> list_sort(places) AS reordered,
       count(line_no) AS data_lines,
       count(*) FILTER (len(fields) <> len(names)) AS ragged_lines
FROM layouts LEFT JOIN records USING (file_id)
GROUP BY ALL
"""


def schema_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the schema and return each line as accepted or quarantined with a reason."""
    lake = Lakehouse.scratch(spark)
    plans.enforce_schema(lake, _read_exports(spark, data_dir))
    accepted = lake.silver.exports.read().withColumn("status", lit("accepted"))
    all_lines = accepted.unionByName(
        plans.rejected_lines_table(lake).read(), allowMissingColumns=True
    )
    return all_lines.select("file_id", "line_no", "status", *LINE_COLUMNS)


SCHEMA_ENFORCEMENT_SQL = f"""
WITH {_RECORDS},
matched AS (
    SELECT file_id, line_no, len(fields) <> len(names) AS ragged,
           [fields[list_position(lower_names, name)] FOR name IN expected] AS v
    FROM records JOIN headers USING (file_id)
),
judged AS (
    SELECT file_id, line_no,
           CASE WHEN ragged THEN 'field_count'
                WHEN v[1] IS NULL THEN 'no_invoice'
                WHEN v[4] IS NOT NULL AND {sql.parse_integer_sql("v[4]")} IS NULL THEN 'bad_quantity'
                WHEN v[5] IS NOT NULL AND {sql.time("v[5]")} IS NULL THEN 'bad_date'
                WHEN v[6] IS NOT NULL AND {sql.parse_decimal_sql("v[6]")} IS NULL THEN 'bad_price'
                ELSE 'accepted' END AS status,
           CASE WHEN status = 'accepted' THEN v END AS kept
    FROM matched
)
SELECT file_id, line_no, status, kept[1] AS invoice_id, kept[2] AS product_id,
       kept[3] AS description, {sql.parse_integer_sql("kept[4]")} AS quantity,
       {sql.time("kept[5]")} AS invoice_date, {sql.parse_decimal_sql("kept[6]")} AS price,
       kept[7] AS customer_id, kept[8] AS country
FROM judged
"""


def schema_evolution_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all exports to one table with schema evolution and profile it by file and column."""
    table = Table(spark, f"{create_scratch_path(spark, 'exports')}/all_columns")
    plans.append_with_schema_evolution(table, _read_exports(spark, data_dir))
    table_df = (
        table.read()
        if table.exists()
        else create_empty_dataframe(spark, f"{drift.SOURCE_FILE_COLUMN} bigint")
    )
    return drift.profile_columns(table_df)


SCHEMA_EVOLUTION_APPEND_SQL = f"""
WITH {_RECORDS},
appended AS (SELECT * FROM headers WHERE file_id IN (SELECT file_id FROM records)),
table_columns AS (
    SELECT file_id, lower_names,
           unnest((SELECT list_distinct(flatten(list(lower_names))) FROM appended)) AS column_name
    FROM appended
),
cells AS (
    SELECT file_id, column_name, fields[list_position(lower_names, column_name)] AS cell
    FROM table_columns JOIN records USING (file_id)
    WHERE column_name <> ''
)
SELECT file_id, column_name, count(*) AS row_count, count(cell) AS filled,
       count(DISTINCT cell) AS distinct_values
FROM cells
GROUP BY file_id, column_name
"""


def evolving_landing_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each export into silver as a daily landing file, preserving any added columns.

    `added_values` lists a row's values in those columns as name=value pairs.
    """
    exports = _read_exports(spark, data_dir)
    path = f"{create_scratch_path(spark, 'restored')}/landing"
    file_ids = collect_distinct_values(exports.headers.filter("has_data"), "file_id")
    file_id_by_date = {
        EPOCH.date() + timedelta(day_offset): file_id
        for day_offset, file_id in enumerate(file_ids, start=1)
    }
    day_offset = array_position(
        lit(file_ids).cast("array<bigint>"), col("file_id")
    ).cast("int")
    run_date = date_add(date_literal(EPOCH.date()), day_offset).alias("ds")
    restore_export_files(exports.headers, exports.data_lines, path, run_date)

    lake = Lakehouse.scratch(spark)
    landing = LandingZone(spark, path, multiline=False, line_end="\n")
    ingest.snapshot_to_bronze(lake, landing, list(file_id_by_date))
    ingest.load_silver(lake, list(file_id_by_date))
    silver = lake.silver.daily.read_all_columns()
    added_columns = set(silver.columns) - set(lake.silver.daily.read().columns)
    column_map = {
        "ds" if name == SOURCE_DS_COLUMN else name: quoted(name)
        for name in added_columns
    }
    name_value_pairs = (
        concat(lit(f"{name}="), column_map[name]) for name in sorted(column_map)
    )
    return silver.select(
        lookup_by_date(col("ds"), file_id_by_date).cast("bigint").alias("file_id"),
        *LINE_COLUMNS,
        "revenue",
        non_empty(concat_ws(";", *name_value_pairs)).alias("added_values"),
    )


EVOLVING_LANDING_TO_SILVER_SQL = f"""
WITH {_RECORDS}
SELECT file_id, fields[1] AS invoice_id, fields[2] AS product_id, fields[3] AS description,
       {sql.parse_integer_sql("fields[4]")} AS quantity, {sql.time("fields[5]")} AS invoice_date,
       {sql.parse_decimal_sql("fields[6]")} AS price, fields[7] AS customer_id, fields[8] AS country,
       quantity * price AS revenue,
       nullif(array_to_string([
           name || '=' || fields[8 + list_position(lower_names[9:], name)]
           FOR name IN list_sort(list_distinct(lower_names[9:]))
           IF name NOT IN {["", "file_id", *LINE_COLUMNS, "ingested_at", "revenue"]}
       ], ';'), '') AS added_values
FROM records JOIN headers USING (file_id)
WHERE invoice_id IS NOT NULL
"""
