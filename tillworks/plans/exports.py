"""Load CSV exports with schema drift, by enforcing the silver schema or evolving a wide table."""

from pyspark.sql.functions import col

from tillworks.operators import drift
from tillworks.operators.conform import with_load_columns
from tillworks.reporting import log_table
from tillworks.sources.frames import materialize
from tillworks.sources.lakehouse import Lakehouse
from tillworks.sources.tables import Table, collect_distinct_values


def rejected_lines_table(lake: Lakehouse) -> Table:
    """Return the quarantine table for rejected export lines, with their raw text and the reason."""
    schema = "line_no bigint, status string, raw_line string, file_id bigint"
    return Table(
        lake.spark, f"{lake.root}/quarantine/exports", schema, partition_by=["file_id"]
    )


def enforce_schema(lake: Lakehouse, exports: drift.ExportFiles) -> None:
    """Load the lines that match the silver schema into silver and quarantine the rest.

    Both tables are partitioned by file, so reloading a file overwrites only its own lines.
    """
    # Materializing the parsed lines is cheaper than parsing them once per target table.
    aligned = materialize(drift.align_to_silver(exports))
    is_accepted = col("status") == "accepted"
    accepted = with_load_columns(aligned.filter(is_accepted).drop("status", "raw_line"))
    rejected = aligned.filter(~is_accepted).select(
        "line_no", "status", "raw_line", "file_id"
    )
    file_ids = set(map(str, collect_distinct_values(exports.headers, "file_id")))
    for table, df in (
        (lake.silver.exports, accepted),
        (rejected_lines_table(lake), rejected),
    ):
        table.replace_partitions(
            df, covering=file_ids.intersection(table.partition_values())
        )
    log_table(
        "Columns left out of silver",
        sorted(drift.find_unknown_columns(exports).collect()),
    )


def append_with_schema_evolution(table: Table, exports: drift.ExportFiles) -> None:
    """Append the files as strings with their source column names, without rewriting existing rows."""
    for df in drift.split_by_schema_version(exports):
        table.append(df)
