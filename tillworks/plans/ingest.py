"""Ingestion jobs that load landing files into the bronze and silver layers.

Each job processes any number of run dates in one pass, so a backfill needs one Spark job per
stage instead of one per date. All jobs are safe to rerun for the same dates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillworks.errors import RejectedFileError
from tillworks.functions.times import is_in_dates
from tillworks.operators import conform, dedup, quality, reconcile, sales
from tillworks.operators.events import encode_events
from tillworks.reporting import log, log_table
from tillworks.schemas import LINE_COLUMNS, RAW_FIELDS, RAW_LINE_SCHEMA
from tillworks.sources import files
from tillworks.sources.csv_files import LandingZone
from tillworks.sources.frames import create_local_dataframe
from tillworks.sources.lakehouse import Lakehouse
from tillworks.sources.tables import DatePartitionedTable
from tillworks.sources.topics import Topic

Headers = Mapping[date, Sequence[str]]

_LANDING_ROW_SCHEMA = f"{RAW_LINE_SCHEMA}, more_fields array<string>"


@dataclass(frozen=True)
class LoadResult:
    """The loaded run dates, and the rejection reason for each date that was not loaded."""

    loaded: list[date]
    refused: dict[date, str]


def landing_quality_report(
    landing: LandingZone, run_dates: Sequence[date]
) -> DataFrame:
    """Return the result of each data quality rule per landing file. Raise if a file is missing."""
    raw_df = landing.read_dates(run_dates)
    dates_df = create_local_dataframe(landing.spark, zip(run_dates), "ds date")
    report_df = quality.quality_report(
        raw_df, quality.landing_rules(), by=["ds"], groups=dates_df
    )
    return report_df.withColumnRenamed("all_passed", "file_passed")


def find_rejected_dates(
    landing: LandingZone, run_dates: Sequence[date]
) -> dict[date, str]:
    """Return the rejection reason for each date whose file is missing or fails validation."""
    rejected = {
        day: "the file is missing" for day in run_dates if not landing.has_file(day)
    }
    results = landing_quality_report(
        landing, [day for day in run_dates if day not in rejected]
    ).collect()
    log_table("Landing rules", sorted(results))
    for day in {row.ds for row in results if not row.file_passed}:
        failed_rules = [
            row.rule for row in results if row.ds == day and not row.success
        ]
        rejected[day] = f"the file breaks {', '.join(failed_rules)}"
    for day, reason in sorted(rejected.items()):
        log.info("Refused %s: %s", day, reason)
    return rejected


def raise_if_rejected(rejected: Mapping[date, str]) -> None:
    """Raise `RejectedFileError` listing all rejection reasons if any date was rejected."""
    if rejected:
        reasons = (
            f"{day} is refused: {reason}" for day, reason in sorted(rejected.items())
        )
        raise RejectedFileError("; ".join(reasons))


def validate_landing_files(landing: LandingZone, run_dates: Sequence[date]) -> None:
    """Log all data quality results, then raise if any file is missing or fails a rule."""
    raise_if_rejected(find_rejected_dates(landing, run_dates))


def snapshot_to_bronze(
    lake: Lakehouse, landing: LandingZone, run_dates: Sequence[date]
) -> None:
    """Write each date's file to bronze unchanged, overwriting only that date's partition."""
    lake.bronze.replace_partitions(landing.read_snapshots(run_dates), run_dates)


def _parse_lines(raw_df: DataFrame, extra_columns: Mapping[str, Column]) -> DataFrame:
    """Parse raw lines, selecting `more_fields` only when there are extra columns to derive."""
    passthrough_columns = ["ds", "more_fields"] if extra_columns else ["ds"]
    return conform.parse_raw_lines(raw_df.select(*RAW_FIELDS, *passthrough_columns))


def _to_silver_rows(
    lines_df: DataFrame,
    extra_columns: Mapping[str, Column],
    ingested_at: datetime | None = None,
) -> DataFrame:
    extra_exprs = (expr.alias(name) for name, expr in extra_columns.items())
    enriched_df = conform.with_load_columns(lines_df, ingested_at)
    return enriched_df.select(
        *LINE_COLUMNS, "ingested_at", "revenue", *extra_exprs, "ds"
    )


def load_silver(
    lake: Lakehouse,
    run_dates: Sequence[date] | None = None,
    csv_snapshots: LandingZone | None = None,
    added_columns: Mapping[str, Column] | None = None,
    ingested_at: datetime | None = None,
) -> None:
    """Conform the snapshots for `run_dates` (default: today) and load them into silver.

    Snapshots are read from the bronze table, or from `csv_snapshots` when bronze is stored as CSV
    files with headers. Each date overwrites its own partition, so reloading it creates no
    duplicates. Header columns after the eighth and any `added_columns` extend the silver schema.
    Earlier loads are not rewritten and return null for the new columns.
    """
    run_dates = [date.today()] if run_dates is None else run_dates
    snapshots = csv_snapshots or lake.bronze
    extra_columns = conform.extra_columns(snapshots.headers(run_dates)) | dict(
        added_columns or {}
    )
    lines_df = _parse_lines(snapshots.read_dates(run_dates), extra_columns)
    lake.silver.daily.replace_partitions(
        _to_silver_rows(lines_df, extra_columns, ingested_at), run_dates
    )


def merge_into_silver(
    lake: Lakehouse, raw_df: DataFrame, headers: Headers | None = None
) -> None:
    """Insert raw lines that are not yet in silver, each under its earliest `ds`.

    Lines are deduplicated against the target table, so a rerun completes a partial load. Extra
    columns from `headers` are stored but excluded from the comparison.
    """
    extra_columns = conform.extra_columns(headers or {})
    source_df = _parse_lines(raw_df, extra_columns)
    new_df = dedup.find_new_lines(
        source_df, lake.silver.lines_since(sales.get_first_sale_month(source_df))
    )
    lake.silver.daily.append(
        _to_silver_rows(new_df, extra_columns).hint("rebalance", "ds")
    )


def merge_snapshots(lake: Lakehouse, run_dates: Sequence[date]) -> None:
    """Merge the bronze snapshots for `run_dates` into silver, inserting only new lines."""
    merge_into_silver(
        lake, lake.bronze.read_dates(run_dates), lake.bronze.headers(run_dates)
    )


def load_valid_files(
    lake: Lakehouse,
    landing: LandingZone,
    run_dates: Sequence[date],
    new_lines_only: bool = False,
) -> LoadResult:
    """Load the files that pass validation into bronze and silver.

    Rejected files are skipped entirely and do not block other dates. Set `new_lines_only` for a
    source that resends earlier lines in every file.
    """
    rejected = find_rejected_dates(landing, run_dates)
    valid_dates = sorted(set(run_dates) - set(rejected))
    snapshot_to_bronze(lake, landing, valid_dates)
    if new_lines_only:
        merge_snapshots(lake, valid_dates)
    else:
        load_silver(lake, valid_dates)
    return LoadResult(valid_dates, rejected)


def audit_load_counts(
    lake: Lakehouse, landing: LandingZone, run_dates: Sequence[date]
) -> DataFrame:
    """Reconcile row counts across landing, bronze and silver for each run date."""
    date_filter = is_in_dates(col("ds"), run_dates)
    bronze_df, silver_df = (
        table.read().filter(date_filter) for table in (lake.bronze, lake.silver.daily)
    )
    return reconcile.reconcile_row_counts(
        landing.read_dates(run_dates), bronze_df, silver_df
    )


def rebuild_silver(lake: Lakehouse) -> None:
    """Rebuild silver's daily loads from all of bronze, deduplicating across snapshots."""
    files.require(lake.spark, lake.bronze.path, "bronze")
    extra_columns = conform.extra_columns(lake.bronze.headers(lake.bronze.run_dates()))
    lines_df = dedup.remove_snapshot_overlap(
        _parse_lines(lake.bronze.read(), extra_columns)
    )
    lake.silver.daily.replace(_to_silver_rows(lines_df, extra_columns))


def quarantine_table(lake: Lakehouse) -> DatePartitionedTable:
    """Return the table of quarantined landing rows and their rejection reasons."""
    schema = f"{_LANDING_ROW_SCHEMA}, reasons string"
    return DatePartitionedTable(lake.spark, f"{lake.root}/quarantine/landing", schema)


def clean_rows_table(lake: Lakehouse) -> DatePartitionedTable:
    """Return the table of landing rows that passed validation."""
    return DatePartitionedTable(
        lake.spark, f"{lake.root}/bronze/clean_lines", _LANDING_ROW_SCHEMA
    )


def quarantine_invalid_rows(
    lake: Lakehouse, raw_df: DataFrame, run_dates: Sequence[date]
) -> None:
    """Write the run dates' invalid rows to quarantine and their valid rows to the clean table."""
    validated_df = conform.with_rejection_reasons(raw_df)
    is_valid = col("reasons") == ""
    quarantine_table(lake).replace_partitions(validated_df.filter(~is_valid), run_dates)
    clean_rows_table(lake).replace_partitions(
        validated_df.filter(is_valid).drop("reasons"), run_dates
    )


def publish_orders(
    landing: LandingZone, run_dates: Sequence[date], topic: Topic
) -> None:
    """Publish all landing lines for `run_dates` to the order topic, for a backfill or replay."""
    topic.publish(encode_events(landing.read_dates(run_dates)))
