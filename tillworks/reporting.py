"""Helpers for writing small result tables to the job log."""

import logging
from collections.abc import Sequence

from pyspark.sql import Row

from tillworks.errors import DataQualityError

log = logging.getLogger("tillworks")


def log_table(title: str, rows: Sequence[Row]) -> None:
    """Log collected report rows as aligned columns under a title."""
    if not rows:
        log.info("%s: nothing to report", title)
        return
    cells = [list(rows[0].asDict())] + [
        [_format_cell(value) for value in row] for row in rows
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = ["  ".join(map(str.ljust, line, widths)).rstrip() for line in cells]
    log.info("%s\n%s", title, "\n".join(lines))


def require_all_passed(title: str, results: Sequence[Row], passed_column: str) -> None:
    """Log test results and raise `DataQualityError` unless `passed_column` is true for all."""
    log_table(title, sorted(results))
    if failure_count := sum(not result[passed_column] for result in results):
        raise DataQualityError(
            f"{title}: {failure_count} of {len(results)} tests failed"
        )


def _format_cell(value: object) -> str:
    return f"{value:.4f}" if isinstance(value, float) else str(value)
