"""Log the row count and a preview of a job's output."""

import logging

from pyspark.sql import DataFrame

PREVIEW_ROWS = 3

log = logging.getLogger(__name__)


def log_preview(label: str, row_count: int, df: DataFrame) -> None:
    """Log the row count and the first three rows, which are fetched only if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s: %d rows%s",
            label,
            row_count,
            "".join(f"\n  {tuple(row)}" for row in df.take(PREVIEW_ROWS)),
        )
