"""Monthly partitioning for growing tables.

A row's month is derived from one of its key columns. A load can therefore only conflict with or reference existing
rows in the months present in its input, so all other partitions are pruned.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotstar.functions.dates import date_key
from lotstar.schema import Table

MONTH_COLUMN = "stored_month"
# Malformed batch numbers and out-of-range dates go here, so that bad data cannot inflate the partition count.
DEFAULT_PARTITION = 0
# Bounds on the target row count per write task, to avoid both small and oversized files.
MIN_ROWS_PER_FILE = 50_000
MOST_ROWS_PER_FILE = 2_000_000

# Every load derives the month of each stored batch, so the standard format, B-20yymm, has a regex-free fast path.
_IS_STANDARD_BATCH_NUMBER = (
    "startswith(batch_number, 'B-20') AND substr(batch_number, 7, 2) IN "
    f"{tuple(f'{month:02d}' for month in range(1, 13))} AND "
    "contains('0123456789', substr(batch_number, 5, 1)) AND contains('0123456789', substr(batch_number, 6, 1))"
)
_BATCH_MONTH_FALLBACK_EXPR = (
    "regexp_extract(batch_number, '^[Bb]-?((19[7-9]|20[0-9])[0-9](0[1-9]|1[0-2]))')"
)
_YEAR_MONTH_EXPRS = {
    "date_id": "if(date_id BETWEEN 19700000 AND 20999999 AND date_id DIV 100 % 100 <= 12, date_id DIV 100, NULL)",
    "production_date": f"if(year(production_date) BETWEEN 1970 AND 2099, {date_key('production_date')} DIV 100, NULL)",
    # The leading zero maps non-matches to `DEFAULT_PARTITION`, avoiding the cost of a cast exception for each one.
    "batch_number": f"int(if({_IS_STANDARD_BATCH_NUMBER}, substr(batch_number, 3, 6), '0' || {_BATCH_MONTH_FALLBACK_EXPR}))",
}
_PARTITION_PATH_PATTERN = re.compile(rf"/{MONTH_COLUMN}=(\d+)$")


def month_of_row(table: Table) -> str:
    """Return a SQL expression for a row's partition month as yyyymm."""
    return f"int(nvl({_YEAR_MONTH_EXPRS[table.month_from]}, {DEFAULT_PARTITION}))"


def month_of_path(path: str) -> int | None:
    """Return the month in a partition path, or None if the data is not partitioned by month."""
    match = _PARTITION_PATH_PATTERN.search(path)
    return match and int(match[1])


def count_rows_by_month(rows: DataFrame, *tables: Table) -> dict[Table, dict[int, int]]:
    """Count rows per month partition for each table. Safe to collect, as there are always fewer than 2,000 months."""
    months_df = rows.selectExpr(
        f"posexplode(array({', '.join(map(month_of_row, tables))})) AS (position, month)"
    )
    row_counts = {table: {} for table in tables}
    for position, month, count in (
        months_df.groupBy("position", "month").count().collect()
    ):
        row_counts[tables[position]][month] = count
    return row_counts


def repartition_by_month(
    rows: DataFrame, table: Table, expected_counts: Mapping[int, int]
) -> DataFrame:
    """Add `MONTH_COLUMN` and repartition by month for writing.

    Each month gets partitions in proportion to `expected_counts`, so a large load of a few months uses every core.
    """
    rows = rows.selectExpr("*", f"{month_of_row(table)} AS {MONTH_COLUMN}")
    rows_per_core = (
        sum(expected_counts.values())
        // rows.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_partition = min(max(rows_per_core, MIN_ROWS_PER_FILE), MOST_ROWS_PER_FILE)
    if max(expected_counts.values(), default=0) < MIN_ROWS_PER_FILE:
        return rows.hint("rebalance", MONTH_COLUMN)
    months = sorted(expected_counts, key=lambda month: (-expected_counts[month], month))
    partition_counts = [
        max(1, round(expected_counts[month] / rows_per_partition)) for month in months
    ]
    key_hash = f"xxhash64({', '.join(table.primary_key or table.columns)})"

    def build_month_lookup(values) -> str:
        return f"map({', '.join(f'{month}, {value}' for month, value in zip(months, values))})[{MONTH_COLUMN}]"

    partition_id = f"int(nvl({build_month_lookup(accumulate(partition_counts, initial=0))} + pmod({key_hash}, {build_month_lookup(partition_counts)}), {MONTH_COLUMN}))"
    return rows.repartitionById(sum(partition_counts), expr(partition_id))


def filter_by_months(
    rows: DataFrame, table: Table, months: Collection[int]
) -> DataFrame:
    """Filter unpartitioned data to `months`. This cannot prune partitions, but avoids shuffling other months."""
    return rows.filter(
        f"{month_of_row(table)} IN ({', '.join(map(str, sorted(months))) or 'NULL'})"
    )
