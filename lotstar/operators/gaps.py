"""Find gaps in an integer sequence without a global sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotstar.operators.reshape import union_all

# Each level groups at most 2**21 ranges into one block, and three levels cover every non-negative bigint.
_BLOCK_BITS = (21, 42, 63)


def find_missing_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return each maximal range of missing integers between the minimum and maximum of a non-negative column.

    Adjacent values are compared within blocks of consecutive integers. Each block is then reduced to its minimum and
    maximum, which are compared within larger blocks, so window partitions are bounded by the block size.
    """
    ranges_df = (
        df.select(column)
        .dropna()
        .distinct()
        .selectExpr(f"bigint({column}) AS low", f"bigint({column}) AS high")
    )
    gap_dfs = []
    for bits in _BLOCK_BITS:
        blocks_df = ranges_df.selectExpr("*", f"shiftright(low, {bits}) AS block")
        previous_high = "lag(high) OVER (PARTITION BY block ORDER BY low)"
        gap_dfs.append(
            blocks_df.selectExpr(
                f"{previous_high} + 1 AS gap_start", "low - 1 AS gap_end"
            )
        )
        ranges_df = (
            blocks_df.groupBy("block")
            .agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .drop("block")
        )
    return (
        union_all(gap_dfs)
        .filter("gap_start <= gap_end")
        .selectExpr("*", "gap_end - gap_start + 1 AS missing")
    )
