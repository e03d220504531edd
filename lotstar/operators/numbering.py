"""Row numbering that avoids sorting a whole table or a skewed group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lotstar.operators.joins import lookup
from lotstar.session import shuffle_partitions
from lotstar.sources.scratch import materialize

# Buckets are hash-partitioned across tasks, so each task needs several to balance the load.
_BUCKETS_PER_TASK = 16


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Assign consecutive row numbers from 1, ascending by `order_by`, which must uniquely identify a row.

    Rows are range-partitioned, sorted and materialized, which fixes each row's position in its partition. Only one
    summary row per partition is collected, to compute the offsets from local to global positions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    preceding_rows = 0
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = preceding_rows + 1 - min_row_id
        preceding_rows += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return indexed_df.selectExpr(
        *df.columns, f"_place + {offset_expr} AS {output_column}"
    )


def number_rows_within_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Compute the equivalent of `row_number` over a window, for groups of any size."""
    numbered_df = number_rows(df, [*group_by, *order_by], "_position")
    group_starts_df = numbered_df.groupBy(*group_by).agg(
        F.min("_position").alias("_start")
    )
    return lookup(numbered_df, group_starts_df, group_by).selectExpr(
        *df.columns, f"_position - _start + 1 AS {output_column}"
    )


def assign_ids(
    members_df: DataFrame, key: Sequence[str], max_id: int, id_column: str
) -> DataFrame:
    """Assign unique surrogate ids above `max_id` to new dimension members, which must be unique by `key`.

    Members are hashed into buckets that are numbered in parallel: of n buckets, bucket k assigns the offsets k, k + n,
    k + 2n and so on. This takes one pass, is deterministic on retry, and leaves gaps only where bucket sizes differ.
    """
    num_buckets = _BUCKETS_PER_TASK * shuffle_partitions(members_df.sparkSession)
    key_sql = ", ".join(key)
    row_index_expr = f"row_number() OVER (PARTITION BY _lane ORDER BY {key_sql}) - 1L"
    bucketed_df = members_df.selectExpr(
        "*", f"pmod(xxhash64({key_sql}), {num_buckets}) + 1 AS _lane"
    )
    return bucketed_df.selectExpr(
        *members_df.columns,
        f"{max_id}L + ({row_index_expr}) * {num_buckets} + _lane AS {id_column}",
    )
