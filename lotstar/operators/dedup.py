"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotstar.operators.joins import exclude_existing_keys
from lotstar.operators.sorting import SORT_HASH, prepend_sort_hash


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row for each key.

    Rows are ordered by `order_by` and then by all other columns, ascending with nulls first, so the result does not
    depend on input order or partitioning. Using an aggregate instead of a window reduces duplicates map-side before
    the shuffle, even for skewed keys. `count_as` names an output column for the row count per key; if that column
    already exists, its values are summed.
    """
    columns = [column for column in df.columns if column != count_as]
    sort_cols = [
        column for column in dict.fromkeys([*order_by, *columns]) if column not in keys
    ]
    count_expr = f"sum({count_as})" if count_as in df.columns else "count(*)"
    keys, (df,) = prepend_sort_hash(keys, df)
    deduped_df = df.groupBy(*keys).agg(
        expr(f"min(struct({', '.join(sort_cols)})) AS _first"),
        expr(f"{count_expr} AS _rows"),
    )
    select_exprs = [
        column if column in keys else f"_first.{column} AS {column}"
        for column in columns
    ]
    return deduped_df.selectExpr(
        *select_exprs, *([f"_rows AS {count_as}"] if count_as else [])
    )


def get_rows_to_insert(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return one source row for each key missing from the target, as in INSERT ... ON CONFLICT DO NOTHING."""
    keys, (source_df, target_df) = prepend_sort_hash(keys, source_df, target_df)
    return exclude_existing_keys(
        deduplicate(source_df, keys, order_by), target_df, keys
    ).drop(SORT_HASH)
