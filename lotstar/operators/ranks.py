"""Exact quantiles and exact-size samples per group, for groups far too large to sort in one task.

Histograms, which are partially aggregated before the shuffle, narrow each target rank down to a small value range.
Only the rows within that range are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lotstar.functions.draws import RandomDraws
from lotstar.operators.joins import lookup
from lotstar.sources.scratch import materialize

# A range is split again while it holds more rows than this, unless they all have the same value.
MAX_SORTED_ROWS = 1_000_000
_BINS_PER_SPLIT = 256
# Initial log-scale bins for positive values: 16 per factor of e, so each is about 6% wide.
_LOG_BINS = "floor(ln(value) * 16)"


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    quantiles: Mapping[str, float],
    max_sorted: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Compute exact quantiles of `value` per group, with one output column per entry in `quantiles`.

    Values must be positive and group keys non-null. For n sorted values, quantile p is linearly interpolated at the
    zero-based position p * (n - 1).
    """
    positions = {
        name: f"{probability}D * (total - 1)" for name, probability in quantiles.items()
    }
    ranks_sql = ", ".join(
        f"floor({position}), ceil({position})" for position in positions.values()
    )
    ranges_df = _find_rank_ranges(
        df, group_by, f"array_distinct(array({ranks_sql}))", _LOG_BINS, max_sorted
    )
    rank_values_df = _refine_ranges(df, ranges_df, group_by, bin_of="value")

    def interpolate(position: str) -> str:
        lower, upper = (
            f"max(if(rank = {round_fn}({position}), low, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"

    return rank_values_df.groupBy(*group_by).agg(
        *(
            expr(f"{interpolate(position)} AS {name}")
            for name, position in positions.items()
        )
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key: Sequence[str],
    one_in: int,
    seed: int,
    max_sorted: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Sample exactly ceil(n / `one_in`) of each stratum's n rows, adding n as `stratum_rows` and a sampling `weight`.

    Each row gets a pseudorandom value from its unique `key` and the seed, and the lowest values are selected. The
    sample is therefore independent of input order and partitioning.
    """
    sample_size = f"((total + {one_in - 1}) div {one_in})"
    randomized_df = df.selectExpr(
        "*", f"{RandomDraws(seed, key).fraction('sample')} AS value"
    )
    ranges_df = _find_rank_ranges(
        randomized_df,
        strata,
        f"array({sample_size} - 1)",
        f"floor(value * {_BINS_PER_SPLIT})",
        max_sorted,
    )
    candidates_df = materialize(
        lookup(randomized_df, ranges_df, strata).filter("value <= high")
    )
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(strata)} ORDER BY value, {', '.join(key)})"
    boundary_df = candidates_df.filter("value >= low").selectExpr(
        "*", f"{row_number_expr} AS _place"
    )
    sample_df = candidates_df.filter("value < low").union(
        boundary_df.filter("below + _place - 1 <= rank").drop("_place")
    )
    return sample_df.selectExpr(
        *df.columns, "total AS stratum_rows", f"total / {sample_size} AS weight"
    )


def _find_rank_ranges(
    df: DataFrame,
    group_by: Sequence[str],
    ranks_expr: str,
    initial_bin_expr: str,
    max_sorted: int,
) -> DataFrame:
    """Find a small value range containing each zero-based target rank in each group.

    `ranks_expr` is a SQL array in terms of the group's `total` row count. `initial_bin_expr` must be non-decreasing in
    `value`. Each range spans `low` to `high`, contains `size` rows and is preceded by `below` rows.
    """
    bins_df = _histogram(df, group_by, initial_bin_expr)
    totals_df = bins_df.selectExpr(
        "*", f"sum(size) OVER (PARTITION BY {', '.join(group_by)}) AS total"
    )
    ranges_df = materialize(
        _select_bins_containing_rank(
            totals_df.selectExpr("*", "0L AS below", f"explode({ranks_expr}) AS rank"),
            group_by,
        )
    )
    while not ranges_df.filter(f"size > {max_sorted} AND low < high").isEmpty():
        refined_bin_expr = f"width_bucket(value, low, high, {_BINS_PER_SPLIT})"
        ranges_df = materialize(
            _refine_ranges(df, ranges_df, group_by, refined_bin_expr)
        )
    return ranges_df


def _refine_ranges(
    df: DataFrame, ranges_df: DataFrame, group_by: Sequence[str], bin_of: str
) -> DataFrame:
    in_range_df = lookup(df.select(*group_by, "value"), ranges_df, group_by).filter(
        "value >= low AND value <= high"
    )
    return _select_bins_containing_rank(
        _histogram(in_range_df, [*group_by, "total", "rank", "below"], bin_of), group_by
    )


def _histogram(df: DataFrame, keys: Sequence[str], bin_of: str) -> DataFrame:
    """Return the non-empty bins per key, with the cumulative row count of preceding bins as `earlier`."""
    bins_df = df.groupBy(*keys, expr(f"{bin_of} AS _bin")).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("size"),
    )
    return bins_df.selectExpr(
        "*",
        f"sum(size) OVER (PARTITION BY {', '.join(keys)} ORDER BY low) - size AS earlier",
    )


def _select_bins_containing_rank(
    bins_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    ranges_df = bins_df.selectExpr(
        *group_by, "total", "rank", "below + earlier AS below", "size", "low", "high"
    )
    return ranges_df.filter("below <= rank AND rank < below + size")
