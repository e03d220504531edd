"""Joins that choose their strategy from the sizes of both sides.

A small lookup table is broadcast. A large lookup table is prefiltered to the keys of a small input. When both sides
are large, the input's hot keys are salted to mitigate skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from lotstar.operators.sizing import estimated_bytes, fits_broadcast
from lotstar.operators.sorting import SORT_HASH, prepend_sort_hash
from lotstar.session import shuffle_partitions

# A key is hot if it accounts for at least this fraction of the rows, so there are at most 1,000 hot keys.
HOT_KEY_FRACTION = 0.001
# Hot keys are detected by sampling. Missing one affects performance, not correctness.
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_OCCURRENCES = 3
# Prefiltering computes the input twice and broadcasts its keys, so the table must be this many times larger to benefit.
_PREFILTER_SIZE_RATIO = 4


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a lookup table with few rows per key.

    `how` is inner, left, left_semi or left_anti.
    """
    return lookup_all(df, [(lookup_df, keys)], how)


def lookup_all(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "inner",
    lowest: bool = False,
) -> DataFrame:
    """Apply `lookup` to several tables in order. All join keys must be columns of `df`.

    With `lowest`, each lookup table is reduced to one row per key, holding the minimum of each non-key column.
    The aggregation and the join share one shuffle.
    """

    def maybe_aggregate(lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        if not lowest:
            return lookup_df
        return lookup_df.groupBy(*keys).agg(
            *(F.min(name).alias(name) for name in lookup_df.columns if name not in keys)
        )

    joined_df = df
    for lookup_df, keys in lookups:
        if fits_broadcast(lookup_df):
            joined_df = joined_df.join(
                broadcast(maybe_aggregate(lookup_df, keys)), list(keys), how
            )
        elif fits_broadcast(df):
            joined_df = joined_df.join(
                maybe_aggregate(prefilter_by_keys(lookup_df, df, keys), keys),
                list(keys),
                how,
            )
        else:
            key_hash = _key_hash(lookup_df, keys)
            keys, salted_dfs = _salt_hot_keys(
                joined_df, lookup_df, keys, key_hash, _find_hot_values(df, key_hash)
            )
            keys, (joined_df, lookup_df) = prepend_sort_hash(keys, *salted_dfs)
            joined_df = joined_df.join(
                maybe_aggregate(lookup_df, keys), keys, how
            ).drop("_salt", SORT_HASH)
    return joined_df


def exclude_existing_keys(
    df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `target_df`. Keys in `df` are assumed to be unique."""
    return df.join(
        prefilter_by_keys(target_df.select(*keys), df, keys), list(keys), "left_anti"
    )


def prefilter_by_keys(
    lookup_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large `lookup_df` to the keys of a small `df`, using a broadcast semi-join to avoid shuffling it.

    Returns `lookup_df` unchanged if the sizes do not justify filtering. Size estimates come from compressed files,
    where duplicates take almost no space, so the keys are deduplicated before broadcasting.
    """
    keys_df = df.select(*keys)
    if fits_broadcast(lookup_df) or not fits_broadcast(keys_df):
        return lookup_df
    if estimated_bytes(lookup_df) < _PREFILTER_SIZE_RATIO * estimated_bytes(keys_df):
        return lookup_df
    return lookup_df.join(broadcast(keys_df.distinct()), list(keys), "left_semi")


def _key_hash(lookup_df: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL for a join key hash that matches on both sides even if their key types differ."""
    types = dict(lookup_df.dtypes)
    return f"xxhash64({', '.join(f'try_cast({key} AS {types[key]})' for key in keys)})"


def _find_hot_values(df: DataFrame, expr: str) -> list[int]:
    """Find the hot values of `expr` by sampling. The rollup's grand total row (null value) gives the sample size."""
    counts_df = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .selectExpr(f"{expr} AS value")
        .rollup("value")
        .count()
    )
    top_counts = dict(
        counts_df.orderBy(desc("count")).take(round(1 / HOT_KEY_FRACTION) + 1)
    )
    sample_size = top_counts.pop(None, 0)
    return [
        value
        for value, count in top_counts.items()
        if count >= max(_MIN_SAMPLE_OCCURRENCES, sample_size * HOT_KEY_FRACTION)
    ]


def _salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    key_hash: str,
    hot_hashes: list[int],
) -> tuple[list[str], list[DataFrame]]:
    """Salt the hot keys in `df` by partition id and replicate the matching lookup rows once per salt.

    Unlike a row hash, the partition id also spreads exact duplicates; unlike a random salt, it is stable on retries.
    """
    if not hot_hashes:
        return list(keys), [df, lookup_df]
    is_hot = f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    num_salts = shuffle_partitions(df.sparkSession)
    salted_df = df.selectExpr(
        "*", f"if({is_hot}, pmod(spark_partition_id(), {num_salts}), 0) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) AS _salt"
    )
    return [*keys, "_salt"], [salted_df, replicated_df]
