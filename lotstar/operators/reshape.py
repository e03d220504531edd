"""Helpers for transforming multiple columns and unpivoting them into rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lotstar.functions.text import literal

type Fields = Mapping[str, str]


def alias_exprs(fields: Fields) -> list[str]:
    """Build aliased SQL expressions for `selectExpr`."""
    return [f"{expression} AS {name}" for name, expression in fields.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [expr(f"sum({column}) AS {column}") for column in columns]


def rewrite(
    rows: DataFrame, columns: Sequence[str], expression_for: Callable[[str], str]
) -> DataFrame:
    """Replace each of `columns` with the SQL expression `expression_for(name)`, preserving column order."""
    return rows.selectExpr(
        *(
            f"{expression_for(name)} AS {name}" if name in columns else name
            for name in rows.columns
        )
    )


def with_fenced_column(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column and block predicate pushdown for filters on it.

    The optimizer would otherwise push the filter down and inline the whole expression at every reference to the column.
    It does not push such a filter through `explode`.
    """
    return rows.selectExpr("*", f"explode(array({expression})) AS {name}")


def stack(
    rows: DataFrame,
    keep: Sequence[str],
    label_column: str,
    entries: Mapping[str, Fields],
) -> DataFrame:
    """Unpivot each row into one row per entry, with the entry's name in `label_column` and its fields as columns."""
    return rows.selectExpr(*keep, f"inline({_entries_array(label_column, entries)})")


def aggregate_and_stack(
    rows: DataFrame,
    keys: Sequence[str],
    label_column: str,
    entries: Mapping[str, Fields],
) -> DataFrame:
    """Aggregate by `keys`, then unpivot like `stack`. Aggregating first avoids exploding the input rows."""
    aggregated_df = rows.groupBy(*keys).agg(
        expr(f"{_entries_array(label_column, entries)} AS _entries")
    )
    return aggregated_df.selectExpr(*keys, "inline(_entries)")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _entries_array(label_column: str, entries: Mapping[str, Fields]) -> str:
    structs = (
        f"struct({', '.join(alias_exprs({label_column: literal(name), **fields}))})"
        for name, fields in entries.items()
    )
    return f"array({', '.join(structs)})"
