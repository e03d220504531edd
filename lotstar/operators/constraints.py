"""Validate rows against table constraints: not null, length, precision, unique keys and foreign keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotstar.functions.numbers import overflows
from lotstar.functions.text import concat_matching_labels, literal
from lotstar.operators.joins import lookup, lookup_all, prefilter_by_keys
from lotstar.operators.reshape import sum_columns, union_all
from lotstar.schema import Table

type Parents = Mapping[Table, DataFrame]
type Rivals = Callable[[tuple[str, ...]], DataFrame | None]


class ConstraintViolation(ValueError):
    """Raised when rows violate their table's constraints."""


def too_long(table: Table) -> dict[str, str]:
    """Map each length-limited column to a predicate for exceeding its limit. As in SQL, trailing spaces are ignored."""
    return {
        column: f"(octet_length({column}) > {limit} AND length(rtrim({column})) > {limit})"
        for column, limit in table.max_lengths.items()
    }


def column_checks(rows: DataFrame, table: Table) -> dict[str, str]:
    """Return row-level violation predicates, keyed by constraint name. All columns are non-nullable."""
    actual_types = dict(rows.dtypes)
    checks = {f"not_null({column})": f"{column} IS NULL" for column in table.columns}
    checks |= {
        f"max_length({column})": condition
        for column, condition in too_long(table).items()
    }
    checks |= {
        f"precision({column})": overflows(column, sql_type)
        for column, sql_type in table.types.items()
        if actual_types[column] != sql_type
    }
    return checks


def with_broken_constraints(
    rows: DataFrame, table: Table, parents: Parents
) -> DataFrame:
    """Add `broken_constraints`, listing the column and foreign key checks each row fails, or an empty string."""
    checks = column_checks(rows, table)
    id_lookups = []
    for parent, parent_df in parents.items():
        column = parent.id_column
        id_lookups.append(
            (parent_df.selectExpr(column, f"true AS _known_{column}"), [column])
        )
        checks[foreign_key_name(parent)] = (
            f"{column} IS NOT NULL AND _known_{column} IS NULL"
        )
    joined_df = lookup_all(rows, id_lookups, "left")
    return joined_df.selectExpr(
        *rows.columns, f"{concat_matching_labels(checks)} AS broken_constraints"
    )


def find_orphans(rows: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return the rows whose `column` is not null and has no match in `parent`."""
    return lookup(
        rows.filter(f"{column} IS NOT NULL"),
        parent.select(column),
        [column],
        "left_anti",
    )


def repeated_keys(
    rows: DataFrame, key: Sequence[str], stored: DataFrame | None = None
) -> DataFrame:
    """Return the keys in `rows` that are duplicated within `rows` or already exist in `stored`."""
    keys_df = rows.selectExpr(*key, "true AS _offered")
    if stored is not None:
        keys_df = keys_df.union(
            prefilter_by_keys(stored.select(*key), rows, key).selectExpr(*key, "false")
        )
    flagged_df = keys_df.groupBy(*key).agg(
        expr("count(*) > 1 AND any(_offered) AS _repeated")
    )
    return flagged_df.filter("_repeated").select(*key)


def repeated_hashes(
    rows: DataFrame, key: Sequence[str], stored: DataFrame | None = None
) -> DataFrame:
    """Run `repeated_keys` on 64-bit key hashes, which are cheaper to shuffle and give no false negatives."""
    key_hash = f"xxhash64({', '.join(key)}) AS _hash"
    return repeated_keys(
        rows.selectExpr(key_hash),
        ["_hash"],
        None if stored is None else stored.selectExpr(key_hash),
    )


def violations(
    rows: DataFrame,
    table: Table,
    parents: Parents,
    stored: Rivals = lambda key: None,
    by_hash: bool = False,
) -> DataFrame:
    """Return a (`table_name`, `constraint`) row for each violation that inserting `rows` would cause.

    `stored` takes a unique key and returns the existing rows that could conflict with `rows` on it.
    `by_hash` compares key hashes and requires `rows` to have the stored types. It never misses a violation, but a
    rare hash collision can cause a false positive.
    """
    find_duplicates = repeated_hashes if by_hash else repeated_keys

    def label(df: DataFrame, constraint: str) -> DataFrame:
        return df.selectExpr(f"{literal(constraint)} AS constraint")

    checks = column_checks(rows, table)
    invalid_df = rows.filter(" OR ".join(checks.values()))
    results = [
        invalid_df.selectExpr(
            f"explode(split({concat_matching_labels(checks)}, ', ')) AS constraint"
        )
    ]
    results += [
        label(find_duplicates(rows, key, stored(key)), name)
        for name, key in _unique_keys(table).items()
    ]
    for parent in table.parents:
        column = parent.id_column
        results.append(
            label(
                find_orphans(rows.select(column), parents[parent], column),
                foreign_key_name(parent),
            )
        )
    return union_all(results).selectExpr(
        f"{literal(table.name)} AS table_name", "constraint"
    )


def build_constraint_report(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the `violations` of every constraint on `tables`, which must include all referenced parent tables."""

    def build_zero_counts(table: Table, rows: DataFrame) -> DataFrame:
        names = [
            *column_checks(rows, table),
            *_unique_keys(table),
            *map(foreign_key_name, table.parents),
        ]
        constraint_expr = (
            f"explode(array({', '.join(map(literal, names))})) AS constraint"
        )
        return rows.sparkSession.sql(
            f"SELECT {literal(table.name)} AS table_name, {constraint_expr}, 0 AS violations"
        )

    results = (
        violations(rows, table, tables).selectExpr("*", "1 AS violations")
        for table, rows in tables.items()
    )
    counts_df = union_all(
        [*results, *(build_zero_counts(table, rows) for table, rows in tables.items())]
    )
    return counts_df.groupBy("table_name", "constraint").agg(*sum_columns("violations"))


def raise_on_violations(violations_df: DataFrame) -> None:
    """Raise `ConstraintViolation` if there are any violations."""
    counts = sorted(violations_df.groupBy("table_name", "constraint").count().collect())
    if counts:
        raise ConstraintViolation(
            "; ".join(f"{table}: {count} x {name}" for table, name, count in counts)
        )


def _unique_keys(table: Table) -> dict[str, tuple[str, ...]]:
    """Return unique keys by constraint name. A smart key is derived from the natural key, so one check covers both."""
    keys = {
        "primary_key": table.primary_key,
        "unique": () if table.smart_key else table.natural_key,
    }
    return {f"{kind}({', '.join(key)})": key for kind, key in keys.items() if key}


def foreign_key_name(parent: Table) -> str:
    return f"foreign_key({parent.id_column})"
