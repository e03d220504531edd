"""Versioned Parquet tables that follow the write-audit-publish pattern.

A load writes to its own folders, then publishes a small, numbered release manifest that lists the paths of every
table. Loads are therefore atomic and safe to retry after a failure at any point, and overwriting a table never
deletes files that a running report may still be reading.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from lotstar.schema import Table
from lotstar.sources.folders import Folder
from lotstar.sources.months import (
    MONTH_COLUMN,
    repartition_by_month,
    filter_by_months,
    month_of_path,
    count_rows_by_month,
)


class ConcurrentLoadError(RuntimeError):
    """Raised when a load conflicts with another load that ran concurrently."""


def read_parquet(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    """Read paths with the table's declared schema. Return an empty DataFrame if there are no paths."""
    return (
        spark.read.schema(table.ddl).parquet(*paths)
        if paths
        else spark.sql(_empty_table_sql(table))
    )


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns by name and cast them to their declared types."""
    return rows.selectExpr(
        *(
            f"cast({column} AS {sql_type}) AS {column}"
            for column, sql_type in table.types.items()
        )
    )


class Warehouse:
    """A folder of published tables that supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._newest_seen = 0

    def current(self) -> Release:
        """Return the latest release. Manifests are listed once; later calls only probe for the next number."""
        number = self._newest_seen or int(
            (self.folder.last("_releases/*.json") or "0").removesuffix(".json")
        )
        while self.folder.has(_release_file(number + 1)):
            number += 1
        self._newest_seen = number
        if number == 0:
            return Release(self, 0, tables={}, artifacts={}, loads=[])
        return Release(
            self, number, **json.loads(self.folder.read_text(_release_file(number)))
        )

    def read(self, table: Table) -> DataFrame:
        return self.current().read(table)

    def begin(self, name: str | None = None) -> Load:
        """Start a load. Its name is recorded on publish, so a restarted job can skip completed loads."""
        return Load(self.current(), name or f"load {uuid.uuid4()}")


class Release:
    """A point-in-time snapshot of a warehouse.

    `artifacts` maps the names of exports and fitted models to their folders, and `loads` lists the names of the loads
    in this release's history. Each table has `columns` and `parts`, which maps each path to the load that wrote it.
    `generation` is the release number of the last full refresh.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        number: int,
        tables: dict,
        artifacts: dict,
        loads: list[str],
        generation: int = 0,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = number
        self.artifacts = artifacts
        self.loads = loads
        self.generation = generation
        self._tables = tables

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def tables(self) -> list[Table]:
        return [
            Table(name, entry["columns"], month_from=entry.get("month_from"))
            for name, entry in self._tables.items()
        ]

    def paths(self, table: Table, added_by: str = "") -> list[str]:
        return [
            path
            for path, load_name in self._parts(table).items()
            if load_name.startswith(added_by)
        ]

    def read(
        self, table: Table, added_by: str = "", months: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered by load name prefix (`added_by`) and by month.

        A table that has never been written is read as empty.
        """
        return self._read(table, self.paths(table, added_by), months)

    def highest_id(self, dimension: Table) -> int:
        """Return the surrogate key high-water mark. Loads track it, so only externally attached data needs a scan."""
        entry = self._tables.get(dimension.name, {"highest_id": 0})
        if "highest_id" not in entry:
            entry["highest_id"] = _get_max_id(self.read(dimension), dimension)
        return entry["highest_id"]

    def added_since(self, base_release: Release, table: Table) -> DataFrame:
        """Return the rows written to a table after `base_release`."""
        base_paths = set(base_release.paths(table))
        return read_parquet(
            self.spark,
            table,
            [path for path in self.paths(table) if path not in base_paths],
        )

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.name)

    def register(self, namespace: str) -> None:
        """Create persistent views of this release in a catalog namespace, for tools that look up tables by name."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
        for table in self.tables():
            scans = [
                f"SELECT {', '.join(table.columns)} FROM parquet.`{pattern}`"
                for pattern in _build_glob_patterns(self.paths(table))
            ]
            view_sql = " UNION ALL ".join(scans) or _empty_table_sql(table)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {namespace}.{table.name} AS {view_sql}"
            )

    def _parts(self, table: Table) -> dict[str, str]:
        return self._tables[table.name]["parts"] if self.has(table) else {}

    def _read(
        self, table: Table, paths: Sequence[str], months: Collection[int] | None
    ) -> DataFrame:
        if months is None:
            return read_parquet(self.spark, table, paths)
        df = read_parquet(
            self.spark, table, [path for path in paths if month_of_path(path) in months]
        )
        unpartitioned_paths = [path for path in paths if month_of_path(path) is None]
        return (
            df.union(
                filter_by_months(
                    read_parquet(self.spark, table, unpartitioned_paths), table, months
                )
            )
            if unpartitioned_paths
            else df
        )


class Load(Release):
    """A transaction that builds the next release. Its changes are visible only to itself until published."""

    def __init__(self, base_release: Release, name: str):
        tables = dict(base_release._tables)
        artifacts = dict(base_release.artifacts)
        loads = [*base_release.loads, name]
        super().__init__(
            base_release.warehouse,
            base_release.number + 1,
            tables,
            artifacts,
            loads,
            base_release.generation,
        )
        self.before = base_release
        self.name = name
        self._brought: dict[Table, DataFrame] = {}
        self._touched: dict[Table, Counter[int]] = {}

    def was_published(self) -> bool:
        """Return whether a load with this name has already been published."""
        return self.name in self.before.loads

    def added(self, table: Table) -> DataFrame:
        """Return the rows that this load wrote to a table."""
        return self.added_since(self.before, table)

    def touch(self, rows: DataFrame, *tables: Table) -> None:
        """Record each table's incoming row counts by month. Repeating a call with the same DataFrame is a no-op."""
        if uncounted_tables := [
            table
            for table in tables
            if table.month_from and self._brought.get(table) is not rows
        ]:
            for table, month_counts in count_rows_by_month(
                rows, *uncounted_tables
            ).items():
                self._brought[table] = rows
                self._touched.setdefault(table, Counter()).update(month_counts)

    def rows_by_month(self, table: Table) -> Mapping[int, int]:
        """Return a table's incoming row counts by month, as recorded by `touch`."""
        return self._touched.get(table, {})

    def touched(self, table: Table) -> DataFrame:
        """Read the month partitions affected by this load, or the whole table if they are unknown."""
        return self.read(table, months=self._touched.get(table))

    def kept(self, table: Table) -> DataFrame:
        """Return a table's pre-existing rows in the month partitions that this load has appended to."""
        base_paths = set(self.before.paths(table))
        months = {
            month_of_path(path) for path in self.paths(table) if path not in base_paths
        }
        paths = [path for path in self.paths(table) if path in base_paths]
        return self._read(
            table, paths, months if table.month_from and None not in months else None
        )

    def drop_all(self) -> None:
        """Drop all tables, artifacts and load history. The new generation invalidates all streaming checkpoints."""
        self._tables.clear()
        self.artifacts.clear()
        self.loads = [self.name]
        self.generation = self.number

    def truncate(self, *tables: Table) -> None:
        for table in tables:
            self._set_parts(table, {})

    def attach(self, table: Table, paths: Sequence[str]) -> None:
        """Add existing Parquet data to a table in place. The files are never modified, so no copy is needed."""
        self._set_parts(
            table, {**self._parts(table), **dict.fromkeys(paths, self.name)}
        )

    def detach(self, table: Table, paths: Sequence[str]) -> None:
        """Remove paths from a table. The files are retained for readers of earlier releases."""
        self._set_parts(
            table,
            {
                path: load_name
                for path, load_name in self._parts(table).items()
                if path not in paths
            },
        )

    def append(
        self,
        table: Table,
        rows: DataFrame,
        estimated_counts: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Append rows to a table, matching columns by name, and return them as written.

        `estimated_counts`, the approximate row count per month, determines how many tasks write each partition.
        """
        rows = conform_to_schema(rows, table)
        output_folder = Folder(self.spark, self._new_path(table.name))
        max_id = self.highest_id(table) if table.has_surrogate_key else None
        if table.month_from:
            partitioned_df = repartition_by_month(rows, table, estimated_counts or {})
            partitioned_df.write.partitionBy(MONTH_COLUMN).parquet(output_folder.path)
            paths = [
                output_folder / name
                for name in output_folder.names(f"{MONTH_COLUMN}=*")
            ]
        else:
            rows.write.parquet(output_folder.path)
            paths = [output_folder.path]
        self.attach(table, paths)
        appended_df = read_parquet(self.spark, table, paths)
        if max_id is not None:
            self._tables[table.name]["highest_id"] = max(
                max_id, _get_max_id(appended_df, table)
            )
        return appended_df

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        self.truncate(table)
        return self.append(table, rows)

    def route(self, rows: DataFrame, conditions: dict[Table, str]) -> list[DataFrame]:
        """Append each row to the first table whose condition it meets, computing `rows` only once.

        The writer sorts rows by the partition column, so `target` is an integer: far cheaper to sort than a name.
        """
        output_folder = Folder(self.spark, self._new_path("staging"))
        cases = " ".join(
            f"WHEN {condition} THEN {target}"
            for target, condition in enumerate(conditions.values())
        )
        rows.selectExpr("*", f"CASE {cases} END AS target").write.partitionBy(
            "target"
        ).parquet(output_folder.path)
        paths = {
            table: [
                output_folder / name for name in output_folder.names(f"target={target}")
            ]
            for target, table in enumerate(conditions)
        }
        for table in conditions:
            self.attach(table, paths[table])
        return [read_parquet(self.spark, table, paths[table]) for table in conditions]

    def new_artifact(self, name: str, path: str | None = None) -> str:
        """Return an output path that replaces the named artifact when this load is published."""
        self.artifacts[name] = (
            Folder(self.spark, path).path if path else self._new_path(name)
        )
        return self.artifacts[name]

    def after(self, other: Load) -> Load:
        """Return this load's tables rebased onto `other`. Both must share a base release and write disjoint tables."""
        if (
            other.before is not self.before
            or self._written().keys() & other._written().keys()
        ):
            raise ConcurrentLoadError(
                f"'{self.name}' cannot follow '{other.name}'; run it again."
            )
        rebased_load = Load(other, self.name)
        rebased_load._tables.update(self._written())
        return rebased_load

    def publish(self) -> None:
        history = {"loads": self.loads, "generation": self.generation}
        manifest = json.dumps(
            {"tables": self._tables, "artifacts": self.artifacts, **history}, indent=1
        )
        try:
            self.warehouse.folder.create_text(_release_file(self.number), manifest)
        except FileExistsError as error:
            raise ConcurrentLoadError(
                f"Release {self.number} exists already; run '{self.name}' again."
            ) from error

    def _written(self) -> dict:
        return {
            name: entry
            for name, entry in self._tables.items()
            if entry is not self.before._tables.get(name)
        }

    def _new_path(self, name: str) -> str:
        return self.warehouse.folder / f"{name}/{self.number:06d}-{uuid.uuid4().hex}"

    def _set_parts(self, table: Table, parts: dict[str, str]) -> None:
        self._tables[table.name] = {
            "columns": dict(table.columns),
            "month_from": table.month_from,
            "parts": parts,
        }


def _get_max_id(df: DataFrame, dimension: Table) -> int:
    return df.selectExpr(f"greatest(max({dimension.id_column}), 0)").first()[0]


def _build_glob_patterns(paths: Sequence[str]) -> list[str]:
    """Build one glob per file system, so a view needs only one scan of each however many loads wrote its table."""
    split_paths = sorted(
        re.fullmatch(r"(\w+:(?://[^/]*)?/)(.*)", path).groups() for path in paths
    )
    return [
        root
        + "{"
        + ",".join(
            re.sub(r"[][\\{},*?]", r"\\\g<0>", relative_path)
            for _, relative_path in group
        )
        + "}"
        for root, group in groupby(split_paths, lambda path: path[0])
    ]


def _empty_table_sql(table: Table) -> str:
    columns = (
        f"cast(NULL AS {sql_type}) AS {column}"
        for column, sql_type in table.types.items()
    )
    return f"SELECT {', '.join(columns)} LIMIT 0"


def _release_file(number: int) -> str:
    return f"_releases/{number:012d}.json"
