"""Compaction of the small files produced by loads into fewer, larger files."""

from __future__ import annotations

from collections import defaultdict

from lotstar.operators.sizing import estimated_bytes
from lotstar.schema import Table
from lotstar.sources.months import month_of_path
from lotstar.sources.warehouse import Load, Warehouse, read_parquet

_COMPACTION_THRESHOLD_BYTES = 128 * 2**20


def compact_table(load: Load, table: Table, load_prefix: str = "") -> None:
    """Compact the small files in each month partition, and partition externally attached data by month.

    Only paths added by loads whose names start with `load_prefix` are rewritten.
    """

    def is_small(path: str) -> bool:
        return (
            estimated_bytes(read_parquet(load.spark, table, [path]))
            < _COMPACTION_THRESHOLD_BYTES
        )

    paths_by_month = defaultdict(list)
    for path in load.paths(table, load_prefix):
        paths_by_month[month_of_path(path)].append(path)
    paths_to_rewrite = paths_by_month.pop(None, []) if table.month_from else []
    for paths in paths_by_month.values():
        if len(paths) > 1 and len(small_paths := list(filter(is_small, paths))) > 1:
            paths_to_rewrite += small_paths
    if paths_to_rewrite:
        load.detach(table, paths_to_rewrite)
        df = read_parquet(load.spark, table, paths_to_rewrite)
        load.append(table, df if table.month_from else df.hint("rebalance"))


def compact_warehouse(warehouse: Warehouse) -> Load:
    """Compact every table in a single release without changing any rows."""
    load = warehouse.begin()
    for table in load.tables():
        compact_table(load, table)
    load.publish()
    return load
