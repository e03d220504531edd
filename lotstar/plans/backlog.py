"""Load a backlog one quarter at a time, so an interrupted run loses at most the quarter in progress."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from lotstar.operators.cleansing import clean_extract
from lotstar.operators.name_rules import NameRules
from lotstar.operators.reshape import union_all
from lotstar.plans.staging import (
    IS_TOO_LONG,
    QUARANTINE,
    STAGING,
    deduplicate_for_staging,
)
from lotstar.plans.star import insert_facts, insert_members, verify_load
from lotstar.schema import DIMENSIONS, EXTRACT_COLUMNS, FACTS, GRAIN, Table
from lotstar.session import run_concurrently
from lotstar.sources.warehouse import Load, Release, Warehouse

_QUARTER = "trunc(date(received_at), 'quarter')"
_DIMENSION_LOAD_PREFIX = "backlog members of "
_FACT_LOAD_PREFIX = "backlog facts of "


class _Quarter(NamedTuple):
    """A calendar quarter, with an order-independent `checksum` of the rows received in it."""

    first_day: date
    checksum: int

    def __str__(self) -> str:
        return f"{self.first_day} {self.checksum:016x}"

    @property
    def staging(self) -> Table:
        return replace(
            STAGING, name=f"{STAGING.name}_{self.first_day:%Y_%m}_{self.checksum:016x}"
        )


def load_backlog(
    warehouse: Warehouse,
    raw_df: DataFrame,
    rules: NameRules,
    should_stop: Callable[[date], bool] = lambda quarter: False,
) -> bool:
    """Load each calendar quarter of `received_at` in order, skipping those already loaded with the same checksum.

    All quarters are staged first, in separate tables. Each then validates and publishes its dimensions and, in a second
    load, its facts. `should_stop` is called between the two, for callers with a limited maintenance window. Rerunning
    after a stop there, or a crash at any point, produces the same facts. Returns whether the backlog completed.

    Dimensions do not depend on facts, so the next quarter's dimensions are written concurrently with the current
    quarter's facts and published after them.
    """
    completed_loads = set(warehouse.current().loads)
    pending_quarters = [
        quarter
        for quarter in _summarize_quarters(raw_df)
        if f"{_FACT_LOAD_PREFIX}{quarter}" not in completed_loads
    ]
    _stage_quarters(warehouse, pending_quarters, raw_df, rules)
    for quarter, next_quarter in zip_longest(pending_quarters, pending_quarters[1:]):
        dimension_load = warehouse.begin(f"{_DIMENSION_LOAD_PREFIX}{quarter}")
        if not dimension_load.was_published():
            _write_dimensions(dimension_load, quarter)
            dimension_load.publish()
        if should_stop(quarter.first_day):
            return False
        fact_load = warehouse.begin(f"{_FACT_LOAD_PREFIX}{quarter}")
        if (
            next_quarter is None
            or f"{_DIMENSION_LOAD_PREFIX}{next_quarter}" in completed_loads
        ):
            _publish_facts(fact_load, quarter)
        else:
            next_dimension_load = Load(
                fact_load.before, f"{_DIMENSION_LOAD_PREFIX}{next_quarter}"
            )
            steps = partial(_publish_facts, fact_load, quarter), partial(
                _write_dimensions, next_dimension_load, next_quarter
            )
            run_concurrently(warehouse.spark, *steps)
            next_dimension_load.after(fact_load).publish()
    return True


def get_completed_quarters(release: Release) -> list[date]:
    """Return the sorted start dates of quarters whose facts are published."""
    quarter_labels = (
        name.removeprefix(_FACT_LOAD_PREFIX)
        for name in release.loads
        if name.startswith(_FACT_LOAD_PREFIX)
    )
    return sorted({date.fromisoformat(label.split()[0]) for label in quarter_labels})


def read_backlog_facts(release: Release) -> DataFrame:
    """Read the facts inserted by backlog loads, tagged with `load_quarter`. Only works until they are compacted."""
    empty_df = release.read(FACTS, months=()).withColumn(
        "load_quarter", lit(None).cast("date")
    )
    quarter_dfs = (
        release.read(FACTS, added_by=f"{_FACT_LOAD_PREFIX}{quarter}").withColumn(
            "load_quarter", lit(quarter)
        )
        for quarter in get_completed_quarters(release)
    )
    return union_all([empty_df, *quarter_dfs])


def get_received_quarters(raw_df: DataFrame) -> list[date]:
    """Return the sorted start dates of quarters in which rows were received."""
    return raw_df.selectExpr(f"sort_array(collect_set({_QUARTER}))").first()[0]


def _write_dimensions(load: Load, quarter: _Quarter) -> None:
    insert_members(load, load.read(quarter.staging))
    verify_load(load, DIMENSIONS)


def _publish_facts(load: Load, quarter: _Quarter) -> None:
    insert_facts(load, load.read(quarter.staging))
    verify_load(load, [FACTS])
    load.publish()


def _summarize_quarters(raw_df: DataFrame) -> list[_Quarter]:
    """Compute a checksum per quarter. `xxhash64` skips nulls, so treat them as empty strings, as cleaning does."""
    row_hash = f"xxhash64({', '.join(f'nvl({column}, space(0))' for column in EXTRACT_COLUMNS)})"
    checksums = (
        raw_df.groupBy(expr(_QUARTER))
        .agg(expr(f"sum(cast({row_hash} AS decimal(28, 0)))"))
        .collect()
    )
    if any(first_day is None for first_day, _ in checksums):
        raise ValueError(
            "A backlog is loaded in the order of received_at, which some of its rows lack."
        )
    return sorted(
        _Quarter(first_day, int(hash_sum) % 2**64) for first_day, hash_sum in checksums
    )


def _stage_quarters(
    warehouse: Warehouse, quarters: list[_Quarter], raw_df: DataFrame, rules: NameRules
) -> None:
    """Create all missing quarterly staging tables in a single pass over the backlog."""
    load = warehouse.begin()
    routes = {
        quarter.staging: f"load_quarter = DATE '{quarter.first_day}'"
        for quarter in quarters
        if not load.has(quarter.staging)
    }
    if routes:
        unstaged_df = raw_df.selectExpr(
            *EXTRACT_COLUMNS, f"{_QUARTER} AS load_quarter"
        ).filter(" OR ".join(routes.values()))
        deduplicated_df = deduplicate_for_staging(
            clean_extract(unstaged_df, rules),
            replace(STAGING, primary_key=(*GRAIN, "load_quarter")),
        )
        load.route(deduplicated_df, {QUARANTINE: IS_TOO_LONG, **routes})
        load.publish()
