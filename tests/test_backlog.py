"""Test that backlog loads process two quarters concurrently but publish them in order."""

from datetime import datetime
from threading import Event

import pytest

from lotstar.plans import backlog
from lotstar.plans.star import verify_star
from lotstar.schema import BATCHES, FACTS, RAW_EXTRACT
from lotstar.sources.warehouse import ConcurrentLoadError, Load
from tests.rows import raw_row
from tests.support import create_df, collect_sorted_tuples


def test_next_quarter_members_are_written_concurrently_but_published_after_facts(
    spark, warehouse, rules, monkeypatch
):
    rows = [
        raw_row(batch_number="B-1"),
        raw_row(batch_number="B-2", received_at=datetime(2025, 4, 1)),
    ]
    raw_df = create_df(spark, RAW_EXTRACT, rows)
    next_members_written = Event()

    def insert_members_and_signal(load, staged, original=backlog.insert_members):
        original(load, staged)
        if "2025-04-01" in load.name:
            next_members_written.set()

    def fail_insert_facts(load, staged):
        assert next_members_written.wait(60)
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(backlog, "insert_members", insert_members_and_signal)
        patch.setattr(backlog, "insert_facts", fail_insert_facts)
        backlog.load_backlog(warehouse, raw_df, rules)
    assert collect_sorted_tuples(warehouse.read(BATCHES).select("batch_number")) == [
        ("B-1",)
    ]

    assert backlog.load_backlog(warehouse, raw_df, rules)
    release = warehouse.current()
    verify_star(release)
    assert release.read(FACTS).count() == 2
    assert [
        name.rpartition(" ")[0] for name in release.loads if name.startswith("backlog")
    ] == [
        f"backlog {phase} of {quarter}"
        for quarter in ("2025-01-01", "2025-04-01")
        for phase in ("members", "facts")
    ]


def test_chaining_loads_that_write_the_same_table_raises(warehouse):
    first = warehouse.begin()
    second = Load(first.before, "second")
    for load in (first, second):
        load.truncate(FACTS)
    with pytest.raises(ConcurrentLoadError):
        second.after(first)
