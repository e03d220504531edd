"""Tests for partition pruning: a load reads only the months its rows belong to, so cost scales with its input."""

from pathlib import Path

import pytest

from lotstar.plans.backfill import append_backfill
from lotstar.plans.star import denormalize_inserted_facts, load_extract, verify_star
from lotstar.schema import BATCHES, FACTS, RAW_EXTRACT, STAR
from lotstar.sources import warehouse as warehouse_module
from lotstar.sources.compaction import compact_warehouse
from lotstar.sources.months import DEFAULT_PARTITION, month_of_path
from lotstar.sources.tables import copy_tables
from lotstar.streaming import loading, totals
from tests.rows import raw_row
from tests.support import create_df, collect_sorted_tuples


def raw_row_for_day(day, sequence_number=1, **overrides):
    return raw_row(
        **{
            "production_date": day,
            "batch_number": f"B-{day.replace('-', '')}-{sequence_number:07d}",
        }
        | overrides
    )


HISTORY = [
    *(raw_row_for_day(f"2024-{month:02d}-15") for month in (1, 2, 3, 4)),
    raw_row_for_day("2024-01-15", production_date="unreadable"),
    raw_row_for_day("2024-03-15", batch_number="lot 9"),
    raw_row_for_day("9999-12-31"),
]
# Each case holds a delivery (one duplicate row, one new row) and the month partitions it should read.
DELIVERIES = {
    "one month": ([HISTORY[3], raw_row_for_day("2024-04-16")], {202404}),
    "late rows": (
        [HISTORY[1], raw_row_for_day("2024-05-01", batch_number="b-20240430-0000002")],
        {202402, 202404, 202405},
    ),
    "unknown date": (
        [HISTORY[4], raw_row_for_day("2024-01-16", production_date="")],
        {200001, 202401},
    ),
    "malformed numbers": (
        [HISTORY[5], raw_row_for_day("2024-03-15", batch_number="B-20241399")],
        {DEFAULT_PARTITION, 202403},
    ),
}


@pytest.fixture
def months_read(monkeypatch):
    """Return a set that records every month partition read after fixture setup."""
    months = set()

    def read_parquet_spy(spark, table, paths, original=warehouse_module.read_parquet):
        months.update(map(month_of_path, paths) if table.month_from else ())
        return original(spark, table, paths)

    monkeypatch.setattr(warehouse_module, "read_parquet", read_parquet_spy)
    return months


def test_load_and_validation_read_only_affected_partitions(
    spark, warehouse, rules, no_broadcast, months_read
):
    load_extract(warehouse, create_df(spark, RAW_EXTRACT, HISTORY), rules)
    for rows, expected_months in DELIVERIES.values():
        months_read.clear()
        load = load_extract(warehouse, create_df(spark, RAW_EXTRACT, rows), rules)
        assert months_read == expected_months
        assert collect_sorted_tuples(
            denormalize_inserted_facts(load.before, load).select("batch_number")
        ) == [(rows[1]["batch_number"],)]
    verify_star(warehouse.current())

    backfill_df = (
        warehouse.current()
        .read(FACTS, months={202404})
        .replace(20240415, 20240416, "date_id")
    )
    months_read.clear()
    assert append_backfill(warehouse, backfill_df).added(FACTS).count() == 1
    assert months_read == {DEFAULT_PARTITION, 202404}


@pytest.mark.parametrize(
    "job, table",
    [
        (loading.feed_clean_rows, loading.CLEAN_FEED),
        (totals.maintain_daily_totals, totals.LEDGER),
    ],
)
def test_micro_batch_reads_only_affected_partitions(
    spark, warehouse, rules, no_broadcast, months_read, job, table
):
    for rows in (HISTORY, [HISTORY[4], *DELIVERIES["late rows"][0]]):
        months_read.clear()
        streaming_job = job(create_df(spark, RAW_EXTRACT, rows), warehouse, rules)
        load = warehouse.begin()
        streaming_job.write(load, streaming_job.stream)
        load.publish()
    assert months_read == {200001, 202402, 202405}
    assert warehouse.read(table).count() == len(HISTORY) + 1


def test_compaction_partitions_imported_star_by_month_and_preserves_rows(
    warehouse, small_folder
):
    copy_tables(small_folder, warehouse, *STAR)
    before = {
        table: collect_sorted_tuples(warehouse.read(table))
        for table in (BATCHES, FACTS)
    }
    release = compact_warehouse(warehouse)
    release.register("compacted")
    for table, rows in before.items():
        months = [month_of_path(path) for path in release.paths(table)]
        assert None not in months and len(set(months)) == len(months) > 30
        assert (
            collect_sorted_tuples(warehouse.spark.table(f"compacted.{table.name}"))
            == rows
        )
        assert Path(small_folder, f"{table.name}.parquet").exists()
