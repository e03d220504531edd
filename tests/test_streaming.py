"""Test streaming jobs one input batch at a time, restarting them between batches."""

from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lotstar.plans.staging import QUARANTINE
from lotstar.plans.star import verify_star
from lotstar.schema import (
    EXTRACT_COLUMNS,
    EXTRACT_FILES,
    FACTS,
    FILE_LOG,
    RAW_EXTRACT,
    STAGED_RAW,
    Table,
)
from lotstar.sources.scratch import scratch_folder
from lotstar.sources.warehouse import Load
from lotstar.streaming import loading, monitors, totals
from lotstar.streaming.replay import replay
from lotstar.streaming.sink import MicroBatchLoadJob
from tests.rows import csv_line, raw_row
from tests.support import create_arrow_table, create_df, collect_sorted_tuples

START = datetime(2025, 3, 5)
HOUR = timedelta(hours=1)
VALID_CSV = "header\n" + csv_line(raw_row()[column] for column in EXTRACT_COLUMNS)
NUMBERS_TABLE = Table("numbers", {"id": "bigint"})


@contextmanager
def crash_after_publishing():
    """Fail a job after its micro-batch is published but before Spark commits it to the checkpoint."""

    def publish_then_crash(load, publish=Load.publish):
        publish(load)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        monkeypatch.setattr(Load, "publish", publish_then_crash)
        yield


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to the input directory and runs a job on it until it catches up."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_run(create_job, *rows):
        if rows:
            pq.write_table(
                create_arrow_table(RAW_EXTRACT, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        create_job(
            spark.readStream.schema(RAW_EXTRACT.ddl).parquet(str(input_dir))
        ).catch_up()

    return write_and_run


@pytest.mark.parametrize("whole_file_bytes", [10, 10_000])
def test_ingest_folder_loads_each_file_once_whether_whole_or_split(
    warehouse, tmp_path, whole_file_bytes
):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    initial_files = {
        "first one.csv": VALID_CSV,
        "bad.csv": VALID_CSV + ",",
        "_late.csv": VALID_CSV,
    }
    for files in (initial_files, {"resent.csv": VALID_CSV, "void.csv": ""}):
        for name, content in files.items():
            (input_dir / name).write_text(content)
        loading.ingest_folder(str(input_dir), warehouse, whole_file_bytes).catch_up()
    assert (
        warehouse.read(STAGED_RAW).select("file_id").distinct().count()
        == warehouse.read(STAGED_RAW).count()
        == 2
    )
    assert collect_sorted_tuples(
        warehouse.read(FILE_LOG).groupBy("status").count()
    ) == [("bad", 2), ("empty", 1), ("good", 2)]


def test_file_ids_are_deduplicated_across_batches(spark, warehouse):
    files_df = create_df(
        spark,
        EXTRACT_FILES,
        [(7, f"try {number}", START, VALID_CSV) for number in range(12)],
    )
    replay(files_df, lambda stream_df: loading.ingest_files(stream_df, warehouse))
    assert warehouse.current().number > 1
    assert warehouse.read(STAGED_RAW).count() == warehouse.read(FILE_LOG).count() == 1


def test_stream_restores_its_table_after_full_refresh(warehouse, rules, deliver):
    def create_job(stream_df):
        return loading.feed_clean_rows(stream_df, warehouse, rules)

    deliver(create_job, raw_row(), raw_row(shift="B"))
    refresh = warehouse.begin()
    refresh.drop_all()
    refresh.publish()
    deliver(create_job)
    assert warehouse.read(loading.CLEAN_FEED).count() == 2


def test_batch_cleans_up_scratch_dirs_and_does_not_list_releases(
    spark, warehouse, monkeypatch
):
    scratch_dirs = []
    warehouse.begin().publish()
    warehouse.current()
    monkeypatch.setattr(warehouse.folder, "last", None)

    def write_batch(load, batch_df):
        scratch_dirs.append(
            Path(scratch_folder(load.spark, "batch").removeprefix("file:"))
        )
        assert [folder.exists() for folder in scratch_dirs] == [False] * (
            len(scratch_dirs) - 1
        ) + [True]

    replay(
        spark.range(100),
        lambda stream_df: MicroBatchLoadJob(
            "scribble", stream_df, warehouse, write_batch
        ),
    )
    assert len(scratch_dirs) == 3


def test_existing_row_is_kept_when_duplicate_arrives_years_later(
    warehouse, rules, deliver
):
    def create_job(stream_df):
        return loading.feed_clean_rows(stream_df, warehouse, rules)

    deliver(create_job, raw_row(units_produced="900"))
    deliver(
        create_job,
        raw_row(units_produced="100", shift=" a ", received_at=datetime(2031, 1, 1)),
        raw_row(shift="B"),
    )
    assert collect_sorted_tuples(
        warehouse.read(loading.CLEAN_FEED).select("shift", "units_produced")
    ) == [("A", 900), ("B", 1000)]


def test_star_schema_stays_consistent_across_batches(warehouse, rules, deliver):
    def create_job(stream_df):
        return loading.load_star_continuously(stream_df, warehouse, rules)

    deliver(
        create_job,
        raw_row(),
        raw_row(city="Ashford"),
        raw_row(shift="s" * 21, batch_number="B-9"),
    )
    deliver(
        create_job,
        raw_row(units_produced="1"),
        raw_row(batch_number="B-2", sku_code="FG-2"),
    )
    verify_star(warehouse.current())
    assert (
        collect_sorted_tuples(warehouse.read(FACTS).select("units_produced"))
        == [(1000,)] * 3
    )
    assert collect_sorted_tuples(
        warehouse.read(QUARANTINE).select("batch_number", "too_long")
    ) == [("B-9", "shift")]


def test_daily_totals_use_earliest_report_even_after_crash(warehouse, rules, deliver):
    def create_job(stream_df):
        return totals.maintain_daily_totals(stream_df, warehouse, rules)

    deliver(
        create_job,
        raw_row(units_produced="900", received_at=START),
        raw_row(production_date="?"),
    )
    with crash_after_publishing():
        deliver(
            create_job,
            raw_row(units_produced="950", received_at=START - timedelta(1)),
            raw_row(shift="B"),
        )
    deliver(
        create_job, raw_row(units_produced="1", received_at=START - timedelta(hours=1))
    )
    totals_df = warehouse.read(totals.DAILY_TOTALS).select(
        "production_date", "reports", "units_produced"
    )
    assert collect_sorted_tuples(totals_df) == [
        (date(2000, 1, 1), 1, 1000),
        (date(2025, 3, 4), 2, 1950),
    ]


def test_windows_count_retried_batch_once_and_alert_only_above_ten_percent(
    spark, warehouse, deliver
):
    def create_job(stream_df):
        return monitors.monitor_defects(stream_df, warehouse)

    def collect_windows():
        return collect_sorted_tuples(warehouse.read(monitors.DEFECT_WINDOWS))

    negative_row = raw_row(waste_kg=" -1x", received_at=START)
    with crash_after_publishing():
        deliver(create_job, *[raw_row(received_at=START)] * 9, negative_row)
    assert collect_windows() == [
        (START - hours * HOUR, 10, 0, 0, 1, False) for hours in (18, 12, 6, 0)
    ]
    deliver(create_job, negative_row)
    assert collect_windows() == [
        (START - hours * HOUR, 11, 0, 0, 2, True) for hours in (18, 12, 6, 0)
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_out_of_order_row_splits_outage(spark, warehouse, rules, deliver):
    plants_df = create_df(
        spark, "plant_name string", [("Plant Elmsby",), ("Plant Elmsby",)]
    )

    def ingest_and_collect_outages(*hours):
        rows = (raw_row(received_at=START + timedelta(hours=hour)) for hour in hours)
        deliver(
            lambda stream_df: monitors.detect_outages(
                stream_df, warehouse, rules, plants_df
            ),
            *rows,
        )
        outages = collect_sorted_tuples(warehouse.read(monitors.OUTAGES))
        return [
            ((start_time - START) / HOUR, (end_time - START) / HOUR, backlog)
            for _, start_time, end_time, backlog in outages
        ]

    assert ingest_and_collect_outages(0, 200, 201) == [(0, 200, 1)]
    assert ingest_and_collect_outages(48, 97, 97, 200) == [(48, 97, 2), (97, 200, 2)]
    assert ingest_and_collect_outages(60, 145, 193) == []


def test_alerts_are_upserted_by_key_without_rewriting_unchanged_months(
    spark, warehouse, deliver, no_broadcast
):
    limits_df = create_df(
        spark, "sku_code string, lower_limit double", [("FG-1", 70.0)]
    )

    def create_job(stream_df):
        return monitors.alert_on_low_scores(stream_df, warehouse, limits_df)

    row_at_limit = raw_row(quality_test_score="70")
    deliver(
        create_job,
        raw_row(batch_number="B-202502", quality_test_score="50", received_at=START),
        row_at_limit,
    )
    initial_files = set(warehouse.read(monitors.QUALITY_ALERTS).inputFiles())
    deliver(
        create_job,
        raw_row(batch_number="B-202503", quality_test_score="60", received_at=START),
    )
    deliver(
        create_job,
        raw_row(
            batch_number="B-202503",
            quality_test_score="55,5",
            received_at=START + timedelta(9),
        ),
    )
    alerts_df = warehouse.read(monitors.QUALITY_ALERTS)
    actual_df = alerts_df.select("batch_number", "lowest_score", "first_received")
    assert collect_sorted_tuples(actual_df) == [
        ("B-202502", 50, START),
        ("B-202503", Decimal("55.5"), START),
    ]
    assert initial_files < set(alerts_df.inputFiles())


def test_replay_processes_each_row_exactly_once_and_compacts_small_files(
    spark, warehouse
):
    loads_at_startup = []

    def write_batch(load, batch_df):
        load.append(NUMBERS_TABLE, batch_df)

    def create_job(stream_df):
        loads_at_startup.append(warehouse.current().loads)
        return MicroBatchLoadJob(
            "copy", stream_df, warehouse, write_batch, compact_every=4
        )

    replay(spark.range(1000), create_job, batches=5)
    assert loads_at_startup == [[], ["copy batch 0"]]
    assert warehouse.current().loads == ["copy batch 4"]
    assert len(warehouse.current().paths(NUMBERS_TABLE)) == 2
    assert collect_sorted_tuples(warehouse.read(NUMBERS_TABLE)) == [
        (number,) for number in range(1000)
    ]
