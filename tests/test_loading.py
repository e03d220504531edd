"""Tests for load job guarantees: idempotency, restart recovery, quarantine and rejection of invalid loads."""

import os
from datetime import date, datetime

import pytest

from lotstar.operators.constraints import ConstraintViolation, build_constraint_report
from lotstar.plans import backlog, merge, star
from lotstar.plans.backfill import BACKFILL_QUARANTINE, append_backfill
from lotstar.plans.deliveries import FACTS_WITH_LINEAGE, load_deliveries
from lotstar.plans.export import export_star, read_export
from lotstar.plans.staging import (
    QUARANTINE,
    STAGING,
    build_clean_staging,
    load_csv_folder,
    find_over_length_rows,
    quarantine_table,
)
from lotstar.schema import (
    BATCHES,
    DATES,
    DIMENSIONS,
    EXTRACT_COLUMNS,
    FACT_BACKFILL,
    FACTS,
    FILE_LOG,
    PLANTS,
    PRODUCTS,
    RAW_EXTRACT,
    STAR,
)
from lotstar.sources.tables import copy_tables, publish_table, read_star
from lotstar.sources.warehouse import Warehouse
from lotstar.streaming.loading import ingest_folder, load_star_continuously
from lotstar.streaming.replay import replay
from tests.rows import csv_line, date_row, fact_row, raw_row
from tests.support import create_df, collect_sorted_tuples, write_tables

STORED_STAR = {
    DATES: [date_row(date(2024, 3, 4))],
    PRODUCTS: [
        (1, "FG-1", "Old Name", "Crackers", "Savoury", "Tin"),
        (40, "FG-9", "Idle", "Rusks", "Bakery", "Jar"),
    ],
    PLANTS: [(1, "Plant Elmsby", "Elmsby", "Norland", "Fells", "Boreas")],
    BATCHES: [(1, "B-1", "C", "L4"), (2, "B-2", "A", "L1")],
    FACTS: [fact_row(1, units_produced=5)],
}


@pytest.fixture
def stored(warehouse, tmp_path):
    return copy_tables(write_tables(tmp_path, STORED_STAR), warehouse, *STAR)


def collect_star_tables(warehouse):
    return {table.name: collect_sorted_tuples(warehouse.read(table)) for table in STAR}


def write_csv_folder(folder, **files):
    folder.mkdir()
    for name, rows in files.items():
        lines = [
            (
                row
                if isinstance(row, str)
                else csv_line(row[column] for column in EXTRACT_COLUMNS)
            )
            for row in rows
        ]
        (folder / f"{name}.csv").write_text(
            "\n".join([",".join(EXTRACT_COLUMNS), *lines])
        )
    return str(folder)


def test_over_length_rows_are_quarantined_without_replacing_valid_rows(
    spark, warehouse, rules
):
    over_length_row = raw_row(city="Aaa", product_name="n" * 256, category="c" * 101)
    raw_df = create_df(
        spark,
        RAW_EXTRACT,
        [over_length_row, over_length_row, raw_row(region="r" * 101), raw_row()],
    )
    for _ in range(2):
        build_clean_staging(warehouse, raw_df, rules)
    assert collect_sorted_tuples(warehouse.read(STAGING).select("city", "copies")) == [
        ("Elmsby", 1)
    ]
    quarantine_df = warehouse.read(QUARANTINE).select("too_long", "copies")
    assert collect_sorted_tuples(quarantine_df) == [
        ("product_name, category", 2),
        ("region", 1),
    ]


def test_find_over_length_rows_filters_before_shuffle(spark, rules):
    over_length_df = find_over_length_rows(
        create_df(spark, RAW_EXTRACT, [raw_row(), raw_row(region="r" * 101)]), rules
    )
    plan = over_length_df._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") < plan.index("Filter _is_too_long")
    assert collect_sorted_tuples(over_length_df.select("too_long", "copies")) == [
        ("region", 1)
    ]


def test_csv_load_logs_rejected_files_and_row_preview(warehouse, tmp_path, caplog):
    folder = write_csv_folder(
        tmp_path / "in", good=[raw_row()] * 5, bad=[raw_row(), "too,short"]
    )
    with caplog.at_level("INFO", "lotstar"):
        assert load_csv_folder(warehouse, folder).count() == 5
    file_log_df = warehouse.read(FILE_LOG).selectExpr(
        "split_part(file_name, '/', -1)", "reason", "records"
    )
    assert collect_sorted_tuples(file_log_df) == [
        ("bad.csv", "not 21 fields", None),
        ("good.csv", None, 5),
    ]
    assert "stg_raw: 5 rows" in caplog.text
    assert caplog.text.count("Oat Thins") == 3


def test_load_preserves_existing_rows_and_is_idempotent(spark, stored, rules):
    before = collect_star_tables(stored)
    raw_df = create_df(
        spark,
        RAW_EXTRACT,
        [
            raw_row(batch_number="B-1", production_date="2024-03-04"),
            raw_row(batch_number="b-1", sku_code="FG-2", product_name="Aaa Typo"),
            raw_row(
                batch_number="B-2", sku_code="FG-2", shift="A", units_produced="700"
            ),
            raw_row(
                batch_number="B-2", sku_code="FG-2", shift="B", units_produced="600"
            ),
        ],
    )
    load = star.load_extract(stored, raw_df, rules)
    after = collect_star_tables(stored)
    assert all(set(before[name]) <= set(after[name]) for name in before)
    inserted_df = star.denormalize_inserted_facts(load.before, load).select(
        "batch_number", "new_batch", "units_produced"
    )
    assert collect_sorted_tuples(inserted_df) == [
        ("B-2", False, 600),
        ("b-1", True, 1000),
    ]
    ((product_id, product_name),) = collect_sorted_tuples(
        load.added(PRODUCTS).select("product_id", "product_name")
    )
    assert product_id > 40
    assert product_name == "Oat Thins"

    star.load_extract(stored, raw_df, rules)
    assert collect_star_tables(stored) == after


def test_dimension_can_be_loaded_independently(spark, stored):
    raw_df = create_df(
        spark,
        RAW_EXTRACT,
        [raw_row(product_name="n" * 999), raw_row(batch_number="B-3", shift="s" * 21)],
    )
    load = star.load_dimension(stored, BATCHES, raw_df)
    assert collect_sorted_tuples(
        load.added(BATCHES).selectExpr("batch_number", "batch_id > 2")
    ) == [("B-20250304-0000001", True)]
    quarantine_df = stored.read(quarantine_table(star.variants_table(BATCHES)))
    assert collect_sorted_tuples(quarantine_df.select("batch_number", "too_long")) == [
        ("B-3", "shift")
    ]
    assert star.load_dimension(stored, BATCHES, raw_df).added(BATCHES).isEmpty()


@pytest.mark.parametrize(
    "table, row, broken",
    [
        (BATCHES, (3, None, "A", "L1"), r"not_null\(batch_number\)"),
        (BATCHES, (3, "B-3", "s" * 21, "L1"), r"max_length\(shift\)"),
        (BATCHES, (2, "B-3", "A", "L1"), r"primary_key\(batch_id\)"),
        (
            PLANTS,
            (2, "Plant Elmsby", "Elmsby", "Norland", "Vale", "Boreas"),
            r"unique\(plant_name, city, country\)",
        ),
        (FACTS, fact_row(1), r"primary_key\(batch_id, plant_id, product_id, date_id\)"),
        (FACTS, fact_row(2, date_id=20240305), r"foreign_key\(date_id\)"),
    ],
)
def test_verify_load_raises_on_constraint_violation(spark, stored, table, row, broken):
    load = stored.begin()
    load.append(table, create_df(spark, table, [row]))
    with pytest.raises(ConstraintViolation, match=f"^{table.name}: 1 x {broken}$"):
        star.verify_load(load, [table])


def test_constraint_report_lists_satisfied_and_violated_constraints(spark):
    invalid_star = STORED_STAR | {
        BATCHES: [
            (1, "B-1", "s" * 21, None),
            (1, "B-2", "A", None),
            (2, "B-2", "s" * 20, "L1"),
        ],
        FACTS: [fact_row(1), fact_row(1), fact_row(7), fact_row(None)],
    }
    report = collect_sorted_tuples(
        build_constraint_report(
            {
                table: create_df(spark, table, rows)
                for table, rows in invalid_star.items()
            }
        )
    )
    assert len(report) == 61
    assert [row for row in report if row[2]] == [
        ("dw_batch", "max_length(shift)", 1),
        ("dw_batch", "not_null(line_number)", 2),
        ("dw_batch", "primary_key(batch_id)", 1),
        ("dw_batch", "unique(batch_number)", 1),
        ("dw_fact", "foreign_key(batch_id)", 1),
        ("dw_fact", "not_null(batch_id)", 1),
        ("dw_fact", "primary_key(batch_id, plant_id, product_id, date_id)", 1),
    ]


def test_load_is_not_published_when_validation_fails(spark, stored, rules, monkeypatch):
    initial_release_number = stored.current().number
    monkeypatch.setattr(star, "insert_members", lambda load, staged_df: None)
    with pytest.raises(ConstraintViolation, match="batch_id"):
        star.load_extract(stored, create_df(spark, RAW_EXTRACT, [raw_row()]), rules)
    assert stored.current().number == initial_release_number


def test_strict_load_fails_on_invalid_date(spark, warehouse, rules):
    raw_df = create_df(
        spark, RAW_EXTRACT, [raw_row(), raw_row(production_date="2025-02-30")]
    )
    with pytest.raises(Exception, match="Impossible production_date: 2025-02-30"):
        star.load_extract(warehouse, raw_df, rules, strict=True)
    assert warehouse.current().number == 0


def test_full_refresh_discards_previous_data_and_is_deterministic(
    spark, stored, rules, tmp_path
):
    publish_table(stored, "old_report", spark.range(1))
    folder = write_csv_folder(
        tmp_path / "in",
        first=[raw_row(), raw_row(batch_number="B-7")],
        resent=[raw_row()],
        bad=["x"],
    )
    star.refresh_from_csv(stored, folder, rules)
    first_snapshot = collect_star_tables(stored)
    assert [len(first_snapshot[table.name]) for table in STAR] == [2, 1, 1, 1, 2]
    assert "old_report" not in [table.name for table in stored.current().tables()]
    star.refresh_from_csv(stored, folder, rules)
    assert collect_star_tables(stored) == first_snapshot


def test_export_replaces_previous_export_and_round_trips(
    spark, stored, rules, tmp_path
):
    stored_star = read_star(spark, stored.folder.path)
    export_star(
        stored,
        stored_star | {FACTS: create_df(spark, FACTS, [fact_row(1), fact_row(2)])},
    )
    folder = export_star(
        stored, stored_star | {FACTS: create_df(spark, FACTS, [fact_row(2)])}
    )
    exported_rows = collect_sorted_tuples(read_export(spark, folder))
    reloaded = Warehouse(spark, str(tmp_path / "reloaded"))
    star.refresh_from_csv(reloaded, stored.current().artifacts["extract_csv"], rules)
    assert len(exported_rows) == 1
    assert (
        collect_sorted_tuples(
            read_export(
                spark, export_star(reloaded, read_star(spark, reloaded.folder.path))
            )
        )
        == exported_rows
    )


def test_resumed_backlog_preserves_surrogate_keys_and_skips_completed_quarters(
    spark, warehouse, rules
):
    q2_start = date(2025, 4, 1)
    q4_start = date(2025, 10, 1)
    raw_df = create_df(
        spark,
        RAW_EXTRACT,
        [
            raw_row(
                units_produced="900",
                received_at=datetime(2025, 6, 30, 23, 59, 59, 999999),
            ),
            raw_row(units_produced="100", received_at=datetime(2025, 10, 1)),
            raw_row(batch_number="B-2", received_at=datetime(2025, 12, 31)),
        ],
    )
    assert not backlog.load_backlog(
        warehouse, raw_df, rules, should_stop=q4_start.__eq__
    )
    partial_snapshot = collect_star_tables(warehouse)
    assert (len(partial_snapshot[BATCHES.name]), len(partial_snapshot[FACTS.name])) == (
        2,
        1,
    )
    assert backlog.get_completed_quarters(warehouse.current()) == [q2_start]

    restarted = Warehouse(spark, warehouse.folder.path)
    assert backlog.load_backlog(restarted, raw_df, rules, should_stop=q2_start.__eq__)
    assert all(
        collect_star_tables(restarted)[table.name] == partial_snapshot[table.name]
        for table in DIMENSIONS
    )
    loaded_df = backlog.read_backlog_facts(restarted.current()).select(
        "load_quarter", "units_produced"
    )
    assert collect_sorted_tuples(loaded_df) == [(q2_start, 900), (q4_start, 1000)]


def test_backfill_quarantines_invalid_rows_and_inserts_valid_rows_once(spark, stored):
    rows = [
        fact_row(1),
        fact_row(2, units_produced=2**31, waste_kg=None),
        fact_row(2, units_produced=-4, quality_test_score="-0.00005"),
        fact_row(3, plant_id=None),
    ]
    backfill_df = create_df(spark, FACT_BACKFILL, rows)
    load = append_backfill(stored, backfill_df.select(backfill_df.columns[::-1]))
    inserted_df = load.added(FACTS).selectExpr(
        "batch_id", "units_produced", "string(quality_test_score)"
    )
    assert collect_sorted_tuples(inserted_df) == [(2, -4, "-0.0001")]
    assert collect_sorted_tuples(
        stored.read(BACKFILL_QUARANTINE).select("batch_id", "broken_constraints")
    ) == [
        (2, "not_null(waste_kg), precision(units_produced)"),
        (3, "not_null(plant_id), foreign_key(batch_id)"),
    ]
    after = collect_star_tables(stored)
    append_backfill(stored, backfill_df)
    assert collect_star_tables(stored) == after


def test_backlog_rerun_inserts_new_rows_for_completed_quarter(spark, warehouse, rules):
    for rows in ([raw_row()], [raw_row(), raw_row(batch_number="B-2")]):
        assert backlog.load_backlog(
            warehouse, create_df(spark, RAW_EXTRACT, rows), rules
        )
        assert warehouse.read(FACTS).count() == len(rows)


def test_delivered_and_streamed_files_load_once_and_earliest_file_takes_precedence(
    stored, rules, tmp_path
):
    ingest_folder(
        write_csv_folder(tmp_path / "watched", streamed=[raw_row(batch_number="B-8")]),
        stored,
    ).catch_up()
    existing_fact = raw_row(batch_number="B-1", production_date="2024-03-04")
    folder = write_csv_folder(
        tmp_path / "in",
        early=[raw_row(), existing_fact],
        late=[raw_row(units_produced="1")],
        bad=["x"],
    )
    os.utime(tmp_path / "in" / "early.csv", (1_700_000_000, 1_700_000_000))
    load_deliveries(stored, folder, rules)
    lineage_df = stored.read(FACTS_WITH_LINEAGE).join(stored.read(FILE_LOG), "file_id")
    assert collect_sorted_tuples(
        lineage_df.selectExpr("split_part(file_name, '/', -1)", "units_produced")
    ) == [
        ("early.csv", 1000),
        ("streamed.csv", 1000),
    ]
    after = collect_star_tables(stored)
    assert len(after[FACTS.name]) == 3
    load_deliveries(stored, folder, rules)
    assert collect_star_tables(stored) == after
    assert stored.read(FILE_LOG).count() == 4


def test_merge_star_remaps_keys_quarantines_invalid_rows_and_is_idempotent(
    spark, stored
):
    batches = [
        (1, "B-2", "A", "L1"),
        (2, "B-3", "A", "L1"),
        (2, "B-4", "A", "L1"),
        (5, "B-5", "A", "L1"),
    ]
    facts = [fact_row(1), fact_row(2), fact_row(5), fact_row(5, waste_kg=None)]
    tables = STORED_STAR | {BATCHES: batches, FACTS: facts}
    mart = {table: create_df(spark, table, rows) for table, rows in tables.items()}
    load = merge.merge_star(stored, mart)
    (_, existing_id), (_, new_id) = collect_sorted_tuples(
        load.read(merge.id_map_table(BATCHES))
    )
    assert existing_id == 2 < new_id
    assert collect_sorted_tuples(load.added(FACTS).select("batch_id")) == [
        (existing_id,),
        (new_id,),
    ]
    quarantine_dfs = (
        load.read(merge.mart_quarantine_table(table)) for table in (BATCHES, FACTS)
    )
    violations = [
        collect_sorted_tuples(df.select("broken_constraints")) for df in quarantine_dfs
    ]
    assert violations == [
        [("primary_key(batch_id)",)] * 2,
        [("foreign_key(batch_id)",), ("not_null(waste_kg)",)],
    ]
    after = collect_star_tables(stored)
    merge.merge_star(stored, mart)
    assert collect_star_tables(stored) == after


@pytest.mark.parametrize("job", ["dimension", "backlog", "stream"])
def test_injected_violation_aborts_each_load_type_before_publish(
    spark, stored, rules, monkeypatch, job
):
    def new_members_with_duplicate_ids(
        staged_df, dimension, *args, original=star.new_members
    ):
        members_df = original(staged_df, dimension, *args)
        return (
            members_df.withColumn("batch_id", members_df.batch_id * 0 + 1)
            if dimension is BATCHES
            else members_df
        )

    before = collect_star_tables(stored)
    raw_df = create_df(spark, RAW_EXTRACT, [raw_row()])
    jobs = {
        "dimension": lambda: star.load_dimension(stored, BATCHES, raw_df),
        "backlog": lambda: backlog.load_backlog(stored, raw_df, rules),
        "stream": lambda: replay(
            raw_df, lambda stream_df: load_star_continuously(stream_df, stored, rules)
        ),
    }
    monkeypatch.setattr(star, "new_members", new_members_with_duplicate_ids)
    with pytest.raises(Exception, match=r"primary_key\(batch_id\)"):
        jobs[job]()
    assert collect_star_tables(stored) == before
