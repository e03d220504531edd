from pathlib import Path

import pytest

from lotstar.schema import Table
from lotstar.sources.scratch import scratch_folder
from lotstar.sources.tables import copy_tables, publish_table, read_table
from lotstar.sources.warehouse import ConcurrentLoadError, Warehouse
from tests.support import create_df, collect_sorted_tuples, write_tables

NOTES_TABLE = Table("notes", {"note_id": "bigint", "note": "varchar(5)"})
ODD_NOTES_TABLE = Table("odd_notes", {"note": "string"})


def test_load_is_invisible_until_published(spark, warehouse):
    load = warehouse.begin("first")
    load.append(NOTES_TABLE, create_df(spark, NOTES_TABLE, [(1, "a")]))
    assert collect_sorted_tuples(load.read(NOTES_TABLE)) == [(1, "a")]
    assert collect_sorted_tuples(warehouse.read(NOTES_TABLE)) == []
    load.publish()
    assert collect_sorted_tuples(warehouse.read(NOTES_TABLE)) == [(1, "a")]
    assert warehouse.current().loads == ["first"]


def test_columns_are_matched_by_name_and_cast(spark, warehouse):
    written_df = warehouse.begin().append(
        NOTES_TABLE,
        create_df(spark, "extra int, note string, note_id int", [(9, "a", 1)]),
    )
    assert written_df.dtypes == [("note_id", "bigint"), ("note", "string")]
    assert collect_sorted_tuples(written_df) == [(1, "a")]


def test_overwriting_table_does_not_affect_existing_readers(spark, warehouse):
    old_df = publish_table(
        warehouse, "notes", create_df(spark, NOTES_TABLE, [(1, "old")])
    )
    publish_table(warehouse, "notes", create_df(spark, NOTES_TABLE, [(2, "new")]))
    assert collect_sorted_tuples(old_df) == [(1, "old")]
    warehouse.current().create_views()
    assert collect_sorted_tuples(spark.sql("SELECT * FROM notes")) == [(2, "new")]


def test_catalog_views_point_to_last_registered_release(spark, warehouse):
    for note_id in (1, 2):
        load = warehouse.begin()
        load.append(NOTES_TABLE, create_df(spark, NOTES_TABLE, [(note_id, "a")]))
        load.truncate(ODD_NOTES_TABLE)
        load.publish()
        warehouse.current().register("snacks")
    assert collect_sorted_tuples(spark.table("snacks.notes")) == [(1, "a"), (2, "a")]
    assert collect_sorted_tuples(spark.table("snacks.odd_notes")) == []


def test_second_concurrent_load_is_rejected(warehouse):
    first = warehouse.begin("first")
    second = warehouse.begin("second")
    first.publish()
    with pytest.raises(ConcurrentLoadError):
        second.publish()
    assert warehouse.current().loads == ["first"]


def test_latest_release_is_found_after_older_releases_are_pruned(
    spark, warehouse, tmp_path
):
    for number in range(1, 12):
        warehouse.begin(f"load {number}").publish()
    releases_dir = tmp_path / "pruned" / "_releases"
    releases_dir.mkdir(parents=True)
    for release in sorted(tmp_path.glob("ware house/_releases/*.json"))[-3:]:
        (releases_dir / release.name).write_text(release.read_text())
    current = Warehouse(spark, str(releases_dir.parent)).current()
    assert (current.number, current.loads[-1]) == (11, "load 11")


def test_rows_are_routed_to_first_matching_table(spark, warehouse):
    df = create_df(spark, NOTES_TABLE, [(1, "a"), (2, "b"), (None, "c")])
    even_df, remaining_df = warehouse.begin().route(
        df, {NOTES_TABLE: "note_id % 2 = 0", ODD_NOTES_TABLE: "true"}
    )
    assert (collect_sorted_tuples(even_df), collect_sorted_tuples(remaining_df)) == (
        [(2, "b")],
        [("a",), ("c",)],
    )
    empty_df, _ = warehouse.begin().route(
        df, {NOTES_TABLE: "false", ODD_NOTES_TABLE: "true"}
    )
    assert collect_sorted_tuples(empty_df) == []


def test_writing_to_copy_does_not_modify_original(spark, warehouse, tmp_path):
    folder = write_tables(tmp_path, {NOTES_TABLE: [(1, "a")]})
    load = copy_tables(folder, warehouse, NOTES_TABLE).begin()
    load.append(NOTES_TABLE, create_df(spark, NOTES_TABLE, [(2, "b")]))
    load.publish()
    assert collect_sorted_tuples(
        read_table(spark, warehouse.folder.path, NOTES_TABLE)
    ) == [(1, "a"), (2, "b")]
    assert collect_sorted_tuples(read_table(spark, folder, NOTES_TABLE)) == [(1, "a")]


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    folder = scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(folder.removeprefix("file:")).parent == Path(
        checkpoint_dir.removeprefix("file:")
    )
