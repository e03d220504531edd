"""Tests that large-load optimisations apply without changing results. All test data is synthetic."""

import re
from itertools import product
from threading import Barrier

from lotstar.functions.text import capitalized
from lotstar.operators import constraints
from lotstar.operators.dedup import get_rows_to_insert
from lotstar.operators.dimensions import with_dimension_ids
from lotstar.plans import star
from lotstar.schema import BATCHES, FACTS, RAW_EXTRACT
from lotstar.sources import months
from lotstar.streaming.loading import load_star_continuously
from tests.rows import raw_row
from tests.support import create_df, collect_sorted_tuples


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_sorts_string_keys_by_hash_and_keeps_colliding_keys_distinct(
    spark, no_broadcast
):
    schema = "first string, second string, note int"
    # Hashing ignores nulls, so the first two keys collide.
    incoming_df = create_df(
        spark, schema, [("a", None, 2), (None, "a", 3), ("a", None, 1), ("b", "b", 4)]
    )
    inserted_df = get_rows_to_insert(
        incoming_df, create_df(spark, schema, [("b", "b", 0)]), ["first", "second"]
    )
    assert set(re.findall(r"Sort \[(\w+)", get_executed_plan(inserted_df))) == {
        "_sort_hash"
    }
    assert get_executed_plan(inserted_df).count("Exchange") == 2
    assert collect_sorted_tuples(inserted_df) == [(None, "a", 3), ("a", None, 1)]


def test_large_dimension_lookup_shuffles_once_and_returns_lowest_ids(
    spark, no_broadcast
):
    df = spark.range(4000).selectExpr("string(if(id % 2 = 0, 0, id)) AS batch_number")
    dimension_df = spark.range(6000).selectExpr(
        "id AS batch_id", "string(id % 3000) AS batch_number"
    )
    joined_df = with_dimension_ids(df, {BATCHES: dimension_df}, "left")
    assert get_executed_plan(joined_df).count("Exchange") == 2
    expected_odd_rows = [
        (str(number), number if number < 3000 else None) for number in range(1, 4000, 2)
    ]
    assert collect_sorted_tuples(joined_df) == sorted(
        [("0", 0)] * 2000 + expected_odd_rows
    )


def test_large_month_partition_is_written_by_multiple_tasks(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(months, "MOST_ROWS_PER_FILE", 20_000, raising=False)
    batch_number_expr = (
        "if(id < 10, 'B-20250204-', 'B-20250304-') || id AS batch_number"
    )
    load = warehouse.begin()
    star.insert_members(
        load,
        spark.range(60_010).selectExpr(
            batch_number_expr, "'A' AS shift", "'L1' AS line_number"
        ),
        [BATCHES],
    )
    partition_dfs = [load.read(BATCHES, months={month}) for month in (202502, 202503)]
    assert [(len(df.inputFiles()), df.count()) for df in partition_dfs] == [
        (1, 10),
        (3, 60_000),
    ]


def test_micro_batch_validates_dimensions_and_writes_facts_concurrently(
    spark, warehouse, rules, monkeypatch
):
    barrier = Barrier(2, timeout=30)

    def new_facts_with_barrier(*args, original=star.new_facts):
        barrier.wait()
        return original(*args)

    def violations_with_barrier(df, table, *args, original=constraints.violations):
        if table is BATCHES:
            barrier.wait()
        return original(df, table, *args)

    monkeypatch.setattr(star, "new_facts", new_facts_with_barrier)
    monkeypatch.setattr(constraints, "violations", violations_with_barrier)
    job = load_star_continuously(
        create_df(spark, RAW_EXTRACT, [raw_row()]), warehouse, rules
    )
    load = warehouse.begin()
    job.write(load, job.stream)
    assert load.read(FACTS).count() == 1


def test_hash_collisions_do_not_violate_key_constraints(
    spark, warehouse, rules, monkeypatch
):
    monkeypatch.setattr(constraints, "repeated_hashes", lambda df, key, stored: df)
    star.load_extract(
        warehouse,
        create_df(spark, RAW_EXTRACT, [raw_row(), raw_row(batch_number="B-2")]),
        rules,
    )
    star.verify_star(warehouse.current())
    assert warehouse.read(FACTS).count() == 2


def test_valid_and_malformed_batch_numbers_map_to_expected_partitions(spark):
    expected = {
        **dict.fromkeys(
            ["B-20250304-0000001", "B-202503", "b-20250304", "B202503040000001"], 202503
        ),
        **dict.fromkeys(
            [
                "B-202513",
                "B-202500",
                "B-20x503",
                "B-202 03",
                "B-20٢503",
                "B-20",
                "",
                None,
            ],
            0,
        ),
        **{"B-197001": 197001, "B-196912": 0, "B-209912": 209912, "B-210001": 0},
    }
    batch_numbers_df = create_df(
        spark, "batch_number string", [(batch_number,) for batch_number in expected]
    )
    assert (
        dict(
            collect_sorted_tuples(
                batch_numbers_df.selectExpr(
                    "batch_number", months.month_of_row(BATCHES)
                )
            )
        )
        == expected
    )


def test_capitalisation_is_consistent_for_plain_and_special_characters(spark):
    texts = ["".join(characters) for characters in product("aZ5é -'", repeat=4)]
    texts += [f"{letter}{letter} A{letter}" for letter in map(chr, range(0xC0, 0x100))]
    df = create_df(spark, "text string", [(text,) for text in texts])
    expected = {
        text: re.sub(
            r"\w+", lambda match: match[0][0].upper() + match[0][1:].lower(), text
        )
        for text in texts
    }
    assert (
        dict(collect_sorted_tuples(df.selectExpr("text", capitalized("text"))))
        == expected
    )
