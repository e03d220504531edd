"""Test each operator against a brute-force reference implementation."""

from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from lotstar.operators.components import connected_components, build_edges
from lotstar.operators.dedup import deduplicate, get_rows_to_insert
from lotstar.operators.fuzzy import with_nearest_name
from lotstar.operators.gaps import find_missing_ranges
from lotstar.operators.joins import lookup, prefilter_by_keys
from lotstar.operators.numbering import (
    assign_ids,
    number_rows,
    number_rows_within_groups,
)
from lotstar.operators.ranks import exact_quantiles, stratified_sample
from lotstar.schema import Table
from lotstar.session import session_settings
from lotstar.sources.scratch import materialize
from tests.support import assert_same_rows, create_df, collect_sorted_tuples


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles still run as multiple tasks."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_deduplicate_keeps_one_whole_row_regardless_of_input_order(spark):
    rows = [
        ("a", 2, "x"),
        ("a", 1, "z"),
        ("a", 1, "y"),
        (None, 5, "p"),
        (None, None, "q"),
        ("a", 1, "y"),
    ]
    for input_rows in (rows, rows[::-1]):
        deduped_df = deduplicate(
            create_df(spark, "key string, turn int, note string", input_rows),
            ["key"],
            ["turn"],
            count_as="copies",
        )
        assert collect_sorted_tuples(deduped_df) == [
            (None, None, "q", 2),
            ("a", 1, "y", 4),
        ]


def test_get_rows_to_insert_skips_existing_keys_and_deduplicates_new_keys(spark):
    existing_df = create_df(spark, "key int, note string", [(1, "old")])
    incoming_df = create_df(
        spark, "key int, note string", [(1, "new"), (2, "b"), (2, "a")]
    )
    assert collect_sorted_tuples(
        get_rows_to_insert(incoming_df, existing_df, ["key"])
    ) == [(2, "a")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("threshold", ["10m", "100k", "-1"])
def test_lookup_matches_plain_join_for_every_strategy(spark, how, threshold):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 = 0 THEN NULL WHEN id % 7 = 0 THEN -1 ELSE int(id) END AS key"
    df = materialize(spark.range(3000).selectExpr(key_expr, "id % 2 AS note"))
    lookup_df = materialize(
        spark.range(60_000).selectExpr("id div 2 AS key", "xxhash64(id) AS attribute")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert collect_sorted_tuples(
            lookup(df, lookup_df, ["key"], how)
        ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_large_table_is_prefiltered_by_distinct_input_keys(spark):
    lookup_df = materialize(
        spark.range(40_000).selectExpr("id", "md5(string(id)) AS key")
    )
    df = materialize(spark.range(100_000).selectExpr("md5(string(id % 2)) AS key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert collect_sorted_tuples(
            prefilter_by_keys(lookup_df, df, ["key"]).select("id")
        ) == [(0,), (1,)]


def test_lookup_spreads_identical_rows_with_skewed_key_across_partitions(
    spark, no_broadcast, many_tasks
):
    df = spark.range(0, 90_000, 1, 16).selectExpr("if(id % 2 = 0, 0, id) AS key")
    joined_df = lookup(df, spark.range(90_000).toDF("key"), ["key"])
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 30_000


def test_rows_are_numbered_consecutively_in_code_point_order(spark, many_tasks):
    words = [
        f"{prefix}{number}"
        for prefix in ("B-", "b-", "Ö", "\uffff", "🍪")
        for number in range(200)
    ] + [""]
    numbered_df = number_rows(
        create_df(spark, "word string", [(word,) for word in words]), ["word"], "place"
    )
    assert collect_sorted_tuples(numbered_df) == [
        (word, row_number) for row_number, word in enumerate(sorted(words), 1)
    ]


def test_skewed_group_is_numbered_across_range_partitions(spark, many_tasks):
    df = spark.range(2000).selectExpr(
        "if(id % 3 = 0, id % 50, 25) AS team", "-id AS turn"
    )
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY team ORDER BY turn)"
    )
    assert collect_sorted_tuples(
        number_rows_within_groups(df, ["team"], ["turn"], "place")
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("stored_ids, floor", [([], 0), ([-9], 0), ([3, 700], 700)])
def test_new_ids_are_unique_positive_deterministic_and_above_existing_ids(
    spark, warehouse, stored_ids, floor
):
    dimension = Table(
        "members", {"member_id": "bigint", "code": "string"}, ("member_id",), ("code",)
    )
    load = warehouse.begin()
    load.append(
        dimension, create_df(spark, dimension, [(value, "x") for value in stored_ids])
    )
    max_id = load.highest_id(dimension)
    members_df = spark.range(500).selectExpr("string(id) AS code")
    ids = dict(
        collect_sorted_tuples(assign_ids(members_df, ["code"], max_id, "member_id"))
    )
    assert len(set(ids.values())) == 500
    assert min(ids.values()) > floor
    assert (
        dict(
            collect_sorted_tuples(
                assign_ids(members_df.repartition(3), ["code"], max_id, "member_id")
            )
        )
        == ids
    )


def test_missing_ranges_are_found_within_and_between_blocks(spark):
    values = [0, 1, 1, 5, 2**21 - 1, 2**21, 2**21 + 2, 2**42 - 1, 2**42 + 1, 2**63 - 1]
    gaps_df = find_missing_ranges(
        create_df(spark, "n bigint", [(value,) for value in [*values, None]]), "n"
    )
    assert collect_sorted_tuples(gaps_df) == [
        (a + 1, b - 1, b - a - 1) for a, b in pairwise(values) if b > a + 1
    ]


def test_connected_components_on_long_chain_hub_and_random_edges(spark):
    rng = Random(3)
    edges = [
        *pairwise(rng.sample(range(150), 150)),
        *((999, leaf) for leaf in range(200, 300)),
        *((rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)),
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )
    assert (
        collect_sorted_tuples(
            connected_components(
                create_df(spark, "a int, b int", [*edges, *edges[:9], (600, 600)])
            )
        )
        == expected
    )


def test_edge_count_is_linear_in_group_size(spark):
    df = spark.range(1000).selectExpr("id AS number", "'same' AS fingerprint")
    assert build_edges(df, "number", ["fingerprint"]).count() <= 1000


@cache
def edit_distance(one, other):
    if not one or not other:
        return len(one) + len(other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_fuzzy_join_finds_nearest_name_within_max_distance(spark, max_distance):
    rng = Random(max_distance)
    words = sorted(
        {"".join(rng.choices("abcö🍪", k=rng.randrange(11))) for _ in range(400)}
    )
    names = rng.sample(words, 40)

    def find_nearest_name(word):
        distance, name = min((edit_distance(word, name), name) for name in names)
        return (
            (word, name, distance) if distance <= max_distance else (word, None, None)
        )

    names_df = create_df(
        spark, "name string, form string", [(name, name) for name in names]
    )
    matches_df = with_nearest_name(
        create_df(spark, "word string", [(word,) for word in words]),
        "word",
        names_df,
        max_distance,
    )
    assert collect_sorted_tuples(matches_df) == list(map(find_nearest_name, words))


@pytest.mark.parametrize("max_sorted", [3, 1_000_000])
def test_quantiles_are_exact_regardless_of_bucket_split_count(spark, max_sorted):
    rng = Random(5)
    groups = {
        "one": [4.0],
        "equal": [0.1] * 50,
        "narrow": [1 + rng.random() * 1e-9 for _ in range(801)] + [1e12],
        "wide": [rng.lognormvariate(0, 5) for _ in range(500)] + [1.0] * 200,
    }
    df = create_df(
        spark,
        "name string, value double",
        [(name, value) for name in groups for value in groups[name]],
    )
    quantiles_df = exact_quantiles(
        df, ["name"], {"lowest": 0, "first": 0.25, "p90": 0.9, "highest": 1}, max_sorted
    )
    for name, *quantiles in collect_sorted_tuples(quantiles_df):
        assert quantiles == pytest.approx(
            np.quantile(groups.pop(name), [0, 0.25, 0.9, 1]), rel=1e-14
        )
    assert not groups


def test_stratified_sample_has_exact_sizes_and_is_independent_of_partitioning(spark):
    sizes = {"one": 1, "full": 50, "over": 51, "hot": 5000}
    df = create_df(
        spark,
        "stratum string, n int",
        [(name, n) for name, size in sizes.items() for n in range(size)],
    )
    sample = collect_sorted_tuples(
        stratified_sample(df, ["stratum"], ["stratum", "n"], 50, seed=1)
    )
    assert Counter(row[0] for row in sample) == {
        "one": 1,
        "full": 1,
        "over": 2,
        "hot": 100,
    }
    weights = defaultdict(float)
    for name, _, _, weight in sample:
        weights[name] += weight
    assert weights == sizes
    repartitioned_sample_df = stratified_sample(
        df.repartition(5), ["stratum"], ["stratum", "n"], 50, seed=1, max_sorted=1
    )
    assert_same_rows(collect_sorted_tuples(repartitioned_sample_df), sample)
    assert (
        collect_sorted_tuples(
            stratified_sample(df, ["stratum"], ["stratum", "n"], 50, seed=2)
        )
        != sample
    )
