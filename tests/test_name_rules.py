"""Tests for matching spellings to name rules. The free-text notes are synthetic."""

from lotstar.operators.name_rules import build_standard_rules, with_matching_rules
from tests.support import create_df, collect_sorted_tuples


def test_long_spelling_is_matched_without_being_copied_to_exploded_rows(spark):
    note = "see the attached note " * 20
    expected = {
        f"{note}munich or vienna {note}vienna": ["Plant Vienna", "Plant Munich"],
        note: [],
        "": [],
        None: [],
    }
    spellings_df = create_df(
        spark,
        "column_name string, spelling string",
        [("plant_name", text) for text in expected],
    )
    matched_df = with_matching_rules(spellings_df, build_standard_rules(spark))
    assert (
        dict(collect_sorted_tuples(matched_df.select("spelling", "rules.canonical")))
        == expected
    )

    plan_nodes = [matched_df._jdf.queryExecution().optimizedPlan()]
    generate_output_columns = []
    for node in plan_nodes:
        plan_nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Generate":
            generate_output_columns += node.schema().fieldNames()
    assert (
        "pattern" in generate_output_columns
        and "spelling" not in generate_output_columns
    )
