"""Fuzzy name matching within a maximum edit distance, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotstar.operators.joins import lookup


def with_nearest_name(
    df: DataFrame, text_col: str, names_df: DataFrame, max_distance: int
) -> DataFrame:
    """Add the closest match for `text_col` as `suggestion`, along with its Levenshtein `distance`.

    Rows in `df` must be distinct. `names_df` has the columns `name` (the value to suggest) and `form` (the value to
    compare). Ties resolve to the smallest name. Both added columns are null if no match is within `max_distance`.

    When a form is split into `max_distance` + 1 segments, at least one is unedited and appears in a matching text
    within `max_distance` characters of its original position. An equi-join on segments therefore finds every match
    (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    num_segments = max_distance + 1
    start = f"int(_part * _length / {num_segments})"
    size = f"int((_part + 1) * _length / {num_segments}) - {start}"
    segment_index_expr = f"explode(sequence(0, {max_distance})) AS _part"
    offsets = f"sequence({-max_distance}, {max_distance})"

    segments_df = (
        names_df.distinct()
        .selectExpr(
            "name AS _name",
            "form AS _form",
            "length(form) AS _length",
            segment_index_expr,
        )
        .selectExpr("*", f"substr(_form, {start} + 1, {size}) AS _segment")
    )
    substrings_expr = f"transform({offsets}, shift -> substr({text_col}, greatest({start} + shift, 0) + 1, {size}))"
    probes_df = (
        df.selectExpr(
            "*",
            f"explode(transform({offsets}, extra -> length({text_col}) + extra)) AS _length",
        )
        .selectExpr("*", segment_index_expr)
        .selectExpr("*", f"explode(array_distinct({substrings_expr})) AS _segment")
    )
    return (
        lookup(probes_df, segments_df, ["_length", "_part", "_segment"], "left")
        .selectExpr("*", f"levenshtein({text_col}, _form) AS distance")
        .groupBy(*df.columns)
        .agg(
            expr(
                f"min(struct(distance, _name)) FILTER (WHERE distance <= {max_distance}) AS _best"
            )
        )
        .selectExpr(
            *df.columns, "_best._name AS suggestion", "_best.distance AS distance"
        )
    )
