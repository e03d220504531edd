"""Map place name variants to canonical names using an ordered rule table.

Each rule applies to one column and matches a normalized name (trimmed and lowercased) that `equals` or `contains`
its pattern. If several rules match, the lowest id takes precedence. An empty name matches no rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, expr, length

from lotstar.functions.text import literal
from lotstar.operators.joins import lookup, lookup_all
from lotstar.operators.reshape import stack
from lotstar.schema import NAME_RULES
from lotstar.session import shuffle_partitions
from lotstar.sources.scratch import materialize

NAME_RULE_COLUMNS = ("plant_name", "country", "region", "continent")

# Up to this many rules are inlined as one CASE expression per column; a larger table is joined instead.
MAX_INLINE_RULES = 256

# Default rules for sites without a rule table, in order of precedence: column, match kind, canonical name, patterns.
STANDARD_RULES = (
    ("plant_name", "contains", "Plant Bolzano", ["bolzano"]),
    ("plant_name", "contains", "Plant Vienna", ["vienna"]),
    ("plant_name", "contains", "Plant Chicago", ["chicago"]),
    ("plant_name", "contains", "Plant Munich", ["munich"]),
    ("country", "equals", "Italy", ["italy", "italia"]),
    ("country", "equals", "Austria", ["austria", "österreich", "osterreich"]),
    (
        "country",
        "equals",
        "USA",
        ["usa", "us", "u.s.a", "united states", "united states of america"],
    ),
    ("country", "equals", "Germany", ["germany", "deutschland"]),
    ("region", "equals", "Bavaria", ["bayern", "bavaria"]),
    (
        "region",
        "equals",
        "South Tyrol",
        ["südtirol", "sudtirol", "southtyrol", "south tyrol"],
    ),
    ("region", "equals", "Midwest", ["mid-west", "mid west", "midwest"]),
    ("region", "equals", "East", ["east", "eastern"]),
    ("continent", "contains", "North America", ["north"]),
    ("continent", "contains", "Europe", ["europe"]),
)


def build_standard_rules(spark: SparkSession) -> DataFrame:
    """Build a rule table from `STANDARD_RULES`."""
    rules = [
        (column, kind, pattern, name)
        for column, kind, name, patterns in STANDARD_RULES
        for pattern in patterns
    ]
    values = ", ".join(
        f"({rule_id}L, {', '.join(map(literal, rule))})"
        for rule_id, rule in enumerate(rules, 1)
    )
    return spark.sql(f"VALUES {values}").toDF(*NAME_RULES.columns)


class NameRules:
    """A rule table prepared for reuse across extracts."""

    def __init__(self, rules_df: DataFrame, max_inline: int = MAX_INLINE_RULES):
        self.table = rules_df
        first_rules = rules_df.take(max_inline + 1)
        self._inline = (
            sorted(first_rules, key=lambda rule: rule.rule_id)
            if len(first_rules) <= max_inline
            else None
        )

    def with_standard_names(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add `standard_<column>` for each normalized column: the first matching rule's canonical name, or null."""
        if self._inline is not None:
            return df.selectExpr(
                "*",
                *(
                    f"{self._first_match(column)} AS standard_{column}"
                    for column in columns
                ),
            )
        names_df = stack(
            df, [], "column_name", {column: {"spelling": column} for column in columns}
        ).distinct()
        matched_df = materialize(
            with_matching_rules(names_df, self.table).filter("size(rules) > 0")
        )

        def build_name_lookup(column: str) -> DataFrame:
            column_matches_df = matched_df.filter(col("column_name") == column)
            return column_matches_df.selectExpr(
                f"spelling AS {column}", f"rules[0].canonical AS standard_{column}"
            )

        return lookup_all(
            df, [(build_name_lookup(column), [column]) for column in columns], "left"
        )

    def _first_match(self, column: str) -> str:
        predicates = {"equals": "{} = {}", "contains": "contains({}, {})"}
        branches = (
            f"WHEN {predicates[rule.match_kind].format(column, literal(rule.pattern))} THEN {literal(rule.canonical)}"
            for rule in self._inline
            if rule.column_name == column and rule.match_kind in predicates
        )
        return f"CASE WHEN {column} = '' THEN string(NULL) {' '.join(branches)} END"


def with_matching_rules(names_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add `rules` to distinct (`column_name`, `spelling`) rows: all matching (rule_id, canonical), by precedence.

    To avoid a cross join, each name is split into n-grams with the lengths of the `contains` patterns, and the n-grams
    and the full name are equi-joined to the patterns. Each n-gram references its name by a digest, since carrying
    the full text with every n-gram would take space quadratic in its length.
    """
    join_keys = ["column_name", "_digest"]
    hashed_df = materialize(
        names_df.selectExpr("*", "unhex(sha2(spelling, 256)) AS _digest")
    )
    # The names are small until exploded into n-grams, so Spark would otherwise process them all in a single task.
    repartitioned_df = hashed_df.repartition(
        shuffle_partitions(names_df.sparkSession), *join_keys
    )
    pattern_lengths_df = (
        rules_df.filter("match_kind = 'contains'")
        .groupBy("column_name")
        .agg(collect_set(length("pattern")).alias("_lengths"))
    )
    ngrams = "flatten(transform(_lengths, n -> regexp_extract_all(spelling, '(?s)(?=(.{' || n || '})).')))"
    probes_df = (
        repartitioned_df.join(broadcast(pattern_lengths_df), "column_name", "left")
        .selectExpr(
            *join_keys,
            f"posexplode(array(nullif(spelling, '')) || nvl({ngrams}, array())) AS (_piece, pattern)",
        )
        .selectExpr(
            *join_keys, "if(_piece = 0, 'equals', 'contains') AS match_kind", "pattern"
        )
    )
    matches_df = (
        lookup(probes_df, rules_df, ["column_name", "match_kind", "pattern"])
        .groupBy(*join_keys)
        .agg(
            expr(
                "sort_array(collect_set(struct(rule_id, canonical)) FILTER (WHERE rule_id IS NOT NULL)) AS rules"
            )
        )
    )
    return hashed_df.join(matches_df, join_keys, "left").selectExpr(
        *names_df.columns, "nvl(rules, array()) AS rules"
    )
