"""Profile a raw extract for data quality issues and report how cleaning handles them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lotstar.functions.dates import parse_date
from lotstar.functions.text import is_blank, literal
from lotstar.operators.cleansing import (
    UPPER_BOUNDS,
    TYPED_COLUMNS,
    clamp_measure,
    clean_extract,
    is_out_of_range,
    is_well_formed,
    parsed,
)
from lotstar.operators.name_rules import NameRules
from lotstar.operators.reshape import aggregate_and_stack, stack, union_all
from lotstar.operators.sizing import repartition_small_input
from lotstar.schema import (
    EXTRACT_COLUMNS,
    KEY_COLUMNS,
    MEASURES,
    STAGED_CLEAN,
    TEXT_COLUMNS,
)

_SKETCH_SHARDS = 1000


def preview_extract(raw: DataFrame, num_rows: int = 3) -> DataFrame:
    """Return the earliest received rows, with the extract's row count in `total_rows`."""
    preview = raw.orderBy("received_at", *EXTRACT_COLUMNS).limit(num_rows)
    return preview.withColumn("total_rows", raw.agg(count("*")).scalar())


def profile_columns(raw: DataFrame) -> DataFrame:
    """Count null, blank and padded values per column, plus distinct values before and after trimming and lowercasing.

    The table is scanned once, and each distinct value is evaluated once regardless of its frequency.
    """
    metrics = (
        "nvl(sum(row_count), 0) AS total_rows",
        "nvl(sum(if(value IS NULL, row_count, 0)), 0) AS null_rows",
        "sum(if(trim(value) = '', row_count, 0)) AS blank_rows",
        "sum(if(trim(value) NOT IN ('', value), row_count, 0)) AS padded_rows",
        "count(value) AS distinct_values",
        "count(DISTINCT nullif(lower(trim(value)), '')) AS distinct_folded",
        "max(length(value)) AS max_length",
    )
    value_counts = _pad_with_null_rows(
        _count_values(raw, EXTRACT_COLUMNS), EXTRACT_COLUMNS
    )
    return value_counts.groupBy("column_name").agg(*map(expr, metrics))


def summarize_measure_repairs(raw: DataFrame) -> DataFrame:
    """Count rows and sum cleaned values by measure and cleaning outcome."""

    def classify_outcome(measure: str) -> str:
        return f"""CASE
            WHEN {measure} IS NULL THEN {measure}_fault
            WHEN {measure} < 0 THEN 'negative'
            WHEN {measure} > {UPPER_BOUNDS.get(measure, "NULL")} THEN 'capped'
            ELSE 'kept' END"""

    def classify_parse_error(measure: str) -> str:
        error_type = f"if({is_well_formed(measure)}, 'overflow', 'malformed')"
        return f"if({is_blank(measure)}, 'missing', {error_type}) AS {measure}_fault"

    parsed_measures = repartition_small_input(raw.select(*MEASURES)).selectExpr(
        *map(classify_parse_error, MEASURES),
        *(f"{parsed(measure)} AS {measure}" for measure in MEASURES),
    )
    entries = {
        measure: {
            "outcome": classify_outcome(measure),
            "cleaned": clamp_measure(measure),
        }
        for measure in MEASURES
    }
    return (
        stack(parsed_measures, [], "measure", entries)
        .groupBy("measure", "outcome")
        .agg(
            count("*").alias("row_count"),
            F.sum("cleaned").cast("decimal(38,6)").alias("cleaned_total"),
        )
    )


def find_unparseable_values(raw: DataFrame) -> DataFrame:
    """The well-formed but impossible dates and numbers on which a strict load would stop."""
    entries = {
        column: {"value": f"if({is_out_of_range(column)}, trim({column}), NULL)"}
        for column in TYPED_COLUMNS
    }
    return (
        stack(
            repartition_small_input(raw.select(*TYPED_COLUMNS, "received_at")),
            ["received_at"],
            "column_name",
            entries,
        )
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(
            count("*").alias("row_count"), F.min("received_at").alias("first_received")
        )
    )


def summarize_text_repairs(raw: DataFrame, rules: NameRules) -> DataFrame:
    """Count rows and distinct values by text column and the most significant change made by cleaning."""
    outcome_expr = f"""CASE
        WHEN {is_blank("value")} THEN 'defaulted'
        WHEN cleaned = value THEN 'kept'
        WHEN cleaned = trim(value) THEN 'trimmed'
        WHEN upper(cleaned) = upper(trim(value)) THEN 'recased'
        ELSE 'renamed' END"""
    return (
        _count_cleaned_text_values(raw, rules)
        .groupBy("column_name", expr(f"{outcome_expr} AS outcome"))
        .agg(
            F.sum("row_count").alias("row_count"),
            count("value").alias("distinct_values"),
        )
    )


def text_lengths(raw: DataFrame, rules: NameRules) -> DataFrame:
    """Count cleaned values that exceed the star schema's length limit for each text column."""
    limits = ", ".join(
        f"{literal(column)}, {limit}"
        for column, limit in STAGED_CLEAN.max_lengths.items()
    )
    return (
        _pad_with_null_rows(_count_cleaned_text_values(raw, rules), TEXT_COLUMNS)
        .selectExpr(
            "*",
            f"map({limits})[column_name] AS max_allowed",
            "length(cleaned) > max_allowed AS too_long",
        )
        .groupBy("column_name", "max_allowed")
        .agg(
            expr("sum(if(too_long, row_count, 0)) AS too_long_rows"),
            expr("count(DISTINCT if(too_long, cleaned, NULL)) AS too_long_values"),
            expr("max(length(cleaned)) AS max_length"),
        )
    )


def summarize_arrival_lag(raw: DataFrame) -> DataFrame:
    """Summarize the lag in days from production to arrival by production month, with exact percentiles.

    Lags are whole days, so each month is pre-aggregated to one count per lag before sorting.
    """
    lag_counts = (
        raw.groupBy("production_date", expr("date(received_at) AS received_on"))
        .agg(count("*").alias("row_count"))
        .selectExpr("*", f"{parse_date('production_date')} AS made_on")
        .groupBy(
            expr("trunc(made_on, 'month') AS month"),
            expr("datediff(received_on, made_on) AS lag"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            expr(
                "sum(if(received_on > last_day(made_on), row_count, 0)) AS next_month_rows"
            ),
        )
    )
    return (
        lag_counts.selectExpr(
            "*",
            "sum(row_count) OVER (PARTITION BY month ORDER BY lag) AS arrived",
            "sum(row_count) OVER (PARTITION BY month) AS total",
        )
        .filter("lag IS NOT NULL")
        .groupBy("month")
        .agg(
            F.sum("row_count").alias("row_count"),
            expr("sum(if(lag > 1, row_count, 0)) AS late_rows"),
            F.sum("next_month_rows").alias("next_month_rows"),
            expr("min(lag) FILTER (WHERE 100 * arrived >= 50 * total) AS median_lag"),
            expr("min(lag) FILTER (WHERE 100 * arrived >= 99 * total) AS p99_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def find_heavy_hitters(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every key value that occurs in at least `min_share` of the rows, and none below half that share.

    Frequent-items sketches are built in a single pass, so shuffle size does not grow with cardinality. They are
    merged in two stages so that no task receives a sketch from every input split. A sketch with m counters has a
    maximum error of 3.5 / m of the row count, which here is less than a tenth of `min_share`.
    """
    top_k = round(2 / min_share)
    entries = {
        column: {
            "sketch": f"approx_top_k_accumulate(nvl(upper(trim({column})), ''), {20 * top_k})",
            "seen": "count(*)",
        }
        for column in KEY_COLUMNS
    }
    shards = raw.selectExpr(
        *KEY_COLUMNS, f"pmod(spark_partition_id(), {_SKETCH_SHARDS}) AS shard"
    )
    return (
        aggregate_and_stack(shards, ["shard"], "column_name", entries)
        .groupBy("column_name")
        .agg(
            expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k}) AS top"
            ),
            F.sum("seen").alias("total_rows"),
        )
        .selectExpr(
            "column_name", "inline(top) AS (value, estimated_rows)", "total_rows"
        )
        .filter(f"estimated_rows >= {0.75 * min_share}D * total_rows")
    )


def _count_values(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = stack(
        repartition_small_input(raw.select(*columns)),
        [],
        "column_name",
        {column: {"value": column} for column in columns},
    )
    return values.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def _count_cleaned_text_values(raw: DataFrame, rules: NameRules) -> DataFrame:
    """Return value counts per text column with the `cleaned` value, cleaning each distinct value only once."""
    pivot_exprs = (
        f"if(column_name = {literal(column)}, value, NULL) AS {column}"
        for column in TEXT_COLUMNS
    )
    cleaned = clean_extract(
        _count_values(raw, TEXT_COLUMNS).selectExpr("*", *pivot_exprs), rules
    )
    when_clauses = " ".join(
        f"WHEN {literal(column)} THEN {column}" for column in TEXT_COLUMNS
    )
    return cleaned.selectExpr(
        "column_name",
        "value",
        f"CASE column_name {when_clauses} END AS cleaned",
        "row_count",
    )


def _pad_with_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an otherwise null row per `column_name` so every column is reported even for an empty extract."""
    padding = df.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(literal, columns))})) AS column_name"
    )
    return union_all([df, padding])
