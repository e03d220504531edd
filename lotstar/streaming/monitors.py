"""Streaming monitors for defect rates, low quality test scores and plant delivery outages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, window

from lotstar.operators.cleansing import (
    HAS_MISSING_KEY,
    MAX_SCORE,
    TEXT_FORMATS,
    clean_extract,
    cleaned_text,
    parsed,
)
from lotstar.operators.joins import lookup
from lotstar.operators.name_rules import NameRules
from lotstar.reports.facts import HAS_SCORE
from lotstar.schema import KEY_COLUMNS, MEASURES, Table
from lotstar.sources.warehouse import Load, Warehouse
from lotstar.streaming.sink import MicroBatchLoadJob, merge_into

# The extract columns that each monitor reads.
DEFECT_INPUT_COLUMNS = ("production_date", *KEY_COLUMNS, *MEASURES, "received_at")
ALERT_INPUT_COLUMNS = ("batch_number", "sku_code", "quality_test_score", "received_at")
OUTAGE_INPUT_COLUMNS = ("plant_name", "received_at")

_DEFECT_CONDITIONS = {
    "bad_date_rows": f"{parsed('production_date')} IS NULL",
    "missing_key_rows": HAS_MISSING_KEY,
    "negative_rows": " OR ".join(
        f"left(trim({measure}), 2) BETWEEN '-0' AND '-9'" for measure in MEASURES
    ),
}

DEFECT_WINDOWS = Table(
    "defect_windows",
    {
        "window_start": "timestamp_ntz",
        **dict.fromkeys(("row_count", *_DEFECT_CONDITIONS), "bigint"),
        "alert": "boolean",
    },
    primary_key=("window_start",),
)
QUALITY_ALERTS = Table(
    "quality_alerts",
    {
        "batch_number": "string",
        "sku_code": "string",
        "lowest_score": "decimal(10,4)",
        "lower_limit": "double",
        "first_received": "timestamp_ntz",
    },
    primary_key=("batch_number", "sku_code"),
    month_from="batch_number",
)
# A plant's first and last delivery in each period, and the row count of the first delivery.
DELIVERY_PERIODS = Table(
    "delivery_periods",
    {
        "plant_name": "string",
        "period": "bigint",
        "first_at": "timestamp_ntz",
        "first_rows": "bigint",
        "last_at": "timestamp_ntz",
    },
    primary_key=("plant_name", "period"),
)
OUTAGES = Table(
    "delivery_outages",
    {
        "plant_name": "string",
        "silent_from": "timestamp_ntz",
        "resumed_at": "timestamp_ntz",
        "backlog_rows": "bigint",
    },
    primary_key=("plant_name", "silent_from"),
)


def monitor_defects(
    raw_df: DataFrame, warehouse: Warehouse, alert_threshold: float = 0.1
) -> MicroBatchLoadJob:
    """Count defects in 24-hour windows sliding every 6 hours, and alert if any defect rate exceeds `alert_threshold`.

    Rows are partially aggregated before the shuffle, and the state is only four small rows per day. It is therefore
    retained indefinitely, late rows are never dropped, and two state store partitions suffice regardless of the
    session's shuffle partition count.
    """
    defect_counts = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in _DEFECT_CONDITIONS.items()
    )
    alert_condition = (
        f"greatest({', '.join(_DEFECT_CONDITIONS)}) > {alert_threshold}BD * row_count"
    )
    windows_df = (
        raw_df.groupBy(window("received_at", "24 hours", "6 hours"))
        .agg(count("*").alias("row_count"), *defect_counts)
        .selectExpr("window.start AS window_start", "*", f"{alert_condition} AS alert")
    )

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        load.replace(DEFECT_WINDOWS, batch_df)

    shuffle_conf = {"spark.sql.shuffle.partitions": "2"}
    return MicroBatchLoadJob(
        "monitor_defects",
        windows_df,
        warehouse,
        write_batch,
        output_mode="complete",
        settings=shuffle_conf,
    )


def compute_score_limits(
    facts: DataFrame, products: DataFrame, sigmas: float = 3
) -> DataFrame:
    """Return the `lower_limit` of each `sku_code`: `sigmas` standard deviations below its mean score.

    SKUs with fewer than two scored facts are excluded.
    """
    limit_expr = (
        f"avg(double(quality_test_score)) - {sigmas} * stddev_samp(quality_test_score)"
    )
    # Floating-point error could put the mean of identical scores slightly above them, triggering an alert for each.
    has_zero_variance = (
        "count(*) > 1 AND min(quality_test_score) = max(quality_test_score)"
    )
    return (
        lookup(facts.filter(HAS_SCORE), products, ["product_id"])
        .groupBy("sku_code")
        .agg(
            expr(
                f"if({has_zero_variance}, double(min(quality_test_score)), {limit_expr}) AS lower_limit"
            )
        )
        .dropna()
    )


def alert_on_low_scores(
    raw_df: DataFrame, warehouse: Warehouse, limits: DataFrame
) -> MicroBatchLoadJob:
    """Upsert one alert for each production batch and product with a score below the product's lower limit."""

    def aggregate_alerts(alerts: DataFrame) -> DataFrame:
        min_exprs = (
            F.min(column).alias(column) for column in QUALITY_ALERTS.attributes
        )
        return alerts.groupBy(*QUALITY_ALERTS.primary_key).agg(*min_exprs)

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        alerts = lookup(batch_df, limits, ["sku_code"]).filter(
            "lowest_score < lower_limit"
        )
        merge_into(load, QUALITY_ALERTS, alerts, aggregate_alerts)

    scores = raw_df.selectExpr(
        f"{cleaned_text('batch_number')} AS batch_number",
        "upper(trim(sku_code)) AS sku_code",
        f"{parsed('quality_test_score')} AS lowest_score",
        "received_at AS first_received",
    ).filter(f"lowest_score > 0 AND lowest_score <= {MAX_SCORE}")
    return MicroBatchLoadJob("alert_on_low_scores", scores, warehouse, write_batch)


def detect_outages(
    raw_df: DataFrame,
    warehouse: Warehouse,
    rules: NameRules,
    plants: DataFrame,
    hours: int = 48,
) -> MicroBatchLoadJob:
    """Maintain the table of outages: gaps longer than `hours` between consecutive deliveries from a known plant.

    Deliveries are bucketed into periods of `hours`. An outage cannot fit within one period, so only the first and last
    delivery of each are stored. An out-of-order row updates its period, which can split or remove an outage.
    """
    known_plants = plants.select("plant_name").filter(
        col("plant_name") != TEXT_FORMATS["plant_name"].default
    )

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        deliveries = lookup(
            clean_extract(batch_df, rules), known_plants, ["plant_name"], "left_semi"
        ).selectExpr(
            "plant_name",
            f"(received_at - TIMESTAMP_NTZ '0001-01-01') div INTERVAL {hours} HOURS AS period",
            "received_at AS first_at",
            "1L AS first_rows",
            "received_at AS last_at",
        )
        merge_into(load, DELIVERY_PERIODS, deliveries, _aggregate_by_period)
        gaps = load.read(DELIVERY_PERIODS).selectExpr(
            "plant_name",
            "lag(last_at) OVER (PARTITION BY plant_name ORDER BY period) AS silent_from",
            "first_at AS resumed_at",
            "first_rows AS backlog_rows",
        )
        load.replace(
            OUTAGES, gaps.filter(f"resumed_at > silent_from + INTERVAL {hours} HOURS")
        )

    return MicroBatchLoadJob(
        "detect_outages", raw_df.select(*OUTAGE_INPUT_COLUMNS), warehouse, write_batch
    )


def _aggregate_by_period(deliveries: DataFrame) -> DataFrame:
    max_last_at = F.max("last_at").alias("last_at")
    return (
        deliveries.groupBy(*DELIVERY_PERIODS.primary_key, "first_at")
        .agg(F.sum("first_rows").alias("first_rows"), max_last_at)
        .groupBy(*DELIVERY_PERIODS.primary_key)
        .agg(
            F.min("first_at").alias("first_at"),
            min_by("first_rows", "first_at").alias("first_rows"),
            max_last_at,
        )
    )
