"""Forecast each plant's monthly energy use one year ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lotstar.reports.facts import join_known_dates
from lotstar.sources.scratch import materialize

# Exponential decay over the full history: each year gets this fraction of the following year's weight.
_YEARLY_DECAY = 0.8
# Number of facts in a calendar month at which a plant's own seasonality has the same weight as the company's.
_SEASONALITY_PRIOR_WEIGHT = 400


def forecast_energy(
    facts: DataFrame, dates: DataFrame, year: int | None = None
) -> DataFrame:
    """Forecast each month of `year` from all earlier years, alongside the actual and prior-year use.

    `year` defaults to the latest year with facts, which makes this a backtest. A forecast is the plant's level times
    company-wide seasonality and growth, blended with the plant's own seasonality according to its sample size.
    """
    monthly_totals = materialize(
        join_known_dates(facts, dates)
        .groupBy("plant_id", "year", "month")
        .agg(count("*").alias("facts"), F.sum("energy_kwh").alias("kwh"))
    )
    if year is None:
        year = monthly_totals.selectExpr("nvl(max(year), 0)").first()[0]
    spine = _build_month_spine(monthly_totals, year)
    growth = _median_yoy_growth(spine.filter("is_history"))

    # The level is sum(used) / sum(expected), where `expected` is a past year's growth-adjusted fraction of that level.
    # The decay makes both terms shrink with age, so they cannot overflow even if a date is off by centuries.
    decay = _YEARLY_DECAY * min(growth, 1)
    used = f"if(is_history, greatest(double(kwh), 0) * pow({decay}D, {year} - year), 0) AS used"
    expected = f"if(is_history, pow({decay / growth}D, {year} - year), 0) AS expected"
    plant_window = "OVER (PARTITION BY plant_id)"
    month_window = "OVER (PARTITION BY month)"
    sample_size = "sum(if(is_history, facts, 0))"
    plant_weight = f"{sample_size} / ({sample_size} + {_SEASONALITY_PRIOR_WEIGHT})"
    plant_estimate = "nvl(try_divide(sum(used), sum(expected)), 0)"
    return (
        spine.selectExpr("*", used, expected)
        .selectExpr(
            "*",
            f"expected * try_divide(sum(used) {plant_window}, sum(expected) {plant_window}) AS flat",
        )
        .selectExpr(
            "*",
            f"nvl(try_divide(sum(used) {month_window}, sum(flat) {month_window}), 1) AS pattern",
        )
        .selectExpr(
            "*",
            f"pattern * try_divide(sum(used) {plant_window}, sum(expected * pattern) {plant_window}) AS pooled",
        )
        .groupBy("plant_id", "month")
        .agg(
            F.max("year").alias("year"),
            expr(f"max(kwh) FILTER (WHERE year = {year}) AS actual_kwh"),
            expr(f"max(kwh) FILTER (WHERE year = {year - 1}) AS last_year_kwh"),
            expr(
                f"{plant_weight} * {plant_estimate} + (1 - {plant_weight}) * nvl(max(pooled), 0) AS forecast_kwh"
            ),
        )
    )


def _build_month_spine(monthly_totals: DataFrame, year: int) -> DataFrame:
    """Build a month spine covering each plant's active years before `year`, extended from the last one through `year`.

    Idle months count as 0, except before a plant opens, or reopens after a full year without facts.
    """
    latest_year = "max(year) OVER (PARTITION BY plant_id)"
    is_open = "count(facts) OVER (PARTITION BY plant_id ORDER BY year * 12 + month RANGE 12 PRECEDING) > 0"
    is_closed = "count(if(year < {}, facts, NULL)) OVER (PARTITION BY plant_id ORDER BY year DESC, month DESC) = 0"
    return (
        monthly_totals.filter(f"year < {year}")
        .select("plant_id", "year")
        .distinct()
        .selectExpr(
            "plant_id",
            "year AS first_year",
            f"if(year = {latest_year}, {year}, year) AS last_year",
        )
        .selectExpr("plant_id", "explode(sequence(first_year, last_year)) AS year")
        .selectExpr("*", "explode(sequence(1, 12)) AS month")
        .join(monthly_totals, ["plant_id", "year", "month"], "left")
        .selectExpr(
            "*",
            f"({is_open} OR {is_closed.format(year)}) AND year < {year} AS is_history",
        )
        .fillna(0, ["facts", "kwh"])
    )


def _median_yoy_growth(history: DataFrame) -> float:
    """Return year-over-year growth on matching months, as a median across plants and years to be robust to outliers."""
    prior_year_kwh = "sum(kwh) OVER (PARTITION BY plant_id, month ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    paired = history.selectExpr(
        "plant_id", "year", "kwh", f"{prior_year_kwh} AS before"
    ).filter("before IS NOT NULL")
    yearly_totals = paired.groupBy("plant_id", "year").agg(
        F.sum("kwh").alias("kwh"), F.sum("before").alias("before")
    )
    return (
        yearly_totals.filter("kwh > 0 AND before > 0")
        .selectExpr("exp(nvl(median(ln(kwh) - ln(before)), 0))")
        .first()[0]
    )
