"""Production reports joined to a date spine, so that days without production are included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, trunc

from lotstar.functions.dates import season_factor, trend
from lotstar.operators.dimensions import join_dimensions
from lotstar.operators.reshape import sum_columns
from lotstar.reports.facts import filter_known_dates
from lotstar.schema import BATCHES, DATES


def daily_calendar(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return production, trend and season factor for every day between the first and last known date."""
    date_spine = _get_date_range(dates).selectExpr(
        "*", "posexplode(sequence(first_day, last_day)) AS (day_index, full_date)"
    )
    totals = facts.groupBy("date_id").agg(
        count("*").alias("facts"), *sum_columns("units_produced")
    )
    daily_totals = (
        dates.join(totals, "date_id", "left")
        .groupBy("full_date")
        .agg(*sum_columns("facts", "units_produced"))
    )
    return date_spine.join(
        daily_totals.selectExpr("*", "true AS in_dimension"), "full_date", "left"
    ).selectExpr(
        "full_date",
        "day_index",
        f"{trend('full_date', 'first_day', 'last_day')} AS trend",
        f"{season_factor('full_date')} AS season_factor",
        "nvl(in_dimension, false) AS in_dimension",
        "nvl(facts, 0) AS facts",
        "nvl(units_produced, 0) AS units_produced",
    )


def shift_coverage(
    facts: DataFrame,
    dates: DataFrame,
    plants: DataFrame,
    batches: DataFrame,
    shifts: Sequence[str] = ("A", "B"),
) -> DataFrame:
    """Count expected shifts, shifts with data, and idle days per plant and month."""
    shift_batches = batches.select("batch_id", "shift").filter(
        col("shift").isin(*shifts)
    )
    filled_slots = (
        join_dimensions(
            facts.select("batch_id", "plant_id", "date_id"),
            {DATES: dates, BATCHES: shift_batches},
        )
        .select("plant_id", "full_date", "shift")
        .distinct()
        .groupBy("plant_id", trunc("full_date", "month").alias("month"))
        .agg(collect_list("full_date").alias("slot_days"))
    )
    months = "sequence(trunc(span.first_day, 'month'), span.last_day, INTERVAL 1 MONTH)"
    plant_months = (
        plants.select(
            "plant_id",
            _get_date_range(dates).selectExpr("struct(*)").scalar().alias("span"),
        )
        .selectExpr("*", f"explode({months}) AS month")
        .selectExpr(
            "*",
            "sequence(greatest(month, span.first_day), least(last_day(month), span.last_day)) AS days",
        )
    )
    return (
        plant_months.join(filled_slots, ["plant_id", "month"], "left")
        .selectExpr(
            "*",
            "filter(nvl(slot_days, array()), day -> array_contains(days, day)) AS slots",
        )
        .selectExpr(
            "plant_id",
            "month",
            f"size(days) * {len(shifts)}L AS expected_slots",
            "bigint(size(slots)) AS filled_slots",
            "bigint(size(array_except(days, slots))) AS idle_days",
            "array_min(array_except(days, slots)) AS first_idle_day",
        )
    )


def _get_date_range(dates: DataFrame) -> DataFrame:
    return filter_known_dates(dates).selectExpr(
        "min(full_date) AS first_day", "max(full_date) AS last_day"
    )
