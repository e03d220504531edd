"""Shared filters and rate expressions. Cleaning stores missing readings as 0, so many reports exclude zeros."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotstar.functions.dates import UNKNOWN_DATE
from lotstar.functions.numbers import per_unit, ratio
from lotstar.operators.joins import lookup
from lotstar.operators.reshape import stack
from lotstar.schema import RESOURCES

HAS_PRODUCTION = "units_produced > 0"
HAS_SCORE = "quality_test_score > 0"
REJECT_RATE = ratio("units_rejected", "units_produced")


def per_1000(resource: str) -> str:
    return ratio(resource, "units_produced", per=1000)


def filter_known_dates(dates: DataFrame) -> DataFrame:
    """Return the date dimension without the unknown member used for unparseable dates."""
    return dates.filter(f"full_date != {UNKNOWN_DATE}")


def join_known_dates(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Join facts to the date dimension, dropping those with an unknown production date."""
    return lookup(facts, filter_known_dates(dates), ["date_id"])


def unpivot_intensities(facts: DataFrame, *keep: str) -> DataFrame:
    """Unpivot to one row per fact and measured `resource`, with its use per unit as `value`."""
    intensity_exprs = {
        resource: {"value": per_unit(resource)} for resource in RESOURCES
    }
    return stack(
        facts.filter(HAS_PRODUCTION), keep, "resource", intensity_exprs
    ).filter("value > 0")
