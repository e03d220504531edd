"""Boundary tests for report rules, with hand-calculated expected values."""

from datetime import date, timedelta
from decimal import Decimal

from lotstar.reports import control_charts
from lotstar.schema import DATES, FACTS, PRODUCTS
from tests.rows import date_id, date_row, fact_row
from tests.support import create_df, collect_sorted_tuples

DAYS = [date(2024, 1, 1) + timedelta(3 * step) for step in range(10)]


def build_daily_score_tables(spark, *scores_by_day):
    """Build the fact and date DataFrames for one plant that produces every third day."""
    facts = [
        fact_row(number, date_id=date_id(day), quality_test_score=score)
        for day, scores in zip(DAYS, scores_by_day)
        for number, score in enumerate(scores)
    ]
    return create_df(spark, FACTS, facts), create_df(spark, DATES, map(date_row, DAYS))


def test_cusum_resets_after_alarm_but_not_at_threshold(spark):
    chart_df = control_charts.daily_cusum(
        *build_daily_score_tables(spark, [73], [73], [78], [77], [99])
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(chart_df.select("full_date", "cusum", "alarm"))
    ] == [
        (6, False),
        (12, False),
        (13, True),
        (2, False),
        (0, False),
    ]


def test_daily_mean_rounds_half_away_from_zero(spark):
    chart_df = control_charts.daily_cusum(
        *build_daily_score_tables(spark, [80, 80.0001])
    )
    assert collect_sorted_tuples(chart_df.select("day_score")) == [
        (Decimal("80.0001"),)
    ]


def test_streak_ends_when_mean_equals_limit_but_not_on_unscored_day(spark):
    streaks_df = control_charts.low_score_streaks(
        *build_daily_score_tables(
            spark, [70], [70], [81.9, 82.1], [70], [0], [70], [81.9999]
        )
    )
    assert collect_sorted_tuples(
        streaks_df.select("first_day", "last_day", "days")
    ) == [(DAYS[3], DAYS[6], 3)]


def test_trimming_repeats_until_no_outliers_remain_and_keeps_score_at_limit(spark):
    scores = {1: [80.1] * 9 + [80.7], 2: [80] * 30 + [79, 70, 5]}
    rows = [
        fact_row(number, product_id=product_id, quality_test_score=score)
        for product_id in scores
        for number, score in enumerate(scores[product_id])
    ]
    limits_df = control_charts.trimmed_control_limits(create_df(spark, FACTS, rows))
    assert collect_sorted_tuples(limits_df.select("product_id", "kept", "rounds")) == [
        (1, 10, 0),
        (2, 30, 3),
    ]
