"""Statistical process control on test scores."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from math import isqrt, sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc, var_pop

from lotstar.operators.reshape import sum_columns
from lotstar.reports.facts import HAS_SCORE, join_known_dates

# Scores have four decimal places. Scaling them to integers keeps sums and comparisons exact.
SCORE_SCALE = 10_000
_SCALED_SCORE = f"bigint(quality_test_score * {SCORE_SCALE})"


def weekly_control_chart(
    facts: DataFrame, dates: DataFrame, sigmas: float = 3
) -> DataFrame:
    """Compare each plant's weekly mean score with control limits computed from its full history.

    The plant's variance is derived from the weekly means and variances, so the facts are scanned only once.
    """
    plant_window = "OVER (PARTITION BY plant_id)"
    sum_of_squares = "facts * (variance + pow(mean_quality - centre, 2))"
    stddev = f"sqrt(try_divide(sum({sum_of_squares}) {plant_window}, sum(facts) {plant_window} - 1))"
    signal = """CASE
        WHEN mean_quality < lower_limit THEN 'low'
        WHEN mean_quality > upper_limit THEN 'high'
        ELSE 'none' END"""
    return (
        join_known_dates(facts.where(HAS_SCORE), dates)
        .groupBy("plant_id", trunc("full_date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("facts"),
            expr(f"sum({_SCALED_SCORE}) AS ticks"),
            var_pop("quality_test_score").alias("variance"),
        )
        .selectExpr(
            "*",
            f"ticks / facts / {SCORE_SCALE} AS mean_quality",
            f"sum(ticks) {plant_window} / sum(facts) {plant_window} / {SCORE_SCALE} AS centre",
        )
        .selectExpr(
            "* EXCEPT (ticks, variance)", f"{sigmas} * {stddev} / sqrt(facts) AS margin"
        )
        .selectExpr(
            "* EXCEPT (margin)",
            "centre - margin AS lower_limit",
            "centre + margin AS upper_limit",
        )
        .selectExpr("*", f"{signal} AS signal")
    )


def low_score_streaks(
    facts: DataFrame, dates: DataFrame, threshold: float = 82, min_days: int = 3
) -> DataFrame:
    """Find each plant's streaks of production days averaging below `threshold`. Idle days do not break a streak."""
    return (
        _daily_scores(facts, dates)
        .selectExpr("*", f"ticks < {threshold}BD * {SCORE_SCALE} * facts AS low")
        .selectExpr(
            "*",
            "count_if(NOT low) OVER (PARTITION BY plant_id ORDER BY full_date) AS streak",
        )
        .where("low")
        .groupBy("plant_id", "streak")
        .agg(
            F.min("full_date").alias("first_day"),
            F.max("full_date").alias("last_day"),
            F.count("*").alias("days"),
            *sum_columns("facts", "units_rejected"),
        )
        .where(f"days >= {min_days}")
        .drop("streak")
    )


def daily_cusum(
    facts: DataFrame, dates: DataFrame, slack: float = 1, threshold: float = 12
) -> DataFrame:
    """Compute the CUSUM of each plant's daily score shortfall beyond `slack`, resetting after every alarm.

    The reset makes each value depend on the previous one, which a window frame cannot express. Each plant's daily
    means (at most one row per calendar day) are therefore processed sequentially with `applyInPandas`.
    """
    scaled_slack = round(slack * SCORE_SCALE)
    scaled_threshold = round(threshold * SCORE_SCALE)

    def compute_cusum(daily_scores: pd.DataFrame) -> pd.DataFrame:
        daily_scores = daily_scores.sort_values("day")
        shortfalls = (
            daily_scores["target"] - daily_scores["day_score"] - scaled_slack
        ).tolist()
        cusums = accumulate(
            shortfalls,
            lambda acc, x: max(0, x + (acc if acc <= scaled_threshold else 0)),
            initial=0,
        )
        return daily_scores.assign(cusum=list(cusums)[1:])

    def rounded_mean(total: str, count: str) -> str:
        return f"(2 * {total} + {count}) div (2 * {count})"

    def unscale_score(column: str, precision: int) -> str:
        return (
            f"cast({column} / {SCORE_SCALE}BD AS decimal({precision}, 4)) AS {column}"
        )

    plant_window = "OVER (PARTITION BY plant_id)"
    return (
        _daily_scores(facts, dates)
        .selectExpr(
            "plant_id",
            "unix_date(full_date) AS day",
            f"{rounded_mean('ticks', 'facts')} AS day_score",
            f"{rounded_mean(f'sum(ticks) {plant_window}', f'sum(facts) {plant_window}')} AS target",
        )
        .groupBy("plant_id")
        .applyInPandas(
            compute_cusum,
            "plant_id bigint, day int, day_score bigint, target bigint, cusum bigint",
        )
        .selectExpr(
            "plant_id",
            "date_from_unix_date(day) AS full_date",
            unscale_score("day_score", 10),
            unscale_score("target", 10),
            unscale_score("cusum", 18),
            f"cusum > {scaled_threshold} AS alarm",
        )
    )


def trimmed_control_limits(facts: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute each product's control limits by iterative sigma clipping, until no out-of-control score remains.

    The facts are scanned once to build a score histogram per product, and all iterations run on that histogram. Its
    size is bounded by the score scale (a million values from 0 to 100) regardless of the number of facts. Integer
    arithmetic keeps comparisons exact, so a score exactly on a limit is retained.
    """

    def sigma_clip(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("ticks")
        scores = histogram["ticks"].tolist()
        counts = histogram["facts"].tolist()
        prefix_sums = [
            list(
                accumulate(
                    (count * score**power for score, count in zip(scores, counts)),
                    initial=0,
                )
            )
            for power in range(3)
        ]
        start, end, iterations = 0, len(scores), 0
        while True:
            inlier_count, total, sum_of_squares = (
                moment[end] - moment[start] for moment in prefix_sums
            )
            variance_numerator = inlier_count * sum_of_squares - total**2
            scaled_margin = isqrt(sigmas**2 * variance_numerator)
            inlier_range = (
                bisect_left(
                    scores, total - scaled_margin, start, end, key=inlier_count.__mul__
                ),
                bisect_right(
                    scores, total + scaled_margin, start, end, key=inlier_count.__mul__
                ),
            )
            if inlier_range == (start, end):
                break
            (start, end), iterations = inlier_range, iterations + 1
        product_id = histogram["product_id"].iloc[0]
        return pd.DataFrame(
            [
                (
                    product_id,
                    sum(counts),
                    inlier_count,
                    iterations,
                    total / inlier_count,
                    sigmas * sqrt(variance_numerator) / inlier_count,
                )
            ]
        )

    return (
        facts.where(HAS_SCORE)
        .groupBy("product_id", expr(f"{_SCALED_SCORE} AS ticks"))
        .agg(F.count("*").alias("facts"))
        .groupBy("product_id")
        .applyInPandas(
            sigma_clip,
            "product_id bigint, facts bigint, kept bigint, rounds int, mean double, margin double",
        )
        .selectExpr(
            "* EXCEPT (mean, margin)",
            f"mean / {SCORE_SCALE} AS centre",
            f"(mean - margin) / {SCORE_SCALE} AS lower_limit",
            f"(mean + margin) / {SCORE_SCALE} AS upper_limit",
        )
    )


def _daily_scores(facts: DataFrame, dates: DataFrame) -> DataFrame:
    return (
        join_known_dates(facts.where(HAS_SCORE), dates)
        .groupBy("plant_id", "full_date")
        .agg(
            F.count("*").alias("facts"),
            expr(f"sum({_SCALED_SCORE}) AS ticks"),
            *sum_columns("units_rejected"),
        )
    )
