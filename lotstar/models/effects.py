"""Estimate each plant's energy efficiency, controlling for product mix."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotstar.operators.reshape import sum_columns
from lotstar.reports.facts import HAS_PRODUCTION
from lotstar.sources.scratch import materialize

# The fit has converged when every plant's fitted total is within this relative tolerance of its actual total.
_TOLERANCE = 1e-11
_ANDERSON_HISTORY_SIZE = 50
# Maximum change to any log factor from one extrapolation.
_MAX_STEP_SIZE = 1.0
# Relative tolerance within which log-likelihoods are treated as equal.
_ROUNDING_TOLERANCE = 1e-13


class _SolverState(NamedTuple):
    """Log plant factors, their residuals, and the Poisson log-likelihood that the solution maximises."""

    point: np.ndarray
    correction: np.ndarray
    likelihood: float


def fit_plant_product_effects(facts: DataFrame) -> DataFrame:
    """Fit energy as units x plant factor x product factor, matching the actual total of every plant and product.

    This is iterative proportional fitting on the plant and product totals. The model's only free coefficients are
    the plant factors: each iteration is one Spark job that derives the product factors from them and sums per plant.
    """
    pair_totals = materialize(
        facts.filter(f"{HAS_PRODUCTION} AND energy_kwh > 0")
        .groupBy("plant_id", "product_id")
        .agg(*sum_columns("units_produced", "energy_kwh"))
    )
    plant_ids = pa.array(
        pair_totals.selectExpr("sort_array(collect_set(plant_id))").first()[0],
        pa.int64(),
    )
    product_window = "OVER (PARTITION BY product_id)"
    product_factor = f"double(sum(energy_kwh) {product_window}) / sum(units_produced * plant_factor) {product_window}"

    def predict(log_factors: np.ndarray) -> DataFrame:
        plants = pa.table({"plant_id": plant_ids, "plant_factor": np.exp(log_factors)})
        return (
            pair_totals.join(facts.sparkSession.createDataFrame(plants), "plant_id")
            .selectExpr("*", f"{product_factor} AS product_factor")
            .selectExpr(
                "*", "units_produced * plant_factor * product_factor AS fitted_kwh"
            )
        )

    def evaluate(log_factors: np.ndarray) -> _SolverState:
        per_plant = predict(log_factors).groupBy("plant_id")
        totals = per_plant.agg(
            expr("ln(double(sum(energy_kwh)) / sum(fitted_kwh)) AS shortfall"),
            expr("sum(energy_kwh * ln(fitted_kwh)) AS likelihood"),
        )
        plants = sorted(totals.collect())
        residuals = np.array([plant.shortfall for plant in plants])
        return _SolverState(
            log_factors, residuals, sum(plant.likelihood for plant in plants)
        )

    solution = _solve_fixed_point(evaluate, np.zeros(len(plant_ids)))
    return predict(solution).select(
        *pair_totals.columns, "fitted_kwh", "plant_factor", "product_factor"
    )


def _solve_fixed_point(
    evaluate: Callable[[np.ndarray], _SolverState], initial_point: np.ndarray
) -> np.ndarray:
    """Run fixed-point iteration with Anderson acceleration until the factors converge.

    Unaccelerated iteration always converges, but takes thousands of jobs when plants share few products. Each step
    therefore extrapolates from recent iterates, and falls back to the unaccelerated update if the likelihood decreases.
    """
    history = deque([evaluate(initial_point)], _ANDERSON_HISTORY_SIZE)
    while np.abs((current := history[-1]).correction).max(initial=0) > _TOLERANCE:
        point_deltas = np.array([state.point for state in history]) - current.point
        residual_deltas = (
            np.array([state.correction for state in history]) - current.correction
        )
        extrapolation = -np.linalg.lstsq(residual_deltas.T, current.correction)[0] @ (
            point_deltas + residual_deltas
        )
        unaccelerated = current.point + current.correction
        history.append(
            evaluate(
                unaccelerated
                + extrapolation / max(1, np.abs(extrapolation).max() / _MAX_STEP_SIZE)
            )
        )
        if history[-1].likelihood < current.likelihood - _ROUNDING_TOLERANCE * abs(
            current.likelihood
        ):
            history.append(evaluate(unaccelerated))
    return current.point
