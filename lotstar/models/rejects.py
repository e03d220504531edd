"""Predict high reject rates and attribute changes in a plant's reject rate to contributing factors."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lotstar.models.training import FeatureSpec, fit, ridge_penalty
from lotstar.operators.cleansing import MAX_SCORE
from lotstar.operators.reshape import stack
from lotstar.reports.facts import REJECT_RATE
from lotstar.schema import FACT_KEY

# More than 4% of the units were rejected.
HIGH_REJECT = "25L * units_rejected > units_produced"

# Scores at the cap are usually invalid readings clamped during cleansing, so they get their own indicator feature.
_HIGH_REJECT_FEATURE_SPEC = FeatureSpec(
    label=HIGH_REJECT,
    categories={
        "x_plant": "plant_id",
        "x_line": "product_line",
        "x_shift": "shift",
        "x_line_number": "line_number",
    },
    numbers={
        "x_score": f"least(quality_test_score, {MAX_SCORE}D)",
        "x_capped": f"int(x_score = {MAX_SCORE})",
    },
    bands=(HIGH_REJECT, "floor(x_score)"),
)

# Factors that a change in reject rate is attributed to.
FACTORS = {
    "product_mix": "product_id",
    "shift": "shift",
    "line": "line_number",
    "season": "season",
    "test_score": "floor(quality_test_score)",
}
_REJECT_RATE_DESIGN = FeatureSpec(
    label=REJECT_RATE,
    categories={
        "x_plant": "plant_id",
        **{f"x_{factor}": expr for factor, expr in FACTORS.items()},
    },
    weight="units_produced",
)


def fit_high_reject_model(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts high rejects from a batch's score, plant, product line, shift and line.

    Returns an empty pipeline if there is no training data.
    """

    def build_estimator(facts: float) -> LogisticRegression:
        return LogisticRegression(
            regParam=ridge_penalty(2, facts), tol=1e-4, probabilityCol="outcomes"
        )

    return fit(train_df, _HIGH_REJECT_FEATURE_SPEC, build_estimator) or PipelineModel(
        []
    )


def predict_high_rejects(model: PipelineModel, facts: DataFrame) -> DataFrame:
    """Return each denormalized fact's actual label and predicted probability. An empty pipeline predicts 0.5."""
    probability = vector_to_array(col("outcomes"))[1] if model.stages else lit(0.5)
    scored_df = model.transform(facts).withColumn("probability", probability)
    return scored_df.selectExpr(
        *FACT_KEY, f"{HIGH_REJECT} AS high_reject", "probability"
    )


def explain_reject_changes(facts: DataFrame) -> DataFrame:
    """Attribute each plant's change in reject rate since its previous year to the `FACTORS`.

    An additive model fitted across all plants estimates the effect of each product, shift, line, season and score on
    the reject rate. A factor's contribution is the change in the plant's unit-weighted mean effect, and `unexplained`
    is the change in the mean batch residual. `standard_error` measures a contribution's sampling variability across
    batches: a contribution within about two standard errors of zero is not evidence of a cause.
    """
    model = fit(facts, _REJECT_RATE_DESIGN, _build_additive_model)
    effect_exprs = (
        _coefficient_exprs(model)
        if model
        else dict.fromkeys(_REJECT_RATE_DESIGN.categories, "0D")
    )
    indexed_df = PipelineModel(model.stages[:2]).transform(facts) if model else facts
    batch_effects_df = indexed_df.selectExpr(
        "plant_id",
        "year",
        "double(units_produced) AS units",
        f"{REJECT_RATE} AS reject_rate",
        *(f"{effect_exprs[f'x_{name}']} AS {name}" for name in FACTORS),
    ).selectExpr("*", f"{' - '.join(['reject_rate', *FACTORS])} AS unexplained")

    components = [*FACTORS, "unexplained"]
    yearly_df = batch_effects_df.groupBy("plant_id", "year").agg(
        *(
            F.expr(f"{_weighted_mean(name)} AS {name}")
            for name in ("reject_rate", *components)
        ),
        *(
            F.expr(f"{_variance_of_mean(name)} AS {name}_variance")
            for name in components
        ),
    )
    lag_expr = "lag({}) OVER (PARTITION BY plant_id ORDER BY year)".format
    changes_df = yearly_df.selectExpr(
        "plant_id",
        "year",
        f"{lag_expr('year')} AS prior_year",
        "reject_rate",
        f"reject_rate - {lag_expr('reject_rate')} AS rate_change",
        *(f"{name} - {lag_expr(name)} AS {name}_change" for name in components),
        *(
            f"sqrt({name}_variance + {lag_expr(f'{name}_variance')}) AS {name}_error"
            for name in components
        ),
    ).filter("prior_year IS NOT NULL")
    entries = {
        name: {"contribution": f"{name}_change", "standard_error": f"{name}_error"}
        for name in components
    }
    return stack(
        changes_df,
        ["plant_id", "year", "prior_year", "reject_rate", "rate_change"],
        "factor",
        entries,
    )


def _weighted_mean(value: str) -> str:
    return f"sum({value} * units) / sum(units)"


def _variance_of_mean(value: str) -> str:
    """Return SQL for the sampling variance of the weighted mean, which is null for a single batch."""
    mean = f"({_weighted_mean(value)})"
    squares, products, weights = (
        f"sum(pow({value}, {power}) * units * units)" for power in (2, 1, 0)
    )
    squared_deviations = (
        f"{squares} - 2 * {mean} * {products} + pow({mean}, 2) * {weights}"
    )
    return f"greatest({squared_deviations}, 0) / pow(sum(units), 2) * try_divide(count(*), count(*) - 1)"


def _build_additive_model(units: float) -> LinearRegression:
    return LinearRegression(regParam=ridge_penalty(20, units), standardization=False)


def _coefficient_exprs(model: PipelineModel) -> dict[str, str]:
    """Map each categorical feature to SQL for the coefficient of a row's level. Long-tail levels are the baseline."""
    indexer = next(
        stage for stage in model.stages if isinstance(stage, StringIndexerModel)
    )
    coefficients = iter(model.stages[-1].coefficients.toArray().tolist())
    return {
        name: f"array({', '.join(f'{next(coefficients)}D' for _ in levels)}, 0D)[int({index_col})]"
        for name, index_col, levels in zip(
            indexer.getInputCols(), indexer.getOutputCols(), indexer.labelsArray
        )
    }
