"""Predict batch emissions, for use as a baseline and to impute missing readings."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from lotstar.functions.dates import DAYS_PER_YEAR, year_angle
from lotstar.models.training import (
    FeatureSpec,
    fit,
    ridge_penalty,
    build_projection_stage,
)
from lotstar.schema import FACT_KEY

# Larger than the fact table can store. Caps predictions when a mistyped date extrapolates the trend over centuries.
_MAX_KG = 1e12

_DESIGN = FeatureSpec(
    label="ln(double(carbon_emissions_kg_co2e) / units_produced)",
    categories={
        "x_plant": "plant_id",
        "x_product": "product_id",
        "x_product_line": "product_line",
    },
    numbers={
        "x_size": "ln(units_produced)",
        "x_years": f"unix_date(full_date) / {DAYS_PER_YEAR}D",
        "x_sine": f"sin({year_angle('full_date')})",
        "x_cosine": f"cos({year_angle('full_date')})",
    },
    bands=("year", "month", "floor(x_size * 4)"),
)


def fit_emissions_model(train_df: DataFrame) -> PipelineModel:
    """Fit a log-linear model of emissions per unit on plant, product, batch size, seasonality and trend.

    Only facts with a reading are used, and the log scale limits the influence of outliers. That yields a geometric
    mean, so a smearing factor rescales the predictions to match the training total. An unseen product falls back to
    its product line's rate. If there are no readings, the model predicts 0.
    """

    def build_estimator(facts: float) -> LinearRegression:
        return LinearRegression(
            regParam=ridge_penalty(0.2, facts), standardization=False
        )

    readings = train_df.filter("carbon_emissions_kg_co2e > 0")
    model = fit(readings, _DESIGN, build_estimator)
    if model is None:
        return PipelineModel([build_projection_stage({"predicted": "0D"})])
    uncorrected_kg = f"least(units_produced * exp(prediction), {_MAX_KG}D)"
    smearing_expr = f"double(sum(carbon_emissions_kg_co2e)) / sum({uncorrected_kg})"
    smearing_factor = model.transform(readings).selectExpr(smearing_expr).first()[0]
    return PipelineModel(
        [
            *model.stages,
            build_projection_stage(
                {"predicted": f"{uncorrected_kg} * {smearing_factor}D"}
            ),
        ]
    )


def predict_emissions(model: PipelineModel, facts: DataFrame) -> DataFrame:
    """Return the reported and predicted emissions of each fact. Expects the output of `build_model_input`."""
    return model.transform(facts).selectExpr(
        *FACT_KEY, "carbon_emissions_kg_co2e AS reported", "predicted"
    )
