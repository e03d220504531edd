"""Fit Spark ML pipelines on fact data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lotstar.operators.dimensions import join_dimensions
from lotstar.operators.reshape import alias_exprs, stack, sum_columns
from lotstar.reports.facts import filter_known_dates
from lotstar.schema import BATCHES, DATES, FACT_KEY, FACTS, PLANTS, PRODUCTS, Table
from lotstar.sources.scratch import materialize
from lotstar.sources.warehouse import Warehouse

_MODEL_INPUTS = (
    *(
        "units_produced",
        "units_rejected",
        "quality_test_score",
        "carbon_emissions_kg_co2e",
    ),
    *("shift", "line_number", "product_line", "full_date", "year", "month", "season"),
)


@dataclass(frozen=True)
class FeatureSpec:
    """A model's label, features and sample weight, as SQL expressions over denormalized facts.

    Facts are grouped by `categories` and `bands` and averaged into one weighted training row per group, so the training
    set is bounded by the number of combinations. `bands` define bins that preserve the variation needed in `numbers`.

    Each category's top `max_levels` levels by weight get their own coefficient, and the long tail, such as trial
    products, shares one. This bounds the model size without excluding any fact from training or scoring.
    """

    label: str
    categories: Mapping[str, str]
    numbers: Mapping[str, str] = field(default_factory=dict)
    bands: Sequence[str] = ()
    weight: str = "1"
    max_levels: int = 1_000


def build_model_input(tables: Mapping[Table, DataFrame], condition: str) -> DataFrame:
    """Join facts that match `condition` and have a known date to the four dimensions, and select the model inputs.

    The result is materialized because it is read to find the latest year, to train and to score.
    """
    dimensions = {
        BATCHES: tables[BATCHES].drop("batch_number"),
        DATES: filter_known_dates(tables[DATES]),
        PLANTS: tables[PLANTS],
        PRODUCTS: tables[PRODUCTS],
    }
    return materialize(
        join_dimensions(tables[FACTS].filter(condition), dimensions).select(
            *FACT_KEY, *_MODEL_INPUTS
        )
    )


def train_test_split_by_year(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into training and test sets, holding out the latest `year` for testing."""
    latest_year = lit(df.agg(F.max("year")).first()[0])
    return df.filter(col("year") < latest_year), df.filter(col("year") == latest_year)


def fit(
    df: DataFrame, spec: FeatureSpec, estimator_factory: Callable[[float], Estimator]
) -> PipelineModel | None:
    """Fit a pipeline that scores denormalized facts, or return None if `df` is empty.

    `estimator_factory` receives the total weight to scale its regularization. Unseen levels count as long-tail levels.
    """
    feature_stage = build_projection_stage({**spec.categories, **spec.numbers})
    exprs_to_average = {"label": spec.label, **{name: name for name in spec.numbers}}
    train_df = materialize(
        feature_stage.transform(df)
        .groupBy(
            *spec.categories,
            *(
                F.expr(f"{band} AS band_{index}")
                for index, band in enumerate(spec.bands)
            ),
        )
        .agg(
            F.expr(f"double(sum({spec.weight})) AS weight"),
            *(
                F.expr(
                    f"sum(double({expr}) * {spec.weight}) / sum({spec.weight}) AS {name}"
                )
                for name, expr in exprs_to_average.items()
            ),
        )
    )
    total_weight = train_df.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return None
    index_cols = [f"{name}_index" for name in spec.categories]
    vector_cols = [f"{name}_vector" for name in spec.categories]
    stages = [
        _build_category_indexer(train_df, spec, index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=[*vector_cols, *spec.numbers], outputCol="features"),
        estimator_factory(total_weight).setWeightCol("weight"),
    ]
    fitted_stages = Pipeline(stages=stages).fit(train_df).stages
    # The training summary references the session, which is no longer serializable once it has observed any metric.
    fitted_stages[-1]._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return PipelineModel([feature_stage, *fitted_stages])


def _build_category_indexer(
    train_df: DataFrame, spec: FeatureSpec, index_cols: list[str]
) -> StringIndexerModel:
    """Fit an indexer on each category's top levels by weight. All other levels share the next index."""
    names = list(spec.categories)
    levels_df = stack(
        train_df,
        ["weight"],
        "category",
        {name: {"level": f"string({name})"} for name in names},
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY category ORDER BY weight DESC, level) AS rank"
    )
    ranked_df = (
        levels_df.groupBy("category", "level")
        .agg(*sum_columns("weight"))
        .selectExpr("*", rank_expr)
    )
    top_df = ranked_df.filter(f"rank <= {spec.max_levels}")
    indexer = StringIndexer(
        inputCols=names,
        outputCols=index_cols,
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    return indexer.fit(
        top_df.selectExpr(
            *(f"if(category = '{name}', level, NULL) AS {name}" for name in names)
        )
    )


def build_projection_stage(columns: Mapping[str, str]) -> SQLTransformer:
    """Build a pipeline stage that adds computed columns."""
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(alias_exprs(columns))} FROM __THIS__"
    )


def ridge_penalty(prior_weight: float, total_weight: float) -> float:
    """Return an L2 penalty that decreases as data grows, with a floor that keeps collinear features solvable."""
    return max(prior_weight / total_weight, 1e-7)


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Publish a fitted pipeline, replacing any existing model with the same name."""
    load = warehouse.begin()
    model.save(load.new_artifact(name))
    load.publish()


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    return PipelineModel.load(warehouse.current().artifacts[name])
