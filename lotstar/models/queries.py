"""Entry points that run the models on a folder of tables or a warehouse. Fitted models are saved to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from lotstar.models import anomalies, clusters, effects, emissions, forecast, rejects
from lotstar.models.training import (
    build_model_input,
    save_model,
    train_test_split_by_year,
)
from lotstar.operators.joins import lookup_all
from lotstar.reports.facts import HAS_PRODUCTION, HAS_SCORE
from lotstar.schema import DATES, DIMENSIONS, FACTS
from lotstar.sources.tables import (
    publish_table,
    read_star,
    read_table,
    read_tables,
    create_scratch_warehouse,
)


def predict_high_reject_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier years to predict which batches exceed a 4% reject rate, and score the latest year."""
    train_df, test_df = train_test_split_by_year(
        build_model_input(read_star(spark, folder), f"{HAS_PRODUCTION} AND {HAS_SCORE}")
    )
    model = rejects.fit_high_reject_model(train_df)
    save_model(create_scratch_warehouse(spark), "high_reject_model", model)
    return rejects.predict_high_rejects(model, test_df)


def explain_reject_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each plant's yearly change in reject rate to product mix, shift, line, season and test score."""
    return rejects.explain_reject_changes(
        build_model_input(read_star(spark, folder), HAS_PRODUCTION)
    )


def model_batch_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Train the emissions model on earlier years, and predict emissions per batch for the latest year."""
    train_df, test_df = train_test_split_by_year(
        build_model_input(read_star(spark, folder), HAS_PRODUCTION)
    )
    model = emissions.fit_emissions_model(train_df)
    save_model(create_scratch_warehouse(spark), "emissions_model", model)
    return emissions.predict_emissions(model, test_df)


def forecast_plant_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each plant's monthly energy use for the latest year from the years before it."""
    return forecast.forecast_energy(*read_tables(spark, folder, FACTS, DATES))


def separate_plant_product_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Jointly fit plant and product effects on energy use, so that plants are comparable regardless of product mix."""
    return effects.fit_plant_product_effects(read_table(spark, folder, FACTS))


def cluster_batch_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster batches into five footprint profiles, and publish the cluster centres and sizes."""
    assignments, centres = clusters.cluster_footprints(read_table(spark, folder, FACTS))
    publish_table(create_scratch_warehouse(spark), "footprint_profiles", centres)
    return assignments


def detect_anomalous_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Rank batches that are multivariate outliers for their plant and product, and report the most extreme signal."""
    star = read_star(spark, folder)
    ranked = anomalies.rank_anomalies(star[FACTS], anomalies.fit_baseline(star[FACTS]))
    dimension_lookups = [
        (star[table].select(table.id_column, *table.natural_key), table.primary_key)
        for table in DIMENSIONS
    ]
    natural_keys = [column for table in DIMENSIONS for column in table.natural_key]
    return lookup_all(ranked, dimension_lookups, "left").select(
        *ranked.columns, *natural_keys
    )
