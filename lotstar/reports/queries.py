"""Entry points that run the reports on a folder of tables or on a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from lotstar.reports import calendar, control_charts, efficiency, estimates, footprint
from lotstar.schema import BATCHES, DATES, FACTS, PLANT_RULES, PLANTS, PRODUCTS
from lotstar.sources.tables import (
    publish_table,
    read_table,
    read_tables,
    create_scratch_warehouse,
)


def build_daily_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-free daily production series with trend and season factors."""
    return calendar.daily_calendar(*read_tables(spark, folder, FACTS, DATES))


def report_shift_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the facts with all expected days, plants and shifts to find missing deliveries."""
    return calendar.shift_coverage(
        *read_tables(spark, folder, FACTS, DATES, PLANTS, BATCHES)
    )


def weekly_quality_control_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the weeks in which a plant's mean score falls outside its three-sigma control limits."""
    return control_charts.weekly_control_chart(
        *read_tables(spark, folder, FACTS, DATES)
    )


def low_quality_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each plant's streaks of consecutive production days with low quality scores."""
    return control_charts.low_score_streaks(*read_tables(spark, folder, FACTS, DATES))


def daily_quality_cusum(spark: SparkSession, folder: str) -> DataFrame:
    """Detect small, sustained drops in a plant's scores with a CUSUM chart."""
    return control_charts.daily_cusum(*read_tables(spark, folder, FACTS, DATES))


def iterate_control_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each product's control limits using only its in-control batches."""
    return control_charts.trimmed_control_limits(read_table(spark, folder, FACTS))


def plant_month_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monthly quality and sustainability scorecard for every plant."""
    scorecard = footprint.monthly_scorecard(
        *read_tables(spark, folder, FACTS, DATES, PLANTS)
    )
    return publish_table(
        create_scratch_warehouse(spark), "plant_month_scorecard", scorecard
    )


def geography_footprint_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up yearly production and footprint totals at every level from plant to company."""
    return footprint.geography_rollup(*read_tables(spark, folder, FACTS, DATES, PLANTS))


def product_packaging_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Break waste and emissions down by category, product line and packaging."""
    return footprint.packaging_cube(*read_tables(spark, folder, FACTS, PRODUCTS))


def year_over_year_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each plant's monthly and year-to-date emissions with the prior year."""
    return footprint.emissions_yoy(*read_tables(spark, folder, FACTS, DATES))


def restate_zeroed_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how much the footprint is understated by missing readings stored as zero."""
    return footprint.restated_resources(*read_tables(spark, folder, FACTS, DATES))


def seasonal_resource_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report the seasonal variation in each country's resource use per unit."""
    return efficiency.seasonal_profile(
        *read_tables(spark, folder, FACTS, DATES, PLANTS)
    )


def emission_intensity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the linear trend in each plant's emissions per unit, by product line."""
    return efficiency.emission_trend(
        *read_tables(spark, folder, FACTS, DATES, PRODUCTS)
    )


def adjusted_plant_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare plants after adjusting for batch size, season, planned improvement and their planning factors."""
    return efficiency.adjusted_performance(
        *read_tables(spark, folder, FACTS, DATES, PLANTS, PLANT_RULES)
    )


def best_plant_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark each plant's emissions against the plant with the lowest emission rate for each product."""
    return efficiency.best_plant_benchmark(read_table(spark, folder, FACTS))


def resource_outlier_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Find batches whose resource use per unit is a high outlier for their product."""
    return efficiency.resource_outliers(read_table(spark, folder, FACTS))


def approx_distinct_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Write HyperLogLog sketches per plant and month, and estimate distinct batches and product days from them."""
    sketches = estimates.build_distinct_sketches(
        *read_tables(spark, folder, FACTS, DATES)
    )
    return estimates.estimate_distinct_counts(
        publish_table(
            create_scratch_warehouse(spark), "plant_month_summaries", sketches
        )
    )


def approx_intensity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of resource use per unit for each product line."""
    return estimates.intensity_quantiles(*read_tables(spark, folder, FACTS, PRODUCTS))


def sample_batches_for_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one in fifty batch results for re-testing, stratified by plant and category."""
    return estimates.audit_sample(*read_tables(spark, folder, FACTS, PRODUCTS))
