"""K-means clustering of batches into footprint profiles."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, count, expr

from lotstar.functions.numbers import clamp, per_unit
from lotstar.reports.facts import HAS_PRODUCTION
from lotstar.schema import FACT_KEY, RESOURCE_LABELS

type Centres = Sequence[Sequence[float]]

FEATURE_COLUMNS = tuple(RESOURCE_LABELS.values())

# Iteration stops once at most this fraction of the facts would be reassigned to another cluster.
_REASSIGNMENT_TOLERANCE = 0.02
# Initial centres come from a grid with two cells per standard deviation, clamped at four standard deviations either way.
# That gives at most 17**4 cells, regardless of the number of facts.
_CELLS_PER_DEVIATION = 2
_MAX_CELL_INDEX = 8
_NUM_RESTARTS = 8
_ITERATIONS_PER_RESTART = 40


def cluster_footprints(
    facts: DataFrame, num_clusters: int = 5, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Cluster facts with no missing resource readings by their standardised log resource use per unit.

    Returns each fact's cluster with its distance to the centre, and the centres with their cluster sizes. Centres are
    initialised on a coarse grid, so Lloyd's algorithm needs two or three passes over the facts instead of dozens.
    """
    points = _standardize_features(facts)
    centres = _initialize_centres(points, num_clusters, seed)
    stats = _summarize_clusters(points, centres, centres)
    while stats:
        if (
            len(stats) < num_clusters
            and (split_centres := _split_cluster(points, centres)) != centres
        ):
            centres, stats = split_centres, _summarize_clusters(
                points, split_centres, split_centres
            )
            continue
        means = [cluster.mean for cluster in stats]
        next_stats = _summarize_clusters(points, means, centres)
        if sum(
            cluster.moved for cluster in next_stats
        ) <= _REASSIGNMENT_TOLERANCE * sum(cluster.facts for cluster in stats):
            break
        centres, stats = means, next_stats

    assigned = points.selectExpr("*", f"{_nearest_centre_index(centres)} AS cluster")
    distance = (
        f"sqrt({_squared_distances([cluster.mean for cluster in stats])}[cluster])"
    )
    centres_df = facts.sparkSession.createDataFrame(
        [(cluster.cluster, cluster.facts, *cluster.mean) for cluster in stats],
        f"cluster int, facts bigint, {', '.join(f'{feature} double' for feature in FEATURE_COLUMNS)}",
    )
    return (
        assigned.selectExpr(*FACT_KEY, "cluster", f"{distance} AS distance"),
        centres_df,
    )


def _standardize_features(facts: DataFrame) -> DataFrame:
    complete_facts = facts.filter(
        " AND ".join(
            [HAS_PRODUCTION, *(f"{resource} > 0" for resource in RESOURCE_LABELS)]
        )
    )
    feature_exprs = (
        f"ln({per_unit(resource)}) AS {feature}"
        for resource, feature in RESOURCE_LABELS.items()
    )
    log_features = complete_facts.selectExpr(*FACT_KEY, *feature_exprs)
    moments = log_features.selectExpr(
        *(
            f"array(avg({feature}), stddev_pop({feature}))"
            for feature in FEATURE_COLUMNS
        )
    ).first()
    scaled = (
        (
            f"({feature} - {mean}D) / {stddev}D AS {feature}"
            if stddev
            else f"0D AS {feature}"
        )
        for feature, (mean, stddev) in zip(FEATURE_COLUMNS, moments)
    )
    return log_features.selectExpr(*FACT_KEY, *scaled)


def _initialize_centres(points: DataFrame, num_clusters: int, seed: int) -> Centres:
    """Return the best centres from several weighted k-means restarts on the grid cell means."""
    cell_key = (
        expr(
            clamp(
                f"rint({feature} * {_CELLS_PER_DEVIATION})",
                -_MAX_CELL_INDEX,
                _MAX_CELL_INDEX,
            )
        )
        for feature in FEATURE_COLUMNS
    )
    cells = points.groupBy(*cell_key).agg(
        count("*").alias("facts"),
        *(avg(feature).alias(feature) for feature in FEATURE_COLUMNS),
    )
    grid = (
        cells.select("facts", *FEATURE_COLUMNS)
        .toArrow()
        .sort_by([(feature, "ascending") for feature in FEATURE_COLUMNS])
    )
    weights = grid["facts"].to_numpy()
    means = np.column_stack([grid[feature].to_numpy() for feature in FEATURE_COLUMNS])
    if len(means) <= num_clusters:
        return means.tolist()

    def run_kmeans(centres: np.ndarray) -> tuple[float, Centres]:
        for _ in range(_ITERATIONS_PER_RESTART):
            nearest = ((centres**2).sum(axis=1) - 2 * means @ centres.T).argmin(axis=1)
            membership = (np.unique(nearest)[:, None] == nearest) * weights
            centres = membership @ means / membership.sum(axis=1, keepdims=True)
        return -membership.sum(axis=1) @ (centres**2).sum(axis=1), sorted(
            centres.tolist()
        )

    rng = np.random.default_rng(seed)
    initial_centres = (
        rng.choice(means, num_clusters, replace=False, p=weights / weights.sum())
        for _ in range(_NUM_RESTARTS)
    )
    return min(map(run_kmeans, initial_centres))[1]


def _summarize_clusters(
    points: DataFrame, centres: Centres, previous_centres: Centres
) -> list[Row]:
    """Compute each cluster's size, mean and number of points reassigned since `previous_centres`, in one pass."""
    stats = points.groupBy(expr(f"{_nearest_centre_index(centres)} AS cluster")).agg(
        count("*").alias("facts"),
        expr(
            f"array({', '.join(f'avg({feature})' for feature in FEATURE_COLUMNS)}) AS mean"
        ),
        expr(
            f"count_if({_nearest_centre_index(centres)} != {_nearest_centre_index(previous_centres)}) AS moved"
        ),
    )
    return sorted(stats.collect())


def _split_cluster(points: DataFrame, centres: Centres) -> Centres:
    """Drop empty clusters and split the first one with distinct points, if any, using its min and max as centres."""
    point = f"array({', '.join(FEATURE_COLUMNS)})"
    extremes = expr(f"array_distinct(array(min({point}), max({point}))) AS extremes")
    clusters = sorted(
        points.groupBy(expr(f"{_nearest_centre_index(centres)} AS cluster"))
        .agg(extremes)
        .collect()
    )
    to_split = next(
        (cluster for cluster in clusters if len(cluster.extremes) > 1), None
    )
    unchanged_centres = [
        centres[cluster.cluster] for cluster in clusters if cluster is not to_split
    ]
    return unchanged_centres + to_split.extremes if to_split else unchanged_centres


def _squared_distances(centres: Centres) -> str:
    def build_distance_expr(centre: Sequence[float]) -> str:
        return " + ".join(
            f"({feature} - {value}D) * ({feature} - {value}D)"
            for feature, value in zip(FEATURE_COLUMNS, centre)
        )

    return f"array({', '.join(map(build_distance_expr, centres)) or '0D'})"


def _nearest_centre_index(centres: Centres) -> str:
    distances = _squared_distances(centres)
    return f"int(array_position({distances}, array_min({distances})) - 1)"
