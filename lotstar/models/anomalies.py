"""Multivariate anomaly detection on each batch's score, rejects and resource use, relative to its plant and product.

Each plant-product pair has its own means, standard deviations and correlations. Estimates for sparse pairs are shrunk
towards the product's, and those towards the company's. The baseline is kept in a table and joined to the facts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from lotstar.functions.numbers import per_unit
from lotstar.functions.text import literal
from lotstar.operators.cleansing import MAX_SCORE
from lotstar.operators.joins import lookup
from lotstar.operators.numbering import number_rows
from lotstar.operators.reshape import alias_exprs, rewrite, with_fenced_column
from lotstar.reports.facts import HAS_PRODUCTION, REJECT_RATE, HAS_SCORE
from lotstar.schema import FACT_KEY, RESOURCE_LABELS
from lotstar.sources.scratch import materialize

# Approximately normal features. Values zeroed or capped during cleansing become null: missing rather than anomalous.
SIGNALS = {
    "quality": f"if({HAS_SCORE} AND quality_test_score < {MAX_SCORE}, double(quality_test_score), NULL)",
    "rejects": f"if(units_rejected > 0, sqrt({REJECT_RATE}), NULL)",
    **{
        label: f"ln({per_unit(resource)})"
        for resource, label in RESOURCE_LABELS.items()
    },
}

# Square roots of chi-square quantiles for one to six non-null signals, at a false positive rate of 1 in 10,000.
ALARM_THRESHOLDS = (3.89, 4.29, 4.59, 4.85, 5.07, 5.28)
# Sample sizes at which an estimated mean, standard deviation or correlation has the same weight as its prior.
_MEAN_PRIOR_WEIGHT = 5
_SPREAD_PRIOR_WEIGHT = 20
_CORRELATION_PRIOR_WEIGHT = 100
# The second fit trims values beyond this many standard deviations, which removes this fraction of a normal variance.
_TRIM_DEVIATIONS = 3
_TRIMMED_VARIANCE = 0.027
# Prevents division by zero for constant or perfectly correlated signals.
_MIN_VARIANCE = 1e-9

_PLANT_PRODUCT_KEY = ("plant_id", "product_id")
_SIGNAL_PAIRS = list(combinations(SIGNALS, 2))


def fit_baseline(facts: DataFrame) -> DataFrame:
    """Fit signal means (`normal_`), standard deviations (`spread_`) and pairwise `correlation_` per plant and product.

    The fit runs twice. The second pass excludes the outliers that biased the first.
    """
    signals = _extract_signals(facts)
    with_baseline = lookup(
        signals, _fit_moments(signals, lost_variance=0), _PLANT_PRODUCT_KEY
    )
    is_inlier = f"abs({{0}} - normal_{{0}}) <= {_TRIM_DEVIATIONS} * spread_{{0}}".format
    inliers = with_baseline.selectExpr(
        *_PLANT_PRODUCT_KEY,
        *(f"if({is_inlier(name)}, {name}, NULL) AS {name}" for name in SIGNALS),
    )
    return _fit_moments(inliers, _TRIMMED_VARIANCE)


def rank_anomalies(
    facts: DataFrame,
    baseline: DataFrame,
    thresholds: Sequence[float] = ALARM_THRESHOLDS,
) -> DataFrame:
    """Rank facts whose Mahalanobis `distance` exceeds the threshold for their non-null signal count, largest first.

    `main_signal` has the most extreme z-score, given in `main_deviations`. Pairs without a baseline are skipped.
    """
    z_scores = rewrite(
        lookup(_extract_signals(facts), baseline, _PLANT_PRODUCT_KEY),
        SIGNALS,
        "({0} - normal_{0}) / spread_{0}".format,
    )
    signal_structs = ", ".join(
        f"struct(abs({name}) AS size, {literal(name)} AS name, {name} AS signed)"
        for name in SIGNALS
    )
    signal_count = " + ".join(f"int({name} IS NOT NULL)" for name in SIGNALS)
    threshold = f"get(array({', '.join(f'{distance}D' for distance in thresholds)}), {signal_count} - 1)"
    scored = _with_mahalanobis_distance(
        z_scores.selectExpr(
            "*", f"greatest({signal_structs}) AS main", f"{threshold} AS alarm"
        )
    )
    anomalies = materialize(
        scored.filter("distance > alarm").selectExpr(
            *FACT_KEY, "-distance AS nearness", "main"
        )
    )
    return number_rows(anomalies, ["nearness", *FACT_KEY], "anomaly_rank").selectExpr(
        "anomaly_rank",
        *FACT_KEY,
        "-nearness AS distance",
        "main.name AS main_signal",
        "main.signed AS main_deviations",
    )


def _extract_signals(facts: DataFrame) -> DataFrame:
    return facts.filter(HAS_PRODUCTION).selectExpr(*FACT_KEY, *alias_exprs(SIGNALS))


def _fit_moments(signals: DataFrame, lost_variance: float) -> DataFrame:
    """Estimate second moments around each pair's means, shrunk towards the pooled product and company moments."""
    means = materialize(_norms(signals))
    residuals = rewrite(
        lookup(signals, means, _PLANT_PRODUCT_KEY), SIGNALS, "{0} - normal_{0}".format
    )
    moments = {"facts": "count(*)"}
    moments |= {f"count_{name}": f"count({name})" for name in SIGNALS}
    cross_products = (*zip(SIGNALS, SIGNALS), *_SIGNAL_PAIRS)
    moments |= {
        f"{left}_{right}": f"nvl(sum({left} * {right}), 0)"
        for left, right in cross_products
    }
    pair_moments = materialize(
        residuals.groupBy(*means.columns).agg(*map(expr, alias_exprs(moments)))
    )

    def sum_moments(window: str = "") -> str:
        return f"struct({', '.join(f'sum({moment}) {window} AS {moment}' for moment in moments)})"

    levels = pair_moments.select(
        *means.columns,
        pair_moments.selectExpr(sum_moments()).scalar().alias("company"),
        expr(f"{sum_moments('OVER (PARTITION BY product_id)')} AS product"),
        struct(*moments).alias("pair"),
    )
    stddevs = (
        f"sqrt(exp({_log_variance(name)}) / {1 - lost_variance}D) AS spread_{name}"
        for name in SIGNALS
    )
    correlations = (
        f"{_correlation(left, right)} AS correlation_{left}_{right}"
        for left, right in _SIGNAL_PAIRS
    )
    return materialize(levels.selectExpr(*means.columns, *stddevs, *correlations))


def _log_variance(signal: str) -> str:
    """Build SQL for the shrunk log variance. On a linear scale, a noisy pair would dominate even a large stable one."""
    estimate = f"ln(greatest(try_divide({{0}}.{signal}_{signal}, {{0}}.count_{signal} - 0.5D), {_MIN_VARIANCE}D))"
    return _shrink_estimate(
        estimate,
        f"greatest({{0}}.count_{signal} - 1, 0)",
        _SPREAD_PRIOR_WEIGHT,
        estimate.format("company"),
    )


def _correlation(left: str, right: str) -> str:
    """Build SQL for the shrunk correlation of two signals.

    Missing values count as zero residuals and all entries use the same weights, so the matrix stays positive definite.
    """
    estimate = f"nvl(try_divide({{0}}.{left}_{right}, sqrt({{0}}.{left}_{left} * {{0}}.{right}_{right})), 0)"
    company_prior = f"{estimate.format('company')} * company.facts / (company.facts + {len(SIGNALS)})"
    return _shrink_estimate(
        estimate, "{0}.facts", _CORRELATION_PRIOR_WEIGHT, company_prior
    )


def _shrink_estimate(
    estimate: str, sample_size: str, prior_facts: int, prior: str
) -> str:
    """Build SQL that updates a prior with the product estimate and then the pair estimate, weighted by sample size."""
    for level in ("product", "pair"):
        weight = sample_size.format(level)
        prior = f"({prior_facts} * {prior} + {weight} * {estimate.format(level)}) / ({prior_facts} + {weight})"
    return prior


def _norms(signals: DataFrame) -> DataFrame:
    """Estimate baseline means as the product mean plus shrunk residuals at the plant, product and pair levels."""
    means = signals.groupBy(*_PLANT_PRODUCT_KEY).agg(
        *(expr(f"sum({name}) AS sum_{name}") for name in SIGNALS),
        *(expr(f"count({name}) AS count_{name}") for name in SIGNALS),
        *(expr(f"0D AS {name}") for name in SIGNALS),
    )
    means = rewrite(means, SIGNALS, partial(_add_group_residual, ["product_id"], 0))
    for group in (["plant_id"], ["product_id"], _PLANT_PRODUCT_KEY):
        means = rewrite(
            means, SIGNALS, partial(_add_group_residual, group, _MEAN_PRIOR_WEIGHT)
        )
    return means.selectExpr(
        *_PLANT_PRODUCT_KEY, *(f"{name} AS normal_{name}" for name in SIGNALS)
    )


def _add_group_residual(group: Sequence[str], prior_facts: int, signal: str) -> str:
    window = f"OVER (PARTITION BY {', '.join(group)})"
    residual = f"sum(sum_{signal} - count_{signal} * {signal}) {window}"
    return f"{signal} + try_divide(nvl({residual}, 0), sum(count_{signal}) {window} + {prior_facts})"


def _with_mahalanobis_distance(z_scores: DataFrame) -> DataFrame:
    """Add the Mahalanobis `distance` by conditioning each signal on the previous ones. Null signals are skipped."""
    df = z_scores.withColumns(
        {"squared": lit(0.0)} | {f"variance_{name}": lit(1.0) for name in SIGNALS}
    )
    remaining = list(SIGNALS)
    while remaining:
        pivot = remaining.pop(0)
        weight = f"nvl2({pivot}, 1 / greatest(variance_{pivot}, {_MIN_VARIANCE}D), 0)"
        corr_prefix = f"correlation_{pivot}_"
        updates = {"squared": f"squared + nvl({pivot} * {pivot}, 0) * {weight}"}
        for name in remaining:
            updates[name] = f"{name} - {corr_prefix}{name} * nvl({pivot}, 0) * {weight}"
            updates[f"variance_{name}"] = (
                f"variance_{name} - {corr_prefix}{name} * {corr_prefix}{name} * {weight}"
            )
        for left, right in combinations(remaining, 2):
            corr_column = f"correlation_{left}_{right}"
            updates[corr_column] = (
                f"{corr_column} - {corr_prefix}{left} * {corr_prefix}{right} * {weight}"
            )
        df = rewrite(df, updates, updates.get)
    return with_fenced_column(df, "distance", "sqrt(squared)")
