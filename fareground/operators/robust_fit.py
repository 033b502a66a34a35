"""Per-group least absolute deviations (LAD) regression, which is robust to outliers in the target.

The loss is smoothed by less than half the tolerance so that Newton's method applies. Each pass scans the data
once and aggregates the loss and its derivatives for a few candidate fits per group. The next candidates are
derived from the best one by blending Newton's step with iteratively reweighted least squares (IRLS), which
always reduces the loss but can converge slowly.
"""

from collections.abc import Hashable, Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, hypot

from fareground.frames import collect_bounded, create_local_df
from fareground.operators.joins import join_null_safe

# Capped because the candidates for all groups are broadcast on every pass.
MAX_GROUPS = 20_000

# (IRLS weight, step size) pairs. A weight of 1 is pure IRLS and 0 is a pure Newton step.
_STEPS = ((1, 1), (1, 2.5), (0.15, 1), (0.03, 1), (0.004, 1))
# A fit has converged when the improvement predicted by Newton's method is below this fraction of the tolerance.
_MIN_EXPECTED_IMPROVEMENT = 1e-3


def fitted_value(features: Sequence[Column]) -> Column:
    """Return the prediction: the dot product of the ``coefficients`` array column and ``features``."""
    return sum(col("coefficients")[i] * feature for i, feature in enumerate(features))


def fit_lad_regression(
    df: DataFrame,
    key: str,
    features: Sequence[Column],
    target: str,
    weight: str,
    min_weight: int = 1,
    tolerance: float = 0.01,
    max_passes: int = 200,
) -> DataFrame:
    """Fit ``coefficients`` for each ``key``, including null, with a total weight of at least ``min_weight``.

    ``df`` must contain finite values and should be materialized, since every pass scans it. ``tolerance`` is in
    the target's units. Raises ``RuntimeError`` if any fit has not converged within ``max_passes``.
    """
    groups = (
        df.groupBy(key)
        .agg(F.sum(weight).alias("total"))
        .filter(col("total") >= min_weight)
    )
    candidates = {
        group: [np.zeros(len(features))]
        for group, _ in collect_bounded(groups, MAX_GROUPS, "groups")
    }
    best_fits: dict[Hashable, Row] = {}
    for _ in range(max_passes):
        candidates_df = broadcast(_fits_to_dataframe(df, key, candidates))
        stats_df = _aggregate_fit_statistics(
            join_null_safe(df, candidates_df, [key]),
            key,
            features,
            target,
            weight,
            tolerance / 2,
        )
        candidates = {}
        for stats in sorted(
            stats_df.collect(), key=lambda row: (row.error, row.coefficients)
        ):
            if stats[key] not in best_fits or stats.error < best_fits[stats[key]].error:
                best_fits[stats[key]] = stats
                if next_candidates := _propose_coefficients(stats, tolerance):
                    candidates[stats[key]] = next_candidates
        if not candidates:
            return _fits_to_dataframe(
                df,
                key,
                {group: [stats.coefficients] for group, stats in best_fits.items()},
            ).drop("number")
    raise RuntimeError(
        f"{len(candidates)} fits had not settled after {max_passes} passes"
    )


def _fits_to_dataframe(
    df: DataFrame, key: str, fits: Mapping[Hashable, Sequence]
) -> DataFrame:
    rows = [
        (group, i, list(fit))
        for group, group_fits in fits.items()
        for i, fit in enumerate(group_fits)
    ]
    schema = f"`{key}` {dict(df.dtypes)[key]}, number int, coefficients array<double>"
    return create_local_df(df.sparkSession, rows, schema)


def _aggregate_fit_statistics(
    df: DataFrame,
    key: str,
    features: Sequence[Column],
    target: str,
    weight: str,
    smoothing: float,
) -> DataFrame:
    columns = {f"x{i}": feature for i, feature in enumerate(features)}
    columns |= {"y": col(target), "w": col(weight), "fit": fitted_value(features)}
    df = df.select(
        key,
        "number",
        "coefficients",
        *[column.alias(name) for name, column in columns.items()],
    )
    products = [
        f"x{i} * x{j}"
        for i, j in combinations_with_replacement(range(len(features)), 2)
    ]

    def weighted_means(terms: Sequence[str], factor: str) -> Column:
        return expr(
            "array("
            + ", ".join(f"sum(w * {term} * ({factor})) / sum(w)" for term in terms)
            + ")"
        )

    # The smoothed loss minus abs(y), rearranged to avoid losing precision on very large targets.
    shifted_loss = f"fit * ((fit / 2 - y) / (size / 2 + abs(y) / 2)) + {smoothing**2}D / (size + abs(y))"
    return (
        df.withColumn("size", hypot(col("y") - col("fit"), smoothing))
        .groupBy(key, "number")
        .agg(
            array(*[F.max(col("coefficients")[i]) for i in range(len(features))]).alias(
                "coefficients"
            ),
            weighted_means(["1"], shifted_loss)[0].alias("error"),
            weighted_means(
                [f"x{i}" for i in range(len(features))], "(y - fit) / size"
            ).alias("pull"),
            weighted_means(products, "1 / size").alias("stiffness"),
            weighted_means(products, f"{smoothing**2}D / size / size / size").alias(
                "curvature"
            ),
        )
    )


def _propose_coefficients(stats: Row, tolerance: float) -> list[np.ndarray]:
    def solve_step(irls_weight: float) -> np.ndarray:
        matrix = np.zeros((len(stats.pull), len(stats.pull)))
        matrix[np.triu_indices(len(matrix))] = np.array(
            [irls_weight, 1 - irls_weight]
        ) @ [stats.stiffness, stats.curvature]
        return np.linalg.pinv(matrix + np.triu(matrix, 1).T, rtol=1e-13) @ stats.pull

    if (
        max(solve_step(0) @ stats.pull, solve_step(1) @ stats.pull)
        < _MIN_EXPECTED_IMPROVEMENT * tolerance
    ):
        return []
    return [
        stats.coefficients + step_size * solve_step(irls_weight)
        for irls_weight, step_size in _STEPS
    ]
