"""Test fitted fare models against a brute-force search over planes through three trips."""

import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fareground.frames import create_local_df
from fareground.operators.robust_fit import fit_lad_regression
from fareground.plans import common_sql, fares
from tests.support import query

PLAUSIBLE_FARES = f"""
SELECT vendor, distance_km, duration_s / 60, cost FROM {common_sql.TRIP_METRICS_WITH_VENDOR}
WHERE isfinite(cost) AND cost > 0 AND distance_km > 0 AND distance_km <= 100 AND duration_s BETWEEN 1 AND 10800"""


def find_min_absolute_error(features, costs, initial_coefs):
    """Return the lowest mean absolute error found by a local search from ``initial_coefs``.

    An optimal least absolute deviations (LAD) fit passes through three rows, so each iteration
    tries every triple of the rows with the smallest absolute residuals under the current best fit.
    """
    best_coefs = initial_coefs
    for _ in range(3):
        triples = np.array(
            list(
                itertools.combinations(
                    np.argsort(np.abs(costs - features @ best_coefs))[:20], 3
                )
            )
        )
        candidates = np.vstack(
            [
                best_coefs,
                (np.linalg.pinv(features[triples]) @ costs[triples, None])[..., 0],
            ]
        )
        best_coefs = candidates[
            np.abs(costs - candidates @ features.T).mean(axis=1).argmin()
        ]
    return np.abs(costs - features @ best_coefs).mean()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_fare_model_error_is_within_one_cent_of_optimum(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    trips_by_vendor = defaultdict(list)
    for vendor, *values in query(data_dir, PLAUSIBLE_FARES)[0]:
        trips_by_vendor[vendor].append([1.0, *values])
    audit = fares.vendor_fare_audit(
        spark, data_dir, str(tmp_path / "overcharged")
    ).collect()
    assert {row.vendor: row.n_trips for row in audit} == {
        vendor: len(trips) for vendor, trips in trips_by_vendor.items()
    }
    assert all(row[2:] == (None,) * 5 for row in audit if row.n_trips < 30)
    for row in (row for row in audit if row.n_trips >= 30):
        samples = np.array(trips_by_vendor[row.vendor])
        coefs = np.array(row[2:5])
        features, costs = samples[:, :3], samples[:, 3]
        assert row.mean_abs_error == pytest.approx(
            np.abs(costs - features @ coefs).mean()
        )
        assert (
            row.mean_abs_error <= find_min_absolute_error(features, costs, coefs) + 0.01
        )
        assert row.n_overcharged == (costs > 2 * features @ coefs).sum()
    overcharged_rows = spark.read.parquet(str(tmp_path / "overcharged")).collect()
    assert sum(row.n_pairs for row in overcharged_rows) == sum(
        row.n_overcharged or 0 for row in audit
    )


def test_lad_regression_is_robust_to_outliers_and_raises_if_not_converged(spark):
    rows = [(None, float(x), 3.0 + 2 * x if x % 5 else 1e300, 1) for x in range(50)]
    df = create_local_df(spark, rows, "key int, x double, y double, n int")
    fit_args = df, "key", [lit(1.0), col("x")], "y", "n"
    assert fit_lad_regression(*fit_args).first().coefficients == pytest.approx(
        [3.0, 2.0], abs=0.01
    )
    with pytest.raises(RuntimeError, match="had not settled"):
        fit_lad_regression(*fit_args, max_passes=1)
