"""Impute request counts for days missing from a resource's history.

A resource's daily count is modelled as a resource factor times a day factor, fitted so that the
observed cells reproduce all marginal totals (quasi-independence). A day's factor is determined by
its total and which resources were present, so the fit needs only one total per resource and one
per distinct set of present resources. Neither input grows with traffic volume.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, sequence

from accesslens.operators.star import Star, daily_counts
from accesslens.sources.scratch import checkpoint

_TOLERANCE = 1e-12
_MAX_STEPS = 500


def gap_day_estimates(star: Star) -> DataFrame:
    """Estimate each missing day in a resource's date range, where linked resources have data."""
    counts = checkpoint(daily_counts(star.requests))
    resource_stats = counts.groupBy("resource_id").agg(
        F.sum("requests").alias("requests"),
        sequence(F.min("request_date"), F.max("request_date")).alias("dates"),
    )
    resource_set_totals = (
        counts.groupBy("request_date")
        .agg(
            expr("sort_array(collect_list(resource_id)) present"),
            expr("sum(requests) total"),
        )
        .groupBy("present")
        .sum("total")
    )
    factor_table = _fit_resource_factors(
        dict(resource_stats.drop("dates").collect()),
        sorted(resource_set_totals.collect()),
    )
    resource_factors = counts.sparkSession.createDataFrame(factor_table)

    day_factors = (
        counts.join(resource_factors, "resource_id")
        .groupBy("request_date", "component")
        .agg((F.sum("requests") / F.sum("factor")).alias("day_factor"))
    )
    return star.with_resource_name(
        resource_stats.select("resource_id", explode("dates").alias("request_date"))
        .join(counts, ["resource_id", "request_date"], "left_anti")
        .join(resource_factors, "resource_id")
        .join(day_factors, ["request_date", "component"])
        .selectExpr(
            "resource_id", "request_date", "factor * day_factor AS estimated_requests"
        )
    )


def _fit_resource_factors(
    resource_totals: dict[int, int], resource_set_totals: list[tuple[list[int], int]]
) -> pa.Table:
    """Fit each resource's `factor`, which is comparable only within its connected `component`."""
    ids = np.array(sorted(resource_totals), dtype=np.int64)
    presence = np.array(
        [np.isin(ids, members) for members, _ in resource_set_totals], dtype=bool
    )
    component = np.arange(len(ids))
    for mask in presence:
        component[np.isin(component, component[mask])] = component[mask].min()

    target_totals = np.array(
        [resource_totals[resource] for resource in ids], dtype=float
    )
    weights = np.array([total for _, total in resource_set_totals], dtype=float)
    factor = (
        _solve_factors(presence, weights, target_totals) if len(ids) else target_totals
    )
    return pa.table({"resource_id": ids, "component": component, "factor": factor})


def _solve_factors(
    presence: np.ndarray, weights: np.ndarray, target_totals: np.ndarray
) -> np.ndarray:
    """Solve for the factors using Newton's method in log space.

    Iterative proportional fitting converges too slowly when resources have little overlap.
    """

    def compute_shares(log_factors: np.ndarray) -> np.ndarray:
        masked_factors = presence * np.exp(log_factors)
        return masked_factors / masked_factors.sum(axis=1, keepdims=True)

    def compute_residuals(log_factors: np.ndarray) -> np.ndarray:
        return weights @ compute_shares(log_factors) / target_totals - 1

    log_factors = np.log(target_totals / target_totals.sum())
    for _ in range(_MAX_STEPS):
        error = np.linalg.norm(compute_residuals(log_factors))
        if error < _TOLERANCE:
            return np.exp(log_factors)
        shares = compute_shares(log_factors)
        jacobian = (
            np.diag(weights @ shares) - (shares.T * weights) @ shares
        ) / target_totals[:, None]
        step = np.linalg.lstsq(jacobian, -compute_residuals(log_factors), rcond=1e-14)[
            0
        ]
        step /= max(1, np.abs(step).max())
        while np.linalg.norm(compute_residuals(log_factors + step)) > error:
            step /= 2
        log_factors += step
    raise ArithmeticError("the resource factors did not converge")
