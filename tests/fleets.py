"""Synthetic training data with a known structure, and a brute-force elastic net solver for validating fits."""

from collections.abc import Callable
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from sunledger.models.estimators import BoostedTrees
from sunledger.operators import readings
from sunledger.session import checkpoint
from tests.tables import make_timestamp, make_df

# Just enough trees to exercise the training code. Accuracy is tested with the production settings.
SMALL_GBT = BoostedTrees(trees=3, max_depth=4)


def generate_fleet_readings(
    steps: int = 200, inverters: tuple = ("A", "B", None), seed: int = 1
) -> pd.DataFrame:
    """Generate clean daylight readings within one month, with nearly collinear DC and AC power."""
    rng, rows = np.random.default_rng(seed), []
    for step, source_key in product(range(steps), inverters):
        ts = make_timestamp("03-01 00:00") + timedelta(minutes=45 * step)
        irradiation = rng.uniform(0.05, 1)
        power = 900 * irradiation * rng.uniform(0.9, 1)
        measures = (
            power,
            power * rng.uniform(1.03, 1.04),
            rng.normal(22, 3),
            20 + 25 * irradiation + rng.normal(),
            irradiation,
        )
        rows.append((ts, 1, source_key, *measures, ts.hour, ts.day, ts.month))
    return pd.DataFrame(rows, columns=readings.CLEAN_COLUMNS)


def to_clean_df(spark: SparkSession, readings_pdf: pd.DataFrame) -> DataFrame:
    return make_df(spark, readings.CLEAN_SCHEMA, readings_pdf.itertuples(index=False))


def to_examples_df(spark: SparkSession, readings_pdf: pd.DataFrame) -> DataFrame:
    return checkpoint(readings.examples(to_clean_df(spark, readings_pdf)))


def elastic_net_objective(
    x: np.ndarray, y: np.ndarray
) -> Callable[[float, np.ndarray], float]:
    def objective(intercept: float, coefficients: np.ndarray) -> float:
        scaled_coefs = coefficients * x.std(axis=0)
        residuals = y - intercept - x @ coefficients
        return (
            np.mean(residuals**2) / 2
            + 0.05 * np.abs(scaled_coefs).sum()
            + 0.025 * (scaled_coefs @ scaled_coefs) / y.std()
        )

    return objective


def compute_min_objective(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum elastic net objective by solving the smooth problem for every coefficient sign pattern."""
    x = x[:, np.ptp(x, axis=0) > 0]
    objective = elastic_net_objective(x, y)
    x_scaled = (x - x.mean(axis=0)) / x.std(axis=0)
    hessian = x_scaled.T @ x_scaled / len(y) + 0.05 / y.std() * np.eye(x.shape[1])
    cov_xy = x_scaled.T @ (y - y.mean()) / len(y)
    objective_values = []
    for signs in map(np.array, product((-1, 0, 1), repeat=x.shape[1])):
        active = signs != 0
        scaled_coefs = np.zeros(x.shape[1])
        scaled_coefs[active] = np.linalg.solve(
            hessian[active][:, active], (cov_xy - 0.05 * signs)[active]
        )
        coefficients = scaled_coefs / x.std(axis=0)
        objective_values.append(
            objective(y.mean() - x.mean(axis=0) @ coefficients, coefficients)
        )
    return min(objective_values)
