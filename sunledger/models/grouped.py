"""Per-inverter and per-plant linear models.

A group's rows are never collected into a single task. Spark computes each group's means and covariances with
map-side partial aggregation, and only those statistics are passed to the solver.
"""

from collections.abc import Callable, Sequence
from functools import cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.columns import INVERTER_KEY, LABEL, PLANT_TIME_KEY
from sunledger.functions.metrics import rmse
from sunledger.functions.numbers import is_finite, all_not_null, population_std
from sunledger.functions.times import DAY, MINUTE, shift_time
from sunledger.models.estimators import ElasticNet
from sunledger.models.kernels import normal_equations
from sunledger.operators.lookups import LookupTable
from sunledger.operators.splits import TimeSplit
from sunledger.session import checkpoint

MIN_TRAIN_ROWS = 20
LAGS = {"lag_15m": 15 * MINUTE, "lag_30m": 30 * MINUTE, "lag_24h": DAY}

Solver = Callable[[np.ndarray], np.ndarray]


def _make_solver_udf(solver: Solver, matrix_size: int) -> Callable[[Column], Column]:
    """Build a UDF that maps flattened covariance matrices to coefficients, or to null if there is no solution."""

    @F.pandas_udf("array<double>")
    def solve(flat_covariances: pd.Series) -> pd.Series:
        matrices = np.array(flat_covariances.tolist(), dtype=float).reshape(
            -1, matrix_size, matrix_size
        )
        finite_mask = np.isfinite(matrices).all(axis=(1, 2))
        coefficients = np.full((len(matrices), matrix_size - 1), np.nan)
        coefficients[finite_mask] = solver(matrices[finite_mask])
        return pd.Series(
            [None if np.isnan(row).any() else row for row in coefficients], dtype=object
        )

    return solve


def _weighted_sum(values: Sequence[Column]) -> Column:
    return sum(F.col("coefficients")[i] * value for i, value in enumerate(values))


def fit_per_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    is_train: Column,
    solver: Solver,
    min_train_rows: int = MIN_TRAIN_ROWS,
) -> DataFrame:
    """Fit one model per group and return `train_rows`, `test_rows`, `intercept`, `coefficients` and `test_rmse`.

    The last three are null for groups with too few training rows. Scans `df` twice: to fit and to evaluate.
    """
    variables = [
        F.when(is_train, F.col(name).cast("double")) for name in (*features, LABEL)
    ]
    indices = range(len(variables))

    @cache
    def covariance(i: int, j: int) -> Column:
        if i == j:
            return population_std(variables[i]) ** 2
        return F.covar_pop(variables[i], variables[j]) if i < j else covariance(j, i)

    moments_df = df.groupBy(*keys).agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(~is_train).alias("test_rows"),
        F.array(*map(F.avg, variables)).alias("means"),
        F.array(*(covariance(i, j) for i in indices for j in indices)).alias(
            "covariances"
        ),
    )
    # Spark evaluates a UDF on every row regardless of enclosing conditions, so mask small groups in its input.
    nan_matrix = F.array_repeat(F.lit(float("nan")), len(variables) ** 2)
    covariances = F.when(
        F.col("train_rows") >= min_train_rows, F.col("covariances")
    ).otherwise(nan_matrix)
    *feature_means, label_mean = (F.col("means")[i] for i in indices)
    models = LookupTable(
        moments_df.withColumn(
            "coefficients", _make_solver_udf(solver, len(variables))(covariances)
        )
        .withColumn("intercept", label_mean - _weighted_sum(feature_means))
        .select(*keys, "train_rows", "test_rows", "intercept", "coefficients"),
        keys,
    )
    residual = (
        F.col(LABEL)
        - F.col("intercept")
        - _weighted_sum([F.col(name) for name in features])
    )
    rmse_df = (
        models.join_to(df.where(~is_train))
        .groupBy(*keys)
        .agg(rmse(residual).alias("test_rmse"))
    )
    return models.rows.join(rmse_df, list(keys), "left")


def fit_per_inverter_models(
    split: TimeSplit,
    estimator: ElasticNet = ElasticNet(),
    min_train_rows: int = MIN_TRAIN_ROWS,
) -> DataFrame:
    """Fit and evaluate an elastic net for each inverter, using the fleet-wide train/test cutoff."""
    solver = partial(
        normal_equations.elastic_net,
        penalty=estimator.penalty,
        l1_ratio=estimator.l1_ratio,
    )
    examples = split.examples.where(all_not_null(*INVERTER_KEY))
    return fit_per_group(
        examples,
        INVERTER_KEY,
        estimator.features,
        split.is_train,
        solver,
        min_train_rows,
    )


def build_lag_features(readings: DataFrame) -> DataFrame:
    """Return each plant's mean power and its lagged values, for timestamps where every lag is available.

    Each value is shifted forward to the timestamps that use it, which avoids gap filling and sorting. A timestamp
    has at most one value per lag, so map-side aggregation would use up task memory without shrinking the shuffle.
    """
    mean_power_df = (
        readings.where(is_finite(LABEL))
        .groupBy(*PLANT_TIME_KEY)
        .agg(F.avg(LABEL).alias("value"))
    )
    lag_by_col = {LABEL: 0, **LAGS}
    return (
        mean_power_df.withColumn("lag", F.explode(F.lit(list(lag_by_col.values()))))
        .withColumn("ts", shift_time("ts", F.col("lag")))
        .repartition(*PLANT_TIME_KEY)
        .groupBy(*PLANT_TIME_KEY)
        .agg(
            *(
                F.max(F.when(F.col("lag") == lag, F.col("value"))).alias(name)
                for name, lag in lag_by_col.items()
            )
        )
        .where(all_not_null(*lag_by_col))
    )


def fit_plant_autoregression(
    readings: DataFrame, split: TimeSplit, min_train_cases: int = MIN_TRAIN_ROWS
) -> DataFrame:
    """Fit a least-squares autoregression of each plant's mean power on its 15-minute, 30-minute and 24-hour lags."""
    lagged_df = checkpoint(build_lag_features(readings))
    models_df = fit_per_group(
        lagged_df,
        ["plant_id"],
        list(LAGS),
        split.is_train,
        normal_equations.least_squares,
        min_train_cases,
    )
    return models_df.select(
        "plant_id",
        F.col("train_rows").alias("train_cases"),
        F.col("test_rows").alias("test_cases"),
        "intercept",
        *(F.col("coefficients")[i].alias(name) for i, name in enumerate(LAGS)),
        "test_rmse",
    )
