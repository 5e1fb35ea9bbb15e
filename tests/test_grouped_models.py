from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from sunledger.columns import FEATURES
from sunledger.models import grouped
from sunledger.operators.splits import split_by_time
from sunledger.queries import inputs, models
from tests.comparison import collect_rows
from tests.fleets import (
    to_clean_df,
    to_examples_df,
    elastic_net_objective,
    generate_fleet_readings,
    compute_min_objective,
)
from tests.tables import make_timestamp


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_per_inverter_models_minimize_objective(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    inverter_groups = (
        inputs.build_baseline_split(spark, data_dir)
        .with_side()
        .toPandas()
        .groupby(["plant_id", "source_key"])
    )
    fitted_models = models.per_inverter_models(spark, data_dir).collect()
    assert len(fitted_models) == inverter_groups.ngroups

    for model in fitted_models:
        group = inverter_groups.get_group((model.plant_id, model.source_key))
        train = group[group.side == "train"]
        test = group[group.side == "test"]
        assert (model.train_rows, model.test_rows) == (len(train), len(test))
        if len(train) < 20:
            assert (model.intercept, model.coefficients, model.test_rmse) == (
                None,
                None,
                None,
            )
            continue
        x = train[list(FEATURES)].to_numpy(float)
        y = train.ac_power.to_numpy()
        weights = np.array(model.coefficients)
        assert elastic_net_objective(x, y)(model.intercept, weights) == pytest.approx(
            compute_min_objective(x, y)
        )
        residuals = (
            test.ac_power
            - model.intercept
            - test[list(FEATURES)].to_numpy(float) @ weights
        )
        assert model.test_rmse == (
            pytest.approx(np.mean(residuals**2) ** 0.5) if len(test) else None
        )


def test_fits_inverter_with_constant_power_and_no_test_rows(spark):
    constant_readings = generate_fleet_readings(steps=30, inverters=("dead",)).assign(
        ac_power=0.1
    )
    models_df = grouped.fit_per_inverter_models(
        split_by_time(
            to_examples_df(
                spark, pd.concat([generate_fleet_readings(), constant_readings])
            )
        )
    )
    assert collect_rows(models_df.where("source_key = 'dead'")) == [
        (1, "dead", 30, 0, pytest.approx(0.1), [0] * 7, None)
    ]


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "awkward_dir"])
def test_autoregression_matches_least_squares_on_exact_lags(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cutoff = pd.Timestamp(
        inputs.build_baseline_split(spark, data_dir).cutoff_micros, unit="us"
    )
    readings = pd.DataFrame(
        collect_rows(
            inputs.load_clean_readings(spark, data_dir).select(
                "plant_id", "ts", "ac_power"
            )
        )
    )
    models_by_plant = {
        row.plant_id: row
        for row in models.plant_autoregression(spark, data_dir).collect()
    }

    for plant_id, group in readings[np.isfinite(readings[2])].groupby(0):
        series = group.groupby(1)[2].mean()
        lagged = pd.concat(
            [series.shift(freq=f"{lag}min") for lag in (0, 15, 30, 1440)], axis=1
        ).dropna()
        if lagged.empty:
            continue
        model = models_by_plant.pop(plant_id)
        is_train = lagged.index <= cutoff
        x = np.column_stack([np.ones(len(lagged)), lagged.iloc[:, 1:]])
        y = lagged.iloc[:, 0].to_numpy()
        assert (model.train_cases, model.test_cases) == (
            is_train.sum(),
            (~is_train).sum(),
        )
        if model.train_cases < 20:
            assert model[3:] == (None,) * 5
            continue
        weights = np.linalg.lstsq(x[is_train], y[is_train])[0]
        assert model[3:7] == pytest.approx(weights)
        assert model.test_rmse == pytest.approx(
            np.mean((y - x @ weights)[~is_train] ** 2) ** 0.5
        )
    assert not models_by_plant


@pytest.mark.parametrize("slope", [0.0, 0.7])
def test_autoregression_has_no_unique_solution_for_constant_or_linear_series(
    spark, slope
):
    timestamps = [
        make_timestamp("03-01 00:00") + timedelta(minutes=15 * step)
        for step in range(300)
    ]
    readings = generate_fleet_readings(steps=300, inverters=("A",)).assign(
        ts=timestamps, ac_power=0.1 + slope * np.arange(300)
    )
    models_df = grouped.fit_plant_autoregression(
        to_clean_df(spark, readings), split_by_time(to_examples_df(spark, readings))
    )
    assert collect_rows(models_df) == [(1, 144, 60, None, None, None, None, None)]


def test_empty_input_produces_no_models(spark, empty_dir):
    assert collect_rows(models.per_inverter_models(spark, empty_dir)) == []
    assert collect_rows(models.plant_autoregression(spark, empty_dir)) == []
