from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor

from sunledger.columns import FEATURES
from sunledger.errors import MissingInputError, NotEnoughDataError
from sunledger.models import features
from sunledger.models.estimators import VECTOR, BoostedTrees, ElasticNet, PowerModel
from sunledger.operators.splits import split_by_time
from sunledger.queries import inputs, models
from tests.comparison import assert_same_rows, collect_rows
from tests.fleets import (
    SMALL_GBT,
    to_examples_df,
    elastic_net_objective,
    generate_fleet_readings,
    compute_min_objective,
)
from tests.tables import make_timestamp


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_linear_fit_minimizes_objective(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train = inputs.build_baseline_split(spark, data_dir).train.toPandas()
    x = train[list(FEATURES)].to_numpy(float)
    y = train.ac_power.to_numpy()
    terms = models.linear_fit(spark, data_dir).toPandas()

    assert list(terms.term) == ["intercept", *FEATURES]
    assert set(terms.train_rows) == {len(train)}
    np.testing.assert_allclose(terms.std_dev, [np.nan, *x.std(axis=0)])
    loss = elastic_net_objective(x, y)(
        terms.coefficient[0], terms.coefficient[1:].to_numpy()
    )
    assert loss == pytest.approx(compute_min_objective(x, y), rel=1e-6)


@pytest.mark.parametrize("power", [0.0, 0.1])
def test_constant_label_produces_intercept_only_model(spark, power):
    model = (
        ElasticNet()
        .fit(to_examples_df(spark, generate_fleet_readings().assign(ac_power=power)))
        .regressor
    )
    assert model.intercept == pytest.approx(power)
    assert not model.coefficients.toArray().any()


@pytest.mark.parametrize("estimator", [ElasticNet(), SMALL_GBT])
def test_fit_accepts_single_row_and_rejects_empty_input(spark, estimator):
    single_row_df = to_examples_df(spark, generate_fleet_readings()[:1])
    assert estimator.fit(single_row_df).score(
        single_row_df
    ).first().residual == pytest.approx(0)
    with pytest.raises(NotEnoughDataError):
        estimator.fit(single_row_df.limit(0))


def test_trees_fit_on_aggregated_cells_match_row_level_fit(spark):
    examples = to_examples_df(spark, generate_fleet_readings(steps=600))
    model = BoostedTrees(
        ("irradiation", "ambient_temperature"), trees=4, max_depth=3, max_bins=8
    ).fit(examples)

    vectors_df = model.with_vector(examples).withMetadata(VECTOR, {})
    assert vectors_df.select(VECTOR).distinct().count() <= 64
    reference_model = GBTRegressor(
        labelCol="ac_power", maxIter=4, maxDepth=3, maxBins=9
    ).fit(vectors_df)
    assert_same_rows(
        model.predict(examples), reference_model.transform(vectors_df).drop(VECTOR)
    )
    np.testing.assert_allclose(
        model.regressor.featureImportances, reference_model.featureImportances
    )


def test_trees_are_independent_of_row_order(spark, small_dir):
    split = inputs.build_baseline_split(spark, small_dir)
    first, second = (
        SMALL_GBT.fit(split.train.repartition(num_partitions, "ac_power"))
        for num_partitions in (2, 7)
    )
    assert collect_rows(first.predict(split.test)) == collect_rows(
        second.predict(split.test)
    )


def test_weather_only_trees_ignore_dc_power(spark):
    readings = generate_fleet_readings()
    model = replace(SMALL_GBT, features=features.WEATHER_ONLY_FEATURES).fit(
        to_examples_df(spark, readings)
    )
    scored_dfs = (
        model.predict(to_examples_df(spark, pdf))
        for pdf in (readings, readings.assign(dc_power=1.0))
    )
    assert_same_rows(*(df.drop("dc_power") for df in scored_dfs))


def test_adds_derived_features(spark):
    timestamps = [make_timestamp(f"{month:02}-01 23:45") for month in range(1, 13)]
    readings = generate_fleet_readings()[:12].assign(
        ts=timestamps, month=range(1, 13), irradiation=0.5, module_temperature=40.0
    )
    features_df = features.with_derived_features(
        to_examples_df(spark, readings.assign(ambient_temperature=25.0))
    )
    seasons = [0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3, 0]
    expected = [
        (ts, ts.isoweekday(), season, 20.0, 15.0)
        for ts, season in zip(timestamps, seasons)
    ]
    assert_same_rows(features_df.select("ts", *features.DERIVED_FEATURES), expected)


@pytest.mark.parametrize("estimator", [ElasticNet(("hour", "dc_power")), SMALL_GBT])
def test_save_and_load_preserves_predictions(spark, tmp_path, estimator):
    readings = generate_fleet_readings()
    examples = to_examples_df(
        spark,
        pd.concat(
            [
                readings,
                readings[:1].assign(dc_power=-1e9),
                readings[:1].assign(dc_power=1e9),
            ]
        ),
    )
    with pytest.raises(MissingInputError, match="No finished model"):
        PowerModel.load(spark, str(tmp_path))

    model = estimator.fit(to_examples_df(spark, readings))
    model.save(spark, str(tmp_path), note="kept")
    loaded = PowerModel.load(spark, str(tmp_path))
    assert (loaded.name, loaded.features) == (model.name, estimator.features)
    assert PowerModel.card(spark, str(tmp_path))["note"] == "kept"
    assert collect_rows(loaded.predict(examples)) == collect_rows(
        model.predict(examples)
    )
