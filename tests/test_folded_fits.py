"""Tests that fitting with map-side aggregation gives the same results as fitting on every row."""

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from sunledger.columns import FEATURES, LABEL
from sunledger.errors import MalformedInputError
from sunledger.models.estimators import VECTOR, ElasticNet
from sunledger.operators import ordering
from sunledger.sources.literals import create_local_dataframe
from tests.comparison import assert_same_rows, get_physical_plan
from tests.fleets import to_examples_df, elastic_net_objective, generate_fleet_readings
from tests.tables import INF, NAN


def test_linear_fit_on_summary_points_matches_full_fit(spark, monkeypatch):
    examples = to_examples_df(spark, generate_fleet_readings())
    calls = []
    original_fit = LinearRegression.fit
    monkeypatch.setattr(
        LinearRegression, "fit", lambda *args: calls.append(args) or original_fit(*args)
    )
    model = ElasticNet().fit(examples)
    [(estimator, summary_df)] = calls
    summary, full = (
        df.select(*FEATURES, LABEL).toPandas().to_numpy(float)
        for df in (summary_df, examples)
    )
    assert len(summary) <= 16
    np.testing.assert_allclose(
        np.cov(summary.T, bias=True), np.cov(full.T, bias=True), 1e-9, 1e-9
    )

    vectors_df = model.with_vector(examples)
    assert_same_rows(
        model.predict(examples), model.regressor.transform(vectors_df).drop(VECTOR)
    )
    objective = elastic_net_objective(full[:, :-1], full[:, -1])
    regressors = (model.regressor, original_fit(estimator, vectors_df))
    summary_loss, full_loss = (
        objective(regressor.intercept, regressor.coefficients.toArray())
        for regressor in regressors
    )
    assert summary_loss == pytest.approx(full_loss, rel=1e-7)
    assert "UDF" not in get_physical_plan(model.predict(examples))


@pytest.mark.parametrize("gap", [None, NAN, -INF])
def test_linear_fit_rejects_null_or_non_finite_features(spark, gap):
    corrupted_dc_power = F.when(F.col("hour") == 3, gap).otherwise(F.col("dc_power"))
    with pytest.raises(MalformedInputError):
        ElasticNet().fit(
            to_examples_df(spark, generate_fleet_readings()).withColumn(
                "dc_power", corrupted_dc_power
            )
        )


def test_bin_edges_are_exact_without_a_full_sort(spark, monkeypatch):
    rng = np.random.default_rng(1)
    sort_sizes = []
    running_totals = ordering.running_totals
    extremes = rng.choice(
        [-1.7e308, -1e290, -5e-324, -0.0, 0.0, 1e-310, 1.0, 1 + 2**-52, 1.7e308], 40_000
    )
    values = np.column_stack(
        [rng.uniform(500, 900, 40_000), rng.uniform(-3, -1, 40_000), extremes]
    )
    values_df = create_local_dataframe(
        spark, values.tolist(), "high double, low double, extreme double"
    ).localCheckpoint()
    monkeypatch.setattr(
        ordering,
        "running_totals",
        lambda df, *args: sort_sizes.append(df.count()) or running_totals(df, *args),
    )

    edges = ordering.equal_frequency_edges(
        values_df, values_df.columns, 16, [F.lit(True), F.col("high") < 600]
    )
    for actual, subset in zip(edges, (values, values[values[:, 0] < 600]), strict=True):
        expected = np.quantile(
            subset, np.arange(1, 16) / 16, axis=0, method="inverted_cdf"
        )
        assert actual == [np.unique(column).tolist() for column in expected.T]
    assert max(sort_sizes) < len(values) / 4
