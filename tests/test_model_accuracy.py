"""Tests for held-out accuracy of the model queries with their production hyperparameters.

A full fit takes about 30 seconds even on small data, so all queries run once, concurrently. Queries that
train boosted trees on the same binned data with the same hyperparameters share a cached model.
"""

from collections import defaultdict
from threading import Lock

import numpy as np
import pytest

from sunledger.columns import FEATURES, LINEAR_MODEL, TREE_MODEL
from sunledger.models.estimators import BoostedTrees
from sunledger.queries import inputs
from sunledger.queries.catalog import QUERIES
from sunledger.session import run_concurrently
from tests.comparison import assert_same_rows, run_sql

READING_COLUMNS = ["ts", "plant_id", "source_key", "ac_power"]
TEST_SET_SCORING_QUERIES = [
    "gbt_predictions",
    "extended_feature_model",
    "prediction_attributions",
]
TRAINING_QUERIES = [
    "tree_grid_search",
    "train_and_evaluate",
    "blocked_cross_validation",
    "split_sensitivity",
    "retrain_and_promote",
    "model_comparison",
    "weather_only_predictions",
    "linear_predictions",
    "feature_importances",
    "boosting_curve",
    "score_with_saved_model",
    "stream_predictions",
    *TEST_SET_SCORING_QUERIES,
]
TEST_SIDE_SQL = f"{inputs.SIDES_SQL} SELECT {', '.join(READING_COLUMNS)} FROM sides WHERE side = 'test'"
SCORABLE_SQL = f"""{inputs.SIDES_SQL} SELECT {", ".join(READING_COLUMNS)} FROM raw
    WHERE irradiation > 0 AND {" AND ".join(f"isfinite({name})" for name in FEATURES[:4])}"""


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    original_boost = BoostedTrees.boost
    model_cache = {}
    locks = defaultdict(Lock)

    def cached_boost(estimator, binned_data):
        bin_edges = str(binned_data.steps[0].getSplitsArray())
        key = (
            estimator,
            bin_edges,
            binned_data.vectors.selectExpr("bit_xor(xxhash64(*))").first()[0],
        )
        with locks[key]:
            if key not in model_cache:
                model_cache[key] = original_boost(estimator, binned_data)
        return model_cache[key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BoostedTrees, "boost", cached_boost)
        return dict(
            zip(
                TRAINING_QUERIES,
                run_concurrently(
                    spark,
                    lambda name: QUERIES[name](spark, medium_dir),
                    TRAINING_QUERIES,
                ),
            )
        ).get


def r_squared(scored) -> float:
    return 1 - np.mean((scored.ac_power - scored.prediction) ** 2) / np.var(
        scored.ac_power
    )


def test_gbt_meets_r2_threshold_and_outperforms_linear_model(results):
    metrics = results("model_comparison").toPandas().set_index("model")
    assert metrics.r2[TREE_MODEL] >= 0.9
    assert metrics.rmse[TREE_MODEL] < metrics.rmse[LINEAR_MODEL]


@pytest.mark.parametrize("name", TEST_SET_SCORING_QUERIES)
def test_predictions_cover_test_set_and_meet_r2_threshold(results, medium_dir, name):
    assert_same_rows(
        results(name).select(READING_COLUMNS), run_sql(TEST_SIDE_SQL, medium_dir)
    )
    assert r_squared(results(name).toPandas()) >= 0.9


def test_stored_predictions_and_metrics_agree(results):
    predictions = results("train_and_evaluate").toPandas()
    metrics = results("model_comparison").toPandas().set_index("model")
    for model, scored in predictions.groupby("model"):
        assert len(scored) == metrics.test_rows[model]
        assert r_squared(scored) == pytest.approx(metrics.r2[model], abs=0.005)
    assert (predictions.residual == predictions.ac_power - predictions.prediction).all()


@pytest.mark.parametrize("name", ["weather_only_predictions", "linear_predictions"])
def test_simpler_models_outperform_train_mean_baseline(
    spark, results, medium_dir, name
):
    assert_same_rows(
        results(name).select(READING_COLUMNS), run_sql(TEST_SIDE_SQL, medium_dir)
    )
    scored = results(name).toPandas()
    train_mean = (
        inputs.build_baseline_split(spark, medium_dir).train.toPandas().ac_power.mean()
    )
    assert np.mean(scored.residual**2) <= 0.8**2 * np.mean(
        (scored.ac_power - train_mean) ** 2
    )


def test_irradiation_and_dc_power_dominate_feature_importances(results):
    importances = (
        results("feature_importances").toPandas().set_index("feature").importance
    )
    assert importances.is_monotonic_decreasing
    assert importances.sum() == pytest.approx(1)
    assert importances["irradiation"] + importances["dc_power"] >= 0.7


def test_train_rmse_decreases_monotonically_over_boosting_iterations(results):
    curve = results("boosting_curve").toPandas()
    assert len(curve) == 60
    assert curve.train_rmse.is_monotonic_decreasing
    assert curve.test_rmse.iloc[-1] < curve.test_rmse.iloc[0]


def test_best_grid_search_model_meets_r2_threshold(results):
    (best,) = results("tree_grid_search").where("is_best").collect()
    assert (
        1 - best.test_rmse**2 / np.var(results("gbt_predictions").toPandas().ac_power)
        >= 0.9
    )


def test_gbt_meets_r2_thresholds_across_splits_and_folds(results):
    sweep = results("split_sensitivity").toPandas()
    assert list(sweep.train_pct) == [30, 40, 50, 60, 70]
    assert sweep.r2[sweep.train_rows >= 10_000].min() >= 0.9
    folds = (
        results("blocked_cross_validation")
        .toPandas()
        .pivot(index="fold", columns="model", values="r2")
    )
    assert len(folds) == 5
    assert (folds[TREE_MODEL] > folds[LINEAR_MODEL]).all()
    assert folds[TREE_MODEL].min() >= 0.85


def test_model_versions_with_enough_training_data_meet_r2_threshold(results):
    history = results("retrain_and_promote").toPandas()
    assert sorted(history.version) == [1, 2, 3, 4]
    assert history.r2[history.train_rows >= 10_000].min() >= 0.9
    assert list(history.version[history.in_service]) == [
        history.version[history.promoted].max()
    ]


def test_saved_model_imputes_only_missing_ac_power(results, medium_dir):
    assert_same_rows(
        results("score_with_saved_model").select(READING_COLUMNS),
        run_sql(SCORABLE_SQL, medium_dir),
    )
    imputed = results("score_with_saved_model").toPandas()
    assert imputed.estimated.any()
    assert (imputed.estimated == imputed.ac_power.isna()).all()
    assert (imputed.filled_power == imputed.ac_power.fillna(imputed.prediction)).all()
    assert r_squared(imputed[~imputed.estimated]) >= 0.9


def test_streaming_predictions_after_cutoff_meet_r2_threshold(results, medium_dir):
    expected = run_sql(
        f"{SCORABLE_SQL} AND ts > (SELECT cutoff FROM baseline)", medium_dir
    )
    assert_same_rows(results("stream_predictions").select(READING_COLUMNS), expected)
    assert (
        r_squared(results("stream_predictions").toPandas().dropna(subset="residual"))
        >= 0.9
    )
