"""Tests comparing batch scoring of boosted trees with MLlib predictions on the same synthetic examples."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel
from sunledger.models.estimators import VECTOR, BoostedTrees
from sunledger.operators.splits import split_by_time
from tests.fleets import SMALL_GBT, to_examples_df, generate_fleet_readings

# These trees have more leaves than there are bits in a machine word.
DEEP_TREES = BoostedTrees(trees=3, max_depth=8)


@pytest.mark.parametrize(
    "trees",
    [SMALL_GBT, DEEP_TREES, BoostedTrees(("hour", "month"), trees=2, max_depth=2)],
)
def test_batch_predictions_match_mllib_without_per_row_traversal(
    spark, monkeypatch, trees
):
    examples = to_examples_df(spark, generate_fleet_readings())
    model = trees.fit(examples.where("day <= 5"))
    mllib_scored_df = model.regressor.transform(
        model.with_vector(examples)
    ).withColumnRenamed("prediction", "walked")
    monkeypatch.setattr(
        GBTRegressionModel,
        "transform",
        lambda *_: pytest.fail("Rows were scored one by one."),
    )
    results = model.predict(mllib_scored_df.drop(VECTOR)).toPandas()
    np.testing.assert_allclose(results.prediction, results.walked, rtol=1e-12)
