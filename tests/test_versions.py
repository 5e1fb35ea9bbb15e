import numpy as np
import pytest

from sunledger.errors import MissingInputError
from sunledger.models.estimators import BoostedTrees
from sunledger.plans.versions import ModelRegistry, retrain_and_promote
from tests.comparison import assert_same_rows, collect_rows
from tests.fleets import to_examples_df, generate_fleet_readings

# The month feature is constant in these tests, so each version predicts the mean of its training labels.
MEAN_ONLY_GBT = BoostedTrees(("month",), trees=1, max_depth=1)


def test_promotes_only_versions_that_outperform_serving_model(spark, warehouse):
    examples_df = to_examples_df(
        spark,
        generate_fleet_readings(steps=10).assign(
            ac_power=np.repeat([10.0, 30.0, 5.0, 35.0, 17.5], 6)
        ),
    )
    assert_same_rows(
        retrain_and_promote(warehouse, examples_df, MEAN_ONLY_GBT),
        [
            (1, 6, 6, 20.0, None, None, None, True, False),
            (2, 12, 6, 15.0, None, 1, 5.0, False, False),
            (3, 18, 6, 20.0, None, 1, 25.0, True, True),
            (4, 24, 6, 2.5, None, 3, 2.5, False, False),
        ],
    )
    registry = ModelRegistry(warehouse)
    assert [
        model.predict(examples_df).first().prediction
        for model in (registry.in_service(), registry.load(2))
    ] == [15, 20]


def test_no_serving_model_without_training_examples(spark, warehouse):
    assert (
        collect_rows(
            retrain_and_promote(
                warehouse,
                to_examples_df(spark, generate_fleet_readings()[:0]),
                MEAN_ONLY_GBT,
            )
        )
        == []
    )
    with pytest.raises(MissingInputError, match="in service"):
        ModelRegistry(warehouse).in_service()
