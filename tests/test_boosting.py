"""Tests for gradient boosting on packed cells, using synthetic examples."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from sunledger.models import boosting, estimators
from sunledger.models.estimators import PowerModel
from sunledger.operators.splits import split_by_time
from tests.comparison import collect_rows
from tests.fleets import SMALL_GBT, to_examples_df, generate_fleet_readings


@pytest.fixture
def pack_cells(monkeypatch):
    """Return a function that forces packed training at any data size and makes MLlib's row-wise fit fail the test."""

    def force_packing(cells_per_task: int = 500) -> None:
        monkeypatch.setattr(estimators, "PACKED_FROM_CELLS", 0)
        monkeypatch.setattr(
            boosting, "CELLS_PER_TASK", (cells_per_task, cells_per_task)
        )
        monkeypatch.setattr(
            GBTRegressor, "fit", lambda *_: pytest.fail("The cells were not packed.")
        )

    return force_packing


@pytest.fixture
def passes(monkeypatch):
    """Record one list entry per `treeReduce` call, i.e. per pass over the packed cells."""
    calls, original_tree_reduce = [], RDD.treeReduce
    monkeypatch.setattr(
        RDD, "treeReduce", lambda *args: calls.append(1) or original_tree_reduce(*args)
    )
    return calls


def test_packed_trees_are_unaffected_by_partitioning_and_save_load(
    spark, pack_cells, configure, monkeypatch, tmp_path
):
    examples = to_examples_df(spark, generate_fleet_readings())
    pack_cells(1000)
    baseline = SMALL_GBT.fit(examples)
    pack_cells(200)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "30"})
    monkeypatch.setattr(boosting, "BLOCK_CELLS", 50)
    SMALL_GBT.fit(examples.repartition(5)).save(spark, str(tmp_path))
    assert collect_rows(
        PowerModel.load(spark, str(tmp_path)).predict(examples)
    ) == collect_rows(baseline.predict(examples))


@pytest.mark.parametrize("power", [0.0, 0.1])
def test_packed_trees_do_not_split_a_constant_label(spark, pack_cells, power):
    examples = to_examples_df(spark, generate_fleet_readings().assign(ac_power=power))
    pack_cells()
    model = replace(SMALL_GBT, features=("hour", "irradiation")).fit(examples)
    assert model.regressor.totalNumNodes == SMALL_GBT.trees
    assert model.predict(examples).first().prediction == pytest.approx(power)


def test_fit_each_shares_passes_across_subsets(spark, pack_cells, passes):
    examples = to_examples_df(spark, generate_fleet_readings())
    subsets = [F.col("day") <= 2, F.col("day") <= 5]
    pack_cells()
    models = SMALL_GBT.fit_each(examples, subsets)
    assert len(passes) == SMALL_GBT.trees * SMALL_GBT.max_depth
    for model, subset in zip(models, subsets):
        assert collect_rows(model.predict(examples)) == collect_rows(
            SMALL_GBT.fit(examples.filter(subset)).predict(examples)
        )


def test_packing_scans_input_twice_and_merges_small_partitions(spark):
    rows_read = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize(range(600), 12).map(
        lambda n: rows_read.add(1) or (n % 5, n % 7, -0.5, 2)
    )
    cells_df = spark.createDataFrame(
        rdd, "one int, other int, label double, weight long"
    )
    packed = boosting.pack(cells_df, 600, max_values=7)
    assert rows_read.value == 2 * 600 and packed.blocks.count() == 1
    assert [values.tolist() for values in packed.values] == [
        [*range(5)],
        [*range(7)],
    ] and packed.mass == 600
    assert boosting.pack(cells_df, 600, max_values=6) is None
