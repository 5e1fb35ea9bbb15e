"""Training jobs shuffle and persist only the example data they need."""

import pytest
from pyspark.sql import DataFrameWriter

from sunledger.columns import FEATURES, LABEL
from sunledger.models.estimators import BoostedTrees
from sunledger.queries.catalog import QUERIES
from tests.comparison import get_physical_plan
from tests.fleets import SMALL_GBT, generate_fleet_readings
from tests.tables import write_tables


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    """Write synthetic feeds for a plant with one inverter."""
    rows = {"generation_iso": [], "weather": []}
    for row in generate_fleet_readings(inverters=("A",)).itertuples():
        key = (f"{row.ts:%Y-%m-%d %H:%M:%S}", row.plant_id, row.source_key)
        received_at = row.ts.to_pydatetime()
        rows["generation_iso"].append(
            (*key, row.dc_power, row.ac_power, None, received_at)
        )
        rows["weather"].append(
            (
                *key,
                row.ambient_temperature,
                row.module_temperature,
                row.irradiation,
                received_at,
            )
        )
    return write_tables(tmp_path_factory.mktemp("feeds"), rows)


@pytest.fixture
def joins_stored_by(spark, feeds, monkeypatch):
    """Provide a function that runs a query with a small GBT and returns the DataFrames written directly from the feeds."""
    written_dfs = []
    small_regressor = SMALL_GBT.regressor()

    def spy_on_write(write):
        return lambda writer, *args: written_dfs.append(writer._df) or write(
            writer, *args
        )

    def run_query(name):
        assert QUERIES[name](spark, feeds).count()
        return [df for df in written_dfs if "date_time:string" in get_physical_plan(df)]

    monkeypatch.setattr(BoostedTrees, "regressor", lambda _: small_regressor.copy())
    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, spy_on_write(getattr(DataFrameWriter, method))
        )
    return run_query


@pytest.mark.parametrize("name", ["stream_predictions", "feature_importances"])
def test_single_fit_persists_only_training_columns_without_rebalance(
    joins_stored_by, name
):
    [examples_df] = joins_stored_by(name)
    assert examples_df.columns == ["ts", LABEL, *FEATURES]
    assert "REBALANCE" not in get_physical_plan(examples_df)


@pytest.mark.parametrize("name", ["retrain_and_promote", "model_comparison"])
def test_evaluation_examples_exclude_inverter_ids(joins_stored_by, name):
    [examples_df] = joins_stored_by(name)
    assert examples_df.columns == ["ts", LABEL, *FEATURES, "day_no"]


def test_training_and_scoring_share_one_feed_join(joins_stored_by):
    assert len(joins_stored_by("score_with_saved_model")) == 1
