"""Streaming predictions from the saved model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sunledger.columns import PLANT_TIME_KEY
from sunledger.functions.numbers import all_not_null
from sunledger.functions.times import calendar_parts
from sunledger.models.estimators import BoostedTrees, PowerModel
from sunledger.operators import readings
from sunledger.operators.splits import materialize_for_single_fit, split_by_time
from sunledger.plans.scoring import MODEL_NAME, fit_and_save
from sunledger.sources.feeds import Telemetry
from sunledger.sources.tables import BatchTable, HourlyLog, collect_epoch_hours
from sunledger.sources.warehouse import Warehouse
from sunledger.streaming.job import StreamJob, for_each_batch
from sunledger.streaming.pairing import ARRIVAL_SCHEMA, union_streams, join_incremental

SCHEMA = "ts timestamp, plant_id bigint, source_key string, ac_power double, prediction double, residual double"


def ensure_model(
    warehouse: Warehouse, history: Telemetry, estimator: BoostedTrees = BoostedTrees()
) -> None:
    """Fit and save a model on historical data unless one already exists, so restarts reuse the same model."""
    if not PowerModel.card(warehouse.spark, warehouse.model_path(MODEL_NAME)):
        raw_df = readings.build_raw_readings(
            history.generation(), history.weather(), keep_unmatched=False
        )
        fit_and_save(
            warehouse,
            split_by_time(
                materialize_for_single_fit(readings.examples(readings.clean(raw_df)))
            ),
            estimator,
        )


class StreamingPredictionJob(StreamJob):
    """Scores daylight readings timestamped after the saved model's training cutoff.

    Both inputs are streams. Each batch appends its readings and daylight weather to a state table, and is
    joined with the matching hourly partitions of that table. A reading is therefore scored as soon as its weather
    is available, regardless of arrival order or lateness, and the result equals scoring all rows in one batch.
    """

    name = "predictions_live"

    def __init__(self, warehouse: Warehouse, generation: DataFrame, weather: DataFrame):
        super().__init__(warehouse)
        model_path = warehouse.model_path(MODEL_NAME)
        self._model = PowerModel.load(self.spark, model_path)
        after_cutoff = F.col("ts") > F.timestamp_micros(
            F.lit(PowerModel.card(self.spark, model_path)["cutoff_micros"])
        )
        self._arrivals = union_streams(
            generation, readings.filter_daylight(weather)
        ).filter(all_not_null(*PLANT_TIME_KEY) & after_cutoff)
        self._standing = HourlyLog(
            self.spark, warehouse.state_path(self.name, "arrivals"), ARRIVAL_SCHEMA
        )
        self._scored = BatchTable(self.spark, self.table_path, SCHEMA)

    def writer(self) -> DataStreamWriter:
        return for_each_batch(
            self._arrivals.select(*self._standing.columns), self._score
        )

    def result(self) -> DataFrame:
        return self._scored.read()

    def _score(self, batch_df: DataFrame, batch_no: int) -> None:
        buffered_df = self._standing.read_hours(
            collect_epoch_hours(batch_df), before_batch=batch_no
        )
        joined_df = join_incremental(batch_df, buffered_df).withColumns(
            calendar_parts("ts")
        )
        self._scored.write(
            batch_no,
            self._model.score(
                joined_df.filter(readings.has_features(self._model.features))
            ),
        )
        self._standing.append(batch_no, batch_df)
