"""Streaming aggregations, upserted into output tables.

Neither aggregation uses a watermark, because late rows must always be counted. State still stays small: one
aggregation buffer per inverter, or four per model per day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sunledger.columns import INVERTER_KEY, LABEL, READING_KEY
from sunledger.functions.metrics import error_summary, row_count
from sunledger.functions.numbers import is_finite, all_not_null
from sunledger.functions.times import arrived_late
from sunledger.operators.evaluation import with_residuals
from sunledger.sources.tables import HASH_BUCKETS, PartitionedTable
from sunledger.sources.warehouse import Warehouse
from sunledger.streaming.job import StreamJob, for_each_batch


def aggregate_inverter_status(generation: DataFrame) -> DataFrame:
    """Return each inverter's latest reading by event time, last producing time, and total and late row counts."""
    latest_reading = F.max(F.struct("ts", "received_at", LABEL))
    return (
        generation.filter(all_not_null(*READING_KEY) & is_finite(LABEL))
        .groupBy(*INVERTER_KEY)
        .agg(
            latest_reading["ts"].alias("last_ts"),
            latest_reading[LABEL].alias("last_ac_power"),
            F.max(F.when(F.col(LABEL) > 0, F.col("ts"))).alias("last_producing_ts"),
            row_count(),
            F.count_if(arrived_late()).alias("late_rows"),
        )
    )


def compute_sliding_window_errors(
    scored_df: DataFrame, duration: str = "24 hours", slide: str = "6 hours"
) -> DataFrame:
    """Compute each model's error metrics over sliding event-time windows."""
    return (
        with_residuals(scored_df)
        .withColumn("window", F.window("ts", duration, slide))
        .groupBy("model", F.col("window.start").alias("window_start"))
        .agg(*error_summary())
    )


class AggregateUpsertJob(StreamJob):
    """Upserts the aggregate rows updated by each batch.

    The table is partitioned by the date of `time_column` if given, or else hash-partitioned by key into `buckets`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        aggregate_df: DataFrame,
        key: Sequence[str],
        time_column: str | None = None,
        buckets: int = HASH_BUCKETS,
    ):
        super().__init__(warehouse)
        self._summary, self._key = aggregate_df, key
        schema = aggregate_df.schema.toNullable().toDDL()
        if time_column:
            self._table = PartitionedTable.by_date(
                self.spark, self.table_path, schema, time_column
            )
        else:
            self._table = PartitionedTable.by_hash(
                self.spark, self.table_path, schema, key, buckets
            )

    def writer(self) -> DataStreamWriter:
        sink = for_each_batch(
            self._summary,
            lambda changes_df, _: self._table.upsert(changes_df, self._key),
        )
        return sink.outputMode("update")

    def result(self) -> DataFrame:
        return self._table.read()


class InverterStatusJob(AggregateUpsertJob):
    name = "inverter_status"

    def __init__(
        self, warehouse: Warehouse, generation: DataFrame, buckets: int = HASH_BUCKETS
    ):
        super().__init__(
            warehouse,
            aggregate_inverter_status(generation),
            INVERTER_KEY,
            buckets=buckets,
        )


class ErrorMonitorJob(AggregateUpsertJob):
    name = "error_monitor"

    def __init__(self, warehouse: Warehouse, scored_df: DataFrame):
        super().__init__(
            warehouse,
            compute_sliding_window_errors(scored_df),
            ["model", "window_start"],
            "window_start",
        )
