"""Hourly AC power aggregates per plant, updated no matter how late a reading arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sunledger.columns import LABEL, PLANT_TIME_KEY
from sunledger.functions.numbers import is_finite, all_not_null
from sunledger.functions.times import HOUR, period_start
from sunledger.sources.tables import PartitionedTable
from sunledger.sources.warehouse import Warehouse
from sunledger.streaming.job import StreamJob, cached

KEY = ["plant_id", "hour_start"]
SCHEMA = (
    "plant_id bigint, hour_start timestamp, row_count bigint, producing_rows bigint, "
    "mean_ac_power double, max_ac_power double, batch_no bigint"
)


def _to_partial_aggregates(generation: DataFrame) -> DataFrame:
    """Convert each valid reading to a single-row partial aggregate for its plant and hour."""
    return generation.filter(all_not_null(*PLANT_TIME_KEY) & is_finite(LABEL)).select(
        "plant_id",
        period_start("ts", HOUR).alias("hour_start"),
        F.lit(1).alias("row_count"),
        (F.col(LABEL) > 0).cast("int").alias("producing_rows"),
        F.col(LABEL).alias("mean_ac_power"),
        F.col(LABEL).alias("max_ac_power"),
    )


def _merge_aggregates(partials_df: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per plant and hour."""
    return partials_df.groupBy(*KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("producing_rows").alias("producing_rows"),
        (F.sum(F.col("mean_ac_power") * F.col("row_count")) / F.sum("row_count")).alias(
            "mean_ac_power"
        ),
        F.max("max_ac_power").alias("max_ac_power"),
        F.max("batch_no").alias("batch_no"),
    )


class HourlyPowerJob(StreamJob):
    """Merges each batch's hourly aggregates into the output table.

    Hourly windows never close, so a streaming aggregation would keep state for every plant and hour
    indefinitely. The output table already holds that state, and a batch rewrites only the affected partitions,
    each spanning `partition_hours` hours. Each row records the last batch merged into it, so a replayed
    batch is not counted twice.
    """

    name = "hourly_power"

    def __init__(
        self, warehouse: Warehouse, generation: DataFrame, partition_hours: int = 1
    ):
        super().__init__(warehouse)
        self._summaries = _to_partial_aggregates(generation)
        self._table = PartitionedTable.by_hours(
            self.spark, self.table_path, SCHEMA, "hour_start", partition_hours
        )

    def writer(self) -> DataStreamWriter:
        return self._summaries.writeStream.foreachBatch(self._upsert)

    def result(self) -> DataFrame:
        return self._table.read().drop("batch_no")

    def _upsert(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(
            _merge_aggregates(
                batch_df.withColumn("batch_no", F.lit(batch_no).cast("long"))
            )
        ) as hourly_df:

            def merge_batch(target_df: DataFrame) -> DataFrame:
                return _merge_aggregates(
                    target_df.unionByName(
                        hourly_df.join(target_df, [*KEY, "batch_no"], "left_anti")
                    )
                )

            self._table.merge(hourly_df, merge_batch)
