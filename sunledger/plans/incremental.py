"""Update raw readings incrementally with each load, without a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.columns import WEATHER_MEASURES
from sunledger.operators.readings import join_weather
from sunledger.session import run_concurrently
from sunledger.sources.feeds import union_by_name
from sunledger.sources.tables import (
    DATE_PARTITION,
    BatchTable,
    PartitionedTable,
    date_partition,
)
from sunledger.sources.warehouse import Warehouse

_READING_SCHEMA = (
    "ts timestamp, plant_id bigint, source_key string, dc_power double, ac_power double"
)
_WEATHER_MEASURES_SCHEMA = (
    "ambient_temperature double, module_temperature double, irradiation double"
)
_LOAD_METADATA_SCHEMA = f"load_no int, {DATE_PARTITION} string"


class IncrementalRawTable:
    """An incrementally maintained table of raw readings from all loads received so far.

    Each load is first written, unjoined, to the landing tables as an immutable batch. The affected date partitions
    are then rebuilt from all landed rows, so late-arriving weather and readings are joined to existing data.
    Partitions depend only on landed data, so reapplying a load is idempotent and recovers from a failed run.
    """

    def __init__(self, warehouse: Warehouse):
        spark = warehouse.spark
        table_path = warehouse.table_path
        self._generation = BatchTable(
            spark,
            table_path("landed_generation"),
            f"{_READING_SCHEMA}, {_LOAD_METADATA_SCHEMA}",
        )
        self._weather = BatchTable(
            spark,
            table_path("landed_weather"),
            f"ts timestamp, plant_id bigint, {_WEATHER_MEASURES_SCHEMA}, {_LOAD_METADATA_SCHEMA}",
        )
        self.table = PartitionedTable.by_date(
            spark,
            table_path("readings_incremental"),
            f"{_READING_SCHEMA}, {_WEATHER_MEASURES_SCHEMA}, load_no int",
        )

    def apply(self, load_no: int, generation: DataFrame, weather: DataFrame) -> None:
        """Apply one load. `load_no` is the idempotency key: input already landed under it is not read again.

        An output row's `load_no` is the greater of its reading's and its weather row's load numbers.
        """

        def land_batch(batch: tuple[BatchTable, DataFrame]) -> DataFrame:
            table, df = batch
            if not table.holds(load_no):
                with_metadata = df.withColumns(
                    {"load_no": F.lit(load_no), DATE_PARTITION: date_partition()}
                )
                # Write without repartitioning, since the join shuffles these rows anyway.
                table.write(load_no, with_metadata, [DATE_PARTITION], spread=True)
            return table.read_batch(load_no).select("ts")

        batches = [(self._generation, generation), (self._weather, weather)]
        affected_dates = self.table.partitions_of(
            union_by_name(run_concurrently(self.table.spark, land_batch, batches))
        )
        if not affected_dates:
            return
        partition_filter = F.col(DATE_PARTITION).isin(affected_dates)
        joined = join_weather(
            self._generation.read().filter(partition_filter),
            self._weather.read()
            .filter(partition_filter)
            .withColumnRenamed("load_no", "weather_load_no"),
            [*WEATHER_MEASURES, "weather_load_no"],
        )
        self.table.replace_partitions(
            joined.withColumn("load_no", F.greatest("load_no", "weather_load_no"))
        )
