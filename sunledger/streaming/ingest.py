"""Streaming ingestion and deduplication of inverter readings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from sunledger.columns import READING_KEY
from sunledger.functions.numbers import all_not_null
from sunledger.sources.feeds import GENERATION_SCHEMA
from sunledger.sources.tables import BatchTable, PartitionedTable
from sunledger.sources.warehouse import Warehouse
from sunledger.streaming.job import StreamJob, for_each_batch

READING_SCHEMA = (
    "ts timestamp, plant_id bigint, source_key string, dc_power double, ac_power double"
)


class ReadingIngestJob(StreamJob):
    """Appends deduplicated readings and quarantines rows with a null key column.

    Duplicates can arrive arbitrarily late, so no watermark could bound the state of `dropDuplicates`.
    Instead, each batch is deduplicated against the affected partitions of the output table, each spanning
    `partition_hours` hours. This also makes batch replays idempotent.
    """

    name = "readings_ingested"

    def __init__(
        self, warehouse: Warehouse, generation: DataFrame, partition_hours: int = 1
    ):
        super().__init__(warehouse)
        self._generation = generation
        self._table = PartitionedTable.by_hours(
            self.spark, self.table_path, READING_SCHEMA, "ts", partition_hours
        )
        self.quarantine = BatchTable(
            self.spark,
            f"{self.table_path}_keyless",
            f"{GENERATION_SCHEMA}, feed string",
        )

    def writer(self) -> DataStreamWriter:
        return for_each_batch(self._generation, self._store)

    def result(self) -> DataFrame:
        return self._table.read()

    def _store(self, batch_df: DataFrame, batch_no: int) -> None:
        has_complete_key = all_not_null(*READING_KEY)
        self.quarantine.write(batch_no, batch_df.filter(~has_complete_key))
        self._table.append_new(
            batch_df.filter(has_complete_key), key=self._table.columns
        )
