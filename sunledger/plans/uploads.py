"""Load uploaded CSV lines into typed tables and quarantine the invalid lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.uploads import (
    LINE_KEY,
    get_accepted_lines,
    classify_lines,
    get_rejected_lines,
)
from sunledger.session import checkpoint, run_concurrently
from sunledger.sources.feeds import WEATHER, union_by_name
from sunledger.sources.tables import HASH_BUCKETS, PartitionedTable
from sunledger.sources.warehouse import Warehouse

_LINE_METADATA_SCHEMA = "file_name string, line_no bigint, feed string"
_READING_BASE_SCHEMA = (
    f"{_LINE_METADATA_SCHEMA}, ts timestamp, plant_id bigint, source_key string"
)


class UploadTables:
    """Tables of accepted generation rows, accepted weather rows and rejected lines.

    Each line is keyed by file name and line number, and its latest version is stored in exactly one table, so
    uploads can be fully or partially reloaded, with or without corrections. The tables are hash-partitioned by
    file name into `buckets` partitions. That number must stay the same for the lifetime of a warehouse.
    """

    def __init__(self, warehouse: Warehouse, buckets: int = HASH_BUCKETS):
        def build_table(name: str, schema: str) -> PartitionedTable:
            return PartitionedTable.by_hash(
                warehouse.spark,
                warehouse.table_path(name),
                schema,
                ["file_name"],
                buckets,
            )

        self.generation = build_table(
            "uploaded_generation",
            f"{_READING_BASE_SCHEMA}, dc_power double, ac_power double",
        )
        self.weather = build_table(
            "uploaded_weather",
            f"{_READING_BASE_SCHEMA}, ambient_temperature double, module_temperature double, irradiation double",
        )
        self.quarantine = build_table(
            "uploads_rejected",
            f"{_LINE_METADATA_SCHEMA}, reason string, line_text string",
        )

    def load(self, lines: DataFrame, whole_files: bool = False) -> None:
        """Validate each line once against its file's header and upsert it, replacing any earlier version.

        If `whole_files` is set, also delete stored lines that are missing from a re-uploaded file. Rerun an
        interrupted load to complete it.
        """
        classified = checkpoint(classify_lines(lines))
        is_weather = F.col("feed") == WEATHER.name
        rows_by_table = {
            self.generation: get_accepted_lines(classified).filter(~is_weather),
            self.weather: get_accepted_lines(classified).filter(is_weather),
            self.quarantine: get_rejected_lines(classified),
        }
        incoming_keys = (
            classified.select("file_name").distinct()
            if whole_files
            else classified.select(*LINE_KEY)
        )
        run_concurrently(
            lines.sparkSession,
            lambda table: table.supersede(
                incoming_keys, rows_by_table[table], LINE_KEY
            ),
            rows_by_table,
        )

    def accepted(self) -> DataFrame:
        """Return the union of accepted generation and weather rows. Measures that a feed does not have are null."""
        return union_by_name([self.generation.read(), self.weather.read()])
