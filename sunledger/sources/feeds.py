"""Schemas and batch and streaming readers for the telemetry feeds."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sunledger.errors import MissingInputError
from sunledger.functions import quote_column_names
from sunledger.functions.times import DAY_FIRST_PATTERN, ISO_PATTERN, parse_time
from sunledger.session import configure_partition_sizing, enable_skew_join_optimization
from sunledger.sources import csv_files, files

LOGGER_SCHEMA = "date_time string, plant_id bigint, source_key string, dc_power double, ac_power double"
GENERATION_SCHEMA = f"{LOGGER_SCHEMA}, status_note string, received_at timestamp"
WEATHER_SCHEMA = (
    "date_time string, plant_id bigint, source_key string, ambient_temperature double, "
    "module_temperature double, irradiation double, received_at timestamp"
)
SCORED_SCHEMA = "ts timestamp, plant_id bigint, source_key string, ac_power double, prediction double, model string"
UPLOAD_LINES_SCHEMA = "file_name string, line_no bigint, feed string, line_text string"

# Columns added by the collector. Files taken directly from a logger do not have them.
COLLECTOR_COLUMNS = ("status_note", "received_at")

# Approximate size of a feed as CSV relative to Parquet.
_CSV_TO_PARQUET_SIZE_RATIO = 8


@dataclass(frozen=True)
class Feed:
    """A set of files with a common schema. `time_pattern` is the format of their `date_time` strings.

    CSV is read line by line. Set `multi_line` if quoted fields contain line breaks.
    """

    name: str
    schema: str
    time_pattern: str = ISO_PATTERN
    path: str = ""
    file_format: str = "parquet"
    multi_line: bool = False

    def in_folder(self, folder: str, file_format: str = "parquet") -> "Feed":
        """Return a copy of the feed located at `<folder>/<name>.<format>`, which may be a file or a directory."""
        return replace(
            self, path=f"{folder}/{self.name}.{file_format}", file_format=file_format
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the raw feed as a batch DataFrame.

        In a CSV feed, values that cannot be parsed as their type become null, and extra columns follow the
        declared ones as strings.
        """
        df = self._load(spark, spark.read, self.path)
        configure_partition_sizing(
            spark,
            files.get_scan_size_bytes(df)
            // (_CSV_TO_PARQUET_SIZE_RATIO if self.file_format == "csv" else 1),
        )
        return df

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the raw feed as a stream that picks up new files, oldest first."""
        reader = spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self.path
        if files.is_file(spark, path):
            # The file stream source accepts a directory or a glob, but not a plain file path.
            parent, slash, name = path.rpartition("/")
            path = f"{parent}{slash}{{{name}}}"
        return self._load(spark, reader, path)

    def malformed_lines(self, spark: SparkSession) -> DataFrame | None:
        """Return the lines that `read` can only partially parse, or None for non-CSV and multi-line feeds."""
        if self.file_format != "csv" or csv_files.is_multi_line(
            spark, self.path, self.multi_line
        ):
            return None
        file_schema = csv_files.schema_from_header(
            spark, self.path, StructType.fromDDL(self.schema)
        )
        return csv_files.find_malformed_lines(
            spark, self.path, len(file_schema)
        ).withColumn("feed", F.lit(self.name))

    def fingerprint(self, spark: SparkSession) -> int | None:
        """Hash the file listing to detect added, removed or rewritten files without opening them."""
        if not files.glob_exists(spark, self.path):
            return None
        listing = spark.read.format("binaryFile").load(self.path)
        return listing.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def with_time(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Parse `date_time` into a new `ts` column.

        Parsing dominates the cost of a scan. Emitting the value from a generator prevents the optimizer
        from inlining the parse expression into every filter on `ts`, while other filters are still pushed down.
        """
        return df.withColumn(
            "ts", F.explode(F.array(parse_time("date_time", self.time_pattern, strict)))
        )

    def _load(self, spark: SparkSession, reader, path: str) -> DataFrame:
        if not files.glob_exists(spark, self.path):
            raise MissingInputError(f"Feed {self.name} has no files at {self.path}.")
        enable_skew_join_optimization(spark)
        declared_schema = StructType.fromDDL(self.schema)
        if self.file_format != "csv":
            return reader.schema(declared_schema).format(self.file_format).load(path)

        file_schema = csv_files.schema_from_header(spark, self.path, declared_schema)
        missing_fields = [
            field for field in declared_schema if field.name not in file_schema.names
        ]
        if missing_required := [
            field.name
            for field in missing_fields
            if field.name not in COLLECTOR_COLUMNS
        ]:
            raise MissingInputError(
                f"Feed {self.name} at {self.path} lacks {', '.join(missing_required)}."
            )
        options = csv_files.get_read_options(
            csv_files.is_multi_line(spark, self.path, self.multi_line)
        )
        df = reader.schema(file_schema).options(**options).csv(path)
        df = df.withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
        )
        return df.select(
            *declared_schema.names,
            *quote_column_names(
                name for name in file_schema.names if name not in declared_schema.names
            ),
        )


GENERATION_DAYFIRST = Feed("generation_dayfirst", GENERATION_SCHEMA, DAY_FIRST_PATTERN)
GENERATION_ISO = Feed("generation_iso", GENERATION_SCHEMA)
GENERATION_RESENDS = Feed("generation_resends", GENERATION_SCHEMA)
WEATHER = Feed("weather", WEATHER_SCHEMA)
SCORED_READINGS = Feed("scored_readings", SCORED_SCHEMA)
UPLOAD_LINES = Feed("upload_lines", UPLOAD_LINES_SCHEMA)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@dataclass(frozen=True)
class Telemetry:
    """A fleet's generation and weather feeds, any number of each.

    Each reader unions the feeds of one kind and adds the parsed `ts` and the `feed` name.
    With `strict`, a malformed timestamp fails the job instead of becoming null.
    """

    spark: SparkSession
    generation_feeds: tuple[Feed, ...]
    weather_feeds: tuple[Feed, ...]
    strict: bool = False

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        strict: bool = False,
    ) -> "Telemetry":
        """Create a `Telemetry` for the three standard feeds in a directory."""
        generation = (
            feed.in_folder(folder, file_format)
            for feed in (GENERATION_DAYFIRST, GENERATION_ISO)
        )
        return cls(
            spark, tuple(generation), (WEATHER.in_folder(folder, file_format),), strict
        )

    @property
    def feeds(self) -> tuple[Feed, ...]:
        return self.generation_feeds + self.weather_feeds

    @property
    def declared_columns(self) -> set[str]:
        """The `generation` columns with a declared type. Any others are extra string columns from CSV files."""
        return {"ts", "feed"}.union(
            *(StructType.fromDDL(feed.schema).names for feed in self.generation_feeds)
        )

    def generation(self) -> DataFrame:
        return union_by_name(
            self._timed(feed, feed.read(self.spark)) for feed in self.generation_feeds
        )

    def weather(self) -> DataFrame:
        return union_by_name(
            self._timed(feed, feed.read(self.spark)) for feed in self.weather_feeds
        )

    def generation_stream(self, files_per_batch: int | None = None) -> DataFrame:
        feeds = self.generation_feeds
        return union_by_name(
            self._timed(feed, feed.stream(self.spark, files_per_batch))
            for feed in feeds
        )

    def weather_stream(self, files_per_batch: int | None = None) -> DataFrame:
        feeds = self.weather_feeds
        return union_by_name(
            self._timed(feed, feed.stream(self.spark, files_per_batch))
            for feed in feeds
        )

    def unparsed(self, feeds: Iterable[Feed]) -> DataFrame:
        """Union feeds without adding `ts`, avoiding the parsing cost for jobs that do not need timestamps."""
        return union_by_name(
            feed.read(self.spark).withColumn("feed", F.lit(feed.name)) for feed in feeds
        )

    def _timed(self, feed: Feed, df: DataFrame) -> DataFrame:
        return feed.with_time(df, self.strict).withColumn("feed", F.lit(feed.name))
