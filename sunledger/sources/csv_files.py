"""Round-trip reading and writing of CSV files with headers.

CSV is read line by line, so large files are splittable and a malformed line does not affect other lines.
Multi-line mode is needed only if a field may contain a line break; `write_csv` records this in a metadata file.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sunledger.errors import MissingInputError
from sunledger.functions import quote_column_names
from sunledger.functions.times import ISO_PATTERN
from sunledger.sources import files

PRECISE_TIMESTAMP_PATTERN = f"{ISO_PATTERN}[.SSSSSS]"

# Multi-line files are not splittable and are each read by a single task, so cap the output file size.
MAX_ROWS_PER_FILE = 2_000_000

# Quotes are escaped by doubling, as in RFC 4180, so a backslash is an ordinary character.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a null sentinel that no file contains, an unquoted empty field is null and a quoted one is an empty string.
_NULL_SENTINEL = "\x00null\x00"

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_LAYOUT_METADATA_FILE = "_layout.json"
_QUOTED_FIELD_PATTERN = r'(?<=^|,)"(?:[^"]++|"")*+"(?=,|$)'


def get_read_options(multi_line: bool) -> dict[str, str | bool]:
    """Return CSV reader options. A header that differs from the schema fails the read instead of misaligning columns.

    Timestamp columns accept any ISO 8601 format and are UTC unless they include an offset.
    """
    return {
        **_CSV_OPTIONS,
        "multiLine": multi_line,
        "enforceSchema": False,
        "nullValue": _NULL_SENTINEL,
    }


def write_csv(
    df: DataFrame,
    folder: str,
    single_file: bool = False,
    time_pattern: str = ISO_PATTERN,
    gzip: bool = False,
) -> None:
    """Overwrite a directory with the DataFrame as CSV. `single_file` uses one task, so it suits small tables only."""
    df, rows_per_file = (df.coalesce(1), 0) if single_file else (df, MAX_ROWS_PER_FILE)
    row_text = F.concat_ws(
        "", *quote_column_names(name for name, dtype in df.dtypes if dtype == "string")
    )
    metrics = Observation()
    observed_df = df.observe(
        metrics,
        F.count_if(row_text.contains("\n") | row_text.contains("\r")).alias(
            "broken_rows"
        ),
    )
    writer = files.get_overwrite_writer(observed_df).option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.options(
        **_CSV_OPTIONS, **(_GZIP_OPTIONS if gzip else {}), timestampFormat=time_pattern
    ).csv(folder)
    files.write_note(
        df.sparkSession,
        f"{folder}/{_LAYOUT_METADATA_FILE}",
        {"multi_line": metrics.get["broken_rows"] > 0},
    )


def is_multi_line(spark: SparkSession, path: str, default: bool = False) -> bool:
    """Return the multi-line flag that `write_csv` recorded for this path, or `default` if there is none."""
    metadata = (
        {}
        if files.is_file(spark, path)
        else files.read_metadata(spark, f"{path}/{_LAYOUT_METADATA_FILE}")
    )
    return metadata.get("multi_line", default)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV from a file, directory or glob. Without a schema, an extra pass infers the types.

    Set `multi_line` for external files whose quoted fields contain line breaks.
    """
    reader = spark.read.options(
        **get_read_options(is_multi_line(spark, path, multi_line))
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def find_malformed_lines(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Return `file_name`, `reason` and `line_text` for lines with an unclosed quote or the wrong field count."""
    unquoted = F.regexp_replace("value", _QUOTED_FIELD_PATTERN, "")
    quoted_reason = F.when(unquoted.rlike('(^|,)"'), "open_quote").when(
        F.size(F.split(unquoted, ",")) != num_columns, "field_count"
    )
    # Regexes cost more than parsing the line. For lines without quotes, append a sentinel field and use its
    # position to count the fields. The sentinel is a newline because no line can contain one.
    field_count = F.find_in_set(F.lit("\n"), F.concat("value", F.lit(",\n"))) - 1
    has_quote = F.col("value").contains('"')
    reason = F.when(has_quote, quoted_reason).otherwise("field_count")
    lines = (
        spark.read.text(path)
        .filter(has_quote | (field_count != num_columns))
        .filter(F.trim("value") != "")
    )
    columns = (
        F.col("_metadata.file_path").alias("file_name"),
        reason.alias("reason"),
        F.col("value").alias("line_text"),
    )
    return lines.select(*columns).filter(F.isnotnull("reason"))


def schema_from_header(
    spark: SparkSession, path: str, declared_schema: StructType
) -> StructType:
    """Build a schema from the lowercased header, in file order. Columns not in `declared_schema` are strings."""
    header_df = (
        spark.read.options(**get_read_options(multi_line=False))
        .option("enforceSchema", True)
        .csv(path)
    )
    types = {field.name: field.dataType for field in declared_schema}
    names = [name.lower() for name in header_df.columns] or declared_schema.names
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a directory written by `write_csv`, raising `MissingInputError` if it is missing or incomplete.

    Columns are resolved by name, since partitioning a table moves the partition columns to the end.
    """
    if not files.is_complete(spark, folder):
        raise MissingInputError(
            f"No finished CSV export at {folder}. Run the stage that writes it first."
        )
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = read_csv(
        spark,
        folder,
        schema_from_header(spark, folder, declared_schema),
        multi_line=True,
    )
    return df.select(*quote_column_names(declared_schema.names))
