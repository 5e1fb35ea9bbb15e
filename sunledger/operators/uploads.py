"""Parse and validate uploaded CSV lines against each file's header.

The input columns are `file_name`, `line_no`, `feed` and `line_text`. Lines are split on every comma, with no quote
handling or trimming. Headers are joined to their lines, so no file has to be processed by a single task.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.columns import POWER_MEASURES, WEATHER_MEASURES
from sunledger.functions.times import ISO_PATTERN, parse_time
from sunledger.operators.column_types import NUMBER, narrowest_type
from sunledger.sources.feeds import GENERATION_DAYFIRST, WEATHER

LINE_KEY = ("file_name", "line_no")

_ID_COLUMNS = ("date_time", "plant_id", "source_key")
_MEASURE_COLUMNS = (*POWER_MEASURES, *WEATHER_MEASURES)
_KNOWN_COLUMNS = (*_ID_COLUMNS, *_MEASURE_COLUMNS)

# Up to 18 digits always fit in a 64-bit integer.
_PLANT_ID_PATTERN = r"\A[0-9]{1,18}\z"


def _with_header(lines: DataFrame) -> DataFrame:
    """Add each line's `fields` and its file's `header_text`, `header_width` and column positions (`places`)."""
    header_names = F.split(F.lower("line_text"), ",")
    positions = (
        F.nullifzero(F.array_position(header_names, name).cast("int")).alias(name)
        for name in _KNOWN_COLUMNS
    )
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name",
        F.col("line_text").alias("header_text"),
        F.size(header_names).alias("header_width"),
        F.struct(*positions).alias("places"),
    )
    return lines.join(headers, "file_name", "left").withColumn(
        "fields", F.split("line_text", ",")
    )


def _is_required(column: str) -> Column:
    if column in _ID_COLUMNS:
        return F.lit(True)
    return (F.col("feed") == WEATHER.name) == (column in WEATHER_MEASURES)


def _any_required_invalid(
    columns: tuple[str, ...], is_invalid: Callable[[str], Column]
) -> Column:
    return reduce(
        operator.or_, (_is_required(column) & is_invalid(column) for column in columns)
    )


def _get_required_field(column: str) -> Column:
    """Return the column's raw value, or null if it is empty or not required by the line's feed."""
    raw_value = F.try_element_at("fields", F.col("places")[column])
    return F.when(_is_required(column) & (raw_value != ""), raw_value)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line after the header into typed values, with its first validation failure, if any, as `reason`."""
    data_lines = _with_header(lines).filter(F.col("line_no") > 1)
    is_day_first = F.col("feed") == GENERATION_DAYFIRST.name
    ts = F.when(
        is_day_first, parse_time("date_time", GENERATION_DAYFIRST.time_pattern)
    ).otherwise(parse_time("date_time", ISO_PATTERN))
    parsed = data_lines.withColumns(
        {column: _get_required_field(column) for column in _KNOWN_COLUMNS}
    ).withColumn("ts", ts)
    rejection_reason = (
        F.when(F.col("line_text") == "", "blank")
        .when(F.col("line_text") == F.col("header_text"), "repeated_header")
        .when(
            _any_required_invalid(
                _KNOWN_COLUMNS, lambda name: F.col("places")[name].isNull()
            ),
            "missing_column",
        )
        .when(F.size("fields") != F.col("header_width"), "field_count")
        .when(F.col("ts").isNull(), "bad_time")
        .when(
            F.col("plant_id").isNull() | ~F.col("plant_id").rlike(_PLANT_ID_PATTERN),
            "bad_plant",
        )
        .when(
            _any_required_invalid(
                _MEASURE_COLUMNS, lambda name: ~F.col(name).rlike(NUMBER)
            ),
            "bad_number",
        )
    )
    # The explode blocks predicate pushdown on `reason`, which would repeat the split and parse for every rule.
    return parsed.withColumn("reason", F.explode(F.array(rejection_reason))).select(
        *LINE_KEY,
        "feed",
        "ts",
        F.col("plant_id").try_cast("long"),
        "source_key",
        *(F.col(measure).try_cast("double") for measure in _MEASURE_COLUMNS),
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("line_text")).alias("line_text"),
    )


def get_accepted_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).drop("reason", "line_text")


def get_rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(
        *LINE_KEY, "feed", "reason", "line_text"
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values of each column in each file.

    Repeated headers and lines with the wrong number of fields are ignored.
    """
    is_header = F.col("line_no") == 1
    is_data = (
        (F.col("line_no") > 1)
        & (F.col("line_text") != F.col("header_text"))
        & (F.size("fields") == F.col("header_width"))
    )
    cells = (
        _with_header(lines)
        .filter(is_header | is_data)
        .select(*LINE_KEY, F.split("header_text", ",").alias("names"), "fields")
        .select(*LINE_KEY, "names", F.posexplode("fields").alias("place", "text"))
        .select(
            "file_name",
            (F.col("place") + 1).alias("column_no"),
            F.col("names")[F.col("place")].alias("column_name"),
            F.when(~is_header & (F.col("text") != ""), F.col("text")).alias("value"),
        )
    )
    value = F.col("value")
    return cells.groupBy("file_name", "column_no", "column_name").agg(
        F.count(value).alias("value_count"),
        narrowest_type(value).alias("inferred_type"),
    )
