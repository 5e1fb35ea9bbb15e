"""Timestamp parsing, formatting and date part extraction.

Data loggers report in UTC, and every function here uses UTC regardless of the session time zone.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunledger.errors import ConfigurationError
from sunledger.functions import ColumnOrName, as_column

# Timestamp patterns used by the data loggers. `ISO_PATTERN` is also the canonical format.
ISO_PATTERN = "yyyy-MM-dd HH:mm:ss"
DAY_FIRST_PATTERN = "dd-MM-yyyy HH:mm"
PATTERN_FIELDS = ("yyyy", "MM", "dd", "HH", "mm", "ss")

# Durations, in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
REPORT_INTERVAL = 15 * MINUTE
LATE_AFTER = 6 * HOUR

MICROS_PER_SECOND = 1_000_000

# Validation regex per field. The cast to date checks that the day exists in its month.
_FIELD_SHAPES = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[01][0-9]",
    "dd": "[0-3][0-9]",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def _time_by_places(text: Column, pattern: str) -> Column:
    """Parse a fixed-width timestamp by field offset, which is much faster than a general-purpose parser.

    Returns null if the text is malformed, or if the pattern has anything but unique fields and simple separators.
    """
    tokens = re.findall(f"{'|'.join(PATTERN_FIELDS)}|[-/.: ]", pattern)
    if "".join(tokens) != pattern or any(
        tokens.count(field) > 1 for field in PATTERN_FIELDS
    ):
        return F.lit(None).cast("timestamp")
    regex = "".join(_FIELD_SHAPES.get(token, re.escape(token)) for token in tokens)

    def extract_field(field: str, default: str) -> Column:
        return (
            F.substring(text, pattern.index(field) + 1, len(field))
            if field in tokens
            else F.lit(default)
        )

    date = F.concat_ws(
        "-", *(extract_field(field, "01") for field in ("yyyy", "MM", "dd"))
    ).try_cast("date")
    time_parts = (
        extract_field(field, "00").cast("int") * seconds
        for field, seconds in (("HH", HOUR), ("mm", MINUTE), ("ss", 1))
    )
    return F.when(
        text.rlike(rf"\A{regex}\z"),
        F.timestamp_seconds(sum(time_parts, F.unix_date(date).cast("long") * DAY)),
    )


def parse_time(text: ColumnOrName, pattern: str, strict: bool = False) -> Column:
    """Parse text as a UTC timestamp using a pattern made of `PATTERN_FIELDS` and separators.

    Values that are invalid or not zero-padded become null, or fail the job if `strict`. Null input returns null.
    """
    fields = {
        match[0]
        for match in re.finditer(r"([A-Za-z])\1*", re.sub("'.*?'", "", pattern))
    }
    if "yyyy" not in fields or not fields.issubset(PATTERN_FIELDS):
        raise ConfigurationError(
            f"Time pattern {pattern!r} needs yyyy and may use {', '.join(PATTERN_FIELDS[1:])}."
        )
    text = as_column(text)
    unquoted_pattern = pattern.replace("'", "")
    # Reject signed years and year zero, which Spark's parser would accept.
    year = F.substring(text, unquoted_pattern.index("yyyy") + 1, 4)
    is_well_formed = (F.length(text) == len(unquoted_pattern)) & (year != "0000")
    fallback = F.when(
        is_well_formed,
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{pattern}X")),
    )
    parsed = F.coalesce(_time_by_places(text, pattern), fallback)
    if not strict:
        return parsed
    error_message = F.concat(
        F.lit("Malformed time '"), text, F.lit(f"', expected {pattern}")
    )
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(error_message)))


def canonical_time(ts: ColumnOrName) -> Column:
    """The time as `yyyy-MM-dd HH:mm:ss` text."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")


def shift_time(ts: ColumnOrName, seconds: int | Column) -> Column:
    """Add `seconds` of elapsed time to the timestamp."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def period_number(ts: ColumnOrName, seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(ts) / seconds)


def period_start(ts: ColumnOrName, seconds: int) -> Column:
    """Truncate the timestamp to the start of its epoch-aligned period."""
    return F.timestamp_seconds(period_number(ts, seconds) * seconds)


def second_of_day(ts: ColumnOrName) -> Column:
    return F.pmod(F.unix_seconds(ts), F.lit(DAY))


def utc_date(ts: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_hour(ts: ColumnOrName) -> Column:
    return F.floor(second_of_day(ts) / HOUR).cast("int")


def calendar_parts(ts: ColumnOrName) -> dict[str, Column]:
    """Return hour (0-23), day of month and month expressions for use with `withColumns`."""
    date = utc_date(ts)
    return {"hour": utc_hour(ts), "day": F.dayofmonth(date), "month": F.month(date)}


def arrived_late(allowed_lateness: int = LATE_AFTER) -> Column:
    """Return true where `received_at` is more than `allowed_lateness` seconds after `ts`."""
    return F.col("received_at") > shift_time("ts", allowed_lateness)
