"""Loading, validation and type inference for uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import uploads
from sunledger.plans.uploads import UploadTables
from sunledger.queries.inputs import DAY_FIRST_TIME_SQL, ISO_TIME_SQL
from sunledger.sources.feeds import UPLOAD_LINES
from sunledger.sources.warehouse import Warehouse


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return UPLOAD_LINES.in_folder(data_dir).read(spark)


NUMBER_SQL = r"'NaN|[+-]?\d+(\.\d+)?([eE][+-]?\d+)?'"

SPLIT_LINES_SQL = """
WITH lines AS (
    SELECT l.*, h.line_text AS header_text, string_split(l.line_text, ',') AS fields,
           string_split(lower(h.line_text), ',') AS header
    FROM upload_lines l LEFT JOIN upload_lines h ON l.file_name = h.file_name AND h.line_no = 1
)"""

JUDGED_LINES_SQL = rf"""{SPLIT_LINES_SQL}, named AS (
    SELECT *, fields[list_position(header, 'date_time')] AS date_time,
           fields[list_position(header, 'plant_id')] AS plant,
           CASE WHEN feed = 'weather' THEN ['ambient_temperature', 'module_temperature', 'irradiation']
                ELSE ['dc_power', 'ac_power'] END AS measures
    FROM lines WHERE line_no > 1
), parsed AS (
    SELECT *, CASE WHEN feed = 'generation_dayfirst' THEN {DAY_FIRST_TIME_SQL} ELSE {ISO_TIME_SQL} END AS ts,
           [fields[list_position(header, measure)] FOR measure IN measures] AS numbers
    FROM named
), judged AS (
    SELECT *, CASE
        WHEN line_text = '' THEN 'blank'
        WHEN line_text = header_text THEN 'repeated_header'
        WHEN header IS NULL OR NOT list_has_all(header, ['date_time', 'plant_id', 'source_key'] || measures)
            THEN 'missing_column'
        WHEN len(fields) <> len(header) THEN 'field_count'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN NOT regexp_full_match(plant, '\d{{1,18}}') THEN 'bad_plant'
        WHEN list_bool_or([x <> '' AND NOT regexp_full_match(x, {NUMBER_SQL}) FOR x IN numbers])
            THEN 'bad_number' END AS reason
    FROM parsed
)"""


def load_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads into generation, weather and quarantine tables, and return the accepted rows."""
    tables = UploadTables(Warehouse.scratch(spark))
    tables.load(_read_lines(spark, data_dir))
    return tables.accepted()


LOAD_CSV_UPLOADS_SQL = f"""{JUDGED_LINES_SQL}
SELECT file_name, line_no, feed, ts, try_cast(plant AS BIGINT) AS plant_id,
       nullif(fields[list_position(header, 'source_key')], '') AS source_key,
       try_cast(numbers[list_position(measures, 'dc_power')] AS DOUBLE) AS dc_power,
       try_cast(numbers[list_position(measures, 'ac_power')] AS DOUBLE) AS ac_power,
       try_cast(numbers[list_position(measures, 'ambient_temperature')] AS DOUBLE) AS ambient_temperature,
       try_cast(numbers[list_position(measures, 'module_temperature')] AS DOUBLE) AS module_temperature,
       try_cast(numbers[list_position(measures, 'irradiation')] AS DOUBLE) AS irradiation
FROM judged WHERE reason IS NULL
"""


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded lines that fail validation, each with its first rejection reason."""
    return uploads.get_rejected_lines(
        uploads.classify_lines(_read_lines(spark, data_dir))
    )


REJECTED_CSV_LINES_SQL = f"""{JUDGED_LINES_SQL}
SELECT file_name, line_no, feed, reason, line_text FROM judged WHERE reason IS NOT NULL
"""


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file."""
    return uploads.infer_types(_read_lines(spark, data_dir))


INFER_CSV_TYPES_SQL = rf"""{SPLIT_LINES_SQL}, headings AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name
    FROM lines WHERE line_no = 1
), cells AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS cell
    FROM lines WHERE line_no > 1 AND line_text <> header_text AND len(fields) = len(header)
)
SELECT file_name, column_no, column_name, count(cell) AS value_count,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d{{1,18}}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, {NUMBER_SQL})) THEN 'double'
            WHEN bool_and({ISO_TIME_SQL} IS NOT NULL) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM headings LEFT JOIN (SELECT *, cell AS date_time FROM cells WHERE cell <> '') USING (file_name, column_no)
GROUP BY file_name, column_no, column_name
"""
