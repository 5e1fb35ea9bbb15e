"""Tests for jobs that modify stored tables: incremental loads, resends and uploads."""

import pytest
from pyspark.sql import functions as F

from sunledger.functions.numbers import all_not_null
from sunledger.plans.incremental import IncrementalRawTable
from sunledger.plans.resends import KEY, CurrentReadings
from sunledger.plans.uploads import UploadTables
from sunledger.queries import inputs, jobs, uploads
from sunledger.sources.feeds import GENERATION_RESENDS, UPLOAD_LINES, Telemetry
from sunledger.sources.tables import BatchTable, PartitionedTable
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.stops import list_data_files, stopping_at
from tests.tables import make_timestamp, make_df

MONDAY = make_timestamp("03-04 12:00")
TUESDAY = make_timestamp("03-05 12:00")
WEDNESDAY = make_timestamp("03-06 12:00")


def load(spark, generation_rows: list[tuple], weather_rows: list[tuple]):
    generation_schema = "ts timestamp, source_key string, plant_id bigint, dc_power double, ac_power double"
    weather_schema = "ts timestamp, irradiation double, plant_id bigint, ambient_temperature double, module_temperature double"
    return (
        make_df(
            spark, generation_schema, [(*row, 1, 10, 9) for row in generation_rows]
        ),
        make_df(spark, weather_schema, [(*row, 1, 20, 30) for row in weather_rows]),
    )


def test_late_arriving_rows_update_only_affected_partitions(spark, warehouse):
    raw = IncrementalRawTable(warehouse)
    first_batch = load(
        spark,
        [(MONDAY, "A"), (TUESDAY, "A"), (WEDNESDAY, "A"), (None, "A")],
        [(TUESDAY, 0.5)],
    )
    second_batch = load(
        spark, [(TUESDAY, "late"), (None, "B")], [(TUESDAY, 0.6), (WEDNESDAY, 0.7)]
    )

    def read_raw_table():
        return raw.table.read().select("ts", "source_key", "irradiation", "load_no")

    raw.apply(1, *first_batch)
    unchanged = [(MONDAY, "A", None, 1), (TUESDAY, "A", 0.5, 1), (None, "A", None, 1)]
    assert_same_rows(read_raw_table(), [*unchanged, (WEDNESDAY, "A", None, 1)])
    monday_files = list_data_files(f"{raw.table.path}/reading_date=2024-03-04")

    raw.apply(2, *second_batch)
    added = [
        (TUESDAY, "A", 0.6, 2),
        (TUESDAY, "late", 0.5, 2),
        (TUESDAY, "late", 0.6, 2),
        (None, "B", None, 2),
    ]
    expected = [*unchanged, *added, (WEDNESDAY, "A", 0.7, 2)]
    assert_same_rows(read_raw_table(), expected)
    assert (
        monday_files
        and list_data_files(f"{raw.table.path}/reading_date=2024-03-04") == monday_files
    )

    for load_no, batch in (2, second_batch), (1, first_batch), (3, load(spark, [], [])):
        raw.apply(load_no, *batch)
        assert_same_rows(read_raw_table(), expected)


@pytest.mark.parametrize(
    "stop", [(BatchTable, "write", 2), (PartitionedTable, "replace_partitions")]
)
def test_incremental_loads_retried_after_failure_match_full_build(
    spark, warehouse, awkward_dir, stop
):
    raw = IncrementalRawTable(warehouse)
    feeds = (inputs.generation(spark, awkward_dir), inputs.weather(spark, awkward_dir))
    for load_no in range(2):
        batch = [
            df.filter(F.pmod(F.hash("received_at", "source_key"), 2) == load_no)
            for df in feeds
        ]
        with stopping_at(*stop):
            raw.apply(load_no, *batch)
        raw.apply(load_no, *batch)
    stored_df = raw.table.read().drop("load_no")
    assert_same_rows(
        stored_df,
        inputs.load_raw_readings(spark, awkward_dir).select(stored_df.columns),
    )


def test_resend_merge_is_idempotent_across_reruns_and_failures(
    spark, warehouse, awkward_dir
):
    generation_df = inputs.generation(spark, awkward_dir)
    resends_df = Telemetry(
        spark, (GENERATION_RESENDS.in_folder(awkward_dir),), ()
    ).generation()
    current = CurrentReadings(warehouse)
    current.initialize(generation_df)
    assert collect_rows(current.table.read().select("outcome").distinct()) == [
        ("kept",)
    ]

    with stopping_at(PartitionedTable, "replace_partitions", after=True):
        current.merge(resends_df)
    for _ in range(2):
        current.merge(resends_df)
        assert_matches_sql(
            current.table.read(), jobs.UPSERT_RESENT_READINGS_SQL, awkward_dir
        )
    null_key_df = generation_df.unionByName(resends_df).filter(~all_not_null(*KEY))
    assert_same_rows(
        current.quarantine.read(), null_key_df.select(current.quarantine.columns)
    )


def test_upload_lines_load_exactly_once_after_partial_and_failed_loads(
    spark, warehouse, awkward_dir
):
    lines_df = UPLOAD_LINES.in_folder(awkward_dir).read(spark)
    tables = UploadTables(warehouse)
    tables.load(lines_df.filter("line_no < 4"))
    with stopping_at(PartitionedTable, "append_new", call_no=2):
        tables.load(lines_df)
    tables.load(lines_df)

    assert_matches_sql(tables.accepted(), uploads.LOAD_CSV_UPLOADS_SQL, awkward_dir)
    assert_matches_sql(
        tables.quarantine.read(), uploads.REJECTED_CSV_LINES_SQL, awkward_dir
    )
    assert (
        tables.accepted().count() + tables.quarantine.read().count()
        == lines_df.filter("line_no > 1").count()
    )
    weather_row = (
        "reordered.csv",
        2,
        "weather",
        make_timestamp("03-12 06:15"),
        7,
        ' "S" ',
        25,
        40,
        0.5,
    )
    assert collect_rows(tables.weather.read()) == [weather_row]


def test_corrected_file_replaces_its_lines_in_all_tables(spark, warehouse):
    def make_upload(file_name: str, *lines: str):
        csv_lines = [
            "DATE_TIME,PLANT_ID,SOURCE_KEY,DC_POWER,AC_POWER",
            *(f"2024-03-{line}" for line in lines),
        ]
        return make_df(
            spark,
            UPLOAD_LINES.schema,
            [
                (file_name, n, "generation_iso", text)
                for n, text in enumerate(csv_lines, 1)
            ],
        )

    tables = UploadTables(warehouse, buckets=4)
    original_df = make_upload(
        "a.csv",
        "01 06:15:00,7,A,2,1",
        "12 06:30:00,7,A,2,?",
        "12 06:45:00,7,A,2,3",
        "12 07:00:00,7,A,2,4",
    )
    tables.load(original_df.union(make_upload("b.csv", "12 06:15:00,8,A,2,5")))
    corrected_df = make_upload(
        "a.csv", "12 06:15:00,7,A,2,1", "12 06:30:00,7,A,2,2", "12 06:45:00,7,A,2,30"
    )
    tables.load(corrected_df)
    expected = [
        ("a.csv", 2, make_timestamp("03-12 06:15"), 1.0),
        ("a.csv", 3, make_timestamp("03-12 06:30"), 2.0),
    ]
    expected += [
        ("a.csv", 4, make_timestamp("03-12 06:45"), 30.0),
        ("b.csv", 2, make_timestamp("03-12 06:15"), 5.0),
    ]
    columns = ["file_name", "line_no", "ts", "ac_power"]
    assert_same_rows(
        tables.accepted().select(columns),
        [*expected, ("a.csv", 5, make_timestamp("03-12 07:00"), 4.0)],
    )
    assert collect_rows(tables.quarantine.read()) == []

    tables.load(corrected_df, whole_files=True)
    assert_same_rows(tables.accepted().select(columns), expected)


def test_rejected_line_gets_first_matching_reason(spark, awkward_dir):
    reasons = {}
    for line in sorted(uploads.rejected_csv_lines(spark, awkward_dir).collect()):
        reasons.setdefault(line.file_name, []).append(line.reason)
    expected_reasons = [
        "blank",
        "repeated_header",
        "bad_time",
        "field_count",
        "bad_time",
        "field_count",
    ]
    assert reasons["shapes.csv"] == expected_reasons
    assert reasons["short_header.csv"] == ["missing_column", "blank", "repeated_header"]
    assert reasons["headless.csv"] == ["missing_column", "blank"]
    assert reasons["plants.csv"] == ["bad_plant"] * 6
    assert reasons["numbers.csv"] == ["bad_number"] * 8


def test_landing_table_is_written_without_shuffle(spark, warehouse):
    measures = (
        "dc_power",
        "ac_power",
        "ambient_temperature",
        "module_temperature",
        "irradiation",
    )
    df = spark.range(0, 30, numPartitions=3).select(
        F.timestamp_seconds(F.col("id") * 900).alias("ts"),
        F.col("id").alias("plant_id"),
        F.lit("A").alias("source_key"),
        *(F.lit(1.0).alias(name) for name in measures),
    )
    raw = IncrementalRawTable(warehouse)
    raw.apply(1, df.drop(*measures[2:]), df.drop(*measures[:2]))
    assert len(list_data_files(warehouse.table_path("landed_generation"))) == 3
    assert_same_rows(raw.table.read().drop("load_no"), df)
