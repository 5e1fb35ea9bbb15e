from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sunledger.errors import ConfigurationError, MissingInputError
from sunledger.functions.times import DAY_FIRST_PATTERN, ISO_PATTERN
from sunledger.operators.readings import build_raw_readings
from sunledger.sources import csv_files
from sunledger.sources.feeds import GENERATION_SCHEMA, WEATHER_SCHEMA, Feed, Telemetry
from sunledger.sources.upload_files import read_upload_lines
from sunledger.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.tables import EDGE_CASE_STRINGS, INF, NAN, make_timestamp, make_df

LOGGER_HEADER = "DATE_TIME,PLANT_ID,SOURCE_KEY,DC_POWER,AC_POWER"


def make_csv_feed(path: Path, schema: str, timestamp_format: str, *lines: str) -> Feed:
    path.write_text("\n".join(lines) + "\n")
    return Feed(path.stem, schema, timestamp_format, str(path), "csv")


def make_telemetry_without_weather(
    spark, data_dir: Path, *generation_feeds: Feed
) -> Telemetry:
    header = "DATE_TIME,PLANT_ID,SOURCE_KEY,AMBIENT_TEMPERATURE,MODULE_TEMPERATURE,IRRADIATION"
    return Telemetry(
        spark,
        generation_feeds,
        (make_csv_feed(data_dir / "sensor.csv", WEATHER_SCHEMA, ISO_PATTERN, header),),
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_preserves_values(spark, tmp_path, single_file):
    schema = "text string, number double, id bigint, ts timestamp"
    rows = [
        (text, 0.1 + 0.2, 2**62, make_timestamp("03-10 02:30"))
        for text in [*EDGE_CASE_STRINGS, "", None]
    ] * 2
    rows += [
        (None, number, None, None) for number in (None, NAN, INF, -INF, 5e-324, 1.7e308)
    ]
    csv_files.write_csv(make_df(spark, schema, rows), str(tmp_path), single_file)

    assert_same_rows(csv_files.read_export(spark, str(tmp_path), schema), rows)
    part_files = list(tmp_path.glob("*.csv"))
    assert len(part_files) == (1 if single_file else 3)
    assert b",2024-03-10 02:30:00\n" in part_files[0].read_bytes()


def test_export_overwrites_previous_output(spark, tmp_path):
    csv_files.write_csv(spark.range(100), str(tmp_path))
    csv_files.write_csv(spark.range(2), str(tmp_path))
    assert_same_rows(
        csv_files.read_export(spark, str(tmp_path), "id bigint"), [(0,), (1,)]
    )


def test_reading_incomplete_export_raises(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("id\n1\n")
    with pytest.raises(MissingInputError, match="No finished CSV export"):
        csv_files.read_export(spark, str(tmp_path), "id bigint")


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "plant.csv").write_text(
        "A,B,C,D\n2024-01-02 06:15:00,02-01-2024 06:15,6100000001,1.5\n,,,\n"
    )
    df = csv_files.read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "timestamp",
        "string",
        "bigint",
        "double",
    ]
    assert_same_rows(
        df,
        [
            (make_timestamp("01-02 06:15"), "02-01-2024 06:15", 6100000001, 1.5),
            (None,) * 4,
        ],
    )


def test_logger_files_are_read_by_header_and_keep_extra_generation_columns(
    spark, tmp_path
):
    north_lines = [
        "DATE_TIME,PLANT_ID,SOURCE_KEY,DC_POWER,AC_POWER,YIELD.DAY",
        "02-01-2024 06:15,1,A,10,9,55",
    ]
    south_lines = [
        "AC_POWER,DC_POWER,SOURCE_KEY,PLANT_ID,DATE_TIME",
        "7,ERR,B,2,2024-01-02 06:15:00",
    ]
    sensor_lines = [
        "DATE_TIME,PLANT_ID,SOURCE_KEY,AMBIENT_TEMPERATURE,MODULE_TEMPERATURE,IRRADIATION,FIRMWARE",
        "2024-01-02 06:15:00,1,S,20,30,0.5,v1",
    ]
    telemetry = Telemetry(
        spark,
        (
            make_csv_feed(
                tmp_path / "north.csv",
                GENERATION_SCHEMA,
                DAY_FIRST_PATTERN,
                *north_lines,
            ),
            make_csv_feed(
                tmp_path / "south.csv", GENERATION_SCHEMA, ISO_PATTERN, *south_lines
            ),
        ),
        (
            make_csv_feed(
                tmp_path / "sensor.csv", WEATHER_SCHEMA, ISO_PATTERN, *sensor_lines
            ),
        ),
    )
    raw_df = build_raw_readings(telemetry.generation(), telemetry.weather())

    assert "firmware" not in raw_df.columns
    assert_same_rows(
        raw_df.select(
            "date_time",
            "source_key",
            "dc_power",
            "ac_power",
            "`yield.day`",
            "irradiation",
        ),
        [
            ("2024-01-02 06:15:00", "A", 10.0, 9.0, "55", 0.5),
            ("2024-01-02 06:15:00", "B", None, 7.0, None, None),
        ],
    )


def test_multi_line_option_reads_fields_with_line_breaks(spark, tmp_path):
    feed = make_csv_feed(
        tmp_path / "plant.csv",
        GENERATION_SCHEMA,
        ISO_PATTERN,
        LOGGER_HEADER,
        ',1,"two',
        'lines",2,1',
    )
    assert collect_rows(
        replace(feed, multi_line=True).read(spark).select("source_key", "ac_power")
    ) == [("two\nlines", 1)]


def test_received_at_accepts_iso_timestamp_variants(spark, tmp_path):
    timestamps = [
        "2024-01-02 06:15:00",
        "2024-01-02 06:15:00+00",
        "2024-01-02T06:15:00.000Z",
        "2024-01-02T07:15:00+01:00",
    ]
    lines = [
        "date_time,plant_id,source_key,dc_power,ac_power,received_at",
        *(f",1,A,1,1,{ts}" for ts in timestamps),
    ]
    received_at_df = (
        make_csv_feed(tmp_path / "a.csv", GENERATION_SCHEMA, ISO_PATTERN, *lines)
        .read(spark)
        .select("received_at")
    )
    assert collect_rows(received_at_df) == [(make_timestamp("01-02 06:15"),)] * 4


def test_feed_with_missing_files_or_columns_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="generation_dayfirst has no files"):
        Telemetry.in_folder(spark, str(tmp_path), "csv").generation()
    incomplete_feed = make_csv_feed(
        tmp_path / "a.csv",
        GENERATION_SCHEMA,
        ISO_PATTERN,
        "DATE_TIME,PLANT_ID,SOURCE_KEY,DC_POWER",
    )
    with pytest.raises(MissingInputError, match="lacks ac_power"):
        incomplete_feed.read(spark)


def test_mismatched_headers_within_feed_fail_instead_of_swapping_columns(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "DATE_TIME,PLANT_ID,SOURCE_KEY,DC_POWER,AC_POWER\n,1,A,10,9\n"
    )
    (tmp_path / "b.csv").write_text(
        "DATE_TIME,PLANT_ID,SOURCE_KEY,AC_POWER,DC_POWER\n,1,A,9,10\n"
    )
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        Feed("mixed", GENERATION_SCHEMA, ISO_PATTERN, str(tmp_path), "csv").read(
            spark
        ).collect()


def test_replace_table_overwrites_all_partitions_in_dynamic_mode(
    spark, warehouse, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for size in (9, 2):
        warehouse.replace_table(
            "numbers", spark.range(size).withColumn("part", F.col("id") % 4), ["part"]
        )
    assert_same_rows(warehouse.table("numbers"), [(0, 0), (1, 1)])
    assert spark.catalog.tableExists(f"{warehouse.database}.numbers")


def test_partial_write_is_not_read_and_can_be_overwritten(spark, tmp_path):
    partial_file = tmp_path / "tables" / "numbers" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    # Simulate a Parquet file truncated by an interrupted write.
    partial_file.write_text("PAR1")
    warehouse = Warehouse(spark, str(tmp_path), "leftovers")
    with pytest.raises(MissingInputError, match="No finished table numbers"):
        warehouse.table("numbers")
    assert collect_rows(warehouse.replace_table("numbers", spark.range(1))) == [(0,)]


def test_new_catalog_discovers_existing_tables(spark, warehouse):
    warehouse.replace_table(
        "numbers", spark.range(4).withColumn("part", F.col("id") % 2), ["part"]
    )
    new_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.database}_later")
    assert_same_rows(new_warehouse.table("numbers"), [(0, 0), (1, 1), (2, 0), (3, 1)])


def test_reusing_database_with_different_location_raises(spark, tmp_path):
    first, second = (
        Warehouse(spark, str(tmp_path / name), "shared_name")
        for name in ("first one", "second")
    )
    first.replace_table("numbers", spark.range(1))
    with pytest.raises(ConfigurationError, match="belongs to"):
        second.replace_table("numbers", spark.range(2))
    assert first.table("numbers").count() == 1


def test_upload_lines_are_numbered_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines_by_file = {
        "weather/a b+c.csv": [f"line {n}" if n % 7 else "" for n in range(1, 600)],
        "other/d.csv": ["x"],
    }
    expected = []
    for name, lines in lines_by_file.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        expected += [
            (name, line_no, name.split("/")[0], text)
            for line_no, text in enumerate(lines, 1)
        ]
    assert_same_rows(read_upload_lines(spark, str(tmp_path)), expected)


def test_malformed_line_check_uses_regex_only_for_lines_with_quotes(spark, tmp_path):
    # Synthetic test data, intentionally malformed.
    expected_reasons = {
        "1,2": "field_count",
        ",,,": "field_count",
        '1,"2,3': "open_quote",
        '1,"2,3"': "field_count",
    }
    (tmp_path / "plant.csv").write_text(
        "\n".join(["a,b,c", ",,", "1,é,3", '1,"2,""x""",3', *expected_reasons]), "utf-8"
    )
    malformed_df = csv_files.find_malformed_lines(spark, str(tmp_path), 3)
    assert (
        dict(malformed_df.select("line_text", "reason").collect()) == expected_reasons
    )
    assert "CASE WHEN Contains(value" in get_physical_plan(malformed_df)
