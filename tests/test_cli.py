import subprocess
import sys
from pathlib import Path

import pytest

import sunledger
from sunledger import cli
from sunledger.queries import figures, jobs
from tests.comparison import assert_matches_sql, collect_rows
from tests.stops import list_data_files

HEADER = "DATE_TIME,PLANT_ID,SOURCE_KEY"


@pytest.fixture
def run(spark, warehouse):
    def run_command(*args: str) -> int:
        return cli.main(
            [*args, "--output", warehouse.root, "--database", warehouse.database], spark
        )

    return run_command


@pytest.fixture
def feeds(small_dir):
    return "--input", small_dir, "--format", "parquet"


def test_each_stage_runs_as_a_separate_command(run, feeds, warehouse, capsys):
    small_gbt_args = "--trees", "2", "--max-depth", "2"
    assert run("build", *feeds) == run("clean") == 0
    assert (
        run(
            "train",
            *small_gbt_args,
            "--sweep-pcts",
            "--features",
            "irradiation",
            "hour",
        )
        == 0
    )
    assert run("export", "--single-file") == run("report") == 0
    assert "split_sensitivity" in capsys.readouterr().out
    assert len(list_data_files(warehouse.export_path("readings_raw"))) == 1

    assert run("save-model", *small_gbt_args) == run("fill-power") == 0
    assert warehouse.table("readings_filled").filter("estimated").count() > 0
    assert run("retrain", *small_gbt_args) == run("fill-power", "--in-service") == 0


def test_repair_commands_succeed(run, feeds, capsys):
    assert run("correct-dc", *feeds) == run("regular-series", *feeds) == 0
    assert "interpolated" in capsys.readouterr().out


def test_missing_input_prints_error_and_exits_nonzero(run, capsys):
    assert run("train") == run("build") == 1
    stderr = capsys.readouterr().err
    assert "No finished table readings_clean" in stderr
    assert "Give --input" in stderr


def test_applies_load_and_upserts_resent_readings(
    spark, run, feeds, warehouse, small_dir
):
    assert run("apply-load", "--load-no", "1", *feeds) == 0
    assert (
        run("store-current", *feeds)
        == run("merge-resends", "--delivery-no", "1", *feeds)
        == 0
    )
    current_df = spark.read.parquet(warehouse.table_path("readings_current")).drop(
        "reading_date"
    )
    assert_matches_sql(current_df, jobs.UPSERT_RESENT_READINGS_SQL, small_dir)


def test_load_uploads_keeps_valid_rows_and_reports_rejects(
    spark, run, warehouse, tmp_path, capsys
):
    upload = tmp_path / "generation_dayfirst" / "plant.csv"
    upload.parent.mkdir()
    upload.write_bytes(
        f"\ufeff{HEADER},DC_POWER,AC_POWER\r\n12-03-2024 06:15,7,A,2,1\r\nlater,7,A,2,1\r\n".encode()
    )
    assert run("load-uploads", "--uploads", str(tmp_path)) == 0
    assert "bad_time" in capsys.readouterr().out
    loaded_df = spark.read.parquet(warehouse.table_path("uploaded_generation"))
    assert collect_rows(loaded_df.select("file_name", "line_no", "ac_power")) == [
        ("generation_dayfirst/plant.csv", 2, 1)
    ]


@pytest.mark.parametrize("job", [job for job in cli.STREAMS if job != "predictions"])
def test_streaming_jobs_write_output(run, feeds, warehouse, job):
    assert run("stream", job, *feeds) == 0
    assert list_data_files(warehouse.path("tables"))


def test_query_result_can_be_saved(spark, small_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "hourly_profile",
                "--input",
                small_dir,
                "--save",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), figures.HOURLY_PROFILE_SQL, small_dir
    )


def test_stages_run_in_separate_processes_with_one_file_per_plant(
    tmp_path, monkeypatch
):
    (tmp_path / "north.csv").write_text(
        f"{HEADER},DC_POWER,AC_POWER\n02-01-2024 06:15,1,A,10,9\n"
    )
    (tmp_path / "south.csv").write_text(
        f"{HEADER},AC_POWER,DC_POWER\n2024-01-02 06:15:00,2,A,9,10\n"
    )
    (tmp_path / "sensor.csv").write_text(
        f"{HEADER},AMBIENT_TEMPERATURE,MODULE_TEMPERATURE,IRRADIATION\n2024-01-02 06:15:00,1,S,20,30,0.5\n"
    )
    monkeypatch.setenv("PYTHONPATH", str(Path(sunledger.__file__).parents[1]))

    def run_in_subprocess(*args: str) -> subprocess.CompletedProcess:
        command = [sys.executable, "-m", "sunledger", *args, "--output", "out"]
        return subprocess.run(
            command,
            cwd=tmp_path,
            capture_output=True,
            text=True,
            check=True,
            timeout=300,
        )

    iso_pattern = "yyyy-MM-dd HH:mm:ss"
    generation_args = (
        "--generation",
        "north.csv",
        "dd-MM-yyyy HH:mm",
        "--generation",
        "south.csv",
        iso_pattern,
    )
    run_in_subprocess(
        "build",
        *generation_args,
        "--weather",
        "sensor.csv",
        iso_pattern,
        "--strict-times",
    )
    assert "Kept 1 rows" in run_in_subprocess("clean").stderr
