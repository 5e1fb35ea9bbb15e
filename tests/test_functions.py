from datetime import date, datetime
from functools import reduce
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from sunledger.errors import ConfigurationError
from sunledger.functions import metrics, numbers, times
from tests.comparison import assert_same_rows, collect_rows
from tests.tables import INF, MALFORMED_TIMESTAMPS, NAN, make_timestamp, make_df


def test_day_first_and_iso_patterns_parse_to_same_timestamp(spark):
    df = make_df(
        spark,
        "day_first string, iso string",
        [("02-01-2024 06:15", "2024-01-02 06:15:00")],
    )
    parsed_df = df.select(
        times.parse_time("day_first", times.DAY_FIRST_PATTERN),
        times.parse_time("iso", times.ISO_PATTERN),
    )
    assert collect_rows(parsed_df) == [
        (make_timestamp("01-02 06:15"), make_timestamp("01-02 06:15"))
    ]


@pytest.mark.parametrize(
    "pattern", [times.ISO_PATTERN, times.DAY_FIRST_PATTERN, "yyyy.MM"]
)
def test_fixed_width_parser_matches_general_parser(spark, monkeypatch, pattern):
    # Synthetic timestamps built from boundary values for each field; most are invalid.
    date_parts = (
        ("0000", "0001", "1582", "1900", "2024", "9999"),
        ("00", "02", "10", "13"),
        ("00", "10", "29", "31", "32"),
    )
    combinations = product(*date_parts, ("00", "23", "24"), ("59", "60"), ("59", "60"))
    texts = {
        reduce(
            lambda text, pair: text.replace(*pair),
            zip(times.PATTERN_FIELDS, parts),
            pattern,
        )
        for parts in combinations
    }
    df = make_df(
        spark, "text string", [(text,) for text in (*texts, *MALFORMED_TIMESTAMPS)]
    )
    with monkeypatch.context() as patch:
        patch.setattr(F, "try_to_timestamp", lambda *_: F.lit(None).cast("timestamp"))
        fixed_width_seconds = F.unix_seconds(times.parse_time("text", pattern))
    monkeypatch.setattr(times, "_time_by_places", lambda *_: F.lit(None))
    results = df.select(
        fixed_width_seconds, F.unix_seconds(times.parse_time("text", pattern))
    ).collect()
    assert any(expected for _, expected in results) and all(
        actual == expected for actual, expected in results
    )


def test_parses_custom_pattern(spark):
    df = make_df(spark, "text string", [("2024/01/02T06.15",)])
    assert collect_rows(df.select(times.parse_time("text", "yyyy/MM/dd'T'HH.mm"))) == [
        (make_timestamp("01-02 06:15"),)
    ]


@pytest.mark.parametrize(
    "pattern", ["d/M/yyyy H:mm", "dd-MM-yy HH:mm", "yyyy-MM-dd HH:mm:ss.SSS"]
)
def test_rejects_patterns_that_cannot_be_strictly_validated(pattern):
    with pytest.raises(ConfigurationError, match="Time pattern"):
        times.parse_time("text", pattern)


@pytest.mark.parametrize("pattern", [times.ISO_PATTERN, times.DAY_FIRST_PATTERN])
def test_malformed_timestamps_become_null(spark, pattern):
    df = make_df(spark, "text string", [(text,) for text in MALFORMED_TIMESTAMPS])
    assert collect_rows(df.filter(times.parse_time("text", pattern).isNotNull())) == []


def test_strict_parsing_reports_malformed_value_and_allows_null(spark):
    strict_ts = times.parse_time("text", times.DAY_FIRST_PATTERN, strict=True)
    assert collect_rows(make_df(spark, "text string", [(None,)]).select(strict_ts)) == [
        (None,)
    ]
    with pytest.raises(
        SparkRuntimeException, match="Malformed time '31-02-2024 06:15'"
    ):
        make_df(spark, "text string", [("31-02-2024 06:15",)]).select(
            strict_ts
        ).collect()


@pytest.mark.parametrize(
    "ts",
    [
        make_timestamp("02-29 23:59:59"),
        make_timestamp("03-10 02:30"),
        make_timestamp("11-03 01:30"),
        datetime(1969, 12, 31, 23, 50),
    ],
)
def test_calendar_parts_are_utc(spark, ts):
    parts_df = make_df(spark, "ts timestamp", [(ts,)]).select(
        *times.calendar_parts("ts").values(),
        times.utc_date("ts"),
        times.canonical_time("ts"),
        times.period_start("ts", times.HOUR),
    )
    day = date(ts.year, ts.month, ts.day)
    hour_start = ts.replace(minute=0, second=0)
    assert collect_rows(parts_df) == [
        (ts.hour, ts.day, ts.month, day, str(ts), hour_start)
    ]


def test_is_present_and_is_finite_never_return_null(spark):
    expected = [
        (None, False, False),
        (NAN, False, False),
        (INF, True, False),
        (-INF, True, False),
        (0.0, True, True),
    ]
    df = make_df(spark, "x double", [row[:1] for row in expected])
    assert_same_rows(
        df.select("x", numbers.is_present("x"), numbers.is_finite("x")), expected
    )


def test_constant_column_has_zero_std_and_null_r_squared(spark):
    df = make_df(spark, "ac_power double, residual double", [(0.1, 1.0)] * 1001)
    assert collect_rows(
        df.agg(numbers.population_std("ac_power"), metrics.r_squared())
    ) == [(0.0, None)]


def test_deterministic_mean_is_independent_of_row_order(spark):
    values_df = spark.range(5000).select((F.randn(1) * 900).alias("x"))
    orderings = [
        values_df,
        values_df.orderBy("x").limit(5000),
        values_df.repartition(7),
    ]
    (mean,) = {df.agg(numbers.deterministic_mean("x")).first()[0] for df in orderings}
    assert mean == pytest.approx(values_df.agg(F.avg("x")).first()[0], abs=1e-9)


def test_r_squared_is_not_a_squared_correlation(spark):
    df = make_df(
        spark,
        "ac_power double, prediction double",
        [(x, x + 5) for x in (10, 20, 30, 40)],
    )
    metrics_df = df.withColumn("residual", metrics.residual()).agg(
        *metrics.error_summary()
    )
    assert_same_rows(metrics_df, [(4, -5.0, 5.0, 0.8)])


def test_metrics_match_mllib(spark):
    df = spark.range(500).select(
        F.rand(1).alias("ac_power"), (F.rand(2) * 3).alias("prediction")
    )
    metrics_df = df.withColumn("residual", metrics.residual()).agg(
        metrics.rmse(), metrics.r_squared()
    )
    expected = [
        RegressionEvaluator(labelCol="ac_power", metricName=name).evaluate(df)
        for name in ("rmse", "r2")
    ]
    assert expected[1] < 0
    assert_same_rows(metrics_df, [expected])
