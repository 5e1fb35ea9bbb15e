"""Small test tables. All values, including the malformed ones, are synthetic."""

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sunledger.sources.literals import create_local_dataframe

NAN, INF = math.nan, math.inf

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_ID = pa.int64()
_NUMBER = pa.float64()
_ID_FIELDS = {"date_time": _TEXT, "plant_id": _ID, "source_key": _TEXT}
_GENERATION_FIELDS = {
    **_ID_FIELDS,
    "dc_power": _NUMBER,
    "ac_power": _NUMBER,
    "status_note": _TEXT,
    "received_at": _TIME,
}
_WEATHER_FIELDS = dict.fromkeys(
    ["ambient_temperature", "module_temperature", "irradiation"], _NUMBER
)
_PREDICTION_FIELDS = {"ac_power": _NUMBER, "prediction": _NUMBER, "model": _TEXT}
TABLE_SCHEMAS = {
    "generation_dayfirst": _GENERATION_FIELDS,
    "generation_iso": _GENERATION_FIELDS,
    "generation_resends": _GENERATION_FIELDS,
    "weather": {**_ID_FIELDS, **_WEATHER_FIELDS, "received_at": _TIME},
    "scored_readings": {
        "ts": _TIME,
        "plant_id": _ID,
        "source_key": _TEXT,
        **_PREDICTION_FIELDS,
    },
    "upload_lines": {
        "file_name": _TEXT,
        "line_no": _ID,
        "feed": _TEXT,
        "line_text": _TEXT,
    },
}

EDGE_CASE_STRINGS = [
    'relay "K7", stuck',
    "logs\\trip\\",
    '\\"',
    '"',
    "  padded ",
    " ",
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends",
    "#hash",
    "直流 Überspannung 🌞",
    "null",
    "x" * 9000,
]

MALFORMED_TIMESTAMPS = [
    None,
    "",
    "clock not set",
    "30-02-2024 06:15",
    "2024-02-30 06:15:00",
    "2-3-2024 6:15",
    "2024-3-2 6:15:00",
    "10-03-2024 24:00",
    "2024-03-10 06:15:60",
    "2024-03-10",
    " 10-03-2024 06:15",
    "2024-03-10 06:15:00 ",
    "2024-03-10 06:15:00\n",
    "2024-03-10T06:15:00",
    "10-03--2024 06:15",
    "+12024-03-10 06:15:00",
    "0000-03-10 06:15:00",
    "١٠-03-2024 06:15",
]


def make_timestamp(text: str) -> datetime:
    """Parse `MM-DD HH:MM`, with optional seconds, as a naive UTC timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from the rows. Naive timestamps are treated as UTC."""
    return create_local_dataframe(spark, rows, schema).repartition(3)


def write_table(path: Path, schema_name: str, rows: Iterable[Sequence]) -> None:
    columns = TABLE_SCHEMAS[schema_name]
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_tables(
    output_dir: Path, rows_by_table: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write every table to `output_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(output_dir)


def generate_dirty_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate three days of data for a small fleet, covering a wide range of data quality issues.

    The period spans the start of daylight saving time, and daylight hours cross midnight UTC.
    """
    rng = random.Random(seed)
    rows = {name: [] for name in TABLE_SCHEMAS}

    def maybe_replace(value, *replacements, rate=0.04):
        return rng.choice(replacements) if rng.random() < rate else value

    def measure(value: float):
        return maybe_replace(
            round(value, 2), None, NAN, INF, -INF, 0.0, -0.0, -1.5, rate=0.05
        )

    def add_reading(table: str, ts: datetime, plant: int, key: str, *values) -> None:
        ts += timedelta(seconds=maybe_replace(0, 60, 420, 450, 899))
        text = ts.strftime(
            "%d-%m-%Y %H:%M" if table == "generation_dayfirst" else "%Y-%m-%d %H:%M:%S"
        )
        delay = timedelta(
            seconds=maybe_replace(300, -7200, 21600, 21600.000001, 200_000, rate=0.2)
        )
        key = maybe_replace(key, None, "", key.lower(), f"{key} ")
        row = (
            maybe_replace(text, *MALFORMED_TIMESTAMPS),
            maybe_replace(plant, None, rate=0.02),
            key,
            *values,
            ts + delay,
        )
        rows[table] += [row] * maybe_replace(1, 0, 2, 3, rate=0.1)

    fleet = {2**40: ["A", "B", "C", "Ü", "Ａ", "🌞"], 2: ["A", "B"], 3: ["A"], 4: []}
    for step in range(3 * 96):
        ts = make_timestamp("03-09 00:00") + timedelta(minutes=15 * step)
        for plant, inverters in fleet.items():
            irradiation = max(0.0, math.cos(step * math.pi / 48) + 0.3) * rng.uniform(
                0.4, 0.8
            )
            weather = [
                measure(20 + 5 * irradiation),
                measure(20 + 25 * irradiation + rng.random()),
                measure(irradiation),
            ]
            if plant == 4 and 186 <= step < 200:
                weather = [21.5, 33.0, 0.4]
            if plant != 3 and not 100 <= step < 107:
                add_reading("weather", ts, plant, "SENSOR", *weather)
                if rng.random() < 0.05:
                    add_reading(
                        "weather",
                        ts,
                        plant,
                        "SPARE",
                        measure(21),
                        measure(30),
                        measure(irradiation / 2),
                    )
            for inverter_index, key in enumerate(inverters):
                is_outage = key == "B" and 90 <= step < 100
                power = (
                    0.0
                    if is_outage
                    else irradiation
                    * (300 if key == "C" else 1000)
                    * maybe_replace(1, 9, rate=0.01)
                )
                table = rng.choice(["generation_dayfirst", "generation_iso"])
                note = maybe_replace(None, "", *EDGE_CASE_STRINGS, rate=0.1)
                if not (key == "Ü" and 80 <= step < 200):
                    add_reading(
                        table,
                        ts,
                        plant,
                        key,
                        measure(power * rng.uniform(1, 1.1)),
                        measure(power),
                        note,
                    )
                while rng.random() < 0.2:
                    add_reading(
                        "generation_resends",
                        ts,
                        plant,
                        key,
                        measure(power),
                        measure(power + 1),
                        None,
                    )
                for model, noise in (
                    ("LinearRegression", 40),
                    ("GBTRegressor", 2),
                    ("gbtregressor", 0),
                ):
                    actual = maybe_replace(round(power) if noise else 0.1, NAN, INF)
                    reading = (
                        ts + timedelta(days=inverter_index * 3),
                        plant,
                        maybe_replace(key, None, ""),
                        actual,
                    )
                    prediction = maybe_replace(
                        actual + rng.randint(-noise, noise), None, NAN, -INF
                    )
                    rows["scored_readings"] += [
                        (*reading, prediction, model)
                    ] * maybe_replace(1, 0, 2, rate=0.2)
    rows["generation_iso"].append(
        ("2000-01-01 00:00:00", 2, "A", 1.0, 1.0, None, make_timestamp("03-10 00:00"))
    )
    rows["generation_iso"].append(
        ("2099-01-01 00:00:00", 2, "A", 1.0, 1.0, None, make_timestamp("03-09 01:00"))
    )
    rows["upload_lines"] = _make_dirty_uploads()
    return rows


def _make_dirty_uploads() -> list[tuple]:
    header = "DATE_TIME,PLANT_ID,SOURCE_KEY,DC_POWER,AC_POWER"
    time = "2024-03-12 06:15:00"
    numbers = [
        "",
        "NaN",
        "nan",
        "ERR",
        "+1",
        "-2.5",
        "1e3",
        "1.5E-2",
        "1e999",
        ".5",
        "5.",
        "1d",
        " 1",
        "1\n",
        "٣",
    ]
    plant_ids = ["", "007", "-7", "+7", "7.0", "9" * 18, "9" * 19, "７"]
    file_contents = {
        ("numbers.csv", "generation_iso"): [
            header,
            *(f"{time},7,A,1,{number}" for number in numbers),
        ],
        ("plants.csv", "generation_iso"): [
            header,
            *(f"{time},{plant_id},,1,2" for plant_id in plant_ids),
        ],
        ("times.csv", "generation_dayfirst"): [
            header,
            *(
                f"{text or ''},7,A,1,2"
                for text in [*MALFORMED_TIMESTAMPS, time, "12-03-2024 06:15"]
            ),
        ],
        ("shapes.csv", "generation_iso"): [
            header,
            "",
            header,
            header.lower(),
            f"{time},7,A,1",
            ",,,,",
            "," * 999,
        ],
        ("reordered.csv", "weather"): [
            "irradiation,Plant_Id,FIRMWARE,date_time,module_temperature,ambient_temperature,source_key,"
            "IRRADIATION,ac_power,",
            f'0.5,7,v1,{time},40,25, "S" ,ERR,ERR,',
            f"ERR,7,v1,{time},40,25,S,0.5,1,",
        ],
        ("short_header.csv", "weather"): [header, f"{time},7,A,1,2", "", header],
        ("blank_header.csv", "weather"): ["", "", "7"],
        ("header_only.csv", "weather"): [header],
    }
    rows = [
        (name, line_no, feed, text)
        for (name, feed), lines in file_contents.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [
        *rows,
        ("headless.csv", 2, "weather", f"{time},7,S,1,2,3"),
        ("headless.csv", 3, "weather", ""),
    ]
