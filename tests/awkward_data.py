"""A small edge-case dataset for tests. All rows, including the malformed text, are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from cellcast.sources import schemas
from tests.support import make_arrow_table

NAN, INF = math.nan, math.inf
MICROS_PER_SECOND = 1_000_000

SHAPES_SCHEMA = "shape_id long, country_code string, country_name string, rings array<array<struct<x: double, y: double>>>"
YEARS = range(1989, 2025)
INDICATORS_SCHEMA = (
    "line_id long, indicator_name string, country_name string, country_code string, "
    + ", ".join(f"y{year} double" for year in YEARS)
)
SCHEDULE_SCHEMA = "meeting_id long, season int, event_name string, event_format string, event_date timestamp_ntz"
LAPS_SCHEMA = (
    "lap_id long, meeting_id long, session_type string, driver string, lap_number int, lap_start_us long, "
    "lap_end_us long, lap_time_us long, sector1_us long, sector2_us long, sector3_us long"
)
WEATHER_SCHEMA = (
    "reading_id long, meeting_id long, session_type string, time_us long, "
    "air_temp double, track_temp double, humidity double"
)
FILES_SCHEMA = "file_name string, file_text string"


def make_event(event_id: int, **overrides) -> dict:
    """Build a default event in grid cell (45, 120), with optional field overrides."""
    defaults = {
        "event_id": event_id,
        "date_start": "2021-10-01",
        "date_end": overrides.get("date_start", "2021-10-01"),
        "latitude": 8.0,
        "longitude": 37.0,
        "country": "Aland",
        "region": "North",
        "type_of_violence": 1,
        "best": 3,
        "deaths_civilians": 1,
        "reported_at": datetime(2022, 5, 1),
    }
    return defaults | overrides


def ring(*vertices: tuple[float, float]) -> list[dict]:
    return [{"x": x, "y": y} for x, y in (*vertices, vertices[0])]


def make_box(west: float, south: float, east: float, north: float) -> list[dict]:
    return ring((west, south), (east, south), (east, north), (west, north))


def events() -> list[dict]:
    rng = random.Random(7)
    base_events = []
    for i in range(300):
        start = date(2021, 7, 1) + timedelta(
            days=rng.choice([*range(0, 32), *range(92, 270)])
        )
        base_events.append(
            make_event(
                i,
                date_start=f"{start} 00:00:00.000",
                date_end=str(start + timedelta(days=rng.choice([0, 0, 0, 5]))),
                latitude=8 + rng.choice([0, 0, 1.8, -1.8, 3.6]),
                longitude=37 + rng.choice([0, 0, 1.8, -1.8, -9]),
                best=int(rng.paretovariate(0.8)) - 1,
                type_of_violence=rng.choice([1, 2, 3, 9, None]),
                reported_at=datetime(2021, 9, 5, 0, 30, 0, 123456) + timedelta(days=i),
            )
        )
    start_dates = [
        None,
        "",
        "unknown",
        "2021-02-30",
        "2021-1-5",
        " 2021-10-01",
        "9999-12-31",
        "1677-12-31",
        "2021-10-15junk",
    ]
    end_dates = [None, "never", "9999-12-31", "2021-01-01", "2022-03-31"]
    coords = [
        (90, 180),
        (-90, -180),
        (0, 0),
        (-0.0, -0.0),
        (91, 0),
        (0, -200),
        (1e20, 0),
        (0.5, 179.9),
        (0.5, -179.9),
    ]
    coords += [
        (NAN, 1),
        (None, 1),
        (1, INF),
        (-INF, None),
        (10, 30),
        (5, 35),
        (6, 36),
        (2, 61),
        (2, 63),
    ]
    names = [
        None,
        "",
        " Aland",
        "Aland\t",
        "\u00a0Aland\u2003",
        "ALAND",
        "A land",
        "N/A",
        "-",
        " ?",
        "\u00c5land",
    ]
    notes = [
        'a, "b"',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "crlf\r\nend\r\n",
        "lone\rreturn",
        " ",
        '"',
        "#",
        "x" * 30_000,
    ]
    edge_cases = [
        *({"date_start": start} for start in start_dates),
        *({"date_end": end, "best": 10} for end in end_dates),
        *(
            {"latitude": float(lat) if lat is not None else None, "longitude": lon}
            for lat, lon in coords
        ),
        *({"country": name, "region": name} for name in names),
        *({"source_note": note} for note in notes),
        *(
            {"best": count, "deaths_civilians": count}
            for count in (None, -4, 0, 5, 20, 100, 101)
        ),
        {"side_a": "x"},
        {"side_b": "x"},
    ]
    edge_cases = [
        make_event(1000 + i // 2, **overrides) for i, overrides in enumerate(edge_cases)
    ]
    return base_events + edge_cases + edge_cases[::3] + [make_event(2000)] * 150


def revisions() -> list[dict]:
    def make_revision(revision_id: int, event_id: int, day: int, **overrides) -> dict:
        event_fields = (
            {"event_id": event_id}
            if overrides.get("withdrawn")
            else make_event(event_id, **overrides)
        )
        return event_fields | {
            "revision_id": revision_id,
            "revised_at": datetime(2022, 6, day),
            "withdrawn": "withdrawn" in overrides,
        }

    records = [
        make_revision(1, 1, 1, best=500),
        make_revision(2, 2, 9, withdrawn=True),
        make_revision(3, 2, 1, best=7),
        make_revision(4, 3, 2, latitude=NAN, best=None),
        make_revision(5, 2000, 3, date_start="2022-02-01", latitude=-30.0),
        make_revision(6, 2000, 3, date_start="2022-08-01", latitude=-40.0),
        make_revision(7, 5000, 4),
        make_revision(8, 5001, 4, withdrawn=True),
        make_revision(9, 4, 1, withdrawn=True),
        make_revision(10, 4, 5, country=None),
    ]
    return records + records[:4]


def event_files() -> list[tuple[str, str]]:
    header = "event_id,date_start,latitude,longitude,best,deaths_civilians,source_note"
    return [
        (
            "plain.csv",
            f"{header}\n1,2021-10-01,8,37,3,0,note\n1,2021-10-01,8,37,3,0,note\n",
        ),
        (
            "windows.csv",
            f'\ufeff\r\n{header}\r\n\r\n2,2021-10-01,8.5,37,3.0,NA,"a, ""b""\r\n\r\nc\\"\r\n',
        ),
        (
            "shuffled.csv",
            '" BEST\u00a0",Longitude\t,extra,LATITUDE,deaths_civilians,date_start\n1e2, -3.5 ,x,"null",2.5,""',
        ),
        (
            "ragged.csv",
            f"{header}\n3,2021-10-01\n4,2021-10-01,1,2,3,4,five,six\n \n,\n",
        ),
        (
            "numbers.csv",
            f"{header},type_of_violence\n9007199254740993,d,inf,1e999,many,0x1,N/A ,3000000000\n",
        ),
        ("repeated.csv", f"{header}, Best\n5,2021-10-01,8,37,3,0,note,4\n"),
        ("incomplete.csv", "event_id,latitude,\u00c5R\n6,8,2021\n"),
        ("header_only.csv", header),
        ("empty.csv", ""),
        ("blank.csv", "\ufeff\n\r\n"),
        ("_hidden.csv", f"{header}\n7,2021-10-01,8,37,-3,0,lone\rreturn\n"),
        ("../up and: away+%20*.csv.gz", f"{header}\n8,2021-10-01,8,37,,0,\u00e9\n"),
    ]


def matrix(
    cells: dict[tuple[int, int], str],
    fill: str,
    rows: int = 100,
    cols: int = 200,
    ending: str = "\n",
) -> str:
    return "".join(
        ",".join(cells.get((r, c), fill) for c in range(cols)) + ending
        for r in range(rows)
    )


def grid_files() -> list[tuple[str, str]]:
    edge_cases = {
        (0, 0): "1",
        (0, 199): "2.0",
        (99, 0): " 3 ",
        (99, 199): "?",
        (50, 50): "-1e0",
        (50, 51): "nan",
    }
    return [
        ("grid_0.csv", matrix(edge_cases, "0.0")),
        (
            "grid_1.csv",
            matrix(
                edge_cases | {(100, 5): "3", (5, 200): "3"},
                "0",
                rows=102,
                cols=203,
                ending="\r\n",
            ),
        ),
        ("grid_2.csv", matrix(edge_cases, "0.0")[:40_003]),
        ("grid_9.csv", matrix({}, "0.0")),
        ("grid_10.csv", ""),
        ("grid_11.csv", matrix({(7, 7): "7"}, "0.00")),
        ("grid_03.csv", matrix(edge_cases, "1")),
        ("GRID_4.csv", matrix(edge_cases, "1")),
        ("grid_5.csv.tmp", matrix(edge_cases, "1")),
        (
            "layer_0.csv",
            matrix(
                {
                    (1, 1): "-5",
                    (2, 1): "0",
                    (3, 1): "1.5e1",
                    (4, 1): "inf",
                    (4, 2): "AAA",
                    (9, 9): "2",
                },
                "",
            ),
        ),
        ("layer_1.csv", matrix({(1, 1): "0.1", (2, 1): "0.1", (3, 1): "0.1"}, "")),
        ("layer_2.csv", matrix({(1, 1): "BBB"}, "")),
    ]


def shapes() -> list[tuple]:
    cell_centre_lon = -179.1 + 1.8 * 130
    return [
        (
            1,
            "AAA",
            "Aland",
            [
                make_box(30, 0, 40, 10),
                make_box(35, 5, 36.5, 7),
                make_box(35.5, 5.5, 36.8, 7.5),
            ],
        ),
        (2, "BBB", "Bland", [make_box(35, 5, 36.5, 7)]),
        (
            3,
            "CCC",
            "Cland",
            [ring((38, 6), (45, 6), (45, 14), (41, 9), (38, 14))[::-1]],
        ),
        (4, "AAA", "Aland again", [make_box(36.9, 7.9, 39, 12)]),
        (5, "-99", "Nowhere", [make_box(cell_centre_lon, 0, 62, 5)]),
        (6, None, "Uncoded", [make_box(20, 0, 30, 10)]),
        (7, "DDD", "Ringless", None),
        (8, "EEE", "Empty", []),
        (9, "FFF", None, [make_box(-180, -90, 180, -80)]),
    ]


def indicators() -> list[dict]:
    records = [
        ("gdp_per_capita", "AAA", {2000: 1.0, 2021: 9.0}),
        ("gdp_per_capita", "AAA", {2000: 100.0, 2020: 150.0, 2021: INF, 2022: 170.0}),
        ("gdp_per_capita", "BBB", {2000: 0.0, 2023: 5.0}),
        ("gdp_per_capita", "CCC", {2000: 1000.0}),
        ("gdp_per_capita", "FFF", {2000: 10.0}),
        ("gdp_per_capita", "aaa", {2000: 1e9}),
        ("gdp_per_capita", None, {2000: 1e9}),
        ("pop_density", "AAA", {2000: 30.0}),
        ("pop_density", "BBB", {2000: NAN, 1999: 4.0}),
        ("pop_density", "CCC", {2000: 50.0}),
        ("pop_density", "CCC", {}),
        ("rainfall", "AAA", {2000: 7.0}),
    ]
    return [
        {"line_id": i, "indicator_name": name, "country_code": code}
        | {f"y{y}": v for y, v in values.items()}
        for i, (name, code, values) in enumerate(records)
    ]


def schedule() -> list[tuple]:
    return [
        (1, 2024, 'The "First", Prix', "sprint", datetime(2024, 9, 8, 0, 30)),
        (2, 2024, "Second", None, None),
        (3, 2024, "Winter test", "testing", datetime(2024, 2, 1)),
        (4, 2023, "Second", "conventional", datetime(2023, 5, 1)),
        (5, 2022, "Never held", "Testing", datetime(2022, 5, 1)),
    ]


def laps() -> list[tuple]:
    intervals = [
        (0, 90),
        (90, 185),
        (90, 185),
        (150, 260),
        (300, 300),
        (400, 350),
        (None, 500),
        (-70, 0),
        (30, None),
    ]
    intervals += [(0, 50_000), (-4e12, 4e12)]
    driver_keys = [
        (1, "R", "ONE"),
        (1, "R", "one"),
        (1, "R", None),
        (1, "S", ""),
        (1, "FP1", "ONE"),
        (2, "Q", "TWO"),
    ]
    driver_keys += [(3, "R", "ONE"), (4, "R", "TWO"), (9, "R", "ONE")]
    rows = []
    for driver_key in driver_keys:
        for i, interval in enumerate(intervals):
            start, end = (
                None if offset_s is None else int(offset_s * MICROS_PER_SECOND)
                for offset_s in interval
            )
            lap_time = None if None in interval else end - start
            rows.append(
                (
                    len(rows),
                    *driver_key,
                    i or None,
                    start,
                    end,
                    lap_time,
                    30 * MICROS_PER_SECOND + i,
                    None,
                    1,
                )
            )
    return rows


def weather() -> list[tuple]:
    readings = [
        (0, 20.0),
        (60, 21.0),
        (60, NAN),
        (120, 22.5),
        (180, INF),
        (None, 30.0),
        (9_000, 19.0),
    ]
    rows = [
        (*session_key, *reading)
        for session_key in [(1, "R"), (1, "r"), (4, "R")]
        for reading in readings
    ]
    rows.append((2, "Q", None, 25.0))
    return [
        (
            i,
            meeting_id,
            session_type,
            None if offset_s is None else offset_s * MICROS_PER_SECOND,
            air_temp,
            30.0 + i % 3,
            None,
        )
        for i, (meeting_id, session_type, offset_s, air_temp) in enumerate(rows)
    ]


def telemetry() -> list[tuple]:
    rng = random.Random(11)
    offsets_s = [*range(-90, 420, 10), 90, 90, 60_000]
    return [
        (
            *driver_key,
            None if offset_s == 200 else offset_s * MICROS_PER_SECOND,
            rng.choice([100.0, 180.5, 290.0, 310.25, NAN, None]),
            rng.choice([0.0, 55.0, 104.0, INF]),
            rng.choice([True, False, None]),
        )
        for driver_key in [
            (1, "R", "ONE"),
            (1, "R", "ONE "),
            (4, "R", "TWO"),
            (5, "Q", "ONE"),
        ]
        for offset_s in offsets_s
    ]


def census() -> list[tuple]:
    rng = random.Random(13)
    answers = [
        " Clerk",
        " ?",
        "? ",
        "?",
        " ? ",
        "N/A",
        "n/a",
        "n.a.",
        "-",
        "missing",
        "Missing",
        ".",
        "",
        None,
    ]
    return [
        (
            i,
            20 + i % 20,
            rng.choice(answers),
            rng.choice([*range(1, 17), None]),
            None,
            rng.choice(answers[:3]),
            rng.choice(["\u00e9", "e\u0301", "\U0001f600", "\uff5e"]),
            rng.choice([0.0, -0.0, 0.0, 1500.5, 99_999.0, NAN, None]),
            40.0,
            " upper" if i % 4 == 0 else " lower",
        )
        for i in range(120)
    ]


def write(output_dir: Path, with_rows: bool = True, **table_overrides: list) -> str:
    """Write all tables to ``output_dir`` and return its path. ``table_overrides`` replaces rows by table name."""
    tables = {
        "conflict_events": (events, schemas.EVENT_REPORT_SCHEMA),
        "event_revisions": (revisions, schemas.EVENT_REVISION_SCHEMA),
        "event_files": (event_files, FILES_SCHEMA),
        "grid_files": (grid_files, FILES_SCHEMA),
        "country_shapes": (shapes, SHAPES_SCHEMA),
        "country_indicators": (indicators, INDICATORS_SCHEMA),
        "race_schedule": (schedule, SCHEDULE_SCHEMA),
        "race_laps": (laps, LAPS_SCHEMA),
        "race_weather": (weather, WEATHER_SCHEMA),
        "race_telemetry": (telemetry, schemas.TELEMETRY_SCHEMA),
        "census_records": (census, schemas.CENSUS_SCHEMA),
    }
    for name, (make_rows, schema) in tables.items():
        rows = table_overrides.get(name, make_rows() if with_rows else [])
        pq.write_table(make_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)
