"""Helpers for building small test inputs. All rows, including the malformed text, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dockcast.sources.schemas import INPUT_TABLES, WEATHER_MEASURES, InputTable

NAN = float("nan")

EDGE_CASE_STRINGS = (
    None,
    "",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "two\r\nlines",
    "ends in a return\r",
    "back\\slash\\",
    "#hash",
    "null",
    '""',
    "Été",
    "Ａ fullwidth",
    "\U0001f6b2 beyond the basic plane",
)

INVALID_TIMESTAMPS = (
    None,
    "",
    "n/a",
    "2/30/2015 8:00",
    "13/5/2015 8:00",
    "5/3/2015 24:00",
    "5/3/2015 8:60",
    "5/3/2015 8:5",
    "5/3/15 8:00",
    "5/3/0000 8:00",
    "5/3/2015",
    "5/3/2015 8:00:00",
    " 5/3/2015 8:00",
    "5/3/2015 8:00\n",
    "2015-05-03 08:00",
)


def write_table(path: Path, table: InputTable, rows: Sequence[tuple]) -> None:
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_inputs(input_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write all six input tables from rows keyed by table name. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        write_table(
            input_dir / f"{table.name}.parquet",
            table,
            rows_by_table.get(table.name, ()),
        )
    return str(input_dir)


def make_reading(
    station_id: int, ts: datetime, count: float | None, predict: int = 0
) -> tuple:
    return station_id, ts.year, ts.month, ts.day, ts.hour, count, predict


def make_hourly_readings(
    station_id: int, start: datetime, counts: Sequence[float | None]
) -> list[tuple]:
    """Return observed readings for consecutive hours, beginning at `start`."""
    return [
        make_reading(station_id, start + timedelta(hours=n), count)
        for n, count in enumerate(counts)
    ]


def format_trip_time(ts: datetime) -> str:
    return f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts.minute:02d}"


def _logged_days() -> list[datetime]:
    """Return every fourth Tuesday, plus the days around cutoffs, lookback limits and DST transitions."""
    days = {datetime(2013, 8, 27) + timedelta(weeks=4 * n) for n in range(28)}
    boundaries = [
        (2014, 9, 1),
        (2014, 12, 31),
        (2015, 3, 8),
        (2015, 4, 1),
        (2015, 7, 1),
        (2015, 8, 1),
    ]
    days |= {
        datetime(*boundary) + timedelta(offset)
        for boundary in boundaries
        for offset in (-1, 0)
    }
    return sorted(days | {datetime(2015, 8, 31), datetime(2015, 9, 1)})


def _generate_status_rows(rng: random.Random) -> list[tuple]:
    rows = []
    coverage_by_station = {
        -4: 1.0,
        1: 0.95,
        2: 0.9,
        3: 0.15,
        5: 0.8,
        6: 0.8,
        7: 0.5,
        2**40: 0.6,
    }
    for station_id, coverage in coverage_by_station.items():
        for day in _logged_days():
            is_held_out = rng.random() < 0.3
            is_outage = rng.random() < 0.15
            for hour in range(24):
                predict = int(is_held_out and (hour > 0 or rng.random() < 0.2))
                is_missing = is_outage or rng.random() < (0.95 if predict else 0.1)
                count = None if is_missing else float(rng.randrange(20))
                if rng.random() < coverage:
                    rows.append(
                        make_reading(
                            station_id, day + timedelta(hours=hour), count, predict
                        )
                    )
    # Station 8 has only null counts, station 9 has no counts until the last month, and station 10
    # has a single count, which is forward-filled into a day more than a year later.
    rows += make_hourly_readings(8, datetime(2015, 6, 2), [None] * 30)
    rows += make_hourly_readings(
        9, datetime(2015, 7, 31, 22), [None, None, None, 4.0, None, 6.0]
    )
    rows += [make_reading(10, datetime(2014, 1, 7, 9), 2.0)]
    rows += [make_reading(10, datetime(2015, month, 2, 5), None, 1) for month in (6, 8)]
    rows += rng.choices(rows, k=60) + [rows[500]] * 3000
    rng.shuffle(rows)
    return rows


def _generate_trip_rows(rng: random.Random) -> list[tuple]:
    station_ids = [1] * 6 + [-4, 2, 3, 5, 7, 2**40, 999, None]
    rider_types = (
        ["Subscriber"] * 20
        + ["Customer"] * 10
        + ["customer", "Customer ", *EDGE_CASE_STRINGS]
    )
    durations = [0, 1, 9, 25, 60, 75, 1440, -1, -3000, 200_000]
    rows = []
    for trip_id in range(0, 9000, 3):
        start = rng.choice(_logged_days()) + timedelta(
            minutes=rng.choice([0, 150, 485, 1439])
        )
        end = start + timedelta(minutes=rng.choice(durations))
        timestamps = [format_trip_time(start), end.strftime("%m/%d/%Y %H:%M")]
        if rng.random() < 0.06:
            timestamps[rng.randrange(2)] = rng.choice(INVALID_TIMESTAMPS)
        origin, destination = rng.choices(station_ids, k=2)
        rows.append(
            (
                trip_id,
                timestamps[0],
                origin,
                timestamps[1],
                destination,
                rng.choice(rider_types),
            )
        )
    rows += rng.choices(rows, k=40)
    rows += [(1, "6/2/2015 8:00", 1, "6/2/2015 8:30", 2, "Customer")] * 300
    rng.shuffle(rows)
    return rows


def _generate_weather_rows(rng: random.Random) -> list[tuple]:
    def sample_measure(name: str) -> float | None:
        if name == "mean_humidity":
            return 0.1
        return rng.choice(
            [None, NAN, 0.0, 0.0, *(rng.uniform(0, 90) for _ in range(12))]
        )

    days = [day.date() for day in _logged_days() if rng.random() < 0.9]
    rows = [
        (day, *map(sample_measure, WEATHER_MEASURES), rng.choice(EDGE_CASE_STRINGS))
        for day in days
    ]
    return [
        *rows,
        (date(2012, 1, 1), *[1.0] * len(WEATHER_MEASURES), "on no logged day"),
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate input tables with nulls, ties, gaps, duplicates, boundary timestamps and edge-case strings."""
    rng = random.Random(seed)
    status_rows = _generate_status_rows(rng)
    forecast_rows = {
        row for row in status_rows if row[6] == 1 and (2014, 9) <= row[1:3] < (2015, 9)
    }
    return {
        "station_status": status_rows,
        "trips": _generate_trip_rows(rng),
        "weather": _generate_weather_rows(rng),
        "stations": [
            (-4, 0.0, 0.0, 15, "two\r\nlines", "08/01/2013"),
            (1, 2.5, 3.5, 4, "two\r\nlines", "2013-08-18"),
            (2, 9.0, -9.0, 0, "", "6/2/2015"),
            (3, NAN, 1.0, None, " padded ", "1/1/2013"),
            (5, 1.0, None, 19, None, "2014-12-31"),
            (6, 4.0, 3.0, 11, "\U0001f6b2 town", "2/30/2014"),
            (7, -7.0, 5.0, 23, "Ａ town", "1/1/2016"),
            (8, 1.0, 1.0, 15, "Été", "1/1/2013"),
            (10, 1.0, 1.0, 15, "Été", "1/1/2015"),
            (11, 5.0, 5.0, 15, "never logs", None),
        ],
        "rail_stations": [
            (20, "Orrin Vale Junction", 3.0, 4.0, 'a "quote", a comma'),
            (10, "Grand Terminus, Port Velmar", 4.0, 3.0, "ends in a return\r"),
            (30, "Grand Terminus, Port Velmar", 4.0, 3.0, "second listing"),
            (5, "Orrin Vale Junction", None, 0.0, "unlocated"),
            (6, "", NAN, NAN, "unlocated"),
            (40, "back\\slash\\", 9.0, -8.0, None),
            (50, '""', -7.0, 6.0, ""),
        ],
        "forecast_template": [
            (n, 0.0) for n in rng.sample(range(-99, 10**6), len(forecast_rows))
        ],
    }
