"""Generate a small synthetic archive with far more edge cases and bad data than any real one.

It includes stations at the poles, on the antimeridian and at identical coordinates, readings from before
1970, rain across year and time block boundaries, flags in random order, and deliberately corrupted lines.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rainledger import schemas
from rainledger.operators.sequences import BLOCK_SIZE
from tests import builders

INPUT_TABLES = (
    schemas.HOURLY,
    schemas.DAILY,
    schemas.STATION_HISTORY,
    schemas.RECORD_LINES,
    schemas.STATION_LINES,
    schemas.ARCHIVE_FILES,
    schemas.HOURLY_FEED,
    schemas.STATE_CODES,
)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
FLAG1_VALUES = ["a", "a", "A", "A", ",", "[", "]", "{", "}", "g", " ", "", None]
FLAG2_VALUES = [" ", " ", " ", "Q", "q", "Z", None]
AMOUNTS = [0, 0, 7, 33, 401, -4, 99998, 99999, 99999, None]
EPOCH = dt.date(1970, 1, 1)


def write_table(path: Path, table: schemas.Table, rows: list[tuple]) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.types.items()}
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(output_dir: Path, tables: dict[schemas.Table, list[tuple]]) -> str:
    for table, table_rows in tables.items():
        write_table(output_dir / f"{table.name}.parquet", table, table_rows)
    return str(output_dir)


def _generate_sites(rng: random.Random) -> dict[str, tuple]:
    coords = [(40.0, -100.0)] * 8 + [
        (90.0, 0.0),
        (90.0, 77.0),
        (-90.0, 5.0),
        (0.0, 180.0),
        (-0.0, -180.0),
    ]
    coords += [
        (40 + rng.uniform(-0.5, 0.5), -100 + rng.uniform(-0.7, 0.7)) for _ in range(12)
    ]
    coords += [
        (40.1 + rng.uniform(0, 1e-4), -100.2 + rng.uniform(0, 1e-4)) for _ in range(7)
    ]
    coords += [(rng.uniform(89.5, 90), rng.uniform(-180, 180)) for _ in range(3)]
    coords += [
        (rng.uniform(-0.3, 0.3), rng.choice([-1, 1]) * rng.uniform(179.7, 180))
        for _ in range(5)
    ]
    coords += [(None, 3.0), (-99.9, -999.9), (12.0, 34.0)]
    state_codes = ["07", "07", "10", "22", "96"]
    return {
        f"{rng.choice(state_codes)}{n:04d}": lat_lon
        for n, lat_lon in zip(rng.sample(range(10**4), 99), coords)
    }


def _generate_month_rows(
    rng: random.Random, station: str, start: dt.date, dirt: float
) -> list[tuple]:
    num_hours = ((start + dt.timedelta(31)).replace(day=1) - start).days * 24
    month_rng = random.Random(start.toordinal())
    values_by_hour = {1: (0, "g", " ")}
    onsets = [
        month_rng.randint(1, num_hours),
        rng.randint(1, num_hours),
        rng.choice([1, num_hours - 4]),
    ]
    for onset in [*onsets, -(start - EPOCH).days * 24 % BLOCK_SIZE - 4]:
        is_stuck = rng.random() < 0.4
        for hour in range(
            max(onset, 1), min(onset + rng.choice([0, 3, 7, 8, 12]), num_hours + 1)
        ):
            if is_stuck or rng.random() < 0.7:
                values_by_hour[hour] = (
                    15 if is_stuck else rng.randint(1, 60),
                    rng.choice([" ", None]),
                    " ",
                )
    if rng.random() < dirt:
        for hour in [
            1,
            num_hours,
            *rng.sample(range(1, rng.choice([50, num_hours])), 7),
        ][rng.randrange(4) :]:
            values_by_hour[hour] = (
                rng.choice(AMOUNTS),
                rng.choice(FLAG1_VALUES),
                rng.choice(FLAG2_VALUES),
            )
    if dirt and start.month in (1, 12) and rng.random() < 0.4:
        values_by_hour = {1: (99999, "[", " "), num_hours: (99999, "]", " ")}
    units = rng.choice([["HI"], ["HI"], ["HT"], ["HI", "HT"], ["HI", "AA"]])
    return [
        builders.hour(n, *values, station, start, rng.choice(units))
        for n, values in values_by_hour.items()
    ]


def _generate_hourly_rows(rng: random.Random, stations: list[str]) -> list[tuple]:
    rows = []
    for index, station in enumerate(stations):
        years = {0: range(1967, 1973), 9: range(2007, 2013), 14: range(2008, 2013)}.get(
            index, [2010, 2011]
        )
        for start in (
            dt.date(year, month, 1) for year in years for month in range(1, 13)
        ):
            if index == 1:
                rows.append(builders.hour(1, 0, station=station, start=start))
            elif rng.random() < 0.05:
                rows += [
                    builders.hour(n, n, station=station, start=start)
                    for n in range(1, 6)
                ]
            elif index in (0, 9) or rng.random() < 0.95:
                rows += _generate_month_rows(
                    rng, station, start, dirt=0 if index in (0, 9) else 0.25
                )
    return rows


def _generate_daily_rows(rng: random.Random, hourly_rows: list[tuple]) -> list[tuple]:
    readings_by_day = defaultdict(list)
    for station, _, units, date, _, amount, flag1, _, _ in hourly_rows:
        readings_by_day[station, date].append((units, amount, flag1))
    rows = [builders.day(dt.date(2012, 2, 29), station="550000")]
    for (station, date), readings in readings_by_day.items():
        amount = sum(r[1] for r in readings if r[1] not in (None, 99999))
        flag = rng.choice([" ", "", None])
        if any(r[2] not in (" ", "g", None) for r in readings):
            amount = rng.choice([amount] * 30 + AMOUNTS)
            flag = rng.choice([*"IPTp   ", None])
            if rng.random() < 0.2:
                continue
        rows.append(builders.day(date, amount, flag, station, readings[0][0]))
    return rows


def _generate_history_rows(rng: random.Random, sites: dict[str, tuple]) -> list[tuple]:
    dates = [
        dt.date.min,
        dt.date(1582, 10, 10),
        dt.date(2010, 12, 31),
        dt.date(2011, 1, 1),
        dt.date.max,
    ]
    dates += [dt.date(2010, 6, day) for day in (1, 2, 3, 20)]
    rows = []
    for station, (lat, lon) in [
        *sites.items(),
        *[(None, (1.0, 1.0))] * 6,
        ("7", (2.0, 2.0)),
    ]:
        for version_index in range(rng.randint(1, 5)):
            row = builders.version(
                station,
                rng.choice(dates),
                rng.choice([*dates, dt.date.max, dt.date.max]),
                source_id=rng.choice([None, *[str(rng.randrange(150))] * 9]),
                ncdcstn_id=rng.choice([None, None, str(rng.randrange(150))]),
                ghcnd_id=rng.choice([None, None, None, f"G:{rng.randrange(150)}"]),
                lat=rng.choice([lat, lat, None, 91.0]) if version_index else lat,
                lon=rng.choice([lon, lon, None]) if version_index else lon,
                elev_ground=rng.choice([None, 10.0, 900.0, -99999.0]),
                utc_offset=rng.choice([None, -5.0, 5.75, -3.5, 14.0, -12.0, 99.0]),
            )
            rows += [row] * rng.choice([1, 1, 3])
    return rows


def _corrupt_line(rng: random.Random, line: str) -> str:
    benign_variants = [
        line.rstrip(),
        line + "\r",
        line.rstrip() + "\r",
        line * 3,
        line.replace(" 000", "   +"),
    ]
    noise = rng.choice(
        ["x", " ", "-", "+", "0000", "9", "\t", "é", "\r", "🌧", "٣", "0100", "1."]
    )
    corrupt_variants = [
        builders.overwrite_at(line, rng.randint(1, len(line)), noise),
        line[: rng.randrange(len(line))] + rng.choice(["", "\r"]),
        line[:-3] + "\r",
    ]
    return rng.choice(benign_variants + corrupt_variants[:1] * 6 + corrupt_variants)


def _generate_record_lines(rng: random.Random, stations: list[str]) -> list[tuple]:
    def make_line(station: str, date: dt.date) -> str:
        def random_amount_and_flags() -> tuple:
            return rng.choice([0, 5, 120, -3, 99999]), rng.choice(
                ["  "] * 9 + ["a ", "AQ", "[ ", "] ", "I "]
            )

        hours = rng.sample(range(100, 2500, 100), rng.choice([0, 1, 2, 5, 24]))
        return builders.make_record_line(
            date,
            [(hour, *random_amount_and_flags()) for hour in hours],
            random_amount_and_flags(),
            station,
        )

    def make_random_line() -> str:
        return make_line(
            rng.choice(stations[:4]),
            dt.date(2011, 10, 1) + dt.timedelta(rng.randrange(400)),
        )

    dry_year = [
        builders.make_record_line(dt.date(2004, month, 1), station="330001")
        for month in range(1, 13)
    ]
    day1, day2, day3, day4 = (
        make_line("330002", dt.date(1, 1, day)) for day in (1, 2, 3, 4)
    )
    valid_lines = [make_random_line() for _ in range(300)]
    files = {
        "2004.txt": [*dry_year, "", "\t\r"],
        "3240jan0001.dat": [day1, day2],
        "clashes_with_accepted.dat": [day2, day3],
        "clashes_with_refused.dat": [day3],
        "twice.txt": [day4, day4],
        "stored.txt": [make_line(stations[1], dt.date(2010, 1, 1))],
        "2030.txt": ["  "],
        "2011.txt": valid_lines,
        "3240feb2012.dat": [
            _corrupt_line(rng, rng.choice([make_random_line(), *valid_lines[n::50]]))
            for n in range(600)
        ],
        "2011.TXT": [make_random_line()],
    }
    file_lines = [(name, text) for name, lines in files.items() for text in lines]
    return [(3 * index, *row) for index, row in enumerate(file_lines)]


def _generate_station_lines(rng: random.Random, stations: list[str]) -> list[tuple]:
    numbers = [
        "12.",
        ".5",
        "+7",
        "-0",
        "1.2e2",
        "12f",
        "nan",
        "inf",
        "1_0",
        "1,250",
        "1e999",
        "\t8 ",
        ".",
    ]
    numbers += ["2147483648", "-2147483648", "0x1A", "", "1 2"]
    dates = ["19900101", "20000229", "00010101", "99991231"] * 6 + [
        "19000229",
        "00000101",
        "2000011",
        "",
    ]
    lines = ["", " \t\r"]
    for _ in range(120):
        line = builders.make_history_line(
            source_id=rng.choice(["", *[f"\t{rng.randrange(100, 200)}"] * 9]),
            begin_date=rng.choice(dates),
            end_date=rng.choice(dates),
            coop_id=rng.choice(["", "330001", *stations[:6]]),
            name_pr_sh=rng.choice(["Ñandú  Creek", "🌧 Hill"]),
            hpd_id="0" * rng.randrange(21),
            **{
                f.name: rng.choice(numbers)
                for f in schemas.HISTORY_LAYOUT
                if f.type == "double"
            },
        )
        lines += [
            rng.choice([line, line.rstrip() + "\r", line[:1301], line + "extra"])
        ] * rng.choice([1, 2])
    return list(enumerate(lines))


def _generate_feed_rows(rng: random.Random, stations: list[str]) -> list[tuple]:
    readings = []
    for station in stations[1:5] * 3:
        for start in (
            dt.date(2011, 12, 1),
            dt.date(2012, 1, 1),
            dt.date(2012, 2, 1),
            dt.date(2012, 10, 1),
        ):
            readings += _generate_month_rows(rng, station, start, dirt=0.6)
    long_storm_kwargs = {"station": "070001", "start": dt.date(2011, 12, 1)}
    readings += [builders.hour(n, 30, **long_storm_kwargs) for n in range(1, 1600, 5)]
    readings += [builders.hour(n, 0, **long_storm_kwargs) for n in (6, 741, 1201)]
    rng.shuffle(readings)
    epsilon = dt.timedelta(microseconds=1)
    rows = []
    for feed_id, reading in enumerate(readings):
        cutoff_delay = dt.timedelta(hours=96 - reading[4] // 100)
        delays = [dt.timedelta(hours=h) for h in (0, 0, 0, 2, 24, 400)] + [
            cutoff_delay,
            cutoff_delay - epsilon,
        ]
        row = list(
            builders.make_feed_message(
                feed_id, reading, rng.choice([*delays, dt.timedelta(1) + epsilon])
            )
        )
        if reading[0] != "070001" and rng.random() < 0.06:
            column_index = rng.randint(2, 5)
            row[column_index] = (
                rng.choice([None, 0, 1230, 2500]) if column_index == 5 else None
            )
        rows += [tuple(row)] * rng.choice([1, 1, 1, 2])
    # Gaps of exactly two weeks and just over, starting at a time that daylight saving skips in some time zones.
    for index, offset in enumerate(
        [dt.timedelta(0), dt.timedelta(14), dt.timedelta(28) + epsilon]
    ):
        rows.append(
            (
                10**6 + index,
                dt.datetime(2012, 10, 21, 0, 30) + offset,
                "990000",
                *[None] * 6,
            )
        )
    return [*rows, (10**7, dt.datetime(2012, 12, 3), *[None] * 7)]


def rows(seed: int) -> dict[schemas.Table, list[tuple]]:
    rng = random.Random(seed)
    sites = _generate_sites(rng)
    stations = list(sites)
    hourly_rows = _generate_hourly_rows(rng, stations)
    archive = builders.compress(
        builders.tar({"gauge": builders.make_record_line() + "\nnot a record"})
    )
    archive_names = ["3240_07_2001-2001.tar.Z"] * 3 + [
        "3240_99_2001-2001.tar.Z",
        "3240_08_2001-2001.tar.z",
    ]
    tables = {
        schemas.HOURLY: hourly_rows,
        schemas.DAILY: _generate_daily_rows(rng, hourly_rows),
        schemas.STATION_HISTORY: _generate_history_rows(rng, sites),
        schemas.RECORD_LINES: _generate_record_lines(rng, stations),
        schemas.STATION_LINES: _generate_station_lines(rng, stations),
        schemas.ARCHIVE_FILES: [
            (n, f"d{n}", name, archive if n else b"")
            for n, name in enumerate(archive_names)
        ],
        schemas.HOURLY_FEED: _generate_feed_rows(rng, stations),
        schemas.STATE_CODES: [
            ("07", "DE", "Delaware"),
            ("10", "ID", "Idaho"),
            ("7", "??", "Seven"),
        ],
    }
    for table_rows in tables.values():
        rng.shuffle(table_rows)
    return tables
