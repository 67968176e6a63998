"""Helpers for building test input. All stations, readings and corrupt data are synthetic."""

from __future__ import annotations

import datetime as dt
import io
import tarfile

from pyspark.sql import DataFrame, SparkSession

from rainledger.schemas import HISTORY_LAYOUT, RECORD_LINES, STATION_HISTORY, Table
from rainledger.sources.tables import create_literal_df

STATION = "010008"
BASE_DATE = dt.date(1999, 1, 1)
OPEN_END_DATE = dt.date(9999, 12, 31)


def frame(spark: SparkSession, table_or_schema: Table | str, rows) -> DataFrame:
    return create_literal_df(
        spark,
        rows,
        table_or_schema if isinstance(table_or_schema, str) else table_or_schema.schema,
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples with nulls first, selecting only ``columns`` if given."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def hour(
    number,
    amount=10,
    flag1=" ",
    flag2=" ",
    station=STATION,
    start=BASE_DATE,
    units="HI",
) -> tuple:
    """Build the hourly row for the ``number``-th hour (1-based) from ``start``."""
    days, hours = divmod(number - 1, 24)
    date = start + dt.timedelta(days)
    return (
        station,
        station[:2],
        units,
        date,
        (hours + 1) * 100,
        amount,
        flag1,
        flag2,
        str(date)[:7],
    )


def day(date, amount=10, flag1=" ", station=STATION, units="HI") -> tuple:
    return station, station[:2], units, date, amount, flag1, " ", str(date)[:7]


def parse_flagged_hours(spec: str, **hour_kwargs) -> list[tuple]:
    """Parse a spec such as ``a@1 A/Q@5`` into hourly rows. Each token is ``flag1[/flag2][@hour_number]``."""
    rows = []
    for position, token in enumerate(spec.split(), start=1):
        flags, _, number = token.replace(".", " ").partition("@")
        flag1, _, flag2 = flags.partition("/")
        rows.append(
            hour(
                int(number or position), flag1=flag1, flag2=flag2 or " ", **hour_kwargs
            )
        )
    return rows


def version(
    coop_id=STATION, begin_date=dt.date(1990, 1, 1), end_date=OPEN_END_DATE, **columns
) -> tuple:
    columns |= {"coop_id": coop_id, "begin_date": begin_date, "end_date": end_date}
    return tuple(columns.get(name) for name in STATION_HISTORY.columns)


def make_feed_message(feed_id: int, row: tuple, delay=dt.timedelta(minutes=5)) -> tuple:
    """Build the feed message for an hourly row, received ``delay`` after its hour ended."""
    station, _, units, date, read_hour, *values, _ = row
    hour_end = dt.datetime.combine(date, dt.time()) + dt.timedelta(
        hours=read_hour // 100
    )
    return feed_id, hour_end + delay, station, units, date, read_hour, *values


def make_record_line(
    date=BASE_DATE,
    readings=((100, 10, "  "),),
    total=(10, "  "),
    station=STATION,
    units="HI",
):
    groups = "".join(
        f"{read_hour:04d}{amount: 06d}{flags}"
        for read_hour, amount, flags in [*readings, (2500, *total)]
    )
    date_field = f"{date.year:04d}{date.month:02d}{date.day:04d}"
    return f"HPD{station}00HPCP{units}{date_field}{len(readings) + 1:03d}{groups}"


def overwrite_at(line: str, position: int, text: str) -> str:
    """Return the line overwritten with ``text``, starting at the 1-based ``position``."""
    return line[: position - 1] + text + line[position - 1 + len(text) :]


def make_history_line(**fields) -> str:
    fields = {"begin_date": "19900101", "end_date": "99991231"} | fields
    line = " " * HISTORY_LAYOUT[-1].last
    for field in HISTORY_LAYOUT:
        line = overwrite_at(line, field.first, str(fields.get(field.name, "")))
    return line


def record_files(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    file_lines = [(name, line) for name, lines in files.items() for line in lines]
    return frame(
        spark,
        RECORD_LINES,
        [(line_id, *row) for line_id, row in enumerate(file_lines, start=1)],
    )


def tar(members: dict[str, str | None]) -> bytes:
    """Build an in-memory tar archive of text files. A member whose content is ``None`` is a directory."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, text in members.items():
            info, content = tarfile.TarInfo(name), (text or "").encode()
            info.type, info.size = (
                tarfile.DIRTYPE if text is None else tarfile.REGTYPE
            ), len(content)
            archive.addfile(info, io.BytesIO(content))
    return buffer.getvalue()


def compress(data: bytes) -> bytes:
    """Encode data in minimal Unix compress (.Z) format: one 9-bit code per byte, and a clear code every 255 bytes."""
    blocks = (data[start : start + 255] for start in range(0, len(data), 255))
    packed = [b"\x1f\x9d\x90"]
    for block in blocks:
        codes = [*block, 256] if len(block) == 255 else block
        bits = sum(code << 9 * index for index, code in enumerate(codes))
        packed.append(bits.to_bytes((9 * len(codes) + 7) // 8, "little"))
    return b"".join(packed)
