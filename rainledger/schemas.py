"""Explicit schemas and keys for the input and warehouse tables. Schemas are never inferred."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

# SQL expressions that derive a partition value, keyed by (partition column, key column).
_DERIVED_PARTITION_EXPRS = {
    ("period", "read_date"): "substring(string(read_date), 1, 7)",
    ("year", "read_date"): "year(read_date)",
    ("year", "period"): "int(substring(period, 1, 4))",
}


@dataclass(frozen=True)
class Table:
    """A table definition: name, flat DDL schema, unique key and additional non-nullable columns.

    If ``partition`` is set, the table is stored in one folder per value of that column. Daily and
    monthly tables can be partitioned by a derived ``year`` that is not part of their schema.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partition: str | None = None
    format: str = "parquet"

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def casts(self) -> list[str]:
        return [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.types.items()
        ]

    @property
    def partition_of_key(self) -> str | None:
        """The SQL expression that derives the partition value from the key, or None if there is none."""
        if self.partition in self.key:
            return self.partition
        return next(
            filter(
                None,
                (
                    _DERIVED_PARTITION_EXPRS.get((self.partition, column))
                    for column in self.key
                ),
            ),
            None,
        )


class Field(NamedTuple):
    """A fixed-width field. Character positions are 1-based and inclusive."""

    name: str
    first: int
    last: int
    type: str = "string"


# Fields extracted from each line of the station history file.
HISTORY_LAYOUT = (
    Field("source_id", 1, 20),
    Field("source", 22, 31),
    Field("begin_date", 33, 40, "date"),
    Field("end_date", 42, 49, "date"),
    Field("station_status", 51, 70),
    Field("ncdcstn_id", 72, 91),
    Field("coop_id", 198, 217),
    Field("ghcnd_id", 240, 259),
    Field("name_pr_sh", 362, 391),
    Field("name_coop_sh", 494, 523),
    Field("nws_climate_div", 727, 736),
    Field("state", 779, 788),
    Field("county", 790, 839),
    Field("nws_st_code", 841, 842),
    Field("fips_country_code", 844, 845),
    Field("nws_region", 948, 977),
    Field("elev_ground", 990, 1029, "double"),
    Field("elev_barom", 1052, 1091, "double"),
    Field("lat", 1300, 1319, "double"),
    Field("lon", 1321, 1340, "double"),
    Field("relocation", 1353, 1414),
    Field("utc_offset", 1416, 1431, "double"),
    Field("ghcnmlt_id", 1575, 1594),
    Field("county_fips_code", 1596, 1600),
    Field("igra_id", 1755, 1784),
    Field("hpd_id", 1786, 1805),
)

HOUR_KEY = ("station", "read_date", "read_hour")
DAY_KEY = ("station", "read_date")
MONTH_KEY = ("station", "period")
YEAR_KEY = ("station", "year")

# Landing zone inputs.
RECORD_LINES = Table(
    "record_lines", "line_id bigint, file_name string, line string", ("line_id",)
)
STATION_LINES = Table("station_lines", "line_id bigint, line string", ("line_id",))
ARCHIVE_FILES = Table(
    "archive_files",
    "archive_id bigint, folder string, file_name string, content binary",
    ("archive_id",),
)
HOURLY_FEED = Table(
    "hourly_feed",
    "feed_id bigint, received_at timestamp_ntz, station string, units string, read_date date,"
    " read_hour int, amount int, flag1 string, flag2 string",
)
STATE_CODES = Table(
    "state_codes",
    "state_code string, state_abbr string, state_name string",
    ("state_code",),
)

# Fact tables.
HOURLY = Table(
    "hourly_raw",
    "station string, state_code string, units string, read_date date, read_hour int, amount int,"
    " flag1 string, flag2 string, period string",
    HOUR_KEY,
    required=("state_code", "units", "period"),
    partition="period",
)
DAILY = Table(
    "daily_raw",
    "station string, state_code string, units string, read_date date, amount int, flag1 string,"
    " flag2 string, period string",
    DAY_KEY,
    required=("state_code", "units", "period"),
    partition="period",
)

# Dimension tables.
STATION_HISTORY = Table(
    "station_hist", ", ".join(f"{f.name} {f.type}" for f in HISTORY_LAYOUT)
)
STATION = Table(
    "station",
    "station string, state string, nws_st_code string, fips_country_code string,"
    " elev_ground double, lat double, lon double, utc_offset double, county_fips_code string",
)
DATE = Table(
    "date",
    "id int, iso_date string, year int, month int, day int, day_of_year int, period string",
    ("id",),
)
STATE = Table(
    "state", STATE_CODES.schema, STATE_CODES.key, required=("state_abbr", "state_name")
)

# Error tables used to repair daily flags.
_DAY_KEY_SCHEMA = "station string, read_date date"
DAILY_ERROR_DAYS = Table("error_days_d", _DAY_KEY_SCHEMA, DAY_KEY, partition="year")
HOURLY_ERROR_DAYS = Table("error_days_h", _DAY_KEY_SCHEMA, DAY_KEY, partition="year")
MARKER_DAYS = Table(
    "error_days_ha", f"{_DAY_KEY_SCHEMA}, count1 bigint", DAY_KEY, partition="year"
)
MISMATCH_DAYS = Table(
    "error_days_miss",
    f"{_DAY_KEY_SCHEMA}, flag string",
    (*DAY_KEY, "flag"),
    partition="year",
)
# Original flags overwritten by a repair, kept so that the repair can be reverted.
ORIGINAL_FLAGS = Table(
    "sent_flags", f"{_DAY_KEY_SCHEMA}, sent_flag string", DAY_KEY, partition="year"
)

# Summary tables.
COVERAGE = Table(
    "station_period_coverage",
    "station string, period string, hours int, missing_hours bigint, coverage double,"
    " cov_flag string, units_flag int",
    MONTH_KEY,
    partition="year",
)
_MONTHLY_TOTAL_SCHEMA = "station string, period string, amount bigint, units_flag int"
_YEARLY_TOTAL_SCHEMA = "station string, year int, amount bigint, units_flag int"
MONTHLY_TOTALS_FROM_DAILY = Table(
    "station_period_d", _MONTHLY_TOTAL_SCHEMA, MONTH_KEY, partition="year"
)
MONTHLY_TOTALS_FROM_HOURLY = Table(
    "station_period_h", _MONTHLY_TOTAL_SCHEMA, MONTH_KEY, partition="year"
)
YEARLY_TOTALS_FROM_DAILY = Table(
    "station_year_d", _YEARLY_TOTAL_SCHEMA, YEAR_KEY, partition="year"
)
YEARLY_TOTALS_FROM_HOURLY = Table(
    "station_year_h", _YEARLY_TOTAL_SCHEMA, YEAR_KEY, partition="year"
)

SUMMARY_TABLES = (
    COVERAGE,
    MONTHLY_TOTALS_FROM_DAILY,
    MONTHLY_TOTALS_FROM_HOURLY,
    YEARLY_TOTALS_FROM_DAILY,
    YEARLY_TOTALS_FROM_HOURLY,
)
WAREHOUSE_TABLES = (
    HOURLY,
    DAILY,
    STATION_HISTORY,
    STATION,
    DATE,
    STATE,
    DAILY_ERROR_DAYS,
    HOURLY_ERROR_DAYS,
    MARKER_DAYS,
    MISMATCH_DAYS,
    *SUMMARY_TABLES,
)

# Quarantine tables and job reports.
RECORD_QUARANTINE = Table(
    "record_quarantine", "line_id bigint, file_name string, reason string, line string"
)
HISTORY_QUARANTINE = Table(
    "history_quarantine", "line_id bigint, reason string, line string"
)
FEED_QUARANTINE = Table("feed_quarantine", f"{HOURLY_FEED.schema}, reason string")
UNREADABLE_ARCHIVES = Table(
    "unreadable_archives",
    "archive_id bigint, folder string, file_name string, reason string",
)
ARCHIVE_QUARANTINE = Table(
    "archive_quarantine",
    "archive_id bigint, file_name string, member string, line_no int, reason string, line string",
)
KNOWN_ARCHIVES = Table(
    "known_archives",
    "archive_id bigint, folder string, file_name string, length bigint, modified_ns bigint",
)
BACKFILL_LOG = Table(
    "backfill_log",
    "attempt bigint, archive_id bigint, folder string, file_name string, status string, lines bigint,"
    " lines_set_aside bigint, days_present bigint, days_added bigint, hours_added bigint",
)
YEAR_LINES = Table(
    "year_lines", "line string, year int", partition="year", format="text"
)
RECORD_FILES = Table(
    "record_files",
    "line string, file_name string",
    ("substring(line, 4, 6)", "substring(line, 18, 10)"),
    partition="file_name",
    format="text",
)
UNEXPORTED_DAYS = Table(
    "unexported_days", "station string, read_date date, reason string", DAY_KEY
)
APPEND_LOG = Table(
    "append_log",
    "attempt bigint, file_name string, status string, days_added bigint, hours_added bigint",
)
APPENDED_MONTHS = Table(
    "appended_months",
    "attempt bigint, station string, period string, days_added bigint",
)
RECONCILIATION = Table(
    "load_reconciliation",
    "year int, source_days bigint, source_hours bigint, loaded_days bigint, loaded_hours bigint,"
    " day_diff bigint, hour_diff bigint, balanced boolean",
    ("year",),
)
SOURCE_COUNTS = Table(
    "source_counts",
    "year int, archive_days bigint, file_days bigint, source_days bigint, source_hours bigint",
    ("year",),
)
YEAR_REPORT = Table(
    "year_report",
    "year int, archive_days bigint, file_days bigint, source_hours bigint, day_rows bigint, hour_rows bigint,"
    " balanced boolean, repaired_days bigint, known_stations bigint, missing_hours bigint, amount_d bigint,"
    " amount_h bigint",
    ("year",),
)
CONTROL_TOTALS = Table(
    "control_totals",
    "year int, day_count bigint, hour_count bigint",
    ("year",),
    ("day_count", "hour_count"),
)
BUILD_AUDIT = Table(
    "build_audit",
    "year int, control_days bigint, control_hours bigint, day_rows bigint, hour_rows bigint,"
    " day_diff bigint, hour_diff bigint, status string, no_station_days bigint,"
    " ambiguous_station_days bigint, no_state_days bigint",
    ("year",),
)
ARCHIVE_RECONCILIATION = Table(
    "archive_reconciliation",
    "year int, archives bigint, archives_without_lines bigint, source_days bigint, source_hours bigint,"
    " malformed_lines bigint, loaded_days bigint, loaded_hours bigint, day_diff bigint, hour_diff bigint,"
    " balanced boolean",
    ("year",),
)
AMBIGUOUS_STATIONS = Table(
    "ambiguous_stations", "station string, row_count bigint", ("station",)
)
RELOADED_MONTHS = Table(
    "reloaded_months", "station string, period string, origin string", MONTH_KEY
)
HOURLY_CHANGES = Table(
    "hourly_changes",
    "station string, read_date date, read_hour int, outcome string",
    HOUR_KEY,
)
DAILY_CHANGES = Table(
    "daily_changes", "station string, read_date date, outcome string", DAY_KEY
)
TOTAL_CHANGES = Table(
    "total_changes",
    "station string, period string, outcome string, old_amount bigint, old_units_flag int,"
    " new_amount bigint, new_units_flag int",
    MONTH_KEY,
)
HISTORY_CHANGES = Table(
    "history_changes", "source_id string, origin string", ("source_id",)
)
