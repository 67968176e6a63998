"""DuckDB SQL equivalents of the repair queries."""

from rainledger.queries.inputs_sql import REPAIRED, STORED_FACTS, build_statement

_REPAIR_CTES = f"{STORED_FACTS}, {REPAIRED}"

DAILY_ERROR_DAYS = build_statement(_REPAIR_CTES, "FROM flagged_days")

HOURLY_ERROR_DAYS = build_statement(_REPAIR_CTES, "FROM error_hour_days")

ACCUMULATION_MARKER_COUNTS = build_statement(
    _REPAIR_CTES, "SELECT station, read_date, count1 FROM marker_days"
)

ERROR_DAY_EVIDENCE = build_statement(
    _REPAIR_CTES,
    """
    SELECT 'error_days_ha' AS table_name, station, read_date, count1 FROM marker_days
    UNION ALL SELECT 'error_days_h', *, NULL FROM error_hour_days
    UNION ALL SELECT 'error_days_d', *, NULL FROM flagged_days""",
)

UNFLAGGED_ERROR_DAYS = build_statement(_REPAIR_CTES, "FROM mismatches WHERE flag = 'F'")

UNFLAGGED_ODD_ACCUMULATIONS = build_statement(
    _REPAIR_CTES, "FROM mismatches WHERE flag = 'O'"
)

UNFLAGGED_CARRIED_ACCUMULATIONS = build_statement(
    _REPAIR_CTES, "FROM mismatches WHERE flag = 'E'"
)

FLAG_MISMATCHES = build_statement(_REPAIR_CTES, "FROM mismatches")

REPAIR_DAILY_FLAGS = build_statement(_REPAIR_CTES, "FROM repaired")

REPAIR_RATE_BY_QUARTER = build_statement(
    _REPAIR_CTES,
    """
    SELECT year(read_date)::INT AS year, quarter(read_date)::INT AS quarter, count(*) AS day_rows,
        count(*) FILTER (d.flag1 IN ('I', 'P')) AS flagged_days,
        count(*) FILTER (d.flag1 IS DISTINCT FROM r.flag1) AS repaired_days,
        count(DISTINCT station) FILTER (d.flag1 IS DISTINCT FROM r.flag1) AS repaired_stations,
        repaired_days / nullif(flagged_days + repaired_days, 0) AS repaired_share
    FROM days d JOIN repaired r USING (station, read_date) GROUP BY 1, 2""",
)
