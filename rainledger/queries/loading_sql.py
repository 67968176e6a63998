"""DuckDB SQL equivalents of the loading queries. DuckDB cannot extract archives."""

from rainledger.queries.inputs_sql import (
    ACCEPTED_ROWS,
    CORRECTED_HOURS,
    COVERAGE,
    MONTHLY_TOTALS_FROM_DAILY,
    ERROR_DAY,
    FLAGGED_HOUR,
    MONTHLY_TOTALS_FROM_HOURLY,
    IN_RECORD_FILE,
    LOADED,
    MONTH_SUMMARIES,
    PARSED,
    RECORD_FILE_LINES,
    REPAIRED,
    DEDUPLICATED,
    SOURCE_COUNTS,
    STORED_FACTS,
    LATEST_READINGS,
    complete_month_totals,
    complete_year_totals,
    count_rows_in_month,
    build_statement,
)
from rainledger.queries.stations_sql import INCOMING_HISTORY, calendar, station_master

_PARSED_RECORD_LINES = f"lines AS (FROM record_lines), {PARSED}"
_TIME_KEYS = """read_date, (read_date - DATE '0001-01-01' + 1)::INT AS day_ordinal,
    CASE WHEN read_date IS NOT NULL THEN period END AS period, year(read_date)::INT AS year"""

# Maps each warehouse table to its source relation and the column summed for its checksum.
_TABLE_CHECKSUMS = {
    "hourly_raw": ("hours", "amount"),
    "daily_raw": ("repaired", "amount"),
    "station_hist": ("incoming", None),
    "station": (f"({station_master('incoming', 'days')})", None),
    "date": (f"({calendar('days')})", None),
    "state": ("state_codes", None),
    "error_days_d": ("flagged_days", None),
    "error_days_h": ("error_hour_days", None),
    "error_days_ha": ("marker_days", "count1"),
    "error_days_miss": ("mismatches", None),
}
_SUMMARY_CHECKSUMS = {
    "station_period_coverage": ("month_coverage", "missing_hours"),
    "station_period_d": ("day_months", "amount"),
    "station_period_h": ("hour_months", "amount"),
    "station_year_d": (f"({complete_year_totals('day_months')})", "amount"),
    "station_year_h": (f"({complete_year_totals('hour_months')})", "amount"),
}


def _table_checksums_sql(checksum_specs: dict[str, tuple[str, str | None]]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table_name}' AS table_name, count(*) AS row_count,
            {f"coalesce(sum({sum_col}), 0)" if sum_col else "NULL"}::BIGINT AS check_sum FROM {relation}"""
        for table_name, (relation, sum_col) in checksum_specs.items()
    )


def _reload_sql(existing_table: str, incoming_table: str) -> str:
    return f"FROM {existing_table} ANTI JOIN accepted USING (station, period) UNION ALL BY NAME FROM {incoming_table}"


def _year_aggregate_sql(agg_expr: str, relation: str) -> str:
    return f"(SELECT coalesce({agg_expr}, 0)::BIGINT FROM {relation} WHERE period[:4]::INT = y.year)"


BUILD_WAREHOUSE = build_statement(
    LOADED,
    "hours AS MATERIALIZED (FROM loaded_hours), days AS MATERIALIZED (FROM loaded_days)",
    INCOMING_HISTORY,
    MONTHLY_TOTALS_FROM_DAILY,
    MONTHLY_TOTALS_FROM_HOURLY,
    COVERAGE,
    _table_checksums_sql(_TABLE_CHECKSUMS | _SUMMARY_CHECKSUMS),
)

REFRESH_RELOADED_SUMMARIES = build_statement(
    LOADED,
    f"hours AS MATERIALIZED ({_reload_sql('hourly_raw', 'loaded_hours')})",
    f"days AS MATERIALIZED ({_reload_sql('daily_raw', 'loaded_days')})",
    MONTHLY_TOTALS_FROM_DAILY,
    MONTHLY_TOTALS_FROM_HOURLY,
    COVERAGE,
    _table_checksums_sql(_SUMMARY_CHECKSUMS),
)

PARSE_DAY_RECORDS = build_statement(
    _PARSED_RECORD_LINES,
    f"""
    SELECT line_id, station, state_code, units, {_TIME_KEYS}, readings, total_amount, total_flag1,
        total_flag2
    FROM records""",
)

DERIVE_TIME_KEYS = build_statement(
    _PARSED_RECORD_LINES, f"SELECT line_id, {_TIME_KEYS} FROM headed"
)

INGEST_HOURLY = build_statement(
    _PARSED_RECORD_LINES,
    """
    SELECT station, state_code, units, read_date, unnest(readings, recursive := true), period
    FROM records""",
)

INGEST_DAILY = build_statement(
    _PARSED_RECORD_LINES,
    """
    SELECT station, state_code, units, read_date, total_amount AS amount, total_flag1 AS flag1,
        total_flag2 AS flag2, period
    FROM records""",
)

LOAD_RECORD_FILES = build_statement(
    LOADED,
    """
    SELECT 'hourly_raw' AS table_name, * FROM loaded_hours
    UNION ALL BY NAME SELECT 'daily_raw' AS table_name, 2500 AS read_hour, * FROM loaded_days""",
)

QUARANTINE_RECORD_LINES = build_statement(
    RECORD_FILE_LINES,
    PARSED,
    """
    SELECT line_id, file_name, fault AS reason FROM checked WHERE fault IS NOT NULL
    UNION ALL
    SELECT line_id, file_name, CASE
        WHEN count(DISTINCT content) OVER same_day > 1 THEN 'conflict'
        WHEN line_id > min(line_id) OVER same_day THEN 'repeat'
    END AS reason
    FROM records WINDOW same_day AS (PARTITION BY station, read_date) QUALIFY reason IS NOT NULL""",
)

RECONCILE_LOAD_COUNTS = build_statement(
    LOADED,
    SOURCE_COUNTS,
    """loaded_counts AS (
        SELECT year(read_date)::INT AS year, count(*) AS loaded_days, sum(n - 1) AS loaded_hours
        FROM accepted GROUP BY 1)""",
    """
    SELECT *, loaded_days - source_days AS day_diff, loaded_hours - source_hours AS hour_diff,
        day_diff = 0 AND hour_diff = 0 AS balanced
    FROM (
        SELECT year, coalesce(COLUMNS('_(days|hours)'), 0)::BIGINT
        FROM source_counts FULL JOIN loaded_counts USING (year))""",
)

_APPEND_ATTEMPT_CTES = (
    RECORD_FILE_LINES,
    PARSED,
    """stored AS (
        SELECT station, read_date FROM hourly_raw UNION SELECT station, read_date FROM daily_raw)""",
    """files AS MATERIALIZED (
        SELECT file_name, row_number() OVER (ORDER BY min(line_id)) AS turn,
            file_name IN (SELECT file_name FROM checked WHERE fault IS NOT NULL) AS malformed,
            file_name IN (
                SELECT file_name FROM records SEMI JOIN stored USING (station, read_date)
                UNION SELECT file_name FROM records GROUP BY file_name, station, read_date
                HAVING count(*) > 1) AS duplicate,
            (SELECT coalesce(list(DISTINCT b.file_name), [])
                FROM records a JOIN records b USING (station, read_date)
                WHERE a.file_name = l.file_name) AS shares_with
        FROM lines l GROUP BY file_name)""",
    """tried AS (
        SELECT 0::BIGINT AS turn, NULL::VARCHAR AS file_name, NULL::VARCHAR AS status,
            []::VARCHAR[] AS earlier
        UNION ALL
        SELECT f.turn, f.file_name, CASE
            WHEN malformed THEN 'malformed'
            WHEN duplicate OR list_has_any(shares_with, so_far) THEN 'duplicate'
            ELSE 'appended' END, so_far
        FROM (
            SELECT turn, if(status = 'appended', earlier || [file_name], earlier) AS so_far FROM tried) t
        JOIN files f ON f.turn = t.turn + 1)""",
)

APPEND_RECORD_FILES = build_statement(
    *_APPEND_ATTEMPT_CTES,
    """
    SELECT t.file_name, status, count(n) AS days_added, coalesce(sum(n - 1), 0)::BIGINT AS hours_added
    FROM tried t LEFT JOIN records r ON r.file_name = t.file_name AND status = 'appended'
    WHERE turn > 0 GROUP BY ALL""",
)

APPEND_AND_REFRESH_WAREHOUSE = build_statement(
    *_APPEND_ATTEMPT_CTES,
    "accepted AS (FROM records SEMI JOIN (FROM tried WHERE status = 'appended') USING (file_name))",
    ACCEPTED_ROWS,
    "hours AS MATERIALIZED (FROM hourly_raw UNION ALL BY NAME FROM loaded_hours)",
    "days AS MATERIALIZED (FROM daily_raw UNION ALL BY NAME FROM loaded_days)",
    MONTH_SUMMARIES,
    f"""
    SELECT station, period, {count_rows_in_month("loaded_days")} AS days_added,
        {count_rows_in_month("repaired", ERROR_DAY)} AS error_days, {count_rows_in_month("mismatches")} AS mismatches,
        * EXCLUDE (station, period)
    FROM month_summaries""",
)

# Requires table archive_lines (year, line) with the non-blank lines of the valid, deduplicated archives.
YEARS_FROM_ARCHIVES_AND_FILES = build_statement(
    f"""lines AS (
        SELECT row_number() OVER () AS line_id, line
        FROM (SELECT line FROM record_lines WHERE {IN_RECORD_FILE} UNION ALL SELECT line FROM archive_lines))""",
    DEDUPLICATED,
    "hours AS MATERIALIZED (FROM loaded_hours), days AS MATERIALIZED (FROM loaded_days)",
    SOURCE_COUNTS,
    INCOMING_HISTORY,
    MONTHLY_TOTALS_FROM_DAILY,
    MONTHLY_TOTALS_FROM_HOURLY,
    COVERAGE,
    f"stations AS ({station_master('incoming', 'days')})",
    f"""years AS (
    SELECT year, (SELECT count(*) FROM archive_lines a WHERE a.year = y.year) AS archive_days,
        coalesce(source_days, 0) AS file_days,
        (coalesce(c.source_hours, 0) + (
            SELECT coalesce(sum(greatest(line[28:30]::INT - 1, 0)), 0) FROM archive_lines a
            WHERE a.year = y.year AND regexp_full_match(line[28:30], '[0-9]{{3}}')))::BIGINT AS source_hours,
        {_year_aggregate_sql("count(*)", "days")} AS day_rows, {_year_aggregate_sql("count(*)", "hours")} AS hour_rows, false AS balanced,
        {_year_aggregate_sql("count(*)", "(FROM repaired EXCEPT FROM days)")} AS repaired_days,
        {_year_aggregate_sql("count(DISTINCT station)", "days SEMI JOIN stations USING (station)")} AS known_stations,
        {_year_aggregate_sql("sum(missing_hours)", "month_coverage")} AS missing_hours,
        {_year_aggregate_sql("sum(amount)", "day_months")} AS amount_d, {_year_aggregate_sql("sum(amount)", "hour_months")} AS amount_h
    FROM (
        SELECT year FROM source_counts UNION SELECT year FROM archive_lines UNION SELECT period[:4]::INT FROM days) y
    LEFT JOIN source_counts c USING (year))""",
    "SELECT * REPLACE (day_rows = archive_days + file_days AND hour_rows = source_hours AS balanced) FROM years",
)

# Requires table archive_lines (line_id, archive_id, line), with line_id ordered by archive, member and line.
BACKFILLED_LINES_BY_ARCHIVE = build_statement(
    "lines AS (FROM archive_lines)",
    DEDUPLICATED,
    "added AS (FROM accepted ANTI JOIN daily_raw USING (station, read_date)"
    " ANTI JOIN hourly_raw USING (station, read_date))",
    """
    SELECT l.archive_id, count(*) AS lines, count(*) - count(s.n) AS lines_set_aside,
        count(s.n) - count(a.n) AS days_present, count(a.n) AS days_added,
        coalesce(sum(a.n - 1), 0)::BIGINT AS hours_added
    FROM lines l LEFT JOIN accepted s USING (line_id) LEFT JOIN added a USING (line_id) GROUP BY 1""",
)

RELOAD_STATION_MONTHS = build_statement(
    LOADED,
    "before AS (SELECT station, period FROM hourly_raw UNION SELECT station, period FROM daily_raw)",
    """after AS (
        SELECT station, period, amount, 'day' AS kind, true AS delivered FROM loaded_days
        UNION ALL SELECT station, period, amount, 'hour', true FROM loaded_hours
        UNION ALL SELECT station, period, amount, 'day', false
        FROM daily_raw ANTI JOIN accepted USING (station, period)
        UNION ALL SELECT station, period, amount, 'hour', false
        FROM hourly_raw ANTI JOIN accepted USING (station, period))""",
    """
    SELECT a.station, a.period,
        CASE WHEN NOT delivered THEN 'kept' WHEN b.station IS NULL THEN 'new' ELSE 'replaced' END
            AS origin,
        count(*) FILTER (kind = 'day') AS day_rows, count(*) FILTER (kind = 'hour') AS hour_rows,
        coalesce(sum(amount) FILTER (kind = 'day'), 0)::BIGINT AS day_amount,
        coalesce(sum(amount) FILTER (kind = 'hour'), 0)::BIGINT AS hour_amount
    FROM after a LEFT JOIN before b ON a.station = b.station AND a.period = b.period GROUP BY 1, 2, 3""",
)

REPLACE_TABLE = "FROM daily_raw"

UPSERT_HOURLY_CORRECTIONS = build_statement(
    LATEST_READINGS,
    CORRECTED_HOURS,
    """
    SELECT h.*, CASE
        WHEN s.station IS NULL THEN 'inserted'
        WHEN h.units <> s.units OR h.amount IS DISTINCT FROM s.amount
            OR h.flag1 IS DISTINCT FROM s.flag1 OR h.flag2 IS DISTINCT FROM s.flag2 THEN 'updated'
        ELSE 'unchanged' END AS outcome
    FROM hours h LEFT JOIN hourly_raw s
        ON s.station = h.station AND s.read_date = h.read_date AND s.read_hour = h.read_hour""",
)

REFRESH_MONTHLY_TOTALS = build_statement(
    LATEST_READINGS,
    CORRECTED_HOURS,
    MONTHLY_TOTALS_FROM_HOURLY,
    f"""
    SELECT station, period,
        CASE WHEN o.station IS NULL THEN 'added' WHEN n.station IS NULL THEN 'removed' ELSE 'changed' END
            AS outcome,
        o.amount AS old_amount, o.units_flag AS old_units_flag,
        n.amount AS new_amount, n.units_flag AS new_units_flag
    FROM ({complete_month_totals("hourly_raw", FLAGGED_HOUR)}) o FULL JOIN hour_months n USING (station, period)
    WHERE o.amount IS DISTINCT FROM n.amount OR o.units_flag IS DISTINCT FROM n.units_flag""",
)

REFRESH_REPAIRED_DAYS = build_statement(
    f"started AS MATERIALIZED ({build_statement(STORED_FACTS, REPAIRED, 'FROM repaired')})",
    LATEST_READINGS,
    CORRECTED_HOURS,
    """
    touched AS (
        SELECT station, state_code, max(units) AS units, read_date,
            coalesce(sum(nullif(amount, 99999)), 0) AS amount, ' ' AS flag1, ' ' AS flag2, period
        FROM hours SEMI JOIN winners USING (station, read_date)
        GROUP BY station, state_code, read_date, period),
    days AS (
        SELECT d.* REPLACE (coalesce(t.amount, d.amount) AS amount)
        FROM daily_raw d LEFT JOIN touched t ON t.station = d.station AND t.read_date = d.read_date
        UNION ALL BY NAME FROM touched ANTI JOIN daily_raw USING (station, read_date))""",
    REPAIRED,
    """
    SELECT r.* REPLACE (r.amount::BIGINT AS amount), CASE
        WHEN s.station IS NULL THEN 'inserted'
        WHEN r.amount IS DISTINCT FROM s.amount OR r.flag1 IS DISTINCT FROM s.flag1 THEN 'updated'
        ELSE 'unchanged' END AS outcome
    FROM repaired r LEFT JOIN started s ON s.station = r.station AND s.read_date = r.read_date""",
)

_READING_GROUP_EXPR = """CASE WHEN amount < 0 THEN '-' ELSE ' ' END || printf('%05d', abs(coalesce(amount, 99999)::BIGINT))
    || coalesce(nullif(flag1, ''), ' ') || coalesce(nullif(flag2, ''), ' ')"""

EXPORT_RECORD_FILES = build_statement(
    STORED_FACTS,
    REPAIRED,
    f"""
    readings AS (
        SELECT station, read_date, count(*) AS n,
            string_agg(printf('%04d', read_hour) || {_READING_GROUP_EXPR}, '' ORDER BY read_hour) AS text
        FROM hours GROUP BY ALL)""",
    f"""
    SELECT station, read_date,
        CASE WHEN period < '2011-12' THEN strftime(read_date, '%Y.txt')
            ELSE lower(strftime(read_date, '3240%b%Y.dat')) END AS file_name,
        concat('HPD', station, '00HPCP', units, strftime(read_date, '%Y%m00%d'),
            printf('%03d', coalesce(n, 0) + 1), text, '2500', {_READING_GROUP_EXPR}) AS line
    FROM repaired LEFT JOIN readings USING (station, read_date)
    WHERE length(station) = 6 AND length(units) = 2 AND length(line) = 42 + 12 * coalesce(n, 0)""",
)
