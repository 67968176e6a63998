"""DuckDB SQL for the expected results of the streaming queries once all input has been processed."""

from rainledger.queries.inputs_sql import (
    ACCEPTED_ROWS,
    CORRECTED_HOURS,
    COVERAGE,
    ERROR_HOUR,
    MONTH_SUMMARIES,
    PARSED,
    RECORD_FILE_LINES,
    STORMS,
    VALID_MESSAGE,
    WET_HOURS,
    LATEST_READINGS,
    count_rows_in_month,
    build_statement,
)

_FEED_HOURS_CTES = f"{LATEST_READINGS}, hours AS (FROM winners)"

STREAM_RECORD_FILES = build_statement(
    RECORD_FILE_LINES,
    PARSED,
    """
    SELECT station, read_date, line_id, units, total_amount AS amount, total_flag1 AS flag1,
        total_flag2 AS flag2, n - 1 AS hour_rows,
        coalesce(list_sum([r.amount FOR r IN readings]), 0)::BIGINT AS hour_amount
    FROM records QUALIFY line_id = max(line_id) OVER (PARTITION BY station, read_date)""",
)

STREAM_FEED_HEALTH = f"""
    SELECT received_at::DATE AS arrival_date, state_code, state_name, count(*) AS messages,
        count(*) FILTER (NOT valid) AS invalid_messages,
        count(*) FILTER (valid AND received_at > read_date + to_hours(read_hour // 100 + 24))
            AS late_messages
    FROM (
        SELECT DISTINCT *, coalesce(station[:2], 'none') AS state_code, {VALID_MESSAGE} AS valid
        FROM hourly_feed)
    LEFT JOIN state_codes USING (state_code) GROUP BY 1, 2, 3"""

STREAM_SILENT_STATIONS = """
    SELECT station, silent_from, silent_until, microseconds // 3600000000 AS silent_hours
    FROM (
        SELECT station, received_at AS silent_from,
            lead(received_at) OVER (PARTITION BY station ORDER BY received_at) AS silent_until,
            epoch_us(coalesce(silent_until, max(received_at) OVER ())) - epoch_us(received_at)
                AS microseconds
        FROM hourly_feed)
    WHERE station IS NOT NULL AND microseconds > 336 * 3600000000"""

STREAM_DAILY_TOTALS = f"""
    SELECT station, read_date, count(*)::INT AS hour_rows,
        coalesce(sum(amount) FILTER (amount BETWEEN 0 AND 99998), 0)::BIGINT AS amount,
        CASE WHEN bool_or({ERROR_HOUR}) OR count(*) FILTER (flag1 IN ('a', 'A')) % 2 = 1
            OR arg_min(flag1, read_hour) FILTER (flag1 IN ('a', 'A')) = 'A'
            THEN 'P' ELSE ' ' END AS flag1
    FROM (
        FROM hourly_feed WHERE {VALID_MESSAGE} AND received_at < read_date + INTERVAL 4 DAYS
        QUALIFY row_number() OVER (PARTITION BY station, read_date, read_hour ORDER BY feed_id DESC) = 1)
    GROUP BY station, read_date"""

STREAM_HEAVY_RAIN_ALERTS = build_statement(
    _FEED_HOURS_CTES,
    WET_HOURS,
    """
    SELECT a.station, a.read_date, a.read_hour, sum(b.amount)::BIGINT AS six_hour_amount,
        count(*)::INT AS wet_hours
    FROM wet a JOIN wet b ON a.station = b.station AND a.clock - b.clock BETWEEN 0 AND 5
    GROUP BY 1, 2, 3 HAVING six_hour_amount >= 150""",
)

STREAM_STORM_TRACKING = build_statement(
    _FEED_HOURS_CTES,
    STORMS,
    "SELECT * EXCLUDE (duration_hours, peak_amount, hours_to_peak) FROM storms",
)

STREAM_MONTHLY_COVERAGE = build_statement(
    LATEST_READINGS,
    CORRECTED_HOURS,
    COVERAGE,
    "FROM month_coverage SEMI JOIN winners USING (station, period)",
)

STREAM_WAREHOUSE_SUMMARIES = build_statement(
    RECORD_FILE_LINES,
    PARSED,
    "accepted AS (FROM records QUALIFY line_id = max(line_id) OVER (PARTITION BY station, read_date))",
    ACCEPTED_ROWS,
    "hours AS MATERIALIZED (FROM loaded_hours), days AS MATERIALIZED (FROM loaded_days)",
    MONTH_SUMMARIES,
    f"""
    SELECT station, period, {count_rows_in_month("days")} AS day_rows,
        {count_rows_in_month("(FROM repaired EXCEPT FROM days)")} AS repaired_days,
        * EXCLUDE (station, period, complete_d, complete_h)
    FROM month_summaries""",
)
