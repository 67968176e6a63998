"""DuckDB SQL reference implementations of the audit queries."""

from rainledger.queries.inputs_sql import (
    CLOCK_HOUR,
    FLAGGED_HOUR,
    IN_RECORD_FILE,
    NOT_BLANK,
    SOURCE_COUNTS,
    build_statement,
)

ARCHIVE_INVENTORY = build_statement(
    """expected AS (
        SELECT printf('%02d', range // 13 + 1) AS state_code, (1999 + range % 13)::INT AS year,
            format('3240_{0}_{1}-{1}.tar.Z', state_code, year) AS file_name
        FROM range(98 * 13))""",
    """
    SELECT state_code, year, file_name, count(content) AS copies,
        coalesce(sum(octet_length(content)), 0)::BIGINT AS total_bytes,
        if(max(copies) OVER (PARTITION BY state_code) > 0, 'Pulled', 'Skipped') AS state_status
    FROM expected LEFT JOIN (FROM archive_files WHERE octet_length(content) > 0) USING (file_name)
    GROUP BY state_code, year, file_name""",
)

FILE_RECORD_COUNTS = f"""
    SELECT file_name, count(*) FILTER (filled) AS day_count,
        coalesce(sum(n - 1), 0)::BIGINT AS hour_count, count(*) - day_count AS blank_lines,
        day_count - count(n) AS unreadable_counts
    FROM (
        SELECT file_name, {NOT_BLANK} AS filled,
            CASE WHEN line[28:30] GLOB '[0-9][0-9][0-9]' THEN nullif(line[28:30]::INT, 0) END AS n
        FROM record_lines WHERE {IN_RECORD_FILE})
    GROUP BY file_name"""

YEARLY_SOURCE_COUNTS = build_statement(SOURCE_COUNTS, "FROM source_counts")

YEARLY_TABLE_COUNTS = """
    SELECT coalesce(year, 'total') AS year, count(read_hour) AS hour_rows,
        count(*) - count(read_hour) AS day_rows
    FROM (
        SELECT period[:4] AS year, read_hour FROM hourly_raw
        UNION ALL SELECT period[:4], NULL FROM daily_raw)
    GROUP BY ROLLUP (year)"""

KEY_VIOLATIONS = """
    FROM (
        SELECT station, read_date, read_hour, count(*) AS row_count,
            count(*) - count(station || units || read_date || read_hour) AS null_rows,
            EXISTS (FROM hourly_raw h
                WHERE h.station = f.station AND h.read_date = f.read_date AND h.read_hour = f.read_hour
            ) AS already_stored
        FROM hourly_feed f GROUP BY station, read_date, read_hour)
    WHERE row_count > 1 OR null_rows > 0 OR already_stored"""

DAILY_TOTAL_CHECK = """
    SELECT station, read_date, d.amount AS daily_amount, hourly_amount, CASE
        WHEN d.station IS NULL THEN 'no_daily_row'
        WHEN h.station IS NULL THEN 'no_hourly_rows'
        WHEN coalesce(d.amount, 99999) = 99999 THEN 'unknown_total'
        WHEN d.amount <> hourly_amount THEN 'differs' END AS problem
    FROM daily_raw d FULL JOIN (
        SELECT station, read_date, coalesce(sum(nullif(amount, 99999)), 0)::BIGINT AS hourly_amount
        FROM hourly_raw GROUP BY ALL) h USING (station, read_date)
    WHERE problem IS NOT NULL"""

SUSPECT_HOURLY_READINGS = f"""
    SELECT station, read_date, read_hour, amount, CASE
        WHEN amount IS NULL OR amount = 99999 THEN 'unknown'
        WHEN amount < 0 THEN 'negative'
        WHEN amount > 400 THEN 'spike'
        WHEN amount > 0 AND count(*) OVER (PARTITION BY station, amount, run) >= 8 THEN 'stuck'
    END AS reason
    FROM (
        SELECT *, {CLOCK_HOUR}
            - row_number() OVER (PARTITION BY station, amount ORDER BY read_date, read_hour) AS run
        FROM hourly_raw WHERE NOT {FLAGGED_HOUR})
    QUALIFY reason IS NOT NULL"""

COPIED_MONTHS = """
    SELECT station, period, wet_hours, count(*) OVER (PARTITION BY pattern) AS group_size,
        first(period) OVER alike AS first_period, first(station) OVER alike AS first_station
    FROM (
        SELECT station, period, count(*)::INT AS wet_hours,
            string_agg(concat_ws(' ', day(read_date), read_hour, amount) ORDER BY read_date, read_hour)
                AS pattern
        FROM hourly_raw WHERE amount BETWEEN 1 AND 99998 GROUP BY ALL HAVING wet_hours >= 5)
    WINDOW alike AS (PARTITION BY pattern ORDER BY period, station) QUALIFY group_size > 1"""
