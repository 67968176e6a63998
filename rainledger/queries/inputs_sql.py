"""Common table expressions (CTEs) shared by the DuckDB queries.

The queries favour a direct implementation over performance: they use correlated subqueries,
recursive CTEs and pairwise self-joins, whereas the Spark operators use scalable equivalents.
"""


def build_statement(*parts: str) -> str:
    """Join common table expressions and a final SELECT into one statement."""
    return f"WITH RECURSIVE {','.join(parts[:-1])}\n{parts[-1]}"


def date_and_hour(clock_hour: str, prefix: str) -> str:
    return (
        f"DATE '0001-01-01' + (({clock_hour}) // 24)::INT AS {prefix}_date,"
        f" (({clock_hour}) % 24 * 100 + 100)::INT AS {prefix}_hour"
    )


def distance(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1, sin(radians({lat2} - {lat1}) / 2) ** 2
        + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ** 2)))"""


CLOCK_HOUR = "(read_date - DATE '0001-01-01') * 24 + read_hour // 100 - 1"
NOT_BLANK = r"NOT regexp_full_match(line, '[\s\v]*')"
IN_RECORD_FILE = "(file_name LIKE '%.dat' OR file_name LIKE '%.txt')"
FLAGGED_HOUR = "coalesce(flag1 IN ('a', 'A', ',', '[', ']', '{', '}') OR flag2 IN ('Q', 'q'), false)"
ERROR_HOUR = "coalesce(flag1 IN ('[', ']', '{', '}') OR flag2 IN ('Q', 'q'), false)"
ERROR_DAY = "coalesce(flag1 IN ('I', 'P'), false)"
SEASON = """CASE WHEN month(read_date) IN (12, 1, 2) THEN 'DJF' WHEN month(read_date) <= 5 THEN 'MAM'
    WHEN month(read_date) <= 8 THEN 'JJA' ELSE 'SON' END"""
VALID_MESSAGE = """coalesce(station IS NOT NULL AND units IS NOT NULL AND read_date IS NOT NULL
    AND read_hour % 100 = 0 AND read_hour BETWEEN 100 AND 2400, false)"""

STORED_FACTS = """
hours AS (FROM hourly_raw),
days AS (FROM daily_raw)"""

# Requires CTE: lines (line, plus any pass-through columns).
PARSED = rf"""
headed AS (
    SELECT *, regexp_replace(line, '\r$', '') AS text,
        text[4:9] AS station, text[4:5] AS state_code, text[16:17] AS units,
        CASE WHEN regexp_full_match(text[18:23] || text[26:27], '[0-9]{{8}}') AND text[18:21] <> '0000'
            THEN try_cast(text[18:21] || '-' || text[22:23] || '-' || text[26:27] AS DATE)
        END AS read_date,
        text[18:21] || '-' || text[22:23] AS period,
        CASE WHEN regexp_full_match(text[28:30], '[0-9]{{3}}') THEN text[28:30]::INT ELSE 0 END AS n,
        [(text || '  ')[31 + 12 * i:42 + 12 * i] FOR i IN range(least(n, 25))] AS groups
    FROM lines WHERE {NOT_BLANK}),
checked AS MATERIALIZED (
    SELECT *, CASE
        WHEN NOT regexp_full_match(station, '[0-9]{{6}}') THEN 'station'
        WHEN read_date IS NULL THEN 'date'
        WHEN n NOT BETWEEN 1 AND 25 THEN 'count'
        WHEN length(text) < 30 + 12 * n - 2 THEN 'length'
        WHEN len(list_intersect(
            [g[1:4] FOR g IN groups[:n - 1]], [printf('%02d00', h) FOR h IN range(1, 25)])) <> n - 1
            THEN 'hour'
        WHEN len([g FOR g IN groups IF regexp_full_match(g[5:10], ' *[+-]?[0-9]+')]) <> n THEN 'amount'
    END AS fault FROM headed),
records AS MATERIALIZED (
    SELECT *,
        [{{'read_hour': g[1:4]::INT, 'amount': g[5:10]::INT, 'flag1': g[11], 'flag2': g[12]}}
            FOR g IN groups[:n - 1]] AS readings,
        groups[n][5:10]::INT AS total_amount, groups[n][11] AS total_flag1, groups[n][12] AS total_flag2,
        (units, readings, total_amount, total_flag1, total_flag2)::VARCHAR AS content
    FROM checked WHERE fault IS NULL)"""

RECORD_FILE_LINES = f"lines AS (FROM record_lines WHERE {IN_RECORD_FILE})"

# Requires CTE: accepted (one record per station-day).
ACCEPTED_ROWS = """
loaded_hours AS (
    SELECT station, state_code, units, read_date, unnest(readings, recursive := true), period
    FROM accepted),
loaded_days AS (
    SELECT station, state_code, units, read_date, total_amount AS amount, total_flag1 AS flag1,
        total_flag2 AS flag2, period
    FROM accepted)"""

# Requires CTE: lines (line_id, line).
DEDUPLICATED = f"""
{PARSED},
accepted AS (
    FROM records
    QUALIFY count(DISTINCT content) OVER (PARTITION BY station, read_date) = 1
        AND line_id = min(line_id) OVER (PARTITION BY station, read_date)),
{ACCEPTED_ROWS}"""

LOADED = f"{RECORD_FILE_LINES}, {DEDUPLICATED}"

SOURCE_COUNTS = f"""
source_counts AS (
    SELECT year::INT AS year, sum(is_line)::BIGINT AS source_days, sum(readings)::BIGINT AS source_hours
    FROM (
        SELECT file_name[-8:-5]::INT AS year, 1 AS is_line,
            CASE WHEN regexp_full_match(line[28:30], '[0-9]{{3}}')
                THEN greatest(line[28:30]::INT - 1, 0) ELSE 0 END AS readings
        FROM record_lines
        WHERE {NOT_BLANK} AND (file_name GLOB '[0-9][0-9][0-9][0-9].txt'
            OR file_name GLOB '3240*[0-9][0-9][0-9][0-9].dat')
        UNION ALL SELECT range, 0, 0 FROM range(1999, 2014))
    GROUP BY year)"""

LATEST_READINGS = f"""
winners AS (
    SELECT station, station[:2] AS state_code, units, read_date, read_hour, amount, flag1, flag2,
        strftime(read_date, '%Y-%m') AS period
    FROM hourly_feed WHERE {VALID_MESSAGE}
    QUALIFY row_number() OVER (PARTITION BY station, read_date, read_hour ORDER BY feed_id DESC) = 1)"""

# Requires CTE: winners (from LATEST_READINGS).
CORRECTED_HOURS = """
hours AS (
    FROM hourly_raw ANTI JOIN winners USING (station, read_date, read_hour)
    UNION ALL BY NAME FROM winners)"""

# The expressions below require CTEs: hours, days.
REPAIRED = f"""
flagged_days AS (SELECT station, read_date FROM days WHERE {ERROR_DAY}),
error_hour_days AS (SELECT DISTINCT station, read_date FROM hours WHERE {ERROR_HOUR}),
marker_days AS (
    SELECT station, read_date, count(*) AS count1, string_agg(flag1, '' ORDER BY read_hour) AS markers
    FROM hours WHERE flag1 IN ('a', 'A') GROUP BY ALL),
mismatches AS (
    FROM (
        SELECT station, read_date, 'F' AS flag FROM error_hour_days
        UNION ALL SELECT station, read_date, 'O' FROM marker_days WHERE count1 % 2 = 1
        UNION ALL SELECT station, read_date, 'E' FROM marker_days
        WHERE count1 % 2 = 0 AND markers LIKE 'A%')
    ANTI JOIN flagged_days USING (station, read_date)),
repaired AS (
    SELECT * REPLACE (CASE WHEN EXISTS (
        FROM mismatches m WHERE m.station = d.station AND m.read_date = d.read_date)
        THEN 'P' ELSE flag1 END AS flag1)
    FROM days d)"""


def complete_month_totals(table: str, error_condition: str) -> str:
    return f"""
        SELECT station, period, sum(amount)::BIGINT AS amount,
            CASE WHEN max(units) = 'HI' THEN 1 ELSE 2 END AS units_flag
        FROM {table} ANTI JOIN (FROM {table} WHERE {error_condition}) USING (station, period)
        GROUP BY station, period"""


def complete_year_totals(monthly_table: str) -> str:
    return f"""
        SELECT station, period[:4]::INT AS year, sum(amount)::BIGINT AS amount,
            max(units_flag) AS units_flag
        FROM {monthly_table} GROUP BY 1, 2 HAVING count(*) = 12"""


MONTHLY_TOTALS_FROM_DAILY = (
    f"{REPAIRED}, day_months AS ({complete_month_totals('repaired', ERROR_DAY)})"
)
MONTHLY_TOTALS_FROM_HOURLY = (
    f"hour_months AS ({complete_month_totals('hours', FLAGGED_HOUR)})"
)

MONTHLY_TOTALS = f"""
{STORED_FACTS}, {MONTHLY_TOTALS_FROM_DAILY},
totals AS (
    SELECT station, period, amount, period[:4]::INT AS year, period[6:]::INT AS month
    FROM day_months WHERE amount BETWEEN 0 AND 99998)"""

# Iterates over each station-month's start and end flags in order, tracking the start of the open span.
FLAG_SPANS = f"""
bounds AS MATERIALIZED (
    SELECT *, {CLOCK_HOUR} AS clock, flag1 IN ('a', '[', '{{') AS opens,
        row_number() OVER (PARTITION BY station, period ORDER BY read_date, read_hour) AS step
    FROM hours WHERE flag1 IN ('a', '[', '{{', 'A', ']', '}}')),
walk AS (
    SELECT station, period, step, NULL::BIGINT AS start, NULL::VARCHAR AS start_flag
    FROM bounds WHERE step = 1
    UNION ALL
    SELECT station, period, step + 1, CASE WHEN opens THEN coalesce(start, clock) END,
        CASE WHEN opens THEN coalesce(start_flag, flag1) END
    FROM walk JOIN bounds USING (station, period, step)),
walked AS (FROM bounds JOIN walk USING (station, period, step)),
spans AS (
    SELECT *, (clock - start + 1)::INT AS span_hours,
        flag1 <> 'A' OR flag2 IS NOT DISTINCT FROM 'Q' AS is_missing
    FROM walked WHERE NOT opens AND start IS NOT NULL)"""

COVERAGE = f"""
{FLAG_SPANS},
covered AS (
    SELECT station, period, (24 * day(last_day(min(read_date))))::INT AS hours,
        (count(*) FILTER (flag2 IN ('Q', 'q')
                AND coalesce(flag1, ' ') NOT IN ('a', '[', '{{', 'A', ']', '}}'))
            + (SELECT coalesce(sum(span_hours), 0) FROM spans s
                WHERE is_missing AND s.station = h.station AND s.period = h.period)
        )::BIGINT AS missing_hours,
        CASE WHEN min(units) = 'HI' THEN 1 ELSE 2 END AS units_flag
    FROM hours h GROUP BY station, period),
month_coverage AS (
    SELECT station, period, hours, missing_hours, 1 - missing_hours / hours AS coverage,
        CASE WHEN missing_hours = 0 THEN 'F' WHEN missing_hours = hours THEN 'M' ELSE 'P' END AS cov_flag,
        units_flag
    FROM covered)"""

MONTH_SUMMARIES = f"""
{MONTHLY_TOTALS_FROM_DAILY}, {MONTHLY_TOTALS_FROM_HOURLY}, {COVERAGE},
month_summaries AS (
    SELECT station, period, missing_hours, cov_flag,
        d.units_flag IS NOT NULL AS complete_d, d.amount AS amount_d,
        h.units_flag IS NOT NULL AS complete_h, h.amount AS amount_h,
        yd.amount AS year_amount_d, yh.amount AS year_amount_h
    FROM (SELECT DISTINCT station, period, period[:4]::INT AS year FROM (FROM hours UNION ALL BY NAME FROM days))
    LEFT JOIN month_coverage USING (station, period)
    LEFT JOIN day_months d USING (station, period) LEFT JOIN hour_months h USING (station, period)
    LEFT JOIN ({complete_year_totals("day_months")}) yd USING (station, year)
    LEFT JOIN ({complete_year_totals("hour_months")}) yh USING (station, year))"""


def count_rows_in_month(daily_table: str, condition: str = "true") -> str:
    """Return a correlated subquery counting the matching daily rows for each station-month in month_summaries."""
    return f"""(SELECT count(*) FROM {daily_table} own WHERE {condition} AND own.station = month_summaries.station
        AND own.read_date::VARCHAR LIKE month_summaries.period || '%')"""


WET_HOURS = f"""
wet AS (SELECT *, {CLOCK_HOUR} AS clock FROM hours WHERE amount BETWEEN 1 AND 99998 AND NOT {FLAGGED_HOUR})"""

STORMS = f"""
{WET_HOURS},
storms AS (
    SELECT station, {date_and_hour("min(clock)", "start")}, {date_and_hour("max(clock)", "end")},
        (max(clock) - min(clock) + 1)::INT AS duration_hours, count(*)::INT AS wet_hours,
        sum(amount)::BIGINT AS total_amount, max(amount) AS peak_amount,
        (first(clock ORDER BY amount DESC, clock) - min(clock))::INT AS hours_to_peak
    FROM (
        SELECT *, count(*) FILTER (dry_before >= 6) OVER (PARTITION BY station ORDER BY clock) AS storm
        FROM (
            SELECT *, clock - lag(clock) OVER (PARTITION BY station ORDER BY clock) - 1 AS dry_before
            FROM wet))
    GROUP BY station, storm)"""

CLEAN_MONTHS = f"""
clean_months AS (
    SELECT station, period, sum(amount)::BIGINT AS amount FROM daily_raw GROUP BY ALL
    HAVING count(*) = count(*) FILTER (amount BETWEEN 0 AND 99998 AND NOT {ERROR_DAY}))"""


def explode_months_to_days(monthly_table: str) -> str:
    return f"""
        SELECT station, period, unnest(generate_series(
            (period || '-01')::DATE, last_day((period || '-01')::DATE), INTERVAL 1 DAY))::DATE AS read_date
        FROM {monthly_table}"""


KNOWN_DAYS = f"""
{CLEAN_MONTHS},
known AS (
    SELECT station, period, read_date, coalesce(amount, 0) AS amount
    FROM ({explode_months_to_days("clean_months")}) LEFT JOIN daily_raw USING (station, period, read_date))"""

SITES = f"""
sites AS (
    SELECT coop_id AS station, lat, lon FROM station_hist
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND coop_id IN (SELECT station FROM daily_raw)
    QUALIFY row_number() OVER (PARTITION BY coop_id ORDER BY begin_date DESC, lat, lon) = 1),
distances AS (
    SELECT a.station, b.station AS neighbour,
        {distance("a.lat", "a.lon", "b.lat", "b.lon")} AS distance_km
    FROM sites a JOIN sites b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1),
nearest AS (
    SELECT station, row_number() OVER (
            PARTITION BY station ORDER BY round(distance_km * 1000), neighbour)::INT AS place,
        neighbour, distance_km
    FROM distances WHERE station <> neighbour AND distance_km <= 100 QUALIFY place <= 5)"""

# Requires CTE: links (a, b), with every edge in both directions and a self-loop for every node.
CONNECTED_COMPONENTS = """
reachable AS (
    SELECT a AS origin, a AS node FROM links
    UNION SELECT origin, b FROM reachable JOIN links ON a = node WHERE b > origin),
components AS (SELECT node, min(origin) AS component FROM reachable GROUP BY node)"""
