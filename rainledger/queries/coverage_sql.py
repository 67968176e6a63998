"""DuckDB SQL reference implementations of the coverage and totals queries."""

from rainledger.queries.inputs_sql import (
    COVERAGE,
    MONTHLY_TOTALS_FROM_DAILY,
    MONTHLY_TOTALS_FROM_HOURLY,
    FLAG_SPANS,
    STORED_FACTS,
    complete_year_totals,
    date_and_hour,
    build_statement,
)

SELECT_HOURLY_RANGE = """
    FROM hourly_raw
    WHERE station BETWEEN '070000' AND '229999' AND period BETWEEN '2010-11' AND '2012-02'"""

FLAG_INTERVALS = build_statement(
    STORED_FACTS,
    FLAG_SPANS,
    f"""
    SELECT station, period, {date_and_hour("start", "start")}, start_flag, read_date AS end_date,
        read_hour AS end_hour, flag1 AS end_flag, span_hours, is_missing
    FROM spans""",
)

FLAG_SEQUENCE_ANOMALIES = build_statement(
    STORED_FACTS,
    FLAG_SPANS,
    """
    SELECT station, period, read_date, read_hour, flag1, CASE
        WHEN opens AND start IS NOT NULL THEN 'duplicate_start'
        WHEN flag1 = 'A' AND start IS NULL THEN 'missing_start'
        WHEN flag1 IN (']', '}') AND start IS NULL THEN 'orphan_close' END AS anomaly
    FROM walked WHERE anomaly IS NOT NULL""",
)

MISSING_HOURS = build_statement(
    STORED_FACTS, COVERAGE, "SELECT station, period, missing_hours FROM covered"
)

MONTHLY_UNITS_FLAG = """
    SELECT station, period, if(max(units) = 'HI', 1, 2) AS units_flag FROM hourly_raw GROUP BY ALL"""

MONTHLY_COVERAGE = build_statement(STORED_FACTS, COVERAGE, "FROM month_coverage")

BUILD_MONTHLY_COVERAGE = MONTHLY_COVERAGE

COVERAGE_OVER_RANGE = f"""{MONTHLY_COVERAGE}
    WHERE station BETWEEN '100000' AND '399999' AND period BETWEEN '2009-07' AND '2012-06'"""

COMPLETE_MONTHS_DAILY = build_statement(
    STORED_FACTS, MONTHLY_TOTALS_FROM_DAILY, "FROM day_months"
)

COMPLETE_MONTHS_HOURLY = build_statement(
    STORED_FACTS, MONTHLY_TOTALS_FROM_HOURLY, "FROM hour_months"
)

COMPLETE_YEARS_DAILY = build_statement(
    STORED_FACTS, MONTHLY_TOTALS_FROM_DAILY, complete_year_totals("day_months")
)

COMPLETE_YEARS_HOURLY = build_statement(
    STORED_FACTS, MONTHLY_TOTALS_FROM_HOURLY, complete_year_totals("hour_months")
)

STATE_COVERAGE_ROLLUP = build_statement(
    STORED_FACTS,
    COVERAGE,
    """
    SELECT coalesce(code, 'all') AS state_code, coalesce(yyyy, 'all') AS year,
        count(DISTINCT station) AS stations, count(*) FILTER (cov_flag = 'F') AS full_months,
        count(*) FILTER (cov_flag = 'P') AS partial_months,
        count(*) FILTER (cov_flag = 'M') AS missing_months, sum(c.hours)::BIGINT AS hours,
        sum(c.missing_hours)::BIGINT AS missing_hours,
        1 - sum(c.missing_hours) / sum(c.hours) AS coverage
    FROM (SELECT *, station[:2] AS code, period[:4] AS yyyy FROM month_coverage) c
    GROUP BY CUBE (code, yyyy) HAVING count(*) > 0""",
)

MONTH_COMPLETENESS_MATRIX = build_statement(
    STORED_FACTS,
    COVERAGE,
    MONTHLY_TOTALS_FROM_DAILY,
    MONTHLY_TOTALS_FROM_HOURLY,
    "mixed AS (SELECT station, period FROM hours GROUP BY ALL HAVING count(DISTINCT units) > 1)",
    """
    SELECT period[:4]::INT AS year, coalesce(cov_flag, 'none') AS cov_flag,
        d.station IS NOT NULL AS daily_complete, h.station IS NOT NULL AS hourly_complete,
        count(*) AS station_months, count(m.station) AS mixed_units_months
    FROM (SELECT station, period FROM hours UNION SELECT station, period FROM days)
    LEFT JOIN month_coverage USING (station, period)
    LEFT JOIN day_months d USING (station, period)
    LEFT JOIN hour_months h USING (station, period)
    LEFT JOIN mixed m USING (station, period)
    GROUP BY 1, 2, 3, 4""",
)

OUTAGE_EPISODES = build_statement(
    STORED_FACTS,
    FLAG_SPANS,
    """missing AS (
        SELECT *, hour - row_number() OVER (PARTITION BY station ORDER BY hour) AS episode
        FROM (
            SELECT station, start, unnest(generate_series(start, clock)) AS hour
            FROM spans WHERE is_missing))""",
    f"""
    SELECT station, {date_and_hour("min(hour)", "start")}, {date_and_hour("max(hour)", "end")},
        count(DISTINCT start)::INT AS spans, count(*)::INT AS outage_hours,
        (episode - lag(episode) OVER (PARTITION BY station ORDER BY episode))::INT
            AS hours_since_previous
    FROM missing GROUP BY station, episode""",
)

AUDIT_SAMPLE_MONTHS = build_statement(
    STORED_FACTS,
    COVERAGE,
    """
    SELECT *, stratum_size / count(*) OVER (PARTITION BY state_code, cov_flag) AS weight
    FROM (
        SELECT station[:2] AS state_code, cov_flag, station, period,
            count(*) OVER (PARTITION BY station[:2], cov_flag) AS stratum_size
        FROM month_coverage
        QUALIFY row_number() OVER (
            PARTITION BY station[:2], cov_flag ORDER BY sha256(station || '|' || period)) <= 5)""",
)
