"""DuckDB SQL equivalents of the rainfall queries, excluding the sketch-based counts."""

from rainledger.queries.inputs_sql import (
    CLOCK_HOUR,
    ERROR_DAY,
    FLAGGED_HOUR,
    KNOWN_DAYS,
    REPAIRED,
    SEASON,
    STORED_FACTS,
    STORMS,
    MONTHLY_TOTALS,
    WET_HOURS,
    date_and_hour,
    explode_months_to_days,
    build_statement,
)

DENSE_HOURLY_DAYS = build_statement(
    f"""slots AS (
        SELECT *, {CLOCK_HOUR} AS clock
        FROM (
            SELECT *, unnest(range(100, 2500, 100)) AS read_hour
            FROM ({explode_months_to_days("(SELECT DISTINCT station, period FROM hourly_raw)")})))""",
    f"""marks AS (
        SELECT station, period, {CLOCK_HOUR} AS clock, flag1 IN ('a', ',', '[', '{{') AS opens
        FROM hourly_raw WHERE flag1 IN ('a', ',', '[', '{{', 'A', ']', '}}'))""",
    f"""valued AS (
        SELECT station, read_date, read_hour, CASE
            WHEN opens THEN NULL
            WHEN units IS NULL THEN 0
            WHEN amount BETWEEN 0 AND 99998 AND NOT {FLAGGED_HOUR} THEN amount END AS value
        FROM slots ASOF LEFT JOIN marks USING (station, period, clock)
        LEFT JOIN hourly_raw USING (station, period, read_date, read_hour))""",
    """
    SELECT station, read_date, list(value ORDER BY read_hour) AS amounts,
        count(value)::INT AS known_hours, coalesce(sum(value), 0)::BIGINT AS known_amount
    FROM valued GROUP BY station, read_date""",
)

UTC_HOURLY_RAIN = build_statement(
    STORED_FACTS,
    WET_HOURS,
    """offsets AS (
        SELECT coop_id AS station, first(utc_offset ORDER BY begin_date DESC, utc_offset) AS ahead
        FROM station_hist WHERE utc_offset BETWEEN -12 AND 14 GROUP BY 1)""",
    """
    SELECT state_code, DATE '0001-01-01' + (utc // 24)::INT AS utc_date, (utc % 24)::INT AS utc_hour,
        count(DISTINCT station) AS wet_stations, sum(amount)::BIGINT AS total_amount,
        max(amount) AS max_amount
    FROM (SELECT *, floor(clock - ahead)::BIGINT AS utc FROM wet JOIN offsets USING (station))
    GROUP BY state_code, utc""",
)

SPREAD_ACCUMULATIONS = build_statement(
    f"""listed AS (
        SELECT *, {CLOCK_HOUR} AS last, lag({CLOCK_HOUR}) OVER in_order AS first,
            lag(flag1) OVER in_order AS before
        FROM hourly_raw
        WHERE flag1 IN ('a', '[', ']', '{{', '}}') OR flag1 = 'A' AND amount IS DISTINCT FROM 99999
        WINDOW in_order AS (PARTITION BY station ORDER BY read_date, read_hour))""",
    f"""
    SELECT station, {date_and_hour("hour", "read")},
        ((amount + hour - first) // (last - first + 1))::INT AS share,
        (last - first + 1)::INT AS span_hours
    FROM (
        SELECT station, amount, first, last, unnest(generate_series(first, last)) AS hour FROM listed
        WHERE before = 'a' AND flag1 = 'A' AND amount BETWEEN 0 AND 99998
            AND flag2 IS DISTINCT FROM 'Q')""",
)

DIURNAL_CYCLE = build_statement(
    STORED_FACTS,
    WET_HOURS,
    f"seasonal AS (SELECT *, {SEASON} AS season FROM wet)",
    """
    SELECT state_code, season, read_hour, count(amount) AS wet_hours,
        coalesce(sum(amount), 0)::BIGINT AS total_amount,
        total_amount / sum(total_amount) OVER (PARTITION BY state_code, season) AS share
    FROM (
        SELECT *, unnest(range(100, 2500, 100))::INT AS read_hour
        FROM (SELECT DISTINCT state_code, season FROM seasonal))
    LEFT JOIN seasonal USING (state_code, season, read_hour) GROUP BY 1, 2, 3""",
)

STORM_EVENTS = build_statement(STORED_FACTS, STORMS, "FROM storms")

_ANNUAL_MAXIMA_CTES = f"""
{STORED_FACTS}, {WET_HOURS},
maxima AS (
    SELECT station, year(read_date)::INT AS year, duration_hours, total::BIGINT AS max_amount,
        read_date AS end_date, read_hour AS end_hour
    FROM (
        SELECT *, sum(amount) OVER (PARTITION BY station, duration_hours ORDER BY clock
            RANGE BETWEEN duration_hours - 1 PRECEDING AND CURRENT ROW) AS total
        FROM (SELECT *, unnest([1, 2, 3, 6, 12, 24]) AS duration_hours FROM wet))
    QUALIFY row_number() OVER (
        PARTITION BY station, year(read_date), duration_hours ORDER BY total DESC, clock) = 1)"""

ANNUAL_DURATION_MAXIMA = build_statement(_ANNUAL_MAXIMA_CTES, "FROM maxima")

DESIGN_RAIN_DEPTHS = build_statement(
    _ANNUAL_MAXIMA_CTES,
    """full_years AS (
        SELECT station, year(read_date) AS year FROM hours GROUP BY ALL
        HAVING count(DISTINCT period) = 12)""",
    """
    SELECT station, duration_hours, return_years, count(*)::INT AS years,
        avg(max_amount) - stddev_samp(max_amount) * sqrt(6) / pi()
            * (0.5772156649 + ln(-ln(1 - 1 / return_years))) AS depth,
        depth / duration_hours AS intensity
    FROM (
        SELECT *, unnest([2, 10, 25, 100]) AS return_years
        FROM maxima SEMI JOIN full_years USING (station, year))
    GROUP BY 1, 2, 3 HAVING count(*) >= 3""",
)

DRY_AND_WET_SPELLS = build_statement(
    KNOWN_DAYS,
    """spells AS (
        SELECT station, min(read_date) AS start_date, max(read_date) AS end_date, kind,
            count(*)::INT AS days, sum(amount)::BIGINT AS total_amount
        FROM (
            SELECT *, if(amount > 0, 'wet', 'dry') AS kind, read_date
                - (row_number() OVER (PARTITION BY station, amount > 0 ORDER BY read_date))::INT AS run
            FROM known)
        GROUP BY station, kind, run)""",
    """
    SELECT s.*, a.station IS NULL OR b.station IS NULL AS censored
    FROM spells s
    LEFT JOIN known a ON a.station = s.station AND a.read_date = start_date - 1
    LEFT JOIN known b ON b.station = s.station AND b.read_date = end_date + 1""",
)


def _rolling_sum_sql(days: int) -> str:
    window_spec = f"(PARTITION BY station ORDER BY read_date RANGE INTERVAL {days - 1} DAYS PRECEDING)"
    return f"if(count(*) OVER {window_spec} = {days}, sum(amount) OVER {window_spec}, NULL)::BIGINT AS sum_{days}"


ROLLING_RAIN_TOTALS = build_statement(
    KNOWN_DAYS,
    """decayed AS (
        SELECT station, read_date, amount, amount::DOUBLE AS wetness
        FROM known k
        WHERE NOT EXISTS (FROM known WHERE station = k.station AND read_date = k.read_date - 1)
        UNION ALL
        SELECT k.station, k.read_date, k.amount, k.amount + 0.9 * wetness
        FROM decayed d JOIN known k ON k.station = d.station AND k.read_date = d.read_date + 1)""",
    f"""
    SELECT station, read_date, amount, {_rolling_sum_sql(7)}, {_rolling_sum_sql(30)}, {_rolling_sum_sql(90)}, wetness
    FROM decayed""",
)

YEARLY_RAIN_INDICES = build_statement(
    KNOWN_DAYS,
    """full_years AS (
        SELECT *, year(read_date)::INT AS year,
            sum(amount) OVER (one_year ORDER BY read_date ROWS 4 PRECEDING) AS five_days
        FROM known WINDOW one_year AS (PARTITION BY station, year(read_date))
        QUALIFY count(DISTINCT period) OVER one_year = 12)""",
    """thresholds AS (
        SELECT station, list(amount ORDER BY amount)[(count(*) * 95 + 99) // 100] AS p95_amount
        FROM full_years WHERE amount > 0 GROUP BY station)""",
    """
    SELECT station, year, sum(amount)::BIGINT AS total_amount,
        (count(*) FILTER (amount > 0))::INT AS wet_days,
        (count(*) FILTER (amount >= 100))::INT AS heavy_days,
        max(amount) AS max_1day, max(five_days)::BIGINT AS max_5day, p95_amount,
        coalesce(sum(amount) FILTER (amount > p95_amount), 0)::BIGINT AS very_wet_amount
    FROM full_years LEFT JOIN thresholds USING (station) GROUP BY station, year, p95_amount""",
)

WETTEST_DAYS_BY_STATE = build_statement(
    STORED_FACTS,
    REPAIRED,
    f"""
    SELECT state_code, (rank() OVER (PARTITION BY state_code ORDER BY amount DESC))::INT AS place,
        station, read_date, amount
    FROM repaired WHERE amount BETWEEN 1 AND 99998 AND NOT {ERROR_DAY} QUALIFY place <= 10""",
)

MONTHLY_NORMALS = build_statement(
    MONTHLY_TOTALS,
    """
    SELECT station, month, count(*)::INT AS years, avg(amount) AS mean_amount,
        median(amount) AS median_amount, stddev_samp(amount) AS sd_amount,
        min(amount) AS min_amount, max(amount) AS max_amount
    FROM totals GROUP BY station, month""",
)

STATE_MONTHLY_RAIN = build_statement(
    MONTHLY_TOTALS,
    "normals AS (SELECT station, month, avg(amount) AS normal FROM totals GROUP BY ALL)",
    """
    SELECT station[:2] AS state_code, period, state_name, count(*) AS stations,
        avg(amount) AS mean_amount, avg(normal) AS normal_amount,
        100 * mean_amount / nullif(normal_amount, 0) AS percent_of_normal,
        first(station ORDER BY amount DESC, station) AS wettest_station
    FROM totals JOIN normals USING (station, month)
    LEFT JOIN state_codes s ON s.state_code = station[:2] GROUP BY 1, 2, 3""",
)

STATION_TRENDS = build_statement(
    MONTHLY_TOTALS,
    """slopes AS (
        SELECT station, count(*) AS pairs, sum(sign(b.amount - a.amount))::BIGINT AS kendall_s,
            median((b.amount - a.amount) / (b.year - a.year)) AS sen_slope
        FROM totals a JOIN totals b USING (station, month) WHERE a.year < b.year GROUP BY station)""",
    """variances AS (
        SELECT station, sum(direction * n * (n - 1) * (2 * n + 5)) / 18 AS variance_s
        FROM (
            SELECT station, 1 AS direction, count(*) AS n FROM totals GROUP BY station, month
            UNION ALL SELECT station, -1, count(*) FROM totals GROUP BY station, month, amount)
        GROUP BY station)""",
    """
    SELECT *, (kendall_s - sign(kendall_s)) / sqrt(nullif(variance_s, 0)) AS z_score
    FROM slopes JOIN variances USING (station)""",
)

# Compute the normal quantile by applying Newton's method to the power series of the normal CDF.
DROUGHT_INDEX = build_statement(
    MONTHLY_TOTALS,
    """sums AS (
        SELECT a.station, a.period, a.month, span_months, sum(b.amount)::BIGINT AS amount
        FROM (SELECT *, unnest([1, 3, 12]) AS span_months FROM totals) a
        JOIN totals b ON a.station = b.station
            AND (a.year - b.year) * 12 + a.month - b.month BETWEEN 0 AND span_months - 1
        GROUP BY 1, 2, 3, 4 HAVING count(*) = span_months)""",
    """ranked AS MATERIALIZED (
        SELECT station, a.period, span_months, a.amount, count(*)::INT AS peers,
            (count(*) FILTER (b.amount < a.amount) + (count(*) FILTER (b.amount = a.amount) + 1) / 2)
                / (peers + 1) AS probability
        FROM sums a JOIN sums b USING (station, span_months, month)
        GROUP BY 1, 2, 3, 4 HAVING peers >= 3)""",
    """newton AS (
        SELECT DISTINCT probability, 0::DOUBLE AS score, 0 AS step FROM ranked
        UNION ALL
        SELECT probability, score + (probability - 0.5) * sqrt(2 * pi()) * exp(score ** 2 / 2)
            - list_sum([score ** (2 * k + 1) * exp(k * ln(2) + lgamma(k + 1) - lgamma(2 * k + 2))
                FOR k IN range(80)]), step + 1
        FROM newton WHERE step < 20)""",
    "SELECT ranked.*, score FROM ranked JOIN newton USING (probability) WHERE step = 20",
)

APPROX_INTENSITY_QUANTILES = build_statement(
    STORED_FACTS,
    WET_HOURS,
    """
    SELECT state_code, per_mille, len(amounts) AS wet_hours,
        amounts[(len(amounts) * per_mille + 999) // 1000] AS amount
    FROM (
        SELECT coalesce(state_code, 'all') AS state_code, list_sort(list(amount)) AS amounts,
            unnest([500, 900, 990, 999]) AS per_mille
        FROM wet GROUP BY ROLLUP (state_code) HAVING count(*) > 0)""",
)

APPROX_FREQUENT_AMOUNTS = build_statement(
    STORED_FACTS,
    WET_HOURS,
    """
    SELECT DISTINCT state_code, units, amount,
        count(*) OVER (PARTITION BY state_code, units) AS wet_hours,
        count(*) OVER (PARTITION BY state_code, units, amount) AS occurrences
    FROM wet QUALIFY occurrences * 50 >= wet_hours""",
)
