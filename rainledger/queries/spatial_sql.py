"""DuckDB SQL equivalents of the spatial queries."""

from rainledger.queries.inputs_sql import (
    CONNECTED_COMPONENTS,
    ERROR_DAY,
    KNOWN_DAYS,
    SITES,
    MONTHLY_TOTALS,
    distance,
    build_statement,
)

_IDW_MEAN = "sum(amount / greatest(distance_km, 1) ** 2) / sum(1 / greatest(distance_km, 1) ** 2)"

NEAREST_STATIONS = build_statement(SITES, "FROM nearest")

NEIGHBOUR_CHECK = build_statement(
    SITES,
    KNOWN_DAYS,
    """
    SELECT k.station, k.read_date, CASE
            WHEN k.amount >= 100 AND bool_and(w.amount = 0) THEN 'isolated_wet'
            WHEN k.amount = 0 AND bool_and(w.amount >= 25) THEN 'isolated_dry' END AS problem,
        k.amount, count(*)::INT AS witnesses, min(w.amount) AS witness_min, max(w.amount) AS witness_max
    FROM known k JOIN nearest n ON n.station = k.station
    JOIN known w ON w.station = neighbour AND w.read_date = k.read_date
    GROUP BY k.station, k.read_date, k.amount HAVING witnesses >= 2 AND problem IS NOT NULL""",
)

NEIGHBOUR_CORRELATION = build_statement(
    SITES,
    KNOWN_DAYS,
    """
    SELECT a.station AS station_a, b.station AS station_b, distance_km, count(*)::INT AS shared_days,
        CASE WHEN min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount)
            THEN corr(a.amount, b.amount) END AS correlation
    FROM distances d JOIN known a ON a.station = d.station
    JOIN known b ON b.station = neighbour AND b.read_date = a.read_date
    WHERE d.station < neighbour AND distance_km <= 50 GROUP BY 1, 2, 3""",
)

FILL_INCOMPLETE_MONTHS = build_statement(
    MONTHLY_TOTALS,
    SITES,
    """months AS (
        SELECT station, strftime(unnest(generate_series(
            date_trunc('month', min(read_date)), max(read_date), INTERVAL 1 MONTH)), '%Y-%m') AS period
        FROM days GROUP BY station)""",
    f"""
    SELECT station, period, 'observed' AS origin, amount::DOUBLE AS amount, 0 AS donors FROM totals
    UNION ALL
    SELECT m.station, m.period, if(count(amount) > 0, 'estimated', 'unknown'), {_IDW_MEAN},
        count(amount)::INT
    FROM (FROM months ANTI JOIN totals USING (station, period)) m
    LEFT JOIN (nearest n JOIN totals t ON t.station = neighbour)
        ON n.station = m.station AND t.period = m.period
    GROUP BY 1, 2""",
)

GRIDDED_MONTHLY_RAIN = build_statement(
    MONTHLY_TOTALS,
    SITES,
    """cells AS (
        SELECT (range // 720)::INT AS grid_row, (range % 720)::INT AS grid_col,
            -89.75 + grid_row / 2 AS lat, -179.75 + grid_col / 2 AS lon
        FROM range(360 * 720))""",
    f"""reach AS MATERIALIZED (
        SELECT station, grid_row, grid_col,
            {distance("s.lat", "s.lon", "c.lat", "c.lon")} AS distance_km
        FROM sites s JOIN cells c ON c.lat BETWEEN s.lat - 0.5 AND s.lat + 0.5
        WHERE distance_km <= 50)""",
    f"""
    SELECT grid_row, grid_col, period, count(*)::INT AS stations, {_IDW_MEAN} AS amount
    FROM reach JOIN totals USING (station) GROUP BY 1, 2, 3""",
)

GAUGE_CLUSTERS = build_statement(
    SITES,
    "links AS MATERIALIZED (SELECT station AS a, neighbour AS b FROM distances WHERE distance_km <= 25)",
    CONNECTED_COMPONENTS,
    """
    SELECT node AS station, component AS cluster_id,
        count(*) OVER (PARTITION BY component) AS cluster_size,
        (SELECT count(*) FROM links WHERE a = node AND b <> node) AS links
    FROM components""",
)

REGIONAL_RAIN_SYSTEMS = build_statement(
    SITES,
    f"""heavy AS (
        SELECT station, read_date, amount, read_date || station AS node FROM daily_raw
        WHERE amount BETWEEN 50 AND 99998 AND NOT {ERROR_DAY})""",
    """links AS MATERIALIZED (
        SELECT x.node AS a, y.node AS b
        FROM (SELECT *, read_date + unnest([-1, 0, 1]) AS near_date FROM heavy) x
        JOIN distances d ON d.station = x.station AND distance_km <= 50
        JOIN heavy y ON y.station = neighbour AND y.read_date = near_date)""",
    CONNECTED_COMPONENTS,
    """
    SELECT min(read_date) AS first_date, first(station ORDER BY read_date, station) AS first_station,
        max(read_date) AS last_date, count(DISTINCT station) AS stations, count(*) AS station_days,
        sum(amount)::BIGINT AS total_amount, max(amount) AS max_amount
    FROM heavy JOIN components USING (node) GROUP BY component""",
)
