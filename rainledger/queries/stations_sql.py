"""DuckDB SQL equivalents of the station queries."""

from rainledger.queries.inputs_sql import (
    CONNECTED_COMPONENTS,
    NOT_BLANK,
    build_statement,
)


def _extract_text_field(start: int, end: int) -> str:
    return rf"nullif(regexp_replace(line[{start}:{end}], '^[\s\v]+|[\s\v]+$', '', 'g'), '')"


def _parse_double(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def _date(start: int) -> str:
    expr = f"line[{start}:{start + 7}]"
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{8}}') AND {expr} >= '0001'
        THEN try_strptime({expr}, '%Y%m%d')::DATE END"""


INCOMING_HISTORY = f"""
incoming AS (FROM (
    SELECT {_extract_text_field(1, 20)} AS source_id, {_extract_text_field(22, 31)} AS source,
        {_date(33)} AS begin_date, {_date(42)} AS end_date,
        {_extract_text_field(51, 70)} AS station_status, {_extract_text_field(72, 91)} AS ncdcstn_id,
        {_extract_text_field(198, 217)} AS coop_id, {_extract_text_field(240, 259)} AS ghcnd_id,
        {_extract_text_field(362, 391)} AS name_pr_sh, {_extract_text_field(494, 523)} AS name_coop_sh,
        {_extract_text_field(727, 736)} AS nws_climate_div, {_extract_text_field(779, 788)} AS state,
        {_extract_text_field(790, 839)} AS county, {_extract_text_field(841, 842)} AS nws_st_code,
        {_extract_text_field(844, 845)} AS fips_country_code, {_extract_text_field(948, 977)} AS nws_region,
        {_parse_double(_extract_text_field(990, 1029))} AS elev_ground, {_parse_double(_extract_text_field(1052, 1091))} AS elev_barom,
        {_parse_double(_extract_text_field(1300, 1319))} AS lat, {_parse_double(_extract_text_field(1321, 1340))} AS lon,
        {_extract_text_field(1353, 1414)} AS relocation, {_parse_double(_extract_text_field(1416, 1431))} AS utc_offset,
        {_extract_text_field(1575, 1594)} AS ghcnmlt_id, {_extract_text_field(1596, 1600)} AS county_fips_code,
        {_extract_text_field(1755, 1784)} AS igra_id, {_extract_text_field(1786, 1805)} AS hpd_id
    FROM station_lines) WHERE begin_date IS NOT NULL AND end_date IS NOT NULL)"""


def _latest_versions(history_table: str) -> str:
    return f"""FROM {history_table} h
        WHERE begin_date = (SELECT max(begin_date) FROM {history_table} WHERE coop_id = h.coop_id)"""


def station_master(history_table: str, daily_table: str) -> str:
    return f"""
        SELECT DISTINCT coop_id AS station, state, nws_st_code, fips_country_code, elev_ground, lat,
            lon, utc_offset, county_fips_code
        {_latest_versions(history_table)} AND coop_id IN (SELECT station FROM {daily_table})"""


def calendar(daily_table: str) -> str:
    return f"""
        SELECT (d - DATE '0001-01-01' + 1)::INT AS id, d::VARCHAR AS iso_date, year(d)::INT AS year,
            month(d)::INT AS month, day(d)::INT AS day, dayofyear(d)::INT AS day_of_year,
            strftime(d, '%Y-%m') AS period
        FROM (
            SELECT unnest(generate_series(DATE '1960-01-01',
                make_date(greatest(1998, max(year(read_date))), 12, 31), INTERVAL 1 DAY))::DATE AS d
            FROM {daily_table})"""


LOAD_STATION_HISTORY = build_statement(INCOMING_HISTORY, "FROM incoming")

MERGE_STATION_HISTORY = build_statement(
    INCOMING_HISTORY,
    """
    SELECT *, 'kept' AS origin FROM station_hist ANTI JOIN incoming USING (source_id)
    UNION ALL
    SELECT *, CASE WHEN source_id IN (SELECT source_id FROM station_hist) THEN 'revised' ELSE 'new' END
    FROM incoming WHERE source_id IS NOT NULL""",
)

CLEAN_STATION_NUMBERS = rf"""
    SELECT *, {_parse_double("text_value")} AS double_value,
        CASE WHEN regexp_full_match(text_value, '[+-]?\d+') THEN try_cast(text_value AS INT) END
            AS int_value
    FROM (
        SELECT line_id, unnest(['elev_ground', 'elev_barom', 'lat', 'lon', 'utc_offset']) AS field,
            unnest([{_extract_text_field(990, 1029)}, {_extract_text_field(1052, 1091)}, {_extract_text_field(1300, 1319)},
                {_extract_text_field(1321, 1340)}, {_extract_text_field(1416, 1431)}]) AS text_value
        FROM station_lines WHERE {NOT_BLANK})"""

LATEST_STATION_VERSIONS = f"SELECT * {_latest_versions('station_hist')}"

OBSERVED_STATIONS = "SELECT DISTINCT station FROM daily_raw"

BUILD_STATION_MASTER = station_master("station_hist", "daily_raw")

BUILD_DATE_DIMENSION = calendar("daily_raw")

ATTACH_STATE_NAMES = """
    SELECT station, read_date, amount, state_code, state_abbr, state_name
    FROM daily_raw LEFT JOIN state_codes USING (state_code)"""

STATION_RECORD_INVENTORY = build_statement(
    """spanned AS (
        SELECT station, min(read_date) AS first_date, max(read_date) AS last_date,
            list_sort(list(DISTINCT year(read_date) * 12 + month(read_date))) AS months,
            (SELECT max(begin_date) FROM station_hist WHERE coop_id = station) AS latest_begin
        FROM daily_raw GROUP BY station)""",
    """
    SELECT station, first_date, last_date, len(months)::INT AS months_present,
        (months[-1] - months[1] + 1 - len(months))::INT AS months_absent,
        coalesce(list_max([months[i + 1] - months[i] - 1 FOR i IN range(1, len(months))]), 0)::INT
            AS longest_gap_months,
        (SELECT count(*) FROM station_hist WHERE coop_id = station) AS history_rows,
        (SELECT count(*) FROM station_hist WHERE coop_id = station AND begin_date = latest_begin)
            AS latest_versions,
        latest_begin
    FROM spanned""",
)

STATION_TIMELINE_AUDIT = build_statement(
    """ranges AS (
        SELECT DISTINCT coop_id, begin_date, end_date FROM station_hist WHERE coop_id IS NOT NULL)""",
    """ordered AS (
        SELECT *, max(end_date) OVER (PARTITION BY coop_id ORDER BY begin_date, end_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
        FROM ranges WHERE begin_date <= end_date)""",
    """
    SELECT *, 'reversed' AS problem, (begin_date - end_date)::INT AS days
    FROM ranges WHERE end_date < begin_date
    UNION ALL SELECT * EXCLUDE (reach), 'gap', (begin_date - reach - 1)::INT
    FROM ordered WHERE begin_date - reach > 1
    UNION ALL SELECT * EXCLUDE (reach), 'overlap', (least(reach, end_date) - begin_date + 1)::INT
    FROM ordered WHERE begin_date <= reach""",
)

DAILY_WITH_STATION_VERSION = """
    SELECT station, read_date, amount, begin_date AS version_begin, lat, lon, elev_ground
    FROM daily_raw
    LEFT JOIN station_hist ON coop_id = station AND read_date BETWEEN begin_date AND end_date
    QUALIFY row_number() OVER (PARTITION BY station, read_date
        ORDER BY begin_date DESC, lat NULLS LAST, lon NULLS LAST, elev_ground NULLS LAST) = 1"""

STATION_IDENTITY_GROUPS = build_statement(
    "entries AS (FROM station_hist WHERE source_id IS NOT NULL)",
    """links AS (
        SELECT source_id AS a, source_id AS b FROM entries
        UNION SELECT x.source_id, y.source_id FROM entries x JOIN entries y USING (coop_id)
        UNION SELECT x.source_id, y.source_id FROM entries x JOIN entries y USING (ncdcstn_id)
        UNION SELECT x.source_id, y.source_id FROM entries x JOIN entries y USING (ghcnd_id))""",
    CONNECTED_COMPONENTS,
    """
    SELECT DISTINCT source_id, component AS group_id,
        count(DISTINCT source_id) OVER (PARTITION BY component) AS group_size,
        count(DISTINCT coop_id) OVER (PARTITION BY component) AS gauge_numbers
    FROM entries JOIN components ON node = source_id""",
)
