"""Parse station history, look up station versions and validate their date ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    struct,
    when,
    year,
)

from rainledger.functions.text import CLEANERS, cut, is_blank
from rainledger.operators.skew import prepare_for_skew_join
from rainledger.schemas import HISTORY_LAYOUT, STATION_HISTORY, Field

_HAS_VALID_DATES = "begin_date IS NOT NULL AND end_date IS NOT NULL"
_FIELDS_PER_SECTION = 6


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast text columns to 'string', 'double', 'int' or 'date'; blank or invalid values become null."""
    return df.withColumns(
        {name: CLEANERS[type_name](name) for name, type_name in column_types.items()}
    )


def _parse_fixed_width_lines(
    lines: DataFrame, layout: Sequence[Field] = HISTORY_LAYOUT
) -> DataFrame:
    """Extract and cast the fields in ``layout`` from each non-blank line.

    Seeking to a character offset in UTF-8 text is a linear scan, so the line is first split into
    a few sections and each field is extracted from its section.
    """
    sections, fields = {}, {}
    for index, group in enumerate(batched(layout, _FIELDS_PER_SECTION)):
        name, offset = f"section_{index}", group[0].first - 1
        sections[name] = cut("line", group[0].first, group[-1].last)
        fields |= {f.name: cut(name, f.first - offset, f.last - offset) for f in group}
    raw_df = lines.filter(~is_blank("line")).withColumns(sections).withColumns(fields)
    return cast_columns(raw_df, {field.name: field.type for field in layout})


def ingest_station_history(lines: DataFrame) -> DataFrame:
    """Parse history lines with valid begin and end dates into 26 typed columns, keeping duplicates."""
    return (
        _parse_fixed_width_lines(lines)
        .filter(_HAS_VALID_DATES)
        .selectExpr(*STATION_HISTORY.columns)
    )


def rejected_history_lines(
    lines: DataFrame, needs_source_id: bool = False
) -> DataFrame:
    """Return lines with an invalid date or, optionally, a missing ``source_id``, with the reason."""
    reason = when(~expr(_HAS_VALID_DATES), "date")
    if needs_source_id:
        reason = reason.when(isnull("source_id"), "source_id")
    fields_to_check = [
        field
        for field in HISTORY_LAYOUT
        if field.name in ("source_id", "begin_date", "end_date")
    ]
    return (
        _parse_fixed_width_lines(lines, fields_to_check)
        .select("line_id", reason.alias("reason"), "line")
        .filter("reason IS NOT NULL")
    )


def numeric_field_values(lines: DataFrame) -> DataFrame:
    """Return one row per history line and numeric field, parsed as a string, a double and an int."""
    fields = [
        struct(
            lit(field.name).alias("field"),
            cut("line", field.first, field.last).alias("raw"),
        )
        for field in HISTORY_LAYOUT
        if field.type == "double"
    ]
    column_types = {
        "text_value": "string",
        "double_value": "double",
        "int_value": "int",
    }
    raw_df = (
        lines.filter(~is_blank("line"))
        .select("line_id", inline(array(*fields)))
        .selectExpr("line_id", "field", *(f"raw AS {name}" for name in column_types))
    )
    return cast_columns(raw_df, column_types)


def get_latest_station_versions(history: DataFrame) -> DataFrame:
    """Return the rows with the latest ``begin_date`` for each ``coop_id``, including ties."""
    latest_df = history.groupBy("coop_id").agg(F.max("begin_date").alias("begin_date"))
    return history.join(
        prepare_for_skew_join(latest_df), latest_df.columns, "left_semi"
    ).selectExpr(*history.columns)


def find_timeline_anomalies(history: DataFrame) -> DataFrame:
    """Find reversed date ranges, gaps and overlaps in each station's history.

    The maximum end date of the preceding ranges is computed in two steps: across begin dates and
    within each begin date. Both window partitions are therefore bounded by the number of calendar
    dates, regardless of how many versions a station has.
    """
    ranges = (
        history.filter("coop_id IS NOT NULL")
        .select("coop_id", "begin_date", "end_date")
        .distinct()
    )
    reversed_ranges = ranges.filter("end_date < begin_date").selectExpr(
        "*", "'reversed' AS problem", "datediff(begin_date, end_date) AS days"
    )
    valid_ranges = ranges.filter("end_date >= begin_date")
    preceding_window = (
        Window.partitionBy("coop_id")
        .orderBy("begin_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_prior_end_df = (
        valid_ranges.groupBy("coop_id", "begin_date")
        .agg(F.max("end_date").alias("last_end"))
        .select(
            "coop_id",
            "begin_date",
            F.max("last_end").over(preceding_window).alias("reach"),
        )
    )
    same_begin_window = Window.partitionBy("coop_id", "begin_date").orderBy("end_date")
    gaps_and_overlaps = (
        valid_ranges.join(max_prior_end_df, ["coop_id", "begin_date"])
        .withColumn("reach", greatest("reach", lag("end_date").over(same_begin_window)))
        .filter("datediff(begin_date, reach) <> 1")
        .selectExpr(
            "coop_id",
            "begin_date",
            "end_date",
            "if(begin_date > reach, 'gap', 'overlap') AS problem",
            """if(begin_date > reach,
                  datediff(begin_date, reach) - 1,
                  datediff(least(end_date, reach), begin_date) + 1) AS days""",
        )
    )
    return reversed_ranges.union(gaps_and_overlaps)


def attach_station_version(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Add each row's station location as of its ``read_date``, without duplicating rows.

    If several versions are valid on that date, the latest ``begin_date`` is used, with ties broken
    by ascending lat, lon and elev_ground, nulls last. Versions are split by observed year, and
    those covering the same date range are reduced to the highest-priority one. The point-in-time
    lookup then needs only an equi-join on station and year.
    """
    year_bounds_df = facts.groupBy("station").agg(
        expr("year(min(read_date)) AS first_year"),
        expr("year(max(read_date)) AS last_year"),
    )
    priority_sql = """struct(
        -unix_date(begin_date), isnull(lat), lat, isnull(lon), lon,
        isnull(elev_ground), elev_ground, begin_date) AS version"""
    candidates_df = (
        history.filter("begin_date <= end_date")
        .selectExpr("coop_id AS station", "begin_date", "end_date", priority_sql)
        .distinct()
        .join(prepare_for_skew_join(year_bounds_df), "station")
        .filter("year(begin_date) <= last_year AND year(end_date) >= first_year")
        .selectExpr(
            "*",
            """explode(sequence(
                greatest(year(begin_date), first_year), least(year(end_date), last_year))) AS _year""",
        )
        .groupBy(
            "station",
            "_year",
            expr("greatest(begin_date, make_date(_year, 1, 1)) AS since"),
            expr("least(end_date, make_date(_year, 12, 31)) AS until"),
        )
        .agg(F.min("version").alias("version"))
        .groupBy("station", "_year")
        .agg(expr("sort_array(collect_list(struct(version, since, until))) AS choices"))
    )
    effective_version_sql = (
        "get(filter(choices, c -> read_date BETWEEN c.since AND c.until), 0).version"
    )
    return (
        facts.withColumn("_year", year("read_date"))
        .join(candidates_df, ["station", "_year"], "left")
        .withColumn("chosen", expr(effective_version_sql))
        .selectExpr(
            *facts.columns,
            "chosen.begin_date AS version_begin",
            "chosen.lat",
            "chosen.lon",
            "chosen.elev_ground",
        )
    )
