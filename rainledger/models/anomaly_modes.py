"""Leading modes (empirical orthogonal functions) of monthly rainfall anomalies across stations."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, expr, inline, lit, struct

from rainledger.analysis.climate import add_monthly_normals
from rainledger.analysis.series import get_clean_month_totals
from rainledger.scratch import materialize
from rainledger.sources.tables import create_literal_df

SCHEMA = "station string, mode_no int, loading double, variance_share double"

# Modes that explain a smaller share of the variance are floating-point noise.
_ZERO_SHARE = 1e-12


def _leading_patterns(
    rows: DataFrame, months: int, modes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top squared singular values and right singular vectors, without collecting station rows."""
    vectors = MLUtils.convertVectorColumnsFromML(
        rows.select(array_to_vector("series").alias("v"))
    )
    matrix = RowMatrix(vectors, numCols=months)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.computeGramianMatrix().toArray())
    return eigenvalues[::-1][:modes], eigenvectors.T[::-1][:modes]


def rain_anomaly_modes(daily: DataFrame, modes: int = 3) -> DataFrame:
    """Compute each station's ``loading`` on the leading singular vectors of the monthly anomalies.

    An anomaly is a clean month's total minus the station's mean for that calendar month; other
    months are filled with 0. The matrix has one column per distinct period.
    """
    totals = materialize(get_clean_month_totals(daily))
    periods = sorted(row.period for row in totals.select("period").distinct().collect())
    period_index = create_literal_df(
        daily.sparkSession, enumerate(periods), "number int, period string"
    )
    anomalies = materialize(
        add_monthly_normals(totals.repartition("station"))
        .join(broadcast(period_index), "period")
        .groupBy("station")
        .agg(
            expr(
                "sort_array(collect_list(struct(number, amount - normal AS anomaly))) AS months"
            ),
            expr("max(number) AS last"),
            expr("sum(pow(amount - normal, 2)) AS squares"),
        )
    )
    total_squares = anomalies.selectExpr("sum(squares)").first()[0]
    if not total_squares:
        return create_literal_df(daily.sparkSession, [], SCHEMA)
    gap_length_sql = f"m.number - coalesce(get(months, i - 1).number + 1, 0)"
    series_sql = f"""concat(
        flatten(transform(months, (m, i) -> array_append(array_repeat(0D, {gap_length_sql}), m.anomaly))),
        array_repeat(0D, {len(periods) - 1} - last)) AS series"""
    eigenvalues, eigenvectors = _leading_patterns(
        anomalies.selectExpr(series_sql), len(periods), modes
    )
    mode_structs = [
        struct(
            lit(mode_no).alias("mode_no"),
            expr(
                f"array({', '.join(f'{x}D' for x in eigenvector / np.sqrt(eigenvalue))})"
            ).alias("weights"),
            lit(float(eigenvalue / total_squares)).alias("variance_share"),
        )
        for mode_no, (eigenvalue, eigenvector) in enumerate(
            zip(eigenvalues, eigenvectors), start=1
        )
        if eigenvalue / total_squares > _ZERO_SHARE
    ]
    loading_sql = (
        f"aggregate(months, 0D, (sum, m) -> sum + m.anomaly * weights[m.number])"
    )
    return anomalies.select(
        "station", "months", inline(array(*mode_structs))
    ).selectExpr("station", "mode_no", f"{loading_sql} AS loading", "variance_share")
