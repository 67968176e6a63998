"""Validate models against their defining equations, held-out accuracy, or synthetic ground truth."""

import datetime as dt
import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rainledger.analysis.grids import gridded_monthly_rain
from rainledger.functions import special
from rainledger.functions.geo import to_cartesian
from rainledger.kernels import margins
from rainledger.kernels.kriging import krige
from rainledger.models import (
    anomaly_modes,
    effects,
    frequency,
    gauge_faults,
    homogenization,
    kriging,
    regimes,
    ungauged,
    wet_days,
)
from rainledger.operators.spatial import gauge_sites
from rainledger.queries import inputs, modelling, rainfall
from rainledger.queries import inputs_sql as sql
from rainledger.schemas import DAILY, HOURLY, STATION_HISTORY
from rainledger.scratch import materialize
from rainledger.sources.tables import read_table
from tests.builders import day, frame, hour, to_sorted_tuples, version
from tests.comparison import assert_matches_sql, connect_duckdb

TOTALS_SCHEMA = "station string, period string, amount bigint"
SITES_SCHEMA = "station string, lat double, lon double"


@pytest.fixture(params=["sample", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def run_duckdb_query(tables_dir: str, *sql_parts: str) -> list[tuple]:
    return connect_duckdb(tables_dir).sql(sql.build_statement(*sql_parts)).fetchall()


def digamma(x: float) -> float:
    step = x * 1e-5
    return (math.lgamma(x + step) - math.lgamma(x - step)) / (2 * step)


@pytest.mark.parametrize(
    "function, exact, points",
    [
        (
            special.normal_quantile,
            NormalDist().inv_cdf,
            [1e-15, 1e-4, 0.07, 0.08, 0.5, 0.7, 0.999],
        ),
        (special.gamma_function, math.gamma, [0.01, 0.4, 1.0, 1.7, 30.0]),
        (
            special.log_minus_digamma,
            lambda x: math.log(x) - digamma(x),
            [0.01, 0.4, 1.0, 1.7, 30.0],
        ),
    ],
)
def test_special_functions(spark, function, exact, points):
    values = dict(
        to_sorted_tuples(frame(spark, "x double", zip(points)), "x", function("x"))
    )
    assert values == pytest.approx({x: exact(x) for x in points}, rel=1e-8)


def test_wet_day_forecasts_beat_training_base_rate(spark, sample):
    examples_cte = f"""{sql.KNOWN_DAYS}, examples AS (
        SELECT k.station, k.read_date, k.amount > 0 AS wet
        FROM known k JOIN known y ON y.station = k.station AND y.read_date = k.read_date - 1)"""
    scored = modelling.predict_wet_days(spark, sample)
    holdout_sql = sql.build_statement(
        examples_cte, "FROM examples WHERE year(read_date) >= 2011"
    )
    assert_matches_sql(scored.drop("probability"), holdout_sql, sample)
    [(base_rate,)] = run_duckdb_query(
        sample,
        examples_cte,
        "SELECT avg(wet::INT) FROM examples WHERE year(read_date) < 2011",
    )
    pdf = scored.toPandas()
    assert pdf.probability.between(0, 1).all()
    assert ((pdf.probability - pdf.wet) ** 2).mean() <= 0.92 * (
        (base_rate - pdf.wet) ** 2
    ).mean()


def test_fault_risk_scores_meet_auc_threshold(spark, sample):
    scored = modelling.predict_gauge_faults(spark, sample)
    expected_sql = f"""SELECT station, period, bool_or({sql.FLAGGED_HOUR}) AS faulty
        FROM hourly_raw WHERE period >= '2011' GROUP BY ALL"""
    assert_matches_sql(scored.drop("risk"), expected_sql, sample)
    pdf = scored.toPandas()
    risk_diffs = np.subtract.outer(
        pdf.risk[pdf.faulty].to_numpy(), pdf.risk[~pdf.faulty].to_numpy()
    )
    assert pdf.risk.between(0, 1).all()
    assert (np.sign(risk_diffs).mean() + 1) / 2 >= 0.8


def test_features_do_not_leak_current_or_future_data(spark, sample):
    daily = read_table(spark, sample, DAILY)
    hourly = read_table(spark, sample, HOURLY)
    perturb_filter = "read_date >= '2011-06-15' AND amount IN (1, 10, 20)"
    perturbed_daily = daily.withColumn(
        "amount", expr(f"if({perturb_filter}, 0, amount)")
    )
    day_features = [
        wet_days.build_wet_day_examples(df).drop("wet")
        for df in (daily, perturbed_daily)
    ]
    assert day_features[0].exceptAll(day_features[1]).agg(F.min("read_date")).first()[
        0
    ] > dt.date(2011, 6, 15)
    perturbed_hourly = hourly.withColumn(
        "flag2", expr("if(period >= '2011-06', 'Q', flag2)")
    )
    month_features = [
        gauge_faults.build_fault_examples(df).drop("faulty")
        for df in (hourly, perturbed_hourly)
    ]
    assert (
        month_features[0].exceptAll(month_features[1]).agg(F.min("period")).first()[0]
        == "2011-07"
    )


def test_ungauged_estimates_are_accurate_and_out_of_fold(spark, sample):
    daily = read_table(spark, sample, DAILY)
    history = read_table(spark, sample, STATION_HISTORY)
    estimates = ungauged.estimate_ungauged_totals(daily, history)
    expected_sql = """SELECT station, period, station[6]::INT % 5 AS fold, amount
        FROM clean_months JOIN sites USING (station)"""
    assert_matches_sql(
        estimates.drop("estimate"),
        sql.build_statement(sql.CLEAN_MONTHS, sql.SITES, expected_sql),
        sample,
    )
    pdf = estimates.toPandas().set_index(["station", "period"])
    baseline_mae = (pdf.amount.median() - pdf.amount).abs().mean()
    assert (pdf.estimate - pdf.amount).abs().mean() <= 0.6 * baseline_mae
    in_fold_two = "right(station, 1) IN ('2', '7') AND amount BETWEEN 0 AND 9999"
    perturbed_daily = daily.withColumn(
        "amount", expr(f"if({in_fold_two}, int(amount / 2), amount)")
    )
    rerun_pdf = (
        ungauged.estimate_ungauged_totals(perturbed_daily, history)
        .toPandas()
        .set_index(["station", "period"])
    )
    max_change_by_fold = (
        (rerun_pdf.estimate - pdf.estimate).abs().groupby(pdf.fold).max()
    )
    assert (max_change_by_fold > 1e-6).tolist() == [True, True, False, True, True]


def test_regime_clusters_are_compact_and_numbered_by_min_station(spark, sample):
    pdf = modelling.cluster_rain_regimes(spark, sample).orderBy("station").toPandas()
    means = run_duckdb_query(
        sample,
        sql.CLEAN_MONTHS,
        """SELECT list(mean ORDER BY month)
        FROM (SELECT station, period[6:] AS month, avg(amount) AS mean FROM clean_months GROUP BY ALL)
        GROUP BY station HAVING count(*) = 12 AND sum(mean) > 0 ORDER BY station""",
    )
    profiles = np.stack(pdf.profile)
    np.testing.assert_allclose(profiles, [np.divide(row, sum(row)) for (row,) in means])
    assert pdf.regime.drop_duplicates().tolist() == [1, 2, 3, 4]
    centroids = np.stack(
        [profiles[pdf.regime == regime].mean(axis=0) for regime in (1, 2, 3, 4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == pdf.regime).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_one_regime_per_profile_when_fewer_profiles_than_clusters(spark):
    wet_month_by_station = {"000001": 7, "000002": 1, "000003": 7, "000004": None}
    days = [
        day(dt.date(1999, month, 1), 9 * (month == wet_month), station=station)
        for station, wet_month in wet_month_by_station.items()
        for month in range(1, 13)
    ]
    clustered = regimes.cluster_rain_regimes(frame(spark, DAILY, days))
    assert to_sorted_tuples(clustered, "station", "regime") == [
        ("000001", 1),
        ("000002", 2),
        ("000003", 1),
    ]


def test_gamma_fits_solve_likelihood_equations(spark, tables):
    samples = connect_duckdb(tables).sql(
        f"""SELECT station, {sql.SEASON}, list(amount) FROM daily_raw
        WHERE amount BETWEEN 1 AND 99998 AND NOT {sql.ERROR_DAY}
        GROUP BY ALL HAVING count(*) >= 30 AND count(DISTINCT amount) > 1 ORDER BY ALL"""
    )
    fits = to_sorted_tuples(modelling.fit_wet_day_amounts(spark, tables))
    assert fits
    for (*key, count, shape, scale), (*expected_key, amounts) in zip(
        fits, samples.fetchall(), strict=True
    ):
        assert (key, count) == (expected_key, len(amounts))
        assert shape * scale == pytest.approx(np.mean(amounts))
        assert digamma(shape) + math.log(scale) == pytest.approx(
            np.log(amounts).mean(), abs=1e-8
        )


def test_outlier_date_adds_one_column_to_anomaly_matrix(spark, monkeypatch):
    decompose = anomaly_modes._leading_patterns
    column_counts = []
    monkeypatch.setattr(
        anomaly_modes,
        "_leading_patterns",
        lambda *a: column_counts.append(a[1]) or decompose(*a),
    )
    anomaly_modes.rain_anomaly_modes(
        frame(spark, DAILY, [day(dt.date(y, 1, 1), y) for y in (201, 1999, 2000)])
    )
    assert column_counts == [3]


def test_anomaly_modes_match_dense_svd(spark, tables):
    anomalies_sql = """SELECT station, period, amount - avg(amount) OVER (PARTITION BY station, period[6:])
        FROM clean_months"""
    matrix = (
        pd.DataFrame(run_duckdb_query(tables, sql.CLEAN_MONTHS, anomalies_sql))
        .pivot(index=0, columns=1)
        .fillna(0)
    )
    left_vectors, singular_values, _ = np.linalg.svd(matrix)
    pdf = modelling.rain_anomaly_modes(spark, tables).orderBy("station").toPandas()
    for index in range(3):
        mode = pdf[pdf.mode_no == index + 1]
        assert mode.station.tolist() == matrix.index.tolist()
        assert (
            min(
                np.linalg.norm(mode.loading - sign * left_vectors[:, index])
                for sign in (1, -1)
            )
            < 1e-6
        )
        np.testing.assert_allclose(
            mode.variance_share,
            singular_values[index] ** 2 / (singular_values**2).sum(),
        )


def test_zero_variance_modes_are_dropped(spark):
    days = [
        day(dt.date(y, 1, 1), y % 2 * n, station=f"{n:06d}")
        for n in (3, 4)
        for y in (1999, 2000)
    ]
    modes = anomaly_modes.rain_anomaly_modes(frame(spark, DAILY, days))
    actual = to_sorted_tuples(modes, "mode_no", "abs(loading)", "variance_share")
    np.testing.assert_allclose(actual, [(1, 0.6, 1), (1, 0.8, 1)])


def assert_multiplicative_fit_matches_margins(state_pdf: pd.DataFrame) -> None:
    for margin in ("station", "period"):
        sums = state_pdf.groupby(margin)[["amount", "expected_amount"]].sum()
        np.testing.assert_allclose(sums.expected_amount, sums.amount, rtol=1e-10)
    design = pd.get_dummies(state_pdf[["station", "period"]]).to_numpy(float)
    log_fit = np.log(state_pdf.expected_amount)
    np.testing.assert_allclose(
        design @ np.linalg.lstsq(design, log_fit)[0], log_fit, atol=1e-8
    )


@pytest.mark.parametrize("stations_per_batch", [10_000, 2])
def test_station_and_month_effects_preserve_marginal_totals(
    spark, tables, stations_per_batch
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", stations_per_batch)
    fitted = effects.station_and_month_effects(read_table(session, tables, DAILY))
    expected_sql = "SELECT station, period, station[:2] AS state_code, amount FROM clean_months WHERE amount > 0"
    totals = fitted.drop("expected_amount", "ratio")
    assert_matches_sql(
        totals, sql.build_statement(sql.CLEAN_MONTHS, expected_sql), tables
    )
    for _, state_pdf in fitted.toPandas().groupby("state_code"):
        assert_multiplicative_fit_matches_margins(state_pdf)


@pytest.mark.parametrize("overlap", [1, 2, 3])
def test_effects_converge_when_records_barely_overlap(overlap):
    rng = np.random.default_rng(overlap)
    rows = [
        (f"s{n}", f"p{n + k}", int(10 ** rng.uniform(0, 4)))
        for n in range(120)
        for k in range(overlap)
    ]
    months = pd.DataFrame(rows, columns=["station", "period", "amount"])
    stations = (
        months.groupby("station", as_index=False).agg(list).assign(state_code="01")
    )
    partitions = [stations[:50], stations[50:]]
    log_effects = {"01": pd.Series(0.0, months.period.unique())}
    for _ in range(margins.MAX_ITERATIONS):
        partials = [
            eq
            for partition in partitions
            for eq in margins.station_equations([partition], log_effects)
        ]
        if not (steps := list(margins.state_steps(partials, log_effects))):
            break
        log_effects["01"] += steps[0].step[0]
    (fitted,) = margins.fit_stations([stations], log_effects)
    assert_multiplicative_fit_matches_margins(
        fitted.explode(["period", "amount", "expected_amount"]).infer_objects()
    )


def test_approximate_counts_are_close_to_exact_counts(spark, tables):
    exact = run_duckdb_query(
        tables,
        sql.STORED_FACTS,
        sql.WET_HOURS,
        """SELECT coalesce(state_code, 'all'), coalesce(period[:4], 'all'), count(*),
            count(DISTINCT station), count(DISTINCT (station, read_date))
        FROM wet GROUP BY CUBE (state_code, period[:4]) ORDER BY ALL""",
    )
    for row, expected in zip(
        to_sorted_tuples(rainfall.approx_wet_station_counts(spark, tables)),
        exact,
        strict=True,
    ):
        assert row == (
            *expected[:3],
            pytest.approx(expected[3], rel=0.05, abs=2),
            expected[4],
        )


def test_homogenization_detects_and_corrects_injected_shifts(spark):
    rng = np.random.default_rng(4)
    signal = rng.gamma(3, 100, 144)
    periods = [f"{2000 + n // 12}-{n % 12 + 1:02d}" for n in range(144)]
    bias = np.ones((9, 144))
    bias[0, :60], bias[1, :40], bias[1, 40:100] = 0.8, 0.7, 1.5
    amounts = (signal * bias * rng.lognormal(0, 0.08, bias.shape)).astype(int).tolist()
    rows = [
        (f"{s:06d}", p, amounts[s][n]) for s in range(9) for n, p in enumerate(periods)
    ]
    rows = [row for row in rows if row[:2] != ("000000", "2005-01")]
    history = [
        version(f"{s:06d}", lat=40 + s / 20 + 20 * (s == 8), lon=5.0) for s in range(9)
    ]
    history.append(
        version("000000", dt.date(2005, 1, 9), lat=40.0, lon=5.0, relocation="300 ft N")
    )
    adjusted = homogenization.homogenize_monthly_series(
        frame(spark, TOTALS_SCHEMA, rows), frame(spark, STATION_HISTORY, history)
    ).toPandas()
    shifts = adjusted.dropna(subset="shift").sort_values(["station", "period"])
    assert len(adjusted) == len(rows)
    assert shifts[["station", "period", "shift"]].to_numpy().tolist() == [
        ["000000", "2005-02", "recorded_move"],
        ["000001", periods[40], "undocumented"],
        ["000001", periods[100], "undocumented"],
    ]
    expected_factors = [
        1 / bias[int(row.station), periods.index(row.period)]
        for row in adjusted.itertuples()
    ]
    np.testing.assert_allclose(adjusted.factor, expected_factors, rtol=0.05)


def test_regional_curves_recover_known_distribution(spark):
    rng = np.random.default_rng(5)
    scales = {f"{n:06d}": rng.uniform(15, 25) for n in range(30)}
    rows = []
    for station, scale in scales.items():
        for year in range(2000, 2020):
            peak = round(scale * (4 + rng.gumbel()))
            month_starts = [dt.date(year, month, 1) for month in range(1, 13)]
            rows += [
                hour(1, peak * (start.month == 6), station=station, start=start)
                for start in month_starts
            ]
    history = [
        version(s, lat=0.1 * (-1) ** n, lon=179.9 * (-1) ** n)
        for n, s in enumerate(scales)
    ]
    curves = frequency.regional_frequency_curves(
        frame(
            spark,
            HOURLY,
            [*rows, hour(9, 5000, station="000001", start=dt.date(2001, 1, 1))],
        ),
        frame(spark, STATION_HISTORY, history[1:]),
        spike_above=400,
    ).toPandas()
    assert set(curves.station[curves.screened_hours == 1]) == {"000001"}
    true_depths = curves.station.map(scales) * (
        4 - np.log(-np.log(1 - 1 / curves.return_years))
    )
    assert len(curves) == 30 * 6 * 4
    assert set(curves.station[curves.region == "network"]) == {"000000"}
    assert (curves.depth / true_depths - 1).abs().mean() < 0.07
    assert true_depths.between(curves.depth_low, curves.depth_high).mean() > 0.8
    assert (curves.depth_high / curves.depth_low).median() < 1.35


def test_kriging_predicts_held_out_locations_with_calibrated_errors(spark):
    rng = np.random.default_rng(6)
    centres = [
        (row / 2 - 89.75, col / 2 - 179.75)
        for row in range(178, 182)
        for col in range(400, 404)
    ]
    coords = np.vstack([rng.uniform((-1, 20), (1, 22), (70, 2)), centres])
    distances_km = np.linalg.norm(coords[:, None] - coords, axis=2) * 111.2
    covariance = 150**2 * np.exp(-distances_km / 60) + 20**2 * (distances_km == 0)
    fields = rng.multivariate_normal([900] * len(coords), covariance, 60)
    rows = [
        (f"{s:06d}", str(n), round(field[s]))
        for n, field in enumerate(fields)
        for s in range(70)
    ]
    totals = frame(spark, TOTALS_SCHEMA, rows)
    sites = frame(spark, SITES_SCHEMA, [(f"{s:06d}", *coords[s]) for s in range(70)])

    def compute_errors(grid) -> pd.DataFrame:
        cells = grid.where(
            "grid_row BETWEEN 178 AND 181 AND grid_col BETWEEN 400 AND 403"
        ).toPandas()
        true_amounts = fields[
            cells.period.astype(int),
            70 + (cells.grid_row - 178) * 4 + cells.grid_col - 400,
        ]
        return cells.assign(error=cells.amount - true_amounts)

    kriged = compute_errors(kriging.krige_monthly_rain(totals, sites))
    idw = compute_errors(gridded_monthly_rain(totals, sites))
    assert (len(kriged), kriged.stations.sum()) == (16 * 60, idw.stations.sum())
    assert kriged.error.std() < idw.error.std()
    assert (kriged.error / kriged.standard_error).std() == pytest.approx(1, abs=0.15)


def test_variogram_fit_recovers_known_parameters_on_dense_network(spark):
    rng = np.random.default_rng(7)
    coords = rng.uniform((-1, 20), (1, 22), (4000, 2))
    distances_km = (
        np.hypot(*(np.subtract.outer(axis, axis) for axis in coords.T)) * 111.2
    )
    covariance = 900 * (25 * np.exp(-distances_km / 30) + 5 * (distances_km == 0))
    fields = (
        (900 + np.linalg.cholesky(covariance) @ rng.normal(size=(4000, 30)))
        .round()
        .astype(int)
    )
    totals = frame(
        spark,
        TOTALS_SCHEMA,
        [(f"{s:06d}", str(n), int(x)) for (s, n), x in np.ndenumerate(fields)],
    )
    sites = frame(
        spark,
        SITES_SCHEMA,
        [(f"{s:06d}", *coord) for s, coord in enumerate(coords.tolist())],
    )
    fitted = kriging.fit_variogram(kriging.empirical_variogram(totals, sites, 100))
    assert fitted == pytest.approx((5, 25, 30), rel=0.25)


@pytest.fixture(scope="module")
def network(data_dir) -> str:
    """Return the path to the largest sample dataset, in which most gauges have neighbours."""
    return str(data_dir / "sf0.1")


def test_sample_curves_are_monotonic_and_respond_to_injected_extremes(spark, network):
    hourly, history = (
        read_table(spark, network, table) for table in (HOURLY, STATION_HISTORY)
    )
    curves = frequency.regional_frequency_curves(hourly, history).toPandas()
    assert (
        curves.depth.between(curves.depth_low, curves.depth_high).all()
        and curves.screened_hours.max() == 0
    )
    for group_col, sort_col in (
        ("return_years", "duration_hours"),
        ("duration_hours", "return_years"),
    ):
        depths = curves.sort_values(sort_col).groupby(["station", group_col])[
            ["depth", "depth_low", "depth_high"]
        ]
        assert not (depths.diff() < 0).any(axis=None)
    min_row = (
        curves.query("duration_hours == 1 and return_years == 100")
        .nsmallest(1, "depth")
        .iloc[0]
    )
    perturb_filter = f"station = '{min_row.station}' AND dayofyear(read_date) = 1 AND read_hour = 100"
    perturbed_hourly = hourly.withColumn(
        "amount", expr(f"if({perturb_filter}, 450, amount)")
    )
    rerun_df = frequency.regional_frequency_curves(perturbed_hourly, history)
    station_df = rerun_df.where(
        f"station = '{min_row.station}' AND duration_hours = 1 AND return_years = 100"
    )
    assert station_df.first().depth > max(min_row.depth, 400)


def test_kriging_predicts_held_out_sample_gauges(spark, network):
    totals = materialize(
        inputs.read_month_totals(spark, network).select("station", "period", "amount")
    )
    sites = materialize(
        gauge_sites(*inputs.read_tables(spark, network, STATION_HISTORY, DAILY))
    )
    held_out = expr("int(station) % 5 = 0")
    variogram = kriging.fit_variogram(
        kriging.empirical_variogram(
            totals.where(~held_out), sites.where(~held_out), 100
        )
    )
    gauges = (
        totals.join(sites, "station")
        .withColumns({**to_cartesian(), "held": held_out})
        .toPandas()
    )
    systems, observed, baselines = [], [], []
    for _, month in gauges.groupby("period"):
        train = (
            month[~month.held][["x", "y", "z", "amount"]].assign(gauges=1).to_numpy()
        )
        for target in month[month.held].itertuples():
            points = train - [target.x, target.y, target.z, 0, 0]
            if len(points := points[np.linalg.norm(points[:, :3], axis=1) <= 50]):
                systems.append(points.ravel())
                observed.append(target.amount)
                baselines.append(train[:, 3].mean())
    estimates, std_errors = map(
        np.array, krige(pa.array(systems), *variogram).flatten()
    )
    abs_errors = np.abs(estimates - observed)
    assert (
        len(observed) > 1000
        and abs_errors.mean() < 0.6 * np.abs(np.subtract(baselines, observed)).mean()
    )
    assert np.mean(abs_errors < 1.96 * std_errors) >= 0.9


def test_homogenization_detects_shifts_injected_into_sample_totals(spark, network):
    is_shifted = "int(station) % 7 = 3"
    totals = inputs.read_month_totals(spark, network).selectExpr(
        "station",
        "period",
        f"if({is_shifted} AND period < '2006-07', bigint(amount / 2), amount) AS amount",
    )
    adjusted = homogenization.homogenize_monthly_series(
        totals, read_table(spark, network, STATION_HISTORY)
    )
    stations = adjusted.groupBy("station").agg(
        expr(
            "least(count_if(period < '2006-07'), count_if(period >= '2006-07')) >= 24 AS spans"
        ),
        expr(
            "count_if(shift IS NOT NULL AND period BETWEEN '2005-07' AND '2007-07') > 0 AS found"
        ),
    )
    detection_rates = dict(
        stations.where("spans")
        .groupBy(expr(is_shifted))
        .agg(expr("avg(int(found))"))
        .collect()
    )
    assert detection_rates[True] >= 0.6 and detection_rates[False] <= 0.1
