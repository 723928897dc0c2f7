"""Validate fitted models against held-out data, NumPy or brute-force results."""

import math

import numpy as np
import pytest
from swellhouse.learning import (
    analogs,
    sea_states,
    thresholds,
    tide_harmonics,
    wave_heights,
    wind_revisions,
)
from swellhouse.plans.buoys import buoy_quantiles
from swellhouse.sources.schemas import SPOT_PROFILES, columns_ddl
from swellhouse.storage.warehouse import Warehouse
from tests.comparison import connect, run_reference_sql
from tests.rows import at, make_df, make_raw_df, collect_tuples, write_tables


def reference_result_as_pandas(data_dir, query_name):
    return run_reference_sql(connect(data_dir), query_name).to_pandas()


def test_height_correction_reduces_mae_on_holdout(spark, data_dir):
    predictions = wave_heights.wave_height_correction(spark, data_dir).toPandas()
    examples = reference_result_as_pandas(data_dir, "observed_wave_hours").merge(
        reference_result_as_pandas(data_dir, "stage_marine")
    )
    assert (
        len(predictions)
        == (
            (examples.wave_height_m >= 0) & (examples.observation_time >= "2025-04-02")
        ).sum()
    )
    assert (predictions.corrected_height_m >= 0).all()
    mae = (
        predictions[["corrected_height_m", "wave_height_m"]]
        .sub(predictions.observed_height_m, axis=0)
        .abs()
        .mean()
    )
    assert mae.corrected_height_m <= 0.4 * mae.wave_height_m


def test_height_factors_handle_outliers_and_unseen_spots(spark):
    schema = "spot_id LONG, wave_height_m DOUBLE, observed_height_m DOUBLE"
    factors = wave_heights.fit_height_factors(
        make_df(spark, schema, [(1, 2, 1)] * 9 + [(1, 2, 40), (1, 0, 1)])
    )
    corrected_df = wave_heights.apply_height_correction(
        make_df(spark, schema, [(1, 4, None), (2, 6, None)]), factors
    )
    assert collect_tuples(corrected_df, "spot_id", "corrected_height_m") == [
        (1, 2),
        (2, 3),
    ]


def test_revision_risk_meets_auc_and_calibration_targets_on_holdout(spark, data_dir):
    predictions = wind_revisions.wind_revision_risk(spark, data_dir).toPandas()
    holdout = reference_result_as_pandas(data_dir, "forecast_evolution").query(
        "observation_time >= '2025-03-29'"
    )
    revisions = holdout.wind_speed_absolute_revision_kmh.dropna().round(6)
    num_positives = predictions.large_revision.sum()
    assert (len(predictions), num_positives) == (len(revisions), (revisions > 5).sum())
    assert predictions.risk.between(0, 1).all()
    roc_auc = (
        predictions.risk.rank()[predictions.large_revision].mean()
        - (num_positives + 1) / 2
    ) / (len(predictions) - num_positives)
    assert roc_auc >= 0.75
    assert predictions.risk.mean() == pytest.approx(
        predictions.large_revision.mean(), abs=0.08
    )


def test_sea_state_clusters_are_compact_and_ordered_by_swell_height(spark, data_dir):
    warehouse = Warehouse(spark)
    assignments = sea_states.sea_state_clusters(
        spark, data_dir, warehouse.root
    ).toPandas()
    features = assignments[list(sea_states.FEATURE_COLUMNS)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(assignments.sea_state).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert centroids.swell_height_m.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == assignments.sea_state).mean() >= 0.97
    assert (
        squared_distances[range(len(assignments)), assignments.sea_state].sum()
        <= 0.4 * scaled.size
    )
    assert warehouse.table("models/sea_state_centres").read().count() == 6


@pytest.mark.parametrize("outlier", [9999, 99999])
def test_rows_are_assigned_to_nearest_centroid_despite_outlier(spark, outlier):
    rows = [
        *np.random.default_rng(0).gamma(3, [0.5, 3, 6], (3000, 3)).tolist(),
        [outlier] * 3,
    ]
    assignments = sea_states.with_sea_states(
        make_df(spark, columns_ddl(sea_states.FEATURE_COLUMNS), rows), 6
    ).toPandas()
    features = assignments[list(sea_states.FEATURE_COLUMNS)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    squared_distances = (
        (
            scaled.to_numpy()[:, None]
            - scaled.groupby(assignments.sea_state).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert assignments.sea_state.nunique() == 6
    assert (squared_distances.argmin(axis=1) == assignments.sea_state).mean() >= 0.98


@pytest.mark.parametrize(
    "heights", [[], [1, 1], [1, 2, 2, 3], [1, 1.001, 1.002, 1.003, 1.004, 1.005, 90]]
)
def test_sea_state_clusters_are_never_empty(spark, heights):
    hourly_df = make_df(
        spark,
        "swell_height_m DOUBLE, swell_period_s DOUBLE, wind_speed_kmh DOUBLE",
        [(h, 9, 5) for h in heights],
    )
    labels = [
        label
        for _, label in collect_tuples(
            sea_states.with_sea_states(hourly_df, 6), "swell_height_m", "sea_state"
        )
    ]
    assert labels == sorted(labels)
    assert set(labels) == set(range(min(6, len(set(heights)))))


def test_analog_days_match_exact_nearest_neighbours(spark, data_dir):
    def build_feature_vectors(query_name):
        hourly_pdf = reference_result_as_pandas(data_dir, query_name)
        hourly_pdf = hourly_pdf.assign(
            day=hourly_pdf.observation_time.dt.date,
            hour=hourly_pdf.observation_time.dt.hour,
        ).query("hour % 6 == 0")
        features = hourly_pdf.set_index(["spot_id", "day", "hour"])[
            ["swell_height_m", "swell_period_s", "wind_speed_kmh"]
        ]
        return (features / [0.5, 2, 10]).unstack().dropna()

    forecast_vectors = build_feature_vectors("surf_conditions")
    history_vectors = build_feature_vectors("historical_fact")
    analogs_pdf = (
        analogs.analog_days(spark, data_dir).toPandas().sort_values("analog_rank")
    )
    assert len(
        analogs_pdf.drop_duplicates(
            ["spot_id", "forecast_date", "analog_spot_id", "analog_date"]
        )
    ) == 5 * len(forecast_vectors)
    for key, neighbours in analogs_pdf.groupby(["spot_id", "forecast_date"]):
        distances = np.sqrt(
            ((history_vectors - forecast_vectors.loc[key]) ** 2).sum(axis=1)
        )
        neighbour_keys = list(
            zip(neighbours.analog_spot_id, neighbours.analog_date, strict=True)
        )
        assert list(neighbours.distance) == pytest.approx(sorted(distances)[:5])
        assert list(neighbours.distance) == pytest.approx(
            list(distances[neighbour_keys])
        )


def test_harmonic_fit_matches_least_squares(spark, data_dir):
    expected = []
    for station_id, samples in (
        reference_result_as_pandas(data_dir, "stage_tide_levels")
        .dropna(subset="water_level_m")
        .groupby("tide_station_id")
    ):
        if samples.observation_time.dt.floor("h").nunique() < 300:
            continue
        hours = (samples.observation_time - at(0)).dt.total_seconds().to_numpy() / 3600
        phases = 2 * np.pi * hours[:, None] / [12.4206012, 12, 23.9344696, 25.8193417]
        design_matrix = np.column_stack(
            [np.ones(len(hours)), np.cos(phases), np.sin(phases)]
        )
        coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
            design_matrix, samples.water_level_m.to_numpy()
        )
        fit = [
            coefficients[0],
            *np.hypot(coefficients[1:5], coefficients[5:]),
            math.sqrt(residual_sum_squares / len(hours)),
        ]
        expected.append(
            (station_id, len(hours), *(pytest.approx(value, abs=1e-8) for value in fit))
        )
    assert expected
    assert collect_tuples(tide_harmonics.tide_harmonic_fit(spark, data_dir)) == expected


def test_harmonic_fit_is_null_when_sampling_aliases_a_constituent(spark, tmp_path):
    levels = [
        {"observation_time": at(12 * step), "water_level_m": step % 5}
        for step in range(300)
    ]
    levels += [
        {
            "tide_station_id": "short",
            "observation_time": at(step / 2),
            "water_level_m": 1,
        }
        for step in range(598)
    ]
    fits_df = tide_harmonics.tide_harmonic_fit(
        spark, write_tables(tmp_path, tide_levels=levels)
    )
    assert collect_tuples(fits_df) == [("net/1", 300, *[None] * 6)]


def test_tide_gap_estimates_recover_held_out_levels(spark, tmp_path):
    def compute_level(hour):
        return (
            2
            + 1.2 * math.cos(2 * math.pi * hour / 12.4206012 - 1)
            + 0.3 * math.sin(2 * math.pi * hour / 23.9344696)
        )

    held_out_hours, null_hour = range(100, 130), 7
    levels = [
        {
            "observation_time": at(hour),
            "water_level_m": None if hour == null_hour else compute_level(hour),
        }
        for hour in (-480_000, *range(250))
        if hour not in held_out_hours
    ]
    levels += [
        {"tide_station_id": "short", "observation_time": at(hour), "water_level_m": 1}
        for hour in (0, 3)
    ]
    estimates_df = tide_harmonics.tide_gap_estimates(
        spark, write_tables(tmp_path, tide_levels=levels)
    )
    expected = [
        (at(hour), pytest.approx(compute_level(hour)))
        for hour in (null_hour, *held_out_hours)
    ]
    assert (
        collect_tuples(
            estimates_df.where("status = 'FILLED'"),
            "observation_time",
            "fitted_level_m",
        )
        == expected
    )
    unfilled_df = estimates_df.where("status <> 'FILLED'")
    assert collect_tuples(
        unfilled_df, "first_missing", "missing_hours", "status", "fitted_level_m"
    ) == [
        (at(-479_999), 479_999, "TOO_LONG", None),
        (at(1), 2, "NO_FIT", None),
    ]


def test_thresholds_blend_priors_and_observations_by_sample_size(spark):
    prior_scoring = dict.fromkeys(
        thresholds.THRESHOLD_SPECS["wind_speed_kmh"].quantiles, 10.0
    )
    profiles_df = make_raw_df(
        spark,
        SPOT_PROFILES,
        [{"spot_id": 1}, {"spot_id": 2, "scoring": prior_scoring}, {"spot_id": 3}],
    )
    measure_columns = [
        *thresholds.THRESHOLD_SPECS,
        "swell_direction_deg",
        "wind_direction_deg",
    ]
    hourly_df = spark.range(1, thresholds.PRIOR_HOURS + 1).selectExpr(
        "explode(array(1L, 2L)) AS spot_id",
        *(f"id * 100 / {thresholds.PRIOR_HOURS} AS {name}" for name in measure_columns),
    )
    fitted_df = thresholds.fit_scoring_thresholds(
        profiles_df.join(thresholds.compute_spot_stats(hourly_df), "spot_id", "left")
    )
    medians = dict(
        collect_tuples(fitted_df, "spot_id", "scoring.wind_very_good_max_kmh")
    )
    assert medians == pytest.approx({1: 50, 2: 30, 3: None}, abs=0.2)


def test_buoy_readings_adjust_direction_windows_and_periods_by_sample_weight(
    spark, tmp_path
):
    readings = [
        {
            "spot_id": spot_id,
            "platform_id": str(spot_id),
            "time_text": at(hour).isoformat(),
            "variable": name,
            "value": value,
        }
        for spot_id, num_hours in [(1, thresholds.PRIOR_HOURS), (2, 1)]
        for hour in range(num_hours)
        for name, value in [("VMDR", 90), ("VTPK", 16)]
    ]
    primary = {
        "direction_type": "SWELL",
        "preference_level": "PRIMARY",
        "direction_max_deg": 200,
    }
    windows = [
        primary | {"spot_id": 1, "direction_min_deg": 140},
        primary | {"spot_id": 2, "direction_min_deg": 20},
    ]
    profiles = [{"spot_id": 1}, {"spot_id": 2}]
    data_dir = write_tables(
        tmp_path,
        spot_profiles=profiles,
        direction_windows=windows,
        buoy_readings=readings,
    )
    columns = (
        "spot_id",
        "swell_direction_min_deg",
        "swell_direction_max_deg",
        "period_too_short_s",
    )
    assert collect_tuples(
        thresholds.scoring_threshold_fit(spark, data_dir), *columns
    ) == [(1, 110, 150, 16), (2, 20, 200, 16)]
    no_min_width_df = thresholds.scoring_threshold_fit(
        spark, data_dir, min_half_width=0
    ).where("spot_id = 1")
    assert collect_tuples(no_min_width_df, *columns) == [(1, 115, 145, 16)]


def test_fitted_thresholds_increase_and_direction_windows_are_contiguous(
    spark, data_dir
):
    warehouse = Warehouse(spark)
    fitted_pdf = thresholds.scoring_threshold_fit(
        spark, data_dir, warehouse.root
    ).toPandas()
    assert sorted(fitted_pdf.spot_id) == sorted(
        connect(data_dir).sql("FROM spot_profiles").df().spot_id
    )
    for spec in thresholds.THRESHOLD_SPECS.values():
        assert (np.diff(fitted_pdf[list(spec.quantiles)].dropna().to_numpy()) > 0).all()
    windows = (
        warehouse.table("models/fitted_direction_windows")
        .read()
        .where("source = 'FITTED'")
        .toPandas()
    )
    assert len(windows)
    for _, spot_windows in windows.groupby(["spot_id", "direction_type"]):
        (primary,) = spot_windows.query("preference_level == 'PRIMARY'").itertuples()
        assert primary.direction_min_deg in set(spot_windows.direction_max_deg)
        assert primary.direction_max_deg in set(spot_windows.direction_min_deg)
