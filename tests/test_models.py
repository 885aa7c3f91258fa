"""Evaluate models on holdout data and check exact fits against brute-force references."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dewline.errors import NoDataError
from dewline.models import boosting, clusters, drift, one_hour, per_site, selection
from dewline.models.one_hour import Holdout
from dewline.operators import features
from dewline.plans import training
from dewline.queries import features_sql, forecasts, steps
from dewline.session import materialize
from dewline.sources.dataset import SCHEMAS
from dewline.sources.tables import SITE_MODEL_PROBLEMS
from tests import climate
from tests.build import (
    add_input_file,
    make_arrow_table,
    bucket,
    make_response,
    room,
    sensor,
    table,
)
from tests.climate import SMALL_ONE_HOUR_SETTINGS
from tests.compare import assert_same_rows, to_pandas, run_duckdb_query, values

USABLE_ROWS = f"FROM ({features_sql.SPLIT_MATRIX}) WHERE {features_sql.HAS_FEATURES}"


@pytest.fixture(scope="module")
def matrix(data):
    return materialize(features.site_training_matrix(data.mart, data.responses))


@pytest.fixture(scope="module")
def holdout(matrix):
    return Holdout.of(matrix)


@pytest.fixture(scope="module")
def model(holdout):
    return holdout.fit()


@pytest.fixture(scope="module")
def usable(folder):
    return run_duckdb_query(folder, USABLE_ROWS)


def test_model_is_fit_on_training_split_only(holdout, model, usable):
    assert_same_rows(
        to_pandas(holdout.train), usable[usable.is_train][holdout.train.columns]
    )
    gbt = model.stages.stages[-1]
    assert (gbt.getNumTrees, gbt.getStepSize(), gbt.getMinInstancesPerNode()) == (
        50,
        0.05,
        5,
    )
    assert model.features == list(features.FEATURES)


def test_model_beats_mean_baseline_on_holdout(holdout, model, usable):
    scores = to_pandas(holdout.site_scores(model)).set_index("site_id").sort_index()
    scored = to_pandas(holdout.score(model))
    mean_label = usable.target_temp_1h[usable.is_train].mean()

    def compute_site_mae(prediction):
        return list(
            (scored.target_temp_1h - prediction).abs().groupby(scored.site_id).mean()
        )

    assert list(scores.mae) == pytest.approx(compute_site_mae(scored.predicted_temp))
    assert list(scores.baseline_mae) == pytest.approx(compute_site_mae(mean_label))
    assert scores.test_rows.sum() == (~usable.is_train).sum()
    assert scores.mae @ scores.test_rows < 0.5 * (
        scores.baseline_mae @ scores.test_rows
    )


def test_fit_raises_on_empty_training_set(holdout):
    with pytest.raises(NoDataError, match="no training rows"):
        one_hour.fit(holdout.train.limit(0))


def test_humidity_model_beats_mean_baseline(matrix):
    holdout = Holdout.of(matrix, one_hour.HUMIDITY_LABEL)
    scored = to_pandas(holdout.score(holdout.fit(SMALL_ONE_HOUR_SETTINGS)))
    median_error = (scored.target_hum_1h - scored.predicted_abs_humidity).abs().median()
    assert (
        median_error
        < 0.5 * (scored.target_hum_1h - holdout.mean_label()).abs().median()
    )


def test_feature_importance_matches_manual_masking(holdout, model, usable):
    result = to_pandas(selection.importance(holdout, model)).set_index("feature")
    mean = usable.indoor_temp[usable.is_train].mean()
    masked = to_pandas(
        model.predict(holdout.test.withColumn("indoor_temp", F.lit(mean)), "guess")
    )
    expected_mae = (masked.target_temp_1h - masked.guess).abs().mean()
    assert sorted(result.index) == sorted(features.FEATURES)
    assert result.masked_mae["indoor_temp"] == pytest.approx(expected_mae)
    assert result.importance.idxmax() == "indoor_temp"


def test_search_score_for_truncated_ensemble_matches_standalone_fit(holdout):
    result = to_pandas(selection.search(holdout.train, tree_counts=(2, 3)))
    validation = Holdout.of(holdout.train)
    scored = to_pandas(validation.score(validation.fit(SMALL_ONE_HOUR_SETTINGS)))
    standalone_mae = (scored.target_temp_1h - scored.predicted_temp).abs().mean()
    assert result.set_index(["rate_percent", "trees"]).mae[5, 2] == pytest.approx(
        standalone_mae
    )
    assert set(result.fit_rows + result.validation_rows) == {holdout.train.count()}
    assert list(result.mae[result.is_best]) == [result.mae.min()]


def test_backtest_does_not_train_on_targets_after_origin(matrix):
    origin = bucket(-96)
    before_any_data = bucket(-50_000)
    report = selection.backtest(
        matrix, [origin, before_any_data], settings=SMALL_ONE_HOUR_SETTINGS
    )
    (fold,) = to_pandas(report).itertuples()

    pdf = to_pandas(matrix).sort_values("ts")
    train_pdf = (
        pdf[pdf.ts < origin]
        .groupby("site_id")
        .head(-4)
        .dropna(subset=features.FEATURES)
    )
    test_pdf = pdf[(pdf.ts >= origin) & (pdf.ts < bucket(0))].dropna(
        subset=features.FEATURES
    )
    assert (fold.origin, fold.train_rows, fold.test_rows) == (
        origin,
        len(train_pdf),
        len(test_pdf),
    )
    baseline_mae = (
        (test_pdf.target_temp_1h - train_pdf.target_temp_1h.mean()).abs().mean()
    )
    assert fold.mae < fold.baseline_mae == pytest.approx(baseline_mae)


def test_recursive_forecast_uses_previous_prediction_as_input(spark, folder):
    forecast = to_pandas(forecasts.recursive_forecast_1h(spark, folder)).sort_values(
        "step_no"
    )
    previous_temps = (
        forecast.groupby("site_id").predicted_temp.shift().fillna(forecast.last_temp)
    )
    assert set(forecast.groupby("site_id").size()) == {4}
    assert list(forecast.input_temp) == list(previous_temps)
    temp_deltas = (forecast.predicted_temp - forecast.input_temp).abs()
    assert temp_deltas.groupby(forecast.step_no).median().max() < 1.5


def test_site_model_is_independent_of_other_sites(holdout, usable, matrix, store):
    scores = to_pandas(per_site.evaluate_site_models(holdout))
    row_counts = usable.groupby("site_id").is_train.sum()
    assert (
        dict(zip(scores.site_id, scores.train_rows))
        == row_counts[row_counts >= 96].to_dict()
    )
    assert (scores.mae < scores.baseline_mae).all()
    training.score_own_models(store, matrix)
    problems = values(store.read(SITE_MODEL_PROBLEMS))
    assert problems[:2] == [(1, "too_few_rows"), (2, "too_few_rows")]

    site = int(scores.site_id.min())
    is_site = F.col("site_id") == site
    site_holdout = replace(
        holdout, train=holdout.train.where(is_site), test=holdout.test.where(is_site)
    )
    assert_same_rows(
        to_pandas(per_site.evaluate_site_models(site_holdout)),
        scores[scores.site_id == site],
    )


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 10_000), st.sampled_from([0.01, 1, 30]), st.sampled_from([0, 1]))
def test_fit_huber_converges_to_local_minimum(seed, noise_std, solar_scale):
    rng = np.random.default_rng(seed)
    inputs = rng.normal(size=(100, 2)) * [5, solar_scale]
    labels = inputs @ [0.05, 0.7] + rng.normal(0, noise_std, 100)
    inputs[:3, 0] += 293
    labels[:6] += 293
    intercept, slopes, converged = per_site.fit_huber(inputs, labels)
    assert converged
    fitted_loss = per_site.huber_loss(labels - intercept - inputs @ slopes)
    for perturbation in rng.normal(size=(200, 3)) * 10.0 ** rng.integers(
        -4, 1, (200, 1)
    ):
        residuals = (
            labels
            - (intercept + perturbation[0])
            - inputs @ (slopes + perturbation[1:])
        )
        assert fitted_loss <= per_site.huber_loss(residuals) * (1 + 1e-5)


def test_thermal_response_recovers_coefficients_despite_outliers(spark):
    rng = np.random.default_rng(5)

    def make_row(site, ts):
        outdoor = rng.uniform(0, 30)
        radiation = rng.uniform(0, 800)
        target = (
            85
            if ts % 50 == 0
            else 20 + 0.1 + 0.03 * (outdoor - 20) + 0.8 * radiation / 1000
        )
        return site, ts, 20, outdoor, None if ts == 1 else radiation, target

    df = table(
        "site_id bigint, ts int, indoor_temp double, outdoor_temp double, "
        "solar_radiation double, target_temp_1h double",
        [
            make_row(site, ts)
            for site, row_count in ((1, 1001), (2, 96))
            for ts in range(row_count)
        ],
    )
    ((site, row_count, *coefficients, _, _),) = values(per_site.thermal_response(df))
    assert (site, row_count) == (1, 1000)
    assert coefficients == pytest.approx([0.1, 0.03, 0.8], abs=0.03)


def make_profiles(arrays):
    rows = [(room_id, 1, list(profile)) for room_id, profile in enumerate(arrays)]
    return table("room_id bigint, site_id bigint, profile array<double>", rows)


def test_clusters_converge_and_are_ordered_by_humidity(spark):
    rng = np.random.default_rng(11)
    profiles = rng.uniform(40, 80, (200, 1)) + rng.normal(0, 3, (200, 24))
    result = to_pandas(clusters.cluster_profiles(make_profiles(profiles))).sort_values(
        "room_id"
    )
    centroids = np.array(
        [profiles[result.cluster_id == id_].mean(axis=0) for id_ in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(result.distance) == pytest.approx(
        list(distances[range(200), result.cluster_id])
    )
    assert (result.distance - distances.min(axis=1)).max() < 0.01
    assert list(result.mean_hum) == pytest.approx(list(profiles.mean(axis=1)))
    assert (np.diff(centroids.mean(axis=1)) > 0).all()


@pytest.mark.parametrize(
    ("levels", "ids"),
    [
        ([], []),
        ([60, 50, 60], [1, 0, 1]),
        ([50, 50 + 1e-9, 50 + 2e-9, 90], [0, 1, 2, 3]),
    ],
)
def test_cluster_count_is_limited_by_distinct_profiles(spark, levels, ids):
    result = clusters.cluster_profiles(
        make_profiles([float(level)] * 24 for level in levels)
    )
    assert values(result, "room_id", "cluster_id") == list(enumerate(ids))


def test_humidity_profile_requires_all_24_hours(spark):
    full_day = [50 + index // 4 for index in range(96)]
    mart = table(
        "sensor_mart",
        sensor(1, "h", full_day, -16) + sensor(2, "h", full_day[:92], -16),
    )
    profiles = clusters.humidity_profiles(
        mart, table("rooms", [room(1, 1), room(2, 2)])
    )
    assert values(profiles) == [(1, 1, list(range(50, 74)))]


def test_drift_model_trains_on_unventilated_hours_only(spark):
    # The room gains 0.1 °C and 0.5 % humidity per bucket; ventilation resets both at random times.
    rng, elapsed, buckets_since_reset = np.random.default_rng(2), 0, []
    for _ in climate.BUCKETS:
        elapsed = 0 if elapsed >= 8 and rng.random() < 0.3 else elapsed + 1
        buckets_since_reset.append(elapsed)
    readings = sensor(1, "t", [18 + elapsed / 10 for elapsed in buckets_since_reset])
    readings += sensor(1, "h", [60 + elapsed / 2 for elapsed in buckets_since_reset])
    rooms = table("rooms", [room(1, 1, threshold=61 + buckets_since_reset[-1] / 2)])
    responses = table(
        "weather_responses", [make_response(1, 1, [5.0] * len(buckets_since_reset))]
    )

    features_df = features.build_room_features(
        table("sensor_mart", readings), rooms, responses
    )
    (forecast,) = drift.unventilated_forecast(
        features_df, rooms, SMALL_ONE_HOUR_SETTINGS
    ).collect()
    assert forecast.temp_drift == pytest.approx(0.4)
    assert forecast.predicted_rh == pytest.approx(
        62 + buckets_since_reset[-1] / 2, abs=0.2
    )
    assert forecast.too_damp


@pytest.fixture
def waves(tmp_path, monkeypatch):
    """Return a directory of synthetic site data and limit each fit to four trees."""
    original_fit = boosting.fit

    def fit_four_trees(df, feature_cols, label, settings, **kwargs):
        return original_fit(
            df, feature_cols, label, replace(settings, trees=4), **kwargs
        )

    monkeypatch.setattr(boosting, "fit", fit_four_trees)
    for name, rows in {
        "sensor_mart": climate.MART,
        "weather_responses": climate.RESPONSES,
    }.items():
        add_input_file(tmp_path, name, make_arrow_table(SCHEMAS[name], rows))
    return str(tmp_path)


def test_one_hour_learning_curve_decreases_with_each_tree(spark, waves):
    tree_counts, errors = zip(*values(steps.train_temp_1h(spark, waves)), strict=True)
    assert tree_counts == (1, 2, 3, 4)
    assert 0 < errors[3] < errors[2] < errors[1] < errors[0] < 0.4


def test_lag_one_learning_curve_stays_at_irreducible_error(spark, waves):
    # A single lag cannot predict whether the wave's next 0.1 °C step is up or down.
    error_floor = pytest.approx(0.1, abs=0.01)
    assert values(steps.train_lag_one(spark, waves)) == [
        (trees, error_floor) for trees in (1, 2, 3, 4)
    ]
