"""Training, evaluation and inference jobs for the site-level one-hour temperature model."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dewline.functions.numbers import round_prediction
from dewline.models import one_hour, per_site, registry
from dewline.models.boosting import BoostingConfig, Model
from dewline.operators import feature_checks, features, weather
from dewline.plans.weather import fetch_all
from dewline.session import materialize
from dewline.sources.store import Store
from dewline.sources.tables import (
    CURRENT_WEATHER,
    SITE_MODEL_PROBLEMS,
    THERMAL_FIT_PROBLEMS,
    WEATHER_RESPONSES,
    Table,
)
from dewline.sources.weather_service import WeatherService

log = logging.getLogger(__name__)

_ROW_COUNTS = ("indoor_rows", "weather_rows", "feature_rows", "train_rows", "test_rows")


def train_and_evaluate(
    mart: DataFrame,
    responses: DataFrame,
    config: BoostingConfig = one_hour.BOOSTING_CONFIG,
) -> DataFrame:
    """Train on the first 80% of each site's history and evaluate on the rest.

    The logged row counts are observed while the matrix is built, avoiding another scan of the mart.
    """
    indoor_observation = Observation()
    matrix_observation = Observation()
    measures = features.site_measures(mart, responses, indoor_count=indoor_observation)
    matrix = features.training_matrix(features.derive_features(measures, "site_id"))
    holdout = one_hour.Holdout.of(
        matrix.observe(matrix_observation, F.count("*").alias("rows"))
    )
    model = holdout.fit(config)
    log.info(
        "%d indoor rows and %d weather rows gave %d feature rows.",
        indoor_observation.get["rows"],
        weather.current(responses).agg(F.sum(weather.expected_slots())).first()[0],
        matrix_observation.get["rows"],
    )
    return holdout.site_scores(model)


def fetch_and_train(
    store: Store,
    mart: DataFrame,
    locations: DataFrame,
    service: WeatherService | None = None,
    config: BoostingConfig = one_hour.BOOSTING_CONFIG,
) -> DataFrame:
    """Fetch and store the weather, train the model, and return metrics for every site.

    Only successful responses from this fetch are used. Without a ``service``, each site's latest
    stored response is used instead, and a listed site that has none is reported as ``missing``.
    The metrics match :func:`train_and_evaluate` and are null for sites without test rows.
    """
    if service is None:
        responses = store.read(CURRENT_WEATHER)
        stored_statuses = responses.select("site_id", F.lit("ok").alias("status"))
        fetch_results = locations.join(stored_statuses, "site_id", "left").fillna(
            {"status": "missing"}
        )
    else:
        fetch_results = materialize(fetch_all(store, locations, service))
        responses = store.read(WEATHER_RESPONSES).join(
            fetch_results, "response_id", "left_semi"
        )
    responses = materialize(responses)

    matrix = materialize(one_hour.split(features.site_training_matrix(mart, responses)))
    holdout = one_hour.Holdout.of_split(matrix)
    scores = holdout.site_scores(holdout.fit(config)).drop("train_rows")
    train_counts = holdout.train.groupBy("site_id").agg(
        F.count("*").alias("train_rows")
    )
    return (
        fetch_results.select("site_id", F.col("status").alias("weather_status"))
        .join(feature_checks.stage_counts(mart, responses, matrix), "site_id", "full")
        .join(train_counts, "site_id", "left")
        .join(scores, "site_id", "left")
        .fillna({"weather_status": "unlisted", **dict.fromkeys(_ROW_COUNTS, 0)})
        .select("site_id", "weather_status", *_ROW_COUNTS, "mae", "r2", "baseline_mae")
    )


def score_own_models(store: Store, matrix: DataFrame) -> DataFrame:
    """Fit and evaluate one model per site, recording sites that are skipped or fail to converge."""
    scores = materialize(per_site.evaluate_site_models(one_hour.Holdout.of(matrix)))
    return _report_problems(store, SITE_MODEL_PROBLEMS, matrix, scores)


def fit_thermal_responses(store: Store, matrix: DataFrame) -> DataFrame:
    """Fit each site's thermal response, recording sites that are skipped or fail to converge."""
    fit_results = materialize(per_site.thermal_response(matrix))
    return _report_problems(store, THERMAL_FIT_PROBLEMS, matrix, fit_results)


def _report_problems(
    store: Store, table: Table, matrix: DataFrame, fit_results: DataFrame
) -> DataFrame:
    converged = F.col("converged")
    problem = F.when(converged.isNull(), "too_few_rows").when(
        ~converged, "not_converged"
    )
    sites = matrix.select("site_id").distinct().join(fit_results, "site_id", "left")
    store.replace(table, sites.select("site_id", problem.alias("problem")).dropna())
    for problem_type, count in store.read(table).groupBy("problem").count().collect():
        log.warning(
            "%d sites have the problem %s; see %s.",
            count,
            problem_type,
            store.path(table),
        )
    return fit_results.drop("converged")


def train_and_save(
    store: Store,
    mart: DataFrame,
    responses: DataFrame,
    as_of: datetime,
    config: BoostingConfig = one_hour.BOOSTING_CONFIG,
    chosen: DataFrame | None = None,
) -> None:
    """Train on all complete rows and save the model with ``as_of`` as its version.

    Each site's sensors are detected by name unless they are specified in ``chosen``.
    """

    def train() -> Model:
        complete_rows = features.filter_complete_rows(
            features.site_training_matrix(mart, responses, chosen)
        )
        inputs = materialize(
            complete_rows.select(*features.FEATURES, one_hour.TEMP_LABEL)
        )
        return one_hour.fit(inputs, settings=config)

    registry.save_if_absent(store, registry.SITE_TEMPERATURE, as_of, train)


def forecast_with_saved_model(
    store: Store, mart: DataFrame, responses: DataFrame, chosen: DataFrame | None = None
) -> DataFrame:
    """Forecast one hour ahead of each site's latest row using the latest saved model.

    See :func:`train_and_save` for ``chosen``.
    """
    model = registry.load_latest(store, registry.SITE_TEMPERATURE)
    inputs = one_hour.forecast_inputs(
        features.build_site_features(mart, responses, chosen=chosen), "site_id"
    )
    return model.predict(inputs, "predicted_temp").select(
        "site_id",
        "target_timestamp",
        "temp_sensor",
        "indoor_temp",
        round_prediction(F.col("predicted_temp")).alias("predicted_temp"),
    )
