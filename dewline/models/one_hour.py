"""One-hour-ahead models of temperature and absolute humidity, based on the seven features."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.times import HOUR
from dewline.models import boosting
from dewline.models.boosting import BoostingConfig, Model
from dewline.operators import evaluation, features, series
from dewline.session import materialize, run_concurrently

BOOSTING_CONFIG = BoostingConfig(rate=0.05, min_leaf_rows=5)
TEMP_LABEL = "target_temp_1h"
HUMIDITY_LABEL = "target_hum_1h"
PREDICTIONS = {TEMP_LABEL: "predicted_temp", HUMIDITY_LABEL: "predicted_abs_humidity"}


def fit(
    rows: DataFrame, label: str = TEMP_LABEL, settings: BoostingConfig = BOOSTING_CONFIG
) -> Model:
    """Train a model to predict ``label``. The input must have no null features."""
    return boosting.fit(rows, features.FEATURES, label, settings)


def split(matrix_df: DataFrame, label: str = TEMP_LABEL) -> DataFrame:
    """Return each row's key, features and ``label`` with ``is_train`` and ``is_usable`` flags.

    This adds no shuffle or sort unless the matrix has been written out and read back.
    """
    split_df = series.split_by_time(matrix_df).withColumn(
        "is_usable", features.has_all_features(label)
    )
    return split_df.select(
        "site_id", "ts", *features.FEATURES, label, "is_train", "is_usable"
    )


@dataclass(frozen=True)
class Holdout:
    """A chronological train/test split for evaluating a model of ``label``."""

    train: DataFrame
    test: DataFrame
    label: str = TEMP_LABEL

    @classmethod
    def of(cls, matrix_df: DataFrame, label: str = TEMP_LABEL) -> "Holdout":
        """Split each site's rows by time, then drop incomplete rows."""
        complete_df = features.filter_complete_rows(
            series.split_by_time(matrix_df), label
        )
        split_df = materialize(
            complete_df.select("site_id", "ts", *features.FEATURES, label, "is_train")
        )
        return cls(
            split_df.filter("is_train"), split_df.filter(~F.col("is_train")), label
        )

    @classmethod
    def of_split(cls, split_df: DataFrame, label: str = TEMP_LABEL) -> "Holdout":
        """Like :meth:`of`, but from the output of :func:`split`. The caller handles materialization."""
        complete_df = split_df.filter("is_usable").drop("is_usable")
        return cls(
            complete_df.filter("is_train"),
            complete_df.filter(~F.col("is_train")),
            label,
        )

    def fit(self, settings: BoostingConfig = BOOSTING_CONFIG) -> Model:
        """Fit a model on the training set only."""
        return fit(self.train, self.label, settings)

    def score(self, model: Model) -> DataFrame:
        """Return the test set with the model's predictions."""
        return model.predict_many(self.test, PREDICTIONS[self.label])

    def mean_label(self) -> float:
        """Return the mean training label, used as a constant baseline forecast."""
        return self.train.agg(F.avg(self.label)).first()[0]

    def site_scores(self, model: Model) -> DataFrame:
        """Return the model and mean-label baseline errors for each site with test rows."""
        scores_df = evaluation.site_scores(
            self.score(model),
            F.col(self.label),
            F.col(PREDICTIONS[self.label]),
            baseline_mae=F.lit(self.mean_label()),
        )
        train_counts_df = self.train.groupBy("site_id").agg(
            F.count("*").alias("train_rows")
        )
        return train_counts_df.join(scores_df, "site_id", "right").fillna(
            {"train_rows": 0}
        )


def forecast_inputs(rows: DataFrame, key: str) -> DataFrame:
    """Take the latest row per site or room, drop it if incomplete, and add ``target_timestamp``."""
    latest_df = features.filter_complete_rows(series.latest(rows, [key]))
    return latest_df.withColumn("target_timestamp", F.col("ts") + F.lit(HOUR))


def climate_training_rows(rows: DataFrame) -> DataFrame:
    """Return the training rows that have all features and both temperature and humidity labels."""
    return features.filter_complete_rows(features.training_matrix(rows), *PREDICTIONS)


@dataclass(frozen=True)
class ClimateModels:
    """A pair of models that forecast temperature and humidity one hour ahead."""

    temperature: Model
    humidity: Model

    @classmethod
    def fit(
        cls, rows: DataFrame, settings: BoostingConfig = BOOSTING_CONFIG
    ) -> "ClimateModels":
        """Train both models concurrently on the complete feature rows."""
        train_df = climate_training_rows(rows)
        fit_fns = [
            partial(fit, train_df, label, settings)
            for label in (TEMP_LABEL, HUMIDITY_LABEL)
        ]
        return cls(*run_concurrently(rows.sparkSession, *fit_fns))

    def predict(self, inputs_df: DataFrame) -> DataFrame:
        """Add ``predicted_temp`` and ``predicted_abs_humidity``."""
        with_temp_df = self.temperature.predict(inputs_df, PREDICTIONS[TEMP_LABEL])
        return self.humidity.predict(with_temp_df, PREDICTIONS[HUMIDITY_LABEL])
