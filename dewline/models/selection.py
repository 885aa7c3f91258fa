"""Model selection for the one-hour temperature model: backtests, tuning and feature importance."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.metrics import mean_absolute_error
from dewline.functions.times import DAY, as_utc, plain
from dewline.models.boosting import BoostingConfig, Model
from dewline.models.one_hour import BOOSTING_CONFIG, TEMP_LABEL, Holdout
from dewline.operators import series
from dewline.operators.features import FEATURES, HORIZON_ROWS, filter_complete_rows
from dewline.session import materialize, run_concurrently

RATE_PERCENTS = (5, 10)
TREE_COUNTS = (10, 25, 50)

_IMPORTANCE_SCHEMA = "feature string, test_rows bigint, train_mean double, full_mae double, masked_mae double"
_SEARCH_SCHEMA = (
    "rate_percent int, trees int, fit_rows bigint, validation_rows bigint, "
    "mae double, baseline_mae double, is_best boolean"
)


class _Candidate(NamedTuple):
    """An evaluated hyperparameter combination. Field order determines how candidates rank."""

    mae: float
    trees: int
    rate_percent: int


def _temperature_mae(prediction: Column) -> Column:
    return mean_absolute_error(F.col(TEMP_LABEL), prediction)


def backtest(
    matrix: DataFrame,
    origins: Sequence[datetime],
    test_duration: timedelta = DAY,
    settings: BoostingConfig = BOOSTING_CONFIG,
) -> DataFrame:
    """Run a rolling-origin backtest: train on data before each origin and score the next period.

    Each site's last four rows before an origin are excluded to prevent target leakage.
    Origins with an empty training or test set produce no output row.
    """
    with_known_at = series.with_leads(
        matrix, "site_id", {"known_at": "ts"}, HORIZON_ROWS
    )
    df = materialize(
        filter_complete_rows(with_known_at).select(
            "ts", "known_at", *FEATURES, TEMP_LABEL
        )
    )

    def evaluate_fold(origin: datetime) -> DataFrame:
        in_test = (F.col("ts") >= plain(origin)) & (
            F.col("ts") < plain(origin + test_duration)
        )
        fold = Holdout(df.filter(F.col("known_at") < plain(origin)), df.filter(in_test))
        train_count = fold.train.count()
        if train_count == 0 or fold.test.isEmpty():
            scored = fold.test.limit(0).withColumn(
                "predicted_temp", F.lit(None).cast("double")
            )
        else:
            scored = fold.score(fold.fit(settings))
        return scored.groupBy(plain(origin).alias("origin")).agg(
            F.lit(train_count).cast("bigint").alias("train_rows"),
            F.count("*").alias("test_rows"),
            _temperature_mae(F.col("predicted_temp")).alias("mae"),
            _temperature_mae(F.lit(fold.mean_label())).alias("baseline_mae"),
            _temperature_mae(F.col("indoor_temp")).alias("persistence_mae"),
        )

    tasks = [partial(evaluate_fold, as_utc(origin)) for origin in origins]
    return reduce(DataFrame.unionByName, run_concurrently(matrix.sparkSession, *tasks))


def search(
    training_rows: DataFrame,
    rate_percents: Sequence[int] = RATE_PERCENTS,
    tree_counts: Sequence[int] = TREE_COUNTS,
    settings: BoostingConfig = BOOSTING_CONFIG,
) -> DataFrame:
    """Grid-search learning rate and tree count, validating on the last 20% of each site's rows.

    Boosting is additive, so one fit per learning rate also covers all smaller tree counts.
    """
    spark = training_rows.sparkSession
    validation = Holdout.of(training_rows)

    def evaluate_rate(percent: int) -> list[_Candidate]:
        model = validation.fit(
            replace(settings, rate=percent / 100, trees=max(tree_counts))
        )
        errors = model.error_by_tree_count(validation.test)
        return [
            _Candidate(errors[num_trees - 1], num_trees, percent)
            for num_trees in tree_counts
        ]

    per_rate = run_concurrently(
        spark, *(partial(evaluate_rate, percent) for percent in rate_percents)
    )
    candidates = [c for rate_candidates in per_rate for c in rate_candidates]
    row_counts = validation.train.count(), validation.test.count()
    (baseline_mae,) = validation.test.agg(
        _temperature_mae(F.lit(validation.mean_label()))
    ).first()
    report = [
        (
            c.rate_percent,
            c.trees,
            *row_counts,
            c.mae,
            baseline_mae,
            c == min(candidates),
        )
        for c in candidates
    ]
    return spark.createDataFrame(report, _SEARCH_SCHEMA)


def importance(holdout: Holdout, model: Model) -> DataFrame:
    """Compute the increase in test MAE when each feature is replaced by its training mean."""
    means = holdout.train.agg(*(F.avg(name).alias(name) for name in FEATURES)).first()
    inputs, report = model.features, []
    if errors := model.masked_errors(
        holdout.test, holdout.label, [means[name] for name in inputs]
    ):
        test_count = holdout.test.count()
        full_mae = errors[0]
        masked_maes = dict(zip(inputs, errors[1:], strict=True))
        report = [
            (name, test_count, means[name], full_mae, masked_maes.get(name, full_mae))
            for name in FEATURES
        ]
    df = holdout.test.sparkSession.createDataFrame(report, _IMPORTANCE_SCHEMA)
    return df.withColumn("importance", F.col("masked_mae") - F.col("full_mae"))
