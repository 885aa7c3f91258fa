"""Tests that error metrics computed in batches for large fits match row-by-row scoring."""

from dataclasses import replace

import pytest
from pyspark.errors import PythonException
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from dewline.models import boosting, one_hour, selection
from dewline.models.one_hour import TEMP_LABEL, Holdout
from dewline.operators.features import FEATURES


@pytest.fixture(scope="module")
def holdout(spark):
    feature_exprs = {name: F.randn(seed) + seed for seed, name in enumerate(FEATURES)}
    label = sum(F.sin(name) * weight for weight, name in enumerate(FEATURES, 4))
    df = (
        spark.range(3000, numPartitions=3)
        .withColumns(feature_exprs)
        .withColumn(TEMP_LABEL, label)
    )
    infinite_outlier = F.when(F.col("id") == 1900, float("inf"))
    test_df = df.filter("id >= 1800").withColumn(
        FEATURES[-1], infinite_outlier.otherwise(F.col(FEATURES[-1]))
    )
    return Holdout(df.filter("id < 1800"), test_df)


@pytest.fixture(scope="module")
def model(holdout):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "PACKED_FROM_ROWS", 1)
        return holdout.fit(replace(one_hour.BOOSTING_CONFIG, trees=3))


def refuse(*_):
    pytest.fail("The rows were scored one by one.")


def test_feature_importance_matches_row_scoring_with_masked_features(
    holdout, model, monkeypatch
):
    def compute_mae(df):
        scored_df = model.predict(df, "predicted")
        return scored_df.agg(
            F.avg(F.abs(scored_df.predicted - scored_df[TEMP_LABEL]))
        ).first()[0]

    baseline_mae = compute_mae(holdout.test)
    expected = []
    for name, mean in zip(
        FEATURES, holdout.train.agg(*map(F.avg, FEATURES)).first(), strict=True
    ):
        masked_mae = compute_mae(holdout.test.withColumn(name, F.lit(mean)))
        expected.append(
            pytest.approx(
                [name, 1200, mean, baseline_mae, masked_mae, masked_mae - baseline_mae],
                abs=1e-9,
            )
        )

    mllib_model = boosting.Model(model.stages)
    assert (
        list(map(list, selection.importance(holdout, mllib_model).collect()))
        == expected
    )
    monkeypatch.setattr(boosting.Model, "predict", refuse)
    assert list(map(list, selection.importance(holdout, model).collect())) == expected
    assert selection.importance(
        replace(holdout, test=holdout.test.limit(0)), model
    ).isEmpty()


@pytest.mark.parametrize("missing", [None, float("nan")])
def test_masked_errors_raises_on_null_or_nan_feature(holdout, model, missing):
    invalid_df = holdout.test.withColumn(FEATURES[0], F.lit(missing))
    with pytest.raises(PythonException, match="must not be null or NaN"):
        model.masked_errors(invalid_df, TEMP_LABEL, [0.0] * len(FEATURES))


def test_learning_curve_matches_mllib(holdout, model, monkeypatch):
    expected = boosting.Model(model.stages).error_by_tree_count(holdout.train)
    monkeypatch.setattr(GBTRegressionModel, "evaluateEachIteration", refuse)
    curve = model.learning_curve(holdout.train).collect()
    assert dict(curve) == pytest.approx(dict(enumerate(expected, 1)), abs=1e-9)
    with pytest.raises(PythonException, match="must not be infinite"):
        model.learning_curve(holdout.test)
