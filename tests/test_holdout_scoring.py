"""Tests that batch scoring of the holdout set for large fits matches MLlib's predictions."""

from dataclasses import replace

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from dewline.models import boosting
from dewline.operators.features import FEATURES
from tests import test_model_errors
from tests.compare import to_pandas

holdout = test_model_errors.holdout
model = test_model_errors.model


def collect_predictions(scored_df) -> list[float]:
    return list(to_pandas(scored_df).sort_values("id").predicted_temp)


def test_batch_holdout_scoring_matches_mllib_row_scoring(holdout, model, monkeypatch):
    row_scored_df = holdout.score(boosting.Model(model.stages))
    monkeypatch.setattr(boosting.Model, "predict", test_model_errors.refuse)
    monkeypatch.setattr("dewline.models.forest.ROWS_PER_BLOCK", 333)
    batch_scored_df = holdout.score(model)

    assert batch_scored_df.dtypes == row_scored_df.dtypes
    assert collect_predictions(batch_scored_df) == pytest.approx(
        collect_predictions(row_scored_df), abs=1e-9
    )
    assert replace(holdout, test=holdout.test.limit(0)).score(model).isEmpty()


@pytest.mark.parametrize("missing", [None, float("nan")])
def test_predict_many_raises_on_null_or_nan_feature(holdout, model, missing):
    invalid_df = holdout.test.withColumn(FEATURES[0], F.lit(missing))
    with pytest.raises(PythonException, match="must not be null or NaN"):
        model.predict_many(invalid_df, "predicted").collect()
