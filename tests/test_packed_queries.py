"""Test that every query training a one-hour model uses the packed fit for large training sets."""

from dataclasses import replace

import pytest

from dewline.models import boosting
from dewline.queries import models, steps
from dewline.sources.dataset import SCHEMAS
from tests import climate
from tests.build import add_input_file, make_arrow_table
from tests.compare import to_pandas
from tests.test_large_fits import fail_on_unpacked_fit

# (query name, model-derived column, expected row count)
QUERIES = [
    ("rolling_backtest", "mae", 3),
    ("ventilation_alert_job", "predicted_rh", 3),
    ("fetch_and_train_job", "mae", 3),
    ("humidity_forecast_1h", "predicted_abs_humidity", 228),
    ("feature_importance", "importance", 7),
    ("train_temp_1h", "mae", 1),
    ("score_holdout", "predicted_temp", 228),
    ("hyperparameter_search", "mae", 2),
    ("train_and_evaluate", "mae", 3),
    ("unventilated_drift_forecast", "predicted_rh", 3),
    ("saved_model_forecast", "predicted_temp", 3),
]


@pytest.fixture
def sites(tmp_path, monkeypatch):
    """Return a directory of synthetic site data and force packed fits of one decision stump."""
    original_fit = boosting.fit

    def fit_single_stump(df, feature_cols, label, settings):
        return original_fit(
            df, feature_cols, label, replace(settings, trees=1, max_depth=1)
        )

    fail_on_unpacked_fit(monkeypatch)
    monkeypatch.setattr(boosting, "PACKED_FROM_ROWS", 1)
    monkeypatch.setattr(boosting, "fit", fit_single_stump)
    original_search = models.selection.search
    monkeypatch.setattr(
        models.selection, "search", lambda df: original_search(df, tree_counts=(1,))
    )
    inputs = {
        "sensor_mart": climate.MART,
        "weather_responses": climate.RESPONSES,
        "rooms": climate.ROOMS,
        "locations": [(site, 50.0, 8.0, None, None) for site in climate.SITES],
    }
    for name, rows in inputs.items():
        add_input_file(tmp_path, name, make_arrow_table(SCHEMAS[name], rows))
    return str(tmp_path)


@pytest.mark.parametrize(("name", "column", "size"), QUERIES)
def test_query_trains_on_packed_rows(spark, sites, name, column, size):
    query = getattr(models, name, None) or getattr(steps, name)
    assert list(to_pandas(query(spark, sites))[column].notna()) == [True] * size
