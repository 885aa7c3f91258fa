"""Model registry, keyed by model name and training time. Versions are never overwritten."""

from collections.abc import Callable
from datetime import datetime

from dewline.errors import NoDataError
from dewline.functions.times import format_run_timestamp
from dewline.models.boosting import Model
from dewline.sources.store import Store

SITE_TEMPERATURE = "site_temperature_1h"
ROOM_TEMPERATURE = "room_temperature_1h"
ROOM_HUMIDITY = "room_humidity_1h"
NEXT_STEP = "next_step"


def _model_path(store: Store, name: str) -> str:
    return f"{store.root}/models/{name}"


def list_versions(store: Store, name: str) -> list[str]:
    """List the saved versions of a model, oldest first."""
    return store.files.names(_model_path(store, name))


def has_version(store: Store, name: str, as_of: datetime) -> bool:
    """Return whether version ``as_of`` of a model exists."""
    return format_run_timestamp(as_of) in list_versions(store, name)


def save_if_absent(
    store: Store, name: str, as_of: datetime, train_fn: Callable[[], Model]
) -> bool:
    """Save the result of ``train_fn`` as version ``as_of``, unless that version already exists."""
    version_path = f"{_model_path(store, name)}/{format_run_timestamp(as_of)}"
    return store.files.publish_once(
        version_path, lambda output_dir: train_fn().save(output_dir)
    )


def load_latest(store: Store, name: str) -> Model:
    """Load the latest saved version of a model."""
    versions = list_versions(store, name)
    if not versions:
        raise NoDataError(
            f"No model {name} has been saved in {store.root}; train it first."
        )
    return Model.load(f"{_model_path(store, name)}/{versions[-1]}")
