"""Save, copy and load model versions together with their preprocessors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from modelwarden.kernels.models import Model
from modelwarden.operators.preparation import Preparation, feature_columns
from modelwarden.settings import Settings
from modelwarden.sources import files
from modelwarden.sources.model_store import ModelStore


def save_version(
    store: ModelStore, model: Model, preprocessor: Preparation, version: int
) -> None:
    """Save a model version, writing its preprocessor first so the version is never visible without it."""
    preprocessor.save(store.preparation_folder(version))
    store.save(model, version)


def copy_versions(source: ModelStore, target: ModelStore) -> None:
    """Copy the versions in `source` that are missing from `target`, along with their preprocessors."""
    missing_versions = sorted(set(source.versions()) - set(target.versions()))
    for version in missing_versions:
        if preprocessor := load_preprocessor(source, version):
            preprocessor.save(target.preparation_folder(version))
    if missing_versions:
        target.save_all(
            source.table().filter(col("model_version").isin(missing_versions))
        )


def load_preprocessor(store: ModelStore, version: int) -> Preparation | None:
    if files.is_folder(store.spark, store.location):
        for folder in (store.preparation_folder(version), store.preparation_folder()):
            if files.is_complete(store.spark, folder):
                return Preparation.load(store.spark, folder)
    return None


def load_or_fit_preprocessor(
    model: Model, store: ModelStore, history: DataFrame
) -> Preparation:
    """Load the model's saved preprocessor, or fit one for its features on `history` if none exists."""
    return load_preprocessor(store, model.version) or Preparation.learn(
        history, model.features
    )


def get_retraining_preprocessor(
    model: Model, store: ModelStore, history: DataFrame, settings: Settings
) -> Preparation:
    """Like `load_or_fit_preprocessor`, but fit on all features, since challengers may use different ones."""
    saved = load_preprocessor(store, model.version)
    return saved or Preparation.learn(
        history, feature_columns(history), settings.max_missing
    )
