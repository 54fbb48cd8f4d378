"""Tunable parameters for preprocessing, training, monitoring and promotion."""

from dataclasses import dataclass, field, fields

# Each sample, batch and retraining window is processed by a single task, so their sizes are capped.
ROWS_PER_TASK = 500_000


class InvalidSetting(ValueError):
    """Raised when a setting is outside its allowed range."""


def _setting_field(default, description: str, *, low=0, high=float("inf")):
    return field(
        default=default, metadata={"meaning": description, "low": low, "high": high}
    )


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. Each job reads only the ones it needs."""

    max_missing: float = _setting_field(
        0.95, "features missing in a larger share of rows are dropped", high=1
    )
    train_ratio: float = _setting_field(
        0.7, "share of the rows, earliest first, used for training", high=1
    )
    sample_size: int = _setting_field(
        25_000, "rows in a stratified training sample", low=1, high=ROWS_PER_TASK
    )
    seed: int = _setting_field(42, "seed of sampling, folds and tree fitting")

    trees: int = _setting_field(
        100, "trees in a forest or boosted model", low=1, high=1_000
    )
    forest_depth: int = _setting_field(
        16, "greatest depth of a forest's trees", low=1, high=30
    )
    boosting_depth: int = _setting_field(3, "depth of boosted trees", low=1, high=10)
    learning_rate: float = _setting_field(
        0.1, "weight of each boosted tree", low=1e-6, high=1
    )

    batch_size: int = _setting_field(
        500, "consecutive rows that are rated together", low=1, high=ROWS_PER_TASK
    )
    top_features: int = _setting_field(
        10, "number of a model's most important features to watch", low=1
    )
    classification_threshold: float = _setting_field(
        0.5, "scores from here up predict fraud", high=1
    )
    drop_threshold: float = _setting_field(
        0.2, "relative loss of PR-AUC that marks a batch as degraded", high=1
    )
    min_drifting_features: int = _setting_field(
        3, "drifting features that confirm a quality drop", low=1
    )

    mean_shift: float = _setting_field(
        0.35, "relative move of a batch mean that counts as drift"
    )
    std_shift: float = _setting_field(
        0.35, "relative move of a batch standard deviation that counts as drift"
    )
    streak_length: int = _setting_field(
        3, "degraded batches in a row that the streak rule waits for", low=1
    )

    adwin_delta: float = _setting_field(
        0.002, "false-alarm rate that ADWIN aims at", low=1e-12, high=1
    )
    page_hinkley_delta: float = _setting_field(
        0.01, "change of mean loss that Page-Hinkley tolerates"
    )
    page_hinkley_threshold: float = _setting_field(
        30.0, "accumulated change at which Page-Hinkley alarms"
    )
    slice_seconds: int = _setting_field(
        10, "length of the time slices in which all traffic is watched", low=1
    )
    lateness: int = _setting_field(
        3_600, "seconds by which a live row may lag before it counts as late"
    )

    auto_retrain: bool = _setting_field(
        True, "whether a full run trains challengers when the monitor triggers"
    )
    retrain_rows: int = _setting_field(
        5_000, "recent rows that challengers are trained on", low=1, high=ROWS_PER_TASK
    )
    eval_rows: int = _setting_field(
        1_000,
        "following rows that challengers are compared on",
        low=1,
        high=ROWS_PER_TASK,
    )
    promotion_margin: float = _setting_field(
        0.02, "PR-AUC by which a challenger has to win", high=1
    )

    def __post_init__(self):
        for setting in fields(self):
            value = getattr(self, setting.name)
            low = setting.metadata["low"]
            high = setting.metadata["high"]
            if not low <= value <= high:
                raise InvalidSetting(
                    f"{setting.name} must lie between {low} and {high}, got {value}"
                )


DEFAULTS = Settings()
