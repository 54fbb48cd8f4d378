"""End-to-end tests for monitoring, retraining and promotion."""

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from modelwarden.kernels.models import sigmoid
from modelwarden.plans import features
from modelwarden.plans.scoring_sql import VERSION_COMPARISON
from modelwarden.settings import Settings
from modelwarden.sources.model_store import ModelStore
from modelwarden.sources.workspace import stage
from modelwarden.streaming import feeds
from modelwarden.streaming.live_retraining import live_retrain_and_promote
from tests import by_hand, samples
from tests.support import (
    append_rows,
    assert_same_rows,
    select_columns,
    to_records,
    write_inputs,
)

SMALL_SETTINGS = Settings(
    batch_size=250,
    retrain_rows=600,
    eval_rows=300,
    trees=5,
    forest_depth=5,
    top_features=2,
)
LIVE_SETTINGS = replace(SMALL_SETTINGS, train_ratio=0.77)
FEATURE_NAMES = ["a", "b", "c"]


def make_drifting_stream(
    predictive_features: str, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate one 530-row segment per entry in `predictive_features`, with fraud labels driven by that feature."""
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(530 * len(predictive_features), len(FEATURE_NAMES)))
    signal = matrix[
        np.arange(len(matrix)),
        np.repeat([FEATURE_NAMES.index(name) for name in predictive_features], 530),
    ]
    return matrix, (rng.random(len(matrix)) < sigmoid(4 * signal - 4)).astype(int)


def assert_valid_batch_history(batches: list[dict]) -> list[dict]:
    """Validate one stream's batch history and return the batches that promoted a model."""
    batches = sorted(batches, key=lambda batch: batch["batch_idx"])
    assert [batch["batch_idx"] for batch in batches] == list(range(1, len(batches) + 1))
    for batch, next_batch in zip(batches, batches[1:]):
        assert (batch["promotion"] is not None) == batch["retrain_trigger"]
        assert next_batch["model_name"] == (
            (batch["promotion"] or "").partition(":")[2] or batch["model_name"]
        )
    return [batch for batch in batches if batch["promotion"] not in (None, "retained")]


@pytest.fixture(scope="module")
def stormy(tmp_path_factory):
    rows = samples.make_transactions(9_000, random.Random(2))
    return write_inputs(
        tmp_path_factory.mktemp("stormy"),
        card_transactions=rows,
        stored_models=samples.MODELS,
    )


def served_scores(spark, output_dir) -> list[dict]:
    return to_records(spark.read.parquet(f"{output_dir}/scores").drop("micro_batch"))


@pytest.fixture(scope="module")
def live_run(spark, stormy, tmp_path_factory):
    """Return the batches and scores from a live run that processes all input in one micro-batch."""
    output_dir = tmp_path_factory.mktemp("live")
    return to_records(
        live_retrain_and_promote(spark, stormy, output_dir, LIVE_SETTINGS)
    ), served_scores(spark, output_dir)


def test_live_job_metrics_match_served_scores(live_run):
    batches, scores = live_run
    assert (
        len(scores)
        == len({row["transaction_id"] for row in scores})
        == 9_000 - int(0.77 * 9_000)
    )
    [labelled_rows] = by_hand.group_valid_scores_by_stream(
        [row | {"stream_id": 0} for row in scores]
    ).values()
    promotion_indices = [
        batch["batch_idx"]
        for batch in batches
        if (batch["promotion"] or "").startswith("promoted")
    ]
    assert promotion_indices and sorted(
        batch["batch_idx"] for batch in batches
    ) == list(range(1, len(labelled_rows) // 250 + 1))
    for batch in batches:
        batch_rows = labelled_rows[batch["rows_seen"] - 250 : batch["rows_seen"]]
        expected_version = 7 + sum(
            batch["batch_idx"] > trigger_idx + 2 for trigger_idx in promotion_indices
        )
        assert (
            {row["model_version"] for row in batch_rows}
            == {batch["model_version"]}
            == {expected_version}
        )
        assert batch["pr_auc"] == pytest.approx(by_hand.average_precision(batch_rows))


@pytest.mark.parametrize("micro_batches", [2, 7])
def test_no_data_loss_across_micro_batches_restart_and_late_files(
    spark, live_run, tmp_path, monkeypatch, micro_batches
):
    monkeypatch.setattr(feeds, "FILE_ROWS", 2_100 // micro_batches)
    monkeypatch.setattr(feeds, "TRIGGER_FILES", 1)
    rows = samples.make_transactions(9_000, random.Random(2))
    save_all = ModelStore.save_all
    input_dir = write_inputs(
        tmp_path / "in", card_transactions=rows, stored_models=samples.MODELS
    )

    def fail_after_promotion(store: ModelStore, models) -> None:
        save_all(store, models)
        if len(store.versions()) > 1:
            raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost the connection"
    ):
        patch.setattr(ModelStore, "save_all", fail_after_promotion)
        live_retrain_and_promote(spark, input_dir, tmp_path, LIVE_SETTINGS)
    assert_same_rows(
        live_retrain_and_promote(spark, input_dir, tmp_path, LIVE_SETTINGS), live_run[0]
    )
    assert_same_rows(served_scores(spark, tmp_path), live_run[1])

    late_rows = [rows[-500], rows[0] | {"transaction_id": 1}]
    append_rows(input_dir, "card_transactions", late_rows)
    live_retrain_and_promote(spark, input_dir, tmp_path, LIVE_SETTINGS)
    scores = served_scores(spark, tmp_path)
    assert_same_rows(
        select_columns(scores, ["transaction_id"]),
        select_columns(live_run[1] + late_rows, ["transaction_id"]),
    )
