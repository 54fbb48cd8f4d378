"""Split the labelled transactions by time, and build samples and folds from the training period."""

import math

from pyspark.sql import DataFrame, SparkSession

from modelwarden.functions.signals import has_valid_label
from modelwarden.operators.splitting import (
    Split,
    split_by_time_unordered,
    assign_stratified_folds,
    sample_stratified,
    profile_splits,
    split_by_time,
)
from modelwarden.operators.training import class_weights
from modelwarden.settings import DEFAULTS, Settings
from modelwarden.sources.schemas import TIME_ORDER
from modelwarden.sources.tables import Inputs, read_table
from modelwarden.sources.workspace import resolve_output_folder, write_table

TRAIN_PERCENTS = range(50, 91, 5)


def _read_labels(spark: SparkSession, data: Inputs) -> DataFrame:
    return (
        read_table(spark, data, "card_transactions")
        .filter(has_valid_label())
        .select(*TIME_ORDER, "is_fraud")
    )


def _split_labels(spark: SparkSession, data: Inputs, settings: Settings) -> Split:
    return split_by_time(_read_labels(spark, data), settings)


def temporal_split(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Number all labelled transactions in time order and assign each to the 'train' or 'holdout' set.

    Writes `split` with all columns, partitioned by `side`.
    """
    split = split_by_time(
        read_table(spark, data, "card_transactions").filter(has_valid_label()), settings
    )
    assignments_df = split.timeline.rows.selectExpr(
        "*", f"if(row_no < {split.train_rows}, 'train', 'holdout') as side"
    )
    written_df = write_table(
        assignments_df,
        f"{resolve_output_folder(spark, output_dir, 'temporal_split')}/split",
        partition_by="side",
    )
    return written_df.select("row_no", "transaction_id", "transaction_dt", "side")


def split_profile(spark: SparkSession, data: Inputs) -> DataFrame:
    """Profile train and holdout size, fraud rate and time range for training fractions from 50% to 90%."""
    timeline = _split_labels(spark, data, DEFAULTS).timeline
    split_points = {
        percent: math.floor(timeline.total * (percent / 100))
        for percent in TRAIN_PERCENTS
    }
    return profile_splits(timeline, split_points)


def stratified_sample(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Draw a reproducible stratified sample of exactly `sample_size` training rows, preserving the fraud rate."""
    sample_df = sample_stratified(
        _split_labels(spark, data, settings).training,
        settings.sample_size,
        settings.seed,
    )
    return sample_df.select("transaction_id", "transaction_dt", "is_fraud")


def stratified_folds(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS, folds: int = 5
) -> DataFrame:
    """Randomly assign the training rows to stratified folds whose sizes differ by at most one row per class."""
    folds_df = assign_stratified_folds(
        _split_labels(spark, data, settings).training.drop("transaction_dt"),
        folds,
        settings.seed,
    )
    return folds_df.select("row_no", "transaction_id", "is_fraud", "fold_no")


def balanced_class_weights(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute class weights so that fraudulent and legitimate transactions contribute equally to training."""
    return class_weights(
        split_by_time_unordered(_read_labels(spark, data), settings).training
    )
