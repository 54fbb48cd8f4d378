"""Fit, save and apply the feature preprocessor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, count, expr, lit, size, zeroifnull

from modelwarden.functions.values import to_numeric_array, texts
from modelwarden.operators.preparation import (
    UNSEEN_CATEGORY_CODE,
    Preparation,
    category_features,
    feature_columns,
)
from modelwarden.operators.skew import repartition_if_small
from modelwarden.operators.splitting import split_by_time_unordered
from modelwarden.plans.inputs import read_labelled_transactions
from modelwarden.session import run_concurrently
from modelwarden.settings import DEFAULTS, Settings
from modelwarden.sources.schemas import NON_FEATURE_COLUMNS
from modelwarden.sources.tables import Inputs
from modelwarden.sources.workspace import resolve_output_folder, write_table


def category_dictionary(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign an ordinal code to each category of every retained string feature. Writes the `dictionary` table."""
    transactions = read_labelled_transactions(spark, data)
    preprocessor = Preparation.learn(
        transactions, category_features(transactions), settings.max_missing
    )
    return write_table(
        preprocessor.dictionary,
        f"{resolve_output_folder(spark, output_dir, 'category_dictionary')}/dictionary",
    )


def prepare_features_job(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a preprocessor on all labelled rows, then encode and impute them into an all-numeric table.

    Writes `prepared` (one column per feature), `preparation` (the preprocessor) and `report` (the final shape and
    remaining missing value count). The training jobs and full runs take this folder as their input. The result holds
    the features as one array, ordered by name.
    """
    folder = resolve_output_folder(spark, output_dir, "prepare_features_job")
    transactions = read_labelled_transactions(spark, data)
    preprocessor = Preparation.learn(
        transactions, feature_columns(transactions), settings.max_missing
    )
    transformed = preprocessor.apply(
        repartition_if_small(transactions, "transaction_id")
    ).select(*NON_FEATURE_COLUMNS, *preprocessor.features)
    prepared, _ = run_concurrently(
        spark,
        lambda: write_table(transformed, f"{folder}/prepared"),
        lambda: preprocessor.save(f"{folder}/preparation"),
    )
    result = prepared.select(
        "transaction_id",
        "is_fraud",
        to_numeric_array(preprocessor.features).alias("features"),
    )
    report = result.agg(
        count("*").alias("row_count"),
        lit(len(preprocessor.features)).alias("feature_count"),
        texts(preprocessor.dropped).alias("dropped_features"),
        zeroifnull(F.sum(size("features") - size(array_compact("features")))).alias(
            "missing_values"
        ),
    )
    write_table(report, f"{folder}/report")
    return result


def prepare_holdout_from_training(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Preprocess the holdout set with the training set's category codes and medians to avoid data leakage.

    Saves the preprocessor to `preparation`, then reloads and applies it. Categories unseen in training are
    encoded as -1, and `unseen_count` counts them per row.
    """
    folder = f"{resolve_output_folder(spark, output_dir, 'prepare_holdout_from_training')}/preparation"
    transactions = read_labelled_transactions(spark, data)
    split = split_by_time_unordered(transactions, settings)
    Preparation.learn(
        split.training, feature_columns(transactions), settings.max_missing
    ).save(folder)

    preprocessor = Preparation.load(spark, folder)
    holdout = split.holdout if split.train_rows else split.holdout.limit(0)
    unseen_exprs = (
        f"int(`{name}` = {UNSEEN_CATEGORY_CODE})"
        for name in preprocessor.features
        if preprocessor.columns[name].is_category
    )
    return preprocessor.apply(holdout).select(
        "transaction_id",
        "is_fraud",
        to_numeric_array(preprocessor.features).alias("features"),
        expr(" + ".join(unseen_exprs) or "0").alias("unseen_count"),
    )
