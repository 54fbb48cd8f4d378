"""Shared readers for the input tables used by most jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from modelwarden.functions.signals import has_valid_label, has_valid_label_and_score
from modelwarden.operators.batches import number_stream_rows
from modelwarden.operators.enrichment import with_identity, with_shadow_scores
from modelwarden.operators.exports import read_lines
from modelwarden.operators.ordering import Numbered
from modelwarden.sources.baselines import get_current_baselines, parse_documents
from modelwarden.sources.schemas import CANDIDATE_MODELS, MONITORED_FEATURES, TIME_ORDER
from modelwarden.sources.tables import (
    Inputs,
    is_csv,
    locate_table,
    read_table,
    require_columns,
)
from modelwarden.sources.workspace import stage


def read_export_lines(spark: SparkSession, data: Inputs, table: str) -> DataFrame:
    """Read raw export lines from a table, or from CSV files supplied instead of it."""
    location = locate_table(spark, data, table)
    return (
        read_lines(spark, location)
        if is_csv(location)
        else read_table(spark, data, table)
    )


def read_enriched_transactions(spark: SparkSession, data: Inputs) -> DataFrame:
    """Read all transactions, left joined to their device identities."""
    return with_identity(
        read_table(spark, data, "card_transactions"),
        read_table(spark, data, "device_identities"),
    )


def read_labelled_transactions(
    spark: SparkSession, data: Inputs, features: Sequence[str] | None = None
) -> DataFrame:
    """Read enriched transactions labelled 0 or 1. If `features` is given, select only those plus key, time and label."""
    labelled_df = read_table(spark, data, "card_transactions").filter(has_valid_label())
    enriched_df = with_identity(
        labelled_df, read_table(spark, data, "device_identities")
    )
    if features is None:
        return enriched_df
    require_columns(enriched_df.columns, features, "the joined table")
    return enriched_df.select(*dict.fromkeys([*TIME_ORDER, "is_fraud", *features]))


def read_valid_scores(spark: SparkSession, data: Inputs) -> DataFrame:
    """Read the production model's scores, excluding failed calls and rows without a valid label."""
    return read_table(spark, data, "served_scores").filter(has_valid_label_and_score())


def read_numbered_scores(
    spark: SparkSession, data: Inputs, features: Sequence[str] = ()
) -> Numbered:
    """Read valid scores and assign row numbers in time order within each stream."""
    return number_stream_rows(read_table(spark, data, "served_scores"), features)


def read_scores_with_shadow(spark: SparkSession, data: Inputs) -> DataFrame:
    return with_shadow_scores(
        read_table(spark, data, "served_scores"),
        read_table(spark, data, "shadow_scores"),
    )


def read_numbered_scores_with_shadow(spark: SparkSession, data: Inputs) -> Numbered:
    """Read the rows also scored by every challenger, numbered per stream. The join is staged so it runs once."""
    return number_stream_rows(
        stage(
            read_scores_with_shadow(spark, data).drop("logged_at", *MONITORED_FEATURES)
        ),
        CANDIDATE_MODELS,
    )


def read_current_baselines(spark: SparkSession, data: Inputs) -> DataFrame:
    """Read the current `baseline_pr_auc` of each stream that has one, staged so that joins have size statistics."""
    return stage(
        get_current_baselines(
            parse_documents(read_table(spark, data, "baseline_files"))
        ).drop("baseline_id")
    )
