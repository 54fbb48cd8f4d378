"""Test every job that can be expressed in SQL against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from modelwarden.plans import (
    alarms,
    alarms_sql,
    batch_table,
    batch_table_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    profiles,
    profiles_sql,
    promotion,
    promotion_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    shifts,
    shifts_sql,
    splits,
    splits_sql,
)
from modelwarden.streaming import (
    live_monitoring,
    live_monitoring_sql,
    live_scoring,
    live_scoring_sql,
)
from tests.support import assert_same_rows, connect_duckdb

REFERENCE_QUERIES = {
    ingest.ingest_transaction_csv: ingest_sql.TYPED_TRANSACTION_LINES,
    ingest.ingest_identity_csv: ingest_sql.LATEST_IDENTITIES,
    ingest.infer_export_schema: ingest_sql.INFERRED_EXPORT_TYPES,
    ingest.upsert_transactions: ingest_sql.MERGED_TRANSACTIONS,
    ingest.enrich_with_identity: ingest_sql.ENRICHED_TRANSACTIONS,
    ingest.validate_inputs: ingest_sql.DATA_QUALITY_CHECKS,
    ingest.load_baseline_files: ingest_sql.BASELINE_DOCUMENTS,
    profiles.dataset_overview_job: profiles_sql.DATASET_OVERVIEW,
    profiles.missing_profile: profiles_sql.MISSING_VALUES,
    profiles.numeric_medians: profiles_sql.FEATURE_MEDIANS,
    profiles.daily_fraud_and_amount: profiles_sql.DAILY_FRAUD_AND_AMOUNTS,
    features.category_dictionary: features_sql.CATEGORY_CODES,
    features.prepare_features_job: features_sql.PREPROCESSED_ROWS,
    features.prepare_holdout_from_training: features_sql.PREPROCESSED_HOLDOUT,
    splits.temporal_split: splits_sql.TIME_SPLIT_ASSIGNMENTS,
    splits.split_profile: splits_sql.SPLIT_PROFILES,
    splits.balanced_class_weights: splits_sql.CLASS_WEIGHTS,
    scoring.score_with_current_model: scoring_sql.CURRENT_MODEL_SCORES,
    scoring.score_with_tree_models: scoring_sql.TREE_MODEL_SCORES,
    scoring.compare_stored_versions: scoring_sql.VERSION_COMPARISON,
    scoring.top_monitor_features: scoring_sql.TOP_FEATURES,
    monitoring.evaluate_baseline_job: monitoring_sql.HOLDOUT_BASELINE,
    monitoring.rolling_monitor_job: monitoring_sql.HOLDOUT_STREAKS,
    monitoring.drift_report_job: monitoring_sql.CHART_SERIES,
    quality.row_error_signals: quality_sql.ERROR_SIGNALS,
    quality.assign_stream_batches: quality_sql.BATCH_ASSIGNMENTS,
    quality.batch_quality_metrics: quality_sql.BATCH_METRICS,
    quality.stream_baseline_metrics: quality_sql.STREAM_BASELINES,
    quality.classification_threshold_sweep: quality_sql.OUTCOMES_BY_THRESHOLD,
    quality.segment_quality_metrics: quality_sql.SEGMENT_METRICS,
    quality.performance_drift_vs_baseline: quality_sql.DROPS_FROM_SAVED_BASELINES,
    quality.batch_size_sweep: quality_sql.NOISE_BY_BATCH_SIZE,
    batch_table.update_batch_metrics_table: batch_table_sql.BATCHES_AFTER_TWO_LOADS,
    shifts.batch_feature_shift: shifts_sql.FEATURE_SHIFTS,
    shifts.feature_drift_frequency: shifts_sql.SHIFT_FREQUENCIES,
    shifts.all_feature_drift_scan: shifts_sql.SHIFTS_OF_ALL_FEATURES,
    shifts.rolling_rule_triggers: shifts_sql.STREAKS,
    shifts.rolling_rule_sweep: shifts_sql.STREAK_TRIGGERS_BY_SETTING,
    alarms.adwin_cut_scan: alarms_sql.STRONGEST_ADWIN_CUTS,
    alarms.page_hinkley_first_alarm: alarms_sql.FIRST_LOSS_INCREASES,
    promotion.cross_validation_summary: promotion_sql.MODEL_COMPARISONS,
    promotion.select_champion: promotion_sql.CHAMPIONS,
    promotion.challenger_comparison: promotion_sql.CHALLENGER_METRICS,
    promotion.promotion_decisions: promotion_sql.PROMOTIONS,
    promotion.retrain_windows: promotion_sql.RETRAINING_WINDOWS,
    promotion.retrain_training_sets: promotion_sql.RETRAINING_ROWS,
    promotion.shadow_promotion_backtest: promotion_sql.ACTIVE_MODELS,
    live_scoring.live_transaction_ingest: live_scoring_sql.LATEST_TRANSACTIONS,
    live_scoring.live_enrich_and_score: live_scoring_sql.SCORES_OF_DISTINCT_TRANSACTIONS,
    live_monitoring.live_batch_metrics: live_monitoring_sql.ARRIVAL_BATCH_METRICS,
    live_monitoring.live_rolling_monitor: live_monitoring_sql.ARRIVAL_STREAKS,
    live_monitoring.live_daily_quality: live_monitoring_sql.DAILY_QUALITY,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_QUERIES, ids=lambda job: job.__name__
)


@cache
def module_results(spark, module: str, folder: str) -> dict:
    """Run a module's jobs concurrently, since query planning dominates run time on small tables."""
    with ThreadPoolExecutor(8) as pool:
        jobs = (job for job in REFERENCE_QUERIES if job.__module__ == module)
        return {
            job: pool.submit(lambda job: job(spark, folder).toArrow(), job)
            for job in jobs
        }


def assert_job_matches_sql(spark, job, folder: str) -> int:
    actual = module_results(spark, job.__module__, folder)[job].result()
    expected = connect_duckdb(folder).sql(REFERENCE_QUERIES[job]).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    return len(actual)


@parametrize_jobs
def test_job_matches_sql_on_provided_tables(spark, delivered, job):
    assert assert_job_matches_sql(spark, job, delivered) > 0


@parametrize_jobs
def test_job_matches_sql_on_empty_tables(spark, empty, job):
    assert_job_matches_sql(spark, job, empty)


@pytest.mark.parametrize(
    ("job", "event"),
    [
        (shifts.rolling_rule_triggers, "retrain_trigger"),
        (monitoring.rolling_monitor_job, "retrain_trigger"),
        (live_monitoring.live_rolling_monitor, "retrain_trigger"),
        (promotion.shadow_promotion_backtest, "promoted_model is not null"),
        (promotion.promotion_decisions, "promotion != 'retained'"),
        (promotion.retrain_windows, "can_retrain"),
        (batch_table.update_batch_metrics_table, "outcome = 'updated'"),
        (features.prepare_holdout_from_training, "unseen_count > 0"),
    ],
)
def test_edge_case_tables_cover_both_outcomes(awkward, job, event):
    outcomes = (
        connect_duckdb(awkward)
        .sql(f"select distinct {event} from ({REFERENCE_QUERIES[job]})")
        .fetchall()
    )
    assert sorted(outcomes) == [(False,), (True,)]
