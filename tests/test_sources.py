"""Tests for input readers, table storage, and job outputs."""

import json
from pathlib import Path

import pytest
from pyarrow import csv

from modelwarden import Settings, Source, cli
from modelwarden.operators.exports import parse_lines
from modelwarden.plans import (
    batch_table,
    features,
    ingest,
    ingest_sql,
    monitoring,
    profiles,
    profiles_sql,
    scoring,
)
from modelwarden.plans.scoring_sql import TREE_MODEL_SCORES
from modelwarden.sources import keyed_table, model_store
from modelwarden.sources.baselines import parse_documents, read_document
from modelwarden.sources.schemas import IDENTITY_SCHEMA, TRANSACTION_SCHEMA
from modelwarden.sources.tables import MissingInput, read_table
from modelwarden.sources.workspace import scratch_scope, stage
from tests.samples import make_baseline_json, make_export_lines
from tests.support import to_arrow_table, assert_same_rows, connect_duckdb, to_records


def test_csv_input_matches_parquet(spark, awkward, awkward_rows, tmp_path):
    for table in ("card_transactions", "device_identities"):
        csv.write_csv(
            to_arrow_table(table, awkward_rows[table]), tmp_path / f"{table}.csv"
        )
    assert_same_rows(
        profiles.numeric_medians(spark, tmp_path),
        connect_duckdb(awkward).sql(profiles_sql.FEATURE_MEDIANS),
    )


def test_ingest_from_raw_exports_matches_lines_table(
    spark, awkward, awkward_rows, tmp_path
):
    for line in awkward_rows["transaction_lines"]:
        with open(tmp_path / line["file_name"], "a", encoding="utf-8") as export_file:
            export_file.write(line["line_text"] + "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        result = ingest.ingest_transaction_csv(
            spark, {"transaction_lines": f"{tmp_path}/*.csv"}
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        result, connect_duckdb(awkward).sql(ingest_sql.TYPED_TRANSACTION_LINES)
    )


def test_invalid_inputs_raise_descriptive_errors(spark, awkward, tmp_path):
    (tmp_path / "shadow_scores.csv").write_text("transaction_id,random_forest\n1,0.5\n")
    with pytest.raises(
        MissingInput,
        match="shadow_scores lacks .* gradient_boosting, logistic_regression",
    ):
        read_table(spark, tmp_path, "shadow_scores")
    with pytest.raises(MissingInput, match="holds no card_transactions"):
        ingest.validate_inputs(spark, tmp_path)
    with pytest.raises(MissingInput, match="no model version 3"):
        monitoring.evaluate_baseline_job(spark, awkward, model_version=3)
    with pytest.raises(ValueError, match="train_ratio must lie between"):
        Settings(train_ratio=70)
    (tmp_path / "baseline_files.csv").write_text(
        "baseline_id,stream_id,json_text\n1,one,\n"
    )
    with pytest.raises(Exception, match='stream_id holds "one", which is no bigint'):
        read_table(spark, tmp_path, "baseline_files").collect()


def test_sources_support_custom_schemas(spark, tmp_path):
    (tmp_path / "payments.csv").write_text(
        "Key,Label,Clock,kind,size\n1,0,5,b,1\n2,1,6,a,\n3,0,7,,4\n4,0,8,B,NA\n"
    )
    (tmp_path / "devices.csv").write_text("Key,size\n1,10\n")
    column_mapping = {
        "Key": "transaction_id",
        "Label": "is_fraud",
        "Clock": "transaction_dt",
    }
    data = {
        "card_transactions": Source(f"{tmp_path}/payments.csv", column_mapping),
        "device_identities": Source(f"{tmp_path}/devices.csv", column_mapping),
    }
    features.prepare_features_job(spark, data, tmp_path)
    prepared_df = (
        spark.read.parquet(f"{tmp_path}/prepared")
        .sort("transaction_id")
        .select("kind", "size_x", "size_y")
    )
    assert prepared_df.collect() == [(3, 1, 10), (2, 2.5, 10), (1, 4, 10), (0, 2.5, 10)]


def test_parse_lines_assigns_status_per_error_type(spark):
    # These lines are synthetic, and most are intentionally malformed.
    expected_statuses = {
        '1,"a,""b""", x ,NA,"null",-1.5e3,"2",,N/A,NaN': "ok",
        "": "blank",
        '1,a"b,,,,,,,,': "bad_shape",
        "1,,,,,,,,": "bad_shape",
        "1,,,,,1e999,,,,": "bad_number",
        "9223372036854775808,,,,,,,,,": "bad_number",
        ",,,,, 1,,,,": "bad_number",
        '"",,,,,,,,,': "missing_key",
    }
    lines_df = spark.createDataFrame(
        to_arrow_table(
            "identity_lines",
            make_export_lines({"a.csv": ["header", *expected_statuses]}),
        )
    )
    parsed = parse_lines(lines_df, IDENTITY_SCHEMA).sort("line_no").collect()
    assert [line["status"] for line in parsed] == list(expected_statuses.values())
    assert [parsed[0][name] for name in IDENTITY_SCHEMA] == [
        1,
        'a,"b"',
        " x ",
        None,
        None,
        -1500,
        2,
        None,
        None,
        None,
    ]


def test_baseline_requires_single_json_object_with_valid_pr_auc(spark):
    # These documents are synthetic, and most are intentionally malformed.
    valid_docs = [
        ' {"pr_auc": 1, "f1": NaN, "x": [{}]}\n',
        '{"pr_auc": 1e0, "confusion_matrix": [[1, null], [3, 4]]}',
    ]
    invalid_docs = [
        None,
        "",
        "null",
        '{"pr_auc": "0.5"}',
        '{"PR_AUC": 0.5}',
        '{"pr_auc": NaN}',
        '{"pr_auc": true}',
    ]
    invalid_docs += [
        '{"pr_auc": 0.5',
        '{"pr_auc": 0.5} x',
        '{"pr_auc": 0.5}]',
        '{"pr_auc": 0.5},{}',
        "{'pr_auc': 0.5}",
    ]
    invalid_docs += [
        '[{"pr_auc": 0.5}]',
        '{"pr_auc": 0.5,}',
        '{"pr_auc": -0.1}',
        '{"pr_auc": [0.5]}',
    ]
    docs_df = spark.createDataFrame(
        list(enumerate(valid_docs + invalid_docs)), "number int, json_text string"
    )
    parsed = [row[1:] for row in parse_documents(docs_df).sort("number").collect()]
    assert parsed == [(True, 1.0, *[None] * 7)] * len(valid_docs) + [
        (False, *[None] * 8)
    ] * len(invalid_docs)


def test_baseline_document_round_trips_and_configures_monitor(spark, awkward, tmp_path):
    baseline_path = tmp_path / "baseline.json"
    baseline_path.write_text("from an earlier run")
    [result] = to_records(
        monitoring.evaluate_baseline_job(spark, awkward, tmp_path).drop(
            "model_version", "holdout_rows"
        )
    )
    assert read_document(spark, str(baseline_path)) == result
    assert (
        sum(json.loads(baseline_path.read_text())["confusion_matrix"], [])
        == list(result.values())[4:]
    )

    (tmp_path / "strict.json").write_text(make_baseline_json(0.99))
    batches_df = monitoring.rolling_monitor_job(
        spark, awkward, tmp_path, baseline_document=f"{tmp_path}/strict.json"
    )
    assert batches_df.select("baseline_pr_auc").distinct().collect() == [(0.99,)]
    trigger_count = batches_df.filter("retrain_trigger").count()
    assert (
        to_records(tmp_path / "summary")[0]["trigger_count"]
        == len(to_records(tmp_path / "triggers"))
        == trigger_count
        > 0
    )
    assert len(to_records(tmp_path / "monitored_features")) == 7


def test_export_ingest_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        statuses = [
            line["status"]
            for line in to_records(
                ingest.ingest_transaction_csv(spark, awkward, tmp_path)
            )
        ]
    accepted = to_records(tmp_path / "transactions")
    rejected = to_records(tmp_path / "quarantine")
    assert (len(accepted), len(accepted) + len(rejected)) == (
        statuses.count("ok"),
        len(statuses),
    )
    assert set(TRANSACTION_SCHEMA) < set(accepted[0]) and all(
        line["line_text"] is not None for line in rejected
    )
    assert [
        header["file_name"] for header in to_records(tmp_path / "unexpected_headers")
    ] == ["a.csv"]


def test_transaction_upsert_is_idempotent(spark, awkward, tmp_path):
    merged_count = ingest.upsert_transactions(spark, awkward, tmp_path).count()
    [snapshot] = (tmp_path / "transactions").iterdir()
    ingest.upsert_transactions(
        spark, {"*": awkward, "card_transactions": str(snapshot)}, tmp_path
    )
    after_df = ingest.get_merged_transactions_table(spark, tmp_path).read()
    before_df = spark.read.parquet(str(snapshot))
    assert (
        after_df.columns == list(TRANSACTION_SCHEMA)
        and after_df.count() == merged_count
        and after_df.exceptAll(before_df).isEmpty()
    )


def test_rerunning_both_batch_metrics_loads_writes_no_rows(spark, awkward, tmp_path):
    first_run = to_records(
        batch_table.update_batch_metrics_table(spark, awkward, tmp_path)
    )
    assert_same_rows(
        batch_table.update_batch_metrics_table(spark, awkward, tmp_path), first_run
    )
    _, *change_counts = (
        len(to_records(version))
        for version in sorted((tmp_path / "batch_metrics").iterdir())
    )
    assert change_counts == [
        sum(batch["outcome"] != "kept" for batch in first_run),
        0,
        0,
    ]


def test_keyed_table_ignores_uncommitted_and_replayed_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MOST_CHANGE_SETS", 1)
    table = keyed_table.KeyedTable(
        spark, str(tmp_path), "key int, value string", ["key"]
    )

    def make_df(values: str):
        return spark.sql(f"values {values} as rows(key, value)")

    table.upsert(make_df("(1, 'a'), (2, 'a')"), 0)
    table.upsert(make_df("(2, 'b'), (3, 'b')"), 1)
    table.upsert(make_df("(2, 'repeated')"), 1)
    make_df("(1, 'unfinished')").write.parquet(f"{tmp_path}/000000000002-snapshot")
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b"), (3, "b")]
    table.upsert(make_df("(3, 'c')"))
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b"), (3, "c")]
    assert_same_rows(tmp_path / "000000000002-snapshot", table.read())


def test_small_upserts_are_compacted_without_rewriting_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MOST_CHANGE_SETS", 2)
    table = keyed_table.KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    table.replace(spark.range(100_000).selectExpr("id", "0 as value"))
    for value in range(1, 7):
        table.upsert(
            spark.range(value, value + 2).selectExpr("id", f"{value} as value")
        )
    assert dict(table.read().filter("value > 0").collect()) == {
        key: min(key, 6) for key in range(1, 8)
    }
    assert (
        table.read().count() == 100_000 and len(list(tmp_path.glob("*snapshot"))) == 1
    )


def test_long_model_history_is_scored_in_groups(spark, awkward, monkeypatch):
    monkeypatch.setattr(model_store, "GROUP_NODES", 10)
    model_groups = model_store.ModelStore.among(spark, awkward).load_in_turns()
    assert [[model.version for model in group] for group in model_groups] == [
        [1, 2],
        [4, 7],
    ]
    assert_same_rows(
        scoring.score_with_tree_models(spark, awkward),
        connect_duckdb(awkward).sql(TREE_MODEL_SCORES),
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = stage(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(
            stage(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scoped_file.exists() and outer_df.count() == 3


def test_cli_forwards_paths_settings_and_options(spark, awkward, tmp_path):
    table_arg = f"card_transactions={awkward}/card_transactions.parquet"
    cli.main(
        [
            "stratified_folds",
            "--table",
            table_arg,
            "--output",
            str(tmp_path),
            "--folds",
            "2",
            "--train-ratio",
            "0.01",
        ]
    )
    result = to_records(tmp_path / "result")
    assert {row["fold_no"] for row in result} == {0, 1} and 100 < len(result) < 200


def test_cli_lists_jobs_and_reports_missing_input(spark, tmp_path, capsys):
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOB_REGISTRY)
    with pytest.raises(SystemExit):
        cli.main(["missing_profile", "--data", str(tmp_path)])
    assert "holds no card_transactions" in capsys.readouterr().err
