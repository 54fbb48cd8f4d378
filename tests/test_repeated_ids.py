"""Test that only transactions with duplicate IDs are grouped or sorted."""

from modelwarden.plans import ingest, scoring
from modelwarden.sources.keyed_table import KeyedTable
from tests import samples
from tests.support import write_inputs

ROWS = [
    {"transaction_id": key, "stream_id": 1, "transaction_dt": 5}
    for key in (1, 2, 2, 3, None, None)
]


def test_scoring_groups_only_duplicate_ids(spark, tmp_path, monkeypatch):
    grouped_dfs = []
    deduplicate = scoring.collapse_copies
    monkeypatch.setattr(
        scoring,
        "collapse_copies",
        lambda df, columns: grouped_dfs.append(df) or deduplicate(df, columns),
    )
    input_dir = write_inputs(
        tmp_path, card_transactions=ROWS, stored_models=samples.MODELS
    )
    scores = scoring.score_with_tree_models(spark, input_dir).collect()
    assert {row.transaction_id for row in scores} == {1, 2, 3, None} and len(
        scores
    ) == len({row[:2] for row in scores})
    assert {row.transaction_id for row in grouped_dfs[0].collect()} == {2, None}


def test_upsert_copies_unchanged_rows_without_sort_or_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    original_replace = KeyedTable.replace
    monkeypatch.setattr(
        KeyedTable,
        "replace",
        lambda table, df: df.explain() or original_replace(table, df),
    )
    merged_rows = ingest.upsert_transactions(
        spark, write_inputs(tmp_path, card_transactions=ROWS)
    ).collect()
    assert sorted(str(row.transaction_id) for row in merged_rows) == [
        "1",
        "2",
        "3",
        "None",
    ]
    _, anti_join_plan = capsys.readouterr().out.split("LeftAnti", 1)
    assert "Sort" not in anti_join_plan and "hashpartitioning" not in anti_join_plan
