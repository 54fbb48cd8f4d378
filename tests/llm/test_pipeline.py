from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import array_contains, length, split

import corpus_pipeline
from modelwarden.llm import queries, queries_sql
from modelwarden.llm.__main__ import main
from modelwarden.sources.workspace import stage
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text, sorted_rows, table
from tests.llm.test_toxicity import make_toxic_text


def write_corpus(spark, data_dir, rows, labels, benchmark_items) -> str:
    documents_df = table(
        spark, rows, clashing="lang source document matches kept toxic length"
    )
    documents_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, enumerate(benchmark_items), "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    banner = make_text(12, -1)
    benchmark_item = make_text(40, 5_000)
    texts = {
        i: make_toxic_text(make_text(60, i), i) if i % 4 == 0 else make_text(60, i)
        for i in range(2, 400)
    }
    texts |= {i: f"{banner}\n{make_text(60, i)}" for i in (401, 402, 403)}
    texts |= {
        410: texts[3],
        411: f"{texts[5]} more",
        420: f"{make_text(30, 420)} {benchmark_item}",
    } | dict(enumerate(EDGE_CASE_TEXTS, 500))
    labels = [(i, int(i % 4 == 0)) for i in range(300)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*texts.items(), (7, texts[7]), (None, make_text(60, 999))],
        labels,
        [benchmark_item],
    )

    documents_df = queries.read(spark, data_dir, "documents")
    expected_dtypes = documents_df.dtypes
    remaining_ids = {*texts, None}
    for (_, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(range(0, 400, 4)), set(), {410, 411}, {420}]
    ):
        documents_df, remaining_ids = (
            stage(transform(spark, documents_df, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert (
            documents_df.dtypes == expected_dtypes
            and {row.doc_id for row in documents_df.collect()} == remaining_ids
        )
    rows = documents_df.collect()
    assert len(rows) == len(remaining_ids) and [
        row.doc_id for row in rows if banner in (row.text or "")
    ] == [403]
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](
            spark, documents_df, data_dir
        ).collect()
    } == remaining_ids


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.deduplicated_lines, queries_sql.LINE_DEDUP_SQL),
        (queries.near_duplicate_groups, queries_sql.NEAR_DEDUP_COMPONENTS_SQL),
    ],
    ids=["lines", "near copies"],
)
def test_queries_match_reference_sql(spark, delivered, query, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(str(Path(delivered, "documents.parquet"))).create_view(
            "documents"
        )
        assert sorted_rows(query(spark, delivered)) == sorted_rows(
            conn.sql(sql).fetchall()
        )


def test_cli_writes_query_result(spark, delivered, tmp_path):
    main(["licence_families", "--data", delivered, "--output", f"{tmp_path}/licences"])
    result_df = spark.read.parquet(f"{tmp_path}/licences").join(
        queries.read(spark, delivered, "documents"), "doc_id"
    )
    mit_df = result_df.filter(
        array_contains(split("text", "\n"), "Released under the MIT License.")
    )
    assert {row.family for row in mit_df.collect()} == {"mit"}
    assert result_df.filter(
        "family != 'unknown' and lower(text) not rlike 'licen|rights'"
    ).isEmpty()
