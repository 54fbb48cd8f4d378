import random
from collections import defaultdict

from modelwarden.llm import line_dedup
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, make_text, sorted_rows, table

BANNER = "Subscribe to our newsletter"


def reference_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < 3
            or doc_id == max(doc_ids - {None})
        )

    return [
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(doc_id, line)
            ),
        )
        for doc_id, text in rows
    ]


def test_matches_reference_on_edge_cases_and_skewed_data(spark):
    rng = random.Random(0)
    shared_lines = [make_text(5, seed) for seed in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
    ]
    rows = [
        (
            i,
            "\n".join(
                [BANNER, *rng.choices(shared_lines, k=2), make_text(6, 1_000 + i)]
            ),
        )
        for i in range(300)
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 400)
    rows += [(-5, f"\t{BANNER.upper()} \r\n" * 3), (299, f"{BANNER}\n{BANNER}")]
    rows += [(None, BANNER), (None, shared_lines[0]), rows[0]]
    rows += [(-9, "\n".join(rng.choices([BANNER, "short", *shared_lines], k=20_000)))]
    result_df = line_dedup.drop_repeated_lines(
        table(spark, rows, clashing="keep document position kept_text")
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "keep",
        "document",
        "position",
        "kept_text",
    ]
    assert sorted_rows(result_df.select("doc_id", "text")) == sorted_rows(
        reference_line_dedup(rows)
    )


def test_keeps_line_repeated_in_only_two_documents(spark):
    assert line_dedup.build_keep_bitmaps(
        table(spark, [(doc_id, f"{BANNER}\n" * 500) for doc_id in (1, 2, 2)])
    ).isEmpty()


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    rows = [(1, "\n" * 129 + BANNER), (2, BANNER), (3, BANNER)]
    bitmaps_df = line_dedup.build_keep_bitmaps(table(spark, rows))
    assert dict(bitmaps_df.select("doc_id", "keep").collect()) == {
        1: {2: ~0b10},
        2: {0: ~0b1},
    }


def test_plan_uses_range_partitioning_and_no_python_udfs(spark, capsys):
    line_dedup.drop_repeated_lines(table(spark, [(1, BANNER)])).explain()
    plan = capsys.readouterr().out
    assert (
        "rangepartitioning(key_hash" in plan
        and "hashpartitioning(key_hash" not in plan
        and "Python" not in plan
    )


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(table(spark, [])).isEmpty()
