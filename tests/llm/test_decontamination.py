import random

import pyarrow as pa
import pytest

from modelwarden.llm import decontamination
from modelwarden.llm.decontamination import (
    Index,
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text, sorted_rows, table

BENCHMARK_ITEMS = [make_text(40, seed) for seed in range(4)]


def min_edit_distance(passage: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (passage_char != text_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


@pytest.mark.parametrize("hits_at_once", [2**21, 64])
def test_index_search_matches_full_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    config = MatchConfig(passage_chars=32, edit_share=1 / 8, least_chars=24, q=4)

    def random_string(size):
        return "".join(rng.choices("abc", k=size))

    def mutate(text):
        for _ in range(rng.randint(0, 7)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + random_string(rng.randint(0, 1))
                + text[pos + rng.randint(0, 1) :]
            )
        return (
            random_string(rng.choice([0, 20]))
            + text
            + random_string(rng.choice([0, 20]))
        )

    items = [random_string(size) for size in (24, 29, 32)] + ["a" * 32]
    texts = [mutate(rng.choice(items)) for _ in range(150)] + [
        items[2][:16],
        items[2][16:],
    ]
    results = Index.of(pa.table({"item_id": range(4), "text": items}), config).search(
        pa.array(texts), config
    )
    for text, matches in zip(texts, results):
        distances = {i: min_edit_distance(item, text) for i, item in enumerate(items)}
        expected = {
            i: distance
            for i, distance in distances.items()
            if distance <= len(items[i]) // 8
        }
        assert {match["item_id"]: match["edits"] for match in matches} == expected


@pytest.mark.parametrize("index_chars", [500_000, 400])
def test_detects_exact_partial_and_fuzzy_matches(spark, monkeypatch, index_chars):
    monkeypatch.setattr(decontamination, "INDEX_CHARS", index_chars)
    long_text = make_text(150_000, 50) + " -- "
    misspelt = "".join(
        "x" if i % 30 == 0 else char for i, char in enumerate(BENCHMARK_ITEMS[1])
    )
    contaminated_texts = [
        long_text + BENCHMARK_ITEMS[0],
        misspelt,
        BENCHMARK_ITEMS[2].upper().replace(" ", "!!\n "),
        "😀 " + BENCHMARK_ITEMS[3][50:130],
    ]
    clean_rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_text(500, 60),
                BENCHMARK_ITEMS[0][:40],
                "too short",
            ],
            10,
        ),
        (None, "no id"),
        (10, None),
    ]
    documents_df = table(
        spark,
        [*enumerate(contaminated_texts), *clean_rows],
        clashing="matches document",
    )
    benchmark_df = table(
        spark,
        [
            *enumerate([*BENCHMARK_ITEMS, None, "", "too short"]),
            (0, BENCHMARK_ITEMS[0]),
            (None, "?" * 99),
        ],
        "item_id",
    )

    matches_by_doc = {
        row.doc_id: row.matches
        for row in find_contamination(documents_df, benchmark_df)
        .filter("contaminated")
        .collect()
    }
    assert {
        doc_id: [match.item_id for match in matches_by_doc[doc_id]]
        for doc_id in matches_by_doc
    } == {i: [i] for i in range(4)}
    assert (
        contaminated_texts[0][matches_by_doc[0][0].start : matches_by_doc[0][0].end]
        == BENCHMARK_ITEMS[0]
    )
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert sorted_rows(clean_df) == sorted_rows(
        (*row, "extra", "extra") for row in clean_rows
    )


def test_empty_tables(spark):
    assert find_contamination(
        table(spark, []), table(spark, enumerate(BENCHMARK_ITEMS), "item_id")
    ).isEmpty()
    assert drop_contaminated(
        table(spark, enumerate(BENCHMARK_ITEMS)), table(spark, [], "item_id")
    ).count() == len(BENCHMARK_ITEMS)


def test_match_config_rejects_non_positive_qgram_bound():
    with pytest.raises(ValueError):
        MatchConfig(q=16)
