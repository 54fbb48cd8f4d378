import random
from itertools import combinations

import numpy as np
import pytest

from modelwarden.llm import near_dedup, sketches
from modelwarden.llm.components import connected_components
from modelwarden.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from modelwarden.llm.text import splitmix64
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text, sorted_rows, table, split_words


def reference_near_dedup(rows, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= threshold_pct * len(shingles[left] | shingles[right]):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id, _ in rows
    ]


def make_edge_case_corpus():
    rng = random.Random(0)
    sequential_words = [f"w{i}" for i in range(400)]

    def mutate(text, n_words):
        words = text.split()
        for i in rng.sample(range(len(words)), n_words):
            words[i] = f"new{rng.random()}"
        return " ".join(words)

    texts = [mutate(make_text(150, 1), rng.randint(0, 3)) for _ in range(90)]
    texts += [mutate(make_text(150, 2), 2) for _ in range(40)]
    texts += [" ".join(sequential_words[i : i + 100]) for i in range(0, 300, 6)]
    texts += [
        f"{make_text(100, 3)} {make_text(rng.randint(5, 40), 100 + seed % 50)}"
        for seed in range(60)
    ]
    texts += [make_text(n_words, 4) for n_words in (24, 21)] + [
        make_text(n_words, 5) for n_words in (104, 88)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a B c",
        "A\tb\nc ",
        make_text(60_000, 6),
        mutate(make_text(60_000, 6), 100),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, -20), (-20, texts[0])]


@pytest.mark.parametrize("documents_per_block", [128, 5])
def test_matches_all_pairs_reference(spark, monkeypatch, documents_per_block):
    monkeypatch.setattr(
        near_dedup, "BLOCK_SHINGLES", documents_per_block * near_dedup.LEAST_WEIGHT
    )
    rows = make_edge_case_corpus()
    groups_df = find_duplicate_groups(
        table(spark, rows, clashing="node root digest kept"), SimilarityConfig(0.85)
    )
    assert sorted_rows(groups_df) == sorted_rows(reference_near_dedup(rows, 85))


def test_keeps_one_row_per_duplicate_group(spark):
    text = make_text(100, 0)
    expected = [(1, text + " more"), (4, None), (5, ""), (None, text), (None, None)]
    documents_df = table(
        spark, [*expected, expected[0], (2, text), (3, text)], clashing="document kept"
    )
    assert sorted_rows(drop_near_duplicates(documents_df)) == sorted_rows(
        (*row, "extra", "extra") for row in expected
    )


def test_empty_table(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [3, 30, 3_000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    elements = splitmix64(np.arange(200 * size)).reshape(200, size)
    subsets = elements[:, size // 3 :], elements[:, : -size // 3]
    left_sketches, right_sketches = (
        sketches.compute_fast_sketches(list(subset), 180) for subset in subsets
    )
    estimates = (left_sketches == right_sketches).mean(axis=1)
    assert (left_sketches >> 48).max() < 2 * 180
    assert estimates.mean() == pytest.approx(
        1 / 3, abs=0.01
    ) and estimates.std() < 1.15 * np.sqrt(2 / 9 / 180)


def test_union_sketch_equals_elementwise_minimum():
    left = splitmix64(np.arange(1))
    right = splitmix64(np.arange(5, 900))
    left_sketch, right_sketch, union_sketch = sketches.compute_fast_sketches(
        [left, right, np.concatenate([left, right])], 64
    )
    assert (np.minimum(left_sketch, right_sketch) == union_sketch).all()


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in range(100, 1_000)),
        (7_000, 7_000),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 1_000), 5_000], 100
    )
