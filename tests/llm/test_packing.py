import math
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from modelwarden.llm import packing, packing_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text, sorted_rows, table


def test_chunks_round_trip_and_pack_contiguously(spark, tokenizer):
    texts = [make_text(seed * 7 % 400, seed) for seed in range(150)] + EDGE_CASE_TEXTS
    texts += [
        make_text(30_000, 0),
        " a" * 1_023,
        " a" * 1_024,
        " a" * 2_047,
        "<|endoftext|>",
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(7, texts[7])] * 40]
    packed_df = packing.pack_chunks(
        packing.tokenize_and_chunk(table(spark, rows, clashing="piece length ids"))
    )

    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        bounds = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        expected += [
            (doc_id, i, a, b - a, ids[a:b].tobytes())
            for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
        ]
    chunks = packed_df.collect()
    assert sorted_rows(chunk[:5] for chunk in chunks) == sorted_rows(expected)

    sequences = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset * 4 == len(sequences[chunk.sequence_id])
            and chunk.offset + chunk.length <= 1024
        )
        sequences[chunk.sequence_id] += chunk.ids
    assert len(sequences) <= math.ceil(
        1.01 * sum(chunk.length for chunk in chunks) / 1024
    )
    assert (
        dict(packing.build_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )


def test_invalid_lengths_and_column_name_collisions(spark):
    chunks_df = spark.sql(
        "values (6), (4), (null), (0), (11) as pieces(length)"
    ).selectExpr("*", "'x' offset", "'y' part")
    actual = sorted_rows(
        packing.pack_chunks(chunks_df, capacity=10).select(
            "length", "part", "sequence_id", "offset"
        )
    )
    unassigned_rows = [(length, "y", None, None) for length in (None, 0, 11)]
    assert actual == sorted_rows([(6, "y", 0, 0), (4, "y", 0, 6), *unassigned_rows])


def test_texts_are_tokenized_once(spark, capsys):
    packing.tokenize_and_chunk(table(spark, [(1, "a")])).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_table(spark):
    assert packing.pack_chunks(packing.tokenize_and_chunk(table(spark, []))).isEmpty()


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 5) | st.integers(1, 10**10)),
    st.integers(1, 40),
)
def test_plan_assigns_every_item_exactly_once(counts, n_groups):
    assigned_counts = Counter()
    for run in packing_plan.plan_packing(counts, 64, n_groups, 1 / 8):
        assert 0 < sum(run.lengths) <= 64 and run.bins > 0
        for length in run.lengths:
            assigned_counts[length] += run.bins
    assert assigned_counts == counts


def test_linear_groups_have_equal_cardinality_and_round_sizes_up():
    sizes, demand = packing_plan.compute_linear_groups(
        np.array([0, 9, 0, 1, 2, 1, 2, 0, 3, 0]), least_large=3, groups=3
    )
    assert sizes.tolist() == [8, 6, 4] and demand.tolist() == [3, 3, 3]


def test_plan_is_near_optimal_on_best_fit_decreasing_worst_case():
    counts = {510: 6_000, 270: 6_000, 260: 6_000, 230: 12_000}
    greedy_plan = packing_plan.best_fit_decreasing(
        [], [counts.get(length, 0) for length in range(1_001)], 1_000
    )
    assert sum(run.bins for run in greedy_plan) == 11_000
    assert (
        sum(run.bins for run in packing_plan.plan_packing(counts, 1_000, 250, 1 / 16))
        <= 9_001
    )
