import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from modelwarden.llm.phrase_fingerprints import (
    fingerprint,
    estimate_jaccard,
    extract_lz78_phrases,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text, table


def reference_parse_phrases(text: bytes) -> set[bytes]:
    phrases, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in phrases:
            phrases.add(text[start:end])
            start = end
    return phrases


def compute_similarities(spark, pairs):
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "at int, one string, other string"
    )
    return [
        row[1]
        for row in sorted(
            pairs_df.select(
                "at", estimate_jaccard(fingerprint("one"), fingerprint("other"))
            ).collect()
        )
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=200).map(bytes),
    st.binary(max_size=50),
)
def test_phrases_match_reference_lz78_parser(text, prefix):
    assert len(extract_lz78_phrases(text)) == len(reference_parse_phrases(text))
    assert len(extract_lz78_phrases(text) & extract_lz78_phrases(prefix + text)) == len(
        reference_parse_phrases(text) & reference_parse_phrases(prefix + text)
    )


def test_estimates_jaccard_similarity_of_phrase_sets(spark):
    pairs = [
        (
            make_text(600, seed),
            make_text(50 * seed, seed) + make_text(600 - 50 * seed, 99),
        )
        for seed in range(13)
    ]
    pairs.append(
        (make_text(20_000, 1), make_text(20_000, 1) + make_text(200_000, 2).upper())
    )
    for (left, right), estimate in zip(pairs, compute_similarities(spark, pairs)):
        left = reference_parse_phrases(left.encode())
        right = reference_parse_phrases(right.encode())
        assert estimate == pytest.approx(
            len(left & right) / len(left | right), abs=0.15
        )


def test_edge_case_texts(spark):
    pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, ""),
        (None, "a"),
        ("b", "a"),
    ]
    assert compute_similarities(spark, pairs) == [1] * len(EDGE_CASE_TEXTS) + [1, 0, 0]


def test_null_fingerprints_duplicate_rows_and_empty_table(spark):
    documents_df = table(
        spark, [(None, "same"), (None, "same")], clashing="fingerprint"
    )
    [first, second] = documents_df.select(
        fingerprint("text"), estimate_jaccard(fingerprint("text"), expr("binary(null)"))
    ).collect()
    assert first == second and first[1] is None
    assert table(spark, []).select(fingerprint("text")).isEmpty()
