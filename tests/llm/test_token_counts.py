import os
import random
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from modelwarden.llm.token_counts import EDITS_SCHEMA, apply_edits, count_tokens
from modelwarden.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text, sorted_rows, table

# Fragments that exercise special cases in the tokenizer's split pattern.
FRAGMENTS = [
    *" \n\t  \x85\x1c",
    "  ",
    "'",
    "'ll",
    "s",
    "the",
    "é",
    "à",
    "42",
    ".",
    "😀",
]


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join)
        | st.text(),
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(encoder, tokenizer, texts):
    ids, bounds = encoder.encode([text.encode() for text in texts])
    assert [ids[a:b].tolist() for a, b in pairwise(bounds)] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_encoder_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        Encoder(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())


def test_counts_update_across_two_persisted_revisions(spark, tokenizer, tmp_path):
    rng = random.Random(0)

    def random_text(size):
        return "".join(rng.choices(FRAGMENTS, k=size))

    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_text(40 * i) for i in range(30)),
                *(make_text(300, i) for i in range(30)),
            ]
        )
    )
    counts_df = count_tokens(
        table(spark, texts.items(), clashing="tree edits n_tokens")
    )
    for revision in range(2):
        previous_texts, edits = dict(texts), {doc_id: [] for doc_id in texts}
        for doc_id in list(texts) * 12:
            text, n_removed = texts[doc_id] or "", rng.choice(
                [0, 0, 1, 3, 200, 5_000 * (doc_id % 9 == 0)]
            )
            start = rng.randint(0, len(text))
            inserted = random_text(rng.choice([0, 1, 4, 400]))
            edits[doc_id].append((start, n_removed, inserted))
            texts[doc_id] = text[:start] + inserted + text[start + n_removed :]
        with_edits_df = counts_df.join(
            spark.createDataFrame(
                list(edits.items()), f"doc_id long, edits {EDITS_SCHEMA}"
            ),
            "doc_id",
        )
        apply_edits(with_edits_df).write.parquet(f"{tmp_path}/{revision}")
        counts_df = spark.read.parquet(f"{tmp_path}/{revision}")
        assert sorted_rows(
            counts_df.select("doc_id", "text", "n_tokens", "n_tokens_before")
        ) == sorted_rows(
            (
                doc_id,
                text,
                len(tokenizer.encode(text)),
                len(tokenizer.encode(previous_texts[doc_id] or "")),
            )
            for doc_id, text in texts.items()
        )


def test_small_edit_to_long_text_reencodes_few_characters(spark, tokenizer):
    text = make_text(100_000, 1)
    edit = expr("array(struct(300000L, 2L, 'x y'))").cast(EDITS_SCHEMA)
    row = apply_edits(
        count_tokens(table(spark, [(1, text)])).withColumn("edits", edit)
    ).first()
    assert (
        row.n_tokens == len(tokenizer.encode(text[:300_000] + "x y" + text[300_002:]))
        and row.reencoded_chars < 300
    )


def test_null_and_out_of_range_edits_duplicate_rows_and_empty_table(spark):
    edits = [None, (None, None, "a"), (99, 99, "z"), (-4, -4, None), (1, 1, None)]
    rows = [
        (None, "bcd", None, edits),
        (None, "bcd", None, edits),
        (2, None, None, None),
    ]
    edited_df = apply_edits(
        spark.createDataFrame(
            rows, f"doc_id long, text string, tree binary, edits {EDITS_SCHEMA}"
        )
    )
    assert sorted(row.text for row in edited_df.collect()) == ["", "acdz", "acdz"]
    assert count_tokens(table(spark, [])).isEmpty()
