import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelwarden.llm import katz, katz_math, packets
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text, table, split_words

END, UNKNOWN = "\n", None


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.after[context[start:]][word] += 1
        self.rare = Counter(
            (len(context), count)
            for context, counts in self.after.items()
            for count in counts.values()
        )

    def events(self, text):
        tokens = [END] * (self.order - 1) + split_words(text) + [END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def discounted(self, context_length, count):
        n = [self.rare[context_length, r] for r in range(7)]
        if count > 5 or n[1] <= 6 * n[6]:
            return count
        discount = ((count + 1) * n[count + 1] / n[count] / count - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return count * discount if 0 < discount < 1 else count

    @cache
    def seen(self, context):
        counts = self.after[context]
        discounted_counts = {
            word: self.discounted(len(context), count) for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == dict(counts))
        probs = {word: count / total for word, count in discounted_counts.items()}
        return probs, (1 - sum(probs.values())) / (
            1 - sum(self.shortened(context, word) for word in probs)
        )

    def shortened(self, context, word):
        return (
            self.probability(context[1:], word)
            if context
            else word not in self.after[()]
        )

    def probability(self, context, word):
        probs, backoff = self.seen(context)
        return probs[word] if word in probs else backoff * self.shortened(context, word)

    def row(self, text):
        unigrams = self.after[()]
        ngrams = self.events(text)
        base_score = sum(math.log10(unigrams[word] + 1) for _, word in ngrams)
        base_score -= len(ngrams) * math.log10(unigrams.total() + len(unigrams) + 1)
        in_vocab_count = sum(word in unigrams for _, word in ngrams)
        return (
            len(ngrams),
            in_vocab_count,
            base_score,
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def assert_scores_agree(spark, model, reference_model, texts):
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    scored = katz.score(
        table(spark, rows, clashing="score sender packet"), model
    ).collect()
    assert len(scored) == len(rows)
    for doc_id, *metrics in scored:
        assert metrics == pytest.approx(
            reference_model.row(texts[doc_id or 0]), rel=1e-6
        )
    return {row.doc_id: row for row in scored}


def test_saved_trigram_model_matches_reference(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(katz, "BLOCK_BYTES", 20_000)
    train_texts = [
        make_text(60, seed).replace(" ka ", " of the ") for seed in range(300)
    ]
    train_texts += [
        *EDGE_CASE_TEXTS,
        *train_texts[:20],
        "of the " * 4_000,
        *["always just these words"] * 9,
    ]
    katz.fit(
        table(spark, enumerate(train_texts), clashing="sender words"), 3, str(tmp_path)
    )
    model = katz.KatzModel.load(spark, str(tmp_path))
    assert len(model.orders[2].routing.spread) > 1

    texts = [
        make_text(20_000, 999),
        "always just never words",
        "of the unheard of",
        *EDGE_CASE_TEXTS,
        *train_texts[-40:],
    ]
    scored = assert_scores_agree(
        spark, model, ReferenceKatzModel(train_texts, 3), texts
    )
    assert scored[0].score > scored[0].base_score


def test_four_gram_model_with_fewer_words_than_shards(spark):
    train_texts = ["a b a b", "a a", "b"]
    model = katz.fit(table(spark, enumerate(train_texts)), order=4)
    assert_scores_agree(
        spark,
        model,
        ReferenceKatzModel(train_texts, 4),
        ["a b a b a", "c", "b b b c a", ""],
    )


def test_reference_probabilities_sum_to_one():
    model = ReferenceKatzModel(
        [make_text(40, seed) for seed in range(100)] + ["ka lo mi"] * 9, 3
    )
    for context in [
        (END, END),
        ("ka", "lo"),
        ("lo", "mi"),
        ("never", "ka"),
        ("ka", "never"),
    ]:
        assert sum(
            model.probability(context, word) for word in [*model.after[()], UNKNOWN]
        ) == pytest.approx(1)


def test_empty_tables(spark):
    model = katz.fit(table(spark, []), order=2)
    assert katz.score(table(spark, []), model).isEmpty()
    assert tuple(katz.score(table(spark, [(1, "a b")]), model).first()) == (
        1,
        3,
        0,
        0,
        0,
    )


def test_discounted_mass_equals_singleton_count():
    count_of_counts = {1: 10_000, 2: 2_500, 3: 1_100, 4: 620, 5: 400, 6: 280}
    discounts = katz_math.good_turing_discounts(count_of_counts)
    assert sum(
        r * n_r * (1 - discounts[r]) for r, n_r in count_of_counts.items()
    ) == pytest.approx(count_of_counts[1])


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            *[st.sampled_from([0, 1, 300, 2**40, 2**63 - 1])] * 3,
            st.floats(width=32, allow_nan=False),
        )
    )
)
def test_packet_round_trip_and_row_sorting(rows):
    keys = [np.array([row[i] for row in rows], np.int64) for i in range(3)]
    values = np.array([row[3] for row in rows], np.float32)
    assert list(zip(*packets.unpack(packets.pack(keys, [values])))) == rows
    distinct_keys, order, group_starts = packets.sort_and_group_rows(keys)
    assert [rows[i][:3] for i in order] == sorted(row[:3] for row in rows)
    assert (
        list(zip(*distinct_keys))
        == [rows[i][:3] for i in order[group_starts]]
        == sorted({row[:3] for row in rows})
    )
