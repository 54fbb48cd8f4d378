import random

import numpy as np
import pytest

from modelwarden.llm import gru, toxicity, toxicity_network
from modelwarden.llm.toxicity_network import Network, Reading
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text, table

# Synthetic insult stems. Each use gets a random suffix, so the model must rely on character-level features.
STEMS = ["grubwit", "snarfle"]


def make_toxic_text(text: str, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(3):
        words.insert(
            rng.randint(0, len(words)), rng.choice(STEMS) + str(rng.getrandbits(20))
        )
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_classifies_held_out_texts_and_scores_edge_case_rows(spark):
    texts = [make_text(20 + i % 90, i) for i in range(800)]
    rows = [
        (i, make_toxic_text(text, i) if i % 4 == 0 else text)
        for i, text in enumerate(texts)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 900),
        (None, "no id"),
        rows[0],
        (998, make_text(30_000, 1)),
    ]
    rows += [
        (999, f"{make_text(30_000, 1)} {make_toxic_text(make_text(9, 2), 2).upper()}")
    ]
    documents_df = table(spark, rows, clashing="toxic score draw")
    labels = [(i, int(i % 4 == 0)) for i in range(600)] + [
        (None, 1),
        (1, None),
        (2, -1),
        (0, 0),
        (900, 0),
    ]
    model = toxicity.fit(documents_df, make_labels_df(spark, labels))

    scored = toxicity.scores(documents_df, model).collect()
    flagged = {doc_id for doc_id, score in scored if score >= 0.5}
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    assert (
        len(flagged ^ {*range(0, 800, 4), 999}) <= 4
        and 999 in flagged
        and not flagged & {900, 901, 902, 998}
    )
    clean_df = toxicity.drop_toxic(documents_df, model)
    assert clean_df.columns == documents_df.columns and clean_df.count() == sum(
        score < 0.5 for _, score in scored
    )


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        toxicity,
        "train",
        lambda clean, toxic, _: sample_sizes.extend([len(clean), len(toxic)]),
    )
    documents_df = table(spark, [(i, "x" * (100 if i % 2 else 1)) for i in range(100)])
    toxicity.fit(
        documents_df,
        make_labels_df(spark, [(i, i % 2) for i in range(100)]),
        sample_texts=20,
        sample_bytes=450,
    )
    assert sample_sizes == [20, 5]


def test_model_fit_without_labels_drops_no_rows(spark):
    model = toxicity.fit(table(spark, []), make_labels_df(spark, []))
    assert toxicity.scores(table(spark, []), model).isEmpty()
    assert toxicity.drop_toxic(
        table(spark, enumerate(EDGE_CASE_TEXTS)), model
    ).count() == len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize("words", [1, 32, 33, 56, 57, 1_000])
def test_windows_overlap_and_cover_every_word(words):
    windows = Reading.of([b"", " ".join(map(str, range(words))).encode()]).words.T[1:]
    assert set(windows.ravel()) - {-1} == set(range(words))
    assert all(
        current[0] <= previous[-8] for previous, current in zip(windows, windows[1:])
    )


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(toxicity_network, "WINDOWS_AT_ONCE", 3)
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(toxicity_network.INPUT_SIZE, 3, rng)
    weights = {
        name: rng.normal(0, 0.5, value.shape) for name, value in initial_weights.items()
    }
    network = Network(
        rng.normal(
            0, 0.2, (2**toxicity_network.TABLE_BITS, toxicity_network.INPUT_SIZE)
        ),
        weights,
    )
    texts = [make_text(n_words, n_words).encode() for n_words in (70, 5, 0)]
    labels = np.array([1, 0, 1])

    def numerical_gradient(values, index):
        losses = []
        for delta in (1e-6, -2e-6, 1e-6):
            values[index] += delta
            logits = network.logits(texts)
            losses.append(np.mean(np.logaddexp(0, logits) - labels * logits))
        return (losses[0] - losses[1]) / 2e-6

    weight_grads, embedding_rows, embedding_grads = network.gradients(texts, labels)
    for name, values in weights.items():
        for index in list(np.ndindex(values.shape))[::7]:
            assert weight_grads[name][index] == pytest.approx(
                numerical_gradient(values, index), abs=1e-7
            )
    for i in range(0, len(embedding_rows), 40):
        assert embedding_grads[i, 1] == pytest.approx(
            numerical_gradient(network.table, (embedding_rows[i], 1)), abs=1e-7
        )
