"""Paragraph-level licence classification: multinomial logistic regression on word n-grams, plus template matching."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

from modelwarden.llm.text import (
    WHITESPACE_PUNCTUATION_TRANSLATION,
    Words,
    sizes_to_offsets,
    splitmix64,
    sizes_to_run_ids,
    find_run_starts,
)

UNKNOWN = "unknown"
MAX_NGRAM_LENGTH = 3
STEPS, RATE, L2 = 150, 0.3, 1e-5
# Data augmentation: each template yields VARIANTS examples, with words dropped or replaced and surrounding text added.
VARIANTS, CHANGED_SHARE = 40, 0.05
# One in every CALIBRATION_STRIDE examples is held out from training for calibration.
CALIBRATION_STRIDE = 4


def tokenize_paragraph(paragraph: bytes) -> list[bytes]:
    return paragraph.translate(WHITESPACE_PUNCTUATION_TRANSLATION).split()


@dataclass(frozen=True)
class LicenceClassifier:
    """Linear classifier over template n-grams, with weights of shape (n-grams, classes). Class 0 is `UNKNOWN`."""

    templates: Mapping[str, Sequence[str]]
    grams: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @property
    def classes(self) -> list[str]:
        return [UNKNOWN, *self.templates]

    def features(self, paragraphs: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the sparse binary (paragraph, known n-gram) feature matrix."""
        rows, hashes = _hash_ngrams(paragraphs, self.grams)
        flat_indices = np.sort(
            rows * len(self.grams) + np.searchsorted(self.grams, hashes)
        )
        return np.divmod(flat_indices[find_run_starts(flat_indices)], len(self.grams))

    def logits(
        self, features: tuple[np.ndarray, np.ndarray], num_paragraphs: int
    ) -> np.ndarray:
        rows, columns = features
        return (
            np.stack(
                [np.bincount(rows, w[columns], num_paragraphs) for w in self.weights.T],
                axis=1,
            )
            + self.biases
        )

    def probabilities(self, paragraphs: Sequence[bytes]) -> np.ndarray:
        return _softmax(self.logits(self.features(paragraphs), len(paragraphs)))

    def similarity(self, paragraph: bytes, family: str) -> float:
        """Return 1 - word edit distance / template length for the family's best match to any span of the paragraph."""
        words = np.array(tokenize_paragraph(paragraph), object)
        templates = [
            tokenize_paragraph(template.encode()) for template in self.templates[family]
        ]
        return max(
            1 - _min_edit_distance(template, words) / len(template)
            for template in templates
        )


def train(
    templates: Mapping[str, Sequence[str]], background: Sequence[bytes], seed: int = 0
) -> LicenceClassifier:
    """Train a classifier on augmented templates for each family and unlabelled paragraphs for the unknown class.

    Background paragraphs that resemble a template are excluded because they may be real notices. Short template
    fragments are also labelled unknown, so one or two words from a licence do not trigger a match.
    """
    rng = np.random.default_rng(seed)
    notices = [
        (label, text.encode())
        for label, texts in enumerate(templates.values(), 1)
        for text in texts
    ]
    ngrams = np.unique(_hash_ngrams([text for _, text in notices])[1])
    model = LicenceClassifier(
        templates,
        ngrams,
        np.zeros((len(ngrams), len(templates) + 1)),
        np.zeros(len(templates) + 1),
    )
    vocabularies = [set(tokenize_paragraph(text)) for _, text in notices]
    negatives = [b""] + [
        text
        for text in background
        if not _overlaps_any_vocabulary(set(tokenize_paragraph(text)), vocabularies)
    ]

    examples = [(0, text) for text in negatives]
    for label, text in notices * VARIANTS:
        words, (prefix, suffix) = tokenize_paragraph(text), (
            negatives[i] * rng.integers(2) for i in rng.choice(len(negatives), 2)
        )
        augmented = [
            b"x" * rng.integers(2) if rng.random() < CHANGED_SHARE else word
            for word in words
        ]
        fragment = words[rng.integers(len(words)) :][: rng.integers(1, 3)]
        examples += [
            (label, b" ".join([prefix, *augmented, suffix])),
            (0, b" ".join([prefix, *fragment, suffix])),
        ]
    examples = [examples[i] for i in rng.permutation(len(examples))]
    holdout_size = len(examples) // CALIBRATION_STRIDE
    return _calibrate(
        _fit_weights(model, *zip(*examples[holdout_size:])),
        *zip(*examples[:holdout_size])
    )


def _overlaps_any_vocabulary(words: set[bytes], vocabularies: list[set[bytes]]) -> bool:
    return any(
        2 * len(words & vocabulary) > len(vocabulary) for vocabulary in vocabularies
    )


def _hash_ngrams(
    paragraphs: Sequence[bytes], known_hashes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word n-gram's paragraph index and hash, keeping and extending only `known_hashes` if given."""
    words = Words.of(paragraphs, WHITESPACE_PUNCTUATION_TRANSLATION)
    word_hashes = words.hashes()
    paragraph_ids = sizes_to_run_ids(words.counts)
    paragraph_ends = sizes_to_offsets(words.counts)[1:]
    last_word_indices = np.arange(len(word_hashes))
    hashes = word_hashes
    ngrams = []
    for _ in range(MAX_NGRAM_LENGTH):
        if known_hashes is not None:
            known_indices = np.flatnonzero(pd.Series(hashes).isin(known_hashes))
            last_word_indices = last_word_indices[known_indices]
            hashes = hashes[known_indices]
        ngrams.append((paragraph_ids[last_word_indices], hashes))
        has_next_word = (
            last_word_indices + 1 < paragraph_ends[paragraph_ids[last_word_indices]]
        )
        last_word_indices = last_word_indices[has_next_word] + 1
        hashes = splitmix64(hashes[has_next_word]) ^ word_hashes[last_word_indices]
    return tuple(map(np.concatenate, zip(*ngrams)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_weights(
    model: LicenceClassifier, labels: Sequence[int], paragraphs: Sequence[bytes]
) -> LicenceClassifier:
    """Minimise the L2-regularised log-loss with Adam, updating the model in place."""
    rows, columns = features = model.features(paragraphs)
    targets = np.eye(len(model.biases))[list(labels)]
    first_moments = [0, 0]
    second_moments = [0, 0]
    for step in range(1, STEPS + 1):
        errors = (_softmax(model.logits(features, len(labels))) - targets) / len(labels)
        weight_gradient = np.stack(
            [np.bincount(columns, error[rows], len(model.grams)) for error in errors.T],
            axis=1,
        )
        gradients = weight_gradient + L2 * model.weights, errors.sum(axis=0)
        for i, (params, gradient) in enumerate(
            zip((model.weights, model.biases), gradients)
        ):
            first_moments[i], second_moments[i] = (
                0.9 * first_moments[i] + 0.1 * gradient,
                0.99 * second_moments[i] + 0.01 * gradient**2,
            )
            params -= (
                RATE
                * first_moments[i]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[i] / (1 - 0.99**step)) + 1e-8)
            )
    return model


def _calibrate(
    model: LicenceClassifier, labels: Sequence[int], paragraphs: Sequence[bytes]
) -> LicenceClassifier:
    """Grid-search the temperature and unknown-class bias shift that minimise log-loss on held-out examples."""
    logits = model.logits(model.features(paragraphs), len(labels))
    is_unknown = np.arange(len(model.biases)) == 0

    def log_loss(params: tuple[float, float]) -> float:
        probabilities = _softmax(params[0] * logits + params[1] * is_unknown)
        return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-12).mean()

    param_grid = [
        (scale, shift)
        for scale in np.geomspace(0.5, 2, 9)
        for shift in np.linspace(-2, 2, 9)
    ]
    scale, shift = min(param_grid, key=log_loss)
    return replace(
        model,
        weights=scale * model.weights,
        biases=scale * model.biases + shift * is_unknown,
    )


def _min_edit_distance(template: list[bytes], words: np.ndarray) -> int:
    positions = np.arange(len(words) + 1)
    distances = np.zeros_like(positions)
    for word in template:
        costs = distances + 1
        costs[1:] = np.minimum(costs[1:], distances[:-1] + (words != word))
        distances = np.minimum.accumulate(costs - positions) + positions
    return distances.min()
