"""Toxicity classifier: word and character n-gram embeddings, a GRU run on each window, and pooling over windows."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from modelwarden.llm import gru
from modelwarden.llm.text import (
    WHITESPACE_PUNCTUATION_TRANSLATION,
    Words,
    sizes_to_offsets,
    hash_bytes,
    sizes_to_run_ids,
    concat_ranges,
    find_run_starts,
)

WINDOW_WORDS, STRIDE_WORDS = 32, 24
MAX_POOL_WEIGHT = 0.1
INPUT_SIZE, HIDDEN_SIZE = 8, 8
CHAR_NGRAM_SIZES = (4, 5, 6, 7)
# Words and their character n-grams are hashed into a shared embedding table with 2 ** TABLE_BITS rows.
TABLE_BITS = 19
WINDOWS_AT_ONCE, TEXTS_AT_ONCE = 512, 500
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each mini-batch holds `texts_per_class` untruncated texts from each class.

    Training stops after `steps` steps or `passes` epochs over the minority class. Each step reduces the norm of the
    embeddings it uses by `shrinkage`, which keeps uninformative words at zero. Embeddings are initialized to zero
    unless their toxicity log-odds, smoothed with a pseudo-count of `prior_texts`, exceed the average by more than
    `least_leaning`.
    """

    steps: int = 300
    passes: int = 30
    texts_per_class: int = 12
    rate: float = 0.005
    table_rate: float = 1.0
    shrinkage: float = 0.003
    prior_texts: float = 8.0
    least_leaning: float = 1.2
    seed: int = 0


@dataclass(frozen=True)
class Reading:
    """Texts encoded as overlapping word windows, with the embedding indices of each distinct word.

    `words` has shape (step, window) and is padded with -1. A text without words has one empty window.
    """

    words: np.ndarray
    window_counts: np.ndarray
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_counts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Reading":
        words = Words.of(texts, WHITESPACE_PUNCTUATION_TRANSLATION)
        max_starts = np.maximum(words.counts - WINDOW_WORDS, 0)
        window_counts = -(-max_starts // STRIDE_WORDS) + 1
        text_ids = sizes_to_run_ids(window_counts)
        offsets = sizes_to_offsets(words.counts)
        window_starts = offsets[text_ids] + np.minimum(
            concat_ranges(0, window_counts) * STRIDE_WORDS, max_starts[text_ids]
        )
        positions = window_starts + np.arange(WINDOW_WORDS)[:, None]
        windows = np.append(words.codes, -1)[
            np.where(positions < offsets[text_ids + 1], positions, -1)
        ]
        return cls(
            windows, window_counts, *_compute_embedding_indices(words.vocabulary)
        )


def _compute_embedding_indices(
    vocabulary: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's embedding index, the indices of its space-padded byte n-grams, and its n-gram count."""
    word_indices = (hash_bytes(vocabulary) >> (64 - TABLE_BITS)).astype(np.int64)
    sizes = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary)) + 2
    padded_bytes = np.frombuffer(
        b" " + b"  ".join(vocabulary) + b" " * max(CHAR_NGRAM_SIZES), np.uint8
    )
    remaining_lengths = np.repeat(sizes, sizes) - concat_ranges(0, sizes)
    hashes = np.ones(len(remaining_lengths), np.uint32)
    ngram_indices = []
    for length in range(1, max(CHAR_NGRAM_SIZES) + 1):
        hashes = (
            hashes ^ padded_bytes[length - 1 :][: len(remaining_lengths)]
        ) * _HASH_MULTIPLIER
        if length in CHAR_NGRAM_SIZES:
            ngram_indices.append(hashes >> (32 - TABLE_BITS))
    ngram_counts = sum(np.maximum(sizes - length + 1, 0) for length in CHAR_NGRAM_SIZES)
    return (
        word_indices,
        np.stack(ngram_indices, axis=1)[remaining_lengths[:, None] >= CHAR_NGRAM_SIZES],
        ngram_counts,
    )


@dataclass(frozen=True)
class Network:
    table: np.ndarray
    weights: gru.Weights

    def logits(self, texts: Sequence[bytes]) -> np.ndarray:
        encoded = Reading.of(texts)
        return _pool_window_logits(
            np.concatenate([fwd.logits for fwd in self._passes(encoded)]),
            encoded.window_counts,
        )[0]

    def gradients(
        self, texts: Sequence[bytes], labels: np.ndarray
    ) -> tuple[gru.Weights, np.ndarray, np.ndarray]:
        """Backpropagate the mean log-loss. Return the weight gradients, embedding indices used and their gradients."""
        encoded = Reading.of(texts)
        forward_passes = list(self._passes(encoded))
        logits, pool_grads = _pool_window_logits(
            np.concatenate([fwd.logits for fwd in forward_passes]),
            encoded.window_counts,
        )
        window_grads = pool_grads * np.repeat(
            (gru.sigmoid(logits) - labels) / len(labels), encoded.window_counts
        )
        grad_batches = np.split(
            window_grads.astype(self.table.dtype),
            range(WINDOWS_AT_ONCE, len(window_grads), WINDOWS_AT_ONCE),
        )
        weight_grads, input_grads = zip(
            *(
                gru.backward(self.weights, fwd, grad)
                for fwd, grad in zip(forward_passes, grad_batches)
            )
        )

        feature_grads = np.concatenate(input_grads, axis=2).swapaxes(0, 1)
        vocab_size = len(encoded.word_rows)
        word_grads = [
            np.bincount(encoded.words.ravel() + 1, grad.ravel(), vocab_size + 1)[1:]
            for grad in feature_grads
        ]
        indices, inverse = np.unique(
            np.concatenate([encoded.word_rows, encoded.gram_rows]), return_inverse=True
        )
        embedding_grads = [
            np.bincount(
                inverse, np.concatenate([grad, np.repeat(grad, encoded.gram_counts)])
            )
            for grad in word_grads
        ]
        return (
            {name: sum(grad[name] for grad in weight_grads) for name in self.weights},
            indices,
            np.stack(embedding_grads, axis=1),
        )

    def _passes(self, encoded: Reading) -> Iterator[gru.ForwardPass]:
        vectors = np.zeros((len(encoded.word_rows) + 1, INPUT_SIZE), self.table.dtype)
        vectors[:-1] = self.table.take(encoded.word_rows, axis=0)
        words_with_ngrams = np.flatnonzero(encoded.gram_counts)
        ngram_vectors = self.table.take(encoded.gram_rows, axis=0)
        vectors[words_with_ngrams] += np.add.reduceat(
            ngram_vectors, sizes_to_offsets(encoded.gram_counts)[words_with_ngrams]
        )
        for start in range(0, encoded.words.shape[1], WINDOWS_AT_ONCE):
            words = encoded.words[:, start : start + WINDOWS_AT_ONCE]
            yield gru.forward(self.weights, vectors.take(words, axis=0).mT, words >= 0)


def _pool_window_logits(
    window_logits: np.ndarray, window_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's pooled logit and its derivative with respect to each window logit.

    A text's odds are a weighted average of its mean (weight 1) and maximum (weight `MAX_POOL_WEIGHT`) window odds.
    A toxic passage therefore counts regardless of text length, and clean windows never accumulate to a toxic score.
    """
    offsets = sizes_to_offsets(window_counts)[:-1]
    max_logits = np.maximum.reduceat(window_logits, offsets)
    odds = np.exp(window_logits - np.repeat(max_logits, window_counts))
    is_max = odds == 1
    weighted = odds / np.repeat(window_counts, window_counts)
    weighted += is_max * np.repeat(
        MAX_POOL_WEIGHT / np.add.reduceat(is_max, offsets), window_counts
    )
    totals = np.add.reduceat(weighted, offsets)
    return max_logits + np.log(totals / (1 + MAX_POOL_WEIGHT)), weighted / np.repeat(
        totals, window_counts
    )


def _compute_excess_log_odds(
    clean: Sequence[bytes], toxic: Sequence[bytes], config: TrainingConfig
) -> np.ndarray:
    """Return each embedding row's smoothed toxicity log-odds minus `config.least_leaning`, clipped at zero."""
    doc_freqs = np.zeros((2, 2**TABLE_BITS))
    for label, texts in enumerate((clean, toxic)):
        for batch in batched(dict.fromkeys(texts), TEXTS_AT_ONCE):
            words = Words.of(batch, WHITESPACE_PUNCTUATION_TRANSLATION)
            word_text_pairs = np.sort(
                words.codes * np.int64(len(batch)) + sizes_to_run_ids(words.counts)
            )
            word_doc_freqs = np.bincount(
                word_text_pairs[find_run_starts(word_text_pairs)] // len(batch)
            ).astype(float)
            word_indices, ngram_indices, ngram_counts = _compute_embedding_indices(
                words.vocabulary
            )
            np.add.at(doc_freqs[label], word_indices, word_doc_freqs)
            np.add.at(
                doc_freqs[label], ngram_indices, np.repeat(word_doc_freqs, ngram_counts)
            )
    class_shares = (doc_freqs.sum(axis=1, keepdims=True) + 1) / (doc_freqs.sum() + 2)
    clean_log_freqs, toxic_log_freqs = np.log(
        doc_freqs / class_shares + config.prior_texts
    )
    return np.maximum(toxic_log_freqs - clean_log_freqs - config.least_leaning, 0)


def train(
    clean: Sequence[bytes], toxic: Sequence[bytes], config: TrainingConfig
) -> Network:
    """Fit the network with both classes weighted equally. If either class is empty, all logits are zero.

    GRU weights are optimized with Adam. Embedding updates share one adaptive scale, so a word seen once changes
    little and the network cannot memorize texts from their rare words.
    """
    rng = np.random.default_rng(config.seed)
    weights = gru.init_weights(INPUT_SIZE, HIDDEN_SIZE, rng)
    network = Network(np.zeros((2**TABLE_BITS, INPUT_SIZE), np.float32), weights)
    if not clean or not toxic:
        return network
    network.table[:, 0] = _compute_excess_log_odds(clean, toxic, config)
    steps = min(
        config.steps,
        -(-config.passes * min(len(clean), len(toxic)) // config.texts_per_class),
    )
    shape = steps, config.texts_per_class
    batch_indices = zip(
        *(np.resize(rng.permutation(len(texts)), shape) for texts in (clean, toxic))
    )
    labels = np.repeat([0, 1], config.texts_per_class)
    first_moments = dict.fromkeys(weights, 0)
    second_moments = dict.fromkeys(weights, 0)
    embedding_second_moment = 0
    for step, (clean_indices, toxic_indices) in enumerate(batch_indices, 1):
        texts = [clean[i] for i in clean_indices] + [toxic[i] for i in toxic_indices]
        weight_grads, embedding_indices, embedding_grads = network.gradients(
            texts, labels
        )
        lr_scale = min(1, 2 * (1 - (step - 1) / steps))
        for name, grad in weight_grads.items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * grad**2
            grad_rms = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            weights[name] -= (
                config.rate
                * lr_scale
                * first_moments[name]
                / (1 - 0.9**step)
                / grad_rms
            )
        embedding_second_moment = (
            0.99 * embedding_second_moment + 0.01 * (embedding_grads**2).sum()
        )
        updates = embedding_grads * (
            config.table_rate
            * lr_scale
            / (np.sqrt(embedding_second_moment / (1 - 0.99**step)) + 1e-12)
        )
        vectors = network.table[embedding_indices] - updates
        norms = np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-12
        network.table[embedding_indices] = vectors * np.maximum(
            1 - config.shrinkage * lr_scale / norms, 0
        )
    return network
