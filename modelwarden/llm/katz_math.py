"""Katz backoff computations (Katz, 1987) for a single shard of n-grams.

For a context h with lower-order context h', and r = c(hw):

    P(w | h) = d(r) r / c(h)        if r > 0
             = a(h) P(w | h')       otherwise, with a(h) = 1 for an unseen context

    a(h) = (probability mass left over in h after discounting) / (1 - sum of P(w | h') over the w seen after h)

so every distribution sums to one. Unigrams back off to a distribution that contains only the unknown token.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd

from modelwarden.llm.packets import Columns, extend_hashes, hash_rows
from modelwarden.llm.text import find_run_starts

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5


def good_turing_discounts(counts_of_counts: Mapping[int, int]) -> np.ndarray:
    """Compute the discounts d(r) for r up to `MAX_DISCOUNTED_COUNT` + 1 from the number of n-grams with each count.

    A count is left undiscounted if it has no valid discount in (0, 1), as in small or heavily duplicated corpora.
    """
    counts = np.arange(MAX_DISCOUNTED_COUNT + 2)
    mass = counts * np.array(
        [counts_of_counts.get(count, 0) for count in counts], float
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = mass[-1] / mass[1]
        discounts = (mass[2:] / mass[1:-1] - cutoff_ratio) / (1 - cutoff_ratio)
    return np.array(
        [
            1,
            *np.where(
                (discounts > 0) & (discounts < 1) & (cutoff_ratio < 1), discounts, 1
            ),
            1,
        ]
    )


def discounted(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts.take(counts, mode="clip")


def find_context_starts(ngrams: Columns) -> np.ndarray:
    """Return the start index of each context in the sorted n-grams."""
    return find_run_starts(np.zeros(len(ngrams[0]), bool), *ngrams[:-1])


def compute_backoff_weights(
    total: np.ndarray, leftover_count: np.ndarray, lower_order_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each context's denominator and log10 a(h) from its summed counts, discount amounts and P(w | h').

    Contexts with nothing discounted get one extra pseudo-count, so that no following word has zero probability.
    """
    is_undiscounted = leftover_count == 0
    total = total + is_undiscounted
    return total, np.log10(
        (leftover_count + is_undiscounted)
        / total
        / np.maximum(1 - lower_order_mass, np.finfo(float).eps)
    ).astype(np.float32)


@dataclass(frozen=True)
class ShardRouter:
    """Routes n-grams to shards by context hash. Hot contexts (`spread`) are salted with the last token to limit skew."""

    shards: int
    spread: np.ndarray

    def shard_of(self, ngrams: Columns) -> np.ndarray:
        hashes = hash_rows(ngrams[:-1], len(ngrams[0]))
        hot_rows = np.flatnonzero(self.places(hashes) >= 0)
        hashes[hot_rows] = extend_hashes(hashes[hot_rows], ngrams[-1][hot_rows])
        hashes >>= 32
        hashes *= self.shards
        hashes >>= 32
        return hashes

    def places(self, context_hashes: np.ndarray) -> np.ndarray:
        """Return each context's index among the hot contexts, or -1 if it is not hot."""
        return find_indices(self.spread, context_hashes)


@dataclass(frozen=True)
class OrderParams:
    """Parameters shared by all shards of one order, including each hot context's denominator and log10 a(h)."""

    routing: ShardRouter
    discounts: np.ndarray
    totals: np.ndarray
    backoffs: np.ndarray


def answer(constants: OrderParams, stored: Columns, asked: Columns) -> list[np.ndarray]:
    """Look up n-grams in a shard, returning (count, denominator, 0) if seen and (0, 0, log10 a(h)) otherwise."""
    *ngrams, counts, totals, backoffs = stored
    contexts = hash_rows(ngrams[:-1], len(counts))
    context_starts = find_context_starts(ngrams)
    query_contexts = hash_rows(asked[:-1], len(asked[0]))
    ngram_idx = find_indices(
        extend_hashes(contexts, ngrams[-1]), extend_hashes(query_contexts, asked[-1])
    )

    unseen = np.flatnonzero(ngram_idx < 0)
    hot_idx = constants.routing.places(query_contexts[unseen])
    local_idx = find_indices(contexts[context_starts], query_contexts[unseen])
    query_backoffs = np.zeros(len(ngram_idx), np.float32)
    query_backoffs[unseen] = np.where(
        hot_idx >= 0,
        np.append(constants.backoffs, 0)[hot_idx],
        np.append(backoffs, 0)[local_idx],
    )
    denominators = np.repeat(totals, np.diff(context_starts, append=len(counts)))
    return [
        np.append(counts, 0)[ngram_idx],
        np.append(denominators, 0)[ngram_idx],
        query_backoffs,
    ]


def find_indices(unique_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in `unique_values`, or -1 if it is missing."""
    return pd.Index(unique_values).get_indexer(targets)
