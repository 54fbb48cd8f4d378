"""Shingling, fast similarity sketching, and exact comparison of a bounded number of sets."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from modelwarden.llm.text import (
    Words,
    sizes_to_offsets,
    splitmix64,
    sizes_to_run_ids,
    find_run_starts,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
# Hash bits per coordinate. The round number occupies the higher bits, so earlier rounds always compare lower.
_VALUE_BITS = 48
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Intersections are counted by multiplying incidence matrices of at most this many columns.
_COLUMN_BATCH_SIZE = 8_192


def build_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingle hashes. A shorter non-empty text yields one shingle."""
    words = Words.of(texts)
    hashes = words.hashes()
    shingles = _hash_shingles(hashes, width)
    sets = []
    for start, end in pairwise(sizes_to_offsets(words.counts).tolist()):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(sorted_shingles[find_run_starts(sorted_shingles)])
        else:
            sets.append(_hash_shingles(hashes[start:end], max(end - start, 1)))
    return sets


def _hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    shingles = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingles += hashes[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
    return shingles


def compute_fast_sketches(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Sketch each set as `size` coordinates (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017).

    In each of the first `size` rounds, every element is hashed into one bin, and each bin keeps the minimum value from
    the first round that fills it. Round `size + i` assigns all elements to bin i, so a non-empty set has no empty bins.
    Two sketches match at each coordinate with probability equal to the sets' Jaccard similarity, and the match count
    obeys Chernoff bounds. A set is skipped once its sketch is full, which takes one round for a long text.
    """
    sketches = np.full((len(sets), size), _EMPTY_BIN)
    set_sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets)
    unfilled = np.flatnonzero(set_sizes)
    for round_no, seed in enumerate(splitmix64(np.arange(2 * size))):
        if not len(unfilled):
            break
        hashes = splitmix64(elements ^ seed)
        bins = (
            ((hashes >> 32) * size >> 32).astype(np.int64)
            if round_no < size
            else round_no - size
        )
        values = splitmix64(hashes) >> (64 - _VALUE_BITS) | round_no << _VALUE_BITS
        np.minimum.at(
            sketches.ravel(),
            np.repeat(unfilled * size, set_sizes[unfilled]) + bins,
            values,
        )
        has_empty_bins = sketches[unfilled].max(axis=1) == _EMPTY_BIN
        elements = elements[np.repeat(has_empty_bins, set_sizes[unfilled])]
        unfilled = unfilled[has_empty_bins]
    return sketches


def compute_band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of `rows_per_band` coordinates. Different bands share a key only on a hash collision."""
    bands = sketches.reshape(len(sketches), -1, rows_per_band)
    keys = splitmix64(np.arange(bands.shape[1]))
    for row in range(rows_per_band):
        keys = splitmix64(keys ^ bands[:, :, row])
    return keys.view(np.int64)


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return pairwise intersection sizes, valid off the diagonal only: elements unique to one set are skipped."""
    elements = np.concatenate(sets)
    set_ids = sizes_to_run_ids([len(shingles) for shingles in sets])
    order = np.argsort(elements)
    counts = np.diff(find_run_starts(elements[order]), append=len(elements))
    set_ids = set_ids[order][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    offsets = sizes_to_offsets(counts)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(counts), _COLUMN_BATCH_SIZE):
        end = min(start + _COLUMN_BATCH_SIZE, len(counts))
        incidence = np.zeros((len(sets), end - start), np.float32)
        incidence[
            set_ids[offsets[start] : offsets[end]], sizes_to_run_ids(counts[start:end])
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given a small symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1).clip(max=labels)
        )
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
