"""Detect benchmark contamination in documents using approximate string matching.

If a passage of m characters occurs with at most k edits, then at least m - q + 1 - kq of its q-grams occur unchanged,
on no more than k + 1 adjacent diagonals (the q-gram lemma: Jokinen and Ukkonen, 1991). Shared q-grams are counted
in overlapping diagonal bands, and only bands that reach this threshold are aligned. The filter has no false negatives.

The benchmark is the query set. It is indexed in blocks of bounded size, and each index is broadcast to the executors
to avoid shuffling document text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from modelwarden.llm.text import (
    as_strings,
    sizes_to_offsets,
    sizes_to_run_ids,
    map_text_blocks,
    concat_ranges,
    find_run_starts,
    sanitize_text,
)
from modelwarden.operators.skew import repartition_if_small
from modelwarden.sources.workspace import stage

# Approximate number of benchmark characters per index. An index uses about 150 bytes per character.
INDEX_CHARS = 500_000
# Text block size, chosen to fit in the CPU cache, and the number of q-gram hits held in memory per batch.
BLOCK_BYTES, HITS_AT_ONCE = 2**19, 2**21
_SLOT_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MATCHES_SCHEMA = (
    "array<struct<item_id: long, start: long, end: long, edits: int, passages: int>>"
)
_SPACE, _BORDER = ord(" "), 0


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds: a match is `passage_chars` characters of an item, with at most `edit_share` of them edited.

    Passages start every `stride` characters, and the last one is aligned to the end of the item. Shorter items form a
    single passage. Items under `least_chars` characters are skipped because they occur in clean text by chance.
    """

    passage_chars: int = 64
    stride: int = 8
    edit_share: float = 1 / 16
    least_chars: int = 32
    q: int = 10

    def __post_init__(self):
        lengths = np.arange(self.least_chars, self.passage_chars + 1)
        if not len(lengths) or self.shared_grams(lengths).min() < 1:
            raise ValueError(
                "a passage with this many edits need not keep any q-gram; choose a smaller q"
            )

    def edits(self, length: np.ndarray) -> np.ndarray:
        return np.int64(length * self.edit_share)

    def shared_grams(self, length: np.ndarray) -> np.ndarray:
        return length - self.q + 1 - self.edits(length) * self.q

    @property
    def band_bits(self) -> int:
        """Log2 of the diagonal bin width. A band spans two bins, sized so that any match fits within one band."""
        return int(self.edits(self.passage_chars)).bit_length()


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag and `matches` (one per matched item, sorted by item id).

    A match holds the `item_id`, the `start` and `end` code point offsets spanning the matched passages in the text,
    the minimum `edits` among them and the number of `passages` matched. Matching is case-insensitive and treats any
    run of non-alphanumeric characters as a single space.

    Null and empty texts never match, on either side. Each row of `documents` is checked independently of its id.
    Duplicate items count once, items with the same id (including null) are reported as one, and an empty benchmark
    flags no rows. Other columns are ignored.
    """
    matches_df = _with_matches(documents.select("doc_id", "text"), benchmark, config)
    return matches_df.select(
        "document.doc_id", (size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all input columns."""
    return (
        _with_matches(documents, benchmark, config)
        .filter(size("matches") == 0)
        .select("document.*")
    )


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    df = repartition_if_small(documents).select(
        struct("*").alias("document"), array().cast(_MATCHES_SCHEMA).alias("matches")
    )
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark)):
        block_matches = _find_matches(col("document.text"), documents, items, config)
        # Materialise between blocks so that each worker uses only one index at a time.
        df = (stage(df) if block_idx else df).withColumn(
            "matches", sort_array(concat("matches", block_matches))
        )
    return df


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    items_df = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    num_blocks = items_df.agg(
        zeroifnull(ceil(F.sum(F.length("text")) / INDEX_CHARS))
    ).first()[0]
    for block_idx in range(num_blocks):
        yield items_df.filter(
            pmod(xxhash64("item_id"), lit(num_blocks)) == block_idx
        ).toArrow()


def _find_matches(
    text: Column, documents: DataFrame, items: pa.Table, config: MatchConfig
) -> Column:
    broadcast_index = documents.sparkSession.sparkContext.broadcast(
        vars(Index.of(items, config))
    )
    return map_text_blocks(
        text,
        lambda texts: Index(**broadcast_index.value).search(texts, config),
        _MATCHES_SCHEMA,
        BLOCK_BYTES,
    )


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert texts to lowercase code points delimited by `_BORDER`, collapsing word separators to a single space.

    Also returns each code point's position before collapsing, and the positions of the delimiters in the output.
    """
    lowered = as_strings(pc.utf8_lower(texts))
    code_points = np.frombuffer(
        " ".join(["", *lowered, ""]).encode("utf-32-le"), np.uint32
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    translation_table = np.zeros(alphabet[-1] + 1, np.uint32)
    translation_table[alphabet] = [
        code_point if chr(code_point).isalnum() else _SPACE for code_point in alphabet
    ]
    code_points = translation_table.take(code_points)
    code_points[sizes_to_offsets([len(text) + 1 for text in lowered])] = _BORDER
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] > _SPACE
    source_positions = np.flatnonzero(keep_mask)
    code_points = code_points.take(source_positions)
    return code_points, source_positions, np.flatnonzero(code_points == _BORDER)


def hash_qgrams(code_points: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only inflate counts, so they cost time but never lose a match."""
    hashes = np.zeros(max(len(code_points) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class Index:
    """Benchmark passages with an inverted index from each distinct q-gram to its passages and offsets."""

    item_ids: list[int | None]
    points: np.ndarray
    passage_items: np.ndarray
    passage_starts: np.ndarray
    passage_lengths: np.ndarray
    is_used_slot: np.ndarray
    grams: np.ndarray
    gram_bounds: np.ndarray
    entry_passages: np.ndarray
    entry_offsets: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, config: MatchConfig) -> "Index":
        code_points, _, boundaries = normalise_texts(items["text"].combine_chunks())
        item_lengths = (
            np.diff(boundaries) - 1 - (code_points[boundaries[1:] - 1] == _SPACE)
        )
        max_starts = np.maximum(item_lengths - config.passage_chars, 0)
        passage_counts = np.where(
            item_lengths < config.least_chars, 0, -(-max_starts // config.stride) + 1
        )
        item_idx = sizes_to_run_ids(passage_counts)
        starts = (
            boundaries[item_idx]
            + 1
            + np.minimum(
                concat_ranges(0, passage_counts) * config.stride, max_starts[item_idx]
            )
        )
        lengths = np.minimum(item_lengths, config.passage_chars)[item_idx]

        passages = sizes_to_run_ids(lengths - config.q + 1)
        offsets = concat_ranges(0, lengths - config.q + 1)
        hashes = hash_qgrams(code_points, config.q)[starts[passages] + offsets]
        sort_idx = np.argsort(hashes)
        qgrams, entry_counts = np.unique(hashes, return_counts=True)
        is_used_slot = np.zeros(2**_SLOT_BITS, bool)
        is_used_slot[qgrams >> (32 - _SLOT_BITS)] = True
        passage_table = item_idx, starts, lengths
        qgram_table = (
            is_used_slot,
            qgrams,
            sizes_to_offsets(entry_counts),
            passages[sort_idx],
            offsets[sort_idx],
        )
        return cls(
            items["item_id"].to_pylist(), code_points, *passage_table, *qgram_table
        )

    def search(self, texts: pa.Array, config: MatchConfig) -> list[list[dict]]:
        code_points, source_positions, boundaries = normalise_texts(texts)
        spans_by_text = [{} for _ in range(len(texts))]
        for passages, diagonals in self._promising_bands(code_points, config):
            edits, starts, ends = self._align(
                code_points, passages, diagonals, 2 << config.band_bits
            )
            for i in np.flatnonzero(
                edits <= config.edits(self.passage_lengths[passages])
            ):
                text_idx = np.searchsorted(boundaries, ends[i] - 1) - 1
                text_start = source_positions[boundaries[text_idx]] + 1
                span = (
                    passages[i],
                    source_positions[starts[i]] - text_start,
                    source_positions[ends[i] - 1] + 1 - text_start,
                    edits[i],
                )
                spans_by_text[text_idx].setdefault(
                    self.item_ids[self.passage_items[passages[i]]], []
                ).append(span)
        return [
            [
                _summarize_spans(item_id, spans)
                for item_id, spans in spans_by_item.items()
            ]
            for spans_by_item in spans_by_text
        ]

    def _promising_bands(
        self, code_points: np.ndarray, config: MatchConfig
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (passages, first diagonals) for the candidate bands that pass the q-gram count filter."""
        hashes = hash_qgrams(code_points, config.q)
        hits = np.flatnonzero(self.is_used_slot.take(hashes >> (32 - _SLOT_BITS)))
        qgram_idx = np.minimum(
            np.searchsorted(self.grams, hashes[hits]), len(self.grams) - 1
        )
        is_shared = self.grams[qgram_idx] == hashes[hits]
        hits = hits[is_shared]
        qgram_idx = qgram_idx[is_shared]
        entry_counts = self.gram_bounds[qgram_idx + 1] - self.gram_bounds[qgram_idx]

        bits = config.band_bits
        min_shared = config.shared_grams(self.passage_lengths)
        margin = config.passage_chars + (2 << bits)
        num_bins = ((len(code_points) + margin) >> bits) + 2
        batch_starts = find_run_starts(
            sizes_to_offsets(entry_counts)[:-1] // HITS_AT_ONCE
        )
        for start, end in zip(batch_starts, [*batch_starts[1:], len(hits)]):
            # Batches overlap by more than a band's extent, so each band is fully contained in at least one batch.
            hit_slice = slice(start, end + margin)
            entries = concat_ranges(
                self.gram_bounds[qgram_idx[hit_slice]], entry_counts[hit_slice]
            )
            diagonals = (
                np.repeat(hits[hit_slice] + margin, entry_counts[hit_slice])
                - self.entry_offsets[entries]
            )
            bins, counts = np.unique(
                self.entry_passages[entries] * num_bins + (diagonals >> bits),
                return_counts=True,
            )
            counts_with_next = counts.copy()
            counts_with_prev = counts.copy()
            is_adjacent = np.diff(bins) == 1
            counts_with_next[:-1] += counts[1:] * is_adjacent
            counts_with_prev[1:] += counts[:-1] * is_adjacent
            threshold = min_shared[bins // num_bins]
            bands = np.union1d(
                bins[counts_with_next >= threshold],
                bins[counts_with_prev >= threshold] - 1,
            )
            for offset in range(0, len(bands), HITS_AT_ONCE // margin):
                band_batch = bands[offset : offset + HITS_AT_ONCE // margin]
                yield band_batch // num_bins, (band_batch % num_bins << bits) - margin

    def _align(
        self,
        code_points: np.ndarray,
        passages: np.ndarray,
        diagonals: np.ndarray,
        width: int,
    ) -> tuple:
        """Return the banded edit distance, start and end of each passage's best alignment within a single text."""
        lengths = self.passage_lengths[passages]
        columns = np.arange(width)[:, None]
        text = code_points.take(
            diagonals + np.arange(lengths.max() + width)[:, None], mode="clip"
        )
        patterns = self.points.take(
            self.passage_starts[passages] + np.arange(lengths.max())[:, None],
            mode="clip",
        )
        # Each DP cell encodes edits * width + start column. Crossing a text boundary costs more than any edit budget.
        costs = np.where(text == _BORDER, width * lengths.max(), width)
        cumulative_costs = np.cumsum(costs, axis=0)
        dp_row = np.repeat(columns, len(passages), axis=1)
        last_row = np.zeros_like(dp_row)
        for row, pattern_chars in enumerate(patterns):
            band = slice(row, row + width)
            next_row = dp_row + costs[band] * (text[band] != pattern_chars)
            next_row[:-1] = np.minimum(next_row[:-1], dp_row[1:] + width)
            dp_row = (
                np.minimum.accumulate(next_row - cumulative_costs[band], axis=0)
                + cumulative_costs[band]
            )
            np.copyto(last_row, dp_row, where=lengths == row + 1)
        edits, start_column = np.divmod(last_row.min(axis=0), width)
        return (
            edits,
            diagonals + start_column,
            diagonals + lengths + last_row.argmin(axis=0),
        )


def _summarize_spans(item_id: int | None, spans: list[tuple]) -> dict:
    passages, starts, ends, edits = zip(*spans)
    merged_span = {"start": min(starts), "end": max(ends)}
    return {
        "item_id": item_id,
        **merged_span,
        "edits": min(edits),
        "passages": len(set(passages)),
    }
