"""Batched byte-level BPE encoding with a cache, so that each distinct word is tokenized only once.

Byte-level BPE never merges a non-whitespace character with the whitespace that follows it. Text can therefore be
split at these boundaries into pre-token runs, such as " word,", whose token ids do not depend on their context.
"""

import os
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from modelwarden.llm.text import (
    WHITE_SPACE,
    as_strings,
    sizes_to_offsets,
    dictionary_encode_slices,
    concat_ranges,
)

DEFAULT_FILE = "byte_bpe_50k.json"
# A worker clears its token id cache once the cache exceeds this many bytes.
MEMORY_BYTES = 32 * 2**20
# Batch sizes for calls to the tokenizers library.
RUNS_PER_SEQUENCE, SEQUENCES_PER_CALL = 256, 64

_IS_SPACE = bytes(chr(byte) in WHITE_SPACE for byte in range(256))
# Final UTF-8 bytes of all Unicode whitespace. A character ending in any other byte cannot be whitespace.
_LAST_BYTES_OF_SPACES = {
    chr(code_point).encode()[-1]
    for code_point in range(0x3001)
    if chr(code_point).isspace()
}
_IS_NOT_SPACE_END = bytes(byte not in _LAST_BYTES_OF_SPACES for byte in range(256))


def find_safe_boundaries(data: bytes) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, including the end offset, marking guaranteed pre-token boundaries."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_not_space_end, is_space = (
        np.frombuffer(data.translate(table), bool)
        for table in (_IS_NOT_SPACE_END, _IS_SPACE)
    )
    is_boundary[1:-1] = is_not_space_end[:-1] & is_space[1:]
    return is_boundary


class Encoder:
    """A caching encoder that adds no special tokens and treats special-token strings in the input as plain text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if (
            not is_byte_level
            or pre_tokenizer.add_prefix_space
            or self._tokenizer.normalizer
        ):
            raise ValueError(
                "the tokenizer has to be byte-level BPE without a normalizer or a prefix space"
            )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, along with each text's offsets into it."""
        run_indices, offsets = self._runs(
            b"".join(texts), sizes_to_offsets([len(text) for text in texts])
        )
        sizes = self._sizes[run_indices]
        return (
            self._ids[concat_ranges(sizes_to_offsets(self._sizes)[run_indices], sizes)],
            sizes_to_offsets(sizes)[offsets],
        )

    def count(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each text in `data`, as delimited by `offsets`."""
        run_indices, offsets = self._runs(data, offsets)
        return np.diff(sizes_to_offsets(self._sizes[run_indices])[offsets])

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids, self._sizes = np.zeros(0, "<u4"), np.zeros(0, np.int32)

    def _runs(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into runs, caching new ones, and return each run's cache index and each text's run offsets."""
        if self._known.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        is_boundary = find_safe_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        distinct_runs, codes = dictionary_encode_slices(data, boundaries)

        cache_indices = np.full(len(distinct_runs) + 1, -1)
        cache_indices[
            pc.index_in(self._known, distinct_runs).fill_null(-1).to_numpy()
        ] = np.arange(len(self._known))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._learn(distinct_runs.take(cache_misses))
        return cache_indices[codes], np.searchsorted(boundaries, offsets)

    def _learn(self, runs: pa.Array) -> None:
        texts = as_strings(runs)
        sequences = [
            texts[start : start + RUNS_PER_SEQUENCE]
            for start in range(0, len(texts), RUNS_PER_SEQUENCE)
        ]
        encoded = (
            encoding.ids
            for start in range(0, len(sequences), SEQUENCES_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                sequences[start : start + SEQUENCES_PER_CALL],
                is_pretokenized=True,
                add_special_tokens=False,
            )
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets(pc.binary_length(runs).to_numpy()),
        )
        self._known = pa.concat_arrays([self._known, runs])
        self._ids = np.concatenate([self._ids, ids])
        self._sizes = np.concatenate([self._sizes, np.diff(offsets).astype(np.int32)])


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the tokenizer definition at `path`, which defaults to `DEFAULT_FILE` in `TOKENIZER_DIR`."""
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    return spark.sparkContext.broadcast({"definition": definition})


def get_worker_encoder(tokenizer_bc: Broadcast) -> Encoder:
    """Return this worker's encoder, which is stored in the broadcast value so that later tasks reuse its cache."""
    if "encoder" not in tokenizer_bc.value:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
    return tokenizer_bc.value["encoder"]
