"""Text column helpers and flat word arrays for NumPy processing in size-bounded blocks."""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from modelwarden.llm.memory import release_freed_memory

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Intermediate arrays are tens of times larger than the text, so tasks process blocks of about this many bytes.
BLOCK_BYTES = 4 * 2**20
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 256


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


WHITESPACE_TRANSLATION = _build_translation_table(WHITE_SPACE)
WHITESPACE_PUNCTUATION_TRANSLATION = _build_translation_table(
    WHITE_SPACE + string.punctuation
)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which is equivalent and much faster than `translate`."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def iter_block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Yield row slices with about `block_bytes` of text. Texts are never split, so a block can exceed that size."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    block_starts = find_run_starts((np.cumsum(sizes) - sizes) // block_bytes)
    return (
        slice(start, end)
        for start, end in pairwise([*block_starts.tolist(), len(texts)])
    )


def map_text_blocks(
    text: Column | str,
    func: Callable[[pa.Array], Sequence],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to blocks of texts in an Arrow UDF. `func` must return one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def compute_blocks(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[row_slice]), arrow_type)
            for row_slice in iter_block_slices(texts, block_bytes)
        ]
        release_freed_memory()
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(compute_blocks, spark_type)(sanitize_text(text))


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def as_strings(texts: pa.Array) -> list[str]:
    return texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: Sequence[int]) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start .. start + size - 1`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64, a 64-bit bijection in which every input bit affects all output bits."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_bytes(values: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def dictionary_encode_slices(
    data: bytes, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode consecutive slices of `data`, returning the distinct values and each slice's index."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order. `codes` indexes `vocabulary`; `counts` holds each text's word count."""

    vocabulary: list[bytes]
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], translation: bytes = WHITESPACE_TRANSLATION
    ) -> "Words":
        data = b" ".join([b"", *texts, b""]).translate(translation)
        is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts, ends = boundaries[::2], boundaries[1::2]
        vocabulary, codes = dictionary_encode_slices(
            data.translate(None, b" "), sizes_to_offsets(ends - starts)
        )
        counts = np.diff(
            np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in texts]))
        )
        return cls(as_bytes(vocabulary), codes, counts)

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.vocabulary)[self.codes]
