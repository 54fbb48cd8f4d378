"""Text fingerprints for estimating the similarity of Lempel-Ziv compression dictionaries.

A text's UTF-8 bytes are parsed into Lempel-Ziv phrases, and the hashed phrase set is reduced to a MinHash
signature (Raff and Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard Distance", 2017).
One-permutation hashing keeps the minimum hash in each of `NUM_BINS` bins in a single pass (Li, Owen and Zhang, 2012).

`fingerprint` and `estimate_jaccard` return column expressions that depend only on their arguments, so they need no
shuffle and work on any DataFrame, including an empty one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from modelwarden.llm.text import as_bytes, splitmix64, sizes_to_run_ids, map_text_blocks

NUM_BINS = 128
# Each bin stores its minimum hash reduced to 16 bits. Zero is reserved for empty bins.
_SIGNATURE_DTYPE = np.dtype("<u2")
_EMPTY_BIN = np.iinfo(np.uint64).max


def fingerprint(text: Column | str) -> Column:
    """Return a deterministic signature of 2 * `NUM_BINS` bytes for a text of any length. Null is treated as empty."""
    return map_text_blocks(text, _compute_signatures, "binary")


def estimate_jaccard(first: Column | str, second: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their fingerprints.

    Returns 1 for two empty texts, 0 if only one is empty, and null if either fingerprint is null.
    """
    return arrow_udf(_estimate_jaccard_batch, "double")(first, second)


def extract_lz78_phrases(text: bytes) -> set[int]:
    """Return the LZ78 dictionary, where each phrase is the shortest unseen prefix of the remaining input.

    Each phrase is encoded as a base-257 integer whose digits are a leading 1 followed by the phrase's bytes.
    """
    phrases, phrase = set(), 1
    for byte in text:
        phrase = phrase * 257 + byte
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = 1
    return phrases


def _compute_signatures(texts: pa.Array) -> list[bytes]:
    # Python hashes integers modulo a fixed prime, so the result is deterministic across processes.
    hashes_by_text = [
        np.fromiter(map(hash, extract_lz78_phrases(text)), np.int64)
        for text in as_bytes(texts)
    ]
    hashes = splitmix64(np.concatenate(hashes_by_text))
    bins = sizes_to_run_ids(
        [len(text_hashes) for text_hashes in hashes_by_text]
    ) * NUM_BINS + (hashes % NUM_BINS).astype(np.int64)
    min_hashes = np.full(len(texts) * NUM_BINS, _EMPTY_BIN)
    np.minimum.at(min_hashes, bins, hashes // NUM_BINS)
    signatures = np.where(
        min_hashes == _EMPTY_BIN, 0, min_hashes % np.iinfo(_SIGNATURE_DTYPE).max + 1
    ).astype(_SIGNATURE_DTYPE)
    return [signature.tobytes() for signature in signatures.reshape(-1, NUM_BINS)]


def _estimate_jaccard_batch(first: pa.Array, second: pa.Array) -> pa.Array:
    empty_signature = bytes(NUM_BINS * _SIGNATURE_DTYPE.itemsize)
    left, right = (
        np.frombuffer(
            b"".join(as_bytes(side.fill_null(empty_signature))), _SIGNATURE_DTYPE
        ).reshape(-1, NUM_BINS)
        for side in (first, second)
    )
    num_nonempty = np.count_nonzero(left | right, axis=1)
    num_mismatches = np.count_nonzero(left != right, axis=1)
    is_null = np.asarray(first.is_null()) | np.asarray(second.is_null())
    return pa.array(1 - num_mismatches / np.maximum(num_nonempty, 1), mask=is_null)
