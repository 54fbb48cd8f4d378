"""Columns of numbers packed into single binary values, for shuffles that move several records per input word.

As a row, such a record would cost some tens of bytes and a microsecond. Sorted, differenced and compressed together
with the others that one task sends to one shard, it costs about three bytes.
"""

import struct
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from modelwarden.llm.text import splitmix64, find_run_starts

Columns = Sequence[np.ndarray]
# Before each column: its type, whether it is differenced, its rows, and the bytes of each value that are not all zero.
_HEADER, _HEADER_BYTES = "<c?qB", 11
# Before each compressed plane, which holds one byte of every value: its size.
_SIZE_BYTES = 4
_CACHED_ROWS = 2**14


def pack(keys: Columns = (), values: Columns = ()) -> bytes:
    """Pack columns without loss. `keys` are integers that compress best in lexicographic order."""
    compressor = zstandard.ZstdCompressor(level=1)
    parts = []
    for at, column in enumerate([*_delta_encode(keys), *values]):
        column = np.ascontiguousarray(column)
        width = (
            int(column.view(f"u{column.itemsize}").max(initial=0)).bit_length() + 7
        ) // 8
        parts.append(
            struct.pack(
                _HEADER, column.dtype.char.encode(), at < len(keys), len(column), width
            )
        )
        for plane in range(width):
            compressed = compressor.compress(
                column.view(np.uint8)[plane :: column.itemsize].copy()
            )
            parts += [len(compressed).to_bytes(_SIZE_BYTES), compressed]
    return b"".join(parts)


def unpack(packet: bytes) -> list[np.ndarray]:
    """The keys and then the values that were packed."""
    decompressor = zstandard.ZstdDecompressor()
    at = 0
    keys = []
    values = []
    while at < len(packet):
        kind, is_key, rows, width = struct.unpack_from(_HEADER, packet, at)
        at += _HEADER_BYTES
        column = np.zeros(rows, kind.decode())
        for plane in range(width):
            end = at + _SIZE_BYTES + int.from_bytes(packet[at : at + _SIZE_BYTES])
            restored = decompressor.decompress(packet[at + _SIZE_BYTES : end])
            column.view(np.uint8)[plane :: column.itemsize] = np.frombuffer(
                restored, np.uint8
            )
            at = end
        (keys if is_key else values).append(column)
    return [*_delta_decode(keys), *values]


def unpack_all(packets: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.concatenate(parts) for parts in zip(*map(unpack, packets.to_pylist()))]


def _delta_encode(keys: Columns) -> Iterator[np.ndarray]:
    """Each value less the one above it, wherever all columns to its left repeat the row above."""
    repeats = True
    for column in keys:
        difference = column.copy()
        difference[1:] -= column[:-1] * repeats
        repeats = repeats & (difference[1:] == 0)
        yield difference


def _delta_decode(differences: Columns) -> Iterator[np.ndarray]:
    restarts = None
    for difference in differences:
        column = np.cumsum(difference)
        if restarts is None:
            restarts = np.arange(len(column)) == 0
        else:
            firsts = np.flatnonzero(restarts)
            column -= np.repeat(
                column[firsts] - difference[firsts], np.diff(firsts, append=len(column))
            )
        restarts |= difference != 0
        yield column


def hash_rows(columns: Columns, rows: int) -> np.ndarray:
    return reduce(extend_hashes, columns, np.zeros(rows, np.uint64))


def extend_hashes(hashes: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The hashes of rows that have one more column. They are mixed in parts that stay in the processor's cache."""
    extended = hashes ^ column.view(np.uint64)
    for first in range(0, len(extended), _CACHED_ROWS):
        extended[first : first + _CACHED_ROWS] = splitmix64(
            extended[first : first + _CACHED_ROWS]
        )
    return extended


def sort_and_group_rows(
    columns: Columns,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Sort the rows of non-negative 64-bit columns: the distinct rows, the order, and where in it each of them starts.

    numpy sorts values several times faster than it finds their order. So each pass sorts as many bits of the rows as
    fit into one word beside the row's position.
    """
    positions = np.arange(len(columns[0]), dtype=np.uint64)
    position_bits, order = len(positions).bit_length(), None
    for words in _iter_radix_words(columns, position_bits):
        words = words if order is None else words.take(order)
        words |= positions
        words.sort()
        words &= 2**position_bits - 1
        order = (
            words.view(np.int64) if order is None else order.take(words.view(np.int64))
        )
    columns = [column.take(order) for column in columns]
    firsts = find_run_starts(*columns)
    return [column.take(firsts) for column in columns], order, firsts


def _iter_radix_words(columns: Columns, free_bits: int) -> Iterator[np.ndarray]:
    """The bits of each row, least significant first, in words whose lowest bits stay free."""
    words = np.zeros(len(columns[0]), np.uint64)
    filled = free_bits
    for column in reversed(columns):
        rest = column.view(np.uint64)
        bits = int(column.max(initial=0)).bit_length()
        while filled + bits > 64:
            yield words | rest << filled
            rest = rest >> (64 - filled)
            bits = bits - (64 - filled)
            words[:], filled = 0, free_bits
        words |= rest << filled
        filled += bits
    yield words


def group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that occurs, in ascending order, with its rows in their given order."""
    shards = shards.astype(np.min_scalar_type(shards.max(initial=0)))
    order = np.argsort(shards, kind="stable")
    for first, end in pairwise([*find_run_starts(shards[order]), len(order)]):
        yield int(shards[order[first]]), order[first:end]
