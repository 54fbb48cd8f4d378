"""Segment tree of byte, character and token counts over text segments aligned to pre-token boundaries."""

import numpy as np

from modelwarden.llm.text import find_run_starts
from modelwarden.llm.tokenizing import find_safe_boundaries

# A segment ends at the first safe boundary after each multiple of this many bytes.
SEGMENT_BYTES = 128
# A boundary remains safe as long as this many characters on each side are unchanged.
CONTEXT_CHARS = 1
BYTES, CHARS, TOKENS = range(3)
_SUM_DTYPE = np.dtype("<i4")


def split_segments(
    data: bytes, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into segments and return their byte offsets, character counts, and per-text segment offsets."""
    boundaries = np.flatnonzero(find_safe_boundaries(data))
    split_indices = np.searchsorted(
        boundaries,
        np.arange(SEGMENT_BYTES, boundaries.max(initial=0) + 1, SEGMENT_BYTES),
    )
    boundaries = np.sort(np.concatenate([boundaries[split_indices], text_offsets]))
    boundaries = boundaries[find_run_starts(boundaries)]
    continuations = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)
    return (
        boundaries,
        np.diff(boundaries - np.searchsorted(continuations, boundaries)),
        np.searchsorted(boundaries, text_offsets),
    )


class SegmentTree:
    """An array-backed complete binary tree: node 1 is the root, and node n has children 2n and 2n + 1.

    Leaves may be empty, which provides spare capacity for splitting segments.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        level = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * level, 3), _SUM_DTYPE)
        sums[level : level + len(leaves)] = leaves
        while level > 1:
            np.add(
                sums[level : 2 * level : 2],
                sums[level + 1 : 2 * level : 2],
                out=sums[level // 2 : level],
            )
            level //= 2
        return cls(sums)

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        return cls(np.frombuffer(data, _SUM_DTYPE).reshape(-1, 3).copy())

    def to_bytes(self) -> bytes:
        return self.sums.tobytes()

    def total(self, metric: int) -> int:
        return self.sums.item(1, metric)

    def region(self, start: int, end: int) -> tuple[range, slice, int]:
        """Return the leaves an edit of this character range can affect, their byte span, and their character offset."""
        first_leaf, first_offset, char_offset = self._descend(
            max(start - CONTEXT_CHARS, 0)
        )
        last_leaf, last_offset, _ = self._descend(
            max(min(end + CONTEXT_CHARS, self.total(CHARS)) - 1, 0)
        )
        return (
            range(first_leaf, last_leaf + 1),
            slice(first_offset, last_offset + self.sums.item(last_leaf, BYTES)),
            char_offset,
        )

    def replace(self, nodes: range, leaves: np.ndarray) -> None:
        """Replace `nodes` with `leaves`. Update only the ancestor sums if they fit, otherwise rebuild the tree."""
        start, end = nodes.start, nodes.stop
        if len(leaves) > len(nodes):
            spliced = np.concatenate(
                [self.sums[len(self.sums) // 2 : start], leaves, self.sums[end:]]
            )
            self.sums = self.over(spliced[spliced[:, BYTES] > 0]).sums
            return
        self.sums[start:end] = 0
        self.sums[start : start + len(leaves)] = leaves
        while start > 1:
            start, end = start // 2, (end + 1) // 2
            np.add(
                self.sums[2 * start : 2 * end : 2],
                self.sums[2 * start + 1 : 2 * end : 2],
                out=self.sums[start:end],
            )

    def _descend(self, char_index: int) -> tuple[int, int, int]:
        """Return the leaf containing `char_index`, along with that leaf's byte and character offsets."""
        node, byte_offset, char_offset = 1, 0, 0
        while 2 * node < len(self.sums):
            node *= 2
            if char_index >= char_offset + self.sums.item(node, CHARS):
                byte_offset += self.sums.item(node, BYTES)
                char_offset += self.sums.item(node, CHARS)
                node += 1
        return node, byte_offset, char_offset
