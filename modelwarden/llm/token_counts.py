"""Incremental token counting for edited documents, without re-encoding the full text.

Each document has a segment tree over its pre-tokens. An edit looks up the affected segments in the tree, re-encodes
only those, and updates their ancestor sums. The count always matches that of encoding the full text. Trees are plain
binary columns, so the output of `count_tokens` or `apply_edits` can be stored and edited again. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelwarden.llm.segment_tree import (
    BYTES,
    CHARS,
    SEGMENT_BYTES,
    TOKENS,
    SegmentTree,
    split_segments,
)
from modelwarden.llm.text import (
    BLOCK_BYTES,
    as_bytes,
    iter_block_slices,
    sizes_to_offsets,
    sanitize_text,
)
from modelwarden.llm.tokenizing import Encoder, broadcast_tokenizer, get_worker_encoder
from modelwarden.operators.skew import repartition_if_small

EDITS_SCHEMA = "array<struct<start: long, removed: long, inserted: string>>"
_TOKEN_COUNTS_SCHEMA = "doc_id long, text string, tree binary, n_tokens long, n_tokens_before long, reencoded_chars long"


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Count each row's tokens, returning `doc_id`, `text`, its segment `tree` and `n_tokens`.

    Null text is treated as empty and has no tokens. Null and duplicate ids pass through, and other columns are ignored.
    """
    unedited = documents.select("doc_id", "text").withColumns(
        {"tree": lit(None), "edits": lit(None).cast(EDITS_SCHEMA)}
    )
    return apply_edits(unedited, tokenizer_path).select(
        "doc_id", "text", "tree", "n_tokens"
    )


def apply_edits(revisions: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Apply each row's `edits` to its `text` and `tree`, building the tree first if it is null.

    Each edit replaces `removed` code points at `start` with `inserted`, relative to the result of the previous edits.
    Ranges are clipped to the text, null numbers count as zero, null edits are skipped, and null insertions are empty.
    Returns the `count_tokens` columns, `n_tokens_before`, and `reencoded_chars` (characters re-encoded for the edits).
    Other columns are ignored.
    """
    tokenizer_bc = broadcast_tokenizer(revisions.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(_TOKEN_COUNTS_SCHEMA))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_block_slices(batch["text"], BLOCK_BYTES):
                columns = zip(
                    *(
                        document.as_row()
                        for document in _apply_block_edits(
                            get_worker_encoder(tokenizer_bc), batch[row_slice]
                        )
                    )
                )
                yield pa.record_batch(
                    [
                        batch["doc_id"][row_slice],
                        *map(pa.array, columns, schema.types[1:]),
                    ],
                    schema,
                )

    edits = transform(
        array_compact("edits"),
        lambda edit: struct(
            zeroifnull(edit.start),
            zeroifnull(edit.removed),
            sanitize_text(edit.inserted),
        ),
    )
    columns = {
        "doc_id": col("doc_id").cast("long"),
        "text": sanitize_text(),
        "tree": col("tree").cast("binary"),
        "edits": coalesce(edits, array()).cast(EDITS_SCHEMA),
    }
    return (
        repartition_if_small(revisions.select(*columns))
        .withColumns(columns)
        .mapInArrow(process_batches, _TOKEN_COUNTS_SCHEMA)
    )


@dataclass
class Document:
    text: bytearray
    tree: SegmentTree
    tokens_before: int
    reencoded_chars: int = 0

    def edit(self, start: int, removed: int, inserted: str) -> tuple[range, bytes]:
        """Edit the text in place and return the stale leaves and their updated text."""
        start = min(max(start, 0), self.tree.total(CHARS))
        end = min(start + max(removed, 0), self.tree.total(CHARS))
        leaves, byte_span, char_offset = self.tree.region(start, end)
        old_text = self.text[byte_span].decode()
        new_text = (
            old_text[: start - char_offset] + inserted + old_text[end - char_offset :]
        )
        self.reencoded_chars += len(new_text)
        self.text[byte_span] = encoded = new_text.encode()
        return leaves, encoded

    def as_row(self) -> tuple:
        return (
            bytes(self.text),
            self.tree.to_bytes(),
            self.tree.total(TOKENS),
            self.tokens_before,
            self.reencoded_chars,
        )


def _apply_block_edits(encoder: Encoder, block: pa.RecordBatch) -> list[Document]:
    """Apply edits in rounds of one edit per document, so that the affected regions are encoded in batches."""
    texts = as_bytes(block["text"])
    serialized_trees = block["tree"].to_pylist()
    new_trees = map(
        SegmentTree.over,
        _build_leaves(
            encoder,
            [text for text, tree in zip(texts, serialized_trees) if tree is None],
        ),
    )
    trees = [
        next(new_trees) if tree is None else SegmentTree.from_bytes(tree)
        for tree in serialized_trees
    ]
    if any(tree.total(BYTES) != len(text) for text, tree in zip(texts, trees)):
        raise ValueError(
            "a tree does not belong to its text; set it to null to have it built again"
        )
    documents = [
        Document(bytearray(text), tree, tree.total(TOKENS))
        for text, tree in zip(texts, trees)
    ]

    pending = [
        (document, edits[::-1])
        for document, edits in zip(documents, block["edits"].to_pylist())
    ]
    while pending := [(document, edits) for document, edits in pending if edits]:
        stale_nodes, regions = zip(
            *(document.edit(**edits.pop()) for document, edits in pending)
        )
        for (document, _), nodes, region, leaves in zip(
            pending, stale_nodes, regions, _build_leaves(encoder, regions)
        ):
            # Splitting a region into more leaves rebuilds the tree, so defer it until the region is large enough.
            if len(leaves) > len(nodes) and len(region) <= 4 * SEGMENT_BYTES:
                leaves = leaves.sum(axis=0, keepdims=True)
            document.tree.replace(nodes, leaves)
    return documents


def _build_leaves(encoder: Encoder, texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return the byte, character and token counts of each text's segments."""
    data = b"".join(texts)
    byte_offsets, char_counts, leaf_offsets = split_segments(
        data, sizes_to_offsets([len(text) for text in texts])
    )
    leaves = np.stack(
        [np.diff(byte_offsets), char_counts, encoder.count(data, byte_offsets)], axis=1
    )
    return [leaves[start:end] for start, end in pairwise(leaf_offsets.tolist())]
