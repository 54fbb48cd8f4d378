"""Pack tokenized documents into as few fixed-length sequences as possible, splitting only oversized documents.

Only a histogram of chunk lengths is collected to the driver, where `packing_plan` computes a placement for each
(length, rank) pair. Chunks are then ranked within each length in parallel and joined to their placements.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    spark_partition_id,
    struct,
)

from modelwarden.llm import packing_plan
from modelwarden.llm.text import as_bytes, map_text_blocks
from modelwarden.llm.tokenizing import broadcast_tokenizer, get_worker_encoder
from modelwarden.operators.skew import repartition_if_small
from modelwarden.sources.workspace import create_small_df, stage

ID_BYTES = 4
_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def tokenize_and_chunk(
    documents: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize each text, append `end_id` and split into chunks of `capacity` tokens; only the first may be shorter.

    Each chunk has `doc_id`, its index `piece`, its token offset `start`, its `length`, and its token `ids` as
    little-endian unsigned 32-bit integers. A null or empty text yields only `end_id`. Every row is chunked, including
    those with null or duplicate ids. Other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer)
    eos_token = end_id.to_bytes(ID_BYTES, "little")
    chunk_bytes = capacity * ID_BYTES

    def split_into_chunks(ids: bytes) -> list[bytes]:
        return [
            ids[max(stop - chunk_bytes, 0) : stop]
            for stop in reversed(range(len(ids), 0, -chunk_bytes))
        ]

    def tokenize_batch(texts: pa.Array) -> list[list[bytes]]:
        ids, offsets = get_worker_encoder(tokenizer_broadcast).encode(as_bytes(texts))
        return [
            split_into_chunks(ids[start:stop].tobytes() + eos_token)
            for start, stop in pairwise(offsets)
        ]

    texts = repartition_if_small(documents.select("doc_id", "text"))
    # The arrays are never empty, but a non-outer explode would make Spark tokenize a second time to check that.
    chunks = texts.select(
        "doc_id",
        map_text_blocks("text", tokenize_batch, "array<binary>").alias("pieces"),
    ).select(
        "doc_id",
        F.length(col("pieces")[0]).alias("first_bytes"),
        posexplode_outer("pieces").alias("piece", "ids"),
    )
    return chunks.selectExpr(
        "doc_id",
        "piece",
        f"if(piece = 0, 0, first_bytes div {ID_BYTES} + (piece - 1L) * {capacity}) as start",
        f"length(ids) div {ID_BYTES} as length",
        "ids",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 1024,
    groups: int = 256,
    small_share: float = 1 / 16,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within that sequence, overwriting any columns with those names.

    Sequences are filled contiguously with at most `capacity` tokens. Lengths above `small_share` of the capacity are
    rounded up into `groups` size classes. Equal-length and duplicate rows each get their own placement. A row whose
    `length` is null or not between 1 and `capacity` cannot be placed and gets nulls.
    """
    id_columns = {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
    rows = stage(
        chunks.select(struct("*").alias("piece"), "length").withColumns(id_columns)
    )
    partition_counts = stage(rows.groupBy("length", "part").count())
    histogram = (
        partition_counts.filter(col("length").between(1, capacity))
        .groupBy("length")
        .sum("count")
        .collect()
    )
    bin_groups = packing_plan.plan_packing(
        dict(histogram), capacity, groups, small_share
    )
    placements = broadcast(
        create_small_df(
            chunks.sparkSession, _iter_placements(bin_groups), _PLACEMENT_SCHEMA
        )
    )

    # Rank rows per length and input partition to avoid skew from sending all rows of a common length to one task.
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    local_rank = (
        row_number().over(Window.partitionBy("length", "part").orderBy("serial")) - 1
    )
    ranked = rows.join(
        partition_counts.withColumn("earlier", rank_offset), ["length", "part"], "left"
    ).select(
        "piece",
        col("length").alias("own_length"),
        (col("earlier") + local_rank).alias("rank"),
    )
    join_condition = expr(
        "own_length = length and rank >= first_rank and rank < end_rank"
    )
    placed_chunk = (
        col("piece")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % per_sequence * length")
        )
    )
    return (
        ranked.join(placements, join_condition, "left")
        .select(placed_chunk.alias("piece"))
        .select("piece.*")
    )


def build_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus its chunks' `doc_ids` and `offsets` for attention masking."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _iter_placements(
    bin_groups: list[packing_plan.BinGroup],
) -> Iterator[dict[str, int]]:
    """Yield a placement per length and rank range. Their count depends on capacity and size classes, not data volume."""
    next_rank, first_sequence = Counter(), 0
    for bin_group in bin_groups:
        offset = 0
        for length, equal_lengths in groupby(sorted(bin_group.lengths, reverse=True)):
            per_sequence = len(list(equal_lengths))
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + per_sequence * bin_group.bins,
                "per_sequence": per_sequence,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            next_rank[length] += per_sequence * bin_group.bins
            offset += per_sequence * length
        first_sequence += bin_group.bins
